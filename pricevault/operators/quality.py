"""Data-quality gates and audits.

Gates run per fetch (``snapshot_id``) in one pass: a duplicate-key count and a price check. Audits
check the stored history for the type 2 invariants: unique version keys, one current row per key,
``is_current`` exactly when ``end_date`` is null, and seamless half-open intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.calendar import time_bucket
from pricevault.functions.prices import is_valid_price
from pricevault.operators.sequence import with_previous


class GateError(ValueError):
    """A quality gate failed; the load of the affected batch must not write anything."""


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """(snapshot_id, id) pairs occurring in more than one row of their fetch, with the row count."""
    return (
        raw.groupBy("snapshot_id", F.col("id").alias("crypto_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def fetch_gates(raw: DataFrame, max_duplicate_keys: int = 0, load_time: bool = False) -> DataFrame:
    """Both gates per fetch in one pass over the rows.

    ``dup_violations`` = distinct ids repeated in the fetch, ``dup_passed`` = that count is at most
    ``max_duplicate_keys`` (1 reproduces the original lenient gate); ``price_violations`` = rows with
    an unusable price, ``price_passed`` = none. ``delivered_rows`` counts all rows. ``load_time`` adds ``load_ts``,
    the earliest fetch time; only then the rows need ``fetched_at``.
    """
    first = [F.min("fetched_at").alias("first")] if load_time else []
    earliest = [F.min("first").alias("load_ts")] if load_time else []
    per_key = raw.groupBy("snapshot_id", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~is_valid_price("current_price")).alias("bad"),
        *first,
    )
    return (
        per_key.groupBy("snapshot_id")
        .agg(
            F.count_if(F.col("n") > 1).alias("dup_violations"),
            F.sum("bad").alias("price_violations"),
            F.sum("n").alias("delivered_rows"),
            *earliest,
        )
        .select(
            "snapshot_id",
            *(["load_ts"] if load_time else []),
            "delivered_rows",
            "dup_violations",
            (F.col("dup_violations") <= F.lit(max_duplicate_keys)).alias("dup_passed"),
            "price_violations",
            (F.col("price_violations") == 0).alias("price_passed"),
        )
    )


def check_duplicates(raw: DataFrame, max_duplicate_keys: int = 0) -> DataFrame:
    """Duplicate-key gate per fetch: (snapshot_id, violations, passed)."""
    g = fetch_gates(raw, max_duplicate_keys)
    return g.select("snapshot_id", F.col("dup_violations").alias("violations"), F.col("dup_passed").alias("passed"))


def check_prices(raw: DataFrame) -> DataFrame:
    """Price gate per fetch: (snapshot_id, violations, passed)."""
    g = fetch_gates(raw)
    return g.select(
        "snapshot_id", F.col("price_violations").cast("long").alias("violations"), F.col("price_passed").alias("passed")
    )


def check_version_keys(history: DataFrame) -> DataFrame:
    """Version keys (crypto_id, effective_date) held by more than one row, with how many are current."""
    return (
        history.groupBy("crypto_id", "effective_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_current")).alias("current_rows"))
        .filter(F.col("rows") > 1)
    )


def enforce_batch_gates(batch: DataFrame, max_duplicate_keys: int = 0) -> int:
    """Raise :class:`GateError` when a quote batch repeats more keys than allowed, has a null key or a
    bad price; otherwise return the batch's row count. All figures come from one aggregation pass.
    """
    per_key = batch.groupBy("crypto_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~is_valid_price("price_usd")).alias("bad")
    )
    row = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count_if(F.col("n") > 1).alias("dups"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"),
        F.count_if(F.col("crypto_id").isNull()).alias("null_keys"),
    ).first()
    if row["dups"] > max_duplicate_keys:
        raise GateError(f"{row['dups']} keys repeat in the batch (allowed {max_duplicate_keys})")
    if row["null_keys"]:
        raise GateError("the batch has a null key")
    if row["bad"]:
        raise GateError(f"{row['bad']} batch rows have an unusable price")
    return int(row["rows"])


def enforce_version_keys(history: DataFrame) -> None:
    """Raise :class:`GateError` when a history repeats a version key."""
    if not check_version_keys(history).isEmpty():
        raise GateError("the history repeats (crypto_id, effective_date)")


def current_key_conflicts(history: DataFrame) -> DataFrame:
    """Assets with more than one row flagged current: how many, how many versions, oldest/newest open."""
    return (
        history.filter(F.col("is_current"))
        .groupBy("crypto_id")
        .agg(
            F.count(F.lit(1)).alias("current_rows"),
            F.count_distinct("effective_date").alias("distinct_versions"),
            F.min("effective_date").alias("oldest_open"),
            F.max("effective_date").alias("newest_open"),
        )
        .filter(F.col("current_rows") > 1)
    )


def invariant_audit(history: DataFrame) -> DataFrame:
    """Per asset, breaches of the type 2 invariants in a stored history (every row counted).

    Seams are checked along (effective_date, end_date with null last) with the bucketed previous-row
    helper, so a long-lived asset is not sorted in one task.
    """
    order = [F.col("effective_date"), F.col("end_date").isNull(), F.col("end_date")]
    seq = with_previous(
        history.select("crypto_id", "effective_date", "end_date", "is_current"),
        ["crypto_id"],
        order,
        ["end_date"],
        time_bucket("effective_date"),
    )
    seam_break = F.col("has_prev") & (
        F.col("prev_end_date").isNull() | (F.col("prev_end_date") != F.col("effective_date"))
    )
    per_version = seq.groupBy("crypto_id", "effective_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_current")).alias("cur"),
        F.count_if(F.col("is_current") != F.col("end_date").isNull()).alias("mismatch"),
        F.count_if(F.col("end_date") <= F.col("effective_date")).alias("bad"),
        F.count_if(seam_break).alias("seams"),
    )
    out = per_version.groupBy("crypto_id").agg(
        F.sum("n").alias("rows"),
        F.sum("cur").alias("current_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.sum("mismatch").alias("flag_mismatch"),
        F.sum("bad").alias("bad_intervals"),
        F.sum("seams").alias("seam_breaks"),
    )
    counts = ["rows", "current_rows", "repeated_keys", "flag_mismatch", "bad_intervals", "seam_breaks"]
    out = out.select("crypto_id", *[F.col(c).cast("long").alias(c) for c in counts])
    ok = (
        (F.col("current_rows") == 1)
        & (F.col("repeated_keys") == 0)
        & (F.col("flag_mismatch") == 0)
        & (F.col("bad_intervals") == 0)
        & (F.col("seam_breaks") == 0)
    )
    return out.withColumn("valid", ok)


DUPLICATE_KEYS_SQL = """
SELECT snapshot_id, id AS crypto_id, count(*) AS rows FROM market_quotes
GROUP BY snapshot_id, id HAVING count(*) > 1
"""

CHECK_DUPLICATES_SQL = """
WITH k AS (SELECT snapshot_id, id, count(*) AS n FROM market_quotes GROUP BY snapshot_id, id)
SELECT snapshot_id, count(*) FILTER (WHERE n > 1) AS violations,
       count(*) FILTER (WHERE n > 1) <= 0 AS passed
FROM k GROUP BY snapshot_id
"""

CHECK_PRICES_SQL = """
SELECT snapshot_id,
       count(*) FILTER (WHERE NOT coalesce(current_price > 0 AND current_price < 'inf'::DOUBLE
                                           AND NOT isnan(current_price), false)) AS violations,
       count(*) FILTER (WHERE NOT coalesce(current_price > 0 AND current_price < 'inf'::DOUBLE
                                           AND NOT isnan(current_price), false)) = 0 AS passed
FROM market_quotes GROUP BY snapshot_id
"""

CHECK_VERSION_KEYS_SQL = """
SELECT crypto_id, effective_date, count(*) AS rows, count(*) FILTER (WHERE is_current) AS current_rows
FROM price_history GROUP BY crypto_id, effective_date HAVING count(*) > 1
"""

CURRENT_KEY_CONFLICTS_SQL = """
SELECT crypto_id, count(*) AS current_rows, count(DISTINCT effective_date) AS distinct_versions,
       min(effective_date) AS oldest_open, max(effective_date) AS newest_open
FROM price_history WHERE is_current GROUP BY crypto_id HAVING count(*) > 1
"""

INVARIANT_AUDIT_SQL = """
WITH s AS (
  SELECT *, lag(end_date) OVER w AS prev_end, row_number() OVER w AS rn
  FROM price_history
  WINDOW w AS (PARTITION BY crypto_id ORDER BY effective_date, end_date NULLS LAST)
), k AS (
  SELECT crypto_id, effective_date, count(*) AS n FROM price_history GROUP BY 1, 2
), a AS (
  SELECT crypto_id, count(*) AS rows, count(*) FILTER (WHERE is_current) AS current_rows,
         count(*) FILTER (WHERE is_current <> (end_date IS NULL)) AS flag_mismatch,
         count(*) FILTER (WHERE end_date <= effective_date) AS bad_intervals,
         count(*) FILTER (WHERE rn > 1 AND (prev_end IS NULL OR prev_end <> effective_date)) AS seam_breaks
  FROM s GROUP BY crypto_id
), r AS (SELECT crypto_id, count(*) FILTER (WHERE n > 1) AS repeated_keys FROM k GROUP BY crypto_id)
SELECT a.crypto_id, rows, current_rows, repeated_keys, flag_mismatch, bad_intervals, seam_breaks,
       current_rows = 1 AND repeated_keys = 0 AND flag_mismatch = 0 AND bad_intervals = 0
         AND seam_breaks = 0 AS valid
FROM a JOIN r USING (crypto_id)
"""

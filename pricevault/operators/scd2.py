"""Type 2 slowly changing dimension over the price history.

A history row is a version of an asset: the eight quote columns, ``effective_date`` (version start),
``end_date`` (version end, null while open) and ``is_current``. Only a change of a tracked column
(price or market cap), compared exactly and null-safely, opens a new version.

* :func:`merge` folds one batch into a valid history with one full outer join of current rows and the
  batch; closed rows pass through untouched.
* :func:`backfill` builds in one job the history that merging every snapshot in time order would
  produce, using bucketed previous/next-row windows so a hot asset is never sorted in one task.
* :func:`repair` rebuilds a valid history from a table damaged by appended merge results.
* :func:`append_delta` reproduces, defects included, what the original loader appended.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.functions.calendar import time_bucket
from pricevault.operators.quotes import project, valid_raw
from pricevault.operators.sequence import with_next, with_previous
from pricevault.schemas import HISTORY_COLUMNS, KEY_COLUMNS, QUOTE_COLUMNS, TRACKED_COLUMNS
from pricevault.sources.tables import reliable_checkpoint


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def _differs(old: str, new: str, tracked: Sequence[str]) -> Column:
    """Null-safe, exact difference of any tracked column (NaN equals NaN)."""
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}"))
    return cond


def open_versions(batch: DataFrame, batch_ts: dt.datetime) -> DataFrame:
    """Batch quotes as open versions stamped with the batch time."""
    return batch.select(
        *QUOTE_COLUMNS,
        _ts(batch_ts).alias("effective_date"),
        F.lit(None).cast("timestamp").alias("end_date"),
        F.lit(True).alias("is_current"),
    )


def initial_load(batch: DataFrame, batch_ts: dt.datetime) -> DataFrame:
    """First load: with no stored history every batch row becomes an open version."""
    return open_versions(batch, batch_ts)


def match(history: DataFrame, batch: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Pair each batch quote with the current stored version of its key (old values null when none)."""
    cur = history.filter(F.col("is_current"))
    j = batch.alias("b").join(cur.alias("h"), list(keys), "left")
    return j.select(
        *keys,
        F.col("b.price_usd").alias("new_price"),
        F.col("b.market_cap").alias("new_market_cap"),
        F.col("h.price_usd").alias("old_price"),
        F.col("h.market_cap").alias("old_market_cap"),
        F.col("h.effective_date").alias("old_effective_date"),
    )


def changed(matched: DataFrame) -> DataFrame:
    """Matched pairs with an old version whose price or market cap changed (exact, null-safe)."""
    diff = ~F.col("new_price").eqNullSafe(F.col("old_price")) | ~F.col("new_market_cap").eqNullSafe(
        F.col("old_market_cap")
    )
    return matched.filter(F.col("old_effective_date").isNotNull() & diff)


def changed_keys(changed_pairs: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Distinct keys whose current version the batch changes."""
    return changed_pairs.select(*keys).distinct()


def close_versions(history: DataFrame, keys_df: DataFrame, batch_ts: dt.datetime) -> DataFrame:
    """The current versions of the given keys, closed at the batch time."""
    cur = history.filter(F.col("is_current"))
    return (
        cur.join(keys_df, list(keys_df.columns), "left_semi")
        .withColumn("end_date", _ts(batch_ts))
        .withColumn("is_current", F.lit(False))
        .select(*HISTORY_COLUMNS)
    )


def carry_forward(history: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Current versions whose key the batch leaves unchanged, including keys absent from the batch."""
    cur = history.filter(F.col("is_current"))
    return cur.join(keys_df, list(keys_df.columns), "left_anti").select(*HISTORY_COLUMNS)


def merge_current(
    current: DataFrame,
    batch: DataFrame,
    batch_ts: dt.datetime,
    keys: Sequence[str] = KEY_COLUMNS,
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """The rows a batch produces from the current versions: every key's current row after the batch,
    plus the versions the batch closes. Closed history is not needed and not touched.

    Per key: only in the batch -> an open version at ``batch_ts``; in both and changed -> the current
    version closed at ``batch_ts`` plus a new open version; in both and unchanged -> the stored row as
    is; only stored -> kept open. One shuffle: current rows and the batch meet in a full outer join, and
    each key emits one or two rows through ``inline``.
    """
    keys = list(keys)
    b = open_versions(batch, batch_ts)
    j = current.alias("h").join(b.alias("b"), keys, "full")
    non_keys = [c for c in HISTORY_COLUMNS if c not in keys]

    def row(side: str, **overrides: Column) -> Column:
        fields = [F.col(k).alias(k) for k in keys]
        for c in non_keys:
            fields.append(overrides.get(c, F.col(f"{side}.{c}")).alias(c))
        return F.struct(*fields)

    h_missing = F.col("h.effective_date").isNull()
    b_missing = F.col("b.effective_date").isNull()
    stored = row("h")
    opened = row("b")
    closed_now = row("h", end_date=_ts(batch_ts), is_current=F.lit(False))
    rows = (
        F.when(h_missing, F.array(opened))
        .when(b_missing, F.array(stored))
        .when(_differs("h", "b", tracked), F.array(closed_now, opened))
        .otherwise(F.array(stored))
    )
    return j.select(F.inline(rows))


def merge(
    history: DataFrame,
    batch: DataFrame,
    batch_ts: dt.datetime,
    keys: Sequence[str] = KEY_COLUMNS,
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Type 2 merge of one batch (one row per key) into a valid history; returns the whole new state.

    Closed rows pass through unchanged; current rows go through :func:`merge_current`.
    """
    cur = history.filter(F.col("is_current"))
    closed = history.filter(~F.col("is_current"))
    return merge_current(cur, batch, batch_ts, keys, tracked).unionByName(closed.select(*HISTORY_COLUMNS))


def versions_from_quotes(
    quotes: DataFrame,
    time_col: str = "effective_date",
    order: Sequence[Column] | None = None,
    keys: Sequence[str] = KEY_COLUMNS,
    tracked: Sequence[str] = TRACKED_COLUMNS,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Versions of a time-ordered quote sequence per key.

    ``quotes`` has the eight quote columns and ``time_col``; ``order`` (default ``time_col``) must be
    total within a key. A version starts at the first quote of a key and at each quote whose tracked
    values differ (null-safely) from the previous quote's; it ends where the next version starts.
    Windows run per key and ``bucket_seconds`` of time, so a busy key is spread over many tasks.
    """
    return end_versions(version_starts(quotes, time_col, order, keys, tracked, bucket_seconds), time_col, order, keys)


def version_starts(
    quotes: DataFrame,
    time_col: str = "effective_date",
    order: Sequence[Column] | None = None,
    keys: Sequence[str] = KEY_COLUMNS,
    tracked: Sequence[str] = TRACKED_COLUMNS,
    bucket_seconds: int = 60,
) -> DataFrame:
    """The quotes that start a version; ``has_prev`` is false for the first of a key."""
    order = list(order) if order is not None else [F.col(time_col)]
    # One bucket column for both passes, so the second pass reuses the first one's partitioning.
    bucketed = quotes.withColumn("__vbucket", time_bucket(time_col, bucket_seconds))
    seq = with_previous(bucketed, keys, order, list(tracked), "__vbucket")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col("prev_" + c))
    starts = seq.filter(~F.col("has_prev") | ~same).drop(*["prev_" + c for c in tracked])
    # The end-date pass reads the starts twice (bucket edges and rows). A reliable checkpoint keeps
    # their (key, bucket) partitioning and stops the first pass's shuffle from running again.
    return reliable_checkpoint(starts)


def end_versions(
    starts: DataFrame,
    time_col: str = "effective_date",
    order: Sequence[Column] | None = None,
    keys: Sequence[str] = KEY_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Versions from the result of :func:`version_starts`: each ends where the next one starts.

    ``keep`` names further columns of the starting quotes that their versions get.
    """
    order = list(order) if order is not None else [F.col(time_col)]
    ended = with_next(starts, keys, order, [time_col], "__vbucket", partitioned=True)
    return ended.select(
        *QUOTE_COLUMNS,
        F.col(time_col).alias("effective_date"),
        F.col("next_" + time_col).alias("end_date"),
        (~F.col("has_next")).alias("is_current"),
        *keep,
    )


def distinct_valid_quotes(raw: DataFrame) -> DataFrame:
    """Valid quotes of raw rows, one per (snapshot_id, id), as quote columns plus fetch time and id."""
    q = valid_raw(raw).dropDuplicates(["snapshot_id", "id"])
    return project(q, keep=("fetched_at", "snapshot_id")).withColumnRenamed("fetched_at", "effective_date")


def backfill(raw: DataFrame) -> DataFrame:
    """The history that merging every fetch in (fetched_at, snapshot_id) order would build.

    Input: raw quote rows. Valid quotes only; repeated deliveries of one fetch count once.
    """
    # Repeated deliveries of one fetch are identical rows and adjacent in the order, so a copy never
    # starts a version: no de-duplication shuffle is needed.
    quotes = project(valid_raw(raw), keep=("fetched_at", "snapshot_id"))
    return versions_from_quotes(
        quotes.withColumnRenamed("fetched_at", "effective_date"),
        order=[F.col("effective_date"), F.col("snapshot_id")],
    )


def repair(history: DataFrame) -> DataFrame:
    """Rebuild a valid history from a damaged one (appended merges, repeats, stale flags).

    Rows sharing (crypto_id, effective_date) collapse to the first by (price, market cap, volume,
    high, low, symbol, name) ascending, nulls first, NaN above numbers. Consecutive survivors with
    equal tracked values merge; ``end_date``/``is_current`` are recomputed. Repairing twice is a no-op.
    """
    order_fields = ["price_usd", "market_cap", "total_volume", "high_24h", "low_24h", "symbol", "name"]
    collapsed = history.groupBy("crypto_id", "effective_date").agg(
        F.min(F.struct(*order_fields)).alias("v")
    )
    quotes = collapsed.select("crypto_id", "effective_date", *[F.col("v." + c).alias(c) for c in order_fields])
    return versions_from_quotes(quotes.select(*QUOTE_COLUMNS, "effective_date"))


def append_delta(history: DataFrame, batch: DataFrame, batch_ts: dt.datetime) -> DataFrame:
    """The rows the original loader appended for one batch, reproduced as written.

    The batch is compared with every stored version (not only current ones) using plain ``!=``, so a
    null market cap never counts as a change; each changed pair closes its stored row again; every batch
    row is inserted, changed or not; current rows of keys without a changed pair are carried. The
    result is meant to be appended to the stored table, which keeps superseded rows current.
    """
    b = open_versions(batch, batch_ts)
    pairs = b.alias("b").join(history.alias("h"), "crypto_id")
    differs = (F.col("h.price_usd") != F.col("b.price_usd")) | (F.col("h.market_cap") != F.col("b.market_cap"))
    changed_pairs = pairs.filter(F.coalesce(differs, F.lit(False)))
    closed = changed_pairs.select(
        "crypto_id",
        *[F.col("h." + c).alias(c) for c in HISTORY_COLUMNS if c not in ("crypto_id", "end_date", "is_current")],
        _ts(batch_ts).alias("end_date"),
        F.lit(False).alias("is_current"),
    ).select(*HISTORY_COLUMNS)
    keys_changed = changed_pairs.select("crypto_id").distinct()
    carried = history.filter(F.col("is_current")).join(keys_changed, "crypto_id", "left_anti")
    return carried.select(*HISTORY_COLUMNS).unionByName(closed).unionByName(b.select(*HISTORY_COLUMNS))


# DuckDB statements for the one-job backfill, over any relation shaped like market_quotes.
def backfill_sql(source: str = "market_quotes") -> str:
    """DuckDB SQL building the versions of ``source``'s valid quotes."""
    return f"""
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, id) AS dup FROM {source}
                 WHERE current_price > 0 AND current_price < 'inf'::DOUBLE AND NOT isnan(current_price))
  WHERE dup = 1
), s AS (
  SELECT *, lag(current_price) OVER w AS pp, lag(market_cap) OVER w AS pc, row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY id ORDER BY fetched_at, snapshot_id)
), k AS (
  SELECT * FROM s
  WHERE rn = 1 OR current_price IS DISTINCT FROM pp OR market_cap IS DISTINCT FROM pc
)
SELECT id AS crypto_id, symbol, name, current_price AS price_usd, market_cap, total_volume, high_24h, low_24h,
       fetched_at AS effective_date,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, snapshot_id) AS end_date,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, snapshot_id) IS NULL AS is_current
FROM k
"""


BACKFILL_SQL = backfill_sql()

REPAIR_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY crypto_id, effective_date
                               ORDER BY price_usd NULLS FIRST, market_cap NULLS FIRST,
                                        total_volume NULLS FIRST, high_24h NULLS FIRST, low_24h NULLS FIRST,
                                        symbol NULLS FIRST, name NULLS FIRST) AS pick
  FROM price_history
), f AS (SELECT * FROM c WHERE pick = 1
), s AS (
  SELECT *, lag(price_usd) OVER w AS pp, lag(market_cap) OVER w AS pc, row_number() OVER w AS rn
  FROM f WINDOW w AS (PARTITION BY crypto_id ORDER BY effective_date)
), k AS (
  SELECT * FROM s WHERE rn = 1 OR price_usd IS DISTINCT FROM pp OR market_cap IS DISTINCT FROM pc
)
SELECT crypto_id, symbol, name, price_usd, market_cap, total_volume, high_24h, low_24h, effective_date,
       lead(effective_date) OVER (PARTITION BY crypto_id ORDER BY effective_date) AS end_date,
       lead(effective_date) OVER (PARTITION BY crypto_id ORDER BY effective_date) IS NULL AS is_current
FROM k
"""


# DuckDB statements for the standard merge: history from quotes fetched before 2025-05-15,
# batch of each id's latest valid quote fetched from then on, batch time 2025-05-31.
def _standard_inputs() -> str:
    from pricevault.operators.quotes import latest_batch_sql

    before = "(SELECT * FROM market_quotes WHERE fetched_at < TIMESTAMPTZ '2025-05-15 00:00:00+00')"
    after = "(SELECT * FROM market_quotes WHERE fetched_at >= TIMESTAMPTZ '2025-05-15 00:00:00+00')"
    return f"""H AS ({backfill_sql(before)}), B AS ({latest_batch_sql(after)}),
HC AS (SELECT * FROM H WHERE is_current),
M AS (SELECT b.crypto_id, b.price_usd AS new_price, b.market_cap AS new_market_cap,
             h.price_usd AS old_price, h.market_cap AS old_market_cap, h.effective_date AS old_effective_date
      FROM B b LEFT JOIN HC h USING (crypto_id)),
C AS (SELECT * FROM M WHERE old_effective_date IS NOT NULL
        AND (new_price IS DISTINCT FROM old_price OR new_market_cap IS DISTINCT FROM old_market_cap)),
K AS (SELECT DISTINCT crypto_id FROM C),
O AS (SELECT *, TIMESTAMPTZ '2025-05-31 00:00:00+00' AS effective_date, CAST(NULL AS TIMESTAMPTZ) AS end_date,
             true AS is_current FROM B)"""


_HIST_COLS = "crypto_id, symbol, name, price_usd, market_cap, total_volume, high_24h, low_24h"

SCD2_MATCH_SQL = f"WITH {_standard_inputs()} SELECT * FROM M"
SCD2_CHANGED_SQL = f"WITH {_standard_inputs()} SELECT * FROM C"
SCD2_CHANGED_KEYS_SQL = f"WITH {_standard_inputs()} SELECT * FROM K"
SCD2_OPEN_SQL = f"WITH {_standard_inputs()} SELECT * FROM O"
SCD2_CLOSE_SQL = f"""WITH {_standard_inputs()}
SELECT {_HIST_COLS}, effective_date, TIMESTAMPTZ '2025-05-31 00:00:00+00' AS end_date, false AS is_current
FROM HC WHERE crypto_id IN (SELECT crypto_id FROM K)"""
SCD2_CARRY_FORWARD_SQL = f"""WITH {_standard_inputs()}
SELECT * FROM HC WHERE crypto_id NOT IN (SELECT crypto_id FROM K)"""
SCD2_MERGE_SQL = f"""WITH {_standard_inputs()}
SELECT * FROM H WHERE NOT is_current
UNION ALL SELECT * FROM HC WHERE crypto_id NOT IN (SELECT crypto_id FROM K)
UNION ALL SELECT {_HIST_COLS}, effective_date, TIMESTAMPTZ '2025-05-31 00:00:00+00', false
          FROM HC WHERE crypto_id IN (SELECT crypto_id FROM K)
UNION ALL SELECT * FROM O WHERE crypto_id IN (SELECT crypto_id FROM K)
                            OR crypto_id NOT IN (SELECT crypto_id FROM HC)"""


def _initial_sql() -> str:
    from pricevault.operators.quotes import latest_batch_sql

    return f"""SELECT *, TIMESTAMPTZ '2025-05-31 00:00:00+00' AS effective_date,
       CAST(NULL AS TIMESTAMPTZ) AS end_date, true AS is_current FROM ({latest_batch_sql("market_quotes")})"""


SCD2_INITIAL_SQL = _initial_sql()

SCD2_APPEND_DELTA_SQL = f"""WITH {_standard_inputs()},
P AS (SELECT h.* FROM O b JOIN price_history h USING (crypto_id)
      WHERE coalesce(h.price_usd <> b.price_usd OR h.market_cap <> b.market_cap, false))
SELECT * FROM price_history WHERE is_current AND crypto_id NOT IN (SELECT crypto_id FROM P)
UNION ALL SELECT {_HIST_COLS}, effective_date, TIMESTAMPTZ '2025-05-31 00:00:00+00', false FROM P
UNION ALL SELECT * FROM O"""

SCD2_RUN_COUNTS_SQL = f"""WITH {_standard_inputs()},
RAW AS (SELECT * FROM market_quotes WHERE fetched_at >= TIMESTAMPTZ '2025-05-15 00:00:00+00'),
MG AS ({SCD2_MERGE_SQL})
SELECT (SELECT count(*) FROM RAW) AS raw_rows,
       (SELECT count(*) FROM RAW WHERE current_price > 0 AND current_price < 'inf'::DOUBLE
                                   AND NOT isnan(current_price)) AS valid_rows,
       (SELECT count(*) FROM B) AS batch_rows, (SELECT count(*) FROM K) AS changed_keys,
       (SELECT count(*) FROM B WHERE crypto_id NOT IN (SELECT crypto_id FROM HC)) AS new_keys,
       (SELECT count(*) FROM MG) AS history_rows"""

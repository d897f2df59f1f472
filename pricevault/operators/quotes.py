"""Quote cleaning: project raw rows to quotes, stamp a batch time, split valid from rejected."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.functions.calendar import utc_date
from pricevault.functions.prices import is_valid_price, valid_price_filter, rejection_reason
from pricevault.schemas import QUOTE_COLUMNS

# Raw column -> quote column for the eight kept columns.
_PROJECTION = [
    ("id", "crypto_id"),
    ("symbol", "symbol"),
    ("name", "name"),
    ("current_price", "price_usd"),
    ("market_cap", "market_cap"),
    ("total_volume", "total_volume"),
    ("high_24h", "high_24h"),
    ("low_24h", "low_24h"),
]


def quote_columns() -> list[Column]:
    """The eight quote columns as expressions over raw columns."""
    return [F.col(src).alias(dst) for src, dst in _PROJECTION]


def project(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the eight quote columns of each raw row (``id`` -> ``crypto_id``, ``current_price`` ->
    ``price_usd``), values unchanged; ``keep`` names extra raw columns to carry in front."""
    return raw.select(*[F.col(c) for c in keep], *quote_columns())


def stamp(quotes: DataFrame, batch_ts: dt.datetime, column: str = "effective_date") -> DataFrame:
    """Stamp every quote with the run's single batch time (one literal, never a per-row clock)."""
    return quotes.withColumn(column, F.lit(batch_ts).cast("timestamp"))


def valid(df: DataFrame, price: str = "price_usd") -> DataFrame:
    """Rows whose price is present, finite and above zero."""
    return df.filter(valid_price_filter(price))


def rejected(df: DataFrame, price: str = "price_usd") -> DataFrame:
    """The exact complement of :func:`valid`, with the reason of each rejection."""
    return df.filter(~is_valid_price(price)).withColumn("reason", rejection_reason(price))


def valid_raw(raw: DataFrame) -> DataFrame:
    """Raw rows with a usable ``current_price``."""
    return raw.filter(valid_price_filter("current_price"))


def distinct_deliveries(raw: DataFrame) -> DataFrame:
    """One row per (snapshot_id, id): repeated deliveries of an asset within a fetch are copies."""
    return raw.dropDuplicates(["snapshot_id", "id"])


def latest_per_id(raw: DataFrame) -> DataFrame:
    """Per id, its quote with the greatest fetched_at, then highest snapshot_id.

    An aggregate, not a window: ``max_by`` is combined map-side, so a hot id ships one row per task.
    """
    cols = [c for c in raw.columns if c != "id"]
    packed = F.max_by(F.struct(*cols), F.struct("fetched_at", "snapshot_id")).alias("q")
    return raw.groupBy("id").agg(packed).select("id", "q.*").select(*raw.columns)


def batch_of_latest(raw: DataFrame) -> DataFrame:
    """A quote batch: per id its latest valid quote, as the eight quote columns."""
    return project(latest_per_id(valid_raw(raw))).select(*QUOTE_COLUMNS)


def rejection_summary(raw: DataFrame) -> DataFrame:
    """Per UTC date of fetch and reason: rejected rows, all rows of the date and their share."""
    day = raw.select(utc_date("fetched_at").alias("snapshot_date"), rejection_reason("current_price").alias("reason"))
    per_reason = day.groupBy("snapshot_date", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    totals = per_reason.groupBy("snapshot_date").agg(F.sum("rejected").alias("total"))
    return (
        per_reason.filter(F.col("reason").isNotNull())
        .join(totals, "snapshot_date")
        .select(
            "snapshot_date",
            "reason",
            "rejected",
            F.col("total").cast("long").alias("total"),
            (F.col("rejected") / F.col("total")).alias("share"),
        )
    )


# DuckDB statements (tables as views) of what these jobs return.
_VALID = "current_price > 0 AND current_price < 'inf'::DOUBLE AND NOT isnan(current_price)"

QUOTES_PROJECT_SQL = """
SELECT id AS crypto_id, symbol, name, current_price AS price_usd, market_cap, total_volume, high_24h, low_24h
FROM market_quotes
"""

QUOTES_STAMP_SQL = """
SELECT id AS crypto_id, symbol, name, current_price AS price_usd, market_cap, total_volume, high_24h, low_24h,
       TIMESTAMPTZ '2025-05-31 00:00:00+00' AS effective_date
FROM market_quotes
"""

QUOTES_VALID_SQL = f"""
SELECT id AS crypto_id, symbol, name, current_price AS price_usd, market_cap, total_volume, high_24h, low_24h
FROM market_quotes WHERE {_VALID}
"""

QUOTES_REJECTED_SQL = f"""
SELECT snapshot_id, id AS crypto_id, symbol, name, current_price AS price_usd, market_cap, total_volume,
       high_24h, low_24h,
       CASE WHEN current_price IS NULL THEN 'null' WHEN isnan(current_price) THEN 'nan'
            WHEN isinf(current_price) THEN 'infinite' WHEN current_price = 0 THEN 'zero'
            ELSE 'negative' END AS reason
FROM market_quotes WHERE NOT coalesce({_VALID}, false)
"""

REJECTION_REASONS_SQL = f"""
WITH r AS ({QUOTES_REJECTED_SQL.replace("SELECT snapshot_id,", "SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS d, snapshot_id,")}),
t AS (SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS d, count(*) AS total FROM market_quotes GROUP BY 1)
SELECT r.d AS snapshot_date, reason, count(*) AS rejected, max(t.total) AS total, count(*) / max(t.total) AS share
FROM r JOIN t USING (d) GROUP BY r.d, reason
"""

# Per id, its latest valid quote: the batch of a load.
def latest_batch_sql(source: str) -> str:
    """DuckDB SQL for the batch of each id's latest valid quote over ``source`` (a relation)."""
    return f"""
SELECT crypto_id, symbol, name, price_usd, market_cap, total_volume, high_24h, low_24h FROM (
  SELECT id AS crypto_id, symbol, name, current_price AS price_usd, market_cap, total_volume, high_24h, low_24h,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
  FROM {source} WHERE {_VALID}) WHERE rn = 1
"""

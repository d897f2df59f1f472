"""Streaming jobs over raw quote rows: quarantine split, latest prices, daily OHLC, hourly counts and
watermarked hourly windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.functions.calendar import utc_date
from pricevault.functions.prices import is_valid_price, valid_price_filter
from pricevault.operators import quotes
from pricevault.streaming.sinks import run_to_end, write_epoch


def quarantine_split(quotes_stream: DataFrame, clean_path: str, quarantine_path: str, checkpoint_root: str) -> None:
    """Send every streamed row to exactly one sink: clean (usable price) or quarantine (with reason).

    Each sink is a Parquet file sink with its own checkpoint; the file sink's commit log makes each
    exactly-once across restarts.
    """
    projected = quotes.project(quotes_stream, keep=("snapshot_id",))
    clean = projected.filter(valid_price_filter("price_usd"))
    rejected = quotes.rejected(projected)
    run_to_end(clean.writeStream.format("parquet").option("path", clean_path)
               .option("checkpointLocation", f"{checkpoint_root}/clean"))
    run_to_end(rejected.writeStream.format("parquet").option("path", quarantine_path)
               .option("checkpointLocation", f"{checkpoint_root}/quarantine"))


def _updates_to_epochs(agg: DataFrame, result_root: str, checkpoint: str) -> None:
    """Run an aggregation in update mode; each micro-batch writes only the rows it changed as a new
    epoch (rewriting the same epoch on a retry). Read the result with
    :func:`~pricevault.streaming.sinks.read_upserts`."""
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_epoch(df, result_root, bid))
        .option("checkpointLocation", checkpoint)
    )
    run_to_end(writer)


def latest_prices(quotes_stream: DataFrame, result_root: str, checkpoint: str) -> None:
    """Keep each asset's latest valid quote; a late row wins only if it is later in (fetched_at,
    snapshot_id). The state holds one row per asset."""
    agg = (
        quotes_stream.filter(valid_price_filter("current_price"))
        .groupBy(F.col("id").alias("crypto_id"))
        .agg(
            F.max_by(
                F.struct(
                    F.col("current_price").alias("price_usd"), "market_cap", "fetched_at", "snapshot_id"
                ),
                F.struct("fetched_at", "snapshot_id"),
            ).alias("q")
        )
        .select("crypto_id", "q.price_usd", "q.market_cap", "q.fetched_at", "q.snapshot_id")
    )
    _updates_to_epochs(agg, result_root, checkpoint)


def daily_ohlc(quotes_stream: DataFrame, result_root: str, checkpoint: str) -> None:
    """Daily open/high/low/close per asset; repeated deliveries count once across micro-batches
    (streaming de-duplication on (snapshot_id, id)), late rows count in their own day."""
    q = quotes_stream.filter(valid_price_filter("current_price")).dropDuplicates(["snapshot_id", "id"])
    order = F.struct("fetched_at", "snapshot_id")
    agg = q.groupBy(F.col("id").alias("crypto_id"), utc_date("fetched_at").alias("snapshot_date")).agg(
        F.min_by("current_price", order).alias("open"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
        F.max_by("current_price", order).alias("close"),
        F.count(F.lit(1)).alias("quotes"),
    )
    _updates_to_epochs(agg, result_root, checkpoint)


def hourly_quote_counts(quotes_stream: DataFrame, result_root: str, checkpoint: str) -> None:
    """Rows and valid rows per asset and UTC hour of fetch time, late rows included."""
    agg = quotes_stream.groupBy(F.col("id").alias("crypto_id"), F.window("fetched_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_if(is_valid_price("current_price")).alias("valid_quotes"),
    ).select("crypto_id", F.col("window.start").alias("window_start"), "quotes", "valid_quotes")
    _updates_to_epochs(agg, result_root, checkpoint)


def watermarked_hourly_windows(quotes_stream: DataFrame, out_path: str, checkpoint: str, delay: str = "2 hours") -> None:
    """Hourly windows per asset finalised once the fetch-time watermark passes their end.

    Rows later than the watermark are dropped; a window is written once, in append mode, to a Parquet
    file sink, and its state is then released.
    """
    agg = (
        quotes_stream.withWatermark("fetched_at", delay)
        .groupBy(F.col("id").alias("crypto_id"), F.window("fetched_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("quotes"), F.count_if(is_valid_price("current_price")).alias("valid_quotes"))
        .select("crypto_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "quotes", "valid_quotes")
    )
    run_to_end(agg.writeStream.outputMode("append").format("parquet").option("path", out_path)
               .option("checkpointLocation", checkpoint))


# DuckDB statements for the final results over a whole table.
STREAM_LATEST_PRICES_SQL = """
SELECT id AS crypto_id, arg_max(current_price, (fetched_at, snapshot_id)) AS price_usd,
       arg_max(market_cap, (fetched_at, snapshot_id)) AS market_cap, max(fetched_at) AS fetched_at,
       arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id
FROM market_quotes WHERE current_price > 0 AND current_price < 'inf'::DOUBLE AND NOT isnan(current_price)
GROUP BY id
"""

STREAM_HOURLY_COUNTS_SQL = """
SELECT id AS crypto_id, time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, count(*) AS quotes,
       count(*) FILTER (WHERE current_price > 0 AND current_price < 'inf'::DOUBLE AND NOT isnan(current_price))
         AS valid_quotes
FROM market_quotes GROUP BY 1, 2
"""

def _feed_parse_sql() -> str:
    from pricevault.sources.feed import FEED_PARSE_SQL

    return f"SELECT page_id, fetched_at, id, current_price, market_cap, last_updated FROM ({FEED_PARSE_SQL})"


STREAM_FEED_PARSE_SQL = _feed_parse_sql()


# Keys of the update-mode results, for reading them back.
LATEST_PRICES_KEYS = ["crypto_id"]
DAILY_OHLC_KEYS = ["crypto_id", "snapshot_date"]
HOURLY_COUNTS_KEYS = ["crypto_id", "window_start"]

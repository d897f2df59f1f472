"""Loads at their own place in time: batches that were missed can follow newer ones.

A batch stands for its batch time, whenever it is loaded. The history keeps the quotes of its batches, so that a late
one changes only the versions around it, and any order of loads gives the history of loading in time order. (The daily
load of :mod:`~pricevault.plans.daily_load` keeps versions only and refuses late batches.)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricevault.functions.calendar import utc_date
from pricevault.operators import quality, quotes
from pricevault.schemas import HISTORY_COLUMNS, QUOTE_COLUMNS
from pricevault.sources.growing_history import fold_quotes, newest_epoch, read_folded


def load_batch(spark: SparkSession, raw: DataFrame, root: str, batch_ts: dt.datetime, max_duplicate_keys: int = 0) -> None:
    """Load raw quotes as one batch, also behind newer ones. Loading a batch again changes nothing.

    A batch that fails its gates, or would repeat a version key, raises a ``GateError`` and leaves the history as it was.
    """
    batch = quotes.batch_of_latest(raw)
    quality.enforce_batch_gates(batch, max_duplicate_keys)
    _load(spark, quotes.stamp(batch, batch_ts), root)


def _load(spark: SparkSession, stamped: DataFrame, root: str) -> None:
    newest = newest_epoch(spark, root)
    rows = stamped.select(*QUOTE_COLUMNS, "effective_date", F.lit(0).cast("long").alias("snapshot_id"))
    fold_quotes(spark, root, rows, 0 if newest is None else newest + 1, unique_keys=True)


def batches_of_log(runs: DataFrame) -> DataFrame:
    """Each batch time of the run log, and whether a run ``committed`` it."""
    return runs.groupBy("batch_ts").agg(F.max(F.col("status") == "success").alias("committed"))


def quotes_by_batch(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """What each batch loads: per asset its latest valid quote since the batch before, stamped with the batch time.

    Quotes meet the batch times of their UTC day and the first one after it, not all of them. The window over days
    holds one row for each day of the calendar. Quotes after the last batch time belong to none.
    """
    valid = quotes.valid_raw(raw).withColumn("day", utc_date("fetched_at"))
    by_day = batches.groupBy(utc_date("batch_ts").alias("day")).agg(F.array_sort(F.collect_set("batch_ts")).alias("times"))
    days = valid.select("day").union(by_day.select("day")).distinct().join(by_day, "day", "left")
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    next_time = F.last(F.col("times")[0], ignorenulls=True).over(later)
    choices = days.select("day", F.array_compact(F.concat(F.coalesce("times", F.array().cast("array<timestamp>")), F.array(next_time))).alias("choices"))
    chosen = F.array_min(F.filter("choices", lambda t: t >= F.col("fetched_at")))
    loaded = valid.join(choices, "day").withColumn("effective_date", chosen).filter(F.col("effective_date").isNotNull())
    newest = F.max_by(F.struct(*quotes.quote_columns()), F.struct("fetched_at", "snapshot_id")).alias("q")
    return loaded.groupBy("id", "effective_date").agg(newest).select("q.*", "effective_date")


def catch_up(spark: SparkSession, raw: DataFrame, runs: DataFrame, root: str) -> DataFrame:
    """Build the history of all committed batches of a run log, then load the missed ones into it.

    Returns the corrected history; ``recovered`` marks versions that start with a missed batch. Each of the two steps
    is published as a whole, after its version keys were checked.
    """
    batches = batches_of_log(runs)
    rows = quotes_by_batch(raw, batches).join(batches.withColumnRenamed("batch_ts", "effective_date"), "effective_date")
    for committed in (True, False):
        _load(spark, rows.filter(F.col("committed") == committed), root)
    missed = batches.select(F.col("batch_ts").alias("effective_date"), (~F.col("committed")).alias("recovered"))
    return read_folded(spark, root).join(missed, "effective_date").select(*HISTORY_COLUMNS, "recovered")


CATCH_UP_SQL = """
WITH b AS (SELECT batch_ts, bool_or(status = 'success') AS committed FROM load_runs GROUP BY batch_ts),
q AS (SELECT m.*, b.batch_ts, b.committed FROM market_quotes m ASOF JOIN b ON m.fetched_at <= b.batch_ts
      WHERE current_price > 0 AND current_price < 'inf'::DOUBLE AND NOT isnan(current_price)),
l AS (SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY id, batch_ts ORDER BY fetched_at DESC, snapshot_id DESC) = 1),
s AS (SELECT *, lag(current_price) OVER w AS pp, lag(market_cap) OVER w AS pc, row_number() OVER w AS rn
      FROM l WINDOW w AS (PARTITION BY id ORDER BY batch_ts)),
k AS (SELECT * FROM s WHERE rn = 1 OR current_price IS DISTINCT FROM pp OR market_cap IS DISTINCT FROM pc)
SELECT id AS crypto_id, symbol, name, current_price AS price_usd, market_cap, total_volume, high_24h, low_24h,
       batch_ts AS effective_date, lead(batch_ts) OVER v AS end_date, lead(batch_ts) OVER v IS NULL AS is_current,
       NOT committed AS recovered
FROM k WINDOW v AS (PARTITION BY id ORDER BY batch_ts)
"""

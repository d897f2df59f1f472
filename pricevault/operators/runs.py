"""Operations over the load run log and the daily batch calendar: replay guard, restart list,
daily run summary and the per-day load decision."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricevault.functions.calendar import seconds_between, utc_date
from pricevault.functions.prices import valid_price_filter
from pricevault.operators.sequence import with_position, with_prior_max


def _run_order():
    """Run order: start time, then run id."""
    return F.struct("started_at", "run_id")


def batch_admission(runs: DataFrame) -> DataFrame:
    """Classify each run's batch time: 'replay' (committed by an earlier run), 'new' (later than every
    batch committed by earlier runs) or 'late' (older than the newest commit: needs a rebuild).

    Runs are ordered by (started_at, run_id). The newest earlier commit is a bucketed running max
    (one bucket per UTC day of start); the first commit of each batch time is an aggregate joined back.
    """
    first_commit = (
        runs.filter(F.col("status") == "success")
        .groupBy("batch_ts")
        .agg(F.min(_run_order()).alias("first_commit"))
    )
    with_max = with_prior_max(
        runs,
        [F.col("started_at"), F.col("run_id")],
        F.when(F.col("status") == "success", F.col("batch_ts")),
        utc_date("started_at"),
        "newest_commit",
    )
    j = with_max.join(first_commit, "batch_ts", "left")
    admission = (
        F.when(F.col("first_commit") < _run_order(), F.lit("replay"))
        .when(F.col("newest_commit").isNull() | (F.col("batch_ts") > F.col("newest_commit")), F.lit("new"))
        .otherwise(F.lit("late"))
    )
    return j.select("run_id", "batch_ts", "status", admission.alias("admission"))


def restart_pending_batches(runs: DataFrame) -> DataFrame:
    """Batch times with no successful run and at least one failed or stopped run, in run order.

    ``needs_rebuild`` marks a batch older than the newest committed one (it cannot simply be merged).
    """
    per_batch = runs.groupBy("batch_ts").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status").isin("failed", "running")).alias("open_runs"),
        F.max_by(F.struct("status", "failed_stage"), _run_order()).alias("last"),
    )
    newest_commit = runs.filter(F.col("status") == "success").select(F.max("batch_ts")).scalar()
    pending = per_batch.filter((F.col("successes") == 0) & (F.col("open_runs") > 0)).select(
        "batch_ts",
        "attempts",
        F.col("last.status").alias("last_status"),
        F.col("last.failed_stage").alias("last_stage"),
        F.coalesce(F.col("batch_ts") < newest_commit, F.lit(False)).alias("needs_rebuild"),
    )
    return with_position(pending, [F.col("batch_ts").asc()], "run_order").select(
        "batch_ts", "attempts", "last_status", "last_stage", "needs_rebuild", "run_order"
    )


def load_run_summary(runs: DataFrame) -> DataFrame:
    """Per UTC day of start: runs by outcome, mean/max duration of finished runs, retried batches."""
    per_batch = runs.groupBy("batch_ts").agg(F.count(F.lit(1)).alias("batch_runs"))
    secs = F.when(F.col("finished_at").isNotNull(), seconds_between("started_at", "finished_at"))
    return (
        runs.join(per_batch, "batch_ts")
        .groupBy(utc_date("started_at").alias("run_date"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("status") == "success").alias("successes"),
            F.count_if(F.col("status") == "failed").alias("failures"),
            F.count_if(F.col("status") == "running").alias("stopped"),
            F.avg(secs).alias("avg_seconds"),
            F.max(secs).alias("max_seconds"),
            F.count_distinct(F.when(F.col("batch_runs") > 1, F.col("batch_ts"))).alias("retried"),
        )
    )


def load_decisions(spark: SparkSession, raw: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per UTC day of a calendar: distinct valid quotes fetched that day, those fetched before it,
    and the load action: 'skip' (nothing to load), 'initial' (no history yet) or 'merge'."""
    per_day = (
        raw.filter(valid_price_filter("current_price"))
        .select("snapshot_id", "id", utc_date("fetched_at").alias("batch_date"))
        .dropDuplicates(["snapshot_id", "id"])
        .groupBy("batch_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    before_first = per_day.filter(F.col("batch_date") < F.lit(first_day)).select(F.sum("n")).scalar()
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))).alias("batch_date")
    )
    cal = days.join(per_day, "batch_date", "left").select("batch_date", F.coalesce("n", F.lit(0)).alias("batch_rows"))
    # One row per calendar day: a running sum over a bounded calendar, not over the quotes.
    w = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.coalesce(F.sum("batch_rows").over(w), F.lit(0)) + F.coalesce(before_first, F.lit(0))
    return cal.select(
        "batch_date",
        F.col("batch_rows").cast("long").alias("batch_rows"),
        prior.cast("long").alias("prior_rows"),
    ).withColumn(
        "action",
        F.when(F.col("batch_rows") == 0, F.lit("skip"))
        .when(F.col("prior_rows") == 0, F.lit("initial"))
        .otherwise(F.lit("merge")),
    )


BATCH_ADMISSION_SQL = """
WITH r AS (SELECT * FROM load_runs)
SELECT a.run_id, a.batch_ts, a.status,
  CASE WHEN EXISTS (SELECT 1 FROM r b WHERE b.status = 'success' AND b.batch_ts = a.batch_ts
                    AND (b.started_at < a.started_at OR (b.started_at = a.started_at AND b.run_id < a.run_id)))
         THEN 'replay'
       WHEN coalesce(a.batch_ts > (SELECT max(b.batch_ts) FROM r b WHERE b.status = 'success'
                    AND (b.started_at < a.started_at OR (b.started_at = a.started_at AND b.run_id < a.run_id))), true)
         THEN 'new'
       ELSE 'late' END AS admission
FROM r a
"""

RESTART_PENDING_SQL = """
WITH b AS (
  SELECT batch_ts, count(*) AS attempts,
         count(*) FILTER (WHERE status = 'success') AS successes,
         count(*) FILTER (WHERE status IN ('failed', 'running')) AS open_runs,
         arg_max(status, (started_at, run_id)) AS last_status,
         arg_max(failed_stage, (started_at, run_id)) AS last_stage
  FROM load_runs GROUP BY batch_ts
), p AS (SELECT * FROM b WHERE successes = 0 AND open_runs > 0)
SELECT batch_ts, attempts, last_status, last_stage,
       coalesce(batch_ts < (SELECT max(batch_ts) FROM load_runs WHERE status = 'success'), false) AS needs_rebuild,
       row_number() OVER (ORDER BY batch_ts) AS run_order
FROM p
"""

LOAD_RUN_SUMMARY_SQL = """
WITH n AS (SELECT batch_ts, count(*) AS batch_runs FROM load_runs GROUP BY batch_ts),
r AS (SELECT l.*, n.batch_runs,
             CASE WHEN finished_at IS NOT NULL
                  THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0 END AS secs
      FROM load_runs l JOIN n USING (batch_ts))
SELECT CAST(timezone('UTC', started_at) AS DATE) AS run_date, count(*) AS runs,
       count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status = 'failed') AS failures,
       count(*) FILTER (WHERE status = 'running') AS stopped,
       avg(secs) AS avg_seconds, max(secs) AS max_seconds,
       count(DISTINCT batch_ts) FILTER (WHERE batch_runs > 1) AS retried
FROM r GROUP BY 1
"""

LOAD_DECISIONS_SQL = """
WITH v AS (
  SELECT DISTINCT snapshot_id, id, CAST(timezone('UTC', fetched_at) AS DATE) AS d FROM market_quotes
  WHERE current_price > 0 AND current_price < 'inf'::DOUBLE AND NOT isnan(current_price)
), cal AS (SELECT CAST(x AS DATE) AS batch_date FROM range(DATE '2025-03-01', DATE '2025-05-31', INTERVAL 1 DAY) t(x)),
c AS (SELECT batch_date, (SELECT count(*) FROM v WHERE d = batch_date) AS batch_rows,
             (SELECT count(*) FROM v WHERE d < batch_date) AS prior_rows FROM cal)
SELECT batch_date, batch_rows, prior_rows,
       CASE WHEN batch_rows = 0 THEN 'skip' WHEN prior_rows = 0 THEN 'initial' ELSE 'merge' END AS action
FROM c
"""

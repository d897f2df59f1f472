"""Replay: apply the daily merge to a growing history, one group of fetches after another in time order, as a
relaunched daily job would. The quotes are stored by step first, so each step reads its own quotes and the versions
they can change, not the whole table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.operators.quotes import project, valid_raw
from pricevault.sources.growing_history import fold_quotes, read_folded
from pricevault.sources.tables import work_dir


def replay_fetches(spark: SparkSession, raw: DataFrame, step: str = "week") -> DataFrame:
    """Fold every fetch of ``raw`` into an initially empty history, ``step`` (a ``date_trunc`` unit of
    fetch time) at a time. The result equals the one-job :func:`~pricevault.operators.scd2.backfill`.

    The loop runs over the calendar of steps (bounded by the time span, not the data volume); each
    step is a distributed job.
    """
    root = work_dir(spark, "replay")
    quotes = project(valid_raw(raw), keep=("fetched_at", "snapshot_id")).withColumnRenamed("fetched_at", "effective_date")
    by_step = quotes.withColumn("step", F.unix_date(F.date_trunc(step, "effective_date").cast("date")))
    by_step.repartitionByRange("effective_date").write.partitionBy("step").parquet(f"{root}/steps")
    stored = spark.read.schema(by_step.schema).parquet(f"{root}/steps")
    for k, (first_day,) in enumerate(stored.select("step").distinct().orderBy("step").collect()):
        fold_quotes(spark, f"{root}/history", stored.filter(F.col("step") == first_day), k)
    return read_folded(spark, f"{root}/history")

"""A stored price history that takes in quotes step by step, in any order, at a cost that doesn't grow with it.

Each step ("epoch") writes folders of its own under ``root`` and reads earlier ones:

* ``quotes``: its quotes, by UTC day of their time;
* ``closed``: changes to closed versions, by UTC day of their end. ``copies`` is 1 for a new row and -1 for one that
  no longer holds; rows that add up to nothing are gone;
* ``current``: the open version of every asset. It is written last, and an epoch counts once it is there.

New quotes can only alter versions that hold at or after an asset's earliest new quote. What held just before stands
for all quotes up to then, so a step reads stored quotes and closed versions from that day on, and nothing older.
A step that stopped is run again under the same number and replaces what it left behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricevault.functions.calendar import utc_date
from pricevault.operators import quality, scd2
from pricevault.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA, QUOTE_COLUMNS, QUOTE_SCHEMA
from pricevault.sources.tables import _is_missing_path, reliable_checkpoint

_EPOCH = T.StructField("epoch", T.LongType())
_DAY = T.StructField("day", T.DateType())
QUOTES = T.StructType([*QUOTE_SCHEMA.fields, T.StructField("effective_date", T.TimestampType()), T.StructField("snapshot_id", T.LongType()), _DAY, _EPOCH])
CLOSED = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("copies", T.LongType()), _DAY, _EPOCH])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def _write(rows: DataFrame, path: str, epoch: int, *sort: str) -> None:
    """Write an epoch's rows by day; tasks get ranges of time, so that a day or an asset never hangs on one of them."""
    rows.repartitionByRange(*sort).sortWithinPartitions("day", "crypto_id").write.mode("overwrite").partitionBy("day").parquet(f"{path}/epoch={epoch}")


def newest_epoch(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The last finished epoch (of those before ``before``), found by listing folders."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(f"{root}/current")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    epochs = [f.getPath() for f in files.listStatus(folder) if files.exists(hadoop.Path(f.getPath(), "_SUCCESS"))]
    numbers = [int(p.getName().removeprefix("epoch=")) for p in epochs]
    return max((n for n in numbers if before is None or n < before), default=None)


def open_versions(spark: SparkSession, root: str, epoch: int | None) -> DataFrame:
    """The open version of every asset after ``epoch``."""
    if epoch is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/current/epoch={epoch}")


def quotes_since(spark: SparkSession, root: str, day: dt.date, epoch: int) -> DataFrame:
    """Quotes stored up to and with ``epoch`` from a day on; only the folders of these days are read."""
    return _read(spark, f"{root}/quotes", QUOTES).filter((F.col("day") >= F.lit(day)) & (F.col("epoch") <= epoch))


def closed_since(spark: SparkSession, root: str, day: dt.date | None, epoch: int) -> DataFrame:
    """Closed versions after ``epoch`` that ended on or after a day (None: all of them)."""
    changes = _read(spark, f"{root}/closed", CLOSED).filter(F.col("epoch") <= epoch)
    if day is not None:
        changes = changes.filter(F.col("day") >= F.lit(day))
    left = changes.groupBy(*HISTORY_COLUMNS).agg(F.sum("copies").alias("copies")).filter("copies > 0")
    return left.select(*HISTORY_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("col")


def fold_quotes(spark: SparkSession, root: str, quotes: DataFrame, epoch: int, unique_keys: bool = False) -> None:
    """Take quotes into the history under ``root`` as one epoch; epochs are numbered upwards.

    ``quotes`` has the eight quote columns, ``effective_date`` and ``snapshot_id``, which orders quotes of the same
    time. Quotes that are already stored change nothing. ``unique_keys`` refuses, with a ``GateError`` and before
    anything is published, a step after which an asset has two versions with the same start.
    """
    _write(quotes.select(*QUOTE_COLUMNS, "effective_date", "snapshot_id", utc_date("effective_date").alias("day")), f"{root}/quotes", epoch, "effective_date")
    new = _read(spark, f"{root}/quotes", QUOTES).filter(F.col("epoch") == epoch)
    touched = reliable_checkpoint(new.groupBy("crypto_id").agg(F.min("effective_date").alias("t0")))
    first = touched.agg(F.min(utc_date("t0"))).first()[0]
    if first is None:
        return

    current = open_versions(spark, root, newest_epoch(spark, root, before=epoch))
    closed = closed_since(spark, root, first, epoch - 1).join(touched, "crypto_id").filter(F.col("end_date") >= F.col("t0"))
    closed = reliable_checkpoint(closed)
    held = closed.unionByName(current.join(touched, "crypto_id")).filter(F.col("effective_date") < F.col("t0"))
    later = quotes_since(spark, root, first, epoch).join(touched, "crypto_id").filter(F.col("effective_date") >= F.col("t0"))
    columns = [*QUOTE_COLUMNS, "effective_date", "snapshot_id"]
    sequence = held.withColumn("snapshot_id", F.lit(None).cast("long")).select(*columns).unionByName(later.select(*columns))
    rebuilt = reliable_checkpoint(scd2.versions_from_quotes(sequence, order=[F.col("effective_date"), F.col("snapshot_id")]))
    if unique_keys:
        quality.enforce_version_keys(rebuilt)

    gone = closed.select(*HISTORY_COLUMNS, F.lit(-1).alias("copies"))
    come = rebuilt.filter(~F.col("is_current")).select(*HISTORY_COLUMNS, F.lit(1).alias("copies"))
    changes = gone.unionByName(come).groupBy(*HISTORY_COLUMNS).agg(F.sum("copies").alias("copies")).filter("copies != 0")
    _write(changes.withColumn("day", utc_date("end_date")), f"{root}/closed", epoch, "end_date")
    open_now = current.join(touched, "crypto_id", "left_anti").unionByName(rebuilt.filter("is_current"))
    open_now.write.mode("overwrite").parquet(f"{root}/current/epoch={epoch}")


def read_folded(spark: SparkSession, root: str) -> DataFrame:
    """The whole history after the last finished epoch."""
    epoch = newest_epoch(spark, root)
    current = open_versions(spark, root, epoch)
    return current if epoch is None else closed_since(spark, root, None, epoch).unionByName(current)

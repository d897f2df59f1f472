"""A versioned history table on plain Parquet, for a single writer.

Each committed batch writes one folder ``<root>/batch=<batch micros>/`` holding the rows it closed and
every current row after it, split into ``is_current=true|false`` folders. The table is the closed rows
of all batch folders plus the current rows of the newest one. Closed history is never rewritten, a
batch becomes visible only when its write commits (Spark moves files into place at job commit), and a
failed run leaves the previous state readable.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricevault.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from pricevault.sources.tables import _is_missing_path, empty_history

_STORE_SCHEMA = T.StructType(list(HISTORY_SCHEMA.fields) + [T.StructField("batch", T.LongType())])

_COMMIT_SCHEMA = "batch long, attempt string, closed_rows long"


class LateBatchError(ValueError):
    """The batch time is older than the newest committed batch: rebuild instead of merging."""


def batch_key(batch_ts: dt.datetime) -> int:
    """Folder key of a batch time: microseconds since the epoch."""
    if batch_ts.tzinfo is None:
        batch_ts = batch_ts.replace(tzinfo=dt.timezone.utc)
    delta = batch_ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _commits(spark: SparkSession, root: str) -> dict[int, tuple[str, int]]:
    """The attempt that was committed for each batch, and its closed rows: one small row for each load."""
    try:
        rows = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{root.rstrip('/')}/commits").collect()
    except AnalysisException as err:
        if _is_missing_path(err):
            return {}
        raise
    return {r["batch"]: (r["attempt"], r["closed_rows"]) for r in sorted(rows, reverse=True)}


def count_closed(spark: SparkSession, root: str) -> int:
    """Closed rows of the whole history, from the commit table alone."""
    return sum(closed for _, closed in _commits(spark, root).values())


def _raw(spark: SparkSession, root: str) -> DataFrame | None:
    """Rows of committed attempts only, so a load that stopped while writing leaves nothing to read."""
    base = root.rstrip("/")
    paths = [f"{base}/batch={b}/attempt={a}" for b, (a, _) in _commits(spark, root).items()]
    if not paths:
        return None
    return spark.read.schema(_STORE_SCHEMA).option("basePath", base).parquet(*paths)


def newest_batch(spark: SparkSession, root: str) -> int | None:
    """Key of the newest committed batch, or None for an empty store (reads partition values only)."""
    df = _raw(spark, root)
    if df is None:
        return None
    return df.select(F.max("batch")).first()[0]


def committed_batches(spark: SparkSession, root: str) -> DataFrame:
    """The committed batch keys, one row each."""
    df = _raw(spark, root)
    if df is None:
        return spark.createDataFrame([], "batch bigint")
    return df.select("batch").distinct()


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The whole history: closed rows of every batch plus the newest batch's current rows."""
    df = _raw(spark, root)
    if df is None:
        return empty_history(spark)
    newest = df.select(F.max("batch")).scalar()
    keep = ~F.col("is_current") | (F.col("batch") == newest)
    return df.filter(keep).select(*HISTORY_COLUMNS)


def read_store_current(spark: SparkSession, root: str, newest: int | None = None) -> DataFrame:
    """Current rows only; partition pruning reads the newest batch's current folder alone.

    ``newest`` is the newest committed batch key when the caller already knows it.
    """
    df = _raw(spark, root)
    if df is None:
        return empty_history(spark)
    if newest is None:
        newest = newest_batch(spark, root)
    return df.filter(F.col("is_current") & (F.col("batch") == F.lit(newest))).select(*HISTORY_COLUMNS)


def read_store_closed(spark: SparkSession, root: str) -> DataFrame:
    """Closed rows of every committed batch."""
    df = _raw(spark, root)
    if df is None:
        return empty_history(spark)
    return df.filter(~F.col("is_current")).select(*HISTORY_COLUMNS)


def commit_batch(
    rows: DataFrame, root: str, batch_ts: dt.datetime, observation: Observation | None = None, *metrics: Column
) -> str:
    """Write a batch's closed and current rows into a new folder, then publish it; returns the folder.

    Readers see the batch once its row in the commit table is written, which is the last step. A load that
    stops earlier leaves an attempt that nobody reads, and the next one writes an attempt of its own.

    Closed rows are counted as they are written and kept with the commit. ``observation`` with ``metrics`` counts more;
    both are attached above the range exchange, where every written row passes exactly once (the range
    partitioner's sampling pass runs below it).
    """
    base, key, attempt = root.rstrip("/"), batch_key(batch_ts), uuid.uuid4().hex
    spark = rows.sparkSession
    if key in _commits(spark, root):
        raise ValueError(f"batch {batch_ts} is committed already")
    path = f"{base}/batch={key}/attempt={attempt}"
    prepared = rows.select(*HISTORY_COLUMNS).repartitionByRange("is_current", "crypto_id", "effective_date")
    closed = Observation("closed rows")
    prepared = prepared.observe(closed, F.count_if(~F.col("is_current")).alias("n"))
    if observation is not None:
        prepared = prepared.observe(observation, *metrics)
    (
        prepared.sortWithinPartitions("is_current", "crypto_id", "effective_date")
        .write.mode("errorifexists")
        .partitionBy("is_current")
        .parquet(path)
    )
    spark.createDataFrame([(key, attempt, closed.get["n"])], _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/commits")
    return path


def compact_store(spark: SparkSession, root: str, new_root: str) -> str | None:
    """Rewrite the whole history at ``root`` as one batch folder under ``new_root``.

    The new folder keeps the newest batch key, so later loads see the same replay guard. ``root`` is
    only read; the caller switches to ``new_root`` once this returns. Returns the new folder, or None
    for an empty store.
    """
    newest = newest_batch(spark, root)
    if newest is None:
        return None
    ts = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=newest)
    return commit_batch(read_store(spark, root), new_root, ts)

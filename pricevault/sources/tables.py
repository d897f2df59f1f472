"""Stored tables: reading the standard Parquet tables, the history table and its layout."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registering it with the SparkContext if needed.

    On a cluster the folder must be shared storage, so it comes from ``spark.checkpoint.dir`` (or the
    SparkContext checkpoint folder). Only a local-mode session without one gets a local scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        base = tempfile.mkdtemp(prefix="pricevault-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's own outputs, inside the session's shared checkpoint folder."""
    return f"{checkpoint_base(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared checkpoint folder (cuts lineage; survives lost executors)."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint()


def empty_history(spark: SparkSession) -> DataFrame:
    """A typed history with no rows."""
    return spark.createDataFrame([], HISTORY_SCHEMA)


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    return cond is not None and cond() == "PATH_NOT_FOUND"


def history_or_empty(spark: SparkSession, path: str) -> DataFrame:
    """The stored history at ``path``, or an empty typed history when the table does not exist yet.

    Only a missing table becomes an empty history; unreadable files, a wrong schema or any other
    failure is raised so that a first load never silently replaces real history.
    """
    try:
        stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        df = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return empty_history(spark)
        raise
    # the flag may come from folder names, which are read as text unless a schema is given
    wrong = [f.name for f in HISTORY_SCHEMA.fields if f.name not in stored or (f.name != "is_current" and stored[f.name] != f.dataType)]
    if wrong:
        raise ValueError(f"{path} is not a history table: {', '.join(wrong)} missing or of another type")
    return df.select(*HISTORY_COLUMNS)


def write_history(history: DataFrame, path: str, mode: str = "errorifexists", extra: tuple[str, ...] = ()) -> None:
    """Write a history with current and closed rows stored apart (``is_current=true|false`` folders).

    Readers that keep only current rows prune the closed folder. Range partitioning on (flag, key,
    version start) clusters each key's rows into few files and row groups, so key lookups skip most of
    the rest, while a key with very many versions is still split over several tasks. Bloom filters rule out row
    groups that hold no row of an asset although its key lies in their range. ``extra`` names further columns to keep.
    """
    (
        history.select(*HISTORY_COLUMNS, *extra)
        .repartitionByRange("is_current", "crypto_id", "effective_date")
        .sortWithinPartitions("is_current", "crypto_id", "effective_date")
        .write.mode(mode)
        .option("parquet.bloom.filter.enabled#crypto_id", "true")
        .partitionBy("is_current")
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a history written by :func:`write_history`, with the declared types (``is_current`` boolean)."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_COLUMNS)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Current rows of a stored history; only the current partition is read."""
    return read_history(spark, path).filter(F.col("is_current"))

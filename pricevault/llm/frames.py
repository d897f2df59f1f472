"""DataFrame plumbing shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_ID = 2**63 - 1


def id_or_last(name: str) -> Column:
    """A row id in which null stands after every other id."""
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID))


def id_or_null(name: str) -> Column:
    """Undo :func:`id_or_last`."""
    return F.when(F.col(name) != F.lit(NO_ID), F.col(name))


def shard_count(docs: DataFrame, column: str = "text", mb: int = 16) -> int:
    """Shards such that each gets about ``mb`` MB of text, and no fewer than the session's shuffle partitions."""
    total = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // (mb << 20)))


def in_few_tasks(stored: DataFrame, each: int = 100_000) -> DataFrame:
    """A stored table of short rows, dealt to one task for about ``each`` rows, and to 8 at least.

    Later shuffles then write few files for few rows, however many partitions the session has.
    """
    return stored.coalesce(max(8, -(-stored.count() // each)))

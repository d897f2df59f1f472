"""Fold each new snapshot into the type 2 history as quotes stream in.

The state is a :mod:`~pricevault.sources.growing_history` under ``root``, with one epoch for each micro-batch. A
micro-batch may hold several fetches, part of one, or late rows: every quote counts at its fetch's place in time. The
work of a micro-batch follows from what it brings and how late that is, not from what is stored. A micro-batch that
was cut off by a stop runs again under the same number and replaces what it had written: nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricevault.operators.quotes import project, valid_raw
from pricevault.sources.growing_history import fold_quotes, read_folded
from pricevault.streaming.sinks import run_batches


def stream_history(spark: SparkSession, quotes_stream: DataFrame, root: str, most_batches: int | None = None) -> bool:
    """Fold a stream of raw quote rows until all input available now is read, or ``most_batches`` are.

    ``root`` holds the saved progress and the history; running again with the same ``root`` reads on from there.
    Returns whether input was left unread.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        quotes = project(valid_raw(batch), keep=("fetched_at", "snapshot_id")).withColumnRenamed("fetched_at", "effective_date")
        fold_quotes(spark, root, quotes, batch_id)

    return run_batches(quotes_stream, fold, f"{root}/checkpoint", most_batches)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The history after the last completed micro-batch."""
    return read_folded(spark, root)

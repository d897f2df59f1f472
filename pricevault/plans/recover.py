"""Recover the price history after a loss, from everything that is left: stored quotes, fetched listing pages and the
daily CSV archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricevault.functions.calendar import midnight_utc
from pricevault.operators import quality, quotes, scd2
from pricevault.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from pricevault.sources.archive import parse_archive_lines
from pricevault.sources.feed import page_errors, parse_pages
from pricevault.sources.tables import reliable_checkpoint, write_history


def _observed(rows: DataFrame, source: str, otherwise: Column, *place: Column) -> DataFrame:
    """Usable rows of a source as quotes at the feed's own time (``otherwise`` where it is missing).

    ``place`` (a number, a text, a number) says which of a source's rows for the same time counts: the greatest.
    """
    rank = F.lit({"archive": 1, "pages": 2, "quotes": 3}[source])
    order = F.struct(rank.alias("rank"), *[c.alias(f"p{k}") for k, c in enumerate(place)])
    return quotes.valid_raw(rows).filter(F.col("id").isNotNull()).select(
        *quotes.quote_columns(), F.coalesce("last_updated", otherwise).alias("effective_date"), F.lit(source).alias("source"), order.alias("order")
    )


def recover_history(spark: SparkSession, raw: DataFrame, pages: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """The history of all observations together; ``source`` is that of the one that starts a version.

    Of an asset's observations for the same time one counts: stored quotes before pages in dollars before the archive;
    within a source the latest delivery. So taking in a source twice changes nothing. ``root`` gets ``failed_pages``
    and ``rejected_lines``, with reasons, and the recovered ``history`` once its version keys are checked.
    """
    archived, rejected = parse_archive_lines(lines)
    rejected.write.parquet(f"{root}/rejected_lines")
    page_errors(pages).write.parquet(f"{root}/failed_pages")
    dollars = parse_pages(pages.filter(F.col("vs_currency") == "usd"), position="position")
    none, no_text = F.lit(0).cast("long"), F.lit("")
    observed = (
        _observed(raw, "quotes", F.col("fetched_at"), F.col("snapshot_id"), no_text, none)
        .unionByName(_observed(dollars, "pages", F.col("fetched_at"), F.col("page_id"), no_text, F.col("position").cast("long")))
        .unionByName(_observed(archived, "archive", midnight_utc("snapshot_date"), none, F.col("archive_file"), F.col("line_no").cast("long")))
    )
    kept = [c for c in observed.columns if c not in ("crypto_id", "effective_date", "order")]
    one = observed.groupBy("crypto_id", "effective_date").agg(F.max_by(F.struct(*kept), "order").alias("o")).select("crypto_id", "effective_date", "o.*")
    history = reliable_checkpoint(scd2.end_versions(scd2.version_starts(one), keep=["source"]))
    quality.enforce_version_keys(history)
    write_history(history, f"{root}/history", extra=("source",))
    stored = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("source", T.StringType())])
    return spark.read.schema(stored).parquet(f"{root}/history").select(*HISTORY_COLUMNS, "source")

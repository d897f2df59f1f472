"""Loads that stand or fall one by one: every fetch, or every listing page, behind the quality gates.

All loads of a table are judged and merged in one Spark job each, not one after another. A load that fails
its gates adds nothing to the history, and the outcome of each is kept in a log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricevault.functions.calendar import time_bucket, utc_date
from pricevault.operators import quality, quotes, scd2
from pricevault.schemas import HISTORY_COLUMNS, RAW_COLUMNS
from pricevault.sources import history_store as store
from pricevault.sources.archive import write_archive
from pricevault.sources.feed import page_errors, parse_pages
from pricevault.sources.tables import empty_history, reliable_checkpoint, write_history


def load_fetches(raw: DataFrame, history_path: str, max_duplicate_keys: int = 1) -> DataFrame:
    """Load every fetch of raw quote rows on its own; returns a log with one row per fetch.

    The gates see all rows of a fetch: more than ``max_duplicate_keys`` repeated ids, or any unusable price,
    refuse it as a whole. The others are merged in time order, and their history is written to
    ``history_path``. ``history_rows`` counts all versions stored after a load.
    """
    gates = reliable_checkpoint(
        quality.fetch_gates(raw, max_duplicate_keys, load_time=True).withColumn(
            "outcome",
            F.when(~F.col("dup_passed"), "duplicate_keys").when(~F.col("price_passed"), "bad_prices").otherwise("loaded"),
        )
    )
    loads = gates.filter(F.col("outcome") == "loaded").select("snapshot_id", F.col("load_ts").alias("effective_date"))
    order = [F.col("effective_date"), F.col("snapshot_id")]
    loaded = quotes.project(raw.filter(F.col("id").isNotNull()), keep=("snapshot_id",)).join(loads, "snapshot_id")
    starts = scd2.version_starts(loaded, order=order)
    write_history(scd2.end_versions(starts, order=order), history_path)

    steps = starts.groupBy("snapshot_id").agg(
        F.count_if(~F.col("has_prev")).alias("new_keys"), F.count_if(F.col("has_prev")).alias("changed_keys")
    )
    log = (
        gates.join(steps, "snapshot_id", "left")
        .na.fill(0, ["new_keys", "changed_keys"])
        .withColumn("_added", F.col("new_keys") + F.col("changed_keys"))
        .withColumn("_hour", F.coalesce(time_bucket("load_ts", 3600), F.lit(-1)))
    )
    # running total: within each hour, on top of the hours before it (one row per hour of the calendar)
    hours = log.groupBy("_hour").agg(F.sum("_added").alias("_in_hour"))
    earlier = F.sum("_in_hour").over(Window.orderBy("_hour")) - F.col("_in_hour")
    so_far = Window.partitionBy("_hour").orderBy("load_ts", "snapshot_id").rowsBetween(Window.unboundedPreceding, 0)
    return log.join(hours.select("_hour", earlier.alias("_earlier")), "_hour").select(
        "snapshot_id", "load_ts", "outcome", "delivered_rows", "new_keys", "changed_keys",
        (F.col("_earlier") + F.sum("_added").over(so_far)).alias("history_rows"),
    )


def load_pages(spark: SparkSession, pages: DataFrame, root: str, max_duplicate_keys: int = 1) -> DataFrame:
    """From fetched listing pages to the price history; each page is one load at its fetch time.

    Under ``root``: ``archive`` gets the raw rows of usable pages by date, ``failed`` the pages that add
    nothing with their reason, and ``history`` the published history, which is returned. Objects without an id
    or a usable price are dropped first; a page that then repeats more than ``max_duplicate_keys`` ids fails. Of
    a repeated id its last object counts, and of pages fetched at the same time that with the highest id.
    """
    page = ["page_id", "fetched_at"]
    rows = reliable_checkpoint(parse_pages(pages, keep=tuple(page), position="position"))
    write_archive(rows.withColumn("snapshot_date", utc_date("fetched_at")), f"{root}/archive", extra=("page_id",))

    usable = quotes.valid_raw(rows).filter(F.col("id").isNotNull())
    per_id = usable.groupBy(*page, "id").agg(
        F.max_by(F.struct(*[c for c in RAW_COLUMNS if c != "id"]), "position").alias("last"),
        (F.max("position") != F.min("position")).alias("repeated"),
    )
    per_id = reliable_checkpoint(per_id)
    refused = per_id.groupBy(*page).agg(F.count_if("repeated").alias("n")).filter(F.col("n") > max_duplicate_keys)
    failed = refused.select(*page, F.lit(200).alias("http_status"), F.lit("duplicate_keys").alias("reason"))
    page_errors(pages).unionByName(failed).write.parquet(f"{root}/failed")

    loaded = per_id.join(refused, page, "left_anti").groupBy("id", "fetched_at").agg(F.max_by("last", "page_id").alias("last"))
    loaded = quotes.project(loaded.select("id", "fetched_at", "last.*"), keep=("fetched_at",))
    history = reliable_checkpoint(scd2.versions_from_quotes(loaded.withColumnRenamed("fetched_at", "effective_date")))
    quality.enforce_version_keys(history)
    newest = history.agg(F.max("effective_date")).first()[0]
    if newest is None:
        return empty_history(spark)
    store.commit_batch(history.select(*HISTORY_COLUMNS), f"{root}/history", newest.astimezone())
    return store.read_store(spark, f"{root}/history")

"""The daily load: clean and gate a batch of raw quotes, merge it into the versioned history, check the
result and commit it. Every step is a DataFrame step; the run's counts come from the run itself.

Order of steps:

1. replay guard: a committed batch time is a no-op, an older one is rejected (see ``plans/catch_up.py`` for those);
2. keep per asset its latest valid quote (the batch);
3. gates: too many repeated keys, a null key or a bad price fails the run before anything is written;
4. merge the batch into the current rows only; closed history is neither read nor rewritten;
5. check the version keys of the new rows against the open ones;
6. archive the raw rows under their snapshot date (rerunning a date replaces that date);
7. quarantine rows with an unusable price;
8. commit the closed and current rows as a new batch folder of the history store.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricevault.functions.calendar import utc_date
from pricevault.functions.prices import is_valid_price
from pricevault.operators import quality, quotes, scd2
from pricevault.sources import history_store as store
from pricevault.sources.archive import write_archive
from pricevault.sources.tables import _is_missing_path, reliable_checkpoint


@dataclass
class LoadResult:
    """Outcome of one daily load."""

    batch_ts: dt.datetime
    action: str  # 'initial', 'merge', 'replay' (already committed, nothing written) or 'skip' (empty batch)
    counts: dict = field(default_factory=dict)


def _has_batch(spark: SparkSession, path: str, batch_ts: dt.datetime) -> bool:
    """Whether the quarantine at ``path`` holds rows of this batch."""
    try:
        stored = spark.read.schema("batch_ts timestamp").parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return False
        raise
    return not stored.filter(F.col("batch_ts") == F.lit(batch_ts).cast("timestamp")).isEmpty()


def run_daily_load(
    spark: SparkSession,
    raw: DataFrame,
    store_root: str,
    batch_ts: dt.datetime,
    archive_root: str | None = None,
    quarantine_root: str | None = None,
    max_duplicate_keys: int = 0,
) -> LoadResult:
    """Load one batch of raw quote rows (``market_quotes`` shape) into the history at ``store_root``."""
    newest = store.newest_batch(spark, store_root)
    key = store.batch_key(batch_ts)
    if newest is not None and key == newest:
        return LoadResult(batch_ts, "replay")
    if newest is not None and key < newest:
        committed = store.committed_batches(spark, store_root).filter(F.col("batch") == key)
        if not committed.isEmpty():
            return LoadResult(batch_ts, "replay")
        raise store.LateBatchError(f"batch {batch_ts} is older than the newest committed batch; rebuild")

    # The batch is small (one row per asset); a reliable checkpoint cuts its lineage for the steps below.
    batch = reliable_checkpoint(quotes.batch_of_latest(raw))
    batch_rows = quality.enforce_batch_gates(batch, max_duplicate_keys)
    if batch_rows:
        current = store.read_store_current(spark, store_root, newest)
        merged = scd2.merge_current(current, batch, batch_ts)
        ts = F.lit(batch_ts).cast("timestamp")
        opened = merged.filter(F.col("is_current") & (F.col("effective_date") == ts))
        # closed versions ended with the newest batch at the latest, so only open ones can start at this batch time
        stored_at_ts = current.filter(F.col("effective_date") == ts)
        if not opened.join(stored_at_ts, ["crypto_id", "effective_date"], "left_semi").isEmpty():
            raise quality.GateError("the new versions repeat a stored (crypto_id, effective_date)")

    # every check has passed: from here on the load writes
    raw_obs = Observation("raw")
    observed = raw.observe(
        raw_obs,
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_valid_price("current_price")).alias("valid_rows"),
    )
    if archive_root is not None:
        write_archive(observed.withColumn("snapshot_date", utc_date("fetched_at")), archive_root, extra=("snapshot_id",))
    else:
        observed.write.format("noop").mode("overwrite").save()
    counts = dict(raw_obs.get)

    if quarantine_root is not None:
        rejected = quotes.rejected(quotes.project(raw, keep=("snapshot_id",)))
        rejected = rejected.withColumn("batch_ts", F.lit(batch_ts).cast("timestamp"))
        if not _has_batch(spark, quarantine_root, batch_ts):  # a rerun finds its rows there
            rejected.write.mode("append").parquet(quarantine_root)

    if batch_rows == 0:
        return LoadResult(batch_ts, "skip", counts | {"batch_rows": 0})

    write_obs = Observation("write")
    closed_before = store.count_closed(spark, store_root)
    store.commit_batch(
        merged,
        store_root,
        batch_ts,
        write_obs,
        F.count(F.lit(1)).alias("written_rows"),
        F.count_if(~F.col("is_current")).alias("changed_keys"),
        F.count_if(F.col("is_current") & (F.col("effective_date") == ts)).alias("opened"),
    )
    w = write_obs.get
    counts.update(
        batch_rows=batch_rows,
        changed_keys=w["changed_keys"],
        new_keys=w["opened"] - w["changed_keys"],
        history_rows=closed_before + w["written_rows"],
    )
    return LoadResult(batch_ts, "initial" if newest is None else "merge", counts)


def seed_store(history: DataFrame, store_root: str, as_of: dt.datetime) -> str:
    """Commit an existing valid history as the store's first batch (its newest version start)."""
    return store.commit_batch(history, store_root, as_of)

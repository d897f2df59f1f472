"""History tables: missing-or-empty reads, the current/closed layout, the versioned store and the
daily load, and JDBC appends and range reads on an in-memory embedded database."""

import datetime as dt
import os
import tempfile
import time
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pricevault.operators import quality, scd2
from pricevault.plans.daily_load import run_daily_load, seed_store
from pricevault.schemas import HISTORY_SCHEMA, QUOTES_SCHEMA
from pricevault.sources import history_store as store
from pricevault.sources.tables import history_or_empty, read_current, read_history, write_history
from tests.rowcompare import spark_rows

UTC = dt.timezone.utc


def _rows(df):
    return sorted(spark_rows(df), key=repr)


def _scratch():
    return tempfile.mkdtemp(prefix="store-")


def _history(spark):
    t0, t1 = dt.datetime(2025, 3, 1, tzinfo=UTC), dt.datetime(2025, 3, 2, tzinfo=UTC)
    rows = [
        ("a", "A", "Alpha", 1.0, 10.0, 1.0, 1.0, 1.0, t0, t1, False),
        ("a", "A", "Alpha", 2.0, 10.0, 1.0, 1.0, 1.0, t1, None, True),
        ("b", "B", "Beta", float("nan"), None, 1.0, 1.0, 1.0, t0, None, True),
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_history_or_empty(spark):
    missing = os.path.join(_scratch(), "nothing-here")
    df = history_or_empty(spark, missing)
    assert df.count() == 0 and df.schema == HISTORY_SCHEMA
    wrong = os.path.join(_scratch(), "wrong")
    spark.createDataFrame([("x",)], "crypto_id string").write.text(wrong)
    with pytest.raises(Exception):
        history_or_empty(spark, wrong).collect()


def test_layout_round_trip_and_pruning(spark):
    path = os.path.join(_scratch(), "h")
    h = _history(spark)
    write_history(h, path)
    back = read_history(spark, path)
    assert back.schema["is_current"].dataType.typeName() == "boolean"
    assert _rows(back) == _rows(h)
    plan = read_current(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "is_current" in plan


def test_one_asset_is_found_without_reading_the_table(spark):
    """Assets k00000, k00002, ...: a key between them lies in the range of a row group that doesn't hold it."""
    path, t0 = os.path.join(_scratch(), "h"), dt.datetime(2025, 3, 1, tzinfo=UTC)
    names = F.format_string("k%05d", F.col("id") * 2)
    many = spark.range(20_000).select(names.alias("crypto_id"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA.fields[1:8]],
                                      F.lit(t0).alias("effective_date"), F.lit(None).cast("timestamp").alias("end_date"), F.lit(True).alias("is_current"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files, as a larger table has
    write_history(many, path)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    def rows_read(key):
        df = read_current(spark, path).filter(F.col("crypto_id") == key)
        df._jdf.queryExecution().toRdd().count()
        return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().get("numOutputRows").get().value()

    assert 0 < rows_read("k20000") < 10_000 and rows_read("k20001") == 0


def _raw_batch(spark, day, prices):
    rows = []
    for i, (key, price) in enumerate(prices):
        vals = {c: None for c in QUOTES_SCHEMA.fieldNames()}
        t = dt.datetime(2025, 3, day, 12, tzinfo=UTC)
        vals.update(snapshot_id=day * 100 + i, fetched_at=t, id=key, symbol=key, name=key, current_price=price,
                    market_cap=10.0, ingested_at=t)
        rows.append(tuple(vals[c] for c in QUOTES_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, QUOTES_SCHEMA)


def test_daily_load_commits_counts_and_guards(spark):
    root = _scratch()
    st = f"{root}/store"
    first = run_daily_load(spark, _raw_batch(spark, 1, [("a", 1.0), ("b", 2.0), ("c", None)]), st,
                           dt.datetime(2025, 3, 2, tzinfo=UTC), f"{root}/archive", f"{root}/quarantine")
    assert first.action == "initial"
    assert first.counts["raw_rows"] == 3 and first.counts["valid_rows"] == 2 and first.counts["batch_rows"] == 2
    second = run_daily_load(spark, _raw_batch(spark, 2, [("a", 1.5), ("b", 2.0), ("d", 4.0)]), st,
                            dt.datetime(2025, 3, 3, tzinfo=UTC))
    assert second.counts["changed_keys"] == 1 and second.counts["new_keys"] == 1
    h = store.read_store(spark, st)
    assert h.count() == second.counts["history_rows"] == 4
    assert quality.check_version_keys(h).count() == 0
    assert {r.crypto_id for r in h.filter("is_current").collect()} == {"a", "b", "d"}
    # The same batch time again is a no-op; an older uncommitted one is rejected.
    again = run_daily_load(spark, _raw_batch(spark, 2, [("a", 9.0)]), st, dt.datetime(2025, 3, 3, tzinfo=UTC))
    assert again.action == "replay" and store.read_store(spark, st).count() == 4
    with pytest.raises(store.LateBatchError):
        run_daily_load(spark, _raw_batch(spark, 2, [("a", 9.0)]), st, dt.datetime(2025, 3, 2, 12, tzinfo=UTC))


def test_compacted_store_reads_the_same(spark):
    root = _scratch()
    st = f"{root}/store"
    run_daily_load(spark, _raw_batch(spark, 1, [("a", 1.0), ("b", 2.0)]), st, dt.datetime(2025, 3, 2, tzinfo=UTC))
    run_daily_load(spark, _raw_batch(spark, 2, [("a", 1.5), ("c", 3.0)]), st, dt.datetime(2025, 3, 3, tzinfo=UTC))
    store.compact_store(spark, st, f"{root}/compact")
    assert _rows(store.read_store(spark, f"{root}/compact")) == _rows(store.read_store(spark, st))
    assert store.newest_batch(spark, f"{root}/compact") == store.newest_batch(spark, st)
    assert store.committed_batches(spark, f"{root}/compact").count() == 1


def test_failed_gate_leaves_history_readable(spark):
    st = f"{_scratch()}/store"
    seed_store(scd2.backfill(_raw_batch(spark, 1, [("a", 1.0)])), st, dt.datetime(2025, 3, 1, 12, tzinfo=UTC))
    before = _rows(store.read_store(spark, st))
    with pytest.raises(quality.GateError):
        run_daily_load(spark, _raw_batch(spark, 2, [("a", 2.0)]), st, dt.datetime(2025, 3, 3, tzinfo=UTC),
                       max_duplicate_keys=-1)
    assert _rows(store.read_store(spark, st)) == before


DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", "pushDownPredicate": "false"}


def _url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"

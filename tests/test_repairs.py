"""Cases in which rows, text or a stored history could get lost."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricevault.operators.history import top_movers
from pricevault.operators.sequence import with_position
from pricevault.schemas import HISTORY_SCHEMA
from pricevault.sources import history_store as store
from pricevault.sources.tables import history_or_empty

TS = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_positions_over_many_sort_partitions(spark, tmp_path):
    n = 200_000
    df = spark.range(n, numPartitions=7).select(F.xxhash64("id").alias("k"), "id", F.repeat(F.lit("x"), 200).alias("wide"))
    with_position(df, [F.col("k")]).write.parquet(str(tmp_path / "out"))
    out = spark.read.parquet(str(tmp_path / "out"))
    assert out.agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position"), F.count_distinct("id")).first() == (n, n, 1, n, n)


def _version(spark, key):
    row = {f.name: None for f in HISTORY_SCHEMA.fields} | {"crypto_id": key, "effective_date": TS, "is_current": True}
    return spark.createDataFrame([tuple(row.values())], HISTORY_SCHEMA)


def test_unpublished_batch_is_not_read(spark, tmp_path):
    root = str(tmp_path / "store")
    store.commit_batch(_version(spark, "a"), root, TS)
    later = TS + dt.timedelta(days=1)
    _version(spark, "b").write.partitionBy("is_current").parquet(f"{root}/batch={store.batch_key(later)}/attempt=stopped")
    assert [r.crypto_id for r in store.read_store(spark, root).collect()] == ["a"]
    store.commit_batch(_version(spark, "c"), root, later)
    assert [r.crypto_id for r in store.read_store_current(spark, root).collect()] == ["c"]


def test_other_tables_are_no_history(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t"))
    with pytest.raises(ValueError, match="crypto_id"):
        history_or_empty(spark, str(tmp_path / "t"))
    assert history_or_empty(spark, str(tmp_path / "none")).count() == 0


def test_top_movers_rank_as_they_are_picked(spark):
    changes = spark.createDataFrame([("a", 1.0), ("b", float("nan")), ("c", 5.0), ("d", -2.0)], "crypto_id string, pct_change double")
    ranks = {(r.direction, r.rank): r.crypto_id for r in top_movers(changes, 2).collect()}
    assert ranks == {("gain", 1): "b", ("gain", 2): "c", ("loss", 1): "d", ("loss", 2): "a"}

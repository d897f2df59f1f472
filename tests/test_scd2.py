"""Type 2 merge, backfill, refold, repair and the as-written delta on hand-built histories."""

import datetime as dt
import random

from pyspark.sql import functions as F

from pricevault.operators import scd2
from pricevault.schemas import HISTORY_SCHEMA, QUOTE_SCHEMA
from tests.rowcompare import spark_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
T1 = dt.datetime(2024, 1, 2, tzinfo=UTC)
T2 = dt.datetime(2024, 1, 3, tzinfo=UTC)


def hist_row(key, price, cap, start, end=None, volume=1.0, name=None):
    return (key, key[:3], name or key, price, cap, volume, 1.0, 1.0, start, end, end is None)


def quote_row(key, price, cap, volume=1.0):
    return (key, key[:3], key, price, cap, volume, 1.0, 1.0)


def stored(spark):
    rows = [
        hist_row("same", 10.0, 100.0, T0),
        hist_row("price", 10.0, 100.0, T0),
        hist_row("cap", 10.0, 100.0, T0),
        hist_row("volume", 10.0, 100.0, T0),
        hist_row("nullcap", 10.0, None, T0),
        hist_row("absent", 10.0, 100.0, T0),
        hist_row("old", 5.0, 100.0, T0, T1),
        hist_row("old", 10.0, 100.0, T1),
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def batch(spark):
    rows = [
        quote_row("same", 10.0, 100.0),
        quote_row("price", 11.0, 100.0),
        quote_row("cap", 10.0, 101.0),
        quote_row("volume", 10.0, 100.0, volume=2.0),
        quote_row("nullcap", 10.0, 100.0),
        quote_row("old", 10.0, 100.0),
        quote_row("new", 10.0, 100.0),
    ]
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def summary(df):
    rows = df.collect()
    keys = [(r.crypto_id, r.effective_date) for r in rows]
    return len(rows), sum(r.is_current for r in rows), sum(not r.is_current for r in rows), len(keys) - len(set(keys))


def test_merge_decision_table(spark):
    out = scd2.merge(stored(spark), batch(spark), T2)
    assert summary(out) == (12, 8, 4, 0)
    by_key = {}
    for r in out.collect():
        by_key.setdefault(r.crypto_id, []).append(r)
    assert len(by_key["same"]) == 1 and by_key["same"][0].effective_date.date() == dt.date(2024, 1, 1)
    assert by_key["volume"][0].total_volume == 1.0  # unchanged key keeps its stored carried columns
    assert len(by_key["nullcap"]) == 2  # a market cap that changes from null is a change
    assert len(by_key["old"]) == 2 and len(by_key["absent"]) == 1 and len(by_key["new"]) == 1
    for r in out.collect():
        assert r.is_current == (r.end_date is None)


def test_merge_twice_changes_nothing(spark):
    once = scd2.merge(stored(spark), batch(spark), T2)
    twice = scd2.merge(once, batch(spark), T2)
    assert sorted(spark_rows(once), key=repr) == sorted(spark_rows(twice), key=repr)


def test_merge_into_empty_equals_initial_load(spark):
    empty = spark.createDataFrame([], HISTORY_SCHEMA)
    a = scd2.merge(empty, batch(spark), T2).collect()
    b = scd2.initial_load(batch(spark), T2).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_empty_batch_leaves_history(spark):
    empty = spark.createDataFrame([], QUOTE_SCHEMA)
    a = scd2.merge(stored(spark), empty, T2).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, stored(spark).collect()))


def test_append_delta_as_written(spark):
    h = stored(spark)
    delta = scd2.append_delta(h, batch(spark), T2)
    assert delta.count() == 14
    assert summary(h.unionByName(delta)) == (22, 18, 4, 7)


def _raw_quotes(spark, rows):
    schema = "snapshot_id bigint, fetched_at timestamp, id string, symbol string, name string, current_price double, market_cap double, total_volume double, high_24h double, low_24h double"
    return spark.createDataFrame(rows, schema)


def day(d):
    return dt.datetime(2024, 1, d, tzinfo=UTC)


def test_backfill_versions(spark):
    rows = [
        (1, day(1), "a", "a", "A", 10.0, 1.0, 1.0, 1.0, 1.0),
        (2, day(2), "a", "a", "A", 11.0, 1.0, 1.0, 1.0, 1.0),
        (3, day(3), "a", "a", "A", 10.0, 1.0, 1.0, 1.0, 1.0),
        (3, day(3), "a", "a", "A", 10.0, 1.0, 1.0, 1.0, 1.0),  # repeated delivery
        (4, day(4), "a", "a", "A", 10.0, 1.0, 2.0, 1.0, 1.0),  # only a carried column changes
        (5, day(5), "a", "a", "A", 10.0, None, 1.0, 1.0, 1.0),  # market cap to null is a change
        (6, day(6), "a", "a", "A", float("nan"), None, 1.0, 1.0, 1.0),  # invalid price: ignored
        (1, day(1), "b", "b", "B", 5.0, None, 1.0, 1.0, 1.0),
    ]
    out = scd2.backfill(_raw_quotes(spark, rows)).orderBy("crypto_id", "effective_date").collect()
    a = [(r.price_usd, r.market_cap, r.effective_date.day, r.end_date and r.end_date.day, r.is_current) for r in out if r.crypto_id == "a"]
    assert a == [(10.0, 1.0, 1, 2, False), (11.0, 1.0, 2, 3, False), (10.0, 1.0, 3, 5, False), (10.0, None, 5, None, True)]
    assert [r.is_current for r in out if r.crypto_id == "b"] == [True]


def _random_quotes(spark, seed, n_ids=4, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = f"k{rnd.randrange(n_ids)}"
        t = T0 + dt.timedelta(minutes=rnd.randrange(60 * 24 * 5))
        price = rnd.choice([1.0, 2.0, 2.0, None, float("nan"), 0.0, 3.0])
        cap = rnd.choice([1.0, None, 2.0])
        rows.append((i, t, key, key, key.upper(), price, cap, float(i), 1.0, 1.0))
    return _raw_quotes(spark, rows)


def _brute_versions(rows):
    """Versions per key from a plain Python walk over the valid quotes in order."""
    import math

    out = []
    by_key = {}
    for r in rows:
        p = r.current_price
        if p is None or math.isnan(p) or math.isinf(p) or p <= 0:
            continue
        by_key.setdefault(r.id, []).append(r)
    for key, qs in by_key.items():
        qs.sort(key=lambda q: (q.fetched_at, q.snapshot_id))
        starts = []
        prev = None
        for q in qs:
            if prev is None or (prev.current_price, prev.market_cap) != (q.current_price, q.market_cap):
                starts.append(q)
            prev = q
        for i, s in enumerate(starts):
            end = starts[i + 1].fetched_at if i + 1 < len(starts) else None
            out.append((key, s.current_price, s.market_cap, s.fetched_at, end))
    return sorted(out, key=repr)


def test_backfill_matches_python_walk(spark):
    raw = _random_quotes(spark, 7)
    got = sorted(
        ((r.crypto_id, r.price_usd, r.market_cap, r.effective_date, r.end_date) for r in scd2.backfill(raw).collect()),
        key=repr,
    )
    assert got == _brute_versions(raw.collect())


def test_repair_is_valid_and_idempotent(spark):
    damaged = stored(spark).unionByName(scd2.append_delta(stored(spark), batch(spark), T2))
    once = scd2.repair(damaged)
    twice = scd2.repair(once)
    assert sorted(spark_rows(once), key=repr) == sorted(spark_rows(twice), key=repr)
    rows = once.collect()
    keys = {r.crypto_id for r in rows}
    assert sum(r.is_current for r in rows) == len(keys)
    assert len({(r.crypto_id, r.effective_date) for r in rows}) == len(rows)

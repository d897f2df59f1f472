"""The bucketed previous/next-row helpers and the distributed position against plain Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from pricevault.operators.sequence import with_latest, with_next, with_position, with_previous, with_prior_max


def _data(spark, seed=3, n=500):
    rnd = random.Random(seed)
    rows = [(f"k{rnd.randrange(3)}", i, rnd.randrange(40), rnd.choice([None, 1, 2, 3])) for i in range(n)]
    return spark.createDataFrame(rows, "k string, id int, t int, v int"), rows


def test_previous_and_next_match_sorted_walk(spark):
    df, rows = _data(spark)
    order = [F.col("t"), F.col("id")]
    prev = with_previous(df, ["k"], order, ["v"], F.floor(F.col("t") / 7))
    nxt = with_next(df, ["k"], order, ["v"], F.floor(F.col("t") / 7))
    expect_prev, expect_next = {}, {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        for i, r in enumerate(seq):
            expect_prev[r[1]] = (i > 0, seq[i - 1][3] if i > 0 else None)
            expect_next[r[1]] = (i + 1 < len(seq), seq[i + 1][3] if i + 1 < len(seq) else None)
    assert {r.id: (r.has_prev, r.prev_v) for r in prev.collect()} == expect_prev
    assert {r.id: (r.has_next, r.next_v) for r in nxt.collect()} == expect_next


def test_position_is_a_dense_global_order(spark):
    df, rows = _data(spark)
    out = with_position(df.repartition(7), [F.col("t").desc(), F.col("id")]).collect()
    got = sorted(out, key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, len(rows) + 1))
    assert [r.id for r in got] == [r[1] for r in sorted(rows, key=lambda r: (-r[2], r[1]))]


def test_prior_max(spark):
    df, rows = _data(spark)
    out = with_prior_max(df, [F.col("t"), F.col("id")], F.col("v"), F.floor(F.col("t") / 5), "m").collect()
    seq = sorted(rows, key=lambda r: (r[2], r[1]))
    best, expect = None, {}
    for r in seq:
        expect[r[1]] = best
        if r[3] is not None:
            best = r[3] if best is None else max(best, r[3])
    assert {r.id: r.m for r in out} == expect


def test_latest_state_of_every_event(spark):
    """Made-up states and events of one busy key and two others, some at the same second."""
    rnd, start = random.Random(9), dt.datetime(2025, 3, 1)
    at = lambda s: start + dt.timedelta(seconds=s)
    states = [("busy", s, f"v{s}") for s in sorted(rnd.sample(range(600, 90_000), 300))] + [("late", 80_000, "only")]
    events = [(i, rnd.choice(["busy"] * 8 + ["late", "none"]), rnd.randrange(90_000)) for i in range(2000)]
    events += [(5000, "busy", states[0][1]), (5001, "busy", states[0][1] - 1), (5002, "busy", states[0][1])]
    got = with_latest(
        spark.createDataFrame([(i, k, at(s)) for i, k, s in events], "id int, k string, t timestamp"),
        spark.createDataFrame([(k, at(s), v) for k, s, v in states], "k string, t timestamp, v string"), ["k"], "t", "v",
    )
    want = {i: max(((s, v) for key, s, v in states if key == k and s <= t), default=(0, None))[1] for i, k, t in events}
    assert {r.id: r.v for r in got.collect()} == want
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = got.filter("k = 'busy'").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))  # the busy key is on all tasks

"""Batches loaded late, repeatedly and in any order, against loads in time order."""

import datetime as dt

import pytest

from pricevault.operators.quality import GateError
from pricevault.plans.catch_up import catch_up, load_batch
from pricevault.plans.daily_load import run_daily_load
from pricevault.schemas import LOAD_RUNS_SCHEMA
from pricevault.sources.growing_history import read_folded
from pricevault.sources.history_store import read_store
from tests.test_growing_history import START, _raw, _rows

#: Made-up prices of four assets on five days: unchanged, changing, returning and absent ones.
DAYS = [
    {"a": 1.0, "b": 1.0, "c": 5.0}, {"a": 1.0, "b": 2.0}, {"a": 3.0, "b": 1.0, "d": 4.0}, {"a": 1.0, "c": 5.0}, {"a": 1.0, "b": 1.0, "c": 6.0},
]


def _day(spark, k):
    return _raw(spark, [(asset, 24 * k, 10 * k, price) for asset, price in DAYS[k].items()])


def _time(k):
    return START + dt.timedelta(days=k, hours=1)


def test_late_batches_give_the_history_of_loads_in_time_order(spark, tmp_path):
    for k in range(len(DAYS)):
        run_daily_load(spark, _day(spark, k), f"{tmp_path}/in-order", _time(k))
    want = _rows(read_store(spark, f"{tmp_path}/in-order"))
    for k in (3, 0, 4, 2, 1, 2):  # the last one is loaded again
        load_batch(spark, _day(spark, k), f"{tmp_path}/late", _time(k))
    assert _rows(read_folded(spark, f"{tmp_path}/late")) == want
    with pytest.raises(GateError):
        load_batch(spark, _day(spark, 1), f"{tmp_path}/late", _time(1), max_duplicate_keys=-1)
    assert _rows(read_folded(spark, f"{tmp_path}/late")) == want


def test_missed_batches_of_the_log_are_recovered(spark, tmp_path):
    raw = _day(spark, 0).unionAll(_day(spark, 1)).unionAll(_day(spark, 2)).unionAll(_day(spark, 4))
    runs = [(1, _time(0), "success"), (2, _time(1), "failed"), (3, _time(1), "running"), (4, _time(2), "failed"), (5, _time(2), "success")]
    blank = dict.fromkeys(LOAD_RUNS_SCHEMA.fieldNames())
    log = spark.createDataFrame([tuple((blank | {"run_id": i, "batch_ts": t, "started_at": t, "status": s}).values()) for i, t, s in runs], LOAD_RUNS_SCHEMA)
    got = catch_up(spark, raw, log, str(tmp_path)).select("crypto_id", "price_usd", "effective_date", "recovered").collect()
    at = {_time(k).replace(tzinfo=None): k for k in range(len(DAYS))}
    assert sorted((r[0], r[1], at[r[2].replace(tzinfo=None)], r[3]) for r in got) == [
        ("a", 1.0, 0, False), ("a", 3.0, 2, False), ("b", 1.0, 0, False), ("b", 1.0, 2, False), ("b", 2.0, 1, True), ("c", 5.0, 0, False), ("d", 4.0, 2, False)
    ]

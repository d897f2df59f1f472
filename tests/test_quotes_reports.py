"""Price validity, gates, and dashboard reports on hand-built rows."""

import datetime as dt
import os

import pytest
from pricevault.operators import quality, quotes, reports, scd2
from pricevault.operators.history import as_of
from pricevault.schemas import HISTORY_SCHEMA, QUOTE_SCHEMA
from tests.rowcompare import spark_rows

UTC = dt.timezone.utc


def test_valid_and_rejected_split_exactly(spark):
    prices = [None, 0.0, -1.0, float("nan"), float("inf"), 1e-9, 5.0]
    df = spark.createDataFrame([(f"k{i}", "s", "n", p, None, None, None, None) for i, p in enumerate(prices)], QUOTE_SCHEMA)
    ok = sorted(r.price_usd for r in quotes.valid(df).collect())
    bad = {r.crypto_id: r.reason for r in quotes.rejected(df).collect()}
    assert ok == [1e-9, 5.0]
    assert bad == {"k0": "null", "k1": "zero", "k2": "negative", "k3": "nan", "k4": "infinite"}


def _raw(spark, rows):
    return spark.createDataFrame(rows, "snapshot_id bigint, id string, current_price double")


def test_duplicate_gate(spark):
    three = _raw(spark, [(1, "a", 1.0), (1, "a", 1.0), (1, "a", 1.0), (1, "b", 1.0)])
    two_twice = _raw(spark, [(1, "a", 1.0), (1, "a", 1.0), (1, "b", 1.0), (1, "b", 1.0)])
    assert quality.check_duplicates(three, 0).first().passed is False
    assert quality.check_duplicates(three, 1).first().passed is True
    assert quality.check_duplicates(two_twice, 0).first().passed is False
    assert quality.check_duplicates(two_twice, 1).first().passed is False


def test_batch_gates_raise(spark):
    rows = [("a", "s", "n", 1.0, None, None, None, None), ("a", "s", "n", 2.0, None, None, None, None)]
    with pytest.raises(quality.GateError):
        quality.enforce_batch_gates(spark.createDataFrame(rows, QUOTE_SCHEMA))
    null_key = [(None, "s", "n", 1.0, None, None, None, None)]
    with pytest.raises(quality.GateError):
        quality.enforce_batch_gates(spark.createDataFrame(null_key, QUOTE_SCHEMA))
    bad_price = [("a", "s", "n", -1.0, None, None, None, None)]
    with pytest.raises(quality.GateError):
        quality.enforce_batch_gates(spark.createDataFrame(bad_price, QUOTE_SCHEMA))


def _hist(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


T = dt.datetime(2025, 3, 1, 19, 5, 59, tzinfo=UTC)


def test_metrics_on_empty_history(spark):
    row = reports.history_metrics(_hist(spark, [])).first()
    assert tuple(row) == (0, None, None, None)
    text = reports.history_metrics_formatted(_hist(spark, [])).first()
    assert tuple(text) == ("0", None, None, None)


def test_latest_prices_order_and_trend(spark):
    rows = [
        ("b", "B", "Same, \"q\" 'x'", 5.0, None, None, None, None, T, None, True),
        ("a", "A", "Same, \"q\" 'x'", 5.0, None, None, None, None, T, None, True),
        ("c", "C", "C", None, None, None, None, None, T, None, True),
        ("d", "D", "D", float("nan"), None, None, None, None, T, None, True),
        ("e", "E", "E", 9.0, None, None, None, None, T, T, False),
    ]
    h = _hist(spark, rows)
    order = [r.crypto_id for r in sorted(reports.latest_prices(h).collect(), key=lambda r: r.position)]
    assert order == ["c", "d", "a", "b"]
    names = [r.name for r in sorted(reports.asset_names(h).collect(), key=lambda r: r.position)]
    assert names == ["C", "D", "Same, \"q\" 'x'"]
    trend = reports.price_trend(h, "Same, \"q\" 'x'").collect()
    assert sorted(r.crypto_id for r in trend) == ["a", "b"]
    bound = reports.trend_sql(spark, h, "Same, \"q\" 'x'").collect()
    assert len(bound) == 2
    assert reports.trend_sql(spark, h, "x' OR '1'='1").count() == 0


def test_history_at_an_instant_from_sql_text(spark, sf_small):
    history = scd2.repair(spark.read.parquet(os.path.join(sf_small, "price_history.parquet")))
    reports.register_history_at(spark, history)
    instant = dt.datetime(2025, 4, 15, 12, tzinfo=dt.timezone.utc)
    got = spark.sql("SELECT * FROM price_history_at(:instant) WHERE price_usd > :least", args={"instant": instant, "least": 1.0})
    want = as_of(history, instant).filter("price_usd > 1.0")
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr) and want.count() > 0

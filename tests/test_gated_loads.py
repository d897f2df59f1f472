"""Loads of single fetches and pages behind the gates, and the market index, on small hand-worked rows."""

import datetime as dt
import json

import pytest

from pricevault import jobs
from pricevault.operators import history as hist
from pricevault.plans.gated_loads import load_fetches, load_pages
from pricevault.schemas import FEED_PAGES_SCHEMA, HISTORY_SCHEMA, QUOTES_SCHEMA
from pricevault.sources.tables import read_history

UTC = dt.timezone.utc


def _at(day, hour=12):
    return dt.datetime(2025, 3, day, hour, tzinfo=UTC)


def _quotes(spark, rows):
    """Rows of (fetch, time, id, price)."""
    names = QUOTES_SCHEMA.fieldNames()
    filled = [{"snapshot_id": s, "fetched_at": t, "id": i, "symbol": i, "name": i, "current_price": p, "market_cap": 5.0} for s, t, i, p in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in filled], QUOTES_SCHEMA)


def test_a_refused_fetch_changes_nothing(spark, tmp_path):
    twice = [(3, _at(3), i, 9.0) for i in "aabb"]
    rows = [(1, _at(1), "a", 1.0), (1, _at(1), "a", 1.0), (1, _at(1), "b", 2.0), (2, _at(2), "a", 7.0), (2, _at(2), "b", None),
            *twice, (4, _at(3, 13), "a", 1.0), (4, _at(3, 13), "b", 3.0), (5, _at(4), "c", 1.0)]
    log = load_fetches(_quotes(spark, rows), str(tmp_path / "h")).orderBy("load_ts").collect()
    assert [tuple(r)[2:] for r in log] == [
        ("loaded", 3, 2, 0, 2), ("bad_prices", 2, 0, 0, 2), ("duplicate_keys", 4, 0, 0, 2), ("loaded", 2, 0, 1, 3), ("loaded", 1, 1, 0, 4),
    ]
    stored = read_history(spark, str(tmp_path / "h")).orderBy("crypto_id", "effective_date").collect()
    assert [(r.crypto_id, r.price_usd, r.is_current) for r in stored] == [("a", 1.0, True), ("b", 2.0, False), ("b", 3.0, True), ("c", 1.0, True)]


def test_pages_become_history(spark, tmp_path):
    def page(key, day, *objects, status=200, body=None):
        text = body or json.dumps([{"id": i, "symbol": i, "name": i, "current_price": p, "market_cap": 1} for i, p in objects])
        return (key, _at(day), "usd", "market_cap_desc", 10, 1, status, text)

    pages = [
        page(1, 1, ("a", 1.0), ("b", 2.0), ("a", 1.5)),  # one repeated id: its last object counts
        page(1, 1, ("a", 1.0), ("b", 2.0), ("a", 1.5)),  # the same page again
        page(2, 1, ("b", 4)),  # same time, higher page
        page(3, 2, ("a", 9), ("a", 8), ("b", 9), ("b", 8)),  # two repeated ids
        page(4, 3, ("a", 9), status=500), page(5, 4, body='[{"id":"a","current_price":3}'),
        page(6, 5, ("a", 2.0), ("b", 0), (None, 5.0)),
    ]
    got = load_pages(spark, spark.createDataFrame(pages, FEED_PAGES_SCHEMA), str(tmp_path)).orderBy("crypto_id", "effective_date")
    assert [(r.crypto_id, r.price_usd, r.is_current) for r in got.collect()] == [("a", 1.5, False), ("a", 2.0, True), ("b", 4.0, True)]
    failed = {r.page_id: r.reason for r in spark.read.parquet(str(tmp_path / "failed")).collect()}
    assert failed == {3: "duplicate_keys", 4: "http_error", 5: "malformed"}
    assert load_pages(spark, spark.createDataFrame([], FEED_PAGES_SCHEMA), str(tmp_path / "none")).count() == 0


def test_index_is_chained(spark):
    rows = [("a", 1, 100.0), ("b", 1, 50.0), ("c", 1, None), ("a", 2, 110.0), ("b", 3, 100.0), ("c", 3, 500.0), ("b", 5, float("nan"))]
    full = [(k, k, k, 1.0, cap, None, None, None, _at(day), None, True) for k, day, cap in rows]
    got = hist.largest_assets_index(spark.createDataFrame(full, HISTORY_SCHEMA), 2).orderBy("snapshot_date").collect()
    assert [r.members for r in got] == [0, 2, 2, 2, 2]
    assert got[0].change_pct is None
    levels = [100, 100 * 160 / 150, 100 * 160 / 150 * 210 / 160]
    assert [r.index_level for r in got] == pytest.approx([*levels, levels[-1], levels[-1]])


def test_load_log_adds_up(spark, sf_small):
    log = jobs.fetch_load_log_job(spark, sf_small).orderBy("load_ts", "snapshot_id").collect()
    total = 0
    for r in log:
        total += r.new_keys + r.changed_keys
        assert r.history_rows == total and (r.outcome == "loaded" or r.new_keys + r.changed_keys == 0)
    assert total > 0

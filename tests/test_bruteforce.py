"""Jobs without an exact SQL statement, checked against plain-Python versions or allowed errors."""

import csv
import datetime as dt
import json
import math
import os
import re
import tempfile

import pytest

from pricevault import jobs
from pricevault.operators import market
from pricevault.schemas import RAW_FIELDS
from tests.rowcompare import duck_connection, duck_rows, spark_rows

NUMERIC = {n for n, t in RAW_FIELDS if t.typeName() in ("double", "long")}
TIMES = {n for n, t in RAW_FIELDS if t.typeName() == "timestamp"}
NAMES = [n for n, _ in RAW_FIELDS]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _parse_line(text):
    """One archive data line parsed with Python's csv module; None when it must be rejected."""
    if text.endswith("\r"):
        text = text[:-1]
    fields = next(csv.reader([text], quotechar='"', doublequote=True))
    if len(fields) != 26:
        return None
    out = {}
    for n, v in zip(NAMES, fields):
        if v == "":
            out[n] = None
        elif n in NUMERIC:
            try:
                x = float(v)
            except ValueError:
                return None
            if n == "market_cap_rank":
                if x != math.floor(x):
                    return None
                x = int(x)
            out[n] = x
        elif n in TIMES:
            try:
                out[n] = dt.datetime.fromisoformat(v).astimezone(dt.timezone.utc).replace(tzinfo=None)
            except ValueError:
                return None
        elif n == "roi":
            r = json.loads(v.replace("'", '"'))
            out[n] = (r.get("times"), r.get("currency"), r.get("percentage"))
        else:
            out[n] = v
    return out


def _brute_lines(spark, folder):
    lines = spark.read.parquet(os.path.join(folder, "archive_lines.parquet")).collect()
    rows = []
    for r in lines:
        if r.line_no == 1:
            continue
        p = _parse_line(r.line)
        if p is not None:
            day = dt.date.fromisoformat(re.search(r"(\d{4}-\d{2}-\d{2})", r.archive_file).group(1))
            rows.append((r.archive_file, r.line_no, r.line, day, p))
    return rows


def test_archive_scan_matches_python_csv(spark, folder):
    got = spark_rows(jobs.archive_scan_job(spark, folder))
    cols = ["id", "symbol", "name", "current_price", "market_cap", "market_cap_rank", "market_cap_change_24h",
            "total_volume", "high_24h", "low_24h", "max_supply", "roi", "last_updated"]
    want = []
    from tests.rowcompare import _norm

    for f, n, _, day, p in _brute_lines(spark, folder):
        want.append(tuple(_norm(x) for x in [f, n, day] + [p[c] for c in cols]))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_archive_backfill_matches_python_walk(spark, folder):
    seen, per_day = set(), {}
    for f, n, line, day, p in _brute_lines(spark, folder):
        if (f, line) in seen:
            continue
        seen.add((f, line))
        price = p["current_price"]
        if price is None or math.isnan(price) or math.isinf(price) or price <= 0:
            continue
        lu = p["last_updated"]
        key = (lu is not None, lu or dt.datetime.min, f, n)
        cur = per_day.get((p["id"], day))
        if cur is None or key > cur[0]:
            per_day[(p["id"], day)] = (key, p)
    versions = []
    by_id = {}
    for (i, day), (_, p) in per_day.items():
        by_id.setdefault(i, []).append((day, p))
    for i, seq in by_id.items():
        seq.sort(key=lambda x: x[0])
        starts, prev = [], None
        for day, p in seq:
            vals = (p["current_price"], p["market_cap"])
            if prev is None or vals != prev:
                starts.append((day, p))
            prev = vals
        for k, (day, p) in enumerate(starts):
            start = dt.datetime.combine(day, dt.time())
            end = dt.datetime.combine(starts[k + 1][0], dt.time()) if k + 1 < len(starts) else None
            versions.append((i, p["symbol"], p["name"], p["current_price"], p["market_cap"], p["total_volume"],
                             p["high_24h"], p["low_24h"], start, end, end is None))
    from tests.rowcompare import _norm

    want = [tuple(_norm(x) for x in v) for v in versions]
    got = spark_rows(jobs.archive_backfill_job(spark, folder))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_approximate_figures_within_allowed_error(spark, folder):
    con = duck_connection(folder)
    exact = {r[0]: r[1] for r in con.execute(market.APPROX_DISTINCT_ASSETS_SQL).fetchall()}
    for r in jobs.approx_distinct_assets_daily_job(spark, folder).collect():
        assert abs(r.assets_estimate - exact[r.snapshot_date]) <= 0.05 * exact[r.snapshot_date]
    q = {r[0]: r for r in con.execute(market.APPROX_PRICE_QUANTILES_SQL).fetchall()}
    for r in jobs.approx_price_quantiles_job(spark, folder).collect():
        e = q[r.crypto_id]
        assert r.quotes == e[1]
        for got, want in zip((r.p05, r.p50, r.p95), e[2:]):
            assert abs(got - want) <= 0.01 * abs(want)
        assert r.p05 <= r.p50 <= r.p95


def test_roi_round_trip_over_table(spark, folder):
    for r in jobs.roi_roundtrip_job(spark, folder).collect():
        raw_roi = r.roi_back
        assert (r.roi_text is None) == (raw_roi is None)
    raw = spark.read.parquet(os.path.join(folder, "market_quotes.parquet")).select("snapshot_id", "id", "roi")
    back = jobs.roi_roundtrip_job(spark, folder).select("snapshot_id", "id", "roi_back")
    assert sorted(spark_rows(raw), key=repr) == sorted(spark_rows(back), key=repr)


def test_watermarked_windows_are_final_and_bounded(spark, folder):
    out = jobs.stream_watermarked_windows_job(spark, folder).collect()
    keys = [(r.crypto_id, r.window_start) for r in out]
    assert len(keys) == len(set(keys))
    con = duck_connection(folder)
    from pricevault.streaming.quotes import STREAM_HOURLY_COUNTS_SQL

    exact = {(r[0], r[1].astimezone(dt.timezone.utc).replace(tzinfo=None)): r[2] for r in con.execute(STREAM_HOURLY_COUNTS_SQL).fetchall()}
    for r in out:
        assert r.quotes <= exact[(r.crypto_id, r.window_start)]

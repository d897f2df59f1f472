"""The history that grows step by step: any order of arrival, retried steps, and what a step reads."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pricevault.operators import scd2
from pricevault.operators.quality import GateError
from pricevault.plans.replay import replay_fetches
from pricevault.schemas import QUOTES_SCHEMA
from pricevault.sources import growing_history as gh
from tests.rowcompare import spark_rows

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _raw(spark, rows):
    """Raw quotes from (id, hours since the start, snapshot, price)."""
    blank = dict.fromkeys(QUOTES_SCHEMA.fieldNames())
    full = [blank | {"id": k, "fetched_at": START + dt.timedelta(hours=h), "snapshot_id": s, "current_price": p, "market_cap": 1.0} for k, h, s, p in rows]
    return spark.createDataFrame([tuple(r.values()) for r in full], QUOTES_SCHEMA)


def _quotes(spark, rows):
    return scd2.distinct_valid_quotes(_raw(spark, rows))


def _rows(df):
    return sorted(spark_rows(df), key=repr)


def _made_up(seed, n=160):
    """Few prices and few hours, so that prices return and quotes share their time."""
    rnd = random.Random(seed)
    return [(f"k{rnd.randrange(3)}", rnd.randrange(90), s, float(rnd.randrange(1, 4))) for s in range(n)]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival_equals_backfill(spark, tmp_path, seed):
    rows = _made_up(seed)
    for k in range(4):  # each step brings quotes from the whole span; the third is repeated, the last brings old ones again
        step = rows[k::4] + (rows[:9] if k == 3 else [])
        for _ in range(2 if k == 2 else 1):
            gh.fold_quotes(spark, str(tmp_path), _quotes(spark, step), k)
    assert _rows(gh.read_folded(spark, str(tmp_path))) == _rows(scd2.backfill(_raw(spark, rows)))


def test_replay_equals_backfill(spark):
    raw = _raw(spark, _made_up(3))
    assert _rows(replay_fetches(spark, raw, step="day")) == _rows(scd2.backfill(raw))
    assert replay_fetches(spark, raw.limit(0)).count() == 0


def _bytes_read(df):
    """Size of the files that a scan opens, from its own figures."""
    plan = df._jdf.queryExecution().executedPlan()
    df._jdf.queryExecution().toRdd().count()
    scan = plan.collectLeaves().head()
    return scan.metrics().get("filesSize").get().value()


def test_a_step_reads_no_more_as_quotes_pile_up(spark, tmp_path):
    root, read = str(tmp_path), []
    for day in range(8):
        gh.fold_quotes(spark, root, _quotes(spark, [(f"k{i}", 24 * day + i % 5, 100 * day + i, 1.0 + day) for i in range(60)]), day)
        today = (START + dt.timedelta(days=day)).date()
        read.append((_bytes_read(gh.quotes_since(spark, root, today, day)), _bytes_read(spark.read.parquet(f"{root}/quotes"))))
    assert read[-1][0] < 1.3 * read[0][0] and read[-1][1] > 6 * read[0][1]
    assert gh.read_folded(spark, root).filter("is_current").count() == 60


def test_refused_step_leaves_the_history_readable(spark, tmp_path):
    root = str(tmp_path)
    gh.fold_quotes(spark, root, _quotes(spark, [("a", 0, 1, 1.0), ("a", 5, 2, 2.0)]), 0, unique_keys=True)
    before = _rows(gh.read_folded(spark, root))
    with pytest.raises(GateError):  # two prices at one time
        gh.fold_quotes(spark, root, _quotes(spark, [("a", 3, 3, 7.0), ("a", 3, 4, 8.0)]), 1, unique_keys=True)
    assert _rows(gh.read_folded(spark, root)) == before
    gh.fold_quotes(spark, root, _quotes(spark, [("a", 3, 3, 7.0)]), 1, unique_keys=True)
    after = gh.read_folded(spark, root).orderBy("effective_date").select("price_usd", F.col("end_date").isNull()).collect()
    assert [tuple(r) for r in after] == [(1.0, False), (7.0, False), (2.0, True)]

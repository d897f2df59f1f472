"""Price forecasts of made-up random walks, whose next prices are known."""

import datetime as dt
import math
import random

from pricevault.operators.history import price_forecast

START = dt.datetime(2025, 3, 1, 19, 5, tzinfo=dt.timezone.utc)


def test_next_prices_lie_in_the_band(spark):
    rnd, rows, following = random.Random(4), [], {}
    for asset in range(300):
        price, size = 10.0 ** rnd.uniform(-3, 4), rnd.uniform(0.005, 0.08)
        for day in range(60):
            rows.append((f"k{asset}", price, START + dt.timedelta(days=day)))
            price *= math.exp(rnd.gauss(0, size))
        following[f"k{asset}"] = price
    got = price_forecast(spark.createDataFrame(rows, "crypto_id string, price_usd double, effective_date timestamp")).collect()
    inside = [r.low_price <= following[r.crypto_id] <= r.high_price for r in got]
    assert len(inside) == 300 and 0.7 < sum(inside) / 300 < 0.9
    assert {r.forecast_date for r in got} == {dt.date(2025, 4, 30)}


def test_steady_growth_goes_on_and_odd_prices_are_left_out(spark):
    grown = [("up", 1.01**day, START + dt.timedelta(days=day)) for day in range(90)]
    rows = [*grown, ("once", 5.0, START), ("up", float("nan"), START + dt.timedelta(days=90)), ("up", 0.0, START + dt.timedelta(days=91)), ("none", None, START)]
    got = {r.crypto_id: r for r in price_forecast(spark.createDataFrame(rows, "crypto_id string, price_usd double, effective_date timestamp")).collect()}
    assert set(got) == {"up", "once"}
    assert 1.005 < got["up"].forecast_price / got["up"].last_price < 1.01
    assert math.isclose(got["once"].forecast_price, 5.0) and got["once"].low_price is None
    assert price_forecast(spark.createDataFrame([], "crypto_id string, price_usd double, effective_date timestamp")).count() == 0

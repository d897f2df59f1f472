"""Analytics over a valid type 2 history: point-in-time views, changes between instants, movers,
version lifetimes, and display-name bookkeeping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricevault.functions.calendar import hours_between, time_bucket, utc_date
from pricevault.functions.prices import valid_price_filter
from pricevault.operators.sequence import with_latest, with_previous


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


def as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """Each asset's version valid at ``instant``: effective_date <= instant < end_date (or open)."""
    t = _ts(instant)
    return history.filter(
        (F.col("effective_date") <= t) & (F.col("end_date").isNull() | (F.col("end_date") > t))
    ).select("crypto_id", "symbol", "name", "price_usd", "market_cap", "effective_date", "end_date")


def changes_between(history: DataFrame, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """Each asset's price at two instants, whether the version changed, and the percent change
    (null when the first price is zero or not finite)."""
    a = as_of(history, t1).select("crypto_id", F.col("price_usd").alias("price_t1"), F.col("effective_date").alias("e1"))
    b = as_of(history, t2).select("crypto_id", F.col("price_usd").alias("price_t2"), F.col("effective_date").alias("e2"))
    p1 = F.col("price_t1")
    usable = (p1 != 0) & ~F.isnan(p1) & (F.abs(p1) != F.lit(float("inf")))
    return a.join(b, "crypto_id").select(
        "crypto_id",
        "price_t1",
        "price_t2",
        (F.col("e1") != F.col("e2")).alias("changed"),
        F.when(usable, F.lit(100.0) * (F.col("price_t2") - p1) / p1).alias("pct_change"),
    )


def quote_drift(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Every valid quote beside the price that the history held when it was fetched, and its drift in percent.

    ``history`` must be valid: of its seamless versions the one valid at a moment is the latest that has started.
    Repeated deliveries of a quote count once. The version's columns are null for quotes before an asset's first
    version; the drift is null as well where the stored price is zero or not finite.
    """
    fetched = raw.filter(valid_price_filter("current_price")).select(
        "snapshot_id", F.col("id").alias("crypto_id"), "fetched_at", F.col("current_price").alias("quote_price")
    )
    versions = history.select(
        "crypto_id", F.col("effective_date").alias("fetched_at"), F.struct("effective_date", "price_usd").alias("version")
    )
    old, new = F.col("version.price_usd"), F.col("quote_price")
    usable = (old != 0) & ~F.isnan(old) & (F.abs(old) != F.lit(float("inf")))
    return with_latest(fetched.dropDuplicates(["snapshot_id", "crypto_id"]), versions, ["crypto_id"], "fetched_at", "version").select(
        "snapshot_id", "crypto_id", "fetched_at", "quote_price", F.col("version.effective_date").alias("version_start"),
        old.alias("history_price"), F.when(usable, F.lit(100.0) * (new - old) / old).alias("drift_pct"),
    )


def price_forecast(history: DataFrame, half_life_days: float = 14.0, band: float = 1.2816) -> DataFrame:
    """Each asset's expected price one day after the last version of the whole history, to extend its trend.

    Log price changes are weighted by their age. Their mean is the drift, shrunk towards none while an asset has few
    changes; their size gives ``low_price`` and ``high_price``, which hold the next price in four of five cases if
    changes are independent (``band`` standard deviations to each side). An asset with one version is expected to stay
    where it is, without a band. Prices that are zero or not finite are left out.
    """
    usable = history.filter(valid_price_filter("price_usd")).select("crypto_id", "price_usd", "effective_date")
    last = usable.agg(F.max("effective_date")).first()[0]
    day = time_bucket("effective_date", 86_400)
    steps = with_previous(usable, ["crypto_id"], [F.col("effective_date")], ["price_usd", "effective_date"], day)
    age = hours_between("effective_date", F.lit(last).cast("timestamp")) / 24
    days = F.when(F.col("has_prev"), F.greatest(hours_between("prev_effective_date", "effective_date") / 24, F.lit(1 / 24)))
    moved = F.log(F.col("price_usd") / F.col("prev_price_usd"))
    steps = steps.withColumns({"w": F.pow(F.lit(0.5), age / half_life_days), "days": days, "moved": moved})
    per_asset = steps.groupBy("crypto_id").agg(
        F.max_by("price_usd", "effective_date").alias("last_price"),
        F.count("days").alias("changes"),
        (F.sum(F.col("w") * F.col("moved")) / F.sum(F.col("w") * F.col("days"))).alias("drift"),
        F.sqrt(F.sum(F.col("w") * F.col("moved") ** 2 / F.col("days")) / F.sum(F.when(F.col("has_prev"), F.col("w")))).alias("spread"),
    )
    expected = F.log("last_price") + F.coalesce("drift", F.lit(0.0)) * F.col("changes") / (F.col("changes") + 30)
    return per_asset.select(
        "crypto_id", F.date_add(utc_date(F.lit(last).cast("timestamp")), 1).alias("forecast_date"), "last_price", F.exp(expected).alias("forecast_price"),
        F.exp(expected - band * F.col("spread")).alias("low_price"), F.exp(expected + band * F.col("spread")).alias("high_price"), "changes",
    )


def top_movers(changes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` greatest and ``n`` least percent changes (ties by key), ranked within direction.

    Each side is a distributed top-k (``orderBy().limit()``), so only ``n`` rows per task move.
    """
    c = changes.filter(F.col("pct_change").isNotNull()).select("crypto_id", "pct_change")

    def side(direction: str, order: Column) -> DataFrame:
        best = c.orderBy(order, "crypto_id").limit(n).withColumn("direction", F.lit(direction))
        rank = F.row_number().over(Window.partitionBy("direction").orderBy(order, "crypto_id")).cast("int")
        return best.select("direction", rank.alias("rank"), "crypto_id", "pct_change")

    return side("gain", F.col("pct_change").desc()).unionByName(side("loss", F.col("pct_change").asc()))


def version_durations(history: DataFrame) -> DataFrame:
    """Per asset: versions, closed versions and mean/min/max hours of the closed ones."""
    h = F.when(F.col("end_date").isNotNull(), hours_between("effective_date", "end_date"))
    return history.groupBy("crypto_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count("end_date").alias("closed_versions"),
        F.avg(h).alias("avg_hours"),
        F.min(h).alias("min_hours"),
        F.max(h).alias("max_hours"),
    )


def changes_daily(history: DataFrame) -> DataFrame:
    """Per UTC day of a valid history: versions opened, first versions (new assets), and versions
    closed. Two partially aggregated counts joined on the day."""
    from pricevault.functions.calendar import utc_date

    first_start = history.groupBy("crypto_id").agg(F.min("effective_date").alias("first_start"))
    opened = (
        history.join(first_start, "crypto_id")
        .groupBy(utc_date("effective_date").alias("change_date"))
        .agg(
            F.count(F.lit(1)).alias("versions_opened"),
            F.count_if(F.col("effective_date") == F.col("first_start")).alias("new_assets"),
        )
    )
    closed = (
        history.filter(F.col("end_date").isNotNull())
        .groupBy(utc_date("end_date").alias("change_date"))
        .agg(F.count(F.lit(1)).alias("versions_closed"))
    )
    return opened.join(closed, "change_date", "full").select(
        "change_date",
        F.coalesce("versions_opened", F.lit(0)).alias("versions_opened"),
        F.coalesce("new_assets", F.lit(0)).alias("new_assets"),
        F.coalesce("versions_closed", F.lit(0)).alias("versions_closed"),
    )


def name_collisions(history: DataFrame) -> DataFrame:
    """Display names used by more than one asset id, with the sorted ids."""
    return (
        history.select("name", "crypto_id")
        .distinct()
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("id_count"), F.sort_array(F.collect_list("crypto_id")).alias("ids"))
        .filter(F.col("id_count") > 1)
    )


def name_history(history: DataFrame) -> DataFrame:
    """Versions at which an asset's display name or symbol changed, with old and new values.

    Rows sharing an effective_date collapse to the least (name, symbol) pair.
    """
    per_version = history.groupBy("crypto_id", "effective_date").agg(
        F.min(F.struct("name", "symbol")).alias("v")
    )
    seq = with_previous(
        per_version.select("crypto_id", "effective_date", "v.name", "v.symbol"),
        ["crypto_id"],
        [F.col("effective_date")],
        ["name", "symbol"],
        time_bucket("effective_date"),
    )
    moved = F.col("has_prev") & (
        ~F.col("name").eqNullSafe(F.col("prev_name")) | ~F.col("symbol").eqNullSafe(F.col("prev_symbol"))
    )
    return seq.filter(moved).select(
        "crypto_id",
        "effective_date",
        F.col("prev_name").alias("old_name"),
        F.col("name").alias("new_name"),
        F.col("prev_symbol").alias("old_symbol"),
        F.col("symbol").alias("new_symbol"),
    )


NAME_COLLISIONS_SQL = """
SELECT name, count(DISTINCT crypto_id) AS id_count, list_sort(list(DISTINCT crypto_id)) AS ids
FROM price_history GROUP BY name HAVING count(DISTINCT crypto_id) > 1
"""

NAME_HISTORY_SQL = """
WITH v AS (
  SELECT crypto_id, effective_date, min(struct_pack(name, symbol)) AS p FROM price_history GROUP BY 1, 2
), s AS (
  SELECT crypto_id, effective_date, p.name AS name, p.symbol AS symbol,
         lag(p.name) OVER w AS old_name, lag(p.symbol) OVER w AS old_symbol, row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY crypto_id ORDER BY effective_date)
)
SELECT crypto_id, effective_date, old_name, name AS new_name, old_symbol, symbol AS new_symbol
FROM s WHERE rn > 1 AND (name IS DISTINCT FROM old_name OR symbol IS DISTINCT FROM old_symbol)
"""


def _on_repaired(body: str) -> str:
    from pricevault.operators.scd2 import REPAIR_SQL

    return f"WITH R AS ({REPAIR_SQL}) {body}"


def _as_of_sql(instant: str) -> str:
    return (f"SELECT crypto_id, symbol, name, price_usd, market_cap, effective_date, end_date FROM R "
            f"WHERE effective_date <= TIMESTAMPTZ '{instant}' "
            f"AND (end_date IS NULL OR end_date > TIMESTAMPTZ '{instant}')")


# DuckDB statements over the repaired history, with the standard instants.
HISTORY_AS_OF_SQL = _on_repaired(_as_of_sql("2025-04-15 12:00:00+00"))

CHANGES_BETWEEN_SQL = _on_repaired(f"""
SELECT a.crypto_id, a.price_usd AS price_t1, b.price_usd AS price_t2, a.effective_date <> b.effective_date AS changed,
       CASE WHEN a.price_usd <> 0 AND NOT isnan(a.price_usd) AND NOT isinf(a.price_usd)
            THEN 100.0 * (b.price_usd - a.price_usd) / a.price_usd END AS pct_change
FROM ({_as_of_sql("2025-04-01 00:00:00+00")}) a JOIN ({_as_of_sql("2025-05-01 00:00:00+00")}) b USING (crypto_id)
""")

QUOTE_DRIFT_SQL = _on_repaired("""
SELECT q.snapshot_id, q.id AS crypto_id, q.fetched_at, q.current_price AS quote_price, r.effective_date AS version_start,
       r.price_usd AS history_price,
       CASE WHEN r.price_usd <> 0 AND NOT isnan(r.price_usd) AND abs(r.price_usd) < 'inf'::DOUBLE
            THEN 100.0 * (q.current_price - r.price_usd) / r.price_usd END AS drift_pct
FROM (SELECT DISTINCT snapshot_id, id, fetched_at, current_price FROM market_quotes
      WHERE current_price > 0 AND current_price < 'inf'::DOUBLE AND NOT isnan(current_price)) q
ASOF LEFT JOIN r ON q.id = r.crypto_id AND q.fetched_at >= r.effective_date
""")

TOP_MOVERS_SQL = f"""
WITH C AS ({CHANGES_BETWEEN_SQL}), N AS (SELECT * FROM C WHERE pct_change IS NOT NULL)
SELECT * FROM (
  SELECT 'gain' AS direction, CAST(row_number() OVER (ORDER BY pct_change DESC, crypto_id) AS INTEGER) AS rank,
         crypto_id, pct_change FROM N)
WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'loss' AS direction, CAST(row_number() OVER (ORDER BY pct_change ASC, crypto_id) AS INTEGER) AS rank,
         crypto_id, pct_change FROM N)
WHERE rank <= 10
"""

VERSION_DURATIONS_SQL = _on_repaired("""
SELECT crypto_id, count(*) AS versions, count(end_date) AS closed_versions,
       avg((epoch_us(end_date) - epoch_us(effective_date)) / 3600000000.0) AS avg_hours,
       min((epoch_us(end_date) - epoch_us(effective_date)) / 3600000000.0) AS min_hours,
       max((epoch_us(end_date) - epoch_us(effective_date)) / 3600000000.0) AS max_hours
FROM R GROUP BY crypto_id
""")

HISTORY_CHANGES_DAILY_SQL = _on_repaired("""
, F AS (SELECT crypto_id, min(effective_date) AS first_start FROM R GROUP BY crypto_id),
O AS (SELECT CAST(timezone('UTC', effective_date) AS DATE) AS change_date, count(*) AS versions_opened,
             count(*) FILTER (WHERE effective_date = first_start) AS new_assets
      FROM R JOIN F USING (crypto_id) GROUP BY 1),
C AS (SELECT CAST(timezone('UTC', end_date) AS DATE) AS change_date, count(*) AS versions_closed
      FROM R WHERE end_date IS NOT NULL GROUP BY 1)
SELECT change_date, coalesce(versions_opened, 0) AS versions_opened, coalesce(new_assets, 0) AS new_assets,
       coalesce(versions_closed, 0) AS versions_closed
FROM O FULL JOIN C USING (change_date)
""")


def largest_assets_index(history: DataFrame, members: int = 10) -> DataFrame:
    """Daily index of the largest assets by market cap, chained from 100 on the first date.

    A date's members are the ``members`` assets with the largest cap on the date before that still have a cap.
    An asset's cap on a date is that of its latest version started by then; null, non-finite and non-positive
    caps count as none. All windows hold one row per asset and day, or per day.
    """
    day_end = history.groupBy("crypto_id", utc_date("effective_date").alias("day")).agg(F.max_by("market_cap", "effective_date").alias("cap"))
    span = history.agg(F.min(utc_date("effective_date")).alias("first"), F.max(utc_date("effective_date")).alias("last"))
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy("crypto_id").orderBy("day")), 1), span.select("last").scalar())
    caps = day_end.withColumn("until", until).filter(valid_price_filter("cap"))
    caps = caps.select("crypto_id", "cap", F.explode(F.sequence("day", "until")).alias("day"))

    place = F.row_number().over(Window.partitionBy("day").orderBy(F.col("cap").desc(), "crypto_id"))
    largest = caps.withColumn("place", place).filter(F.col("place") <= members)
    before = largest.select("crypto_id", F.date_add("day", 1).alias("day"), F.col("cap").alias("cap_before"))
    moves = before.join(caps, ["crypto_id", "day"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("members"), (100 * (F.sum("cap") / F.sum("cap_before") - 1)).alias("change_pct")
    )
    days = span.filter(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("day"))
    growth = F.coalesce(1 + F.col("change_pct") / 100, F.lit(1.0))
    return days.join(moves, "day", "left").select(
        F.col("day").alias("snapshot_date"),
        F.coalesce("members", F.lit(0)).alias("members"),
        "change_pct",
        (100 * F.product(growth).over(Window.orderBy("day"))).alias("index_level"),
    )

"""Market analytics over raw quotes: daily closes, OHLC, changes, dominance, volatility, coverage,
feed timeliness, top-k listings, ticker clashes and approximate monitoring figures.

Every per-asset figure is an aggregate with a map-side partial step (``min_by``/``max_by``/``sum``),
so an asset that holds a large share of all quotes ships one partial row per task, never its rows.
Per-day windows hold one row per asset and day, bounded by the asset universe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricevault.functions.calendar import hours_between, time_bucket, utc_date
from pricevault.functions.prices import valid_price_filter
from pricevault.operators.quotes import valid_raw
from pricevault.operators.sequence import with_next, with_previous
from pricevault.sources.tables import reliable_checkpoint


def _order():
    """Quote order within an asset: fetch time, then fetch id.

    One number instead of a struct, so that ``min_by`` and ``max_by`` aggregate by hash and need no sort.
    """
    time = F.coalesce(F.unix_micros("fetched_at"), F.lit(0)).cast("decimal(18,0)")
    fetch = F.coalesce("snapshot_id", F.lit(-(2**63))).cast("decimal(19,0)")
    return (time * F.lit(2 * 10**18).cast("decimal(19,0)") * 10 + fetch).cast("decimal(38,0)")


def daily_last_quote(raw: DataFrame) -> DataFrame:
    """Per id and UTC day of fetch: the last valid quote (greatest fetched_at, then snapshot_id)."""
    last = {"snapshot_id": "snapshot_id", "price_usd": "current_price", "market_cap": "market_cap", "total_volume": "total_volume"}
    return (
        valid_raw(raw)
        .groupBy(F.col("id").alias("crypto_id"), utc_date("fetched_at").alias("snapshot_date"))
        .agg(F.max("fetched_at").alias("fetched_at"), *[F.max_by(c, _order()).alias(name) for name, c in last.items()])
    )


def daily_ohlc(raw: DataFrame) -> DataFrame:
    """Per id and UTC day: open/close by (fetched_at, snapshot_id), high, low and the number of
    distinct quotes (repeated deliveries of one fetch count once)."""
    return (
        valid_raw(raw)
        .groupBy(F.col("id").alias("crypto_id"), utc_date("fetched_at").alias("snapshot_date"))
        .agg(
            F.min_by("current_price", _order()).alias("open"),
            F.max("current_price").alias("high"),
            F.min("current_price").alias("low"),
            F.max_by("current_price", _order()).alias("close"),
            F.count_distinct("snapshot_id").alias("quotes"),
        )
    )


def daily_price_change(closes: DataFrame) -> DataFrame:
    """Day-over-day change of each asset's close, for days whose previous calendar day has a close.

    A join of the closes with themselves shifted by one day: no window over an asset's whole span.
    """
    prev = closes.select(
        "crypto_id",
        F.date_add("snapshot_date", 1).alias("snapshot_date"),
        F.col("price_usd").alias("prev_close"),
    )
    cur = closes.select("crypto_id", "snapshot_date", F.col("price_usd").alias("close"))
    return cur.join(prev, ["crypto_id", "snapshot_date"]).select(
        "crypto_id",
        "snapshot_date",
        "prev_close",
        "close",
        (F.col("close") - F.col("prev_close")).alias("change"),
        (F.lit(100.0) * (F.col("close") - F.col("prev_close")) / F.col("prev_close")).alias("change_pct"),
    )


def price_volatility(changes: DataFrame) -> DataFrame:
    """Per asset: number, mean and sample standard deviation of daily log returns."""
    r = changes.select("crypto_id", F.ln(F.col("close") / F.col("prev_close")).alias("r"))
    return r.groupBy("crypto_id").agg(
        F.count(F.lit(1)).alias("returns"),
        F.avg("r").alias("mean_return"),
        F.stddev_samp("r").alias("volatility"),
    )


def market_dominance(closes: DataFrame) -> DataFrame:
    """Each asset's share of the day's total market cap, over closes with a market cap."""
    c = closes.filter(F.col("market_cap").isNotNull())
    totals = c.groupBy("snapshot_date").agg(F.sum("market_cap").alias("day_total"))
    return c.join(totals, "snapshot_date").select("crypto_id", "snapshot_date", "market_cap", "day_total").withColumn(
        "share_pct",
        F.when(F.col("day_total") != 0, F.lit(100.0) * F.col("market_cap") / F.col("day_total")),
    )


def quote_coverage(raw: DataFrame) -> DataFrame:
    """Per id: rows, distinct fetches, distinct UTC days, first/last fetch and share of all rows."""
    total = raw.select(F.count(F.lit(1))).scalar()
    # a row per fetch first: two distinct counts over the raw rows would triple them before the shuffle
    per_fetch = raw.groupBy(F.col("id").alias("crypto_id"), "snapshot_id", utc_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
    )
    return (
        per_fetch.groupBy("crypto_id")
        .agg(
            F.sum("n").alias("rows"),
            F.count_distinct("snapshot_id").alias("fetches"),
            F.count_distinct("day").alias("days"),
            F.min("first").alias("first_fetch"),
            F.max("last").alias("last_fetch"),
        )
        .withColumn("share", F.col("rows") / total)
    )


def stale_quotes(raw: DataFrame) -> DataFrame:
    """Per UTC day of fetch: rows whose feed time lags the fetch by more than an hour."""
    lag_h = hours_between("last_updated", "fetched_at")
    return raw.groupBy(utc_date("fetched_at").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("last_updated") < F.col("fetched_at") - F.expr("INTERVAL 1 HOUR")).alias("stale_rows"),
        F.count_if(F.col("last_updated").isNull()).alias("missing_time"),
        F.max(lag_h).alias("max_lag_hours"),
    )


def late_quotes(raw: DataFrame) -> DataFrame:
    """Per UTC day of fetch: rows that landed more than an hour after their fetch."""
    late = F.col("ingested_at") > F.col("fetched_at") + F.expr("INTERVAL 1 HOUR")
    return raw.groupBy(utc_date("fetched_at").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(late).alias("late_rows"),
        F.count_distinct(F.when(late, F.col("snapshot_id"))).alias("late_fetches"),
        F.max(hours_between("fetched_at", "ingested_at")).alias("max_delay_hours"),
    )


def top_by_market_cap(closes: DataFrame, page_size: int = 10, page: int = 1) -> DataFrame:
    """Per day, one listing page of assets by market cap (descending, nulls last, then id).

    ``row_number`` with a rank filter is planned as a per-day group limit before the shuffle.
    """
    w = Window.partitionBy("snapshot_date").orderBy(F.col("market_cap").desc_nulls_last(), "crypto_id")
    lo, hi = page_size * (page - 1) + 1, page_size * page
    return (
        closes.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank").between(lo, hi))
        .select("snapshot_date", F.col("rank").cast("int"), "crypto_id", "market_cap", "price_usd")
    )


def symbol_conflicts(raw: DataFrame) -> DataFrame:
    """Ticker symbols (compared lower-cased, untrimmed) used by more than one asset id."""
    pairs = raw.select(F.lower("symbol").alias("symbol_key"), "id", "symbol").distinct()
    return (
        pairs.groupBy("symbol_key")
        .agg(
            F.count_distinct("id").alias("id_count"),
            F.sort_array(F.collect_set("id")).alias("ids"),
            F.sort_array(F.collect_set("symbol")).alias("spellings"),
        )
        .filter(F.col("id_count") > 1)
    )


def approx_distinct_assets_daily(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: a HyperLogLog estimate of distinct ids (relative sd ``rsd``) and the exact row count."""
    return raw.groupBy(utc_date("fetched_at").alias("snapshot_date")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("assets_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_price_quantiles(raw: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per id over distinct valid quotes: count and approximate 5th, 50th and 95th percentile price.

    ``percentile_approx`` keeps a bounded summary per id, merged map-side; groups smaller than
    ``accuracy`` are answered exactly.
    """
    q = raw.filter(valid_price_filter("current_price")).dropDuplicates(["snapshot_id", "id"])
    pct = F.percentile_approx("current_price", [0.05, 0.5, 0.95], accuracy)
    return (
        q.groupBy(F.col("id").alias("crypto_id"))
        .agg(F.count(F.lit(1)).alias("quotes"), pct.alias("p"))
        .select("crypto_id", "quotes", F.col("p")[0].alias("p05"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p95"))
    )


def price_spikes(quotes: DataFrame, factor: float = 10.0) -> DataFrame:
    """Quotes whose price is over ``factor`` times, or under one ``factor``-th of, both neighbours' prices.

    ``quotes``: distinct valid quotes (see :func:`~pricevault.operators.scd2.distinct_valid_quotes`). An
    asset's first and last quote are never spikes.
    """
    order = [F.col("effective_date"), F.col("snapshot_id")]
    narrow = quotes.select("snapshot_id", "crypto_id", "effective_date", "price_usd", time_bucket("effective_date").alias("_minute"))
    before = reliable_checkpoint(with_previous(narrow, ["crypto_id"], order, ["price_usd"], "_minute"))
    both = with_next(before, ["crypto_id"], order, ["price_usd"], "_minute", partitioned=True)
    price, near = F.col("price_usd"), (F.col("prev_price_usd"), F.col("next_price_usd"))
    spike = (price > factor * F.greatest(*near)) | (price < F.least(*near) / factor)
    return both.filter(F.col("has_prev") & F.col("has_next") & spike).select(
        "snapshot_id", "crypto_id", F.col("effective_date").alias("fetched_at"), "price_usd",
        near[0].alias("previous_price"), near[1].alias("next_price"),
    )


PRICE_SPIKES_SQL = """
WITH q AS (SELECT DISTINCT snapshot_id, id, fetched_at, current_price AS p FROM market_quotes
           WHERE current_price > 0 AND isfinite(current_price)),
n AS (SELECT *, lag(p) OVER w AS a, lead(p) OVER w AS b FROM q WINDOW w AS (PARTITION BY id ORDER BY fetched_at, snapshot_id))
SELECT snapshot_id, id AS crypto_id, fetched_at, p AS price_usd, a AS previous_price, b AS next_price
FROM n WHERE (p > 10 * a AND p > 10 * b) OR (p < a / 10 AND p < b / 10)
"""


def snapshot_dedupe(raw: DataFrame) -> DataFrame:
    """One row per (snapshot_id, id) with the delivery's values and its number of copies."""
    return raw.groupBy("snapshot_id", "id").agg(
        F.any_value("fetched_at").alias("fetched_at"),
        F.any_value("current_price").alias("current_price"),
        F.any_value("market_cap").alias("market_cap"),
        F.any_value("last_updated").alias("last_updated"),
        F.count(F.lit(1)).alias("copies"),
    )


# DuckDB statements (tables as views) of what the reports above return.
DAILY_CLOSE_SQL = """
WITH v AS (
  SELECT * FROM market_quotes
  WHERE current_price IS NOT NULL AND NOT isnan(current_price) AND current_price > 0
    AND current_price < 'inf'::DOUBLE
), r AS (
  SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date,
         row_number() OVER (PARTITION BY id, CAST(timezone('UTC', fetched_at) AS DATE)
                            ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
  FROM v
)
SELECT id AS crypto_id, snapshot_date, fetched_at, snapshot_id, current_price AS price_usd,
       market_cap, total_volume
FROM r WHERE rn = 1
"""

DAILY_OHLC_SQL = """
WITH v AS (
  SELECT DISTINCT * FROM market_quotes
  WHERE current_price IS NOT NULL AND NOT isnan(current_price) AND current_price > 0
    AND current_price < 'inf'::DOUBLE
)
SELECT id AS crypto_id, CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date,
       arg_min(current_price, (fetched_at, snapshot_id)) AS open,
       max(current_price) AS high, min(current_price) AS low,
       arg_max(current_price, (fetched_at, snapshot_id)) AS close,
       count(*) AS quotes
FROM v GROUP BY 1, 2
"""

DAILY_PRICE_CHANGE_SQL = f"""
WITH c AS ({DAILY_CLOSE_SQL})
SELECT a.crypto_id, a.snapshot_date, b.price_usd AS prev_close, a.price_usd AS close,
       a.price_usd - b.price_usd AS change,
       100.0 * (a.price_usd - b.price_usd) / b.price_usd AS change_pct
FROM c a JOIN c b ON a.crypto_id = b.crypto_id AND b.snapshot_date = a.snapshot_date - INTERVAL 1 DAY
"""

PRICE_VOLATILITY_SQL = f"""
WITH d AS ({DAILY_PRICE_CHANGE_SQL})
SELECT crypto_id, count(*) AS returns, avg(ln(close / prev_close)) AS mean_return,
       stddev_samp(ln(close / prev_close)) AS volatility
FROM d GROUP BY crypto_id
"""

MARKET_DOMINANCE_SQL = f"""
WITH c AS ({DAILY_CLOSE_SQL}), m AS (SELECT * FROM c WHERE market_cap IS NOT NULL)
SELECT crypto_id, snapshot_date, market_cap,
       sum(market_cap) OVER (PARTITION BY snapshot_date) AS day_total,
       100.0 * market_cap / sum(market_cap) OVER (PARTITION BY snapshot_date) AS share_pct
FROM m
"""

QUOTE_COVERAGE_SQL = """
SELECT id AS crypto_id, count(*) AS rows, count(DISTINCT snapshot_id) AS fetches,
       count(DISTINCT CAST(timezone('UTC', fetched_at) AS DATE)) AS days,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       count(*) / (SELECT count(*) FROM market_quotes) AS share
FROM market_quotes GROUP BY id
"""

STALE_QUOTES_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date, count(*) AS total_rows,
       count(*) FILTER (WHERE last_updated < fetched_at - INTERVAL 1 HOUR) AS stale_rows,
       count(*) FILTER (WHERE last_updated IS NULL) AS missing_time,
       max(epoch_us(fetched_at) - epoch_us(last_updated)) / 3600000000.0 AS max_lag_hours
FROM market_quotes GROUP BY 1
"""

LATE_QUOTES_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date, count(*) AS total_rows,
       count(*) FILTER (WHERE ingested_at > fetched_at + INTERVAL 1 HOUR) AS late_rows,
       count(DISTINCT snapshot_id) FILTER (WHERE ingested_at > fetched_at + INTERVAL 1 HOUR) AS late_fetches,
       max(epoch_us(ingested_at) - epoch_us(fetched_at)) / 3600000000.0 AS max_delay_hours
FROM market_quotes GROUP BY 1
"""

TOP_BY_MARKET_CAP_SQL = f"""
WITH c AS ({DAILY_CLOSE_SQL}), r AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date
                               ORDER BY market_cap DESC NULLS LAST, crypto_id) AS rank
  FROM c)
SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, crypto_id, market_cap, price_usd
FROM r WHERE rank <= 10
"""

SYMBOL_CONFLICTS_SQL = """
SELECT lower(symbol) AS symbol_key, count(DISTINCT id) AS id_count,
       list_sort(list(DISTINCT id)) AS ids, list_sort(list(DISTINCT symbol)) AS spellings
FROM market_quotes GROUP BY 1 HAVING count(DISTINCT id) > 1
"""

SNAPSHOT_DEDUPE_SQL = """
SELECT snapshot_id, id, any_value(fetched_at) AS fetched_at, any_value(current_price) AS current_price,
       any_value(market_cap) AS market_cap, any_value(last_updated) AS last_updated, count(*) AS copies
FROM market_quotes GROUP BY snapshot_id, id
"""

# Exact counterparts of the approximate figures (an exact answer is within any allowed error).
APPROX_DISTINCT_ASSETS_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date,
       CAST(count(DISTINCT id) AS DOUBLE) AS assets_estimate, count(*) AS rows
FROM market_quotes GROUP BY 1
"""

APPROX_PRICE_QUANTILES_SQL = """
WITH v AS (
  SELECT DISTINCT snapshot_id, id, current_price FROM market_quotes
  WHERE current_price IS NOT NULL AND NOT isnan(current_price) AND current_price > 0
    AND current_price < 'inf'::DOUBLE
), r AS (
  SELECT id, current_price,
         row_number() OVER (PARTITION BY id ORDER BY current_price) AS rn,
         count(*) OVER (PARTITION BY id) AS n
  FROM v
)
SELECT id AS crypto_id, max(n) AS quotes,
       min(current_price) FILTER (WHERE rn >= 0.05 * n) AS p05,
       min(current_price) FILTER (WHERE rn >= 0.5 * n) AS p50,
       min(current_price) FILTER (WHERE rn >= 0.95 * n) AS p95
FROM r GROUP BY id
"""


def feed_vs_quotes_gap(page_rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Per id on both sides: the latest valid page quote vs the latest valid stored quote, and the gap.

    ``page_rows`` are parsed rows of the pages to compare (e.g. the usd pages).
    """
    page = (
        page_rows.filter(valid_price_filter("current_price"))
        .groupBy("id")
        .agg(F.max_by(F.struct("current_price", "fetched_at"), F.struct("fetched_at", "page_id")).alias("p"))
    )
    quote = (
        valid_raw(raw)
        .groupBy("id")
        .agg(F.max_by(F.struct("current_price", "fetched_at"), _order()).alias("q"))
    )
    return page.join(quote, "id").select(
        F.col("id").alias("crypto_id"),
        F.col("p.current_price").alias("page_price"),
        F.col("q.current_price").alias("quote_price"),
        F.col("p.fetched_at").alias("page_fetched_at"),
        F.col("q.fetched_at").alias("quote_fetched_at"),
        (F.lit(100.0) * (F.col("p.current_price") - F.col("q.current_price")) / F.col("q.current_price")).alias("gap_pct"),
    )

FEED_VS_QUOTES_GAP_SQL = """
WITH pg AS (SELECT page_id, fetched_at, unnest(from_json(body, '[{"id": "VARCHAR", "current_price": "DOUBLE"}]')) AS o
            FROM feed_pages
            WHERE vs_currency = 'usd' AND http_status = 200
              AND CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                       THEN coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                                                                  lambda x: json_type(x) = 'OBJECT')), true)
                       ELSE false END),
p AS (SELECT o.id AS id, arg_max(o.current_price, (fetched_at, page_id)) AS page_price,
             max(fetched_at) AS page_fetched_at
      FROM pg WHERE o.current_price > 0 AND o.current_price < 'inf'::DOUBLE AND NOT isnan(o.current_price)
      GROUP BY o.id),
q AS (SELECT id, arg_max(current_price, (fetched_at, snapshot_id)) AS quote_price, max(fetched_at) AS quote_fetched_at
      FROM market_quotes WHERE current_price > 0 AND current_price < 'inf'::DOUBLE AND NOT isnan(current_price)
      GROUP BY id)
SELECT id AS crypto_id, page_price, quote_price, page_fetched_at, quote_fetched_at,
       100.0 * (page_price - quote_price) / quote_price AS gap_pct
FROM p JOIN q USING (id)
"""

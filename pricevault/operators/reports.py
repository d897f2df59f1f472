"""Dashboard reports over the price history: latest prices, the asset picker, a name's price trend,
freshness metrics, and parameterised SQL over the history.

Reports that show a ranked list carry an explicit 1-based ``position`` computed in a distributed
way (:func:`~pricevault.operators.sequence.with_position`), with a stated null order and a key
tie-break, so the order does not depend on how the rows are collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.functions.text import minute_text, thousands
from pricevault.operators.sequence import with_position


def history_current(history: DataFrame) -> DataFrame:
    """Rows flagged current (the flag alone decides)."""
    return history.filter(F.col("is_current"))


def latest_prices(history: DataFrame) -> DataFrame:
    """Current rows by price: descending with null first (NaN above numbers), then key, then newest."""
    cur = history_current(history).select("crypto_id", "name", "symbol", "price_usd", "effective_date")
    order = [F.col("price_usd").desc_nulls_first(), F.col("crypto_id").asc(), F.col("effective_date").desc()]
    return with_position(cur, order).select("position", "crypto_id", "name", "symbol", "price_usd", "effective_date")


def asset_names(history: DataFrame) -> DataFrame:
    """Distinct display names of current rows, in the order they first appear in :func:`latest_prices`."""
    names = history_current(history).groupBy("name").agg(F.max("price_usd").alias("top_price"))
    order = [F.col("top_price").desc_nulls_first(), F.col("name").asc()]
    return with_position(names, order).select("position", "name", "top_price")


def price_trend(history: DataFrame, name: str) -> DataFrame:
    """All versions of one display name (exact match, passed as a literal), oldest first."""
    rows = history.filter(F.col("name") == F.lit(name)).select("crypto_id", "name", "price_usd", "effective_date")
    order = [F.col("effective_date").asc_nulls_last(), F.col("crypto_id").asc(), F.col("price_usd").asc()]
    return with_position(rows, order).select("position", "crypto_id", "name", "price_usd", "effective_date")


def history_metrics(history: DataFrame) -> DataFrame:
    """One row: total, active and historical records and the latest version start.

    The sums are null on an empty table, as in the dashboard's SQL.
    """
    return history.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.sum(F.when(F.col("is_current"), 1).otherwise(0)).cast("long").alias("active_records"),
        F.sum(F.when(~F.col("is_current"), 1).otherwise(0)).cast("long").alias("historical_records"),
        F.max("effective_date").alias("last_update"),
    )


def history_metrics_formatted(history: DataFrame) -> DataFrame:
    """The metrics as display text: thousands separators and the time to the minute (UTC)."""
    m = history_metrics(history)
    return m.select(
        thousands("total_records").alias("total_records"),
        thousands("active_records").alias("active_records"),
        thousands("historical_records").alias("historical_records"),
        minute_text("last_update").alias("last_update"),
    )


# Trend statement with a named parameter: the chosen name is bound, never spliced into the text.
TREND_STATEMENT = (
    "SELECT name, price_usd, effective_date FROM {history} WHERE name = :name "
    "ORDER BY effective_date ASC NULLS LAST, crypto_id, price_usd"
)

# The same statement for many chosen names at once: the choices are a bound table, not text.
TREND_FOR_CHOICES_STATEMENT = (
    "SELECT h.name, h.price_usd, h.effective_date FROM {history} h "
    "JOIN (SELECT DISTINCT name FROM {choices}) c ON h.name = c.name"
)


#: The price history at an instant, as a function for SQL text: ``SELECT * FROM price_history_at(:instant)``.
HISTORY_AT = """
CREATE OR REPLACE TEMPORARY FUNCTION price_history_at(instant TIMESTAMP)
RETURNS TABLE (crypto_id STRING, symbol STRING, name STRING, price_usd DOUBLE, market_cap DOUBLE, effective_date TIMESTAMP, end_date TIMESTAMP)
RETURN SELECT crypto_id, symbol, name, price_usd, market_cap, effective_date, end_date FROM stored_price_history
       WHERE effective_date <= instant AND (end_date IS NULL OR end_date > instant)
"""


def register_history_at(spark: SparkSession, history: DataFrame) -> None:
    """Let SQL text of this session call ``price_history_at(instant)``, each asset's version valid at that moment.

    The history is registered as the view ``stored_price_history``.
    """
    history.createOrReplaceTempView("stored_price_history")
    spark.sql(HISTORY_AT)


def trend_sql(spark: SparkSession, history: DataFrame, name: str) -> DataFrame:
    """Run the trend statement for one name, bound as a parameter."""
    return spark.sql(TREND_STATEMENT, args={"name": name}, history=history)


def trend_sql_for_choices(spark: SparkSession, history: DataFrame, choices: DataFrame) -> DataFrame:
    """Run the trend statement for every name in ``choices`` (a DataFrame with a ``name`` column).

    Both inputs are bound to the statement as relations, so no chosen value can change it.
    """
    return spark.sql(TREND_FOR_CHOICES_STATEMENT, history=history, choices=choices.select("name"))


HISTORY_CURRENT_SQL = "SELECT * FROM price_history WHERE is_current"

LATEST_PRICES_SQL = """
SELECT row_number() OVER (ORDER BY price_usd DESC NULLS FIRST, crypto_id, effective_date DESC) AS position,
       crypto_id, name, symbol, price_usd, effective_date
FROM price_history WHERE is_current
"""

ASSET_NAMES_SQL = """
WITH n AS (SELECT name, max(price_usd) AS top_price FROM price_history WHERE is_current GROUP BY name)
SELECT row_number() OVER (ORDER BY top_price DESC NULLS FIRST, name) AS position, name, top_price FROM n
"""

PRICE_TREND_SQL = """
SELECT row_number() OVER (ORDER BY effective_date ASC NULLS LAST, crypto_id, price_usd) AS position,
       crypto_id, name, price_usd, effective_date
FROM price_history WHERE name = 'Orbitcoin'
"""

HISTORY_METRICS_SQL = """
SELECT count(*) AS total_records,
       sum(CASE WHEN is_current THEN 1 ELSE 0 END) AS active_records,
       sum(CASE WHEN NOT is_current THEN 1 ELSE 0 END) AS historical_records,
       max(effective_date) AS last_update
FROM price_history
"""

HISTORY_SQL_SQL = "SELECT name, price_usd, effective_date FROM price_history"

HISTORY_METRICS_FORMATTED_SQL = """
WITH m AS (""" + HISTORY_METRICS_SQL + """)
SELECT format('{:,}', total_records) AS total_records, format('{:,}', active_records) AS active_records,
       format('{:,}', historical_records) AS historical_records,
       strftime(timezone('UTC', last_update), '%Y-%m-%d %H:%M') AS last_update
FROM m
"""

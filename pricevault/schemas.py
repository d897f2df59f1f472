"""Declared schemas of the raw snapshot, the quote batch and the type 2 history.

Nothing in the library infers a schema: every reader and parser takes one of these.
"""

from pyspark.sql import types as T

ROI_TYPE = T.StructType(
    [
        T.StructField("times", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("percentage", T.DoubleType()),
    ]
)

# The 26 fields of one asset object of the market listing feed, in the feed's (and archive's) order.
RAW_FIELDS = [
    ("id", T.StringType()),
    ("symbol", T.StringType()),
    ("name", T.StringType()),
    ("image", T.StringType()),
    ("current_price", T.DoubleType()),
    ("market_cap", T.DoubleType()),
    ("market_cap_rank", T.LongType()),
    ("fully_diluted_valuation", T.DoubleType()),
    ("total_volume", T.DoubleType()),
    ("high_24h", T.DoubleType()),
    ("low_24h", T.DoubleType()),
    ("price_change_24h", T.DoubleType()),
    ("price_change_percentage_24h", T.DoubleType()),
    ("market_cap_change_24h", T.DoubleType()),
    ("market_cap_change_percentage_24h", T.DoubleType()),
    ("circulating_supply", T.DoubleType()),
    ("total_supply", T.DoubleType()),
    ("max_supply", T.DoubleType()),
    ("ath", T.DoubleType()),
    ("ath_change_percentage", T.DoubleType()),
    ("ath_date", T.TimestampType()),
    ("atl", T.DoubleType()),
    ("atl_change_percentage", T.DoubleType()),
    ("atl_date", T.TimestampType()),
    ("roi", ROI_TYPE),
    ("last_updated", T.TimestampType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RAW_FIELDS])

# Stored quotes: the raw fields plus fetch metadata, as the collector lands them.
QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("page_no", T.IntegerType()),
    ]
    + list(RAW_SCHEMA.fields)
    + [T.StructField("ingested_at", T.TimestampType())]
)

# A quote batch: the eight columns kept from a raw row, key and price renamed.
QUOTE_COLUMNS = [
    "crypto_id",
    "symbol",
    "name",
    "price_usd",
    "market_cap",
    "total_volume",
    "high_24h",
    "low_24h",
]
QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("crypto_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("total_volume", T.DoubleType()),
        T.StructField("high_24h", T.DoubleType()),
        T.StructField("low_24h", T.DoubleType()),
    ]
)

HISTORY_COLUMNS = QUOTE_COLUMNS + ["effective_date", "end_date", "is_current"]
HISTORY_SCHEMA = T.StructType(
    list(QUOTE_SCHEMA.fields)
    + [
        T.StructField("effective_date", T.TimestampType()),
        T.StructField("end_date", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)

# Natural key and the tracked columns of the history: only a change in a tracked column opens a version.
KEY_COLUMNS = ["crypto_id"]
TRACKED_COLUMNS = ["price_usd", "market_cap"]

FEED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("vs_currency", T.StringType()),
        T.StructField("order_by", T.StringType()),
        T.StructField("per_page", T.IntegerType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

LOAD_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_ts", T.TimestampType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("failed_stage", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

ARCHIVE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("archive_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

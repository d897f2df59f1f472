"""Ready-made jobs over a folder of the standard tables.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs from ``tables_dir``
(``market_quotes``, ``feed_pages``, ``archive_lines``, ``price_history``, ``load_runs``) and returns a
DataFrame. Jobs that write (archives, layouts, quarantines, JDBC) write under a fresh folder inside the
session's checkpoint folder and return what they read back.

The parameters below are the defaults of the standard reports.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricevault.functions.calendar import utc_date
from pricevault.functions.text import roi_from_text, roi_to_text
from pricevault.operators import history as hist
from pricevault.operators import market, quality, quotes, reports, runs, scd2
from pricevault.plans.backfill import archive_backfill
from pricevault.plans.catch_up import catch_up
from pricevault.plans.daily_load import run_daily_load, seed_store
from pricevault.plans.gated_loads import load_fetches, load_pages
from pricevault.plans.recover import recover_history
from pricevault.plans.replay import replay_fetches
from pricevault.schemas import FEED_PAGES_SCHEMA, QUOTES_SCHEMA
from pricevault.sources.archive import parse_archive_lines, read_archive, write_archive
from pricevault.sources.feed import extra_fields, feed_parse_sql, field_census, page_errors, page_health, parse_pages
from pricevault.sources.history_store import read_store
from pricevault.sources.tables import history_or_empty, read_history, read_table, reliable_checkpoint, work_dir, write_history
from pricevault.streaming import history as sh
from pricevault.streaming import quotes as sq
from pricevault.streaming.feed import follow_pages, parse_stream, read_page_log
from pricevault.streaming.quotes import quarantine_split, watermarked_hourly_windows
from pricevault.streaming.sinks import read_table_stream, read_upserts

UTC = dt.timezone.utc
# Batch time of the standard daily load, and the fetch time splitting stored history from the batch.
BATCH_TS = dt.datetime(2025, 5, 31, tzinfo=UTC)
SPLIT_TS = dt.datetime(2025, 5, 15, tzinfo=UTC)
# Instants of the point-in-time and change reports.
AS_OF_TS = dt.datetime(2025, 4, 15, 12, tzinfo=UTC)
CHANGE_T1 = dt.datetime(2025, 4, 1, tzinfo=UTC)
CHANGE_T2 = dt.datetime(2025, 5, 1, tzinfo=UTC)
# Display name of the standard trend chart.
TREND_NAME = "Orbitcoin"
# Calendar of daily load decisions.
FIRST_DAY = dt.date(2025, 3, 1)
LAST_DAY = dt.date(2025, 5, 30)


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "market_quotes")


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_history")


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_runs")


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


def _closes(spark, tables_dir):
    return market.daily_last_quote(_quotes(spark, tables_dir))


def stored_history_and_batch(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The standard merge inputs: the history backfilled from quotes fetched before ``SPLIT_TS`` and
    the batch of each asset's latest valid quote fetched from then on."""
    raw = _quotes(spark, tables_dir)
    before = raw.filter(F.col("fetched_at") < _ts(SPLIT_TS))
    after = raw.filter(F.col("fetched_at") >= _ts(SPLIT_TS))
    return scd2.backfill(before), quotes.batch_of_latest(after)


# --- quote cleaning -------------------------------------------------------------------------------

def quotes_project_job(spark, tables_dir):
    return quotes.project(_quotes(spark, tables_dir))


def quotes_stamp_job(spark, tables_dir):
    return quotes.stamp(quotes.project(_quotes(spark, tables_dir)), BATCH_TS)


def quotes_valid_job(spark, tables_dir):
    return quotes.valid(quotes.project(_quotes(spark, tables_dir)))


def quotes_rejected_job(spark, tables_dir):
    """Rejected quotes, written to a quarantine table and read back."""
    rej = quotes.rejected(quotes.project(_quotes(spark, tables_dir), keep=("snapshot_id",)))
    path = work_dir(spark, "quarantine")
    rej.write.parquet(path)
    return spark.read.parquet(path)


def quote_rejection_reasons_job(spark, tables_dir):
    return quotes.rejection_summary(_quotes(spark, tables_dir))


def snapshot_dedupe_job(spark, tables_dir):
    return market.snapshot_dedupe(_quotes(spark, tables_dir))


# --- market analytics -----------------------------------------------------------------------------

def daily_last_quote_job(spark, tables_dir):
    return _closes(spark, tables_dir)


def daily_ohlc_job(spark, tables_dir):
    return market.daily_ohlc(_quotes(spark, tables_dir))


def daily_price_change_job(spark, tables_dir):
    return market.daily_price_change(_closes(spark, tables_dir))


def market_dominance_daily_job(spark, tables_dir):
    return market.market_dominance(_closes(spark, tables_dir))


def price_volatility_job(spark, tables_dir):
    return market.price_volatility(market.daily_price_change(_closes(spark, tables_dir)))


def stale_quotes_job(spark, tables_dir):
    return market.stale_quotes(_quotes(spark, tables_dir))


def late_quotes_job(spark, tables_dir):
    return market.late_quotes(_quotes(spark, tables_dir))


def quote_coverage_job(spark, tables_dir):
    return market.quote_coverage(_quotes(spark, tables_dir))


def top_by_market_cap_job(spark, tables_dir):
    return market.top_by_market_cap(_closes(spark, tables_dir), page_size=10, page=1)


def symbol_conflicts_job(spark, tables_dir):
    return market.symbol_conflicts(_quotes(spark, tables_dir))


def approx_distinct_assets_daily_job(spark, tables_dir):
    return market.approx_distinct_assets_daily(_quotes(spark, tables_dir))


def approx_price_quantiles_job(spark, tables_dir):
    return market.approx_price_quantiles(_quotes(spark, tables_dir))


# --- quality gates and audits ---------------------------------------------------------------------

def duplicate_keys_job(spark, tables_dir):
    return quality.duplicate_keys(_quotes(spark, tables_dir))


def check_duplicates_job(spark, tables_dir):
    return quality.check_duplicates(_quotes(spark, tables_dir), max_duplicate_keys=0)


def check_prices_job(spark, tables_dir):
    return quality.check_prices(_quotes(spark, tables_dir))


def check_version_keys_job(spark, tables_dir):
    return quality.check_version_keys(_history(spark, tables_dir))


def current_key_conflicts_job(spark, tables_dir):
    return quality.current_key_conflicts(_history(spark, tables_dir))


def history_invariant_audit_job(spark, tables_dir):
    return quality.invariant_audit(_history(spark, tables_dir))


# --- dashboard reports ----------------------------------------------------------------------------

def history_current_job(spark, tables_dir):
    return reports.history_current(_history(spark, tables_dir))


def history_metrics_job(spark, tables_dir):
    return reports.history_metrics(_history(spark, tables_dir))


def history_metrics_formatted_job(spark, tables_dir):
    return reports.history_metrics_formatted(_history(spark, tables_dir))


def latest_prices_job(spark, tables_dir):
    return reports.latest_prices(_history(spark, tables_dir))


def asset_names_job(spark, tables_dir):
    return reports.asset_names(_history(spark, tables_dir))


def price_trend_job(spark, tables_dir):
    return reports.price_trend(_history(spark, tables_dir), TREND_NAME)


def history_sql_job(spark, tables_dir):
    """The parameterised trend statement run for every stored display name."""
    h = _history(spark, tables_dir)
    return reports.trend_sql_for_choices(spark, h, h.select("name"))


# --- history analytics ----------------------------------------------------------------------------

def history_repair_job(spark, tables_dir):
    """Repair the stored history into a new table beside it, and read the repaired table back."""
    repaired = scd2.repair(_history(spark, tables_dir))
    path = work_dir(spark, "history-repaired")
    write_history(repaired, path)
    return read_history(spark, path)


def _repaired(spark, tables_dir):
    return scd2.repair(_history(spark, tables_dir))


def top_ten_index_daily_job(spark, tables_dir):
    return hist.largest_assets_index(_repaired(spark, tables_dir))


def price_spikes_job(spark, tables_dir):
    return market.price_spikes(scd2.distinct_valid_quotes(_quotes(spark, tables_dir)))


def history_as_of_job(spark, tables_dir):
    return hist.as_of(_repaired(spark, tables_dir), AS_OF_TS)


def changes_between_job(spark, tables_dir):
    return hist.changes_between(_repaired(spark, tables_dir), CHANGE_T1, CHANGE_T2)


def quote_drift_job(spark, tables_dir):
    """Every fetched quote against the price that the repaired history held at that moment."""
    history = reliable_checkpoint(_repaired(spark, tables_dir))  # read twice by the join
    return hist.quote_drift(_quotes(spark, tables_dir), history)


def price_forecast_job(spark, tables_dir):
    """Tomorrow's expected price of every asset, from the repaired history."""
    return hist.price_forecast(reliable_checkpoint(_repaired(spark, tables_dir)))


def top_movers_job(spark, tables_dir):
    return hist.top_movers(hist.changes_between(_repaired(spark, tables_dir), CHANGE_T1, CHANGE_T2))


def version_durations_job(spark, tables_dir):
    return hist.version_durations(_repaired(spark, tables_dir))


def history_changes_daily_job(spark, tables_dir):
    """Daily type 2 change activity of the repaired stored history."""
    return hist.changes_daily(_repaired(spark, tables_dir))


def name_collisions_job(spark, tables_dir):
    return hist.name_collisions(_history(spark, tables_dir))


def name_history_job(spark, tables_dir):
    return hist.name_history(_history(spark, tables_dir))


# --- run log --------------------------------------------------------------------------------------

def batch_admission_job(spark, tables_dir):
    return runs.batch_admission(_runs(spark, tables_dir))


def restart_pending_batches_job(spark, tables_dir):
    return runs.restart_pending_batches(_runs(spark, tables_dir))


def load_run_summary_job(spark, tables_dir):
    return runs.load_run_summary(_runs(spark, tables_dir))


def scd2_empty_batch_job(spark, tables_dir):
    return runs.load_decisions(spark, _quotes(spark, tables_dir), FIRST_DAY, LAST_DAY)


# --- type 2 history -------------------------------------------------------------------------------

def scd2_backfill_job(spark, tables_dir):
    return scd2.backfill(_quotes(spark, tables_dir))


def scd2_merge_job(spark, tables_dir):
    h, b = stored_history_and_batch(spark, tables_dir)
    return scd2.merge(h, b, BATCH_TS)


def scd2_initial_job(spark, tables_dir):
    """First load into an absent history table: the table is created by the write, then read back."""
    initial = scd2.initial_load(quotes.batch_of_latest(_quotes(spark, tables_dir)), BATCH_TS)
    path = work_dir(spark, "history-initial")
    write_history(initial, path)
    return read_history(spark, path)


def scd2_open_job(spark, tables_dir):
    _, b = stored_history_and_batch(spark, tables_dir)
    return scd2.open_versions(b, BATCH_TS)


def scd2_match_job(spark, tables_dir):
    h, b = stored_history_and_batch(spark, tables_dir)
    return scd2.match(h, b)


def scd2_changed_job(spark, tables_dir):
    h, b = stored_history_and_batch(spark, tables_dir)
    return scd2.changed(scd2.match(h, b))


def scd2_changed_keys_job(spark, tables_dir):
    h, b = stored_history_and_batch(spark, tables_dir)
    return scd2.changed_keys(scd2.changed(scd2.match(h, b)))


def scd2_close_job(spark, tables_dir):
    h, b = stored_history_and_batch(spark, tables_dir)
    return scd2.close_versions(h, scd2.changed_keys(scd2.changed(scd2.match(h, b))), BATCH_TS)


def scd2_carry_forward_job(spark, tables_dir):
    h, b = stored_history_and_batch(spark, tables_dir)
    return scd2.carry_forward(h, scd2.changed_keys(scd2.changed(scd2.match(h, b))))


def scd2_append_delta_job(spark, tables_dir):
    raw = _quotes(spark, tables_dir)
    b = quotes.batch_of_latest(raw.filter(F.col("fetched_at") >= _ts(SPLIT_TS)))
    return scd2.append_delta(_history(spark, tables_dir), b, BATCH_TS)


# --- listing-page feed ----------------------------------------------------------------------------

def _pages(spark, tables_dir):
    return read_table(spark, tables_dir, "feed_pages")


def feed_parse_job(spark, tables_dir):
    return parse_pages(_pages(spark, tables_dir))


def feed_extra_fields_job(spark, tables_dir):
    """Fields that the schema doesn't know yet, stored with values of any kind; returns what numbers and texts they hold."""
    path = work_dir(spark, "feed-extra-fields")
    extra_fields(_pages(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path).drop("value")


def feed_page_errors_job(spark, tables_dir):
    return page_errors(_pages(spark, tables_dir))


def feed_page_health_job(spark, tables_dir):
    return page_health(_pages(spark, tables_dir))


def feed_field_census_job(spark, tables_dir):
    return field_census(_pages(spark, tables_dir))


def feed_vs_quotes_gap_job(spark, tables_dir):
    usd = _pages(spark, tables_dir).filter(F.col("vs_currency") == "usd")
    return market.feed_vs_quotes_gap(parse_pages(usd), _quotes(spark, tables_dir))


def feed_to_archive_job(spark, tables_dir):
    """Parse every listing page and archive its asset rows by snapshot date; read the archive back.

    Pages that fail (bad status or body) add nothing; they are written, with their reason, to a
    failed-pages table.
    """
    pages = _pages(spark, tables_dir)
    page_errors(pages).write.parquet(work_dir(spark, "feed-page-errors"))
    rows = parse_pages(pages, keep=("page_id", "fetched_at", "vs_currency"))
    rows = rows.withColumn("snapshot_date", utc_date("fetched_at"))
    path = work_dir(spark, "feed-archive")
    write_archive(rows, path, extra=("page_id", "vs_currency"))
    back = read_archive(
        spark, path, [T.StructField("page_id", T.LongType()), T.StructField("vs_currency", T.StringType())]
    )
    return back.select(
        "page_id", "snapshot_date", "vs_currency", "id", "symbol", "name", "current_price", "market_cap",
        "market_cap_rank", "total_volume", "roi", "last_updated",
    )


def feed_to_history_job(spark, tables_dir):
    """Archive, gate and merge every page quoted in dollars; returns the history after all of them."""
    pages = _pages(spark, tables_dir).filter(F.col("vs_currency") == "usd")
    return load_pages(spark, pages, work_dir(spark, "feed-history"))


# --- CSV archive ----------------------------------------------------------------------------------

def archive_write_job(spark, tables_dir):
    """Archive every quote row by UTC fetch date, rewrite the first date once more, read it back."""
    raw = _quotes(spark, tables_dir).withColumn("snapshot_date", utc_date("fetched_at"))
    path = work_dir(spark, "archive")
    write_archive(raw, path, extra=("snapshot_id",))
    first_day = raw.select(F.min("snapshot_date")).scalar()
    write_archive(raw.filter(F.col("snapshot_date") == first_day), path, extra=("snapshot_id",))
    back = read_archive(spark, path, [T.StructField("snapshot_id", T.LongType())])
    return back.select(
        "snapshot_id", "snapshot_date", "id", "symbol", "name", "image", "current_price", "market_cap",
        "market_cap_rank", "total_volume", "high_24h", "low_24h", "max_supply", "roi", "last_updated",
    )


def archive_scan_job(spark, tables_dir):
    """Typed raw rows of the archive lines; rejected lines go to a quarantine table."""
    rows, rejects = parse_archive_lines(read_table(spark, tables_dir, "archive_lines"))
    rejects.write.parquet(work_dir(spark, "archive-rejects"))
    return rows.select(
        "archive_file", "line_no", "snapshot_date", "id", "symbol", "name", "current_price", "market_cap",
        "market_cap_rank", "market_cap_change_24h", "total_volume", "high_24h", "low_24h", "max_supply", "roi",
        "last_updated",
    )


def archive_backfill_job(spark, tables_dir):
    history, rejects = archive_backfill(read_table(spark, tables_dir, "archive_lines"))
    rejects.write.parquet(work_dir(spark, "archive-rejects"))
    return history


def history_from_all_sources_job(spark, tables_dir):
    """The price history recovered from stored quotes, listing pages and the CSV archive together."""
    lines = read_table(spark, tables_dir, "archive_lines")
    return recover_history(spark, _quotes(spark, tables_dir), _pages(spark, tables_dir), lines, work_dir(spark, "recovered"))


def roi_roundtrip_job(spark, tables_dir):
    q = _quotes(spark, tables_dir).select("snapshot_id", "id", roi_to_text("roi").alias("roi_text"))
    return q.withColumn("roi_back", roi_from_text("roi_text"))


# --- history tables -------------------------------------------------------------------------------

def history_or_empty_job(spark, tables_dir):
    return history_or_empty(spark, os.path.join(tables_dir, "price_history.parquet"))


def history_layout_job(spark, tables_dir):
    """Write the stored history with current rows apart and read it back."""
    path = work_dir(spark, "history-layout")
    write_history(_history(spark, tables_dir), path)
    return read_history(spark, path)


# DuckDB statements for jobs that return a table as stored, or a parse of one.
HISTORY_AS_STORED_SQL = "SELECT * FROM price_history"

ARCHIVE_WRITE_SQL = """
SELECT snapshot_id, CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date, id, symbol, name, image,
       current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, max_supply, roi, last_updated
FROM market_quotes
"""

ROI_BACK_SQL = "SELECT snapshot_id, id, roi FROM market_quotes"


# --- loads of the run log -----------------------------------------------------------------------------

def catch_up_loads_job(spark, tables_dir):
    """Load the batches that the run log shows as missed into the history of the committed ones."""
    return catch_up(spark, _quotes(spark, tables_dir), _runs(spark, tables_dir), work_dir(spark, "catch-up"))


# --- daily load -----------------------------------------------------------------------------------

def fetch_load_log_job(spark, tables_dir):
    """Load every fetch behind its gates; returns what each load did."""
    return load_fetches(_quotes(spark, tables_dir), work_dir(spark, "fetch-history"))


def _standard_daily_load(spark, tables_dir):
    """Seed a store with the history of quotes before the split, then load the batch of quotes from it."""
    raw = _quotes(spark, tables_dir)
    before = raw.filter(F.col("fetched_at") < _ts(SPLIT_TS))
    after = raw.filter(F.col("fetched_at") >= _ts(SPLIT_TS))
    root = work_dir(spark, "history-store")
    # Every seeded version starts before the split, so the split time orders the seed before the load.
    seed_store(scd2.backfill(before), f"{root}/store", SPLIT_TS)
    result = run_daily_load(
        spark,
        after,
        f"{root}/store",
        BATCH_TS,
        archive_root=f"{root}/archive",
        quarantine_root=f"{root}/quarantine",
    )
    return root, result


def daily_load_run_job(spark, tables_dir):
    """One daily load end to end; returns the whole history after the run."""
    root, _ = _standard_daily_load(spark, tables_dir)
    return read_store(spark, f"{root}/store")


def run_counts_job(spark, tables_dir):
    """Per-stage row counts of the standard daily load, as observed by the run."""
    _, result = _standard_daily_load(spark, tables_dir)
    c = result.counts
    names = ["raw_rows", "valid_rows", "batch_rows", "changed_keys", "new_keys", "history_rows"]
    return spark.createDataFrame([tuple(int(c[n]) for n in names)], ", ".join(f"{n} bigint" for n in names))


# --- streaming ------------------------------------------------------------------------------------

def _quote_stream(spark, tables_dir):
    return read_table_stream(spark, tables_dir, "market_quotes", QUOTES_SCHEMA)


def stream_history_job(spark, tables_dir):
    root = work_dir(spark, "stream-history")
    sh.stream_history(spark, _quote_stream(spark, tables_dir), root)
    return sh.read_history(spark, root)


def stream_quote_quarantine_job(spark, tables_dir):
    root = work_dir(spark, "stream-quarantine")
    quarantine_split(_quote_stream(spark, tables_dir), f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoints")
    return spark.read.parquet(f"{root}/quarantine")


def _stream_result(spark, tables_dir, name, run, keys):
    root = work_dir(spark, name)
    stream = _quote_stream(spark, tables_dir)
    run(stream, f"{root}/result", f"{root}/checkpoint")
    schema = spark.read.parquet(f"{root}/result").drop("epoch").schema
    return read_upserts(spark, f"{root}/result", schema, keys)


def stream_latest_prices_job(spark, tables_dir):
    return _stream_result(spark, tables_dir, "stream-latest", sq.latest_prices, sq.LATEST_PRICES_KEYS)


def stream_daily_ohlc_job(spark, tables_dir):
    return _stream_result(spark, tables_dir, "stream-ohlc", sq.daily_ohlc, sq.DAILY_OHLC_KEYS)


def stream_hourly_quote_counts_job(spark, tables_dir):
    return _stream_result(spark, tables_dir, "stream-hourly", sq.hourly_quote_counts, sq.HOURLY_COUNTS_KEYS)


def stream_watermarked_windows_job(spark, tables_dir):
    root = work_dir(spark, "stream-windows")
    watermarked_hourly_windows(_quote_stream(spark, tables_dir), f"{root}/windows", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/windows")


def stream_feed_parse_job(spark, tables_dir):
    root = work_dir(spark, "stream-feed")
    pages = read_table_stream(spark, tables_dir, "feed_pages", FEED_PAGES_SCHEMA)
    parse_stream(pages, f"{root}/rows", f"{root}/errors", f"{root}/checkpoints")
    return spark.read.parquet(f"{root}/rows").select(
        "page_id", "fetched_at", "id", "current_price", "market_cap", "last_updated"
    )


def stream_feed_follow_job(spark, tables_dir):
    """Follow the listing pages as a stream; returns what every page delivered."""
    root = work_dir(spark, "feed-follow")
    follow_pages(read_table_stream(spark, tables_dir, "feed_pages", FEED_PAGES_SCHEMA), root)
    return read_page_log(spark, root)


def scd2_replay_batches_job(spark, tables_dir):
    """Every fetch merged in turn, a month of fetches per step, into a growing history."""
    return replay_fetches(spark, _quotes(spark, tables_dir), step="month")


def _feed_to_archive_sql() -> str:
    parsed = feed_parse_sql(("page_id", "fetched_at", "vs_currency"))
    return f"""SELECT page_id, CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date, vs_currency, id, symbol,
       name, current_price, market_cap, market_cap_rank, total_volume, roi, last_updated
FROM ({parsed})"""


FEED_TO_ARCHIVE_SQL = _feed_to_archive_sql()

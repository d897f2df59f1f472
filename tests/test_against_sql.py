"""Each standard job against the DuckDB statement of what it returns, on the smallest tables."""

import pytest

from pricevault import jobs
from pricevault.operators import history as hist
from pricevault.operators import market, quality, quotes, reports, runs, scd2
from tests.rowcompare import duck_connection, duck_rows, same_rows, spark_rows

CASES = [
    (jobs.quotes_project_job, quotes.QUOTES_PROJECT_SQL),
    (jobs.quotes_stamp_job, quotes.QUOTES_STAMP_SQL),
    (jobs.quotes_valid_job, quotes.QUOTES_VALID_SQL),
    (jobs.quotes_rejected_job, quotes.QUOTES_REJECTED_SQL),
    (jobs.quote_rejection_reasons_job, quotes.REJECTION_REASONS_SQL),
    (jobs.snapshot_dedupe_job, market.SNAPSHOT_DEDUPE_SQL),
    (jobs.price_spikes_job, market.PRICE_SPIKES_SQL),
    (jobs.daily_last_quote_job, market.DAILY_CLOSE_SQL),
    (jobs.daily_ohlc_job, market.DAILY_OHLC_SQL),
    (jobs.daily_price_change_job, market.DAILY_PRICE_CHANGE_SQL),
    (jobs.market_dominance_daily_job, market.MARKET_DOMINANCE_SQL),
    (jobs.price_volatility_job, market.PRICE_VOLATILITY_SQL),
    (jobs.stale_quotes_job, market.STALE_QUOTES_SQL),
    (jobs.late_quotes_job, market.LATE_QUOTES_SQL),
    (jobs.quote_coverage_job, market.QUOTE_COVERAGE_SQL),
    (jobs.top_by_market_cap_job, market.TOP_BY_MARKET_CAP_SQL),
    (jobs.symbol_conflicts_job, market.SYMBOL_CONFLICTS_SQL),
    (jobs.duplicate_keys_job, quality.DUPLICATE_KEYS_SQL),
    (jobs.check_duplicates_job, quality.CHECK_DUPLICATES_SQL),
    (jobs.check_prices_job, quality.CHECK_PRICES_SQL),
    (jobs.check_version_keys_job, quality.CHECK_VERSION_KEYS_SQL),
    (jobs.current_key_conflicts_job, quality.CURRENT_KEY_CONFLICTS_SQL),
    (jobs.history_invariant_audit_job, quality.INVARIANT_AUDIT_SQL),
    (jobs.history_current_job, reports.HISTORY_CURRENT_SQL),
    (jobs.history_metrics_job, reports.HISTORY_METRICS_SQL),
    (jobs.latest_prices_job, reports.LATEST_PRICES_SQL),
    (jobs.asset_names_job, reports.ASSET_NAMES_SQL),
    (jobs.price_trend_job, reports.PRICE_TREND_SQL),
    (jobs.history_sql_job, reports.HISTORY_SQL_SQL),
    (jobs.history_repair_job, scd2.REPAIR_SQL),
    (jobs.history_as_of_job, hist.HISTORY_AS_OF_SQL),
    (jobs.changes_between_job, hist.CHANGES_BETWEEN_SQL),
    (jobs.quote_drift_job, hist.QUOTE_DRIFT_SQL),
    (jobs.top_movers_job, hist.TOP_MOVERS_SQL),
    (jobs.version_durations_job, hist.VERSION_DURATIONS_SQL),
    (jobs.name_collisions_job, hist.NAME_COLLISIONS_SQL),
    (jobs.history_changes_daily_job, hist.HISTORY_CHANGES_DAILY_SQL),
    (jobs.name_history_job, hist.NAME_HISTORY_SQL),
    (jobs.batch_admission_job, runs.BATCH_ADMISSION_SQL),
    (jobs.restart_pending_batches_job, runs.RESTART_PENDING_SQL),
    (jobs.load_run_summary_job, runs.LOAD_RUN_SUMMARY_SQL),
    (jobs.scd2_empty_batch_job, runs.LOAD_DECISIONS_SQL),
    (jobs.scd2_backfill_job, scd2.BACKFILL_SQL),
    (jobs.scd2_merge_job, scd2.SCD2_MERGE_SQL),
    (jobs.scd2_initial_job, scd2.SCD2_INITIAL_SQL),
    (jobs.scd2_open_job, scd2.SCD2_OPEN_SQL),
    (jobs.scd2_match_job, scd2.SCD2_MATCH_SQL),
    (jobs.scd2_changed_job, scd2.SCD2_CHANGED_SQL),
    (jobs.scd2_changed_keys_job, scd2.SCD2_CHANGED_KEYS_SQL),
    (jobs.scd2_close_job, scd2.SCD2_CLOSE_SQL),
    (jobs.scd2_carry_forward_job, scd2.SCD2_CARRY_FORWARD_SQL),
    (jobs.scd2_append_delta_job, scd2.SCD2_APPEND_DELTA_SQL),
]


@pytest.fixture(scope="module")
def duck(sf_small):
    return duck_connection(sf_small)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_small, duck, job, sql):
    ok, why = same_rows(spark_rows(job(spark, sf_small)), duck_rows(duck, sql))
    assert ok, why


def test_odd_tables_match_sql(spark):
    """The small copy with nulls, repeated rows and repeated keys."""
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duck_connection(folder)
    for job, sql in CASES:
        ok, why = same_rows(spark_rows(job(spark, folder)), duck_rows(con, sql))
        assert ok, f"{job.__name__}: {why}"

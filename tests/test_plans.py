"""Physical plans: filters and column pruning reach the Parquet scan, no Python UDF runs, and the
large jobs never gather their data into a single partition."""

import pytest

from pricevault import jobs

BIG_JOBS = [
    jobs.scd2_backfill_job,
    jobs.scd2_merge_job,
    jobs.daily_ohlc_job,
    jobs.daily_last_quote_job,
    jobs.history_invariant_audit_job,
    jobs.history_repair_job,
    jobs.quote_coverage_job,
    jobs.check_duplicates_job,
    jobs.archive_scan_job,
    jobs.feed_parse_job,
]


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BIG_JOBS, ids=[j.__name__ for j in BIG_JOBS])
def test_no_python_and_no_single_partition(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in plan
    # A single-partition exchange may only carry partial aggregates (one row per task), as a global
    # count does; never the rows themselves.
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "partial_" in lines[i + 1], line


def test_split_filter_and_pruning_reach_the_scan(spark, sf_small):
    history, batch = jobs.stored_history_and_batch(spark, sf_small)
    plan = _plan(batch)
    assert "GreaterThanOrEqual(fetched_at" in plan
    read_schemas = [line for line in plan.split("ReadSchema: ")[1:]]
    assert read_schemas and all("image" not in r.split("\n")[0] for r in read_schemas)


def test_ohlc_reads_only_its_columns(spark, sf_small):
    plan = _plan(jobs.daily_ohlc_job(spark, sf_small))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("image", "roi", "ath", "total_supply", "ingested_at"):
        assert unused not in schema


def test_current_rows_prune_the_closed_partition(spark, sf_small, tmp_path):
    from pricevault.sources.tables import read_current, write_history

    write_history(jobs.history_current_job(spark, sf_small).unionByName(jobs.scd2_backfill_job(spark, sf_small)), str(tmp_path / "h"))
    plan = read_current(spark, str(tmp_path / "h"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(is_current" in plan and "is_current#" in plan


def test_opening_and_closing_quotes_need_no_sort(spark, sf_small):
    for job in (jobs.daily_ohlc_job, jobs.daily_last_quote_job):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "SortAggregate" not in plan

"""Tests that each query matches its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.queries import (
    analysis,
    dashboard,
    files,
    loads,
    maintenance,
    quality,
    reports,
    star,
    streams,
)
from starmart.sources.landing import MissingSourceError
from tests.compare import assert_matches_sql

QUERY_SQL_CASES = [
    (analysis.industry_period_rollup, analysis.PERIOD_ROLLUP_SQL),
    (analysis.top_companies_per_industry, analysis.TOP_COMPANIES_SQL),
    (analysis.engagement_cube, analysis.ENGAGEMENT_CUBE_SQL),
    (analysis.annual_salary_by_industry, analysis.ANNUAL_SALARY_SQL),
    (analysis.multi_industry_activity, analysis.MULTI_INDUSTRY_ACTIVITY_SQL),
    (analysis.open_postings_daily, analysis.OPEN_POSTINGS_SQL),
    (analysis.company_alias_groups, analysis.ALIAS_GROUPS_SQL),
    (analysis.salary_clipped_means, analysis.CLIPPED_MEANS_SQL),
    (dashboard.dashboard_refresh, dashboard.CHART_OVERVIEW_SQL),
    (dashboard.top_industries, dashboard.TOP_INDUSTRIES_SQL),
    (dashboard.top_industry_postings, dashboard.TOP_INDUSTRY_POSTINGS_SQL),
    (dashboard.views_vs_applies, dashboard.VIEWS_VS_APPLIES_SQL),
    (dashboard.salary_distribution, dashboard.SALARY_DISTRIBUTION_SQL),
    (dashboard.salary_outliers, dashboard.SALARY_OUTLIERS_SQL),
    (dashboard.company_size_share, dashboard.COMPANY_SIZE_SHARE_SQL),
    (dashboard.application_type_share, dashboard.APPLICATION_TYPE_SHARE_SQL),
    (dashboard.industry_monthly_trend, dashboard.INDUSTRY_MONTHLY_TREND_SQL),
    (dashboard.views_applies_grid, dashboard.VIEWS_APPLIES_GRID_SQL),
    (dashboard.views_applies_trendline, dashboard.VIEWS_APPLIES_TRENDLINE_SQL),
    (files.scan_csv_tree, files.CSV_TABLES_SQL),
    (files.scan_postings_csv, files.CSV_POSTINGS_SQL),
    (files.infer_csv_types, files.CSV_COLUMN_TYPES_SQL),
    (files.csv_header_check, files.CSV_HEADER_CHECK_SQL),
    (files.csv_rejected_records, files.CSV_REJECTED_RECORDS_SQL),
    (loads.etl_full_run, loads.DELIVERY_LOAD_SQL),
    (loads.etl_landing_tree_run, loads.LANDING_TREE_LOAD_SQL),
    (loads.etl_append_load, loads.APPEND_LOAD_SQL),
    (loads.etl_rerun_report, loads.RERUN_REPORT_SQL),
    (loads.etl_strict_load, loads.STRICT_LOAD_SQL),
    (loads.audit_log_append, loads.EXTENDED_LOG_SQL),
    (maintenance.company_dimension_upsert, maintenance.COMPANY_UPSERT_SQL),
    (maintenance.company_name_history, maintenance.NAME_HISTORY_SQL),
    (maintenance.fact_counts_upsert, maintenance.FACT_COUNTS_UPSERT_SQL),
    (maintenance.snapshot_month_refresh, maintenance.SNAPSHOT_MONTHS_SQL),
    (maintenance.prune_dimensions, maintenance.UNUSED_DIMENSION_ROWS_SQL),
    (maintenance.compact_salary_dimension, maintenance.COMPACTED_SALARY_KEYS_SQL),
    (maintenance.daily_calendar_dimension, maintenance.DAILY_CALENDAR_SQL),
    (quality.posting_measures, quality.POSTING_MEASURES_SQL),
    (quality.primary_key_violations, quality.PRIMARY_KEY_VIOLATIONS_SQL),
    (quality.foreign_key_violations, quality.FOREIGN_KEY_VIOLATIONS_SQL),
    (quality.rejected_postings, quality.REJECTED_POSTINGS_SQL),
    (quality.join_fanout_audit, quality.JOIN_FANOUT_SQL),
    (quality.postings_column_profile, quality.COLUMN_PROFILE_SQL),
    (quality.heavy_companies_approx, quality.HEAVY_COMPANIES_SQL),
    (reports.warehouse_report_run, reports.ALL_REPORTS_SQL),
    (reports.company_engagement, reports.COMPANY_ENGAGEMENT_SQL),
    (reports.remote_apply_rates, reports.REMOTE_APPLY_RATES_SQL),
    (reports.monthly_salaries, reports.MONTHLY_SALARIES_SQL),
    (reports.industry_activity, reports.INDUSTRY_ACTIVITY_SQL),
    (reports.top_apply_rates, reports.TOP_APPLY_RATES_SQL),
    (reports.fact_snapshot, reports.EXPORTED_SNAPSHOT_SQL),
    (reports.export_dimensions, reports.EXPORTED_DIMENSIONS_SQL),
    (reports.load_monitor, reports.LOAD_MONITOR_SQL),
    (reports.warehouse_adhoc_sql, reports.QUARTERLY_OVERVIEW_SQL),
    (reports.batch_industry_activity, reports.BATCH_INDUSTRY_ACTIVITY_SQL),
    (reports.log_reconciliation, reports.LOG_RECONCILIATION_SQL),
    (reports.daily_load_volume, reports.DAILY_LOAD_VOLUME_SQL),
    (star.star_fact_job_postings, star.FACT_JOB_POSTINGS_SQL),
    (star.star_dim_company, star.DIM_COMPANY_SQL),
    (star.star_dim_salaries, star.DIM_SALARIES_SQL),
    (star.star_dim_dates, star.DIM_DATES_SQL),
    (star.join_company_lookups, star.JOINED_ROWS_SQL),
    (star.company_tuples, star.COMPANY_TUPLES_SQL),
    (streams.incremental_file_ingest, streams.FILE_LEDGER_SQL),
    (streams.live_load_monitor, reports.LOAD_MONITOR_SQL),
    (streams.stream_load_runs, streams.LOAD_RUNS_SQL),
    (streams.stream_industry_activity, streams.INDUSTRY_TOTALS_SQL),
    (streams.stream_top_apply_rates, streams.RANKED_APPLY_RATES_SQL),
    (streams.stream_daily_listings, streams.DAILY_LISTINGS_SQL),
    (streams.stream_job_counts, streams.JOB_COUNTS_SQL),
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. A small query leaves most cores idle, so four run concurrently."""

    def run_query(query, dataset_dir: str):
        return query(spark.newSession(), dataset_dir).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [
        (params["query"], request.getfixturevalue(params["data_dir"]))
        for params in selected_params
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_CASES,
    ids=[query.__name__ for query, _ in QUERY_SQL_CASES],
)
@pytest.mark.parametrize(
    "data_dir", ["sample_dir", "odd_dir", "empty_dir"], indirect=True
)
def test_query_matches_reference_sql(results, data_dir, empty_dir, query, sql):
    if (query, data_dir) == (loads.etl_landing_tree_run, empty_dir):
        assert isinstance(results[query, data_dir].exception(), MissingSourceError)
    else:
        assert_matches_sql(results[query, data_dir].result(), sql, data_dir)

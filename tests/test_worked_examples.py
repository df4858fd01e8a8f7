"""Test reports on a small synthetic dataset against hand-calculated results."""

from datetime import date, datetime

import pytest

from starmart.plans import dashboard
from starmart.plans.snapshot import read_snapshot
from starmart.queries import analysis, files, maintenance, quality, reports, streams
from tests.builders import write_dataset
from tests.compare import assert_rows

JANUARY = datetime(2024, 1, 31, 23, 59)
MARCH = datetime(2024, 3, 1)
# Jobs 1 to 7: company ID, views, applies, apply rate, remote flag, minimum salary, listing time, stored date.
# Retail has the most jobs, but only one of them has a parseable date.
JOBS = [
    (1, 10, 1, 10.0, 1, 100.0, JANUARY, "2024-01-31"),
    (1, 20, 5, 25.0, 1, None, JANUARY, "2024-01-31"),
    (2, 30, 6, 20.0, 2, 400.0, MARCH, "2024-03-01"),
    (3, 8, 4, 50.0, None, None, MARCH, "2024-03-01"),
    (3, 2, 4, 200.0, 1, None, MARCH, "2024-02-30"),
    (3, 0, 3, None, 1, None, MARCH, "NaT"),
    (3, 4, 2, 50.0, 0, None, None, None),
]
# Drop day, job ID, company ID, company name, listed day, closed day. All days are in January 1970.
POSTINGS = [
    (2, 1, 1, "Acme", 1, None),
    (2, 2, 1, "ACME", 2, 5),
    (3, 1, 1, "ACME", 3, 4),
    (4, 3, 1, "Acme", None, None),
    (5, 4, 1, "ACME", 5, 5),
    (5, 5, 3, None, 3, None),
]


def stored_rows():
    for key, (
        company_id,
        views,
        applies,
        rate,
        remote,
        salary,
        listed,
        cal_date,
    ) in enumerate(JOBS, start=1):
        row = dict.fromkeys(("job_id", "salary_id", "date_id"), key) | {
            "company_id": company_id
        }
        row |= {
            "views": views,
            "applies": applies,
            "apply_rate": rate,
            "remote_allowed": remote,
        }
        row |= {"min_salary": salary, "listed_time": listed, "cal_date": cal_date}
        yield row | (
            {"cal_year": 2024, "cal_quarter": 1, "cal_month": listed.month}
            if listed
            else {}
        )


def raw_postings():
    for drop_day, job, company, name, listed_day, closed_day in POSTINGS:
        row = {
            "drop_date": date(1970, 1, drop_day),
            "job_id": job,
            "company_id": company,
            "company_name": name,
        }
        days_by_column = {"listed_time": listed_day, "closed_time": closed_day}
        yield row | {
            column: (day - 1) * 86_400_000.0
            for column, day in days_by_column.items()
            if day
        }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    companies = [(1, "Mining"), (2, "Mining"), (3, "Retail")]
    industry_lookup = [
        (1, "Mining"),
        (1, "Steel"),
        (1, "Steel"),
        (2, "Mining"),
        (None, "Retail"),
    ]
    log = [
        ("01 09", 4, "FactJobPostings"),
        ("01 10", 9, "DimDates"),
        ("03 09", 5, "FactJobPostings"),
    ]
    headers = {
        "companies.csv": "company_size,company_id\r",
        "_b/companies.csv": "\nCompany_size,company_id",
    }
    return write_dataset(
        tmp_path_factory.mktemp("worked"),
        **dict.fromkeys(
            ("stored_fact", "stored_salaries", "stored_dates"), list(stored_rows())
        ),
        stored_companies=[
            {"company_id": key, "company_name": "A", "industry": ind}
            for key, ind in companies
        ],
        company_industries=[
            {"company_id": key, "industry": industry}
            for key, industry in industry_lookup
        ],
        postings=list(raw_postings()),
        etl_log=[
            {
                "logged_at": f"2024-03-{day_hour}:00:00",
                "description": f"Appended {count} new rows into {table}",
            }
            for day_hour, count, table in log
        ],
        landing_files=[
            {"file_path": path, "file_text": text} for path, text in headers.items()
        ],
    )


def test_top_industries_rank_before_date_filter_and_normalize_after(spark, folder):
    postings_df = dashboard.top_industry_postings(read_snapshot(spark, folder), k=1)
    assert_rows(
        postings_df.select("job_id", "year_month", "normalized_apply_rate"),
        [(4, "2024-03", 1.0)],
    )


def test_monthly_trend_includes_empty_months(spark, folder):
    expected = [
        ("Mining", "2024-01", 2, 2, None, 17.5 / 50),
        ("Mining", "2024-02", 0, 2, 0.0, None),
        ("Mining", "2024-03", 1, 3, None, 20 / 50),
        ("Retail", "2024-03", 1, 1, None, 1.0),
    ]
    assert_rows(
        dashboard.industry_monthly_trend(read_snapshot(spark, folder)), expected
    )


def test_trendline_requires_two_distinct_points(spark, folder):
    expected = [
        ("Mining", 3, 0.25, -1.0, 50 / (200 * 14) ** 0.5),
        ("Retail", 1, None, None, None),
    ]
    assert_rows(
        dashboard.views_applies_trendline(read_snapshot(spark, folder)), expected
    )


def test_cube_treats_only_flag_1_as_remote_and_excludes_null_rates_from_pooled_rate(
    spark, folder
):
    cube_df = analysis.engagement_cube(spark, folder)
    assert_rows(
        cube_df.groupBy("rolled_up").sum("postings"),
        [(grouping_id, 7) for grouping_id in range(16)],
    )
    rates_df = cube_df.filter("rolled_up = 7").select(
        "is_remote", "average_apply_rate", "pooled_apply_rate"
    )
    assert_rows(
        rates_df, [(True, 235 / 3, 10 / 32 * 100), (False, 40.0, 12 / 42 * 100)]
    )


def test_rollup_counts_distinct_companies_and_averages_over_jobs(spark, folder):
    rollup_df = analysis.industry_period_rollup(spark, folder)
    assert_rows(
        rollup_df.groupBy("depth").sum("postings"), [(depth, 7) for depth in range(5)]
    )
    expected = [
        (0, None, None, None, None, 7, 3, 74, 25, 250.0, None),
        (4, "Retail", None, None, None, 1, 1, 4, 2, None, None),
    ]
    assert_rows(rollup_df.filter("depth IN (0, 4) AND cal_year IS NULL"), expected)


def test_same_name_companies_rank_separately_with_ties_broken_by_lowest_id(
    spark, folder
):
    ranked_df = analysis.top_companies_per_industry(spark, folder)
    expected = [("Mining", 1, 1, 0.5), ("Mining", 2, 2, 0.5), ("Retail", 1, 3, 1.0)]
    assert_rows(
        ranked_df.select("industry", "company_rank", "company_id", "application_share"),
        expected,
    )


def test_job_is_allocated_across_distinct_company_industries(spark, folder):
    expected = [("Mining", 3, 2.0, 45.0), ("Steel", 2, 1.0, 15.0), (None, 4, 4.0, 14.0)]
    assert_rows(analysis.multi_industry_activity(spark, folder), expected)


def test_job_is_open_from_first_listing_until_any_posting_closes_it(spark, folder):
    daily_df = analysis.open_postings_daily(spark, folder)
    expected = [
        (2, "Mining", 2),
        (3, "Mining", 2),
        (4, "Mining", 1),
        *((day, None, 1) for day in (3, 4, 5)),
    ]
    single_company_df = daily_df.filter("hiring_companies = 1")
    assert_rows(
        single_company_df.selectExpr("day(open_date)", "industry", "open_jobs"),
        expected,
    )
    assert daily_df.count() == len(expected)


def test_reverted_company_name_starts_new_version(spark, folder):
    history_df = maintenance.company_name_history(spark, folder)
    versions_df = history_df.selectExpr(
        "version_no", "company_name", "day(valid_from)", "day(valid_to)"
    )
    assert_rows(
        versions_df, [(1, "ACME", 2, 4), (2, "Acme", 4, 5), (3, "ACME", 5, None)]
    )


def test_day_without_load_is_flagged_as_missed_and_included_in_mean(spark, folder):
    daily_metrics = [(2, 4, False, None), (0, 0, True, 4.0), (1, 5, False, 2.0)]
    expected = [
        (date(2024, 3, day), *metrics)
        for day, metrics in enumerate(daily_metrics, start=1)
    ]
    assert_rows(reports.daily_load_volume(spark, folder), expected)


def test_calendar_uses_listed_time_and_includes_leap_day(spark, folder):
    calendar_df = maintenance.daily_calendar_dimension(spark, folder)
    expected = [
        (JANUARY.date(), 2024, 1, 1, 3, 2, 30, 6),
        (MARCH.date(), 2024, 1, 3, 5, 4, 40, 17),
    ]
    assert_rows(calendar_df.filter("postings > 0"), expected)
    assert calendar_df.filter("postings = 0 AND total_views = 0").count() == 29


def test_column_profile_is_case_sensitive_and_skips_nulls(spark, folder):
    profile_df = quality.postings_column_profile(spark, folder)
    name_profile_df = profile_df.filter(
        "column_name = 'company_name' AND day(drop_date) IN (2, 5)"
    )
    assert_rows(
        name_profile_df.drop("drop_date", "column_name"), [(2, 0, 2, 1), (2, 1, 1, 1)]
    )
    assert profile_df.count() == 4 * 16


def test_join_fanout_audit_reports_duplicate_and_missing_lookup_keys(spark, folder):
    assert_rows(
        quality.join_fanout_audit(spark, folder),
        [(1, 5, 3, 0, 15, 2, 0), (3, 1, 0, 0, 1, 0, 0)],
    )


def test_header_check_rejects_lookup_file_with_column_case_mismatch(spark, folder):
    expected = [
        ("companies.csv", "", "", True),
        ("_b/companies.csv", "company_size", "Company_size", False),
    ]
    assert_rows(files.csv_header_check(spark, folder).drop("table_name"), expected)


def test_stream_top_apply_rates_breaks_ties_by_id_and_sorts_nulls_last(spark, folder):
    ranked_df = streams.stream_top_apply_rates(spark, folder).select(
        "rate_rank", "job_id"
    )
    assert_rows(ranked_df, enumerate([5, 4, 7, 2, 3, 1, 6], start=1))

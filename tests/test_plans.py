"""Tests for the physical plan properties that determine job scalability."""

import io
import re
from contextlib import redirect_stdout

import pytest

from starmart.plans import dashboard as charts
from starmart.plans.reports import top_apply_rates
from starmart.queries import analysis, dashboard, quality, reports, star
from starmart.storage import materialize
from tests.compare import assert_matches_sql


def get_query_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def test_filter_and_projection_are_pushed_down(spark, odd_dir):
    plan = get_query_plan(reports.remote_apply_rates(spark, odd_dir))
    assert re.search(r"PushedFilters: \[.*remote_allowed,1", plan)
    assert (
        "ReadSchema: struct<job_id:bigint,remote_allowed:int,apply_rate:double>" in plan
    )
    assert "Exchange" not in plan


def test_top_apply_rates_avoids_global_sort(spark, odd_dir):
    plan = get_query_plan(reports.top_apply_rates(spark, odd_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_fact_table_is_aggregated_before_company_join(spark, odd_dir, no_broadcast):
    plan = get_query_plan(reports.industry_activity(spark, odd_dir))
    assert re.search(r"Join.*HashAggregate\(keys=\[company_id", plan, re.DOTALL)


def test_wide_postings_are_shuffled_once_and_only_totals_use_single_partition(
    spark, odd_dir, no_broadcast
):
    plan = get_query_plan(star.star_fact_job_postings(spark, odd_dir), "formatted")
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (\w+)", plan)
    (wide_shuffle_columns,) = [
        columns
        for columns, _ in shuffles
        if re.search("application_type|value", columns)
    ]
    assert "job_id" in wide_shuffle_columns and not re.search(
        "company_name|title", plan
    )
    (single_partition_columns,) = [
        columns
        for columns, partitioning in shuffles
        if partitioning == "SinglePartition"
    ]
    assert re.findall(r"(\w+)#", single_partition_columns) == ["_bucket0", "_span"]
    assert plan.count("ReadSchema: struct<row_seq:bigint,company_id:bigint>") == 1


@pytest.mark.parametrize(
    "chart",
    [
        "views_vs_applies",
        "top_industry_postings",
        "salary_outliers",
        "views_vs_applies_sample",
    ],
)
def test_chart_scans_large_dimensions_once(
    spark, odd_dir, no_broadcast, monkeypatch, chart
):
    plans = []
    monkeypatch.setattr(
        charts,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    plans.append(get_query_plan(getattr(dashboard, chart)(spark, odd_dir)))
    assert [
        "".join(plans).count(f"stored_{name}.parquet") for name in ("salaries", "dates")
    ] == [1, 1]


def test_top_apply_rates_handles_candidates_with_orphan_salary_keys(
    spark, no_broadcast
):
    fact_df = spark.range(500).selectExpr(
        "id AS job_id", "id AS salary_id", "double(id) AS apply_rate"
    )
    salaries_df = fact_df.filter("job_id < 300 OR job_id = 498").selectExpr(
        "salary_id", "0d AS min_salary", "0d AS max_salary"
    )
    assert [
        job.job_id for job in top_apply_rates(fact_df, salaries_df, k=3).collect()
    ] == [498, 299, 298]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (star.star_fact_job_postings, star.FACT_JOB_POSTINGS_SQL),
        (star.join_company_lookups, star.JOINED_ROWS_SQL),
        (star.company_tuples, star.COMPANY_TUPLES_SQL),
        (reports.warehouse_report_run, reports.ALL_REPORTS_SQL),
        (dashboard.top_industry_postings, dashboard.TOP_INDUSTRY_POSTINGS_SQL),
        (dashboard.salary_outliers, dashboard.SALARY_OUTLIERS_SQL),
        (dashboard.company_size_share, dashboard.COMPANY_SIZE_SHARE_SQL),
        (quality.rejected_postings, quality.REJECTED_POSTINGS_SQL),
        (analysis.annual_salary_by_industry, analysis.ANNUAL_SALARY_SQL),
        (analysis.multi_industry_activity, analysis.MULTI_INDUSTRY_ACTIVITY_SQL),
        (analysis.open_postings_daily, analysis.OPEN_POSTINGS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_large_table_plans_match_sql_and_use_only_equi_joins(
    spark, odd_dir, no_broadcast, query, sql
):
    result_df = query(spark, odd_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
    )
    assert_matches_sql(result_df, sql, odd_dir)

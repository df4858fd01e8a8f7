"""Tests that dimensions that are small on disk but large in memory are not broadcast."""

import re

import pytest

from starmart.operators.joins import estimated_bytes, fits_broadcast
from starmart.queries import analysis, dashboard, quality
from starmart.storage import materialize
from tests.builders import write_dataset
from tests.compare import assert_matches_sql

LIMIT = 200_000
KEYS = range(20_000)


@pytest.fixture(scope="module")
def packed_dir(tmp_path_factory) -> str:
    """A warehouse whose salary and date dimensions are below ``LIMIT`` on disk and above it in memory."""
    jobs = [
        dict(
            job_id=n,
            company_id=n % 20,
            salary_id=n + 1,
            date_id=n + 2,
            views=n % 90,
            applies=n % 7,
        )
        for n in KEYS
    ]
    companies = [
        dict(company_id=n, company_size=f"{n % 3}", industry=f"i{n % 12}")
        for n in range(19)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("packed"),
        stored_fact=jobs,
        stored_companies=companies,
        stored_salaries=[dict(salary_id=n) for n in KEYS],
        stored_dates=[
            dict(date_id=n, cal_date=f"2024-0{n % 3 + 1}-01", cal_year=2024)
            for n in KEYS
        ],
    )


@pytest.fixture(autouse=True)
def low_limit(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": str(LIMIT)})


@pytest.fixture
def run_shuffled(spark, packed_dir, monkeypatch, capsys):
    """Run a query and assert that the small company dimension is the only dimension broadcast."""

    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    def run_query(query):
        monkeypatch.setattr(
            "starmart.plans.dashboard.materialize", explain_and_materialize
        )
        result_df = explain_and_materialize(query(spark, packed_dir))
        assert set(
            re.findall(r"BroadcastHashJoin \[(\w+_id)", capsys.readouterr().out)
        ) == {"company_id"}
        return result_df

    return run_query


def test_fits_broadcast_uses_uncompressed_size(spark):
    many_rows_df = materialize(spark.range(20_000).selectExpr("id % 2 AS key"))
    long_text_df = materialize(
        spark.range(100).selectExpr("id AS key", "repeat('x', 5000) AS text")
    )
    for df in many_rows_df, long_text_df:
        assert estimated_bytes(df) < LIMIT
        assert not fits_broadcast(df)
    assert fits_broadcast(long_text_df.select("key"))


def test_foreign_key_check_does_not_broadcast_large_dimensions(
    run_shuffled, packed_dir
):
    orphans_df = run_shuffled(quality.foreign_key_violations)
    assert_matches_sql(orphans_df, quality.FOREIGN_KEY_VIOLATIONS_SQL, packed_dir)


def test_trendline_does_not_broadcast_large_dimensions(run_shuffled, packed_dir):
    trendlines_df = run_shuffled(dashboard.views_applies_trendline)
    assert_matches_sql(trendlines_df, dashboard.VIEWS_APPLIES_TRENDLINE_SQL, packed_dir)


def test_monthly_trend_does_not_broadcast_large_dimensions(run_shuffled, packed_dir):
    trend_df = run_shuffled(dashboard.industry_monthly_trend)
    assert_matches_sql(trend_df, dashboard.INDUSTRY_MONTHLY_TREND_SQL, packed_dir)


def test_top_industries_join_partitions_scale_with_row_count(
    spark, packed_dir, monkeypatch, capsys
):
    min_partitions = spark.sparkContext.defaultParallelism + 9
    monkeypatch.setattr(
        "starmart.plans.star.ROWS_PER_JOIN_TASK",
        len(KEYS) // min_partitions,
        raising=False,
    )
    top_df = dashboard.top_industries(spark, packed_dir)
    top_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(\w+_id#\w+, (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert (
        len(partition_counts) == 4 and min(map(int, partition_counts)) >= min_partitions
    )
    assert_matches_sql(top_df, dashboard.TOP_INDUSTRIES_SQL, packed_dir)


def test_hiring_companies_does_not_broadcast_large_dimensions(run_shuffled):
    overall_df = run_shuffled(analysis.hiring_companies_approx).filter("grain = 'all'")
    assert sum(row.hiring_companies for row in overall_df.collect()) == 19


def test_scatter_chart_does_not_broadcast_large_dimensions(run_shuffled, packed_dir):
    points_df = run_shuffled(dashboard.views_vs_applies)
    assert_matches_sql(points_df, dashboard.VIEWS_VS_APPLIES_SQL, packed_dir)


def test_scatter_sample_does_not_broadcast_large_dimensions(run_shuffled):
    sample_counts_df = (
        run_shuffled(dashboard.views_vs_applies_sample).groupBy("industry").count()
    )
    assert [row["count"] for row in sample_counts_df.collect()] == [200] * 10


def test_company_size_share_does_not_broadcast_large_dimensions(
    run_shuffled, packed_dir
):
    shares_df = run_shuffled(dashboard.company_size_share)
    assert_matches_sql(shares_df, dashboard.COMPANY_SIZE_SHARE_SQL, packed_dir)

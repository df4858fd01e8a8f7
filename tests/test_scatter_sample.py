"""Tests that the scatter sample ranks only a small candidate set but matches a full ranking."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, lit, row_number, xxhash64

from starmart.operators.ranking import top_per_group
from starmart.plans.dashboard import views_vs_applies_sample
from tests.compare import assert_rows, collect_sorted_rows


def build_snapshot(spark, num_jobs: int, job_id_expr: str = "id"):
    """Build a snapshot with three jobs in one industry and the rest split between two others."""
    return spark.range(num_jobs).selectExpr(
        f"{job_id_expr} AS job_id",
        "if(id < 3, 'rare', concat('i', id % 2)) AS industry",
        "'2024-01-01' AS cal_date",
        "job_id % 90 AS views",
        "job_id % 7 AS applies",
    )


@pytest.mark.parametrize("jobs", [5_000, 500_000])
def test_ranked_row_count_does_not_grow_with_snapshot_size(spark, monkeypatch, jobs):
    ranked_counts = []

    def spy_top_per_group(df, *args, **kwargs):
        ranked_counts.append(df.count())
        return top_per_group(df, *args, **kwargs)

    monkeypatch.setattr("starmart.plans.dashboard.top_per_group", spy_top_per_group)
    sample_count = views_vs_applies_sample(build_snapshot(spark, jobs), size=20).count()
    assert sample_count == 3 + 20 + 20
    assert sample_count <= sum(ranked_counts) <= 3 * sample_count


@pytest.mark.parametrize(
    "job_id, size", [("id", 1), ("id", 200), ("nullif(id % 50, 7)", 200)]
)
def test_samples_jobs_with_highest_hashes(spark, job_id, size):
    snapshot_df = build_snapshot(spark, 3_000, job_id)
    industry_window = Window.partitionBy("industry")
    rank = row_number().over(industry_window.orderBy(xxhash64("job_id", lit(5)).desc()))
    expected_df = (
        snapshot_df.withColumns(
            {"place": rank, "jobs": count("*").over(industry_window)}
        )
        .filter(f"place <= {size}")
        .selectExpr(
            "job_id", "industry", "views", "applies", f"jobs / least(jobs, {size})"
        )
    )
    assert_rows(
        views_vs_applies_sample(snapshot_df, size=size, seed=5),
        collect_sorted_rows(expected_df),
    )

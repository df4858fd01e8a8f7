"""Tests that results are unchanged when Spark recomputes them after executor loss."""

import pytest

from starmart.queries import analysis, dashboard, star
from tests.compare import in_order


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [
        star.star_fact_job_postings,
        analysis.company_alias_groups,
        dashboard.views_vs_applies_sample,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, odd_dir, no_broadcast, query):
    result = query(spark, odd_dir)
    before = in_order(result.collect())
    simulate_executor_loss(spark)
    assert before and in_order(result.collect()) == before

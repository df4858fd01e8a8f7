"""Tests that new jobs are staged in source order, which keeps their keys dense."""

from starmart.plans import star
from tests.builders import make_batch
from tests.compare import assert_rows


def test_jobs_from_adjacent_postings_are_staged_in_same_partition(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    batch = make_batch(
        spark, [{"job_id": 7 * (n % 90), "company_id": n or None} for n in range(99)]
    )
    jobs = star.number_jobs(batch, star.JOB_INPUTS)
    assert_rows(
        jobs.select("job_id", "company_id", "row_no"),
        [(7 * n, n, n + 1) for n in range(1, 90)],
    )
    assert jobs.selectExpr("spark_partition_id()").distinct().count() == 1

"""Tests that reading recently loaded jobs skips older dimension rows."""

from starmart.queries.loads import etl_restart_after_stop
from tests.builders import write_dataset
from tests.compare import assert_rows
from tests.plans import formatted_plan


def test_restarted_load_filters_dimensions_by_key_range(spark, tmp_path, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    dataset_dir = write_dataset(
        tmp_path,
        postings=[{"job_id": 1, "company_id": 1}],
        stored_salaries=[{"salary_id": 40}],
    )
    jobs_df = etl_restart_after_stop(spark, dataset_dir)
    assert_rows(jobs_df.select("job_id", "salary_id", "date_id"), [(1, 42, 42)])
    assert all(
        f"GreaterThanOrEqual({key},42)" in formatted_plan(jobs_df)
        for key in ("salary_id", "date_id")
    )

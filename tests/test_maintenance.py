"""Tests that maintenance jobs are idempotent and preserve unaffected data."""

import pytest

from starmart.plans import maintenance
from starmart.plans.load import load_batch
from starmart.plans.quality import rejected_postings
from starmart.plans.snapshot import MonthlySnapshot, fact_snapshot
from starmart.schemas import DIM_COMPANY, DIM_SALARIES, FACT
from starmart.sources.dataset import Dataset
from tests.builders import make_batch, read_tree, unreadable
from tests.compare import assert_rows, collect_sorted_rows


@pytest.fixture
def data(spark, odd_dir) -> Dataset:
    return Dataset(spark, odd_dir)


def test_company_upsert_is_idempotent(data):
    warehouse = data.warehouse_copy(DIM_COMPANY)
    merged_rows = collect_sorted_rows(
        maintenance.upsert_companies(data.batch(), warehouse)
    )
    assert {row[-1] for row in merged_rows} >= {"inserted", "updated"}
    rerun_df = maintenance.upsert_companies(data.batch(), warehouse)
    assert_rows(rerun_df, [(*row[:-1], "unchanged") for row in merged_rows])


def test_fact_counts_upsert_preserves_other_columns_and_is_idempotent(data):
    warehouse = data.warehouse_copy()
    excluded_columns = ("views", "applies", "apply_rate", "outcome")
    merged_df = maintenance.upsert_fact_counts(data.batch(), warehouse)
    assert_rows(
        merged_df.filter("outcome <> 'inserted'").drop(*excluded_columns),
        collect_sorted_rows(data.stored(FACT).drop(*excluded_columns)),
    )
    maintenance.upsert_fact_counts(data.batch(), warehouse)
    assert_rows(warehouse.read(FACT), collect_sorted_rows(merged_df.drop("outcome")))


def test_pruning_preserves_snapshot_and_is_idempotent(data):
    warehouse = data.warehouse_copy()
    assert not maintenance.prune_dimensions(warehouse).isEmpty()
    assert_rows(
        fact_snapshot(warehouse.star(), "left"),
        collect_sorted_rows(fact_snapshot(data.star(), "left")),
    )
    assert maintenance.prune_dimensions(warehouse).isEmpty()


def test_compaction_preserves_job_salaries_and_is_idempotent(data):
    warehouse = data.warehouse_copy()
    maintenance.compact_salaries(warehouse)
    before_df = fact_snapshot(data.star(), "left")
    after_df = fact_snapshot(warehouse.star(), "left")
    assert_rows(
        after_df.drop("salary_id"), collect_sorted_rows(before_df.drop("salary_id"))
    )
    distinct_salaries_df = data.stored(DIM_SALARIES).drop("salary_id").distinct()
    assert_rows(
        warehouse.read(DIM_SALARIES).drop("salary_id"),
        collect_sorted_rows(distinct_salaries_df),
    )
    assert (
        maintenance.compact_salaries(warehouse)
        .filter("salary_id <> old_salary_id")
        .isEmpty()
    )


def test_late_arriving_posting_rewrites_only_its_month_partition(spark, data, tmp_path):
    warehouse = data.warehouse_copy()
    snapshot = MonthlySnapshot(spark, str(tmp_path))
    snapshot.write(warehouse)
    files_before = read_tree(tmp_path)
    snapshot_paths = set(snapshot.read().inputFiles())
    assert snapshot.refresh(warehouse) == []
    assert read_tree(tmp_path) == files_before

    fact_paths = warehouse.read(FACT).inputFiles()
    load_batch(
        make_batch(spark, [{"job_id": 9_000, "company_id": 1, "listed_time": 1.69e12}]),
        warehouse,
    )
    with unreadable(
        [*fact_paths, *(path for path in snapshot_paths if "2023-07" not in path)]
    ):
        assert snapshot.refresh(warehouse) == ["2023-07"]
    assert all(
        "year_month=2023-07" in path
        for path in snapshot_paths ^ set(snapshot.read().inputFiles())
    )
    assert_rows(
        snapshot.read().drop("year_month"),
        collect_sorted_rows(fact_snapshot(warehouse.star())),
    )


def test_every_posting_is_either_loaded_or_rejected(data):
    rejected_df = rejected_postings(data.postings(), data.stored(FACT))
    assert rejected_df.columns == [*data.postings().columns, "reason", "first_row_seq"]
    insert_counts = load_batch(data.batch(), data.warehouse_copy())
    assert rejected_df.count() + insert_counts[FACT.name] == data.postings().count()

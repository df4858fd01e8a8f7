"""Tests for key constraints, incremental loads and recovery from interrupted loads."""

from dataclasses import replace

import pytest

from starmart.plans import keys, load
from starmart.plans.audit import log_reconciliation
from starmart.plans.keys import (
    FOREIGN_KEY,
    PRIMARY_KEY,
    KeyViolationError,
    KeyViolation,
    find_orphan_keys,
)
from starmart.plans.snapshot import fact_snapshot
from starmart.plans.star import build_star
from starmart.queries.loads import (
    APPEND_LOAD_SQL,
    etl_restart_after_stop,
    etl_strict_load,
)
from starmart.schemas import (
    DIM_COMPANY,
    DIM_DATES,
    DIM_SALARIES,
    ETL_LOG,
    FACT,
    STAR_TABLES,
    Star,
)
from tests.builders import make_batch, read_tree, table, write_dataset
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
)


def jobs(spark, *id_pairs: tuple[int, int]):
    return make_batch(
        spark,
        [
            {"job_id": job_id, "company_id": company_id}
            for job_id, company_id in id_pairs
        ],
    )


def build_star_schema(spark, facts=(), companies=(), salaries=(), dates=()) -> Star:
    """Build a star schema with only keys populated. Each fact is (job_id, company_id, salary_id, date_id)."""
    key_columns = [table.key for table in STAR_TABLES]
    return Star(
        table(spark, FACT.schema, *(dict(zip(key_columns, fact)) for fact in facts)),
        table(spark, DIM_COMPANY.schema, *({"company_id": key} for key in companies)),
        table(spark, DIM_SALARIES.schema, *({"salary_id": key} for key in salaries)),
        table(spark, DIM_DATES.schema, *({"date_id": key} for key in dates)),
    )


def assert_warehouse_integrity(warehouse) -> None:
    """Assert that all key constraints hold and row counts reconcile with the ETL log."""
    keys.check_keys(warehouse.star(), build_star_schema(warehouse.spark))
    reconciliation_df = log_reconciliation(warehouse.star(), warehouse.read(ETL_LOG))
    assert_rows(reconciliation_df.select("unlogged_rows"), [(0,)] * 4)


@pytest.mark.parametrize("pruning_pays_from", [0, 10**9], ids=["pruned", "unpruned"])
def test_checks_all_seven_key_constraints(spark, monkeypatch, pruning_pays_from):
    monkeypatch.setattr(keys, "PRUNING_PAYS_FROM", pruning_pays_from)
    stored = build_star_schema(
        spark, [(1, 99, 99, 99)], companies=[1, 2], salaries=[1], dates=[1]
    )
    incoming = build_star_schema(
        spark,
        facts=[(1, 1, 1, 1), (2, 8, 5, 5), (2, 8, 6, 7), (3, None, 9, 5)],
        companies=[2],
        salaries=[5, 5],
        dates=[5, None],
    )
    with pytest.raises(
        KeyViolationError, match="primary key FactJobPostings.job_id"
    ) as exc_info:
        keys.check_keys(incoming, stored)
    assert set(exc_info.value.violations) == {
        KeyViolation("FactJobPostings", PRIMARY_KEY, "job_id", 2, 1, 2),
        KeyViolation("DimCompany", PRIMARY_KEY, "company_id", 1, 2, 2),
        KeyViolation("DimSalaries", PRIMARY_KEY, "salary_id", 1, 5, 5),
        KeyViolation("DimDates", PRIMARY_KEY, "date_id", 1, None, None),
        KeyViolation("DimCompany", FOREIGN_KEY, "company_id", 1, 8, 8),
        KeyViolation("DimSalaries", FOREIGN_KEY, "salary_id", 2, 6, 9),
        KeyViolation("DimDates", FOREIGN_KEY, "date_id", 1, 7, 7),
    }


@pytest.mark.parametrize(
    ("offered", "violating_value"),
    [
        ({"salaries": [63, 63, 62]}, 63),
        ({"salaries": [-1, 5]}, -1),
        ({"dates": [None, 0]}, None),
        ({"facts": [(1, 1, -65, None)], "salaries": [-64, 63]}, -65),
    ],
    ids=["repeated", "stored", "null", "orphaned"],
)
def test_single_key_violation_fails_validation(spark, offered, violating_value):
    stored = build_star_schema(spark, companies=[1], salaries=[-1, 0])
    keys.check_keys(
        build_star_schema(
            spark, [(1, 1, -1, None), (-1, 1, 63, None)], salaries=[63, -2]
        ),
        stored,
    )
    with pytest.raises(KeyViolationError):
        keys.check_keys(build_star_schema(spark, **offered), stored)
    violations_df = keys.find_key_violations(
        build_star_schema(spark, **offered), stored
    )
    assert_rows(violations_df.select("key_value"), [(violating_value,)])


def test_rejected_load_writes_nothing(spark, warehouse):
    incoming = build_star(jobs(spark, (1, 1), (2, 1)))
    load.append_star(incoming, warehouse)
    files_before = read_tree(warehouse.root)
    with pytest.raises(KeyViolationError):
        load.append_star(incoming, warehouse)
    assert read_tree(warehouse.root) == files_before


def test_strict_load_succeeds_without_conflicts(spark, tmp_path):
    orphan = {"job_id": 9, "company_id": 9, "salary_id": 9, "date_id": 9}
    dataset_dir = write_dataset(
        tmp_path, postings=[{"job_id": 1, "company_id": 1}], stored_fact=[orphan]
    )
    expected = [
        (table.name, 1, 0, True, 2 if table is FACT else 1) for table in STAR_TABLES
    ]
    assert_rows(etl_strict_load(spark, dataset_dir), expected)


def test_incremental_loads_insert_only_new_rows(spark, warehouse):
    load.load_batch(jobs(spark, (1, 1), (1, 1)), warehouse, initial=True)
    files_before = read_tree(warehouse.root)
    assert (
        load.load_batch(jobs(spark, (1, 5), (None, 6), (7, None)), warehouse)
        == load.ZERO_INSERT_COUNTS
    )
    assert read_tree(warehouse.root) == files_before

    batch = jobs(spark, (1, 5), (2, 1), (2, 6))
    expected = load.get_expected_insert_counts(
        batch.postings, warehouse.read(FACT), warehouse.read(DIM_COMPANY)
    )
    assert expected == {
        "FactJobPostings": 1,
        "DimCompany": 2,
        "DimSalaries": 1,
        "DimDates": 1,
    }
    assert load.load_batch(batch, warehouse) == expected
    assert_rows(
        warehouse.read(FACT).select("job_id", "company_id", "salary_id"),
        [(1, 1, 1), (2, 1, 4)],
    )
    assert files_before.items() <= read_tree(warehouse.root).items()
    assert_warehouse_integrity(warehouse)


def test_load_accepts_postings_with_missing_columns(spark, warehouse):
    batch = jobs(spark, (1, 1))
    keys_only_df = batch.postings.select("row_seq", "job_id", "company_id")
    load.load_batch(replace(batch, postings=keys_only_df), warehouse)
    assert_rows(
        fact_snapshot(warehouse.star()).select("job_id", "views", "company_name"),
        [(1, 0, None)],
    )


def test_retry_completes_load_stopped_before_fact_write(spark, warehouse):
    batch = jobs(spark, (1, 1), (2, 2))
    with pytest.raises(load.LoadStopped):
        load.load_batch(batch, warehouse, should_stop=lambda: True)
    assert warehouse.read(FACT).isEmpty() and warehouse.read(DIM_COMPANY).count() == 2

    load.load_batch(batch, warehouse)
    assert_rows(warehouse.read(FACT).select("job_id", "salary_id"), [(1, 3), (2, 4)])
    assert warehouse.read(ETL_LOG).filter("table_name = 'FactJobPostings'").count() == 1
    assert find_orphan_keys(warehouse.star()).isEmpty()
    assert_warehouse_integrity(warehouse)


def test_retry_logs_load_exactly_once_after_logging_failure(
    spark, warehouse, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    batch = jobs(spark, (1, 1))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(load, "log_latest_load", raise_connection_error)
        load.load_batch(batch, warehouse)
    assert warehouse.read(ETL_LOG).isEmpty()
    for _ in range(2):
        assert load.load_batch(batch, warehouse) == load.ZERO_INSERT_COUNTS
    assert warehouse.read(ETL_LOG).count() == 4
    assert_warehouse_integrity(warehouse)


def test_restarted_load_matches_uninterrupted_load_except_surrogate_keys(
    spark, data_dir
):
    restarted = etl_restart_after_stop(spark, data_dir).toArrow()
    without_keys = restarted.drop_columns(["salary_id", "date_id"])
    columns = ", ".join(without_keys.column_names)
    assert_matches_sql(
        without_keys,
        f"SELECT {columns} FROM ({APPEND_LOAD_SQL}) WHERE is_new",
        data_dir,
    )
    for key, dimension in ("salary_id", "stored_salaries"), ("date_id", "stored_dates"):
        max_key_sql = f"SELECT max({key}) FROM (FROM stored_fact UNION ALL BY NAME FROM {dimension})"
        new_keys = collect_sorted_rows(restarted.select([key]))
        assert len(set(new_keys)) == len(new_keys)
        assert new_keys[0] > connect_duckdb(data_dir).sql(max_key_sql).fetchall()[0]


@pytest.mark.parametrize(("initial", "dimension_rows"), [(False, 1), (True, 3)])
def test_initial_load_depends_on_flag_not_empty_fact_table(
    spark, warehouse, initial, dimension_rows
):
    insert_counts = load.load_batch(
        jobs(spark, (1, 1), (1, 1), (2, None)), warehouse, initial=initial
    )
    assert [insert_counts[table.name] for table in STAR_TABLES] == [
        1,
        1,
        dimension_rows,
        dimension_rows,
    ]

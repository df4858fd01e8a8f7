"""Tests for the shuffle cost and idempotency of the monthly snapshot refresh."""

import pytest

from starmart.plans.load import load_batch
from starmart.plans.snapshot import MonthlySnapshot, fact_snapshot
from starmart.sources.dataset import Dataset
from tests.compare import assert_rows, collect_sorted_rows
from tests.plans import get_operator_input_columns, written_tables


def test_refresh_avoids_full_row_shuffles_and_retry_adds_no_duplicates(
    spark, odd_dir, tmp_path, monkeypatch
):
    data = Dataset(spark, odd_dir)
    warehouse = data.warehouse_copy()
    snapshot = MonthlySnapshot(spark, str(tmp_path))

    def raise_interrupted_error(*_):
        raise InterruptedError

    with written_tables() as tables, monkeypatch.context() as patch:
        snapshot.write(warehouse)
        load_batch(data.batch(), warehouse)
        patch.setattr(snapshot, "_remember", raise_interrupted_error)
        with pytest.raises(InterruptedError):
            snapshot.refresh(warehouse)
    shuffles = get_operator_input_columns("Exchange", tables)
    assert shuffles and not any(
        {"year_month", "company_name"} <= columns for columns in shuffles
    )

    assert snapshot.refresh(warehouse)
    assert_rows(
        snapshot.read().drop("year_month"),
        collect_sorted_rows(fact_snapshot(warehouse.star())),
    )

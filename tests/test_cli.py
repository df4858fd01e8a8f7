import pytest

from starmart.cli import main, discover_queries
from starmart.storage import read_table
from tests.builders import SMALL_LANDING, write_tree
from tests.compare import assert_rows


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_daily_workflow_end_to_end(spark, run, tmp_path):
    landing = write_tree(tmp_path / "landing", SMALL_LANDING)
    warehouse = tmp_path / "warehouse"
    assert "compensation_type,currency" in run("check-files", landing)
    assert "FactJobPostings: 6 rows appended" in run("load", landing, warehouse)
    assert "Borealis" in run("--save", tmp_path / "reports", "report", warehouse)
    assert read_table(spark, f"{tmp_path}/reports/industry_activity").count() == 3

    run("snapshot", warehouse, tmp_path / "snapshot")
    assert "salary_distribution" in run(
        "dashboard", tmp_path / "snapshot", tmp_path / "charts"
    )
    assert len(run("dimensions", warehouse, tmp_path / "dimensions").splitlines()) == 3
    run("monitor", warehouse, tmp_path / "figures", "--once")
    assert_rows(read_table(spark, f"{tmp_path}/figures"), [(4, 31)])

    run("prune", warehouse)
    run("compact", warehouse)
    assert "6 left" in run(
        "sql", warehouse, "SELECT count(*) || ' left' FROM DimSalaries"
    )


def test_runs_query_by_name(run, odd_dir):
    assert "rows_inserted" in run("query", "load_monitor", odd_dir)
    assert all(query.__doc__ for query in discover_queries().values())
    with pytest.raises(SystemExit, match="choose from .*load_monitor"):
        run("query", "nothing", odd_dir)


def test_missing_warehouse_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="error: cannot open the warehouse"):
        run("report", tmp_path / "absent")

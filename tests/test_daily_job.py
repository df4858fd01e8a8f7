"""End-to-end tests from CSV files to reports and charts, using nine postings with hand-computed results."""

from datetime import datetime

import pytest

from starmart.plans import dashboard
from starmart.plans.adhoc import run_warehouse_sql
from starmart.plans.audit import load_monitor
from starmart.plans.load import ZERO_INSERT_COUNTS, REJECTED_RECORDS, run_daily_load
from starmart.plans.reports import run_reports
from starmart.plans.snapshot import export_snapshot, fact_snapshot, read_snapshot
from starmart.queries.reports import warehouse_adhoc_sql
from starmart.schemas import DIM_COMPANY, ETL_LOG
from starmart.sources.landing import MissingSourceError, extract_delivery
from starmart.sources.warehouse import Warehouse, WarehouseError
from starmart.storage import read_table
from tests.builders import SMALL_LANDING, write_tree
from tests.compare import assert_rows

RECORD_WITH_EXTRA_FIELDS = "108" + "," * 12


@pytest.fixture(scope="module")
def landing(tmp_path_factory) -> str:
    postings = SMALL_LANDING["postings.csv"] + RECORD_WITH_EXTRA_FIELDS
    return write_tree(
        tmp_path_factory.mktemp("landing"), SMALL_LANDING | {"postings.csv": postings}
    )


@pytest.fixture(scope="module")
def loaded(spark, landing, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    insert_counts = run_daily_load(
        spark, landing, warehouse.root, now=datetime(2024, 7, 2, 9)
    )
    assert insert_counts == {
        "FactJobPostings": 6,
        "DimCompany": 3,
        "DimSalaries": 11,
        "DimDates": 11,
    }
    return warehouse


def test_fact_table_keeps_first_posting_per_job(spark, loaded):
    columns = "job_id salary_id date_id views applies apply_rate salary_variation listed_time".split()
    assert_rows(
        read_snapshot(spark, loaded.root).select(columns),
        [
            (101, 1, 1, 200, 50, 25.0, 40_000.0, datetime(2024, 4, 17, 23, 45, 8)),
            (102, 2, 2, 40, 0, None, None, datetime(2023, 12, 31, 23, 59, 59)),
            (104, 6, 6, 0, 3, None, 10.0, datetime(2023, 4, 17, 23, 45, 8)),
            (105, 7, 7, 0, 0, None, None, datetime(2024, 3, 10, 2, 30)),
            (106, 9, 9, 0, 4, None, None, datetime(2024, 7, 1)),
            (107, 11, 11, 8, 4, 50.0, None, datetime(2024, 7, 1)),
        ],
    )


def test_company_dimension_keeps_first_name_size_and_industry(loaded):
    expected = [
        (1, "Acme", "7", "Software"),
        (2, "Borealis", None, "Retail"),
        (3, "Acme", None, None),
    ]
    assert_rows(loaded.read(DIM_COMPANY), expected)


def test_load_is_logged_and_idempotent(spark, landing, loaded):
    assert run_daily_load(spark, landing, loaded.root) == ZERO_INSERT_COUNTS
    insert_counts = [
        ("FactJobPostings", 6),
        ("DimCompany", 3),
        ("DimSalaries", 11),
        ("DimDates", 11),
    ]
    entries = [
        (
            log_id,
            "2024-07-02 09:00:00",
            table,
            "INSERT",
            f"Appended {row_count} new rows into {table}",
        )
        for log_id, (table, row_count) in enumerate(insert_counts, start=1)
    ]
    assert_rows(loaded.read(ETL_LOG), entries)
    assert_rows(load_monitor(loaded.read(ETL_LOG)), [(4, 31)])


def test_record_with_extra_fields_is_written_to_rejected_table(spark, loaded):
    rejected_df = read_table(spark, f"{loaded.root}/{REJECTED_RECORDS}")
    assert_rows(rejected_df, [("postings.csv", 10, RECORD_WITH_EXTRA_FIELDS)])


def test_standard_reports(spark, loaded):
    reports = run_reports(spark, loaded.root)
    assert_rows(reports["company_engagement"], [("Acme", 208, 57), ("Borealis", 40, 4)])
    assert_rows(reports["remote_apply_rates"], [(101, 25.0), (104, None), (107, 50.0)])
    assert_rows(
        reports["monthly_salaries"],
        [
            (3, None, None),
            (4, 40_010.0, 60_015.0),
            (7, 50_000.0, None),
            (12, None, None),
        ],
    )
    assert_rows(
        reports["industry_activity"],
        [("Software", 3, 208), ("Retail", 2, 40), (None, 1, 0)],
    )
    assert [row.job_id for row in reports["top_apply_rates"].collect()] == [
        107,
        101,
        102,
        104,
        105,
        106,
    ]


def test_dashboard_charts(spark, loaded, tmp_path):
    export_snapshot(spark, loaded.root, f"{tmp_path}/snapshot")
    charts = dashboard.refresh_dashboard(
        spark, f"{tmp_path}/snapshot", f"{tmp_path}/charts"
    )
    assert charts["views_vs_applies"].count() == 5
    assert_rows(
        charts["salary_distribution"].select("industry", "q1", "median", "q3"),
        [("Software", 60_000.0, 75_000.0, 90_000.0), ("Retail", 25.0, 25.0, 25.0)],
    )
    assert_rows(charts["company_size_share"], [("7", 3, 0.5), (None, 3, 0.5)])
    assert_rows(
        charts["application_type_share"], [("offsite", 3, 0.6), ("onsite", 2, 0.4)]
    )


def test_adhoc_sql_runs_in_non_ansi_mode_without_changing_session_config(spark, loaded):
    statement = """SELECT job_id, d.Month, applies / views FROM FactJobPostings
                   JOIN DimDates d USING (date_id) WHERE remote_allowed = TRUE"""
    result = warehouse_adhoc_sql(spark, loaded.root, statement)
    assert_rows(result, [(101, 4, 0.25), (104, 4, None), (107, 7, 0.5)])
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_adhoc_sql_exposes_no_duplicate_columns(spark, loaded):
    def get_column_names(table: str) -> str:
        return " ".join(
            warehouse_adhoc_sql(spark, loaded.root, f"SELECT * FROM {table}").columns
        )

    assert (
        get_column_names("DimDates")
        == "date_id listed_time Time Date Month Quarter Year"
    )
    assert get_column_names("ETLLog") == "id timestamp table_name action description"


def test_missing_or_incomplete_warehouse_raises_error(spark, loaded, tmp_path):
    with pytest.raises(WarehouseError, match="no such folder"):
        run_reports(spark, f"{tmp_path}/absent")
    with pytest.raises(WarehouseError, match="holds no warehouse table"):
        run_warehouse_sql(spark, str(tmp_path), "SELECT 1")
    loaded.copy_to(str(tmp_path), [DIM_COMPANY])
    with pytest.raises(WarehouseError, match="no table FactJobPostings"):
        run_reports(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"postings.csv": ""}, "no file of the source postings"),
        (
            {"lookups/companies.csv": "company_id,size\n1,7\n"},
            "no companies file .* has company_size",
        ),
    ],
)
def test_missing_source_fails_before_any_write(spark, tmp_path, change, message):
    landing = write_tree(tmp_path / "landing", SMALL_LANDING | change)
    with pytest.raises(MissingSourceError, match=message):
        run_daily_load(spark, landing, f"{tmp_path}/warehouse")
    assert not (tmp_path / "warehouse").exists()


def test_delivery_is_ordered_by_row_seq(spark, tmp_path, warehouse):
    long_id = 1234567890123456789
    files = {
        "postings/a.csv": f"row_seq,job_id,company_id,views\n9,{long_id},1,later\n",
        "postings/b.csv": f"views,listed_time,company_id,job_id,row_seq\n8.5,1.7E12,1.0,{long_id}.0,-4\n",
        "company_industries.csv": "row_seq,company_id,industry\n2,1,Second\n1,1,First\n",
        "companies/a.csv": "company_size,company_id,row_seq\nNone,1,1\n",
    }
    run_daily_load(
        spark, write_tree(tmp_path / "in", files), warehouse.root, extract_delivery
    )
    assert_rows(
        fact_snapshot(warehouse.star()).select(
            "job_id", "views", "cal_year", "industry", "company_size"
        ),
        [(long_id, 8, 2023, "First", None)],
    )


def test_load_fails_on_delivery_record_without_row_seq(spark, tmp_path, warehouse):
    files = {
        "postings.csv": "row_seq,job_id,company_id\n,1,1\n",
        "company_industries.csv": "row_seq,company_id\n",
        "companies.csv": "row_seq,company_id,company_size\n",
    }
    with pytest.raises(Exception, match="a record of postings has no row_seq"):
        run_daily_load(
            spark, write_tree(tmp_path / "in", files), warehouse.root, extract_delivery
        )
    assert warehouse.last_load_no() == 0

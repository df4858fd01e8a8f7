"""Test streaming jobs with restarts, replayed batches, and late or out-of-order data."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from starmart.plans.load import REJECTED_RECORDS, load_batch
from starmart.plans.snapshot import fact_snapshot
from starmart.queries.shared_sql import CSV_SOURCES, RAW_SOURCES, STAR
from starmart.queries.streams import incremental_landing_load, incremental_load
from starmart.schemas import DIM_COMPANY, ETL_LOG, FACT, POSTINGS
from starmart.sources.dataset import RAW_POSTINGS
from starmart.sources.landing import SOURCE_FILES
from starmart.storage import read_table
from starmart.streaming import loads, monitor, postings, reports
from starmart.streaming.sinks import RETAINED_VERSIONS, LiveTable, UpsertTable
from tests.builders import (
    SMALL_LANDING,
    make_batch,
    read_tree,
    make_df,
    table,
    unreadable,
    write_tree,
)
from tests.compare import assert_rows, connect_duckdb


@pytest.fixture
def feed(spark, tmp_path):
    """Append input rows, run a streaming job until it catches up, and return its output directory."""

    def append_and_run(job, schema, *rows: dict) -> str:
        input_dir = f"{tmp_path}/inbox"
        output_dir = f"{tmp_path}/job"
        table(spark, schema, *rows).write.mode("append").parquet(input_dir)
        job(
            spark.readStream.schema(schema).parquet(input_dir), output_dir
        ).awaitTermination()
        return output_dir

    return append_and_run


@pytest.fixture
def fail_once_after(monkeypatch):
    """Patch a method to raise once after it completes, forcing Spark to replay the batch."""

    def patch(target, name: str) -> None:
        original = getattr(target, name)

        def call_then_fail(*args):
            monkeypatch.setattr(target, name, original)
            original(*args)
            raise ConnectionError

        monkeypatch.setattr(target, name, call_then_fail)

    return patch


def load_reference_batch(conn, sources_sql: str, jobs: dict, companies: dict) -> None:
    """Add new jobs and companies from the batch defined by ``sources_sql`` to the expected results."""
    batch_jobs = conn.sql(
        f"""WITH {sources_sql}, {STAR}
            SELECT job_id, company_id, views, applies, apply_rate, salary_variation, med_salary, listed_time
            FROM fact JOIN dim_salaries USING (salary_id) JOIN dim_dates USING (date_id)"""
    ).fetchall()
    if any(job[0] not in jobs for job in batch_jobs):
        for job in batch_jobs:
            jobs.setdefault(job[0], job)
        for company in conn.sql(
            f"WITH {sources_sql}, {STAR} FROM dim_company"
        ).fetchall():
            companies.setdefault(company[0], company)


def assert_loaded(result_df, jobs: dict, companies: dict) -> None:
    actual = result_df.toArrow()
    expected = [
        (job_id, *companies[company_id], *rest)
        for job_id, company_id, *rest in jobs.values()
    ]
    assert_rows(actual.drop_columns(["salary_id", "date_id"]), expected)
    for key in ("salary_id", "date_id"):
        assert len(actual[key].drop_null().unique()) == len(expected)


def test_incremental_load_matches_loading_drops_sequentially(spark, data_dir):
    conn = connect_duckdb(data_dir)
    jobs = {}
    companies = {}
    conn.sql("CREATE TABLE all_drops AS FROM postings")
    for (drop_date,) in conn.sql(
        "SELECT DISTINCT drop_date FROM all_drops ORDER BY 1"
    ).fetchall():
        conn.sql(
            f"CREATE OR REPLACE VIEW postings AS FROM all_drops WHERE drop_date = '{drop_date}'"
        )
        load_reference_batch(conn, RAW_SOURCES, jobs, companies)
    assert_loaded(incremental_load(spark, data_dir), jobs, companies)


@pytest.mark.parametrize("query", [incremental_load, incremental_landing_load])
def test_empty_input_loads_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_reloading_drop_is_idempotent_even_without_checkpoint(
    spark, tmp_path, warehouse
):
    batch = make_batch(
        spark, [{"job_id": 1, "company_id": 1, "drop_date": date(2024, 3, 1)}]
    )

    def append_and_load(state_dir: str) -> None:
        batch.postings.write.mode("append").parquet(f"{tmp_path}/inbox")
        lookups = (lambda: batch.company_industries), (lambda: batch.companies)
        loads.load_arriving_drops(
            *lookups, warehouse, f"{tmp_path}/inbox", state_dir
        ).awaitTermination()

    append_and_load(f"{tmp_path}/state")
    initial_files = read_tree(warehouse.root)
    append_and_load(f"{tmp_path}/state")
    append_and_load(f"{tmp_path}/lost state")
    assert (
        warehouse.read(FACT).count() == 1 and read_tree(warehouse.root) == initial_files
    )


def test_new_posting_files_use_lookups_from_earlier_days(spark, tmp_path, warehouse):
    late_files = {"0 late/postings.csv": "job_id,company_id\n101,2\n200,9\n"}
    for files in (SMALL_LANDING, late_files, {"failed/postings.csv": ""}):
        landing_dir = write_tree(tmp_path / "landing", files)
        loads.load_arriving_files(
            landing_dir, warehouse, f"{tmp_path}/state"
        ).awaitTermination()
    jobs_df = fact_snapshot(warehouse.star()).select("job_id", "industry")
    assert jobs_df.count() == 7 and warehouse.last_load_no() == 2
    assert_rows(
        jobs_df.filter("job_id IN (101, 200)"), [(101, "Software"), (200, "Mining")]
    )


def test_drop_with_old_mtime_is_loaded_once(spark, tmp_path, warehouse):
    for job_id in (1, 2, 3):
        batch = make_batch(
            spark,
            [{"job_id": job_id, "company_id": 1, "drop_date": date(2024, 3, job_id)}],
        )
        batch.postings.write.parquet(f"{tmp_path}/inbox/{job_id}")
        for path in read_tree(tmp_path / "inbox/2"):
            os.utime(path, (1e9, 1e9))
        lookups = (lambda: batch.company_industries), (lambda: batch.companies)
        state_dir = f"{tmp_path}/state"
        loads.load_arriving_drops(
            *lookups, warehouse, f"{tmp_path}/inbox", state_dir
        ).awaitTermination()
    assert_rows(warehouse.read(FACT).select("job_id"), [(1,), (2,), (3,)])


def test_file_load_waits_for_lookups_accumulates_rejects_and_parses_files_once(
    spark, tmp_path, warehouse, fail_once_after
):
    def write_and_load(files: dict[str, str]) -> None:
        with unreadable(read_tree(tmp_path / "landing")):
            landing_dir = write_tree(tmp_path / "landing", files)
            loads.load_arriving_files(
                landing_dir, warehouse, f"{tmp_path}/state"
            ).awaitTermination()

    write_and_load({"_resent/postings.csv": "job_id,company_id\n1,1\n2,1,surplus\n"})
    assert warehouse.last_load_no() == 0
    fail_once_after(loads, "keep_rejects")
    with pytest.raises(StreamingQueryException):
        write_and_load(
            {path: text for path, text in SMALL_LANDING.items() if "lookups" in path}
        )
    write_and_load({".late/postings.csv": "job_id,company_id\n3,9\n"})
    jobs_df = fact_snapshot(warehouse.star()).select("job_id", "industry")
    assert_rows(jobs_df, [(1, "Software"), (3, "Mining")])
    rejected_df = read_table(spark, f"{warehouse.root}/{REJECTED_RECORDS}")
    assert_rows(rejected_df, [("_resent/postings.csv", 2, "2,1,surplus")])


@pytest.mark.parametrize(
    ("data_dir", "runs"),
    [("sample_dir", 3), ("odd_dir", 2), ("odd_dir", 1)],
    indirect=["data_dir"],
)
def test_incremental_landing_load_matches_one_batch_load_per_period(
    spark, data_dir, runs
):
    conn = connect_duckdb(data_dir)
    jobs = {}
    companies = {}
    conn.sql(
        """CREATE TABLE files AS SELECT *, floor(epoch(arrived_at))::BIGINT AS arrival,
                  split_part(file_path, '/', -1) AS name FROM landing_files"""
    )
    [(start, end)] = conn.sql("SELECT min(arrival), max(arrival) FROM files").fetchall()
    for run in range(1, runs + 1):
        arrived_sql = f"FROM files WHERE file_text <> '' AND arrival <= {start + (end - start) * run // runs}"
        if {*SOURCE_FILES} <= {
            name for (name,) in conn.sql(f"SELECT name {arrived_sql}").fetchall()
        }:
            conn.sql(
                f"CREATE OR REPLACE VIEW landing_files AS SELECT file_path, file_text {arrived_sql}"
            )
            load_reference_batch(conn, CSV_SOURCES, jobs, companies)
            conn.sql(f"DELETE {arrived_sql} AND name = 'postings.csv'")
    assert_loaded(incremental_landing_load(spark, data_dir, runs), jobs, companies)


def test_each_file_is_ingested_once_regardless_of_mtime(
    spark, tmp_path, fail_once_after
):
    def ingest_files(
        files: dict[str, str], mtime: float | None = None
    ) -> loads.PostingFileIngest:
        landing_dir = write_tree(tmp_path / "landing", files)
        for path in files if mtime else ():
            os.utime(f"{landing_dir}/{path}", (mtime, mtime))
        ingest = loads.PostingFileIngest(spark, f"{tmp_path}/ingest")
        ingest.start(landing_dir).awaitTermination()
        return ingest

    fail_once_after(loads.StagedRecords, "headers")
    with pytest.raises(StreamingQueryException):
        ingest_files({"a/postings.csv": "job_id,views\n1,5\n1,x\n2,3,4\n"})
    ingest_files({"b/postings.csv": "job_id\n"})
    ingest = ingest_files(
        {"c/postings.csv": "job_id\n3\n", "c/other.csv": "job_id\n4\n"}, mtime=1e6
    )
    assert_rows(
        ingest.ledger(),
        [
            ("a/postings.csv", 2, 1, 1, 5),
            ("b/postings.csv", 0, 0, 0, 0),
            ("c/postings.csv", 1, 0, 1, 0),
        ],
    )
    assert_rows(
        ingest.staged().accepted("postings", POSTINGS).select("job_id"),
        [(1,), (1,), (3,)],
    )
    assert_rows(ingest.staged().rejected("postings"), [("a/postings.csv", 3, "2,3,4")])


def test_late_log_entry_merges_two_load_runs(spark, feed):
    def make_log_entries(*timestamps: str):
        return (
            {"logged_at": ts, "description": "Appended 2 new rows into DimDates"}
            for ts in timestamps
        )

    first = datetime(2024, 3, 9, 23, 45)
    last = datetime(2024, 3, 10, 0, 45)
    output_dir = feed(
        monitor.live_load_runs,
        ETL_LOG.schema,
        *make_log_entries(str(first), str(last), "soon"),
    )
    assert_rows(
        read_table(spark, output_dir), [(first, first, 1, 2), (last, last, 1, 2)]
    )
    feed(
        monitor.live_load_runs, ETL_LOG.schema, *make_log_entries("2024-03-10 00:15:00")
    )
    assert_rows(read_table(spark, output_dir), [(first, last, 3, 6)])


def test_replayed_batch_counts_new_jobs_once(spark, feed, fail_once_after):
    def make_posting(
        row_seq: int, job_id: int, company_id: int | None = 1, day: int = 2
    ) -> dict:
        keys = {"row_seq": row_seq, "job_id": job_id, "company_id": company_id}
        return keys | {"listed_time": 0.0, "drop_date": date(1970, 1, day)}

    job = postings.live_daily_listings
    feed(job, RAW_POSTINGS, make_posting(1, 1), make_posting(2, 2, company_id=None))
    fail_once_after(LiveTable, "publish")
    with pytest.raises(StreamingQueryException):
        feed(
            job,
            RAW_POSTINGS,
            make_posting(3, 1),
            make_posting(4, 2),
            make_posting(5, 3, day=8),
        )
    output_dir = feed(job, RAW_POSTINGS, make_posting(6, 3), make_posting(7, 4, day=9))
    assert_rows(read_table(spark, output_dir), [(date(1970, 1, 1), 3, 1, 0)])


def test_job_counts_handle_out_of_order_and_replayed_rows(spark, feed, fail_once_after):
    def make_posting(row_seq: int, views: str, job_id: int = 1) -> dict:
        return {
            "row_seq": row_seq,
            "job_id": job_id,
            "views": views,
            "drop_date": date(2024, 3, row_seq),
        }

    job = postings.live_job_counts
    feed(job, RAW_POSTINGS, make_posting(5, "4"), make_posting(6, "7", job_id=2))
    fail_once_after(UpsertTable, "upsert")
    with pytest.raises(StreamingQueryException):
        feed(job, RAW_POSTINGS, make_posting(1, "10") | {"applies": "3"})
    output_dir = feed(job, RAW_POSTINGS, make_posting(9, "n/a"))
    assert_rows(
        postings.job_counts_table(spark, output_dir).read(),
        [(1, 2, 4, None, date(2024, 3, 5), -6), (2, 1, 7, None, date(2024, 3, 6), 0)],
    )


def test_streaming_reports_update_after_each_warehouse_load(spark, tmp_path, warehouse):
    activity_dir = f"{tmp_path}/activity"
    metrics_dir = f"{tmp_path}/figures"
    for key in (1, 2):
        posting = {"job_id": key, "company_id": key, "views": "5"}
        load_batch(
            make_batch(spark, [posting], [{"company_id": key, "industry": "Mining"}]),
            warehouse,
        )
        reports.live_industry_activity(
            warehouse.stream(FACT), activity_dir, lambda: warehouse.read(DIM_COMPANY)
        ).awaitTermination()
        monitor.live_load_monitor(
            warehouse.stream(ETL_LOG), metrics_dir, every=None
        ).awaitTermination()
        assert_rows(read_table(spark, activity_dir), [("Mining", key, 5 * key, 0)])
        assert_rows(read_table(spark, metrics_dir), [(4 * key, 4 * key)])


def test_small_upsert_writes_only_its_rows_and_large_upsert_compacts(spark, tmp_path):
    def make_updates(num_keys: int, revision: int):
        return spark.range(num_keys, numPartitions=1).selectExpr(
            "id", f"{revision} AS revision"
        )

    upsert_table = UpsertTable(
        spark, str(tmp_path), make_updates(0, 0).schema, "id", "revision"
    )
    for num_keys, revision in (5_000, 1), (2, 2), (2, 2):
        upsert_table.upsert(make_updates(num_keys, revision))
    assert spark.read.parquet(f"{tmp_path}/v*").count() == 5_004
    assert_rows(upsert_table.read().groupBy("revision").count(), [(1, 4_998), (2, 2)])
    upsert_table.upsert(make_updates(6_000, 3))
    assert (
        len({path.rpartition("/")[0] for path in upsert_table.read().inputFiles()}) == 1
    )
    assert_rows(upsert_table.read().groupBy("revision").count(), [(3, 6_000)])


def test_live_table_prunes_old_versions(spark, tmp_path):
    live_table = LiveTable(spark, str(tmp_path))
    for batch_id in range(RETAINED_VERSIONS + 2):
        live_table.add_up(
            make_df(spark, "key string, total bigint", (None, 1)), batch_id, "key"
        )
    assert_rows(read_table(spark, str(tmp_path)), [(None, RETAINED_VERSIONS + 2)])
    assert len(list(tmp_path.iterdir())) == RETAINED_VERSIONS

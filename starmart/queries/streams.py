"""Streaming jobs, each replayed over several input batches with a restart between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from starmart.plans.snapshot import fact_snapshot
from starmart.queries.reports import TOP_APPLY_RATES_SQL
from starmart.queries.shared_sql import (
    BATCH,
    CSV_POSTINGS,
    LOG_ENTRIES,
    RAW_SOURCES,
    parse_epoch_millis_sql,
)
from starmart.schemas import DIM_COMPANY, DIM_SALARIES, ETL_LOG, FACT
from starmart.sources.dataset import Dataset
from starmart.sources.warehouse import Warehouse
from starmart.storage import list_child_names, read_table, create_scratch_folder
from starmart.streaming import loads, monitor, postings, reports
from starmart.streaming.replay import split_into_batches, replay, replay_files

LOADED_JOB_COLUMNS = """
    job_id company_id company_name company_size industry views applies apply_rate salary_variation
    med_salary listed_time salary_id date_id
""".split()


def incremental_load(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Load the daily drops into a new warehouse over several runs, and return the loaded jobs.

    Finally, replay the latest drop with a fresh checkpoint. The load must be idempotent, adding no rows.
    """
    dataset = Dataset(spark, data_dir)
    root_dir = create_scratch_folder(spark, "drops")
    input_dir = f"{root_dir}/inbox"
    warehouse = Warehouse(spark, f"{root_dir}/warehouse")
    start_query = partial(
        loads.load_arriving_drops,
        dataset.company_industries,
        dataset.companies,
        warehouse,
    )

    drops_df = dataset.postings().selectExpr(
        *loads.DROP_SCHEMA.fieldNames(), "drop_date AS day"
    )
    for batch_df in split_into_batches(drops_df, unix_date("drop_date"), runs):
        batch_df.hint("rebalance", "day").write.partitionBy("day").mode(
            "append"
        ).parquet(input_dir)
        start_query(input_dir, f"{root_dir}/state").awaitTermination()
    for latest_partition in [
        name for name in list_child_names(spark, input_dir) if name.startswith("day=")
    ][-1:]:
        start_query(
            f"{input_dir}/{latest_partition}", f"{root_dir}/replay"
        ).awaitTermination()
    return fact_snapshot(warehouse.star()).select(LOADED_JOB_COLUMNS)


def incremental_landing_load(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Load the landing folder's files as they arrive, and return the loaded jobs.

    The ``arrived_at`` range is split into ``runs`` equal intervals, and the job runs after each one.
    A company is enriched with the lookup rows available at load time.
    """
    root_dir = create_scratch_folder(spark, "arrivals")
    landing_dir = create_scratch_folder(spark, "landing")
    warehouse = Warehouse(spark, f"{root_dir}/warehouse")
    start_query = partial(
        loads.load_arriving_files, landing_dir, warehouse, f"{root_dir}/state"
    )
    replay_files(
        Dataset(spark, data_dir).landing_files(), landing_dir, start_query, runs
    )
    return fact_snapshot(warehouse.star()).select(LOADED_JOB_COLUMNS)


FILE_LEDGER_SQL = f"""
WITH {CSV_POSTINGS}
SELECT file_path, count(record_no) AS accepted_rows,
       any_value(len(lines[2:])) - accepted_rows AS rejected_rows,
       count(DISTINCT job_id) AS distinct_jobs, coalesce(sum(views), 0)::BIGINT AS total_views
FROM csv_files LEFT JOIN csv_postings USING (file_path)
WHERE table_name = 'postings' GROUP BY file_path"""


def incremental_file_ingest(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Ingest the posting files in arrival order and return the ledger of per-file statistics."""
    landing_dir = create_scratch_folder(spark, "landing")
    ingest = loads.PostingFileIngest(spark, create_scratch_folder(spark, "ingest"))
    replay_files(
        Dataset(spark, data_dir).landing_files(),
        landing_dir,
        partial(ingest.start, landing_dir),
        runs,
    )
    return ingest.ledger()


def live_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring page's metrics once the stream has caught up with the audit log."""
    log_df = Dataset(spark, data_dir).stored(ETL_LOG)
    output_dir = replay(
        log_df, "log_id", partial(monitor.live_load_monitor, every=None)
    )
    return read_table(spark, output_dir)


LOAD_RUNS_SQL = f"""
WITH {LOG_ENTRIES},
marked AS (
    SELECT *, entry_time - lag(entry_time) OVER (ORDER BY entry_time) > INTERVAL 30 MINUTE AS starts
    FROM entries WHERE entry_time IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (ORDER BY entry_time) AS run FROM marked)
SELECT min(entry_time) AS run_start, max(entry_time) AS run_end, count(*) AS log_entries,
       coalesce(sum(reported_rows), 0)::BIGINT AS rows_inserted
FROM numbered GROUP BY run"""


def stream_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize audit log entries into load runs and return each run's time range and volume."""
    log_df = Dataset(spark, data_dir).stored(ETL_LOG)
    return read_table(spark, replay(log_df, "log_id", monitor.live_load_runs))


INDUSTRY_TOTALS_SQL = """
SELECT industry, count(*) AS total_job_postings, sum(views)::BIGINT AS total_views,
       sum(applies)::BIGINT AS total_applications
FROM stored_fact JOIN stored_companies USING (company_id) GROUP BY industry"""


def stream_industry_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industry report, updated incrementally as fact rows arrive."""
    dataset = Dataset(spark, data_dir)
    start_query = partial(
        reports.live_industry_activity, companies=partial(dataset.stored, DIM_COMPANY)
    )
    return read_table(spark, replay(dataset.stored(FACT), "job_id", start_query))


RANKED_APPLY_RATES_SQL = f"""
SELECT job_id, row_number() OVER (ORDER BY apply_rate DESC NULLS LAST, job_id)::INT AS rate_rank,
       * EXCLUDE (job_id)
FROM ({TOP_APPLY_RATES_SQL})"""


def stream_top_apply_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten jobs by apply rate, updated incrementally as fact rows arrive."""
    dataset = Dataset(spark, data_dir)
    start_query = partial(
        reports.live_top_apply_rates, salaries=partial(dataset.stored, DIM_SALARIES)
    )
    return read_table(spark, replay(dataset.stored(FACT), "job_id", start_query))


DAILY_LISTINGS_SQL = f"""
WITH {BATCH}
SELECT listed_date, count(*) AS new_jobs, count(*) FILTER (drop_date - listed_date > 7) AS late_jobs,
       count(*) FILTER (remote_allowed = 1) AS remote_jobs
FROM (SELECT *, ({parse_epoch_millis_sql("listed_time")})::DATE AS listed_date FROM jobs) GROUP BY listed_date"""


def stream_daily_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the postings and count new and late-arriving jobs per listing date."""
    postings_df = (
        Dataset(spark, data_dir)
        .postings()
        .select("row_seq", "job_id", *postings.LISTING_COLUMNS)
    )
    return read_table(
        spark, replay(postings_df, "row_seq", postings.live_daily_listings)
    )


JOB_COUNTS_SQL = f"""
WITH {RAW_SOURCES}
SELECT job_id, count(*) OVER job AS readings, views AS latest_views, applies AS latest_applies,
       drop_date AS latest_drop_date, views - arg_min(views, row_seq) OVER job AS views_gained
FROM raw_postings WHERE job_id IS NOT NULL AND views IS NOT NULL
WINDOW job AS (PARTITION BY job_id) QUALIFY row_seq = max(row_seq) OVER job"""


def stream_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream count updates and return each job's latest counts and views gained."""
    postings_df = Dataset(spark, data_dir).postings()
    counts_df = postings_df.select("row_seq", "job_id", "drop_date", "views", "applies")
    output_dir = replay(counts_df, "row_seq", postings.live_job_counts)
    return postings.job_counts_table(spark, output_dir).read()

"""ETL jobs that load CSV files or the raw batch into a new warehouse or a copy of the stored one."""

import logging
from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from starmart.functions.dates import parse_date
from starmart.operators.shaping import create_local_dataframe, stack
from starmart.plans.audit import log_insert_counts
from starmart.plans.keys import PRIMARY_KEY, KeyViolationError
from starmart.plans.load import (
    LoadStopped,
    append_star,
    get_expected_insert_counts,
    load_batch,
    run_daily_load,
)
from starmart.plans.snapshot import SNAPSHOT_COLUMNS, fact_snapshot
from starmart.plans.star import build_star, row_counts, trim_dimensions, with_dimensions
from starmart.queries.shared_sql import (
    BATCH,
    CSV_SOURCES,
    LOADED,
    STAR,
    null_if_missing_sql,
    parse_integer_sql,
)
from starmart.schemas import (
    BIGINT,
    DIM_COMPANY,
    ETL_LOG,
    FACT,
    STAR_TABLES,
    STRING,
    build_schema,
)
from starmart.sources.dataset import Dataset
from starmart.sources.landing import write_delivery, extract_delivery
from starmart.sources.warehouse import Warehouse
from starmart.storage import create_scratch_folder

logger = logging.getLogger(__name__)

BUILT_SNAPSHOT = f"""
SELECT {", ".join(SNAPSHOT_COLUMNS)} FROM fact
JOIN dim_company USING (company_id)
JOIN dim_salaries USING (salary_id)
JOIN dim_dates USING (date_id)"""


def _create_temp_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def _read_loaded_jobs(warehouse: Warehouse) -> DataFrame:
    return fact_snapshot(warehouse.star()).withColumn(
        "cal_date", parse_date("cal_date")
    )


DELIVERY_LOAD_SQL = f"""
WITH raw_postings AS (
    SELECT * REPLACE (
        {parse_integer_sql("views")} AS views,
        {parse_integer_sql("applies")} AS applies,
        {null_if_missing_sql("company_name")} AS company_name,
        {null_if_missing_sql("pay_period")} AS pay_period,
        {null_if_missing_sql("currency")} AS currency,
        {null_if_missing_sql("compensation_type")} AS compensation_type,
        {null_if_missing_sql("application_type")} AS application_type,
        {null_if_missing_sql("formatted_work_type")} AS formatted_work_type)
    FROM postings),
raw_industries AS (
    SELECT * REPLACE ({null_if_missing_sql("industry")} AS industry) FROM company_industries),
raw_companies AS (
    SELECT * REPLACE ({null_if_missing_sql("company_size")} AS company_size) FROM companies),
{STAR} {BUILT_SNAPSHOT}"""


def etl_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the batch to CSV, run the daily load into a new warehouse and return the loaded jobs."""
    delivery_dir = create_scratch_folder(spark, "delivery")
    warehouse = _create_temp_warehouse(spark)
    write_delivery(Dataset(spark, data_dir).batch(), delivery_dir)
    run_daily_load(spark, delivery_dir, warehouse.root, extract_delivery)
    return _read_loaded_jobs(warehouse)


LANDING_TREE_LOAD_SQL = f"WITH {CSV_SOURCES}, {STAR} {BUILT_SNAPSHOT}"


def etl_landing_tree_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load from the raw landing directory into a new warehouse and return the loaded jobs."""
    warehouse = _create_temp_warehouse(spark)
    run_daily_load(spark, Dataset(spark, data_dir).landing_tree(), warehouse.root)
    return _read_loaded_jobs(warehouse)


APPEND_LOAD_SQL = f"""
WITH {LOADED}
SELECT job_id, is_new, company_id, salary_id, date_id, views, applies, apply_rate,
       company_name, industry, med_salary, listed_time
FROM loaded_fact
LEFT JOIN loaded_companies USING (company_id)
LEFT JOIN loaded_salaries USING (salary_id)
LEFT JOIN loaded_dates USING (date_id)"""


def etl_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batch to a copy of the stored warehouse and return all jobs with an ``is_new`` flag."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy()
    existing_jobs = warehouse.read(FACT).withColumn("is_new", lit(False))
    load_batch(dataset.batch(), warehouse)
    fact = existing_jobs.union(
        warehouse.read(FACT, from_load=1).withColumn("is_new", lit(True))
    )
    return with_dimensions(fact, "left", **warehouse.star().dimensions_by_key).select(
        "job_id",
        "is_new",
        "company_id",
        "salary_id",
        "date_id",
        "views",
        "applies",
        "apply_rate",
        "company_name",
        "industry",
        "med_salary",
        "listed_time",
    )


RERUN_REPORT_SQL = f"""
WITH {BATCH},
sizes AS (
    SELECT table_name, CASE WHEN EXISTS (FROM fact) THEN n ELSE 0 END AS n FROM (
        SELECT 'FactJobPostings' AS table_name, count(*) AS n FROM fact UNION ALL
        SELECT 'DimCompany', count(*) FROM dim_company UNION ALL
        SELECT 'DimSalaries', count(*) FROM dim_salaries UNION ALL
        SELECT 'DimDates', count(*) FROM dim_dates))
SELECT 1 AS run_no, table_name, 0::BIGINT AS rows_before, n AS rows_appended, n AS rows_after,
       CASE WHEN n > 0 THEN 'Appended ' || n || ' new rows into ' || table_name END AS log_description
FROM sizes
UNION ALL
SELECT 2, table_name, n, 0, n, NULL FROM sizes"""


def etl_rerun_report(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Load the same batch ``runs`` times and report row counts per run and table to show idempotency."""
    batch = Dataset(spark, data_dir).batch()
    warehouse = _create_temp_warehouse(spark)
    warehouse.create_tables()

    def run_load(run_no: int) -> DataFrame:
        star_before = warehouse.star()
        next_load_no = warehouse.last_load_no() + 1
        load_batch(batch, warehouse, initial=run_no == 1)
        log_entries = warehouse.read(ETL_LOG, from_load=next_load_no)
        counts = row_counts(star_before, "before"), row_counts(
            warehouse.star(), "after"
        )
        return stack([*counts, log_entries]).withColumn("run_no", lit(run_no))

    return (
        stack(run_load(run_no) for run_no in range(1, runs + 1))
        .groupBy("run_no", "table_name")
        .agg(
            expr("max(before) AS rows_before"),
            expr("max(after) - max(before) AS rows_appended"),
            expr("max(after) AS rows_after"),
            expr("max(description) AS log_description"),
        )
    )


def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between the dimension and fact writes, restart it and return the new jobs."""
    dataset = Dataset(spark, data_dir)
    warehouse_dir = dataset.warehouse_copy().root
    with suppress(LoadStopped):
        load_batch(
            dataset.batch(), Warehouse(spark, warehouse_dir), should_stop=lambda: True
        )
    warehouse = Warehouse(spark, warehouse_dir)
    load_batch(dataset.batch(), warehouse)

    new_jobs_star = replace(warehouse.star(), fact=warehouse.read(FACT, from_load=1))
    return fact_snapshot(trim_dimensions(new_jobs_star)).select(
        "job_id",
        "company_id",
        "company_name",
        "industry",
        "views",
        "applies",
        "apply_rate",
        "med_salary",
        "listed_time",
        "salary_id",
        "date_id",
    )


STRICT_LOAD_SQL = f"""
WITH {BATCH},
tuples AS (
    SELECT DISTINCT company_id, company_name, company_size, industry FROM joined
    WHERE company_id IS NOT NULL),
all_keys AS (
    SELECT 'FactJobPostings' AS table_name, job_id AS key, 1 AS offered FROM fact UNION ALL
    SELECT 'FactJobPostings', job_id, 0 FROM stored_fact UNION ALL
    SELECT 'DimCompany', company_id, 1 FROM tuples UNION ALL
    SELECT 'DimCompany', company_id, 0 FROM stored_companies UNION ALL
    SELECT 'DimSalaries', salary_id, 1 FROM dim_salaries UNION ALL
    SELECT 'DimSalaries', salary_id, 0 FROM stored_salaries UNION ALL
    SELECT 'DimDates', date_id, 1 FROM dim_dates UNION ALL
    SELECT 'DimDates', date_id, 0 FROM stored_dates),
per_key AS (SELECT table_name, sum(offered) AS offered, count(*) AS n FROM all_keys GROUP BY 1, key),
per_table AS (
    SELECT table_name, coalesce(sum(offered), 0)::BIGINT AS offered_rows,
           count(*) FILTER (offered > 0 AND n > 1) AS violating_keys,
           coalesce(sum(n), 0)::BIGINT AS all_rows
    FROM (SELECT unnest(['FactJobPostings', 'DimCompany', 'DimSalaries', 'DimDates']) AS table_name)
    LEFT JOIN per_key USING (table_name) GROUP BY table_name),
verdict AS (SELECT *, max(violating_keys) OVER () = 0 AS accepted FROM per_table)
SELECT table_name, offered_rows, violating_keys, accepted,
       all_rows - CASE WHEN accepted THEN 0 ELSE offered_rows END AS rows_after
FROM verdict"""


def etl_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to append the batch without skipping rows or offsetting keys, and report the outcome per table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy()
    incoming = build_star(dataset.batch(), resolve_companies=False)
    try:
        append_star(incoming, warehouse)
        violations = []
    except KeyViolationError as exc:
        logger.warning("load refused: %s", exc)
        violations = exc.violations

    duplicate_key_counts = {
        v.table_name: v.values for v in violations if v.kind == PRIMARY_KEY
    }
    violation_counts = create_local_dataframe(
        spark,
        [
            (table.name, duplicate_key_counts.get(table.name, 0))
            for table in STAR_TABLES
        ],
        build_schema(table_name=STRING, violating=BIGINT),
    )
    return (
        stack(
            [
                row_counts(incoming, "offered"),
                row_counts(warehouse.star(), "after"),
                violation_counts,
            ]
        )
        .groupBy("table_name")
        .agg(
            expr("max(offered) AS offered_rows"),
            expr("max(violating) AS violating_keys"),
            lit(not violations).alias("accepted"),
            expr("max(after) AS rows_after"),
        )
    )


EXTENDED_LOG_SQL = f"""
WITH {LOADED},
growth AS (
    SELECT 1 AS place, 'FactJobPostings' AS table_name, count(*) AS n FROM unseen UNION ALL
    SELECT 2, 'DimCompany', count(*) FROM unseen_companies UNION ALL
    SELECT 3, 'DimSalaries', count(*) FROM unseen UNION ALL
    SELECT 4, 'DimDates', count(*) FROM unseen)
FROM etl_log
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) FROM etl_log) + row_number() OVER (ORDER BY place),
       '2024-04-03 09:00:00', table_name, 'INSERT',
       'Appended ' || n || ' new rows into ' || table_name
FROM growth WHERE n > 0"""


def audit_log_append(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2024, 4, 3, 9)
) -> DataFrame:
    """Log the batch's expected insert counts with timestamp ``now`` and return the full audit log."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy(ETL_LOG)
    insert_counts = get_expected_insert_counts(
        dataset.postings(), dataset.stored(FACT), dataset.stored(DIM_COMPANY)
    )
    log_insert_counts(warehouse, insert_counts, warehouse.last_load_no() + 1, now)
    return warehouse.read(ETL_LOG)

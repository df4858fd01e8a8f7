"""Standard reports, exports and audit metrics for the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.shaping import stack
from starmart.plans import adhoc, audit, reports, snapshot
from starmart.queries.shared_sql import BATCH, LOG_ENTRIES, SNAPSHOT
from starmart.schemas import (
    DIM_COMPANY,
    DIM_DATES,
    DIM_SALARIES,
    DIMENSIONS,
    ETL_LOG,
    FACT,
)
from starmart.sources.csv_export import read_export
from starmart.sources.dataset import Dataset
from starmart.storage import create_scratch_folder

COMPANY_ENGAGEMENT_SQL = """
SELECT company_name, sum(views)::BIGINT AS total_views, sum(applies)::BIGINT AS total_applications
FROM stored_fact JOIN stored_companies USING (company_id) GROUP BY company_name"""


def company_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total views and applications per company name."""
    dataset = Dataset(spark, data_dir)
    return reports.company_engagement(dataset.stored(FACT), dataset.stored(DIM_COMPANY))


REMOTE_APPLY_RATES_SQL = (
    "SELECT job_id, apply_rate FROM stored_fact WHERE remote_allowed = 1"
)


def remote_apply_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apply rate of every remote job."""
    return reports.remote_apply_rates(Dataset(spark, data_dir).stored(FACT))


MONTHLY_SALARIES_SQL = """
SELECT cal_month AS month, avg(min_salary) AS average_min_salary,
       avg(max_salary) AS average_max_salary
FROM stored_fact JOIN stored_dates USING (date_id) JOIN stored_salaries USING (salary_id)
GROUP BY cal_month"""


def monthly_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average minimum and maximum salary per month of the year."""
    dataset = Dataset(spark, data_dir)
    return reports.monthly_salaries(
        *map(dataset.stored, (FACT, DIM_SALARIES, DIM_DATES))
    )


INDUSTRY_ACTIVITY_SQL = """
SELECT industry, count(*) AS total_job_postings, sum(views)::BIGINT AS total_views
FROM stored_fact JOIN stored_companies USING (company_id) GROUP BY industry"""


def industry_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total jobs and views per industry."""
    dataset = Dataset(spark, data_dir)
    return reports.industry_activity(dataset.stored(FACT), dataset.stored(DIM_COMPANY))


TOP_APPLY_RATES_SQL = """
SELECT job_id, apply_rate, min_salary, max_salary
FROM stored_fact JOIN stored_salaries USING (salary_id)
ORDER BY apply_rate DESC NULLS LAST, job_id LIMIT 10"""


def top_apply_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten jobs by apply rate, with their salary ranges."""
    dataset = Dataset(spark, data_dir)
    return reports.top_apply_rates(dataset.stored(FACT), dataset.stored(DIM_SALARIES))


ALL_REPORTS_SQL = f"""
SELECT report, label::VARCHAR AS label,
       first::DOUBLE AS value_1, second::DOUBLE AS value_2, third::DOUBLE AS value_3
FROM (
    SELECT 'company_engagement', *, NULL FROM ({COMPANY_ENGAGEMENT_SQL}) UNION ALL
    SELECT 'remote_apply_rates', *, NULL, NULL FROM ({REMOTE_APPLY_RATES_SQL}) UNION ALL
    SELECT 'monthly_salaries', *, NULL FROM ({MONTHLY_SALARIES_SQL}) UNION ALL
    SELECT 'industry_activity', *, NULL FROM ({INDUSTRY_ACTIVITY_SQL}) UNION ALL
    SELECT 'top_apply_rates', * FROM ({TOP_APPLY_RATES_SQL})
) AS lines(report, label, first, second, third)"""


def warehouse_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all five standard reports, with each row labeled by report name."""
    return reports.union_reports(reports.run_reports(spark, data_dir))


BATCH_INDUSTRY_ACTIVITY_SQL = f"""
WITH {BATCH}
SELECT industry, count(*) AS total_job_postings, sum(views)::BIGINT AS total_views
FROM fact JOIN dim_company USING (company_id) GROUP BY industry"""


def batch_industry_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview total jobs and views per industry in the raw batch before it is loaded."""
    dataset = Dataset(spark, data_dir)
    return reports.batch_industry_activity(
        dataset.postings(), dataset.company_industries()
    )


# Default query for ``warehouse_adhoc_sql``: quarterly hiring metrics with that year's ETL log entry count.
QUARTERLY_OVERVIEW = """
WITH hiring AS (
    SELECT Year AS year, Quarter AS quarter, company_id, count(*) AS jobs,
           sum(med_salary) AS pay, count(med_salary) AS paid_jobs
    FROM FactJobPostings JOIN DimSalaries USING (salary_id) JOIN DimDates USING (date_id)
    GROUP BY 1, 2, 3),
quarters AS (
    SELECT year, quarter, CAST(sum(jobs) AS BIGINT) AS postings, count(DISTINCT industry) AS industries,
           sum(pay) / nullif(sum(paid_jobs), 0) AS average_med_salary
    FROM hiring JOIN DimCompany USING (company_id) GROUP BY 1, 2),
loads AS (SELECT left(timestamp, 4) AS logged_in, count(id) AS entries FROM ETLLog GROUP BY 1)
SELECT quarters.*, entries AS log_entries_in_year
FROM quarters LEFT JOIN loads ON logged_in = CAST(year AS STRING)"""

QUARTERLY_OVERVIEW_SQL = f"""
WITH FactJobPostings AS (FROM stored_fact), DimCompany AS (FROM stored_companies),
     DimSalaries AS (FROM stored_salaries),
     DimDates AS (SELECT date_id, cal_year AS Year, cal_quarter AS Quarter FROM stored_dates),
     ETLLog AS (SELECT log_id AS id, logged_at AS timestamp FROM etl_log)
FROM ({QUARTERLY_OVERVIEW})"""


def warehouse_adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = QUARTERLY_OVERVIEW,
    lenient: bool = True,
) -> DataFrame:
    """Run ad hoc SQL against the five warehouse tables. Defaults to a quarterly overview."""
    return adhoc.run_warehouse_sql(spark, data_dir, sql, lenient)


EXPORTED_SNAPSHOT_SQL = f"""
WITH {SNAPSHOT},
exported AS (
    SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END AS "\\0" FROM snapshot)
SELECT {", ".join(snapshot.SNAPSHOT_COLUMNS)} FROM exported"""


def fact_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table joined to all its dimensions as CSV, then read the export back."""
    export_dir = create_scratch_folder(spark, "snapshot")
    snapshot.export_snapshot(spark, data_dir, export_dir)
    return read_export(spark, export_dir, snapshot.SNAPSHOT)


EXPORTED_DIMENSIONS_SQL = r"""
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END AS "\0" FROM (
    SELECT 'DimCompany' AS table_name, * RENAME (company_id AS row_key) FROM stored_companies
    UNION ALL BY NAME
    SELECT 'DimSalaries' AS table_name, * RENAME (salary_id AS row_key) FROM stored_salaries
    UNION ALL BY NAME
    SELECT 'DimDates' AS table_name, * RENAME (date_id AS row_key) FROM stored_dates)"""


def export_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each dimension as CSV, then read the three exports back and return their union."""
    export_dir = create_scratch_folder(spark, "dimensions")
    snapshot.export_dimensions(spark, data_dir, export_dir)
    return stack(
        snapshot.read_dimension_export(spark, export_dir, table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_key",
            *table.attributes,
        )
        for table in DIMENSIONS
    )


LOAD_MONITOR_SQL = f"""
WITH {LOG_ENTRIES}
SELECT count(*) AS log_entries, coalesce(sum(reported_rows), 0)::BIGINT AS rows_inserted
FROM entries"""


def load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring page's metrics: the audit log entry count and total rows logged as inserted."""
    return audit.load_monitor(Dataset(spark, data_dir).stored(ETL_LOG))


LOG_RECONCILIATION_SQL = f"""
WITH {LOG_ENTRIES},
sizes AS (
    SELECT 'FactJobPostings' AS name, count(*) AS stored_rows FROM stored_fact UNION ALL
    SELECT 'DimCompany', count(*) FROM stored_companies UNION ALL
    SELECT 'DimSalaries', count(*) FROM stored_salaries UNION ALL
    SELECT 'DimDates', count(*) FROM stored_dates),
messages AS (
    SELECT reported_table, reported_rows,
           log_id > min(log_id) OVER (PARTITION BY logged_at, description) AS is_repeat
    FROM entries)
SELECT name AS table_name, stored_rows, count(reported_rows) AS append_entries,
       coalesce(sum(reported_rows), 0)::BIGINT AS logged_rows,
       count(*) FILTER (is_repeat) AS repeated_entries, stored_rows - logged_rows AS unlogged_rows
FROM sizes LEFT JOIN messages ON reported_table = name GROUP BY name, stored_rows"""


def log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each table's row count with the audit log to find missing or duplicate entries."""
    dataset = Dataset(spark, data_dir)
    return audit.log_reconciliation(dataset.star(), dataset.stored(ETL_LOG))


DAILY_LOAD_VOLUME_SQL = f"""
WITH {LOG_ENTRIES},
messages AS (SELECT *, entry_time::DATE AS load_date FROM entries WHERE reported_rows IS NOT NULL),
days AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM messages),
daily AS (
    SELECT load_date, count(log_id) AS append_entries,
           coalesce(sum(reported_rows) FILTER (reported_table = 'FactJobPostings'), 0)::BIGINT
               AS jobs_loaded
    FROM days LEFT JOIN messages USING (load_date) GROUP BY load_date)
SELECT *, append_entries = 0 AS missed,
       (SELECT avg(jobs_loaded) FROM daily earlier
        WHERE daily.load_date - earlier.load_date BETWEEN 1 AND 7) AS prior_week_mean
FROM daily"""


def daily_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs loaded per day with the prior seven-day average, flagging days with no load."""
    return audit.daily_load_volume(Dataset(spark, data_dir).stored(ETL_LOG))

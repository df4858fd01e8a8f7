"""Maintenance jobs for the warehouse and its derived tables. Each job works on a copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starmart.operators.shaping import stack
from starmart.plans import companies, maintenance, periods
from starmart.plans.load import load_batch
from starmart.plans.snapshot import MonthlySnapshot
from starmart.queries.shared_sql import LOADED, SNAPSHOT
from starmart.schemas import DIM_COMPANY, DIM_DATES, DIM_SALARIES, FACT, STAR_TABLES
from starmart.sources.dataset import Dataset
from starmart.storage import publish_table, create_scratch_folder

COMPANY_UPSERT_SQL = """
WITH names AS (
    SELECT company_id, arg_max(company_name, row_seq) AS latest FROM postings
    WHERE company_id IS NOT NULL GROUP BY 1),
sizes AS (SELECT company_id, arg_max(company_size, row_seq) AS latest FROM companies GROUP BY 1),
industries AS (
    SELECT company_id, arg_max(industry, row_seq) AS latest FROM company_industries GROUP BY 1),
merged AS (
    SELECT company_id, coalesce(names.latest, company_name) AS company_name,
           coalesce(sizes.latest, company_size) AS company_size,
           coalesce(industries.latest, industry) AS industry
    FROM stored_companies FULL JOIN names USING (company_id)
    LEFT JOIN sizes USING (company_id) LEFT JOIN industries USING (company_id)),
same AS (FROM merged INTERSECT FROM stored_companies)
SELECT *, CASE WHEN company_id IN (SELECT company_id FROM same) THEN 'unchanged'
               WHEN company_id IN (SELECT company_id FROM stored_companies) THEN 'updated'
               ELSE 'inserted' END AS outcome
FROM merged"""


def company_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company dimension after upserting the batch's latest names, sizes and industries."""
    dataset = Dataset(spark, data_dir)
    return maintenance.upsert_companies(
        dataset.batch(), dataset.warehouse_copy(DIM_COMPANY)
    )


NAME_HISTORY_SQL = """
WITH daily AS (
    SELECT company_id, drop_date, arg_max(company_name, row_seq) AS company_name FROM postings
    WHERE company_id IS NOT NULL AND company_name IS NOT NULL GROUP BY company_id, drop_date),
changes AS (
    SELECT today.* FROM daily today
    ASOF LEFT JOIN daily earlier
        ON today.company_id = earlier.company_id AND today.drop_date > earlier.drop_date
    WHERE today.company_name IS DISTINCT FROM earlier.company_name)
SELECT company_id, (row_number() OVER in_order)::INT AS version_no, company_name,
       drop_date AS valid_from, lead(drop_date) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY company_id ORDER BY drop_date)"""


def company_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each company's name."""
    history_df = companies.company_name_history(Dataset(spark, data_dir).postings())
    return publish_table(history_df, create_scratch_folder(spark, "name-history"))


FACT_COUNTS_UPSERT_SQL = f"""
WITH {LOADED},
latest AS (
    FROM raw_postings WHERE views IS NOT NULL
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY job_id))
SELECT job_id, f.company_id, coalesce(r.views, f.views) AS views,
       if(r.views IS NULL, f.applies, coalesce(r.applies, 0)) AS applies,
       if(r.views IS NULL, f.apply_rate, r.applies / nullif(r.views, 0) * 100) AS apply_rate,
       CASE WHEN is_new THEN 'inserted' WHEN r.views IS NULL THEN 'kept' ELSE 'refreshed' END
           AS outcome
FROM loaded_fact f LEFT JOIN latest r USING (job_id)"""


def fact_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after inserting the batch's new jobs and updating existing jobs' counts."""
    dataset = Dataset(spark, data_dir)
    merged_df = maintenance.upsert_fact_counts(
        dataset.batch(), dataset.warehouse_copy()
    )
    return merged_df.select(
        "job_id", "company_id", "views", "applies", "apply_rate", "outcome"
    )


SNAPSHOT_MONTHS_SQL = f"""
WITH {LOADED}, {SNAPSHOT}
SELECT coalesce(strftime(listed_time, '%Y-%m'), 'unknown') AS year_month,
       count(*) FILTER (job_id IN (SELECT job_id FROM snapshot)) AS rows_before,
       count(*) AS rows_after, sum(views)::BIGINT AS total_views,
       rows_after > rows_before AS rewritten
FROM loaded_fact
JOIN loaded_companies USING (company_id)
JOIN loaded_salaries USING (salary_id)
JOIN loaded_dates USING (date_id)
GROUP BY year_month"""


def snapshot_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the snapshot after a load and report which monthly partitions were rewritten."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy()
    snapshot = MonthlySnapshot(spark, create_scratch_folder(spark, "snapshot"))
    snapshot.write(warehouse)
    before_df = snapshot.read().selectExpr("year_month", "job_id AS earlier_job")
    load_batch(dataset.batch(), warehouse)
    rewritten_months = snapshot.refresh(warehouse)
    return (
        stack([before_df, snapshot.read().select("year_month", "job_id", "views")])
        .groupBy("year_month")
        .agg(
            expr("count(earlier_job) AS rows_before"),
            expr("count(job_id) AS rows_after"),
            expr("sum(views) AS total_views"),
        )
        .withColumn("rewritten", col("year_month").isin(rewritten_months))
    )


UNUSED_DIMENSION_ROWS_SQL = """
SELECT 'DimCompany' AS table_name, company_id AS row_key
FROM stored_companies ANTI JOIN stored_fact USING (company_id)
UNION ALL
SELECT 'DimSalaries', salary_id FROM stored_salaries ANTI JOIN stored_fact USING (salary_id)
UNION ALL
SELECT 'DimDates', date_id FROM stored_dates ANTI JOIN stored_fact USING (date_id)"""


def prune_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete dimension rows that the fact table does not reference and return their keys."""
    return maintenance.prune_dimensions(
        Dataset(spark, data_dir).warehouse_copy(*STAR_TABLES)
    )


COMPACTED_SALARY_KEYS_SQL = """
WITH survivors AS (
    SELECT salary_id, min(salary_id) OVER (
        PARTITION BY min_salary, med_salary, max_salary, pay_period, currency, compensation_type
    ) AS survivor
    FROM stored_salaries),
moved AS (
    SELECT job_id, f.salary_id AS old_salary_id, coalesce(survivor, f.salary_id) AS salary_id
    FROM stored_fact f LEFT JOIN survivors USING (salary_id))
SELECT *, count(*) OVER (PARTITION BY salary_id) AS sharing_jobs FROM moved"""


def compact_salary_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the salary dimension and return each job's old and new salary key."""
    return maintenance.compact_salaries(
        Dataset(spark, data_dir).warehouse_copy(FACT, DIM_SALARIES)
    )


DAILY_CALENDAR_SQL = """
WITH jobs AS (
    SELECT listed_time::DATE AS day, views, applies
    FROM stored_fact JOIN stored_dates USING (date_id)),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM jobs)
SELECT day AS cal_date, year(day)::INT AS cal_year, quarter(day)::INT AS cal_quarter,
       month(day)::INT AS cal_month, isodow(day)::INT AS day_of_week, count(views) AS postings,
       coalesce(sum(views), 0)::BIGINT AS total_views,
       coalesce(sum(applies), 0)::BIGINT AS total_applications
FROM days LEFT JOIN jobs USING (day) GROUP BY day"""


def daily_calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a calendar table that, unlike the date dimension, has one row per day."""
    dataset = Dataset(spark, data_dir)
    calendar_df = periods.daily_calendar(
        dataset.stored(FACT), dataset.stored(DIM_DATES)
    )
    return publish_table(calendar_df, create_scratch_folder(spark, "calendar"))

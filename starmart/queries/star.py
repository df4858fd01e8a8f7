"""Star schema tables built from the raw batch."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import star
from starmart.queries.shared_sql import BATCH
from starmart.sources.dataset import Dataset

FACT_JOB_POSTINGS_SQL = f"WITH {BATCH} FROM fact"


def star_fact_job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per job, from its first posting, with measures and surrogate keys."""
    return star.fact_job_postings(Dataset(spark, data_dir).batch())


DIM_COMPANY_SQL = f"WITH {BATCH} FROM dim_company"


def star_dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension from the first name, size and industry of each company with postings."""
    return star.dim_company(Dataset(spark, data_dir).batch())


DIM_SALARIES_SQL = f"WITH {BATCH} FROM dim_salaries"


def star_dim_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the salary dimension: one row per joined row, with consecutive surrogate keys in source order."""
    return star.dim_salaries(star.number_postings(Dataset(spark, data_dir).batch()))


DIM_DATES_SQL = f"WITH {BATCH} FROM dim_dates"


def star_dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: the listing time and calendar columns of each joined row."""
    return star.dim_dates(star.number_postings(Dataset(spark, data_dir).batch()))


JOINED_ROWS_SQL = f"""
WITH {BATCH}
SELECT row_no, row_seq AS posting_seq, job_id, company_id, industry, company_size FROM joined"""


def join_company_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each posting to every matching industry and company size to trace surrogate key lineage."""
    joined_df = star.join_lookups(Dataset(spark, data_dir).batch(), ["job_id"])
    return joined_df.withColumnRenamed("row_seq", "posting_seq")


COMPANY_TUPLES_SQL = f"""
WITH {BATCH}
SELECT DISTINCT company_id, company_name, company_size, industry FROM joined
WHERE company_id IS NOT NULL"""


def company_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch's distinct (name, size, industry) tuples per company, including conflicts."""
    return star.company_tuples(Dataset(spark, data_dir).batch())

"""Data quality checks on the raw batch and on the warehouse's key constraints."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import keys, quality
from starmart.queries.shared_sql import RAW_SOURCES
from starmart.schemas import DIM_COMPANY, FACT, POSTINGS
from starmart.sources.dataset import Dataset
from starmart.storage import publish_table, create_scratch_folder

POSTING_MEASURES_SQL = f"""
WITH {RAW_SOURCES}
SELECT row_seq, job_id, coalesce(p.views, 0) AS views, coalesce(p.applies, 0) AS applies,
       p.applies / nullif(p.views, 0) * 100 AS apply_rate,
       CASE WHEN p.views IS NULL OR p.applies IS NULL THEN 'missing'
            WHEN p.views = 0 AND p.applies = 0 THEN 'undefined'
            WHEN p.views = 0 THEN 'infinite' ELSE 'ok' END AS rate_state,
       max_salary - min_salary AS salary_variation
FROM raw_postings p"""


def posting_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's cleaned counts and measures, with the reason for any null apply rate."""
    return quality.posting_measures(Dataset(spark, data_dir).postings())


PRIMARY_KEY_VIOLATIONS_SQL = """
FROM (
    SELECT 'FactJobPostings' AS table_name, job_id AS key_value, count(*) AS batch_rows,
           (SELECT count(*) FROM stored_fact s WHERE s.job_id = b.job_id) AS stored_rows
    FROM postings b GROUP BY job_id
    UNION ALL
    SELECT 'DimCompany', company_id, count(*),
           (SELECT count(*) FROM stored_companies s WHERE s.company_id = b.company_id)
    FROM companies b GROUP BY company_id)
WHERE key_value IS NULL OR batch_rows + stored_rows > 1"""


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw job and company IDs that would violate a primary key if inserted as is."""
    dataset = Dataset(spark, data_dir)
    return keys.find_raw_key_conflicts(
        dataset.postings(),
        dataset.companies(),
        dataset.stored(FACT),
        dataset.stored(DIM_COMPANY),
    )


FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT job_id, 'company_id' AS key_column, company_id AS key_value
FROM stored_fact ANTI JOIN stored_companies USING (company_id)
UNION ALL
SELECT job_id, 'salary_id', salary_id FROM stored_fact ANTI JOIN stored_salaries USING (salary_id)
UNION ALL
SELECT job_id, 'date_id', date_id FROM stored_fact ANTI JOIN stored_dates USING (date_id)"""


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored jobs with orphaned foreign keys. These jobs are excluded from the snapshot."""
    return keys.find_orphan_keys(Dataset(spark, data_dir).star())


REJECTED_POSTINGS_SQL = """
SELECT row_seq, job_id, drop_date,
       CASE WHEN job_id IS NULL THEN 'null_job_id'
            WHEN row_seq > lowest THEN 'repeated_job'
            WHEN company_id IS NULL THEN 'null_company'
            WHEN job_id IN (SELECT job_id FROM stored_fact) THEN 'already_stored' END AS reason,
       if(job_id IS NULL, NULL, lowest) AS first_row_seq
FROM (SELECT *, min(row_seq) OVER (PARTITION BY job_id) AS lowest FROM postings)
WHERE reason IS NOT NULL"""


def rejected_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the postings that a load rejects to a quarantine table and return the reasons."""
    dataset = Dataset(spark, data_dir)
    rejected_df = quality.rejected_postings(dataset.postings(), dataset.stored(FACT))
    quarantine_df = publish_table(
        rejected_df, create_scratch_folder(spark, "quarantine")
    )
    return quarantine_df.select(
        "row_seq", "job_id", "drop_date", "reason", "first_row_seq"
    )


JOIN_FANOUT_SQL = """
SELECT company_id, count(*) AS posting_rows,
       (SELECT count(*) FROM company_industries i WHERE i.company_id = p.company_id)
           AS industry_rows,
       (SELECT count(*) FROM companies c WHERE c.company_id = p.company_id) AS company_rows,
       (SELECT count(*) FROM postings
        LEFT JOIN company_industries USING (company_id) LEFT JOIN companies USING (company_id)
        WHERE company_id = p.company_id) AS joined_rows,
       (SELECT count(DISTINCT industry) FROM company_industries i WHERE i.company_id = p.company_id)
           AS distinct_industries,
       (SELECT count(DISTINCT company_size) FROM companies c WHERE c.company_id = p.company_id)
           AS distinct_sizes
FROM postings p WHERE company_id IS NOT NULL GROUP BY company_id
HAVING industry_rows <> 1 OR company_rows <> 1"""


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies whose lookup rows are missing or would cause join fan-out."""
    return quality.join_fanout_audit(Dataset(spark, data_dir).batch())


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT drop_date, '{name}' AS column_name, sum(n)::BIGINT AS row_count,
       sum(n - filled)::BIGINT AS null_count, count({name}) AS distinct_count,
       max(filled) AS top_value_count
FROM (SELECT drop_date, {name}, count(*) AS n, count({name}) AS filled FROM postings GROUP BY 1, 2)
GROUP BY drop_date""" for name in POSTINGS.fieldNames())


def postings_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the postings schema per daily drop to detect data drift."""
    return quality.postings_column_profile(Dataset(spark, data_dir).postings())


HEAVY_COMPANIES_SQL = """
SELECT company_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM postings WHERE company_id IS NOT NULL GROUP BY company_id
QUALIFY 100 * estimated_rows >= total_rows"""


def heavy_companies_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies with an estimated 1% or more of the batch, which would skew its reports."""
    return quality.find_heavy_hitter_companies(Dataset(spark, data_dir).postings())

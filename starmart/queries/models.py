"""Queries that train models on the dataset.

Holdout metrics for a model and its baseline are published as a table in ``scores_dir`` (default: a scratch
folder). The metrics are also logged and registered as the temporary view ``<model>_scores``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from starmart.models import applies, forecast, industry, salary, segments
from starmart.models.training import Estimates
from starmart.queries.shared_sql import BATCH
from starmart.schemas import DIM_COMPANY, DIM_DATES, FACT
from starmart.sources.dataset import Dataset
from starmart.storage import publish_table, create_scratch_folder

logger = logging.getLogger(__name__)


def _report(model_name: str, estimates: Estimates, scores_dir: str | None) -> DataFrame:
    output_dir = scores_dir or create_scratch_folder(
        estimates.scores.sparkSession, "scores"
    )
    scores_df = publish_table(estimates.scores, output_dir)
    scores_df.createOrReplaceTempView(f"{model_name}_scores")
    logger.info("%s: %s", model_name, scores_df.first().asDict())
    return estimates.predictions


def _split_sql(label_col: str, key_col: str) -> str:
    return f"CASE WHEN {label_col} IS NULL THEN 'unlabeled' WHEN {key_col} % 5 = 0 THEN 'test' ELSE 'train' END"


VIEWED_JOBS_SQL = f"""
SELECT job_id, {_split_sql("apply_rate", "job_id")} AS data_split, views, applies
FROM stored_fact WHERE views > 0"""


def applies_model(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Predict the application count of each viewed job, for use where the count is missing."""
    dataset = Dataset(spark, data_dir)
    estimates = applies.estimate_applies(
        dataset.stored(FACT), dataset.stored(DIM_COMPANY)
    )
    return _report("applies", estimates, scores_dir)


STATED_SALARIES_SQL = f"""
WITH {BATCH},
pay AS (
    SELECT job_id, coalesce(med_salary, (min_salary + max_salary) / 2) AS amount,
           if(amount > 0 AND pay_period = 'YEARLY' AND currency = 'USD', amount, NULL) AS stated_salary
    FROM jobs)
SELECT job_id, {_split_sql("stated_salary", "job_id")} AS data_split, stated_salary FROM pay"""


def salary_model(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Predict an annual salary for every job in the batch from its role and location."""
    estimates = salary.estimate_salaries(Dataset(spark, data_dir).batch())
    return _report("salary", estimates, scores_dir)


STATED_INDUSTRIES_SQL = f"""
WITH {BATCH}
SELECT DISTINCT company_id, {_split_sql("industry", "company_id")} AS data_split,
       industry AS stated_industry
FROM jobs WHERE title IS NOT NULL"""


def industry_model(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Predict the industry of every company in the batch from its job titles."""
    dataset = Dataset(spark, data_dir)
    estimates = industry.predict_industries(
        dataset.postings(), dataset.company_industries()
    )
    return _report("industry", estimates, scores_dir)


COMPANY_PROFILES_SQL = """
SELECT company_id, count(*) AS postings, avg(greatest(views, 0)) AS mean_views,
       avg(if(remote_allowed = 1, 1, 0)) AS remote_share, avg(if(sponsored = 1, 1, 0)) AS sponsored_share
FROM stored_fact GROUP BY company_id"""


def company_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored companies into five segments by postings, views, and remote and sponsored share."""
    return segments.company_segments(Dataset(spark, data_dir).stored(FACT))


LATEST_DAILY_POSTINGS_SQL = """
WITH jobs AS (
    SELECT industry, listed_time::DATE AS day
    FROM stored_fact JOIN stored_companies USING (company_id) JOIN stored_dates USING (date_id)
    WHERE industry IS NOT NULL),
first_day AS (SELECT max(day) - 27 FROM jobs),
grid AS (
    SELECT DISTINCT industry, (FROM first_day) + unnest(range(28))::INT AS day FROM jobs
    WHERE jobs.day < (FROM first_day))
SELECT industry, day AS forecast_date, count(jobs.day) AS actual_postings
FROM grid LEFT JOIN jobs USING (industry, day) GROUP BY ALL"""


def posting_volume_forecast(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Backtest the forecast of daily postings per industry against the last four weeks of actuals."""
    table_dfs = map(Dataset(spark, data_dir).stored, (FACT, DIM_COMPANY, DIM_DATES))
    estimates = forecast.backtest_posting_volume(*table_dfs)
    return _report("forecast", estimates, scores_dir)

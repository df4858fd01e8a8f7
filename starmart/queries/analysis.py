"""Analyses of engagement, salaries, hiring periods and employers beyond the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import companies, engagement, periods, salaries
from starmart.plans.snapshot import read_snapshot
from starmart.queries.shared_sql import BATCH, SNAPSHOT, parse_epoch_millis_sql
from starmart.schemas import DIM_COMPANY, DIM_SALARIES, FACT
from starmart.sources.dataset import Dataset

LOWER_CASE = "'abcdefghijklmnopqrstuvwxyz'"
UPPER_CASE = LOWER_CASE.upper()

TOP_COMPANIES_SQL = """
WITH totals AS (
    SELECT industry, company_id, company_name, count(*) AS postings,
           sum(views)::BIGINT AS total_views, sum(applies)::BIGINT AS total_applications
    FROM stored_fact JOIN stored_companies USING (company_id)
    WHERE industry IS NOT NULL GROUP BY ALL)
SELECT industry,
       row_number() OVER (PARTITION BY industry ORDER BY total_applications DESC, company_id)::INT
           AS company_rank,
       * EXCLUDE (industry),
       total_applications / nullif(sum(total_applications) OVER (PARTITION BY industry), 0)
           AS application_share
FROM totals QUALIFY company_rank <= 10"""


def top_companies_per_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by total applications in each industry."""
    dataset = Dataset(spark, data_dir)
    return engagement.top_companies_per_industry(
        dataset.stored(FACT), dataset.stored(DIM_COMPANY)
    )


ENGAGEMENT_CUBE_SQL = """
SELECT grouping(is_remote, is_sponsored, application_type, formatted_work_type)::INT AS rolled_up,
       is_remote, is_sponsored, application_type, formatted_work_type, count(*) AS postings,
       sum(views)::BIGINT AS total_views, sum(applies)::BIGINT AS total_applications,
       avg(apply_rate) AS average_apply_rate,
       sum(applies) FILTER (is_rated) / nullif(sum(views) FILTER (is_rated), 0) * 100
           AS pooled_apply_rate
FROM (SELECT *, coalesce(remote_allowed = 1, false) AS is_remote,
             coalesce(sponsored = 1, false) AS is_sponsored, apply_rate IS NOT NULL AS is_rated
      FROM stored_fact)
GROUP BY CUBE (is_remote, is_sponsored, application_type, formatted_work_type)
HAVING count(*) > 0"""


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement over a cube of remote, sponsored, application type and work type."""
    return engagement.engagement_cube(Dataset(spark, data_dir).stored(FACT))


MULTI_INDUSTRY_ACTIVITY_SQL = """
WITH credited AS (
    SELECT industry, views, 1 / count(*) OVER (PARTITION BY job_id) AS weight
    FROM stored_fact
    LEFT JOIN (SELECT DISTINCT company_id, industry FROM company_industries
               WHERE industry IS NOT NULL) USING (company_id))
SELECT industry, count(*) AS postings, sum(weight) AS weighted_postings,
       sum(weight * views) AS weighted_views
FROM credited GROUP BY industry"""


def multi_industry_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate jobs and views per industry, allocating each job equally across its company's industries."""
    dataset = Dataset(spark, data_dir)
    return engagement.multi_industry_activity(
        dataset.stored(FACT), dataset.company_industries()
    )


def _read_jobs_with_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return salaries.join_jobs_with_salaries(
        *map(dataset.stored, (FACT, DIM_COMPANY, DIM_SALARIES))
    )


JOBS_WITH_SALARIES = """
stored_fact JOIN stored_companies USING (company_id) JOIN stored_salaries USING (salary_id)"""

ANNUAL_SALARY_SQL = f"""
WITH yearly AS (
    SELECT industry, translate(trim(currency, ' '), {LOWER_CASE}, {UPPER_CASE}) AS currency,
           coalesce(med_salary, (min_salary + max_salary) / 2)
           * CASE translate(trim(pay_period, ' '), {LOWER_CASE}, {UPPER_CASE})
                 WHEN 'YEARLY' THEN 1 WHEN 'MONTHLY' THEN 12
                 WHEN 'WEEKLY' THEN 52 WHEN 'HOURLY' THEN 2080 END AS pay
    FROM {JOBS_WITH_SALARIES})
SELECT industry, currency, count(*) AS postings, avg(pay) AS mean_annual_salary,
       median(pay) AS median_annual_salary
FROM yearly WHERE pay > 0 GROUP BY industry, currency"""


def annual_salary_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median annualized salary per industry and currency."""
    return salaries.annual_salary_by_industry(_read_jobs_with_salaries(spark, data_dir))


CLIPPED_MEANS_SQL = f"""
WITH RECURSIVE remaining AS (
    SELECT industry, pay_period, currency, med_salary, 0 AS pass
    FROM {JOBS_WITH_SALARIES} WHERE med_salary IS NOT NULL
    UNION ALL
    SELECT industry, pay_period, currency, med_salary, pass + 1
    FROM (SELECT *, abs(med_salary - avg(med_salary) OVER own) > 3 * stddev_samp(med_salary) OVER own
                    AND min(med_salary) OVER own < max(med_salary) OVER own AS is_far
          FROM remaining WINDOW own AS (PARTITION BY industry, pay_period, currency))
    QUALIFY NOT is_far AND bool_or(is_far) OVER (PARTITION BY industry, pay_period, currency)),
passes AS (
    SELECT industry, pay_period, currency, pass, count(*) AS n, avg(med_salary) AS mean
    FROM remaining GROUP BY ALL)
SELECT industry, pay_period, currency, max(n) AS salary_count, min(n) AS kept_count,
       arg_max(mean, pass) AS clipped_mean, max(pass) AS rounds
FROM passes GROUP BY ALL"""


def salary_clipped_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean salary per industry, pay period and currency, sigma-clipped to drop data entry errors."""
    return salaries.salary_clipped_means(_read_jobs_with_salaries(spark, data_dir))


SORTED_SALARIES_SQL = f"""
WITH {SNAPSHOT}
SELECT industry, list(med_salary ORDER BY med_salary) AS salaries FROM snapshot
WHERE med_salary IS NOT NULL GROUP BY industry"""


def salary_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary quartiles for every industry in a single pass."""
    return salaries.salary_quartiles_approx(read_snapshot(spark, data_dir))


PERIOD_ROLLUP_SQL = f"""
WITH {SNAPSHOT}
SELECT (4 - bit_count(grouping(industry, cal_year, cal_quarter, cal_month)))::INT AS depth,
       industry, cal_year, cal_quarter, cal_month, count(*) AS postings,
       count(DISTINCT company_id) AS hiring_companies, sum(views)::BIGINT AS total_views,
       sum(applies)::BIGINT AS total_applications, avg(min_salary) AS average_min_salary,
       avg(max_salary) AS average_max_salary
FROM snapshot GROUP BY ROLLUP (industry, cal_year, cal_quarter, cal_month) HAVING count(*) > 0"""


def industry_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity and salary metrics by industry, year, quarter and month, with a grand total."""
    return periods.industry_period_rollup(read_snapshot(spark, data_dir))


HIRING_COMPANIES_SQL = f"""
WITH {SNAPSHOT}
SELECT CASE grouping(cal_year, cal_month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS grain,
       industry, cal_year, cal_month, count(*) AS postings, count(DISTINCT company_id) AS hiring_companies
FROM snapshot GROUP BY industry, ROLLUP (cal_year, cal_month)"""


def hiring_companies_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of hiring companies per industry by month, by year and overall."""
    return periods.hiring_companies_approx(read_snapshot(spark, data_dir))


OPEN_POSTINGS_SQL = f"""
WITH {BATCH},
ends AS (
    SELECT job_id, least(min({parse_epoch_millis_sql("closed_time")}), min({parse_epoch_millis_sql("expiry")}))::DATE AS ended
    FROM postings GROUP BY job_id),
spans AS (
    SELECT company_id, industry, ({parse_epoch_millis_sql("listed_time")})::DATE AS began,
           coalesce(ended, DATE 'infinity') AS ended
    FROM jobs JOIN ends USING (job_id)),
days AS (
    SELECT unnest(generate_series(min(drop_date), max(drop_date), INTERVAL 1 DAY))::DATE AS open_date
    FROM postings)
SELECT open_date, industry, count(*) AS open_jobs, count(DISTINCT company_id) AS hiring_companies
FROM days JOIN spans ON open_date >= began AND open_date < ended GROUP BY open_date, industry"""


def open_postings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open jobs and hiring companies per day and industry."""
    dataset = Dataset(spark, data_dir)
    return periods.open_postings_daily(dataset.postings(), dataset.company_industries())


ALIAS_GROUPS_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT company_id,
           nullif(translate(trim(company_name, ' '), {UPPER_CASE}, {LOWER_CASE}), '') AS name
    FROM postings WHERE company_id IS NOT NULL),
reached AS (
    SELECT company_id, company_id AS other FROM uses
    UNION
    SELECT r.company_id, onward.company_id
    FROM reached r JOIN uses ON uses.company_id = r.other JOIN uses onward USING (name))
SELECT r.company_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       count(DISTINCT name) AS group_names
FROM reached r JOIN uses ON uses.company_id = r.other GROUP BY r.company_id"""


def company_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of company ids linked by shared names; each may be a single employer."""
    return companies.company_alias_groups(Dataset(spark, data_dir).postings())

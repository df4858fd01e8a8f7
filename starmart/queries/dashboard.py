"""Dashboard chart queries, computed from the snapshot of the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import dashboard
from starmart.plans.snapshot import export_snapshot, read_snapshot
from starmart.queries.shared_sql import SNAPSHOT, TOP_POSTINGS
from starmart.storage import create_scratch_folder

TOP_INDUSTRIES_SQL = f"""
WITH {TOP_POSTINGS}
SELECT *, row_number() OVER (ORDER BY postings DESC, industry)::INT AS industry_rank FROM top_ten"""


def top_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten industries by job count, as shown on the dashboard."""
    return dashboard.top_industries(read_snapshot(spark, data_dir))


TOP_INDUSTRY_POSTINGS_SQL = f"""
WITH {TOP_POSTINGS}
SELECT job_id, industry, views, applies, med_salary, application_type, day AS cal_date,
       strftime(day, '%Y-%m') AS year_month, apply_rate,
       apply_rate / nullif(max(apply_rate) OVER (), 0) AS normalized_apply_rate
FROM top_postings"""


def top_industry_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dated jobs in the top ten industries, with a month label and a normalized apply rate."""
    return dashboard.top_industry_postings(read_snapshot(spark, data_dir))


VIEWS_VS_APPLIES_SQL = (
    f"WITH {TOP_POSTINGS} SELECT views, applies, industry FROM top_postings"
)


def views_vs_applies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for the scatter plot of applications against views."""
    return dashboard.views_vs_applies(read_snapshot(spark, data_dir))


SALARY_BOXES = f"""{TOP_POSTINGS},
ranked AS (
    SELECT industry, med_salary, count(*) OVER (PARTITION BY industry) AS n,
           row_number() OVER (PARTITION BY industry ORDER BY med_salary) AS place
    FROM top_postings WHERE med_salary IS NOT NULL),
quantiles AS (
    SELECT industry, p,
           sum(med_salary * greatest(0, 1 - abs(place - least(greatest(n * p + 0.5, 1), n)))) AS q
    FROM (SELECT *, unnest([0.25, 0.5, 0.75])::DOUBLE AS p FROM ranked) GROUP BY industry, p),
boxes AS (
    SELECT industry, min_by(q, p) AS q1, max(q) FILTER (p = 0.5) AS median, max_by(q, p) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM quantiles GROUP BY industry)"""

SALARY_DISTRIBUTION_SQL = f"""
WITH {SALARY_BOXES}
SELECT industry, count(*) AS salary_count, q1, median, q3,
       min(med_salary) FILTER (med_salary >= low) AS lower_whisker,
       max(med_salary) FILTER (med_salary <= high) AS upper_whisker,
       count(*) FILTER (med_salary < low OR med_salary > high) AS outlier_count
FROM ranked JOIN boxes USING (industry) GROUP BY industry, q1, median, q3"""


def salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per industry for the median salary box plot."""
    return dashboard.salary_distribution(read_snapshot(spark, data_dir))


SALARY_OUTLIERS_SQL = f"""
WITH {SALARY_BOXES}
SELECT job_id, industry, med_salary, pay_period,
       if(med_salary < low, 'low', 'high') AS side, if(med_salary < low, low, high) AS fence
FROM top_postings JOIN boxes USING (industry) WHERE med_salary < low OR med_salary > high"""


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs whose salary falls outside the box plot's 1.5 * IQR fences."""
    return dashboard.salary_outliers(read_snapshot(spark, data_dir))


COMPANY_SIZE_SHARE_SQL = f"""
WITH {SNAPSHOT}
SELECT company_size, count(*) AS postings, count(*) / sum(count(*)) OVER () AS share
FROM snapshot GROUP BY company_size"""


def company_size_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all jobs by company size for the pie chart."""
    return dashboard.company_size_share(read_snapshot(spark, data_dir))


APPLICATION_TYPE_SHARE_SQL = f"""
WITH {TOP_POSTINGS}
SELECT application_type, count(*) AS postings, count(*) / sum(count(*)) OVER () AS share
FROM top_postings GROUP BY application_type"""


def application_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of top-industry jobs by application type for the pie chart."""
    return dashboard.application_type_share(read_snapshot(spark, data_dir))


# Empty strings become null in the exported snapshot.
CHART_OVERVIEW_SQL = f"""
WITH fact_as_exported AS (
    SELECT * REPLACE (nullif(application_type, '') AS application_type) FROM stored_fact),
companies_as_exported AS (
    SELECT company_id, nullif(industry, '') AS industry, nullif(company_size, '') AS company_size
    FROM stored_companies)
FROM (
    WITH stored_fact AS (FROM fact_as_exported), stored_companies AS (FROM companies_as_exported)
    SELECT 'views_vs_applies' AS chart, industry AS label, count(*) AS row_count,
           sum(applies)::DOUBLE AS measure
    FROM ({VIEWS_VS_APPLIES_SQL}) GROUP BY industry
    UNION ALL
    SELECT 'salary_distribution', industry, salary_count, median FROM ({SALARY_DISTRIBUTION_SQL})
    UNION ALL
    SELECT 'application_type_share', * FROM ({APPLICATION_TYPE_SHARE_SQL})
    UNION ALL
    SELECT 'company_size_share', * FROM ({COMPANY_SIZE_SHARE_SQL}))"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshot, write the four charts from the export, and return a summary of them."""
    output_dir = create_scratch_folder(spark, "dashboard")
    export_snapshot(spark, data_dir, f"{output_dir}/snapshot")
    charts = dashboard.refresh_dashboard(
        spark, f"{output_dir}/snapshot", f"{output_dir}/charts"
    )
    return dashboard.chart_overview(charts)


VIEWS_APPLIES_GRID_SQL = f"""
WITH {TOP_POSTINGS}
SELECT industry,
       list_max([if((1::BIGINT << b) <= views, 1::BIGINT << b, 0) FOR b IN range(63)]) AS views_bin,
       list_max([if((1::BIGINT << b) <= applies, 1::BIGINT << b, 0) FOR b IN range(63)])
           AS applies_bin,
       count(*) AS postings
FROM top_postings GROUP BY 1, 2, 3"""


def views_applies_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the scatter plot into a density grid, for when there are too many points to plot."""
    return dashboard.views_applies_grid(read_snapshot(spark, data_dir))


VIEWS_APPLIES_TRENDLINE_SQL = f"""
WITH {TOP_POSTINGS}
SELECT industry, count(*) AS postings,
       if(min(views) < max(views), regr_slope(applies, views), NULL) AS slope,
       if(min(views) < max(views), regr_intercept(applies, views), NULL) AS intercept,
       if(min(views) < max(views) AND min(applies) < max(applies), corr(applies, views), NULL)
           AS correlation
FROM top_postings GROUP BY industry"""


def views_applies_trendline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of applications on views for each top industry."""
    return dashboard.views_applies_trendline(read_snapshot(spark, data_dir))


def views_vs_applies_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of 200 scatter plot points per top industry."""
    return dashboard.views_vs_applies_sample(read_snapshot(spark, data_dir))


INDUSTRY_MONTHLY_TREND_SQL = f"""
WITH {TOP_POSTINGS},
dated AS (SELECT industry, date_trunc('month', day) AS month, job_id, apply_rate FROM top_postings),
months AS (
    SELECT industry, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM dated GROUP BY industry),
monthly AS (
    SELECT industry, month, count(job_id) AS postings, avg(apply_rate) AS rate
    FROM months LEFT JOIN dated USING (industry, month) GROUP BY industry, month)
SELECT industry, strftime(month, '%Y-%m') AS year_month, postings,
       (sum(postings) OVER in_order)::BIGINT AS running_postings,
       postings / nullif(lag(postings) OVER in_order, 0) AS growth,
       rate / (SELECT nullif(max(apply_rate), 0) FROM dated) AS average_normalized_rate
FROM monthly WINDOW in_order AS (PARTITION BY industry ORDER BY month)"""


def industry_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly job counts, growth and normalized apply rates for the top industries."""
    return dashboard.industry_monthly_trend(read_snapshot(spark, data_dir))

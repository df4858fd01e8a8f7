"""Salary statistics by industry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from starmart.functions.measures import annual_pay, median_or_midpoint_pay
from starmart.functions.text import trim_upper
from starmart.operators.clipping import clipped_means
from starmart.operators.quantiles import QUARTILES, exact_quantiles, histogram
from starmart.plans.star import with_dimensions
from starmart.storage import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def join_jobs_with_salaries(
    fact: DataFrame, companies: DataFrame, salaries: DataFrame
) -> DataFrame:
    """Join each job to its industry and salary row."""
    return with_dimensions(
        fact, company_id=companies.select("company_id", "industry"), salary_id=salaries
    )


def annual_salary_by_industry(jobs: DataFrame) -> DataFrame:
    """Compute the mean and median annual salary per industry and currency.

    Expects the output of ``join_jobs_with_salaries``. Hourly, weekly and monthly pay is annualized;
    currencies are grouped separately, not converted.
    """
    annualized = jobs.select(
        "industry",
        trim_upper("currency").alias("currency"),
        annual_pay(median_or_midpoint_pay(), trim_upper("pay_period")).alias("pay"),
    ).filter("pay > 0")
    group_columns = ["industry", "currency"]
    salary_histogram = materialize(histogram(annualized, group_columns, "pay"))
    return exact_quantiles(salary_histogram, group_columns, {"median": 0.5}).selectExpr(
        *group_columns,
        "count AS postings",
        "mean AS mean_annual_salary",
        "median AS median_annual_salary",
    )


def salary_clipped_means(jobs: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute the sigma-clipped mean of ``med_salary`` per industry, pay period and currency.

    Expects the output of ``join_jobs_with_salaries``. Outliers, such as amounts entered 100 times
    too high, are excluded before averaging.
    """
    group_columns = ["industry", "pay_period", "currency"]
    salary_histogram = materialize(histogram(jobs, group_columns, "med_salary"))
    return clipped_means(salary_histogram, group_columns, sigmas).selectExpr(
        *group_columns,
        "count AS salary_count",
        "kept AS kept_count",
        "mean AS clipped_mean",
        "passes AS rounds",
    )


def salary_quartiles_approx(
    snapshot: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the quartiles of ``med_salary`` per industry in a single pass using mergeable sketches."""
    quartiles = percentile_approx("med_salary", list(QUARTILES.values()), accuracy)
    return (
        snapshot.filter("med_salary IS NOT NULL")
        .groupBy("industry")
        .agg(
            expr("count(*) AS salary_count"),
            expr("min(med_salary) AS lowest"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            expr("max(med_salary) AS highest"),
        )
    )

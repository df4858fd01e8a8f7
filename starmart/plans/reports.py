"""The five standard reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from starmart.functions.numbers import fill_zero, is_set, to_integer
from starmart.operators.joins import fits_broadcast
from starmart.operators.ranking import top_k_rows
from starmart.operators.shaping import stack
from starmart.plans.star import (
    get_first_per_company,
    deduplicate_postings,
    with_dimensions,
)
from starmart.sources.warehouse import open_warehouse
from starmart.storage import materialize

TOP_JOBS = 10
EXTRA_CANDIDATES = 90


def company_totals(fact: DataFrame) -> DataFrame:
    """Aggregate job, view and application counts per ``company_id``.

    Reports join these totals to the company dimension instead of joining the fact table. With one
    row per company, large employers cannot skew the join.
    """
    return fact.groupBy("company_id").agg(
        expr("count(*) AS postings"),
        expr("sum(views) AS total_views"),
        expr("sum(applies) AS total_applications"),
    )


def aggregate_activity_by(
    attribute: str, fact: DataFrame, companies: DataFrame
) -> DataFrame:
    """Aggregate job, view and application counts by a company attribute, including the null group."""
    return (
        company_totals(fact)
        .join(companies, "company_id")
        .groupBy(attribute)
        .agg(
            expr("sum(postings) AS total_job_postings"),
            expr("sum(total_views) AS total_views"),
            expr("sum(total_applications) AS total_applications"),
        )
    )


def company_engagement(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Return total views and applications per company name, combining companies with the same name."""
    return aggregate_activity_by("company_name", fact, companies).drop(
        "total_job_postings"
    )


def industry_activity(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Return total jobs and views per industry."""
    return aggregate_activity_by("industry", fact, companies).drop("total_applications")


def remote_apply_rates(fact: DataFrame) -> DataFrame:
    """Return the apply rate of every remote job, including null rates."""
    return fact.filter(is_set("remote_allowed")).select("job_id", "apply_rate")


def monthly_salaries(
    fact: DataFrame, salaries: DataFrame, dates: DataFrame
) -> DataFrame:
    """Average the min and max salary per calendar month, across all years, pay periods and currencies."""
    return (
        with_dimensions(fact, date_id=dates, salary_id=salaries)
        .groupBy(col("cal_month").alias("month"))
        .agg(
            expr("avg(min_salary) AS average_min_salary"),
            expr("avg(max_salary) AS average_max_salary"),
        )
    )


def top_apply_rates(
    fact: DataFrame, salaries: DataFrame, k: int = TOP_JOBS
) -> DataFrame:
    """Return the top ``k`` jobs that have a salary row, by descending apply rate, with their salary range.

    If ``salaries`` is too large to broadcast, only the top candidate jobs are joined to it. Falls back
    to joining the entire fact table if fewer than ``k`` candidates have a salary row.
    """

    def select_top_k(jobs: DataFrame) -> DataFrame:
        ranked = top_k_rows(jobs, "apply_rate", "job_id", k)
        return ranked.select("job_id", "apply_rate", "min_salary", "max_salary")

    if not fits_broadcast(salaries):
        candidates = top_k_rows(fact, "apply_rate", "job_id", k + EXTRA_CANDIDATES)
        top_jobs = materialize(
            select_top_k(salaries.join(broadcast(candidates), "salary_id"))
        )
        if top_jobs.count() == k:
            return select_top_k(top_jobs)
    return select_top_k(with_dimensions(fact, salary_id=salaries))


def run_reports(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    """Open a warehouse and return its five reports by name, or raise ``WarehouseError``."""
    star = open_warehouse(spark, warehouse_root).star()
    return {
        "company_engagement": company_engagement(star.fact, star.companies),
        "remote_apply_rates": remote_apply_rates(star.fact),
        "monthly_salaries": monthly_salaries(star.fact, star.salaries, star.dates),
        "industry_activity": industry_activity(star.fact, star.companies),
        "top_apply_rates": top_apply_rates(star.fact, star.salaries),
    }


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports, renaming the first column to ``label`` and the rest to ``value_1`` onward."""

    def normalize_schema(name: str, report: DataFrame) -> DataFrame:
        label_column, *value_columns = report.columns
        return report.selectExpr(
            f"'{name}' AS report",
            f"string({label_column}) AS label",
            *(
                f"double({column}) AS value_{index}"
                for index, column in enumerate(value_columns, start=1)
            ),
        )

    return stack(normalize_schema(name, report) for name, report in reports.items())


def batch_industry_activity(
    postings: DataFrame, company_industries: DataFrame
) -> DataFrame:
    """Compute ``industry_activity`` directly from raw sources, without building keys or dimensions."""
    views = fill_zero(to_integer("views")).alias("views")
    return (
        deduplicate_postings(postings.select("row_seq", "job_id", "company_id", views))
        .groupBy("company_id")
        .agg(expr("count(*) AS postings"), expr("sum(views) AS views"))
        .join(
            get_first_per_company(company_industries, "industry"), "company_id", "left"
        )
        .groupBy("industry")
        .agg(
            expr("sum(postings) AS total_job_postings"),
            expr("sum(views) AS total_views"),
        )
    )

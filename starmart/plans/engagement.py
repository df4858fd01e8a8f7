"""Detailed breakdowns of views and applications that extend the standard reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmart.functions.numbers import is_set
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_per_group
from starmart.plans.reports import company_totals

TOP_COMPANIES = 10
CUBE_KEYS = ("is_remote", "is_sponsored", "application_type", "formatted_work_type")


def top_companies_per_industry(
    fact: DataFrame, companies: DataFrame, k: int = TOP_COMPANIES
) -> DataFrame:
    """Return each industry's top ``k`` companies by applications, with their share of its total."""
    totals = company_totals(fact).join(
        companies.filter("industry IS NOT NULL"), "company_id"
    )
    industry_totals = totals.groupBy("industry").agg(
        expr("sum(total_applications) AS in_industry")
    )
    top_companies = top_per_group(
        totals, ["industry"], "total_applications", "company_id", k, "company_rank"
    )
    return top_companies.join(industry_totals, "industry").selectExpr(
        "industry",
        "company_rank",
        "company_id",
        "company_name",
        "postings",
        "total_views",
        "total_applications",
        "try_divide(total_applications, in_industry) AS application_share",
    )


def engagement_cube(fact: DataFrame) -> DataFrame:
    """Build a cube of engagement metrics over remote, sponsored, application type and work type.

    ``rolled_up`` is the grouping id, with a bit set for each dimension that a row does not group by.
    The average rate weights jobs equally and the pooled rate weights them by views; both exclude jobs
    with a null rate. The fact table is pre-aggregated to the cube's finest grain, so only those rows
    are expanded into the 16 grouping sets.
    """
    flags = {"is_remote": is_set("remote_allowed"), "is_sponsored": is_set("sponsored")}
    pre_aggregated = (
        fact.withColumns(flags)
        .groupBy(*CUBE_KEYS)
        .agg(
            expr("count(*) AS jobs"),
            expr("sum(views) AS all_views"),
            expr("sum(applies) AS all_applies"),
            expr("count(apply_rate) AS rated_jobs"),
            expr("sum(apply_rate) AS rates"),
            expr("sum(views) FILTER (WHERE apply_rate IS NOT NULL) AS rated_views"),
            expr("sum(applies) FILTER (WHERE apply_rate IS NOT NULL) AS rated_applies"),
        )
    )
    measures = {
        "postings": "sum(jobs)",
        "total_views": "sum(all_views)",
        "total_applications": "sum(all_applies)",
        "average_apply_rate": "try_divide(sum(rates), sum(rated_jobs))",
        "pooled_apply_rate": "try_divide(sum(rated_applies), sum(rated_views)) * 100",
    }
    cube = pre_aggregated.cube(*CUBE_KEYS).agg(
        expr("int(grouping_id()) AS rolled_up"),
        *(expr(f"{measure} AS {name}") for name, measure in measures.items()),
    )
    return cube.select("rolled_up", *CUBE_KEYS, *measures)


def multi_industry_activity(
    fact: DataFrame, company_industries: DataFrame
) -> DataFrame:
    """Aggregate jobs and views by industry, using all of a company's industries, not just its first.

    Weighted metrics allocate each job evenly across its industries, so they sum to the fact totals.
    """
    memberships = (
        company_industries.select("company_id", "industry").dropna().distinct()
    )
    industries_per_company = memberships.groupBy("company_id").agg(
        expr("count(*) AS industries")
    )
    weights = lookup_join(
        memberships, industries_per_company, "company_id", spread_by="industry"
    )
    return (
        company_totals(fact)
        .join(weights, "company_id", "left")
        .groupBy("industry")
        .agg(
            expr("sum(postings) AS postings"),
            expr("sum(postings / coalesce(industries, 1)) AS weighted_postings"),
            expr("sum(total_views / coalesce(industries, 1)) AS weighted_views"),
        )
    )

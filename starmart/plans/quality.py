"""Data quality checks and profiling for a raw batch before it is loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr

from starmart.functions.measures import rate_state, salary_variation
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import heavy_hitters
from starmart.plans.star import clean_postings, build_measure_columns
from starmart.schemas import POSTINGS, Batch

HEAVY_HITTER_THRESHOLD = 0.01
# Maps each source type to the type it is unpivoted as, so that numbers are compared numerically.
PROFILE_TYPE_MAP = {
    "int": "bigint",
    "bigint": "bigint",
    "double": "double",
    "string": "string",
}


def posting_measures(postings: DataFrame) -> DataFrame:
    """Compute the fact measures for every posting, with ``rate_state`` explaining any missing rate."""
    extra_columns = {
        "rate_state": rate_state("applies", "views"),
        "salary_variation": salary_variation("max_salary", "min_salary"),
    }
    with_measures = clean_postings(postings).withColumns(
        build_measure_columns() | extra_columns
    )
    return with_measures.select(
        "row_seq", "job_id", "views", "applies", "apply_rate", *extra_columns
    )


def rejected_postings(postings: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the postings a load would not insert into ``fact``, with all columns and a ``reason``.

    ``first_row_seq`` identifies the first posting of the same job.
    """
    first_postings = (
        postings.selectExpr("job_id", "row_seq", "false AS is_stored")
        .union(fact.selectExpr("job_id", "NULL", "true"))
        .groupBy("job_id")
        .agg(
            expr("min(row_seq) AS first_row_seq"),
            expr("bool_or(is_stored) AS is_stored"),
        )
        .filter("first_row_seq IS NOT NULL")
    )
    reason = """CASE WHEN job_id IS NULL THEN 'null_job_id'
                     WHEN row_seq > first_row_seq THEN 'repeated_job'
                     WHEN company_id IS NULL THEN 'null_company'
                     WHEN is_stored THEN 'already_stored' END AS reason"""
    return (
        lookup_join(postings, first_postings, "job_id", "left", spread_by="row_seq")
        .selectExpr(*postings.columns, reason, "first_row_seq")
        .filter("reason IS NOT NULL")
    )


def join_fanout_audit(batch: Batch) -> DataFrame:
    """Report the join fan-out for companies with postings but not exactly one row in each lookup table."""

    def count_per_company(
        lookup: DataFrame, count_alias: str, column: str, distinct_alias: str
    ) -> DataFrame:
        return lookup.groupBy("company_id").agg(
            count("*").alias(count_alias), count_distinct(column).alias(distinct_alias)
        )

    industry_counts = count_per_company(
        batch.company_industries, "industry_rows", "industry", "distinct_industries"
    )
    size_counts = count_per_company(
        batch.companies, "company_rows", "company_size", "distinct_sizes"
    )
    return (
        batch.postings.filter("company_id IS NOT NULL")
        .groupBy("company_id")
        .agg(expr("count(*) AS posting_rows"))
        .join(industry_counts, "company_id", "left")
        .join(size_counts, "company_id", "left")
        .fillna(0)
        .filter("industry_rows <> 1 OR company_rows <> 1")
        .selectExpr(
            "company_id",
            "posting_rows",
            "industry_rows",
            "company_rows",
            "posting_rows * greatest(industry_rows, 1) * greatest(company_rows, 1) AS joined_rows",
            "distinct_industries",
            "distinct_sizes",
        )
    )


def postings_column_profile(postings: DataFrame) -> DataFrame:
    """Profile each schema column per drop: null count, distinct count and top value frequency.

    Data drift in the feed appears as a jump between consecutive drops. Exact counts for all columns
    are computed in a single scan.
    """
    dtypes = dict(postings.dtypes)
    profile_types = sorted(set(PROFILE_TYPE_MAP.values()))

    def build_stack_args(name: str) -> str:
        target_type = PROFILE_TYPE_MAP[dtypes[name]]
        return ", ".join(
            [
                f"'{name}'",
                *(
                    f"{t}({name if t == target_type else 'NULL'})"
                    for t in profile_types
                ),
            ]
        )

    unpivoted = postings.selectExpr(
        "drop_date",
        f"stack({len(POSTINGS)}, {', '.join(map(build_stack_args, POSTINGS.fieldNames()))})",
    ).toDF("drop_date", "column_name", *(f"as_{dtype}" for dtype in profile_types))
    is_null = " AND ".join(f"as_{dtype} IS NULL" for dtype in profile_types)
    return (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .groupBy("drop_date", "column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr(f"sum(if({is_null}, count, 0)) AS null_count"),
            expr(f"count_if(NOT ({is_null})) AS distinct_count"),
            expr(f"max(if({is_null}, 0, count)) AS top_value_count"),
        )
    )


def find_heavy_hitter_companies(
    postings: DataFrame, min_share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Return the companies with at least ``min_share`` of the postings that have a ``company_id``."""
    frequent_companies = heavy_hitters(postings, "company_id", min_share)
    return frequent_companies.toDF("company_id", "estimated_rows", "total_rows")

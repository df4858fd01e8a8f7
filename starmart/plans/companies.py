"""Company name history and entity resolution based on shared names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead, lit, nullif, row_number

from starmart.functions.text import trim_lower
from starmart.operators.components import connected_components
from starmart.operators.dedup import last_per_key
from starmart.operators.joins import lookup_join
from starmart.storage import materialize


def company_name_history(postings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of company names, with ``valid_from`` and ``valid_to`` dates.

    A company's name on each drop date comes from its last posting with a non-null name. Postings are
    first deduplicated to these daily names, so each window partition has at most one row per day.
    """
    named_postings = postings.select(
        "company_id", "drop_date", "row_seq", "company_name"
    ).dropna()
    company_window = Window.partitionBy("company_id").orderBy("drop_date")
    return (
        last_per_key(named_postings, ["company_id", "drop_date"])
        .withColumn("previous_name", lag("company_name").over(company_window))
        .filter("company_name IS DISTINCT FROM previous_name")
        .select(
            "company_id",
            row_number().over(company_window).alias("version_no"),
            "company_name",
            col("drop_date").alias("valid_from"),
            lead("drop_date").over(company_window).alias("valid_to"),
        )
    )


def company_alias_groups(postings: DataFrame) -> DataFrame:
    """Assign each company to a group of companies transitively connected by shared names.

    Name matching ignores surrounding spaces and ASCII case. Each company is linked only to the lowest
    id using a name (its ``owner``), so a common name yields one edge per company instead of per pair.
    """
    normalized_name = nullif(trim_lower("company_name"), lit("")).alias("name")
    aliases = materialize(
        postings.filter("company_id IS NOT NULL")
        .select("company_id", normalized_name)
        .distinct()
    )
    name_owners = aliases.groupBy("name").agg(expr("min(company_id) AS owner"))
    edges = lookup_join(aliases, name_owners, "name", "left", spread_by="company_id")
    components = connected_components(edges, "company_id", "owner").toDF(
        "company_id", "component"
    )
    members = materialize(
        edges.groupBy("company_id")
        .agg(expr("count_if(owner = company_id) AS names"))
        .join(components, "company_id", "left")
        .selectExpr(
            "company_id", "coalesce(component, company_id) AS group_id", "names"
        )
    )
    group_stats = members.groupBy("group_id").agg(
        expr("count(*) AS group_size"), expr("sum(names) AS group_names")
    )
    return lookup_join(members, group_stats, "group_id", spread_by="company_id").select(
        "company_id", "group_id", "group_size", "group_names"
    )

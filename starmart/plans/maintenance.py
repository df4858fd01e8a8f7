"""Maintenance jobs that modify stored rows: upserts, pruning and compaction.

Each job is idempotent and publishes a new version of the tables it modifies, so it can safely fail at
any point. Each returns a report of its changes, read back from the tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, when

from starmart.operators.dedup import last_per_key
from starmart.operators.joins import join_group_values, lookup_join
from starmart.operators.shaping import stack
from starmart.plans.load import load_batch
from starmart.plans.star import clean_postings, build_measure_columns
from starmart.schemas import DIM_COMPANY, DIM_SALARIES, DIMENSIONS, FACT, Batch, Table
from starmart.session import map_concurrently
from starmart.sources.warehouse import Warehouse
from starmart.storage import materialize, scratch_scope


def upsert_companies(batch: Batch, warehouse: Warehouse) -> DataFrame:
    """Insert new companies and overwrite changed names, sizes and industries (SCD Type 1).

    Each attribute takes the batch's latest non-null value, falling back to the stored value. A new
    company is inserted only if a posting references it. Returns the dimension with an ``outcome`` column.
    """

    def get_latest_values(source: DataFrame, column: str) -> DataFrame:
        latest_expr = f"max_by({column}, row_seq) FILTER (WHERE {column} IS NOT NULL) AS new_{column}"
        return (
            source.filter("company_id IS NOT NULL")
            .groupBy("company_id")
            .agg(expr(latest_expr))
        )

    stored = warehouse.read(DIM_COMPANY)
    merged = (
        stored.join(
            get_latest_values(batch.postings, "company_name"), "company_id", "full"
        )
        .join(get_latest_values(batch.companies, "company_size"), "company_id", "left")
        .join(
            get_latest_values(batch.company_industries, "industry"),
            "company_id",
            "left",
        )
        .withColumns(
            {name: coalesce(f"new_{name}", name) for name in DIM_COMPANY.attributes}
        )
    )
    warehouse.replace(DIM_COMPANY, merged)

    attributes = struct(*DIM_COMPANY.attributes)
    outcome = (
        when(isnull("before"), "inserted")
        .when(col("before") == attributes, "unchanged")
        .otherwise("updated")
    )
    return (
        warehouse.read(DIM_COMPANY)
        .join(
            stored.select("company_id", attributes.alias("before")),
            "company_id",
            "left",
        )
        .select(*DIM_COMPANY.columns, outcome.alias("outcome"))
    )


def upsert_fact_counts(
    batch: Batch, warehouse: Warehouse, now: datetime | None = None
) -> DataFrame:
    """Load the batch, then update each job's counts and apply rate from its latest valid posting.

    A posting is valid if its ``views`` can be parsed. Returns the fact table with an ``outcome`` column.
    """
    warehouse.create_tables()
    stored_jobs = warehouse.read(FACT).selectExpr("job_id", "true AS was_stored")
    load_batch(batch, warehouse, now)

    counts = clean_postings(batch.postings).select(
        "job_id", "row_seq", "views", "applies"
    )
    valid_counts = counts.dropna(subset=["job_id", "views"])
    measures = build_measure_columns()
    latest = last_per_key(valid_counts, ["job_id"]).withColumns(measures)
    updated_fact = (
        warehouse.read(FACT)
        .join(
            latest.select("job_id", struct(*measures).alias("latest")), "job_id", "left"
        )
        .withColumns(
            {name: expr(f"nvl2(latest, latest.{name}, {name})") for name in measures}
        )
    )
    warehouse.replace(FACT, updated_fact)

    outcome = """CASE WHEN was_stored IS NULL THEN 'inserted'
                      WHEN was_read THEN 'refreshed'
                      ELSE 'kept' END AS outcome"""
    return (
        warehouse.read(FACT)
        .join(stored_jobs, "job_id", "left")
        .join(
            valid_counts.groupBy("job_id").agg(expr("true AS was_read")),
            "job_id",
            "left",
        )
        .selectExpr(*FACT.columns, outcome)
    )


def prune_dimensions(warehouse: Warehouse) -> DataFrame:
    """Delete the dimension rows that no job references, and return their table names and keys."""
    fact = warehouse.read(FACT)

    def prune_table(table: Table) -> DataFrame:
        stored = warehouse.read(table)
        referenced_keys = fact.select(table.key).distinct()
        warehouse.replace(table, stored.join(referenced_keys, table.key, "left_semi"))
        deleted = stored.join(warehouse.read(table), table.key, "left_anti")
        return deleted.selectExpr(
            f"'{table.name}' AS table_name", f"{table.key} AS row_key"
        )

    return stack(map_concurrently(warehouse.spark, prune_table, DIMENSIONS))


def compact_salaries(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the salary dimension, keeping the lowest key per salary and remapping jobs to it.

    The fact table is rewritten first: its new keys also exist in the old dimension, so no job is orphaned
    between the writes. Returns each job's old and new key and the number of jobs sharing the new key.
    """
    fact = warehouse.read(FACT)
    salaries = warehouse.read(DIM_SALARIES)
    salary_columns = DIM_SALARIES.attributes
    with scratch_scope(warehouse.spark):
        deduplicated = materialize(
            salaries.groupBy(*salary_columns).agg(expr("min(salary_id) AS survivor"))
        )
        matched = join_group_values(
            salaries, deduplicated, salary_columns, spread_by="salary_id"
        )
        key_mapping = materialize(
            matched.filter("salary_id <> survivor").select("salary_id", "survivor")
        )
        remapped_fact = lookup_join(
            fact, key_mapping, "salary_id", "left", spread_by="job_id"
        )
        warehouse.replace(
            FACT,
            remapped_fact.withColumn("salary_id", coalesce("survivor", "salary_id")),
        )
        warehouse.replace(
            DIM_SALARIES, deduplicated.withColumnRenamed("survivor", "salary_id")
        )

    new_keys = warehouse.read(FACT).select("job_id", "salary_id")
    job_counts = new_keys.groupBy("salary_id").agg(expr("count(*) AS sharing_jobs"))
    return fact.selectExpr("job_id", "salary_id AS old_salary_id").join(
        lookup_join(new_keys, job_counts, "salary_id", spread_by="job_id"), "job_id"
    )

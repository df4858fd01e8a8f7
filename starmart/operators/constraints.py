"""Table-level primary and foreign key checks, since Parquet enforces neither constraint."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from starmart.operators.joins import lookup_join


def primary_key_violations(
    df: DataFrame, key: str, stored: DataFrame | None = None
) -> DataFrame:
    """Find the keys in ``df`` that are null, duplicated or already in ``stored``.

    Returns ``key_value`` with its ``batch_rows`` and ``stored_rows`` counts. All null keys form one row.
    """
    keys = df.selectExpr(f"{key} AS key_value", "true AS in_batch")
    if stored is not None:
        stored_keys = stored.selectExpr(f"{key} AS key_value", "false AS in_batch")
        keys = keys.union(stored_keys.filter("key_value IS NOT NULL"))
    return (
        keys.groupBy("key_value")
        .agg(
            expr("count_if(in_batch) AS batch_rows"),
            expr("count_if(NOT in_batch) AS stored_rows"),
        )
        .filter(
            "batch_rows > 0 AND (key_value IS NULL OR batch_rows + stored_rows > 1)"
        )
    )


def foreign_key_violations(
    df: DataFrame, parent: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Return the rows, identified by ``row_id``, whose non-null ``key`` is not in ``parent``."""
    return lookup_join(
        df.filter(isnotnull(key)),
        parent.select(key),
        key,
        "left_anti",
        spread_by=row_id,
    )

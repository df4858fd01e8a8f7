"""Ratios against a table-wide aggregate, which is computed as a scalar subquery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide


def with_share(
    counts: DataFrame, count_col: str, output_col: str = "share"
) -> DataFrame:
    """Add ``output_col`` with each row's fraction of the ``count_col`` total."""
    return counts.withColumn(
        output_col, try_divide(count_col, counts.agg(F.sum(count_col)).scalar())
    )


def category_share(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Return the row count (``count_col``) and ``share`` of each value of ``column``, including null."""
    return with_share(df.groupBy(column).agg(count("*").alias(count_col)), count_col)


def normalize_by_max(
    df: DataFrame, column: str, output_col: str, max_source: DataFrame | None = None
) -> DataFrame:
    """Add ``output_col`` with ``column`` divided by its maximum, or null if the maximum is 0.

    ``max_source`` is an optional smaller table known to have the same maximum in a column of the
    same name. Passing it avoids a second scan of ``df``.
    """
    max_value = (df if max_source is None else max_source).agg(F.max(column)).scalar()
    return df.withColumn(output_col, try_divide(column, max_value))

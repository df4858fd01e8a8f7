"""Top-k selection. Each task keeps only its local top rows, which avoids a large global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

RANKING_SALTS = 256


def _ranking_order(measure_col: str, tiebreak_col: str):
    return desc_nulls_last(measure_col), tiebreak_col


def top_k_rows(
    rows: DataFrame,
    measure_col: str,
    tiebreak_col: str,
    k: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows ordered by ``measure_col`` descending, nulls last.

    Ties are broken by ascending ``tiebreak_col``, so at most ``k`` rows are returned. If ``rank`` is
    given, a 1-based rank column with that name is added.
    """
    sort_order = _ranking_order(measure_col, tiebreak_col)
    top_k = rows.orderBy(*sort_order).limit(k)
    return (
        top_k.withColumn(rank, F.row_number().over(Window.orderBy(*sort_order)))
        if rank
        else top_k
    )


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    measure_col: str,
    tiebreak_col: str,
    k: int,
    rank: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked as in ``top_k_rows``.

    Each group is first ranked within salt buckets, so its final ranking processes at most
    ``k * RANKING_SALTS`` rows regardless of group size.
    """
    sort_order = _ranking_order(measure_col, tiebreak_col)
    salt = pmod(xxhash64(tiebreak_col), lit(RANKING_SALTS))
    for partition_cols in ([*by, salt], by):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_order)
        )
        rows = rows.withColumn(rank, row_number).filter(col(rank) <= k)
    return rows


def value_counts(
    rows: DataFrame, column: str, output_col: str, weight_col: str | None = None
) -> DataFrame:
    """Count rows per non-null value of ``column``, or sum ``weight_col`` if it is given."""
    frequency = F.sum(weight_col) if weight_col else count("*")
    return (
        rows.filter(isnotnull(column)).groupBy(column).agg(frequency.alias(output_col))
    )


def filter_top_categories(
    rows: DataFrame, column: str, k: int, weight_col: str | None = None
) -> DataFrame:
    """Filter to the ``k`` most frequent non-null values of ``column``, breaking ties by lower value.

    The values are collected eagerly into a filter that can be pushed down to a stored table's scan.
    """
    top_categories = top_k_rows(
        value_counts(rows, column, "_rows", weight_col), "_rows", column, k
    )
    return rows.filter(
        col(column).isin([row[column] for row in top_categories.collect()])
    )


def heavy_hitters(rows: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values that account for at least ``min_share`` of the non-null values in ``column``.

    The result includes each value's count as ``rows`` and the non-null count as ``total``.

    A fixed-size frequent-items sketch yields at most ``2 / min_share`` candidates with no false
    negatives. A second scan computes their exact counts. Neither pass shuffles more than the
    candidates per task, regardless of the column's cardinality.
    """
    values = rows.select(column).dropna()
    candidates = values.stat.freqItems([column], min_share / 2).first()[0]
    candidate_key = when(col(column).isin(candidates), col(column)).alias(column)
    return (
        values.groupBy(candidate_key)
        .agg(count("*").alias("rows"))
        .withColumn("total", F.sum("rows").over(Window.partitionBy()))
        .filter(isnotnull(column) & (col("rows") / col("total") >= min_share))
    )

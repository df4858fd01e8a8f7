"""Exact quantiles and box-plot statistics for groups of any size.

The operators take a histogram: the group columns, a non-null ``value`` and its ``weight``, with one
row per distinct value in a group. Salaries repeat so often that the histogram is far smaller than
the source data, and any number of equal values collapses to a single row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull

from starmart.operators.joins import join_group_values
from starmart.operators.numbering import with_prefix_sum

# Values share a sort bucket only if they are within about 0.1% of each other.
BUCKETS_PER_LOG_UNIT = 1_000
WHISKER_IQR_MULTIPLIER = 1.5
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def histogram(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return the histogram of non-null values of ``column`` in each group."""
    return (
        df.filter(isnotnull(column))
        .groupBy(*by, col(column).alias("value"))
        .agg(count("*").alias("weight"))
    )


def exact_quantiles(
    histogram_df: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``count``, ``mean`` and each named quantile for every group of a histogram.

    Quantile ``p`` of ``n`` sorted values is interpolated linearly at the 1-based position
    ``n * p + 0.5``, clamped to ``[1, n]``: definition 5 in Hyndman and Fan, "Sample Quantiles in
    Statistical Packages" (1996). The histogram is read several times, so materialize it first.
    """
    bucket = expr(f"floor(signum(value) * log1p(abs(value)) * {BUCKETS_PER_LOG_UNIT})")
    group_sizes = histogram_df.groupBy(*by).agg(F.sum("weight").alias("size"))
    ranked = with_prefix_sum(histogram_df, "below", "weight", "value", [bucket], by)
    return (
        join_group_values(ranked, group_sizes, by, spread_by="value")
        .groupBy(*by)
        .agg(
            expr("sum(weight) AS count"),
            expr("sum(value * weight) / sum(weight) AS mean"),
            *(
                expr(_interpolation_expr(probability)).alias(name)
                for name, probability in probabilities.items()
            ),
        )
    )


def _interpolation_expr(probability: float) -> str:
    position = f"least(greatest(size * double({probability}) + 0.5, 1), size)"
    lower = f"max(value) FILTER (WHERE below < floor({position}))"
    upper = f"max(value) FILTER (WHERE below < ceil({position}))"
    return f"{lower} + ({upper} - {lower}) * max({position} % 1)"


def box_fences(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the quartiles and Tukey outlier fences for each group of a histogram."""
    return exact_quantiles(histogram_df, by, QUARTILES).selectExpr(
        *by,
        *QUARTILES,
        f"q1 - {WHISKER_IQR_MULTIPLIER} * (q3 - q1) AS lower_fence",
        f"q3 + {WHISKER_IQR_MULTIPLIER} * (q3 - q1) AS upper_fence",
    )


def box_stats(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``count``, quartiles, whiskers and ``outlier_count`` for each group of a histogram.

    The whiskers end at the smallest and the largest value on or within the fences.
    """
    within_fences = "value BETWEEN lower_fence AND upper_fence"
    return (
        join_group_values(
            histogram_df, box_fences(histogram_df, by), by, spread_by="value"
        )
        .groupBy(*by)
        .agg(
            expr("sum(weight) AS count"),
            *(F.max(name).alias(name) for name in QUARTILES),
            expr(f"min(value) FILTER (WHERE {within_fences}) AS lower_whisker"),
            expr(f"max(value) FILTER (WHERE {within_fences}) AS upper_whisker"),
            expr(f"sum(if({within_fences}, 0, weight)) AS outlier_count"),
        )
    )

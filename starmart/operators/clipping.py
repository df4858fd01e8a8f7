"""Sigma clipping: compute the mean of each group after iteratively removing outliers."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starmart.operators.joins import join_group_values
from starmart.operators.shaping import stack
from starmart.storage import materialize

# Shift values by the group's approximate median before squaring. This gives the variance in a single
# aggregation without the precision loss of a naive sum of squares.
NEXT_PIVOT = "percentile_approx(value, 0.5, 100) AS pivot"
SHIFT = "sum(weight * (value - pivot)) / sum(weight)"
SUM_OF_SQUARES = (
    f"greatest(sum(weight * pow(value - pivot, 2)) - sum(weight) * pow({SHIFT}, 2), 0)"
)


def clipped_means(
    histogram: DataFrame, by: Sequence[str], sigmas: float = 3.0
) -> DataFrame:
    """Compute the sigma-clipped mean of each group in a materialized histogram.

    Returns the total ``count``, the number of values ``kept``, their ``mean``, and ``passes``.

    A pass removes every value that lies strictly more than ``sigmas`` sample standard deviations
    from the mean of the remaining values. Passes repeat until one removes nothing, and ``passes``
    excludes that final pass.

    Each pass is one distributed aggregation over the groups that have not converged. Only one row per
    group is written, since a group's remaining values always form a contiguous range.
    """
    if sigmas < 1:
        raise ValueError(
            "sigmas must be at least 1, or a pass could remove a whole group"
        )
    active_groups = materialize(
        histogram.groupBy(*by).agg(expr("sum(weight) AS count"), expr(NEXT_PIVOT))
    )
    is_inlier, results = lit(True), []
    for passes in count():
        inliers = join_group_values(
            histogram, active_groups, by, spread_by="value"
        ).filter(is_inlier)
        group_stats = materialize(
            inliers.groupBy(*by, "count").agg(
                expr("sum(weight) AS kept"),
                expr(f"max(pivot) + {SHIFT} AS mean"),
                (
                    sigmas
                    * expr(f"sqrt({SUM_OF_SQUARES} / greatest(sum(weight) - 1, 1))")
                ).alias("reach"),
                expr("min(value) AS lowest"),
                expr("max(value) AS highest"),
                expr(NEXT_PIVOT),
            )
        )
        has_outliers = expr("greatest(mean - lowest, highest - mean) > reach")
        results.append(
            group_stats.filter(~has_outliers).withColumn("passes", lit(passes))
        )
        active_groups = group_stats.filter(has_outliers)
        if active_groups.isEmpty():
            return stack(results).select(*by, "count", "kept", "mean", "passes")
        is_inlier = expr(
            "value BETWEEN lowest AND highest AND abs(value - mean) <= reach"
        )

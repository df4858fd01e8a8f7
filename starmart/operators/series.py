"""Calendar time series, whose size depends on the date range rather than the source row count."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    datediff,
    expr,
    lead,
    months_between,
    when,
)


def fill_calendar_gaps(
    series: DataFrame,
    period_col: str,
    unit: Literal["day", "month"],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a row with null measures for each missing day or month within a group's date range.

    ``series`` must have one row per group and ``period_col``, a date column. Months are represented
    by their first day.
    """
    periods_between, add_periods = {
        "day": (datediff, date_add),
        "month": (months_between, add_months),
    }[unit]
    next_period = lead(period_col).over(Window.partitionBy(*by).orderBy(period_col))
    measure_cols = [name for name in series.columns if name not in (*by, period_col)]
    is_original_row = expr("_step = 0")
    return (
        series.withColumn(
            "_steps", periods_between(next_period, period_col).cast("int")
        )
        .withColumn("_step", expr("explode(sequence(0, coalesce(_steps, 1) - 1))"))
        .select(
            *by,
            add_periods(period_col, "_step").alias(period_col),
            *(when(is_original_row, col(name)).alias(name) for name in measure_cols),
        )
    )

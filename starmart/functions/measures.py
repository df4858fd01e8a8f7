"""Derived measures for job postings."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    expr,
    lit,
    signum,
    try_divide,
    try_element_at,
    when,
)

from starmart.functions import ColumnOrName, as_column

# Pay periods per year, assuming full-time work.
PERIODS_PER_YEAR = {"YEARLY": 1, "MONTHLY": 12, "WEEKLY": 52, "HOURLY": 2080}


def apply_rate(
    applies: ColumnOrName, views: ColumnOrName, on_zero: Literal["null", "inf"] = "null"
) -> Column:
    """Compute applications per 100 views, uncapped; null if either count is null.

    Zero views also yield null by default, because an infinite rate would top every ranking and collapse
    normalized rates to zero. With ``on_zero="inf"``, nonzero applications with zero views yield infinity.
    """
    rate = try_divide(applies, views) * 100
    if on_zero == "null":
        return rate
    if on_zero != "inf":
        raise ValueError(f"on_zero must be 'null' or 'inf', not {on_zero!r}")
    is_infinite = (as_column(views) == 0) & (as_column(applies) != 0)
    return when(is_infinite, signum(applies) * float("inf")).otherwise(rate)


def rate_state(applies: ColumnOrName, views: ColumnOrName) -> Column:
    """Classify the apply rate as ``ok``, ``missing``, ``undefined`` or ``infinite``."""
    applies = as_column(applies)
    views = as_column(views)
    return (
        when(applies.isNull() | views.isNull(), "missing")
        .when(views != 0, "ok")
        .when(applies == 0, "undefined")
        .otherwise("infinite")
    )


def salary_variation(max_salary: ColumnOrName, min_salary: ColumnOrName) -> Column:
    """Return the salary range width; negative if the bounds are reversed, null if either is null."""
    return as_column(max_salary) - as_column(min_salary)


def median_or_midpoint_pay() -> Column:
    """Return the row's median salary, falling back to the midpoint of its salary range."""
    return expr("coalesce(med_salary, (min_salary + max_salary) / 2)")


def annual_pay(amount: ColumnOrName, pay_period: ColumnOrName) -> Column:
    """Annualize a pay amount; null if the pay period is not recognized."""
    periods_per_year = create_map(
        *(lit(item) for pair in PERIODS_PER_YEAR.items() for item in pair)
    )
    return as_column(amount) * try_element_at(periods_per_year, as_column(pay_period))

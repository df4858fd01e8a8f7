"""Timestamp and calendar column expressions.

Timestamps are UTC values stored as ``TIMESTAMP_NTZ``. These expressions avoid built-ins that convert
through the session time zone, which would shift timestamps that fall in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    month,
    quarter,
    substring,
    substring_index,
    timestamp_add,
    when,
    year,
)

from starmart.functions import ColumnOrName, as_column

MILLIS_PER_SECOND = 1_000
MILLIS_PER_DAY = 86_400_000
MILLIS_AT_YEAR_10000 = 253_402_300_800_000

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _millis_to_units(millis: ColumnOrName, millis_per_unit: int) -> Column:
    millis = as_column(millis)
    in_range = (millis >= 0) & (millis < MILLIS_AT_YEAR_10000)
    return when(
        in_range, call_function("div", millis.cast("bigint"), lit(millis_per_unit))
    )


def epoch_seconds(millis: ColumnOrName) -> Column:
    """Truncate epoch milliseconds to whole seconds; null outside the years 1970 to 9999."""
    return _millis_to_units(millis, MILLIS_PER_SECOND)


def epoch_timestamp(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a second-precision timestamp; null outside the years 1970 to 9999."""
    return timestamp_add("SECOND", epoch_seconds(millis), expr(EPOCH))


def epoch_date(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date; null outside the years 1970 to 9999."""
    return date_from_unix_date(_millis_to_units(millis, MILLIS_PER_DAY).cast("int"))


def seconds_since_epoch(timestamp: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch seconds for computing and comparing durations."""
    return (as_column(timestamp) - expr(EPOCH)).cast("bigint")


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Format the time of day as ``HH:mm:ss``."""
    return substring(as_column(timestamp).cast("string"), 12, 8)


def calendar_date(timestamp: ColumnOrName) -> Column:
    """Extract the date from a ``TIMESTAMP_NTZ``."""
    return as_column(timestamp).cast("date")


def calendar_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the calendar columns of the date dimension, keyed by column name."""
    day = calendar_date(timestamp)
    return {
        "cal_time": time_of_day(timestamp),
        "cal_date": day,
        "cal_month": month(day),
        "cal_quarter": quarter(day),
        "cal_year": year(day),
    }


def year_month(day: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring_index(calendar_date(day).cast("string"), "-", 2)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null if malformed or invalid."""
    text = as_column(text)
    return when(text.rlike(rf"\A{DAY_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format; null if malformed or invalid."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{DAY_PATTERN} {TIME_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )

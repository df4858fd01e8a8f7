"""Numeric parsing for raw strings. Invalid input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    length,
    lit,
    regexp_extract,
    when,
)

from starmart.functions import ColumnOrName, as_column

# Matches a plain decimal: group 1 is the full number and group 2 its integer part. The integer part
# is limited to 15 digits, the most a double can always represent exactly.
PLAIN_DECIMAL = r"\A *(([+-]?[0-9]{1,15})(?:\.[0-9]*)?) *\z"


def to_integer(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a bigint, truncating the fraction: ``' 8.5'`` is 8, ``'1,204'`` is null."""
    return regexp_extract(text, PLAIN_DECIMAL, 2).try_cast("bigint")


def to_double(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a double. Scientific notation, ``NaN`` and infinities yield null."""
    return regexp_extract(text, PLAIN_DECIMAL, 1).try_cast("double")


def fill_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def is_set(flag: ColumnOrName) -> Column:
    """Return true if the flag equals 1, and false for any other value, including null."""
    return as_column(flag).eqNullSafe(1)


def power_of_two_bin(count: ColumnOrName) -> Column:
    """Round ``count`` down to a power of two, or return 0 if it is not positive."""
    highest_bit = length(F.bin(count)) - 1
    power = call_function("shiftleft", lit(1).cast("bigint"), highest_bit)
    return when(as_column(count) > 0, power).otherwise(0)

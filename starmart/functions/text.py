"""Text normalization. Case conversion is ASCII-only, so results are locale-independent."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    regexp_extract_all,
    translate,
    trim,
    when,
)

from starmart.functions import ColumnOrName, as_column

# Strings that represent missing values in the source feeds.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace values in ``NULL_TOKENS`` with null, leaving other values unchanged."""
    text = as_column(text)
    return when(~text.isin(*NULL_TOKENS), text)


def trim_upper(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and uppercase ASCII letters."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)


def trim_lower(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def words(text: ColumnOrName) -> Column:
    """Extract the distinct alphanumeric tokens after ``trim_lower``. Null yields an empty array."""
    normalized = trim_lower(coalesce(text, lit("")))
    return array_distinct(regexp_extract_all(normalized, lit(r"[\p{L}\p{M}\p{N}]+"), 0))

"""Regex-based parsing of the CSV dialect used by the source feeds.

Fields are comma-delimited. A field that starts with a quote may contain commas, line breaks and
doubled quotes; all other quotes and all backslashes are literal. Lines end in LF or CRLF, and blank
lines between records are skipped. An unclosed quoted field extends to the end of the file's last
line. All quantifiers are possessive, so matching takes linear time and constant stack space
regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

from starmart.functions import ColumnOrName, as_column

QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT})?+[^,\n]*+'
RECORD = rf"(?!\r?(?:\n|\z)){FIELD}(?:,{FIELD})*+"
UNCLOSED_FIELD_PATTERN = rf'(?:{FIELD},)*+"{QUOTED_TEXT}\z'


def split_records(text: ColumnOrName) -> Column:
    """Split file contents into an array of records. CRLF-terminated records keep the trailing CR."""
    return regexp_extract_all(_strip_suffix(text, "\n"), lit(RECORD), 0)


def strip_trailing_cr(record: ColumnOrName) -> Column:
    """Remove the trailing CR left by a CRLF line ending."""
    return _strip_suffix(record, "\r")


def _strip_suffix(text: ColumnOrName, character: str) -> Column:
    text = as_column(text)
    return when(text.endswith(character), left(text, length(text) - 1)).otherwise(text)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({FIELD})"), 1)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Text after the closing quote is kept as is."""
    quoted, suffix = (
        regexp_extract(field, rf'(?s)"({QUOTED_TEXT})"?(.*)', group) for group in (1, 2)
    )
    text = concat(replace(quoted, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), text).otherwise(field)


def opens_multiline_field(line: ColumnOrName) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return as_column(line).contains('"') & as_column(line).rlike(
        rf"\A{UNCLOSED_FIELD_PATTERN}"
    )


def continues_multiline_field(line: ColumnOrName) -> Column:
    """Return whether a line that begins inside a quoted field also ends inside one."""
    return as_column(line).rlike(
        rf"\A{QUOTED_TEXT}(?:\z|[^,]*+,{UNCLOSED_FIELD_PATTERN})"
    )

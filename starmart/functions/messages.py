"""Format and parse audit log append messages, such as ``Appended 25 new rows into DimCompany``."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, nullif, regexp_extract

from starmart.functions import ColumnOrName

# The message template and the regex that parses it must stay in sync.
APPEND_FORMAT = "Appended %s new rows into %s"
APPEND_PATTERN = r"\AAppended ([0-9]{1,12}) new rows into ([A-Za-z]+)\z"


def append_message(rows: ColumnOrName, table_name: ColumnOrName) -> Column:
    """Format an append message from a row count and a table name."""
    return format_string(APPEND_FORMAT, rows, table_name)


def reported_rows(description: ColumnOrName) -> Column:
    """Extract the row count from an append message; null for any other description."""
    return nullif(regexp_extract(description, APPEND_PATTERN, 1), lit("")).cast(
        "bigint"
    )


def reported_table(description: ColumnOrName) -> Column:
    """Extract the table name from an append message; null for any other description."""
    return nullif(regexp_extract(description, APPEND_PATTERN, 2), lit(""))

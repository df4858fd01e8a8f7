"""Export tables to CSV and read the exports back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.schemas import SHORT_NAMES
from starmart.storage import EXPORT_MARKER, SUCCESS_MARKER, exists, replacing

# Standard CSV quoting that preserves whitespace and line breaks in quoted fields.
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Multiline CSV files are not splittable (one task reads each file), so cap their size.
MAX_RECORDS_PER_FILE = 500_000


def write_csv(
    df: DataFrame, output_dir: str, records_per_file: int = MAX_RECORDS_PER_FILE
) -> None:
    """Write ``df`` to a new directory as part files, each with a header and no index column."""
    df.write.options(**DIALECT, maxRecordsPerFile=records_per_file).csv(output_dir)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns by name from CSV files that share the same header.

    Empty strings and values that cannot be cast become null. All other strings, including tokens
    such as ``NA``, are preserved.
    """
    raw_df = spark.read.options(**DIALECT, multiLine=True, enforceSchema=False).csv(
        path
    )
    legacy_renames = {
        short_name: name
        for short_name, name in SHORT_NAMES.items()
        if name in schema.names
    }
    return raw_df.withColumnsRenamed(legacy_renames).selectExpr(
        [
            f"try_cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schema
        ]
    )


def export_csv(df: DataFrame, path: str) -> str:
    """Overwrite the CSV export in directory ``path`` with ``df`` and return ``path``.

    The previous export remains readable until the new one is fully written.
    """
    with replacing(df.sparkSession, path, r"part-.*\.csv") as staging_dir:
        write_csv(df, staging_dir)
    return path


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export with ``read_csv``, raising ``FileNotFoundError`` if its overwrite was interrupted."""
    if exists(spark, f"{path}/{EXPORT_MARKER}") and not exists(
        spark, f"{path}/{SUCCESS_MARKER}"
    ):
        raise FileNotFoundError(f"the export at {path} is incomplete")
    return read_csv(spark, path, schema)

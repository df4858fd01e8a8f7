"""Read a directory tree of CSV files as numbered records, each with its source file's header.

Spark's CSV source is unsuitable for these feeds. It applies one header to all files, cannot detect
an extra empty field, rewrites line breaks in quoted fields, and reads each file in a single task,
regardless of size, in multiline mode. This module parses small files in the task that reads them,
without a shuffle, and splits large files across tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    ltrim,
    regexp_replace,
    size,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructType

from starmart.functions.csv_syntax import (
    opens_multiline_field,
    split_fields,
    split_records,
    unquote,
    strip_trailing_cr,
)
from starmart.functions.numbers import to_double, to_integer
from starmart.functions.text import null_if_missing
from starmart.schemas import BIGINT, DOUBLE, INT, STRING, STRING_ARRAY, build_schema
from starmart.sources.csv_splits import assemble_records
from starmart.sources.file_tree import FileTree
from starmart.storage import exists, read_parquet

MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

RECORD_ID = build_schema(file_path=STRING, record_no=BIGINT)

Converter = Callable[[Column, DataType], Column]


def find_files(
    spark: SparkSession, root: str, patterns: str | Sequence[str]
) -> DataFrame:
    """Recursively list the non-empty files under ``root`` whose names match any of the glob ``patterns``."""
    return FileTree(spark, root).find(
        [patterns] if isinstance(patterns, str) else patterns
    )


def read_records(
    files_df: DataFrame, root: str, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Parse the files that ``find_files`` listed under ``root`` into one row per CSV record.

    ``file_path`` is relative to ``root``, and ``table_name`` is the file name without ``.csv``.
    ``record_no`` starts at 1 within each file, and every file also has a header row numbered 0.
    ``status`` is ``header``, ``accepted`` or ``rejected`` (more fields than the header, or an unclosed
    quote). ``header`` holds the file's column names, ``text`` the raw record, and ``fields`` the
    parsed string values.
    """
    tree = FileTree(files_df.sparkSession, root)
    is_large = col("size") > max_whole_file_bytes
    total_bytes = dict(files_df.groupBy(is_large).sum("size").collect())
    records_df = _split_whole_files(
        tree.contents(files_df.filter(~is_large), total_bytes.get(False, 0))
    )
    if True in total_bytes:
        lines_df = tree.lines(files_df.filter(is_large), total_bytes[True])
        records_df = records_df.unionByName(
            assemble_records(lines_df, _with_file_metadata)
        )

    is_malformed = (size("fields") > size("header")) | opens_multiline_field("text")
    status = (
        when(col("record_no") == 0, "header")
        .when(is_malformed, "rejected")
        .otherwise("accepted")
    )
    return (
        records_df.withColumn("text", strip_trailing_cr("text"))
        .withColumn("fields", transform(split_fields("text"), unquote))
        .withColumn("status", status)
    )


def _split_whole_files(files_df: DataFrame) -> DataFrame:
    without_bom_df = files_df.withColumn(
        "content", ltrim("content", lit(BYTE_ORDER_MARK))
    )
    split_df = without_bom_df.select(
        "file_path", split_records("content").alias("records")
    )
    return (
        _with_file_metadata(split_df.withColumn("header_text", get("records", 0)))
        .selectExpr("*", "posexplode_outer(records) AS (record_no, text)")
        .withColumn("record_no", expr("bigint(coalesce(record_no, 0))"))
        .drop("records")
    )


def _with_file_metadata(rows: DataFrame) -> DataFrame:
    """Add ``table_name`` and parse ``header_text`` into ``header``."""
    column_names = transform(split_fields(strip_trailing_cr("header_text")), unquote)
    metadata_columns = {
        "table_name": regexp_replace(
            substring_index("file_path", "/", -1), r"\.csv\z", ""
        ),
        "header": coalesce(column_names, array()),
    }
    return rows.withColumns(metadata_columns).drop("header_text")


def plain_decimals(text: Column, kind: DataType) -> Column:
    """Cast a feed field to ``kind``. Numbers must be plain decimals and are truncated for integer types."""
    if kind == DOUBLE:
        return to_double(text)
    return (to_integer(text) if kind in (BIGINT, INT) else text).try_cast(kind)


def spark_literals(text: Column, kind: DataType) -> Column:
    """Cast a machine-generated field to ``kind``, allowing any magnitude and scientific notation.

    Integers may be formatted as ``7.0``, as DataFrame libraries do for columns containing nulls.
    """
    if kind in (BIGINT, INT):
        return coalesce(
            text.try_cast(kind), text.try_cast("decimal(38, 18)").try_cast(kind)
        )
    return text.try_cast(kind)


def get_field_by_header(column_name: str) -> Column:
    """Look up a record's field by exact header name, returning null if it is missing."""
    return null_if_missing(
        get("fields", array_position("header", column_name).cast("int") - 1)
    )


def typed_columns(
    schema: StructType, converter: Converter = plain_decimals
) -> list[Column]:
    """Build expressions that look up each ``schema`` column by header name and cast it to its type."""
    return [
        converter(get_field_by_header(field.name), field.dataType).alias(field.name)
        for field in schema
    ]


class StagedRecords:
    """CSV records parsed once and staged as Parquet, partitioned by table name and status."""

    def __init__(self, spark: SparkSession, *folders: str):
        self.spark = spark
        self.folders = folders

    @classmethod
    def write(
        cls,
        records_df: DataFrame,
        schema: StructType,
        staging_dir: str,
        converter: Converter = plain_decimals,
    ) -> "StagedRecords":
        """Stage accepted records as typed ``schema`` columns and rejected records as raw text."""
        records_df.select(
            *RECORD_ID.fieldNames(),
            "table_name",
            "status",
            # array_sort also excludes this wide projection from whole-stage codegen, which would generate
            # a single method too large for the JVM to compile and run several times slower.
            expr("if(status = 'header', array_sort(header), NULL) AS header"),
            expr("if(status = 'rejected', text, NULL) AS text"),
            *typed_columns(schema, converter),
        ).write.partitionBy("table_name", "status").parquet(staging_dir)
        return cls(records_df.sparkSession, staging_dir)

    def accepted(self, table_name: str, schema: StructType) -> DataFrame:
        return self._read(table_name, "accepted", build_schema(RECORD_ID, schema))

    def rejected(self, table_name: str) -> DataFrame:
        return self._read(table_name, "rejected", build_schema(RECORD_ID, text=STRING))

    def headers(self, table_name: str) -> DataFrame:
        """Return one row per file, with its sorted column names in ``header``."""
        return self._read(
            table_name, "header", build_schema(file_path=STRING, header=STRING_ARRAY)
        )

    def _read(self, table_name: str, status: str, schema: StructType) -> DataFrame:
        paths = (
            f"{folder}/table_name={table_name}/status={status}"
            for folder in self.folders
        )
        return read_parquet(
            self.spark, schema, *(path for path in paths if exists(self.spark, path))
        )

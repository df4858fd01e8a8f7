"""Explore a directory tree of CSV files as tables named after the files."""

from collections.abc import Collection, Mapping, Sequence
from functools import cached_property
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    create_map,
    every,
    expr,
    lit,
    size,
    sort_array,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, StructType

from starmart.functions.text import null_if_missing
from starmart.schemas import BIGINT, BOOLEAN, DOUBLE, LOOKUP_SOURCES, SOURCES, STRING
from starmart.sources.csv_records import (
    find_files,
    read_records,
    spark_literals,
    get_field_by_header,
    typed_columns,
)

# Candidate types for schema inference, narrowest first, each with the regex its values must match.
INFERRED_TYPES = {
    "boolean": (BOOLEAN, "(?i:true|false)"),
    "bigint": (BIGINT, "[+-]?[0-9]{1,18}"),
    "double": (DOUBLE, r"[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"),
}


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a single CSV file with a header, inferring column types if ``schema`` is omitted."""
    tree = CsvTree(spark, path, pattern="*")
    return tree.table(path.rpartition("/")[2].removesuffix(".csv"), schema)


class CsvTree:
    """Tabular access to the non-empty ``*.csv`` files found recursively under a root directory.

    Files with the same name are unioned by column name, so daily directories combine into one table.
    All matching is case-sensitive. Records with more fields than their header are excluded from tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, pattern: str | Sequence[str] = "*.csv"
    ):
        self.records = read_records(find_files(spark, root, pattern), root)

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables keyed by name, with inferred column types."""
        return {name: self.table(name) for name in self._inferred_types}

    def register_views(self) -> dict[str, str]:
        """Register each table as a temporary view and return a mapping of table names to view names.

        Names that differ only in case get numeric suffixes, as column names do in ``table``.
        """
        view_names = _make_unique_names(self._inferred_types)
        for table_name, view_name in view_names.items():
            self.table(table_name).createOrReplaceTempView(
                "`" + view_name.replace("`", "``") + "`"
            )
        return view_names

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Return a table with the given ``schema``, or with all columns and inferred types if omitted.

        Spark column names are case-insensitive. When names differ only in case, the column with the most
        non-null values keeps its name and the others are suffixed with ``_2``, ``_3`` and so on.
        """
        records_df = self.records.filter("status = 'accepted'").filter(
            col("table_name") == name
        )
        if schema is not None:
            return records_df.select(typed_columns(schema))
        types = self._inferred_types[name]
        aliases = sorted(_make_unique_names(types).items())
        return records_df.select(
            [
                spark_literals(get_field_by_header(column), types[column]).alias(alias)
                for column, alias in aliases
            ]
        )

    def summary(self) -> DataFrame:
        """Return each table's file count, accepted and rejected record counts, and column names."""
        explode_header_expr = (
            "posexplode_outer(if(status = 'header', header, NULL)) AS (place, name)"
        )
        return (
            self.records.selectExpr("table_name", "status", explode_header_expr)
            .groupBy("table_name")
            .agg(
                expr(
                    "count_if(status = 'header' AND coalesce(place, 0) = 0) AS file_count"
                ),
                expr("count_if(status = 'accepted') AS row_count"),
                expr("count_if(status = 'rejected') AS rejected_rows"),
                _join_sorted_names(collect_set("name")).alias("column_names"),
            )
        )

    def rejected(self) -> DataFrame:
        """Return the raw records that have more fields than their header or an unclosed quote."""
        return self.records.filter("status = 'rejected'").selectExpr(
            "file_path",
            "record_no",
            "size(header) AS expected_fields",
            "size(fields) AS found_fields",
            "text AS record_text",
        )

    def column_types(self) -> DataFrame:
        """Return the narrowest type that fits all values, and the non-null count, per table and column."""
        accepted_fields_expr = "if(status = 'accepted', fields, array())"
        values_df = self.records.selectExpr(
            "table_name",
            f"inline(arrays_zip(header, {accepted_fields_expr})) AS (column_name, field)",
        ).withColumn("value", null_if_missing("field"))
        inferred_type = when(F.count("value") == 0, "empty")
        for type_name, (_, pattern) in INFERRED_TYPES.items():
            inferred_type = inferred_type.when(
                every(col("value").rlike(rf"\A *+{pattern} *+\z")), type_name
            )
        return values_df.groupBy("table_name", "column_name").agg(
            inferred_type.otherwise("string").alias("inferred_type"),
            F.count("value").alias("filled_values"),
        )

    def header_check(
        self, source_schemas: Mapping[str, StructType] = SOURCES
    ) -> DataFrame:
        """Validate each source file's header against its schema, reporting missing and extra columns.

        Missing posting columns are filled with nulls, so only lookup files can be unusable.
        """
        columns_by_source = create_map(
            *(
                lit(item)
                for name in source_schemas
                for item in (name, source_schemas[name].fieldNames())
            )
        )
        missing_columns = array_except("declared", "header")
        return (
            self.records.filter("record_no = 0")
            .withColumn("declared", try_element_at(columns_by_source, "table_name"))
            .filter("declared IS NOT NULL")
            .select(
                "file_path",
                "table_name",
                _join_sorted_names(missing_columns).alias("missing_columns"),
                _join_sorted_names(array_except("header", "declared")).alias(
                    "extra_columns"
                ),
                (
                    (size(missing_columns) == 0)
                    | ~col("table_name").isin(*LOOKUP_SOURCES)
                ).alias("usable"),
            )
        )

    @cached_property
    def _inferred_types(self) -> dict[str, dict[str, DataType]]:
        """Inferred column types by table, with columns ordered by descending non-null count."""
        types_by_table: dict[str, dict[str, DataType]] = {}
        column_stats = sorted(
            self.column_types().collect(), key=lambda row: (-row.filled_values, row)
        )
        for table_name, column_name, type_name, _ in column_stats:
            types_by_table.setdefault(table_name, {})[column_name], _ = (
                INFERRED_TYPES.get(type_name, (STRING, None))
            )
        return types_by_table


def _make_unique_names(names: Collection[str]) -> dict[str, str]:
    """Map each name to a non-empty, case-insensitively unique alias, adding a numeric suffix if needed."""
    reserved_names = {name.lower() for name in names}
    used_names = {""}
    aliases = {}
    for name in names:
        suffixed_names = (f"{name}_{suffix}" for suffix in count(2))
        candidates = chain(
            [name],
            (alias for alias in suffixed_names if alias.lower() not in reserved_names),
        )
        aliases[name] = next(
            alias for alias in candidates if alias.lower() not in used_names
        )
        used_names.add(aliases[name].lower())
    return aliases


def _join_sorted_names(names: Column) -> Column:
    return array_join(sort_array(names), ",")

"""Extract the three source tables for a load from a landing directory of CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    explode_outer,
    lit,
    raise_error,
    regexp_replace,
    shiftleft,
    when,
)
from pyspark.sql.types import StructType

from starmart.operators.joins import lookup_join
from starmart.operators.numbering import rank_rows
from starmart.operators.shaping import ensure_min_partitions, stack
from starmart.schemas import BIGINT, SOURCES, STRING, Batch, build_schema
from starmart.session import map_concurrently
from starmart.sources.csv_export import write_csv
from starmart.sources.csv_records import (
    StagedRecords,
    find_files,
    read_records,
    spark_literals,
)
from starmart.storage import exists, materialize

POSTING_FILES = "postings.csv"
SOURCE_FILES = tuple(f"{name}.csv" for name in SOURCES)
SOURCE_COLUMNS = build_schema(*SOURCES.values())
# row_seq packs the file rank into the high bits and the record number into this many low bits.
RECORD_NUMBER_BITS = 38
# Keeps each delivery file small enough to be parsed in the task that reads it.
RECORDS_PER_DELIVERED_FILE = 50_000
# Any other schema column that is missing from every file is filled with nulls.
REQUIRED_COLUMNS = {
    "company_industries": ["company_id"],
    "companies": ["company_id", "company_size"],
}


class MissingSourceError(ValueError):
    """Raised when a source has no files, or a required column is missing from all of its files."""


def extract_tree(spark: SparkSession, root: str, staging: str) -> Batch:
    """Read ``postings.csv``, ``company_industries.csv`` and ``companies.csv`` at any depth.

    The files of a source form one table, ordered by path and then by position in the file. They
    are parsed once, into the new folder ``staging``, where ``StagedRecords`` also finds the records
    that were set aside for having surplus fields.
    """
    records_df = read_records(find_files(spark, root, SOURCE_FILES), root)
    return build_batch_from_staged(
        dict.fromkeys(
            SOURCES, StagedRecords.write(records_df, SOURCE_COLUMNS, staging)
        ),
        root,
    )


def build_batch_from_staged(
    staged_by_source: Mapping[str, StagedRecords], root: str
) -> Batch:
    """Build a batch from each source's records, already staged from the files under ``root``.

    ``row_seq`` supports about 33 million files; a larger batch raises an error.
    """
    files_df = _source_files(staged_by_source)
    _require_sources(files_df, root)
    max_files = 2 ** (63 - RECORD_NUMBER_BITS) - 1
    first_seq = when(
        col("rank") <= max_files, shiftleft("rank", RECORD_NUMBER_BITS)
    ).otherwise(raise_error(f"a batch may have at most {max_files} files"))
    ranked_files_df = rank_rows(files_df.select("file_path"), "rank", "file_path")
    offsets_df = materialize(
        ranked_files_df.select("file_path", first_seq.alias("first_seq"))
    )

    def read_with_row_seq(name: str, schema: StructType) -> DataFrame:
        joined_df = lookup_join(
            staged_by_source[name].accepted(name, schema),
            offsets_df,
            "file_path",
            spread_by="record_no",
        )
        return joined_df.selectExpr(
            "first_seq + record_no AS row_seq", *schema.fieldNames()
        )

    return Batch(
        **{name: read_with_row_seq(name, schema) for name, schema in SOURCES.items()}
    )


def extract_delivery(spark: SparkSession, root: str, staging: str) -> Batch:
    """Read a delivery: one CSV file or directory of CSV files per source, named after the source.

    Each record includes its own ``row_seq``, so the result does not depend on how records are split
    across files. Column order is also irrelevant. See ``extract_tree`` for ``staging``.
    Raises ``MissingSourceError`` if Spark is still writing the delivery or the write failed.
    """
    files_df = find_files(spark, root, "*.csv")
    if any(exists(spark, f"{root}/{name}/_temporary") for name in SOURCES):
        raise MissingSourceError(f"the delivery below {root} is not completely written")
    records_df = read_records(files_df, root)
    records_df = records_df.withColumn(
        "table_name", regexp_replace("file_path", r"(\.csv)?(/.*)?\z", "")
    )
    schemas = {
        name: build_schema(schema, row_seq=BIGINT) for name, schema in SOURCES.items()
    }
    schemas["postings"] = build_schema(
        schemas["postings"], views=STRING, applies=STRING
    )
    staged = StagedRecords.write(
        records_df, build_schema(*schemas.values()), staging, spark_literals
    )
    _require_sources(_source_files(dict.fromkeys(SOURCES, staged)), root, "row_seq")

    def read_and_validate(name: str) -> DataFrame:
        row_seq = coalesce("row_seq", raise_error(f"a record of {name} has no row_seq"))
        return staged.accepted(name, schemas[name]).withColumn("row_seq", row_seq)

    return Batch(**{name: read_and_validate(name) for name in SOURCES})


def write_delivery(batch: Batch, root: str) -> None:
    """Write a batch in the CSV delivery format that ``extract_delivery`` reads."""

    def write_source(name: str) -> None:
        write_csv(
            ensure_min_partitions(getattr(batch, name)),
            f"{root}/{name}",
            RECORDS_PER_DELIVERED_FILE,
        )

    map_concurrently(batch.postings.sparkSession, write_source, SOURCES)


def _source_files(staged_by_source: Mapping[str, StagedRecords]) -> DataFrame:
    return stack(
        staged_by_source[name].headers(name).withColumn("source", lit(name))
        for name in SOURCES
    )


def _require_sources(files_df: DataFrame, root: str, *always_required: str) -> None:
    required_by_source = {
        name: {*always_required, *REQUIRED_COLUMNS.get(name, ())} for name in SOURCES
    }
    required_in_header = array_intersect(
        "header", lit(sorted(set().union(*required_by_source.values())))
    )
    found_columns = (
        files_df.select("source", explode_outer(required_in_header))
        .distinct()
        .collect()
    )
    for name in SOURCES:
        if all(source != name for source, _ in found_columns):
            raise MissingSourceError(
                f"no file of the source {name} was found below {root}"
            )
        if missing_columns := sorted(
            column
            for column in required_by_source[name]
            if (name, column) not in found_columns
        ):
            raise MissingSourceError(
                f"no {name} file below {root} has {', '.join(missing_columns)}"
            )

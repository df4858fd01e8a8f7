"""Queries that profile and validate the CSV files in the landing directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.queries.shared_sql import CSV_POSTINGS, CSV_RECORDS, null_if_missing_sql
from starmart.schemas import POSTINGS
from starmart.sources.csv_records import StagedRecords, find_files, read_records
from starmart.sources.csv_tree import CsvTree
from starmart.sources.dataset import Dataset
from starmart.sources.landing import POSTING_FILES, SOURCE_FILES
from starmart.storage import create_scratch_folder

CSV_TABLES_SQL = f"""
WITH {CSV_RECORDS}
SELECT table_name, count(*) AS file_count,
       (SELECT count(*) FROM csv_records r WHERE r.table_name = f.table_name AND accepted)
           AS row_count,
       (SELECT count(*) FROM csv_records r WHERE r.table_name = f.table_name AND NOT accepted)
           AS rejected_rows,
       coalesce(array_to_string(list_sort(list_distinct(flatten(list(header)))), ','), '')
           AS column_names
FROM csv_files f GROUP BY table_name"""


def scan_csv_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each CSV table as a view and return its file count, row counts and column names."""
    tree = CsvTree(spark, Dataset(spark, data_dir).landing_tree())
    tree.register_views()
    return tree.summary()


CSV_POSTINGS_SQL = f"WITH {CSV_POSTINGS} FROM csv_postings"


def scan_postings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all posting files into the declared schema, rejecting records with too many fields."""
    landing_dir = Dataset(spark, data_dir).landing_tree()
    records = read_records(find_files(spark, landing_dir, POSTING_FILES), landing_dir)
    staged = StagedRecords.write(
        records, POSTINGS, f"{create_scratch_folder(spark, 'postings')}/records"
    )
    return staged.accepted("postings", POSTINGS)


CSV_REJECTED_RECORDS_SQL = f"""
WITH {CSV_RECORDS}
SELECT file_path, record_no, len(header)::INT AS expected_fields, len(fields)::INT AS found_fields,
       record_text
FROM csv_records WHERE NOT accepted"""


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records rejected for having too many fields, so they can be reported upstream."""
    return CsvTree(spark, Dataset(spark, data_dir).landing_tree()).rejected()


CSV_COLUMN_TYPES_SQL = rf"""
WITH {CSV_RECORDS},
cells AS (
    SELECT table_name, unnest(header) AS column_name, unnest(fields) AS field
    FROM csv_records WHERE accepted
    UNION ALL
    SELECT table_name, unnest(header), NULL FROM csv_files),
filled AS (SELECT table_name, column_name, trim({null_if_missing_sql("field")}, ' ') AS v FROM cells)
SELECT table_name, column_name,
       CASE WHEN count(v) = 0 THEN 'empty'
            WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(v, '[+-]?\d{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(v) AS filled_values
FROM filled GROUP BY table_name, column_name"""


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every CSV table. Useful for tables with no declared schema."""
    return CsvTree(spark, Dataset(spark, data_dir).landing_tree()).column_types()


CSV_HEADER_CHECK_SQL = f"""
WITH {CSV_RECORDS},
sources(table_name, declared) AS (
    VALUES ('postings', {POSTINGS.fieldNames()}),
           ('company_industries', ['company_id', 'industry']),
           ('companies', ['company_id', 'company_size']))
SELECT file_path, table_name,
       coalesce(array_to_string(list_sort([n FOR n IN declared IF n NOT IN header]), ','), '')
           AS missing_columns,
       coalesce(array_to_string(list_sort([n FOR n IN header IF n NOT IN declared]), ','), '')
           AS extra_columns,
       table_name = 'postings' OR missing_columns = '' AS usable
FROM csv_files JOIN sources USING (table_name)"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source file's header with the declared schema to detect drift before a load."""
    return CsvTree(
        spark, Dataset(spark, data_dir).landing_tree(), SOURCE_FILES
    ).header_check()

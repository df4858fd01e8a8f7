"""Access a dataset directory containing a warehouse dump and the raw input to be loaded."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart import schemas
from starmart.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    Batch,
    Star,
    Table,
    build_schema,
)
from starmart.sources.archive import unpack_files
from starmart.sources.warehouse import Warehouse, WarehouseDump
from starmart.storage import read_parquet, create_scratch_folder

# Raw postings keep their counts as exported strings and include columns the star schema does not use.
RAW_POSTINGS = build_schema(
    build_schema(row_seq=BIGINT, drop_date=DATE),
    schemas.POSTINGS,
    views=STRING,
    applies=STRING,
    title=STRING,
    formatted_experience_level=STRING,
    job_location=STRING,
    expiry=DOUBLE,
    closed_time=DOUBLE,
    application_url=STRING,
)
RAW_COMPANY_INDUSTRIES = build_schema(schemas.COMPANY_INDUSTRIES, row_seq=BIGINT)
RAW_COMPANIES = build_schema(schemas.COMPANIES, row_seq=BIGINT)
LANDING_FILES = build_schema(file_path=STRING, arrived_at=TIMESTAMP, file_text=STRING)


@dataclass(frozen=True)
class Dataset:
    """Read-only access to a directory of tables, each stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, schema, f"{self.folder}/{name}.parquet")

    def postings(self) -> DataFrame:
        return self._read("postings", RAW_POSTINGS)

    def company_industries(self) -> DataFrame:
        return self._read("company_industries", RAW_COMPANY_INDUSTRIES)

    def companies(self) -> DataFrame:
        return self._read("companies", RAW_COMPANIES)

    def batch(self) -> Batch:
        return Batch(self.postings(), self.company_industries(), self.companies())

    def landing_files(self) -> DataFrame:
        """Read the landing directory archive, which has one file per row."""
        return self._read("landing_files", LANDING_FILES)

    def landing_tree(self) -> str:
        """Unpack the landing archive into a scratch directory and return its path."""
        root = create_scratch_folder(self.spark, "landing")
        unpack_files(self.landing_files(), root)
        return root

    def stored(self, table: Table) -> DataFrame:
        return WarehouseDump(self.spark, self.folder).read(table)

    def star(self) -> Star:
        return WarehouseDump(self.spark, self.folder).star()

    def warehouse_copy(self, *tables: Table) -> Warehouse:
        """Restore ``tables`` (all five by default) from the dump into a scratch warehouse."""
        root = create_scratch_folder(self.spark, "warehouse")
        dump = WarehouseDump(self.spark, self.folder)
        return dump.copy_to(root, tables or schemas.WAREHOUSE_TABLES)

"""Warehouse storage: five Parquet tables under one root directory."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.shaping import conform_columns
from starmart.schemas import (
    DIM_COMPANY,
    DIM_DATES,
    DIM_SALARIES,
    ETL_LOG,
    FACT,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    Star,
    Table,
)
from starmart.session import map_concurrently
from starmart.storage import (
    VersionedFolder,
    list_child_names,
    exists,
    read_parquet,
    stream_parquet,
)

LOAD_PREFIX = "load_no="


class WarehouseError(RuntimeError):
    """Raised when the warehouse or one of its tables cannot be opened."""


class StoredTables(ABC):
    """Read access to the warehouse tables. Each DataFrame is a snapshot of its table at read time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @abstractmethod
    def locate(self, table: Table) -> str | None:
        """Return the table's data path, or None if the table does not exist."""

    def path(self, table: Table) -> str:
        path = self.locate(table)
        if path is None:
            raise WarehouseError(
                f"cannot open the warehouse at {self.root}: no table {table.name}"
            )
        return path

    def read(self, table: Table) -> DataFrame:
        return read_parquet(self.spark, table.schema, self.path(table))

    def star(self) -> Star:
        return Star(*(self.read(table) for table in STAR_TABLES))

    def copy_to(
        self, root: str, tables: Iterable[Table] = WAREHOUSE_TABLES
    ) -> Warehouse:
        """Copy tables into the warehouse at ``root``, to restore them or to test a job against them."""
        target = Warehouse(self.spark, root)
        map_concurrently(
            self.spark, lambda table: target.replace(table, self.read(table)), tables
        )
        return target


class WarehouseDump(StoredTables):
    """A read-only warehouse dump, with one Parquet file or directory per table."""

    FILES = {
        FACT.name: "stored_fact.parquet",
        DIM_COMPANY.name: "stored_companies.parquet",
        DIM_SALARIES.name: "stored_salaries.parquet",
        DIM_DATES.name: "stored_dates.parquet",
        ETL_LOG.name: "etl_log.parquet",
    }

    def locate(self, table: Table) -> str | None:
        path = f"{self.root}/{self.FILES[table.name]}"
        return path if exists(self.spark, path) else None


class Warehouse(StoredTables):
    """A writable warehouse that supports a single writer at a time.

    Table data is stored in ``<root>/<table>/<version>/load_no=<number>/``. Each load appends a partition
    to the current version. A job that modifies existing rows publishes a new version, with all rows
    under load number 0.
    """

    def _versions(self, table: Table) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{table.name}")

    def locate(self, table: Table) -> str | None:
        return self._versions(table).current()

    def read(self, table: Table, from_load: int = 0) -> DataFrame:
        """Read the table, optionally only the rows appended by load ``from_load`` and later loads."""
        # Spark treats scans of the same paths as the same data and may reuse their results.
        # Listing the load partitions explicitly keeps reads before and after a load distinct.
        version_dir = self.path(table)
        partition_dirs = (
            _load_folder(version_dir, load_no)
            for load_no in self._load_numbers(version_dir)
            if load_no >= from_load
        )
        return read_parquet(self.spark, table.schema, *partition_dirs)

    def create_tables(self) -> None:
        """Create each missing table as an empty table with its schema. Existing tables are unchanged."""
        missing_tables = [
            table for table in WAREHOUSE_TABLES if self.locate(table) is None
        ]
        map_concurrently(
            self.spark,
            lambda table: self.replace(table, read_parquet(self.spark, table.schema)),
            missing_tables,
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        with self._versions(table).publish() as version_dir:
            conform_columns(df, table.schema).write.parquet(
                _load_folder(version_dir, 0)
            )

    def append(self, table: Table, df: DataFrame, load_no: int) -> None:
        """Append ``df`` to the table's ``load_no`` partition, matching columns by name."""
        partition_dir = _load_folder(self.path(table), load_no)
        conform_columns(df, table.schema).write.mode("append").parquet(partition_dir)

    def last_load_no(self) -> int:
        """Return the number of the latest load that started writing, or 0 if there is none."""
        version_dirs = filter(None, map(self.locate, WAREHOUSE_TABLES))
        return max(
            (
                load_no
                for version_dir in version_dirs
                for load_no in self._load_numbers(version_dir)
            ),
            default=0,
        )

    def _load_numbers(self, version_dir: str) -> list[int]:
        names = list_child_names(self.spark, version_dir)
        return [
            int(name.removeprefix(LOAD_PREFIX)) for name in names if LOAD_PREFIX in name
        ]

    def stream(self, table: Table) -> DataFrame:
        """Stream rows as they are appended to the table. Start a new stream after a ``replace``."""
        return stream_parquet(self.spark, table.schema, self.path(table))


def _load_folder(version_dir: str, load_no: int) -> str:
    return f"{version_dir}/{LOAD_PREFIX}{load_no}"


def open_warehouse(spark: SparkSession, root: str) -> StoredTables:
    """Open the warehouse or dump at ``root`` for reading, or raise ``WarehouseError`` with the reason."""
    for warehouse in (WarehouseDump(spark, root), Warehouse(spark, root)):
        if any(map(warehouse.locate, WAREHOUSE_TABLES)):
            return warehouse
    reason = (
        "it holds no warehouse table"
        if exists(spark, root)
        else "there is no such folder"
    )
    raise WarehouseError(f"cannot open the warehouse at {root}: {reason}")

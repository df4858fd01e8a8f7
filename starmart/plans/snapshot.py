"""The denormalized snapshot (the fact table joined to all dimensions) and warehouse exports."""

from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from starmart.functions.dates import year_month
from starmart.operators.joins import lookup_join
from starmart.plans.star import trim_dimensions, with_dimensions
from starmart.schemas import (
    DIMENSIONS,
    FACT,
    STAR_TABLES,
    STRING,
    Star,
    Table,
    build_schema,
)
from starmart.session import map_concurrently
from starmart.sources.csv_export import export_csv, read_export
from starmart.sources.warehouse import Warehouse, open_warehouse
from starmart.storage import (
    PartitionedTable,
    VersionedFolder,
    materialize,
    read_parquet,
    scratch_scope,
)

# Snapshot columns, in the order downstream consumers expect.
SNAPSHOT_COLUMNS = """
    job_id company_id company_name company_size industry
    views applies remote_allowed application_type formatted_work_type sponsored
    salary_id min_salary med_salary max_salary pay_period currency compensation_type
    salary_variation apply_rate
    date_id listed_time cal_time cal_date cal_month cal_quarter cal_year
""".split()
STAR_FIELDS = build_schema(*(table.schema for table in STAR_TABLES))
SNAPSHOT = StructType([STAR_FIELDS[name] for name in SNAPSHOT_COLUMNS])
UNKNOWN_MONTH = "unknown"
LOAD_SUFFIX = "-load"


def fact_snapshot(star: Star, how: Literal["inner", "left"] = "inner") -> DataFrame:
    """Join each job to all three dimensions. Use ``how="left"`` to keep jobs with missing dimension rows."""
    return with_dimensions(star.fact, how, **star.dimensions_by_key).select(
        SNAPSHOT_COLUMNS
    )


def read_snapshot(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Return the snapshot of the warehouse or dump at ``warehouse_root``."""
    return fact_snapshot(open_warehouse(spark, warehouse_root).star())


def export_snapshot(spark: SparkSession, warehouse_root: str, path: str) -> str:
    """Overwrite the CSV export at ``path`` with the warehouse snapshot and return the output folder."""
    return export_csv(read_snapshot(spark, warehouse_root), path)


def export_dimensions(
    spark: SparkSession, warehouse_root: str, folder: str
) -> list[str]:
    """Overwrite the CSV export of each dimension in ``folder`` and return the output folders."""
    warehouse = open_warehouse(spark, warehouse_root)
    return map_concurrently(
        spark,
        lambda table: export_csv(warehouse.read(table), f"{folder}/{table.name}"),
        DIMENSIONS,
    )


def read_dimension_export(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the current export of a dimension written by ``export_dimensions``."""
    return read_export(spark, f"{folder}/{table.name}", table.schema)


class MonthlySnapshot:
    """The snapshot stored as Parquet, partitioned by listing month.

    A small side table tracks orphaned jobs, which are missing a dimension row. Its version name serves
    as a checkpoint of the last processed load. Do not update the snapshot while a load is running.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = PartitionedTable(
            spark, root, build_schema(SNAPSHOT, year_month=STRING), "year_month"
        )
        self._orphans = VersionedFolder(spark, f"{root}/orphans")

    def read(self) -> DataFrame:
        return self._table.read()

    def write(self, warehouse: Warehouse) -> None:
        """Write all partitions. Required initially and after any maintenance job that modifies stored rows."""
        load_no = warehouse.last_load_no()
        star = warehouse.star()
        self._table.replace_partitions(_build_monthly_snapshot(star))
        self._remember(load_no, star.fact, self.read())

    def refresh(self, warehouse: Warehouse) -> list[str]:
        """Apply new loads incrementally, rewriting only the partitions with new rows, and return their months.

        New rows include late-arriving postings and previously orphaned jobs whose dimension row has
        since arrived. Fact rows from earlier loads and unaffected partitions are not scanned.
        """
        spark = warehouse.spark
        load_no = warehouse.last_load_no()
        checkpoint_path = self._orphans.current()
        if checkpoint_path is None:
            raise FileNotFoundError(
                "the snapshot must be written before it can be refreshed"
            )
        if (
            checkpoint_load_no := int(checkpoint_path.rpartition(LOAD_SUFFIX)[2])
        ) == load_no:
            return []
        increment = replace(
            warehouse.star(), fact=warehouse.read(FACT, checkpoint_load_no + 1)
        )
        months: list[str] = []

        def get_retained_rows(new_rows: DataFrame) -> DataFrame:
            months.extend(
                sorted(
                    row[0] for row in new_rows.select("year_month").distinct().collect()
                )
            )
            stored_rows = self._read_months(months)
            # Exclude jobs already written by a refresh that failed before saving its checkpoint.
            duplicate_ids = _filter_job_ids(stored_rows, new_rows, "left_semi")
            return lookup_join(
                stored_rows, duplicate_ids, "job_id", "left_anti", spread_by="job_id"
            )

        with scratch_scope(spark):
            pending = trim_dimensions(
                increment, strays=read_parquet(spark, FACT.schema, checkpoint_path)
            )
            self._table.replace_partitions(
                _build_monthly_snapshot(pending), carry_over=get_retained_rows
            )
            self._remember(load_no, pending.fact, self._read_months(months))
        return months

    def _read_months(self, months: list[str]) -> DataFrame:
        return self.read().filter(col("year_month").isin(months))

    def _remember(self, load_no: int, jobs: DataFrame, written_rows: DataFrame) -> None:
        with scratch_scope(jobs.sparkSession), self._orphans.publish(
            f"{LOAD_SUFFIX}{load_no}"
        ) as version:
            orphan_ids = _filter_job_ids(jobs, written_rows, "left_anti")
            lookup_join(jobs, orphan_ids, "job_id", spread_by="job_id").write.parquet(
                version
            )


def _filter_job_ids(
    jobs: DataFrame, other_jobs: DataFrame, how: Literal["left_semi", "left_anti"]
) -> DataFrame:
    """Return the distinct job IDs from a semi or anti join with ``other_jobs``, shuffling only ``job_id``."""
    return materialize(
        jobs.select("job_id").join(other_jobs.hint("merge"), "job_id", how).distinct()
    )


def _build_monthly_snapshot(star: Star) -> DataFrame:
    month = coalesce(year_month("listed_time"), lit(UNKNOWN_MONTH))
    return fact_snapshot(star).withColumn("year_month", month)

"""Incremental, exactly-once file ingestion."""

from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.shaping import stack
from starmart.plans.load import keep_rejects, load_batch, load_drops
from starmart.schemas import (
    BIGINT,
    DATE,
    LOOKUP_SOURCES,
    POSTINGS,
    SOURCES,
    STRING,
    Batch,
    build_schema,
)
from starmart.sources.csv_records import StagedRecords, find_files, read_records
from starmart.sources.landing import (
    POSTING_FILES,
    SOURCE_COLUMNS,
    SOURCE_FILES,
    build_batch_from_staged,
)
from starmart.sources.warehouse import Warehouse
from starmart.storage import VersionedFolder, materialize, read_parquet, stream_parquet
from starmart.streaming.sinks import start_polling, start_stream

# An empty version with this suffix marks all earlier versions as loaded into the warehouse.
LOADED_SUFFIX = "-loaded"
DROP_SCHEMA = build_schema(
    POSTINGS, views=STRING, applies=STRING, row_seq=BIGINT, drop_date=DATE
)
LEDGER_SCHEMA = build_schema(
    file_path=STRING,
    accepted_rows=BIGINT,
    rejected_rows=BIGINT,
    distinct_jobs=BIGINT,
    total_views=BIGINT,
)


def load_arriving_drops(
    company_industries: Callable[[], DataFrame],
    companies: Callable[[], DataFrame],
    warehouse: Warehouse,
    inbox: str,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Load the Parquet drops that have arrived in ``inbox`` since the checkpoint in ``folder``.

    Each drop must arrive atomically. Lookup tables are reread for each load. Loads skip existing
    rows, so redelivering or replaying a drop adds no duplicates.
    """
    warehouse.create_tables()
    drops = stream_parquet(warehouse.spark, DROP_SCHEMA, inbox)

    def process_batch(postings: DataFrame, _batch_id: int) -> None:
        load_drops(Batch(postings, company_industries(), companies()), warehouse)

    return start_stream(drops, folder, process_batch, every)


def load_arriving_files(
    landing_root: str, warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Run the daily job incrementally, parsing only the files not yet staged in ``folder``.

    Each load combines the new postings with all lookup data staged so far. Postings stay pending until
    every lookup source has at least one file.
    """
    warehouse.create_tables()
    spark = warehouse.spark
    staging = VersionedFolder(warehouse.spark, folder)

    def load_new_files() -> None:
        known_files = stack(
            StagedRecords(spark, *staging.versions()).headers(name) for name in SOURCES
        )
        if (
            files := _filter_new_files(
                find_files(spark, landing_root, SOURCE_FILES), known_files
            )
        ) is not None:
            with staging.publish() as version:
                StagedRecords.write(
                    read_records(files, landing_root), SOURCE_COLUMNS, version
                )

        versions = list(staging.versions())
        pending = StagedRecords(
            spark, *takewhile(lambda name: not name.endswith(LOADED_SUFFIX), versions)
        )
        sources = dict.fromkeys(LOOKUP_SOURCES, StagedRecords(spark, *versions)) | {
            "postings": pending
        }
        if pending.folders:
            keep_rejects(pending, warehouse)
        if all(staged.headers(name).inputFiles() for name, staged in sources.items()):
            load_batch(build_batch_from_staged(sources, landing_root), warehouse)
            with staging.publish(LOADED_SUFFIX):
                pass

    return start_polling(spark, folder, load_new_files, every)


def _filter_new_files(files: DataFrame, known_files: DataFrame) -> DataFrame | None:
    """Return the files whose path is not in ``known_files``, or None if there are none."""
    new_files = materialize(files.join(known_files, "file_path", "left_anti"))
    return None if new_files.isEmpty() else new_files


class PostingFileIngest:
    """Takes each ``postings.csv`` of a landing folder into a staging table, and keeps a ledger.

    A micro-batch publishes its records, its rejects and its ledger rows together, as one more
    version of ``folder``. The tables are the sum of all versions, and the ledger decides what is new.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = VersionedFolder(spark, folder)

    def start(self, landing_root: str, every: str | None = None) -> StreamingQuery:
        """Start ingesting the files that previous runs have not processed."""

        def ingest_new_files() -> None:
            files = _filter_new_files(
                find_files(self.spark, landing_root, POSTING_FILES), self.ledger()
            )
            if files is not None:
                with self._folder.publish() as version:
                    records = read_records(files, landing_root)
                    staged = StagedRecords.write(
                        records, POSTINGS, f"{version}/records"
                    )
                    _build_ledger_rows(staged).write.parquet(f"{version}/ledger")

        return start_polling(self.spark, self._folder.root, ingest_new_files, every)

    def staged(self) -> StagedRecords:
        """Return the accepted and rejected records of all ingested files, under the name ``postings``."""
        return StagedRecords(self.spark, *self._parts("records"))

    def ledger(self) -> DataFrame:
        """Return the ledger, with one row per ingested file."""
        return read_parquet(self.spark, LEDGER_SCHEMA, *self._parts("ledger"))

    def _parts(self, name: str) -> list[str]:
        return [f"{version}/{name}" for version in self._folder.versions()]


def _build_ledger_rows(staged: StagedRecords) -> DataFrame:
    accepted = staged.accepted("postings", POSTINGS)
    combined = stack(
        [
            accepted.selectExpr("file_path", "job_id", "views", "true AS is_accepted"),
            staged.rejected("postings").selectExpr("file_path", "false AS is_accepted"),
            staged.headers("postings").select("file_path"),
        ]
    )
    return combined.groupBy("file_path").agg(
        expr("count_if(is_accepted) AS accepted_rows"),
        expr("count_if(NOT is_accepted) AS rejected_rows"),
        expr("count(DISTINCT job_id) AS distinct_jobs"),
        expr("coalesce(sum(views), 0) AS total_views"),
    )

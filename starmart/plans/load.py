"""Incremental batch loads into the warehouse.

Loads are insert-only, idempotent and safe to restart at any point:

* New rows are identified against the stored tables and staged before anything is written.
* All keys are validated first, and a violation leaves the warehouse unchanged.
* Dimensions are written before the fact table, so readers never see a job without its dimension rows.
  A load interrupted in between leaves only unreferenced dimension rows, and the next load assigns
  surrogate keys above theirs.
* The audit log is written last. If a load fails before that, the next one logs the rows it appended.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, struct

from starmart.operators.dedup import first_per_key
from starmart.operators.numbering import number_rows
from starmart.operators.shaping import stack
from starmart.plans import star
from starmart.plans.audit import InsertCounts, log_interrupted_load, log_latest_load
from starmart.plans.keys import check_keys
from starmart.schemas import (
    DIM_COMPANY,
    DIMENSIONS,
    FACT,
    SOURCES,
    STAR_TABLES,
    Batch,
    Star,
    Table,
)
from starmart.session import map_concurrently
from starmart.sources.csv_records import StagedRecords
from starmart.sources.landing import extract_tree
from starmart.sources.warehouse import Warehouse
from starmart.storage import (
    VersionedFolder,
    materialize,
    publish_table,
    read_parquet,
    create_scratch_folder,
    scratch_scope,
)

logger = logging.getLogger(__name__)

# Warehouse subfolder that holds the records rejected during loads.
REJECTED_RECORDS = "RejectedRecords"
ZERO_INSERT_COUNTS: InsertCounts = {table.name: 0 for table in STAR_TABLES}


class LoadStopped(RuntimeError):
    """Raised when a load is stopped on request before writing the fact table. Rerun it to complete it."""


def run_daily_load(
    spark: SparkSession,
    landing_root: str,
    warehouse_root: str,
    extract: Callable[[SparkSession, str, str], Batch] = extract_tree,
    now: datetime | None = None,
    initial: bool | None = None,
) -> InsertCounts:
    """Extract and load the CSV sources, and return the number of rows inserted per table.

    See ``load_batch`` for ``initial``. It defaults to true if the warehouse does not exist yet.
    """
    warehouse = Warehouse(spark, warehouse_root)
    if initial is None:
        initial = warehouse.locate(FACT) is None
    with scratch_scope(spark):
        staging_path = f"{create_scratch_folder(spark, 'extract')}/records"
        insert_counts = load_batch(
            extract(spark, landing_root, staging_path), warehouse, now, initial=initial
        )
        keep_rejects(StagedRecords(spark, staging_path), warehouse)
    return insert_counts


def keep_rejects(staged: StagedRecords, warehouse: Warehouse) -> None:
    """Append the rejected records to those from earlier loads, skipping any that are already stored."""
    spark = warehouse.spark
    root = f"{warehouse.root}/{REJECTED_RECORDS}"
    rejected = stack(staged.rejected(name) for name in SOURCES)
    if (version := VersionedFolder(spark, root).current()) is None:
        publish_table(rejected, root)
        return
    stored_rejects = read_parquet(spark, rejected.schema, version)
    if not (new_rejects := rejected.subtract(stored_rejects)).isEmpty():
        publish_table(stored_rejects.union(new_rejects), root)


def load_batch(
    batch: Batch,
    warehouse: Warehouse,
    now: datetime | None = None,
    should_stop: Callable[[], bool] | None = None,
    initial: bool = False,
) -> InsertCounts:
    """Insert new jobs and companies, and return the number of rows inserted per table.

    New salary and date surrogate keys continue from the current maximum. Salary and date rows are
    inserted only for new jobs, or for the whole batch if the load is ``initial``. A batch with no
    new jobs inserts nothing. See ``append_star`` for ``should_stop``.
    """
    return _load(
        partial(_stage_batch, initial=initial), batch, warehouse, now, should_stop
    )


def load_drops(
    batch: Batch, warehouse: Warehouse, now: datetime | None = None
) -> InsertCounts:
    """Load postings with a ``drop_date`` as if each drop were loaded separately, oldest first.

    A job is taken from the earliest drop in which its first posting has a ``company_id``, and a
    company from the earliest drop that both references it and contains a new job. All drops are
    processed in a single pass, so a backfill takes one load instead of one per day.
    """
    return _load(_stage_drops, batch, warehouse, now)


def append_star(
    incoming: Star,
    warehouse: Warehouse,
    now: datetime | None = None,
    should_stop: Callable[[], bool] | None = None,
) -> InsertCounts:
    """Append the four tables as is, or raise ``KeyViolationError`` and write nothing.

    The tables are read more than once, so they should be staged. ``should_stop`` is checked after the
    dimensions are written, the last point at which a load can stop without affecting any report.
    """
    warehouse.create_tables()
    check_keys(incoming, warehouse.star())
    log_interrupted_load(warehouse, now)
    load_no = warehouse.last_load_no() + 1

    def append_table(table: Table) -> None:
        warehouse.append(table, incoming[table], load_no)

    map_concurrently(warehouse.spark, append_table, DIMENSIONS)
    if should_stop and should_stop():
        raise LoadStopped(f"load {load_no} stopped after writing the dimensions")
    append_table(FACT)
    insert_counts = log_latest_load(warehouse, now)
    logger.info("load %d into %s appended %s", load_no, warehouse.root, insert_counts)
    return insert_counts


def get_expected_insert_counts(
    postings: DataFrame, fact: DataFrame, companies: DataFrame
) -> InsertCounts:
    """Return the row counts ``load_batch`` would insert, given the stored ``fact`` and ``companies``."""
    keys = postings.select("row_seq", "job_id", "company_id")
    new_key_dfs = (
        star.deduplicate_postings(keys).join(fact, "job_id", "left_anti"),
        keys.select("company_id")
        .dropna()
        .distinct()
        .join(companies, "company_id", "left_anti"),
    )
    job_count, company_count = map_concurrently(
        postings.sparkSession, lambda df: df.count(), new_key_dfs
    )
    return dict.fromkeys(ZERO_INSERT_COUNTS, job_count) | {
        DIM_COMPANY.name: company_count if job_count else 0
    }


def _load(
    stage_fn: Callable[[Batch, Star], Star | None],
    batch: Batch,
    warehouse: Warehouse,
    now: datetime | None,
    should_stop: Callable[[], bool] | None = None,
) -> InsertCounts:
    """Append the rows staged by ``stage_fn``, which returns None if there are no new jobs."""
    warehouse.create_tables()
    with scratch_scope(warehouse.spark):
        if (staged := stage_fn(batch, warehouse.star())) is not None:
            return append_star(staged, warehouse, now, should_stop)
    log_interrupted_load(warehouse, now)
    logger.info("the batch has no job that %s lacks", warehouse.root)
    return dict(ZERO_INSERT_COUNTS)


def _stage_batch(batch: Batch, stored: Star, initial: bool) -> Star | None:
    next_key = _get_max_surrogate_key(stored) + 1
    companies = _get_new_companies(batch, stored)
    if initial:
        staged = star.stage_star_with_all_postings(
            star.number_postings(batch, next_key), companies, stored.fact
        )
    else:
        staged = star.stage_star(
            star.number_jobs(batch, star.JOB_INPUTS, next_key, stored.fact), companies
        )
    return None if staged.fact.isEmpty() else staged


def _stage_drops(batch: Batch, stored: Star) -> Star | None:
    keys = batch.postings.filter("job_id IS NOT NULL").select(
        "job_id", "drop_date", "row_seq", "company_id"
    )
    daily_jobs = first_per_key(keys, ["job_id", "drop_date"]).filter(
        "company_id IS NOT NULL"
    )
    earliest_postings = first_per_key(daily_jobs, ["job_id"], "drop_date")
    new_jobs = materialize(earliest_postings.join(stored.fact, "job_id", "left_anti"))
    if new_jobs.isEmpty():
        return None

    surrogate_keys = number_rows(
        new_jobs.select("row_seq"), "row_no", start=_get_max_surrogate_key(stored) + 1
    )
    postings = star.clean_postings(batch.postings).select("row_seq", *star.JOB_INPUTS)
    # Deduplicate in case the same drop was delivered twice.
    jobs = postings.join(surrogate_keys, "row_seq").distinct()

    # Small enough to broadcast: at most one row per calendar day.
    drops_with_new_jobs = broadcast(new_jobs.select("drop_date").distinct())
    eligible_postings = batch.postings.join(
        drops_with_new_jobs, "drop_date", "left_semi"
    )
    ordered_batch = replace(
        batch,
        postings=eligible_postings.withColumn(
            "row_seq", struct("drop_date", "row_seq")
        ),
    )
    return star.stage_star(jobs, _get_new_companies(ordered_batch, stored))


def _get_new_companies(batch: Batch, stored: Star) -> DataFrame:
    return star.dim_company(batch).join(
        stored.companies.hint("merge"), "company_id", "left_anti"
    )


def _get_max_surrogate_key(stored: Star) -> int:
    """Return the maximum salary or date key across all tables, including orphaned foreign keys."""
    keys = stack(
        [
            stored.fact.selectExpr("greatest(salary_id, date_id) AS key"),
            stored.salaries.selectExpr("salary_id AS key"),
            stored.dates.selectExpr("date_id AS key"),
        ]
    )
    return keys.selectExpr("coalesce(max(key), 0)").first()[0]

"""Audit logging of per-table insert counts, with monitoring and reconciliation reports."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from starmart.functions.dates import calendar_date, parse_timestamp
from starmart.functions.messages import append_message, reported_rows, reported_table
from starmart.functions.numbers import fill_zero
from starmart.operators.series import fill_calendar_gaps
from starmart.operators.shaping import create_local_dataframe, stack
from starmart.plans.star import row_counts
from starmart.schemas import (
    BIGINT,
    ETL_LOG,
    FACT,
    STAR_TABLES,
    STRING,
    Star,
    build_schema,
)
from starmart.sources.warehouse import Warehouse

# Timestamp format and action label used in audit entries.
TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
APPEND_ACTION = "INSERT"

InsertCounts = Mapping[str, int]


def build_audit_entries(
    insert_counts: InsertCounts, audit_log: DataFrame, now: datetime
) -> DataFrame:
    """Build an entry for each table with inserts, continuing the ids of ``audit_log`` in table order."""
    loaded_tables = [
        table.name for table in STAR_TABLES if insert_counts.get(table.name, 0) > 0
    ]
    entries = create_local_dataframe(
        audit_log.sparkSession,
        [
            (id_offset, name, insert_counts[name])
            for id_offset, name in enumerate(loaded_tables, start=1)
        ],
        build_schema(place=BIGINT, table_name=STRING, rows=BIGINT),
    )
    last_id = audit_log.selectExpr("coalesce(max(log_id), 0)").scalar()
    return entries.select(
        (last_id + col("place")).alias("log_id"),
        lit(now.strftime(TIME_FORMAT)).alias("logged_at"),
        "table_name",
        lit(APPEND_ACTION).alias("log_action"),
        append_message("rows", "table_name").alias("description"),
    )


def log_insert_counts(
    warehouse: Warehouse,
    insert_counts: InsertCounts,
    load_no: int,
    now: datetime | None = None,
) -> None:
    """Append a load's entries to the audit log, timestamped with ``now`` or the current local time."""
    if any(insert_counts.values()):
        entries = build_audit_entries(
            insert_counts, warehouse.read(ETL_LOG), now or datetime.now()
        )
        warehouse.append(ETL_LOG, entries.coalesce(1), load_no)


def log_latest_load(warehouse: Warehouse, now: datetime | None = None) -> InsertCounts:
    """Log and return the latest load's insert counts, computed from its data files."""
    load_no = warehouse.last_load_no()
    appended = Star(
        *(warehouse.read(table, from_load=load_no) for table in STAR_TABLES)
    )
    insert_counts = dict(row_counts(appended, "rows").collect())
    log_insert_counts(warehouse, insert_counts, load_no, now)
    return insert_counts


def log_interrupted_load(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Backfill the latest load's audit entries if it was interrupted before writing them."""
    load_no = warehouse.last_load_no()
    if load_no and not warehouse.read(ETL_LOG, from_load=load_no).inputFiles():
        log_latest_load(warehouse, now)


def load_monitor(audit_log: DataFrame) -> DataFrame:
    """Return one row with the entry count and total logged inserts. ``audit_log`` may be a stream."""
    return audit_log.agg(
        count("*").alias("log_entries"),
        fill_zero(F.sum(reported_rows("description"))).alias("rows_inserted"),
    )


def _parse_append_messages(audit_log: DataFrame) -> DataFrame:
    return audit_log.select(
        "logged_at",
        "description",
        reported_table("description").alias("table_name"),
        reported_rows("description").alias("rows"),
    ).filter("rows IS NOT NULL")


def log_reconciliation(star: Star, audit_log: DataFrame) -> DataFrame:
    """Reconcile each table's actual row count against the inserts recorded in the audit log.

    Missing entries show up as positive ``unlogged_rows``. ``repeated_entries`` counts duplicates of
    an earlier entry (same timestamp and message), which lower ``unlogged_rows``.
    """
    messages = _parse_append_messages(audit_log)
    message_counts = messages.groupBy(messages.columns).agg(count("*").alias("entries"))
    return (
        stack([row_counts(star, "stored_rows"), message_counts])
        .groupBy("table_name")
        .agg(
            expr("max(stored_rows) AS stored_rows"),
            expr("coalesce(sum(entries), 0) AS append_entries"),
            expr("coalesce(sum(entries * rows), 0) AS logged_rows"),
            expr("coalesce(sum(entries - 1), 0) AS repeated_entries"),
        )
        .filter("stored_rows IS NOT NULL")
        .selectExpr("*", "stored_rows - logged_rows AS unlogged_rows")
    )


def daily_load_volume(audit_log: DataFrame) -> DataFrame:
    """Return jobs loaded per calendar day, with the prior 7-day average and a missed-load flag."""
    daily = (
        _parse_append_messages(audit_log)
        .groupBy(calendar_date(parse_timestamp("logged_at")).alias("load_date"))
        .agg(
            expr("count(*) AS append_entries"),
            expr(f"sum(rows) FILTER (WHERE table_name = '{FACT.name}') AS jobs_loaded"),
        )
        .filter("load_date IS NOT NULL")
    )
    # An unpartitioned window is safe here: it has one row per calendar day, regardless of log size.
    prior_week = Window.orderBy("load_date").rowsBetween(-7, -1)
    return (
        fill_calendar_gaps(daily, "load_date", "day")
        .fillna(0)
        .selectExpr("*", "append_entries = 0 AS missed")
        .withColumn("prior_week_mean", avg("jobs_loaded").over(prior_week))
    )

"""Streaming aggregations over the audit log. Read the results with ``read_table(spark, folder)``."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, floor, lit
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import parse_timestamp, seconds_since_epoch
from starmart.functions.messages import reported_rows
from starmart.functions.numbers import fill_zero
from starmart.plans.audit import load_monitor
from starmart.streaming.sinks import LiveTable, start_stream

MONITOR_INTERVAL = "10 seconds"
RUN_GAP_SECONDS = 30 * 60


def live_load_monitor(
    log: DataFrame, folder: str, every: str | None = MONITOR_INTERVAL
) -> StreamingQuery:
    """Keep the ``load_monitor`` metrics up to date. The streaming state is a single row."""
    table = LiveTable(log.sparkSession, folder)
    return start_stream(load_monitor(log), folder, table.publish, every, "complete")


def live_load_runs(
    log: DataFrame,
    folder: str,
    every: str | None = None,
    gap_seconds: int = RUN_GAP_SECONDS,
) -> StreamingQuery:
    """Sessionize the log into a table of load runs: entries at most ``gap_seconds`` apart share a run.

    New entries are pre-aggregated into time buckets of that length, which cannot span two runs, and
    then merged with the existing runs. Both grow with elapsed time rather than entry count, so no
    watermark is needed: an entry is counted, and may merge two runs, however late it arrives.
    """
    table = LiveTable(log.sparkSession, folder)

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        bucket = floor(seconds_since_epoch("run_start") / gap_seconds)
        table.fold(
            _merge_runs_by(entries, bucket),
            batch_id,
            partial(_sessionize_runs, gap_seconds=gap_seconds),
        )

    event_time = parse_timestamp("logged_at")
    single_entry_runs = log.select(
        event_time.alias("run_start"),
        event_time.alias("run_end"),
        lit(1).alias("log_entries"),
        fill_zero(reported_rows("description")).alias("rows_inserted"),
    )
    return start_stream(
        single_entry_runs.filter("run_start IS NOT NULL"), folder, process_batch, every
    )


def _sessionize_runs(runs: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge runs that overlap or are at most ``gap_seconds`` apart."""
    window = Window.orderBy("run_start")
    latest_end = F.max("run_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = seconds_since_epoch("run_start") - seconds_since_epoch(latest_end)
    flagged_runs = runs.withColumn("after_pause", gap > gap_seconds)
    return _merge_runs_by(flagged_runs, count_if("after_pause").over(window))


def _merge_runs_by(runs: DataFrame, group_key: Column) -> DataFrame:
    return (
        runs.withColumn("group", group_key)
        .groupBy("group")
        .agg(
            expr("min(run_start) AS run_start"),
            expr("max(run_end) AS run_end"),
            expr("sum(log_entries) AS log_entries"),
            expr("sum(rows_inserted) AS rows_inserted"),
        )
        .drop("group")
    )

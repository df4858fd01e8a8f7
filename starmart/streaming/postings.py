"""Streaming aggregations over raw postings.

Both queries keep one small state row per job and never expire it, because a job can be redelivered
at any time. ``build_session`` selects the RocksDB state store, which keeps that state off the heap.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import epoch_date
from starmart.functions.numbers import is_set, to_integer
from starmart.schemas import BIGINT, DATE, build_schema
from starmart.streaming.sinks import LiveTable, UpsertTable, start_stream

LATE_AFTER_DAYS = 7
LISTING_COLUMNS = ("company_id", "listed_time", "drop_date", "remote_allowed")
JOB_COUNTS = build_schema(
    job_id=BIGINT,
    readings=BIGINT,
    latest_views=BIGINT,
    latest_applies=BIGINT,
    latest_drop_date=DATE,
    views_gained=BIGINT,
)


def live_daily_listings(
    postings: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a ``LiveTable`` of new, late and remote job counts per listing date.

    Only a job's first posting is counted, and a late-arriving one updates its original listing date.
    A job is new in the micro-batch where its earliest and latest arrival timestamps are equal.
    """
    jobs = (
        postings.filter("job_id IS NOT NULL")
        .withColumn("arrival", current_timestamp())
        .groupBy("job_id")
        .agg(
            expr("min(arrival) = max(arrival) AS is_new"),
            *(expr(f"min_by({name}, row_seq) AS {name}") for name in LISTING_COLUMNS),
        )
    )
    table = LiveTable(postings.sparkSession, folder)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        daily_counts = (
            updates.filter("is_new AND company_id IS NOT NULL")
            .withColumn("listed_date", epoch_date("listed_time"))
            .groupBy("listed_date")
            .agg(
                expr("count(*) AS new_jobs"),
                expr(
                    f"count_if(datediff(drop_date, listed_date) > {LATE_AFTER_DAYS}) AS late_jobs"
                ),
                count_if(is_set("remote_allowed")).alias("remote_jobs"),
            )
        )
        table.add_up(daily_counts, batch_id, "listed_date")

    return start_stream(jobs, folder, process_batch, every, "update")


def job_counts_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table that ``live_job_counts`` maintains in ``folder``."""
    return UpsertTable(spark, folder, JOB_COUNTS, key="job_id", revision="readings")


def live_job_counts(
    postings: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per job with its latest counts and the views gained since its first reading.

    A reading is a posting with a parseable view count. Readings are ordered by ``row_seq``, not arrival
    time. Each micro-batch upserts only the jobs that have new readings.
    """
    counts = (
        postings.withColumns({name: to_integer(name) for name in ("views", "applies")})
        .dropna(subset=["job_id", "views"])
        .groupBy("job_id")
        .agg(
            expr("count(*) AS readings"),
            expr("max_by(views, row_seq) AS latest_views"),
            expr("max_by(applies, row_seq) AS latest_applies"),
            expr("max_by(drop_date, row_seq) AS latest_drop_date"),
            expr("max_by(views, row_seq) - min_by(views, row_seq) AS views_gained"),
        )
    )
    table = job_counts_table(postings.sparkSession, folder)
    return start_stream(
        counts,
        folder,
        lambda updates, _batch_id: table.upsert(updates),
        every,
        "update",
    )

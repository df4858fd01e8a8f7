"""Incremental reports over the fact table. Read the results with ``read_table(spark, folder)``.

Each runs the batch report on the new rows only and merges the result into the published report, so the
cost of a micro-batch scales with its own size rather than that of the fact table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.ranking import top_k_rows
from starmart.plans.reports import TOP_JOBS, aggregate_activity_by, top_apply_rates
from starmart.streaming.sinks import LiveTable, start_stream

# Dimensions are reread for each micro-batch, since a load appends to them just before the fact table.
DimensionReader = Callable[[], DataFrame]


def live_industry_activity(
    fact: DataFrame, folder: str, companies: DimensionReader, every: str | None = None
) -> StreamingQuery:
    """Maintain running totals of jobs, views and applications per industry."""
    table = LiveTable(fact.sparkSession, folder)

    def process_batch(jobs: DataFrame, batch_id: int) -> None:
        table.add_up(
            aggregate_activity_by("industry", jobs, companies()), batch_id, "industry"
        )

    return start_stream(
        fact.select("company_id", "views", "applies"), folder, process_batch, every
    )


def live_top_apply_rates(
    fact: DataFrame,
    folder: str,
    salaries: DimensionReader,
    every: str | None = None,
    k: int = TOP_JOBS,
) -> StreamingQuery:
    """Maintain the top ``k`` jobs by apply rate, with their ``rate_rank``."""
    table = LiveTable(fact.sparkSession, folder)

    def rank_top_jobs(candidates: DataFrame) -> DataFrame:
        return top_k_rows(candidates, "apply_rate", "job_id", k, rank="rate_rank")

    def process_batch(jobs: DataFrame, batch_id: int) -> None:
        null_rank = lit(None).cast("int").alias("rate_rank")
        top_jobs = top_apply_rates(jobs, salaries(), k)
        table.fold(
            top_jobs.select("job_id", null_rank, *top_jobs.columns[1:]),
            batch_id,
            rank_top_jobs,
        )

    return start_stream(
        fact.select("job_id", "salary_id", "apply_rate"), folder, process_batch, every
    )

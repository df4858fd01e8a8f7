"""Replay a stored table through a streaming job, for backfills or testing."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions import ColumnOrName, as_column
from starmart.functions.dates import seconds_since_epoch
from starmart.operators.joins import estimated_bytes
from starmart.session import capped_setting
from starmart.sources.archive import unpack_files
from starmart.storage import create_scratch_folder, stream_parquet

NUM_REPLAY_BATCHES = 3
BYTES_PER_PARTITION = 16 * 1024 * 1024


def split_into_batches(
    df: DataFrame, order_by: ColumnOrName, num_batches: int
) -> Iterator[DataFrame]:
    """Yield up to ``num_batches`` batches that evenly divide the range of the integer column ``order_by``.

    The inclusive upper bound of batch ``n`` is ``min_value + (max_value - min_value) * n // num_batches``.
    """
    order_by = as_column(order_by)
    min_value, max_value = (
        value or 0 for value in df.select(F.min(order_by), F.max(order_by)).first()
    )
    for bound in sorted(
        {
            min_value + (max_value - min_value) * n // num_batches
            for n in range(1, num_batches)
        }
    ):
        yield df.filter(order_by <= bound)
        df = df.filter(order_by > bound)
    yield df


def replay(
    df: DataFrame,
    order_by: ColumnOrName,
    start_job: Callable[[DataFrame, str], StreamingQuery],
    num_batches: int = NUM_REPLAY_BATCHES,
) -> str:
    """Replay ``df`` through a job as batches of Parquet files and return the job's output folder.

    ``start_job`` receives the stream and that folder, and its query must stop once it has caught up. It is
    restarted for each batch, so every run after the first resumes from the checkpoint.
    """
    spark = df.sparkSession
    root = create_scratch_folder(spark, "replay")
    inbox, folder = f"{root}/inbox", f"{root}/job"
    # Spark never coalesces streaming state partitions, so avoid over-partitioning a small table.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes(df) // BYTES_PER_PARTITION,
    )
    for batch in split_into_batches(df, order_by, num_batches):
        batch.write.mode("append").parquet(inbox)
        with capped_setting(spark, "spark.sql.shuffle.partitions", num_partitions):
            start_job(
                stream_parquet(spark, df.schema, inbox), folder
            ).awaitTermination()
    return folder


def replay_files(
    archive: DataFrame,
    root: str,
    start_job: Callable[[], StreamingQuery],
    num_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Unpack archived files under ``root`` in batches ordered by ``arrived_at``, running a job after each."""
    for batch in split_into_batches(
        archive, seconds_since_epoch("arrived_at"), num_batches
    ):
        unpack_files(batch, root)
        start_job().awaitTermination()

"""Helpers for starting streaming queries, and the sink tables they write to."""

from collections.abc import Callable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart.operators.dedup import last_per_key
from starmart.operators.joins import estimated_bytes
from starmart.storage import VersionedFolder, read_parquet, scratch_scope

BATCH_SUFFIX = "-batch"
# Retain a few older versions for readers that are still using them.
RETAINED_VERSIONS = 5
BASE_SUFFIX = "-base"
MAX_DELTAS = 200


def start_stream(
    df: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``on_batch``, which must be idempotent across retries."""

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(df.sparkSession):
            on_batch(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(run_batch)
        .start()
    )


def start_polling(
    spark: SparkSession, folder: str, poll: Callable[[], None], every: str | None
) -> StreamingQuery:
    """Start a query that calls ``poll`` on each trigger. The callback tracks its own progress.

    Use this for folders where Spark's file source would skip some paths because of their names.
    """
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start_stream(ticks, folder, lambda _tick, _batch_id: poll(), every)


class UpsertTable:
    """A large merge-on-read Parquet table that returns the row with the highest ``revision`` per ``key``.

    An upsert writes only the changed rows, as a delta. Deltas are compacted into a new base once they
    outgrow the base or exceed ``MAX_DELTAS``, which keeps write amplification bounded.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        revision: str,
    ):
        self.schema = schema
        self.key = key
        self.revision = revision
        self._folder = VersionedFolder(spark, folder)

    def read(self) -> DataFrame:
        base, deltas = self._live_versions()
        df = self._rows(base + deltas)
        return last_per_key(df, [self.key], self.revision) if deltas else df

    def upsert(self, df: DataFrame) -> None:
        """Insert or update the rows of ``df``, whose keys must be unique. This operation is idempotent."""
        self._publish(df, "" if self._folder.current() else BASE_SUFFIX)
        base, deltas = self._live_versions()
        base_bytes, delta_bytes = (
            estimated_bytes(self._rows(versions)) for versions in (base, deltas)
        )
        if len(deltas) > MAX_DELTAS or delta_bytes > base_bytes:
            self._folder.discard_own_versions(keep=base + deltas)
            self._publish(self.read(), BASE_SUFFIX)

    def _publish(self, df: DataFrame, suffix: str) -> None:
        with self._folder.publish(suffix) as version:
            df.select(self.schema.names).write.parquet(version)

    def _rows(self, versions: list[str]) -> DataFrame:
        return read_parquet(self._folder.spark, self.schema, *versions)

    def _live_versions(self) -> tuple[list[str], list[str]]:
        deltas = []
        for version in self._folder.versions():
            if version.endswith(BASE_SUFFIX):
                return [version], deltas
            deltas.append(version)
        return [], deltas


class LiveTable:
    """A small Parquet table that is overwritten after each micro-batch. Read it with ``read_table``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = VersionedFolder(spark, folder)

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Replace the contents of the table with ``df``."""
        with self._folder.publish(f"{BATCH_SUFFIX}{batch_id}") as version:
            df.write.parquet(version)
        self._folder.discard_own_versions(
            list(islice(self._folder.versions(), RETAINED_VERSIONS))
        )

    def fold(
        self,
        increment: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``combine`` to the union of the table and ``increment``, and publish the result.

        Reads the latest version from before ``batch_id``, so a retried batch is not double-counted.
        """
        previous_versions = (
            version
            for version in self._folder.versions()
            if int(version.rpartition(BATCH_SUFFIX)[2]) < batch_id
        )
        snapshot = read_parquet(
            increment.sparkSession, increment.schema, *islice(previous_versions, 1)
        )
        self.publish(combine(increment.unionByName(snapshot)), batch_id)

    def add_up(self, increment: DataFrame, batch_id: int, key: str) -> None:
        """Merge ``increment`` into the table with ``fold``, grouping by ``key`` and summing the other columns."""
        sum_columns = [name for name in increment.columns if name != key]
        self.fold(
            increment,
            batch_id,
            lambda df: df.groupBy(key).sum(*sum_columns).toDF(key, *sum_columns),
        )

"""Prefix sums and consecutive row numbers that avoid sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    try_add,
    when,
)

from starmart.functions.numbers import fill_zero
from starmart.storage import materialize

# Shifting unique 64-bit positions right by 16 bits gives buckets of at most 2**16 rows. Shifting by
# 40 gives at most 2**24 coarse buckets, each with at most 2**24 fine buckets. No window partition
# therefore exceeds 2**24 rows, regardless of the number or distribution of positions.
POSITION_BUCKET_SHIFTS = (40, 16)
# Chunk size for generating a run of consecutive numbers.
RUN_PIECE = 1 << 16


def with_prefix_sum(
    rows: DataFrame,
    name: str,
    weight_col: str,
    order_col: str,
    buckets: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with each group's exclusive prefix sum of ``weight_col`` by ``order_col``.

    ``order_col`` must be unique within a group. ``buckets`` split it into nested ranges, coarsest
    first, and must be non-decreasing in it. Rows are sorted only within their finest bucket; each
    bucket's offset is computed recursively from the much smaller table of bucket totals.
    """
    bucket_cols = [f"_bucket{depth}" for depth in range(len(buckets))]
    # Non-nullable buckets stop the optimizer from adding different null filters at each level,
    # so all levels compute their totals from one shared scan.
    bucketed = rows.withColumns(
        {
            bucket_col: fill_zero(bucket)
            for bucket_col, bucket in zip(bucket_cols, buckets)
        }
    )
    group_cols = []
    if by:
        bucketed = bucketed.withColumn("_group", struct(*by))
        group_cols = ["_group"]
    return _with_prefix_sum(
        bucketed, name, weight_col, group_cols, [*bucket_cols, order_col]
    ).drop(*group_cols, *bucket_cols)


def _with_prefix_sum(
    rows: DataFrame,
    name: str,
    weight_col: str,
    group_cols: list[str],
    level_cols: list[str],
) -> DataFrame:
    *parent_cols, order_col = level_cols
    partition_cols = [*group_cols, *parent_cols]
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = rows.withColumn(
        name, F.sum(weight_col).over(running_window) - col(weight_col)
    )
    if not parent_cols:
        return local_sums
    totals = rows.groupBy(*partition_cols).agg(F.sum(weight_col).alias(weight_col))
    offsets = _with_prefix_sum(totals, name, weight_col, group_cols, parent_cols)
    return (
        local_sums.join(
            offsets.drop(weight_col).withColumnRenamed(name, "_offset"),
            partition_cols,
            "left",
        )
        .withColumn(name, col(name) + col("_offset"))
        .drop("_offset")
    )


def number_rows(
    rows: DataFrame,
    name: str,
    order_col: str = "row_seq",
    *,
    start: int = 1,
    span: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with consecutive numbers from ``start``, ordered by ``order_col``.

    ``order_col`` must hold unique integers. If ``span`` names a column, each row reserves that many
    consecutive numbers and is assigned the first. If ``by`` is given, numbering restarts for each
    group. No sampling or partition ids are used, so a recomputed partition gets the same numbers.
    """
    buckets = [
        shiftright(col(order_col).cast("bigint"), bits)
        for bits in POSITION_BUCKET_SHIFTS
    ]
    with_span = rows.withColumn("_span", col(span) if span else lit(1))
    numbered = with_prefix_sum(with_span, name, "_span", order_col, buckets, by)
    return numbered.withColumn(name, col(name) + start).drop("_span")


def rank_rows(rows: DataFrame, name: str, order_col: str) -> DataFrame:
    """Add column ``name`` with a 1-based row number over a unique ``order_col`` of any sortable type.

    Values such as paths cannot be bucketed by bit shifts, so they are range-partitioned. Spark samples
    the range bounds, so each row's partition id is materialized to keep it stable on recomputation.
    """
    partitioned = materialize(
        rows.repartitionByRange(order_col).withColumn("_range", spark_partition_id())
    )
    ranked = with_prefix_sum(
        partitioned.withColumn("_span", lit(1)),
        name,
        "_span",
        order_col,
        [col("_range")],
    )
    return ranked.withColumn(name, col(name) + 1).drop("_range", "_span")


def expand_runs(
    rows: DataFrame,
    name: str,
    length_col: str,
    start_col: str | None = None,
    *,
    spread_by: str | None = None,
) -> DataFrame:
    """Explode each row into ``length_col`` rows, numbered in column ``name`` from ``start_col`` or 0.

    Rows whose length is null or below 1 are dropped. Runs are generated in chunks, so a long run is
    never fully held in memory. If ``spread_by`` names a column that varies across rows, the chunks are
    also repartitioned across all tasks. That shuffle is only worthwhile if ``has_long_runs`` is true.
    """
    start = (col(start_col) if start_col else lit(0)).cast("long")
    end = start + col(length_col) - 1
    chunk_offsets = when(
        col(length_col) > 0, sequence(lit(0), col(length_col) - 1, lit(RUN_PIECE))
    )
    # The lambda excludes this step from codegen, which would buffer all chunks of a row at once.
    chunk_starts = transform(chunk_offsets, lambda offset: start + offset)
    chunks = rows.withColumn("_piece", explode(chunk_starts))
    if spread_by:
        # Without an explicit partition count, AQE would coalesce the few chunks back into one task.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(num_partitions, "_piece", spread_by)
    numbers = sequence("_piece", least(end, try_add("_piece", lit(RUN_PIECE - 1))))
    return chunks.withColumn(name, explode(numbers)).drop("_piece")


def has_long_runs(rows: DataFrame, length_col: str) -> bool:
    """Return whether ``expand_runs`` would split any run into multiple chunks.

    On a stored table, Parquet statistics usually let Spark skip most of the scan.
    """
    return rows.filter(col(length_col) > RUN_PIECE).count() > 0

"""Assign indivisible groups to byte-balanced shards using Karmarkar-Karp differencing.

Each group starts as its own partial partition with a single non-empty part. The two partitions with the
largest spread are repeatedly merged, pairing the largest part with the smallest, until one remains
(Karmarkar and Karp, "The Differencing Method of Set Partitioning", 1982).

The algorithm is hierarchical, so no task has to load all groups. Groups are hashed into buckets, each
bucket is partitioned by differencing, and its parts become the indivisible *bundles* of the next level,
until the remaining items fit in one task. One bucket per level is left unbundled, so the final level has
small items available to balance the large ones.
"""

import heapq
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from starmart.llm.texts import passthrough_columns, text_bytes, text_digest
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import expand_runs, has_long_runs, with_prefix_sum
from starmart.storage import settle

BUCKET_GROUPS = 2_048
# Slots are numbered within hash ranges at two levels: 2**8 coarse ranges and 2**20 fine ranges.
SLOT_RANGE_SHIFTS = (56, 44)


def largest_differencing(sizes: Sequence[int], n_parts: int) -> np.ndarray:
    """Return the part index assigned to each item. Part 0 is the largest, and ties are broken by item order."""
    empty_part = (0, -1)
    # A partition lists (total size, representative item) for each non-empty part, largest first.
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        descending = first + [empty_part] * (n_parts - len(first))
        ascending = [empty_part] * (n_parts - len(second)) + second[::-1]
        combined = []
        for (total, member), (other_total, other_member) in zip(descending, ascending):
            if min(member, other_member) >= 0:
                merges.append((min(member, other_member), max(member, other_member)))
            if max(member, other_member) >= 0:
                combined.append((total + other_total, max(member, other_member)))
        combined.sort(reverse=True)
        min_total = combined[-1][0] if len(combined) == n_parts else 0
        heapq.heappush(heap, (min_total - combined[0][0], tiebreaker, combined))

    assignments = np.zeros(len(sizes), np.int32)
    for part, (_, member) in enumerate(heap[0][2] if heap else []):
        assignments[member] = part
    for member, representative in reversed(merges):
        assignments[member] = assignments[representative]
    return assignments


def balance_groups(
    groups: DataFrame, n_shards: int, bucket_groups: int = BUCKET_GROUPS
) -> DataFrame:
    """Return ``key`` and ``shard`` for each group. ``groups`` must have a unique binary ``key`` and a ``size``."""
    if n_shards < 1:
        raise ValueError("shards must be positive")
    bucket_groups = max(bucket_groups, 8 * n_shards)
    return _assign_items_to_shards(
        settle(groups.select("key", "size")), [], n_shards, bucket_groups
    )


def _assign_items_to_shards(
    items: DataFrame, unbundled: list[DataFrame], n_shards: int, items_per_bucket: int
) -> DataFrame:
    """Recursively assign shards to this level's items and the ``unbundled`` items from earlier levels."""
    n_buckets = items.count() // items_per_bucket
    if n_buckets < 2:
        remaining_items = reduce(DataFrame.union, unbundled, items).withColumn(
            "bucket", lit(0).cast("long")
        )
        return _difference_buckets(remaining_items, n_shards).select(
            "key", col("part").alias("shard")
        )

    bucketed = items.withColumn("bucket", pmod(xxhash64("key"), lit(n_buckets)))
    bundle_key = concat_ws(
        "/", lit("bundle"), lit(len(unbundled)), "bucket", "part"
    ).cast("binary")
    bundled = _difference_buckets(bucketed.filter("bucket > 0"), n_shards).withColumn(
        "bundle", bundle_key
    )
    bundles = settle(
        bundled.groupBy(col("bundle").alias("key")).agg(F.sum("size").alias("size"))
    )
    assignments = _assign_items_to_shards(
        bundles,
        [*unbundled, bucketed.filter("bucket = 0").drop("bucket")],
        n_shards,
        items_per_bucket,
    )
    members = bundled.selectExpr("key AS member", "bundle AS key")
    return assignments.join(members, "key", "left").selectExpr(
        "coalesce(member, key) AS key", "shard"
    )


def _difference_buckets(items: DataFrame, n_parts: int) -> DataFrame:
    def assign_parts(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("key")
        return bucket.append_column(
            "part", [largest_differencing(bucket["size"].to_pylist(), n_parts)]
        )

    schema = "key binary, size long, bucket long, part int"
    return settle(items.groupBy("bucket").applyInArrow(assign_parts, schema))


def assign_shards(
    docs: DataFrame, n_shards: int, bucket_groups: int = BUCKET_GROUPS
) -> DataFrame:
    """Assign rows to shards of nearly equal byte size, keeping identical texts in the same shard.

    Reads ``doc_id`` and ``text``. For each row, returns ``doc_id``, ``size`` (the text's UTF-8 byte length plus
    one for a separator), ``text_crc32``, ``shard`` and ``slot`` (a contiguous zero-based index within the
    shard, in deterministic pseudorandom order). Null text is treated as empty, with size 1 and checksum 0.
    Duplicate rows get consecutive slots. A group larger than the average shard size gets its own shard. If
    there are fewer groups than shards, the trailing shards are empty.
    """
    row_counts = settle(
        docs.groupBy(
            "doc_id", _group_key(), _row_size(), crc32(text_bytes()).alias("text_crc32")
        ).count()
    )
    groups = row_counts.groupBy("key").agg(expr("sum(size * count) AS size"))
    sharded = lookup_join(
        row_counts,
        balance_groups(groups, n_shards, bucket_groups),
        "key",
        spread_by="doc_id",
    )
    sharded = settle(
        sharded.withColumn(
            "order", struct(xxhash64("doc_id", "key").alias("hash"), "doc_id")
        )
    )
    hash_ranges = [shiftright("order.hash", bits) for bits in SLOT_RANGE_SHIFTS]
    with_first_slot = with_prefix_sum(
        sharded, "first_slot", "count", "order", hash_ranges, by=["shard"]
    )
    spread_by = "shard" if has_long_runs(row_counts, "count") else None
    with_slots = expand_runs(
        with_first_slot, "slot", "count", "first_slot", spread_by=spread_by
    )
    return with_slots.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write the rows as Parquet, partitioned by ``shard``, to ``path``, which must not already exist.

    Shard assignments match ``assign_shards``. An existing ``shard`` column is replaced.
    """
    groups = docs.groupBy(_group_key()).agg(F.sum(_row_size()).alias("size"))
    rows = docs.select(
        _group_key(),
        "doc_id",
        struct(*passthrough_columns(docs.columns, ["shard"])).alias("row"),
    )
    sharded = lookup_join(
        rows, balance_groups(groups, n_shards), "key", spread_by="doc_id"
    )
    sharded.select("row.*", "shard").hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _group_key() -> Column:
    return text_digest().alias("key")


def _row_size() -> Column:
    return (length(text_bytes()).cast("long") + 1).alias("size")

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from starmart.llm import queries
from starmart.llm.sharding import assign_shards, largest_differencing, write_shards
from starmart.operators import numbering
from tests.compare import assert_rows, in_order
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns


def validate_and_get_shard_sizes(assignments):
    """Assert that slots are contiguous and identical texts share a shard, then return sorted shard sizes in bytes."""
    rows_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in assignments:
        rows_by_shard[row.shard].append(row)
        shards_by_text[row["size"], row.text_crc32].add(row.shard)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())
    return sorted(sum(row["size"] for row in rows) for rows in rows_by_shard.values())


@settings(deadline=None, database=None)
@given(sizes=st.lists(st.integers(1, 1_000), min_size=1, max_size=40))
def test_two_way_partition_imbalance_matches_repeated_differencing(sizes):
    totals = np.bincount(largest_differencing(sizes, 2), sizes, 2)
    remaining = sorted(sizes)
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    assert totals[0] - totals[1] == remaining[0]


def test_three_way_partition_matches_textbook_example():
    sizes = [8, 7, 6, 5, 4]
    assert np.bincount(largest_differencing(sizes, 3), sizes).tolist() == [11, 11, 8]


def test_multi_level_sharding_isolates_hot_key_and_balances_other_shards(spark):
    rng = random.Random(5)
    rows = [(i, f"{i}é" + "x" * int(rng.lognormvariate(4, 1))) for i in range(2_000)]
    rows += [(3_000 + i % 7, "hot " * 25) for i in range(1_000)]
    rows += [(5_000, "y" * 30_000), *EDGE_CASE_ROWS]
    assignments = assign_shards(
        with_clashing_columns(documents(spark, rows)), 6, bucket_groups=50
    ).collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(data) + 1, crc32(data)) for doc_id, data in encoded_rows]
    assert in_order(row[:3] for row in assignments) == in_order(expected)
    *other_sizes, hot_shard_size = validate_and_get_shard_sizes(assignments)
    assert (
        hot_shard_size == 101 * 1_000
        and other_sizes[-1] - other_sizes[0] < 0.002 * other_sizes[0]
    )


def test_slots_for_heavily_duplicated_row_are_assigned_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(numbering, "RUN_PIECE", 20)
    rows = [(None, "hot")] * 601 + [(1, "a"), (2, "bc")]
    assignments = (
        assign_shards(documents(spark, rows), 2)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert validate_and_get_shard_sizes(assignments) == [5, 4 * 601]
    assert len({row.task for row in assignments if row.doc_id is None}) > 4


def test_written_shards_contain_every_row_exactly_once(spark, tmp_path):
    write_shards(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)),
        16,
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert {row.shard for row in written_df.collect()} == {0, 1, 2, 3, 4}


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_shards_are_balanced_within_tolerance_on_sample_data(spark, sample_dir):
    sizes = validate_and_get_shard_sizes(
        queries.balanced_sharding(spark, sample_dir).collect()
    )
    assert len(sizes) == 16 and sizes[-1] < 1.001 * sizes[0]

"""Tests that files are ranked by path without moving all paths into a single partition."""

import pytest
from pyspark.errors import PySparkException

from starmart.operators import numbering
from starmart.sources import landing
from starmart.storage import materialize
from tests.builders import SMALL_LANDING, write_tree
from tests.compare import assert_rows


def test_paths_are_ranked_across_multiple_range_partitions(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    materialized = []
    monkeypatch.setattr(
        numbering,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    paths = [
        f"{folder}/{i}.csv"
        for i in range(300)
        for folder in ("day", "Day", "_é", "day 2")
    ]
    ranked_df = numbering.rank_rows(
        spark.createDataFrame(zip(paths), "path string"), "rank", "path"
    )
    assert_rows(ranked_df.select("rank", "path"), enumerate(sorted(paths), 1))
    assert (
        max(count for _, count in materialized[0].groupBy("_range").count().collect())
        < len(paths) / 3
    )


def test_extract_fails_when_file_count_overflows_position_bits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "RECORD_NUMBER_BITS", 62)
    root = write_tree(tmp_path / "landing", SMALL_LANDING)
    with pytest.raises(PySparkException, match="at most 1 files"):
        landing.extract_tree(spark, root, str(tmp_path / "staging"))

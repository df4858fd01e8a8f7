"""Tests that compare the operators with brute-force reference implementations in plain Python."""

import random
import statistics
from collections import Counter
from datetime import date
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from starmart.operators.clipping import clipped_means
from starmart.operators.components import connected_components
from starmart.operators.constraints import (
    foreign_key_violations,
    primary_key_violations,
)
from starmart.operators.dedup import first_per_key, last_per_key
from starmart.operators.joins import (
    fits_broadcast,
    compute_salt_counts,
    join_group_values,
    lookup_join,
)
from starmart.operators.numbering import (
    RUN_PIECE,
    expand_runs,
    has_long_runs,
    number_rows,
)
from starmart.operators.quantiles import box_stats, exact_quantiles, histogram
from starmart.operators.ranking import (
    heavy_hitters,
    filter_top_categories,
    top_per_group,
    top_k_rows,
)
from starmart.operators.series import fill_calendar_gaps
from starmart.operators.shaping import conform_columns
from starmart.operators.shares import category_share, normalize_by_max
from starmart.schemas import BIGINT, STRING, build_schema
from tests.builders import make_df
from tests.compare import assert_rows


@pytest.fixture(params=["broadcast", "shuffle"])
def join_strategy(request):
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")


def build_histogram(spark, groups: dict):
    rows = (
        (group, float(value)) for group, values in groups.items() for value in values
    )
    return histogram(
        make_df(spark, "group string, amount double", *rows, ("none", None)),
        ["group"],
        "amount",
    )


def test_conform_columns_orders_casts_fills_and_drops(spark):
    df = make_df(spark, "extra string, b int, a string", ("x", 1, "y"))
    conformed_df = conform_columns(df, build_schema(a=STRING, b=BIGINT, c=STRING))
    assert conformed_df.dtypes == [("a", "string"), ("b", "bigint"), ("c", "string")]
    assert_rows(conformed_df, [("y", 1, None)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join_semantics(spark, join_strategy, how):
    rows = [(row_id, [1, None, row_id % 50][row_id % 3]) for row_id in range(9_000)]
    lookup_rows = [
        (1, "first"),
        (1, "second"),
        (None, "never"),
        *((key, "one") for key in range(2, 40)),
    ]
    expected = [
        (key, row_id, value)
        for row_id, key in rows
        for value in [v for k, v in lookup_rows if k == key and k is not None]
        or [None] * (how == "left")
    ]
    left_df = make_df(spark, "row int, key int", *rows)
    right_df = make_df(spark, "key int, value string", *lookup_rows)
    assert_rows(lookup_join(left_df, right_df, "key", how, spread_by="row"), expected)


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, no_broadcast, settings, hot_key
):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(200_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(200_000).groupBy(col("id").alias("key")).count()
    assert not fits_broadcast(lookup_df)
    joined_df = lookup_join(skewed_df, lookup_df, "key", "left", spread_by="id")
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
        F.count("*").alias("rows"), F.sum("count")
    )
    assert (
        max(partition.rows for partition in partition_sizes_df.collect()) < 200_000 / 4
    )


def test_salt_counts_scale_with_key_frequency_in_each_column(spark):
    df = spark.range(4_000_000).selectExpr(
        "id", "if(id % 4 = 0, -1, id % 400) AS key", "id % 2 AS other"
    )
    salt_counts = compute_salt_counts(df, ["id", "key", "other"])
    assert [len(hot_keys) for hot_keys in salt_counts.values()] == [0, 301, 2]
    *other_counts, max_count = sorted(salt_counts["key"].values())
    assert 1 < min(other_counts) and max(other_counts) < max_count / 20


def test_salted_join_matches_keys_of_different_types(spark, no_broadcast):
    df = spark.range(40_000).selectExpr("id", "struct(id & 3 AS part) AS key")
    lookup_df = make_df(
        spark, "key struct<part: int>", ({"part": 1},), ({"part": None},)
    )
    assert lookup_join(df, lookup_df, "key", spread_by="id").count() == 10_000
    assert (
        lookup_join(df, lookup_df, "key", "left_anti", spread_by="id").count() == 30_000
    )


def test_join_group_values_is_null_safe(spark, join_strategy):
    rows = [(None, None, 1), (None, None, 2), ("x", -0.0, 3), ("x", 0.0, 4)]
    df = make_df(spark, "a string, b double, row int", *rows)
    joined_df = join_group_values(
        df, df.groupBy("a", "b").count(), ["a", "b"], spread_by="row"
    )
    assert_rows(joined_df.select("row", "count"), [(1, 2), (2, 2), (3, 2), (4, 2)])


def test_first_and_last_per_key_preserve_nulls(spark):
    rows = [(1, 9, "late"), (1, 2, None), (None, 5, "a"), (None, 7, None)]
    df = make_df(spark, "key int, row_seq int, value string", *rows)
    assert_rows(first_per_key(df, ["key"]), [(1, 2, None), (None, 5, "a")])
    assert_rows(last_per_key(df, ["key"]), [(1, 9, "late"), (None, 7, None)])


def generate_sparse_and_boundary_positions() -> list[int]:
    boundaries = (-(2**63) + 5, -(2**40), 0, 2**16, 2**17, 2**40, 2**63 - 5)
    sparse = (random.Random(seed).randrange(-(2**63), 2**63) for seed in range(100))
    return sorted(
        {
            *sparse,
            *(boundary + offset for boundary in boundaries for offset in range(-5, 5)),
        }
    )


def test_row_numbers_are_consecutive_across_buckets(spark, join_strategy):
    rows = [
        (position, position % 3 + 1)
        for position in generate_sparse_and_boundary_positions()
    ]
    shuffled_df = make_df(spark, "row_seq bigint, copies int", *rows).repartition(5)
    start_numbers = accumulate((copies for _, copies in rows), initial=100)
    numbered_df = number_rows(shuffled_df, "number", start=100, span="copies")
    assert_rows(numbered_df, [(*row, start) for row, start in zip(rows, start_numbers)])


def test_row_numbers_restart_for_each_group(spark):
    positions = generate_sparse_and_boundary_positions()
    groups = {None: positions[::2], "b": positions[1::2]}
    expected = [
        (group, seq, number)
        for group, seqs in groups.items()
        for number, seq in enumerate(seqs, 1)
    ]
    df = make_df(spark, "group string, row_seq bigint", *(row[:2] for row in expected))
    assert_rows(number_rows(df, "number", by=["group"]), expected)


def test_top_k_rows_sorts_nulls_last_and_breaks_ties(spark):
    df = make_df(
        spark,
        "id int, score double",
        (1, None),
        (4, 2.0),
        (3, 2.0),
        (2, -1.0),
        (0, None),
    )
    ranked_rows = top_k_rows(df, "score", "id", 4, rank="place").collect()
    assert [(row.place, row.id) for row in ranked_rows] == [
        (1, 3),
        (2, 4),
        (3, 2),
        (4, 0),
    ]


def test_top_per_group_is_exact_for_skewed_groups(spark):
    rows = [("hot" if i % 50 else None, i, i * 7919 % 101) for i in range(3_000)] + [
        ("tiny", 0, 0)
    ]
    expected = [
        (*row, rank)
        for group in ("hot", None, "tiny")
        for rank, row in enumerate(
            sorted((r for r in rows if r[0] == group), key=lambda r: -r[2])[:3], 1
        )
    ]
    scores_df = make_df(spark, "group string, id int, score int", *rows)
    assert_rows(
        top_per_group(scores_df, ["group"], "score", "id", 3, "place"), expected
    )


def test_filter_top_categories_breaks_ties_in_ascending_order(spark):
    df = make_df(
        spark, "name string", *zip([None] * 5 + ["z"] * 3 + ["a", "a", "B", "B", "c"])
    )
    assert_rows(filter_top_categories(df, "name", 2), zip(["z", "z", "z", "B", "B"]))


def test_heavy_hitters_are_found_among_many_rare_values(spark):
    values = (
        [1] * 3_000 + [2] * 100 + [3] * 99 + list(range(10, 6_811)) + [None] * 5_000
    )
    random.Random(0).shuffle(values)
    df = make_df(spark, "value bigint", *zip(values)).repartition(7)
    assert_rows(
        heavy_hitters(df, "value", 0.01), [(1, 3_000, 10_000), (2, 100, 10_000)]
    )


def test_shares_and_normalized_values(spark):
    df = make_df(
        spark,
        "kind string, rate double",
        ("a", 2.0),
        ("a", -8.0),
        ("a", None),
        (None, 4.0),
    )
    assert_rows(category_share(df, "kind", "rows"), [("a", 3, 0.75), (None, 1, 0.25)])
    assert_rows(
        normalize_by_max(df, "rate", "scaled").select("scaled"),
        zip([0.5, -2.0, None, 1.0]),
    )
    zero_max_df = make_df(spark, "rate double", (0.0,), (-1.0,))
    assert_rows(
        normalize_by_max(zero_max_df, "rate", "scaled").select("scaled"),
        zip([None, None]),
    )


def test_quantiles_match_hazen_method(spark, join_strategy):
    rng = np.random.default_rng(1)
    groups = {
        "one": [5],
        "two": [1, 2],
        "ties": rng.integers(-2, 3, 101),
        "close": 1e6 + rng.random(50),
        None: rng.standard_cauchy(3_000) * 1e3,
    }
    probabilities = {"least": 0.0, "low": 0.1, "median": 0.5, "high": 0.75, "most": 1.0}
    expected = [
        (
            group,
            len(values),
            np.mean(values),
            *np.quantile(values, list(probabilities.values()), method="hazen"),
        )
        for group, values in groups.items()
    ]
    assert_rows(
        exact_quantiles(build_histogram(spark, groups), ["group"], probabilities),
        expected,
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    groups = {"on": [1, 2, 3, 3, 4, 7], "beyond": [-2, 2, 3, 3, 4, 7.5]}
    assert_rows(
        box_stats(build_histogram(spark, groups), ["group"]),
        [
            ("on", 6, 2.0, 3.0, 4.0, 1.0, 7.0, 0),
            ("beyond", 6, 2.0, 3.0, 4.0, 2.0, 4.0, 2),
        ],
    )


def test_sigma_clipping_matches_brute_force_for_small_and_large_groups(
    spark, join_strategy
):
    def sigma_clip(values, passes=0):
        mean = statistics.mean(values)
        max_deviation = 3 * statistics.stdev(values) if len(values) > 1 else 0
        inliers = [value for value in values if abs(value - mean) <= max_deviation]
        return (
            (len(inliers), mean, passes)
            if inliers == values
            else sigma_clip(inliers, passes + 1)
        )

    groups = {
        None: [*range(40), *range(20), -1e3, 1e5, 1e7, 1e7],
        "equal": [0.1] * 30,
        "lone outlier": [0.1] * 30 + [9.0],
        "single": [3.0],
        "large and far from zero": [1e12 + value for value in range(40_000)]
        + [0.0, 5e14],
    }
    clipped_df = clipped_means(build_histogram(spark, groups), ["group"])
    assert_rows(
        clipped_df,
        [(group, len(values), *sigma_clip(values)) for group, values in groups.items()],
    )


def test_connected_components_handles_chains_cycles_and_hubs(spark, join_strategy):
    rng = random.Random(2)
    chain = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(2_000, 4_500)),
        *((rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)),
        (900, 900),
        (901, None),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges[:-1]:
        components[source] |= components[target]
        components.update(dict.fromkeys(components[target], components[source]))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_rows(
        connected_components(make_df(spark, "a int, b int", *edges, *edges), "a", "b"),
        expected,
    )
    assert Counter(component for _, component in expected)[-40] == 79


def test_key_violations(spark):
    df = make_df(spark, "id int", *zip([1, 1, 2, 3, None, None]))
    stored_df = make_df(spark, "id int", *zip([2, 8, 8, None]))
    assert_rows(primary_key_violations(df, "id"), [(1, 2, 0), (None, 2, 0)])
    assert_rows(
        primary_key_violations(df, "id", stored_df),
        [(1, 2, 0), (2, 1, 1), (None, 2, 0)],
    )
    assert_rows(
        foreign_key_violations(df, stored_df, "id", row_id="id"), zip([1, 1, 3])
    )


def test_calendar_gaps_are_filled_within_each_group(spark):
    rows = [
        ("a", date(2023, 12, 1), 1),
        ("a", date(2024, 3, 1), 2),
        (None, date(2020, 1, 1), 3),
    ]
    series_df = make_df(spark, "group string, period date, value int", *rows)
    gaps = [("a", date(2024, 1, 1), None), ("a", date(2024, 2, 1), None)]
    assert_rows(
        fill_calendar_gaps(series_df, "period", "month", ["group"]), rows + gaps
    )
    assert (
        fill_calendar_gaps(series_df, "period", "day", ["group"]).distinct().count()
        == 92 + 1
    )


@pytest.mark.parametrize("spread_by", [None, "run"])
def test_expand_runs_leaves_no_gaps_between_chunks(spark, spread_by):
    runs = [
        ("one", 5, 1),
        ("full", -3, RUN_PIECE),
        ("long", 10, 2 * RUN_PIECE + 1),
        ("top", 2**63 - 4, 3),
    ]
    df = make_df(
        spark,
        "run string, first long, length long",
        *runs,
        ("empty", 1, 0),
        ("unknown", 1, None),
    )
    expanded_df = expand_runs(df, "number", "length", "first", spread_by=spread_by)
    aggregations = (
        F.min("number"),
        F.max("number"),
        F.count("*"),
        count_distinct("number"),
    )
    expected = [
        (run, start, start + length - 1, length, length) for run, start, length in runs
    ]
    assert_rows(expanded_df.groupBy("run").agg(*aggregations), expected)
    assert has_long_runs(df, "length") and not has_long_runs(
        df.filter("run <> 'long'"), "length"
    )


def test_expand_runs_supports_lengths_above_max_array_size(spark):
    df = make_df(spark, "length long", (10**10,))
    assert [row.number for row in expand_runs(df, "number", "length").take(3)] == [
        0,
        1,
        2,
    ]


def test_expand_runs_distributes_long_run_across_partitions(spark):
    df = make_df(spark, "run string, length long", ("hot", 64 * RUN_PIECE))
    expanded_df = expand_runs(df, "number", "length", spread_by="run")
    partition_sizes = [
        count
        for _, count in expanded_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 64 * RUN_PIECE
        and max(partition_sizes) < sum(partition_sizes) / 3
    )

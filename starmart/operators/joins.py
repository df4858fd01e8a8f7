"""Skew-aware equi-joins that keep partitions balanced when a few hot keys dominate."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from starmart.functions.numbers import fill_zero
from starmart.operators.shaping import create_local_dataframe
from starmart.schemas import BIGINT, INT, build_schema
from starmart.session import map_concurrently

JoinType = Literal["inner", "left", "left_anti"]

# Fraction of rows sampled to detect hot keys. Sampling only affects how a join is partitioned,
# never its result.
SKEW_SAMPLE_FRACTION = 0.01
HOT_KEY_MIN_ROWS = 2_000
ROWS_PER_SALT = 500
MAX_SALTS = 8_192
# A key below this fraction of the rows is smaller than an average partition, even with 100,000 tasks.
NEGLIGIBLE_SKEW_FRACTION = 1e-5
SALT_COUNTS_SCHEMA = build_schema(_hash=BIGINT, _salts=INT)
# Fixed size of a row in a broadcast table, excluding string and binary contents.
BYTES_PER_ROW = 16
BYTES_PER_FIELD = 8
# Skip measuring a table that would still fit after decompressing to this multiple of its estimate.
DECOMPRESSION_FACTOR = 256


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for a stored table but high after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows, as held in memory, are within ``spark.sql.autoBroadcastJoinThreshold``.

    The optimizer goes by compressed files, in which a key may take less than a byte. So a table that
    passes its estimate is measured too, which is quick because its files are small.
    """
    threshold = _broadcast_threshold(df)
    estimate = estimated_bytes(df)
    if estimate > threshold:
        return False
    if estimate * DECOMPRESSION_FACTOR <= threshold:
        return True
    fixed_bytes = BYTES_PER_ROW + BYTES_PER_FIELD * len(df.columns)
    variable_width_cols = (
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    )
    row_bytes = sum(
        (fill_zero(octet_length(name)) for name in variable_width_cols),
        lit(fixed_bytes),
    )
    row_sizes = df.select(row_bytes.alias("bytes"))
    return row_sizes.selectExpr("coalesce(sum(bytes), 0)").first()[0] <= threshold


def _broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _prevent_broadcast(lookup: DataFrame, key: str) -> DataFrame:
    """Prevent auto-broadcast of a large lookup table, whose estimate is lowest when pruned to its key."""
    may_auto_broadcast = estimated_bytes(lookup.select(key)) <= _broadcast_threshold(
        lookup
    )
    return lookup.hint("merge") if may_auto_broadcast else lookup


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: JoinType = "inner",
    *,
    spread_by: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``key``, handling any key skew in ``df``.

    The lookup table is broadcast if it is small enough. Otherwise a sampling job detects hot keys;
    pass ``keys_like`` to sample a cheaper table with the same hot keys. Rows with a hot key are salted
    by a hash of ``spread_by``, a column that varies within a key, and only the matching lookup rows
    are replicated. The salt is deterministic, so a retried task sends each row to the same partition.

    Adaptive query execution (AQE) is not enough here: it does not split a skewed join whose other
    side is an aggregate on the join key, as many lookup tables are.
    """
    return star_join(df, {key: lookup}, how, spread_by=spread_by, keys_like=keys_like)


def star_join(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: JoinType = "inner",
    *,
    spread_by: str,
    keys_like: DataFrame | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Join ``fact`` to each dimension as in ``lookup_join``, detecting all hot keys in a single job.

    ``dimensions`` maps each join key to its table.

    AQE sizes partitions by compressed bytes, which can leave one task sorting millions of narrow rows.
    ``rows_per_task`` sizes them by row count instead; use it for tables that are cheap to count.
    """
    shuffle_keys = [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    salt_counts = (
        compute_salt_counts(fact if keys_like is None else keys_like, shuffle_keys)
        if shuffle_keys
        else {}
    )
    num_partitions = (
        _required_partitions([fact, *map(dimensions.get, shuffle_keys)], rows_per_task)
        if shuffle_keys and rows_per_task
        else None
    )
    joined = fact
    for key, dimension in dimensions.items():
        if salt_counts.get(key):
            joined = _salted_join(
                joined, dimension, key, how, spread_by, salt_counts[key], num_partitions
            )
        elif key in shuffle_keys:
            joined = _partitioned_join(
                joined, _prevent_broadcast(dimension, key), [key], how, num_partitions
            )
        else:
            joined = joined.join(broadcast(dimension), key, how)
    return joined


def _required_partitions(tables: Sequence[DataFrame], rows_per_task: int) -> int | None:
    """Return the partition count the largest table needs, or None if default parallelism is enough."""
    spark = tables[0].sparkSession
    num_partitions = (
        max(map_concurrently(spark, lambda df: df.count(), tables)) // rows_per_task + 1
    )
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def _partitioned_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: JoinType,
    num_partitions: int | None,
) -> DataFrame:
    if num_partitions:
        df = df.repartition(num_partitions, *keys)
        lookup = lookup.repartition(num_partitions, *keys).hint("merge")
    return df.join(lookup, keys, how)


def compute_salt_counts(
    df: DataFrame, keys: Sequence[str]
) -> dict[str, dict[int, int]]:
    """Return the number of salt buckets for each hot value of each key column.

    Values are identified by their hash, which also handles nulls and structs.
    """
    key_hashes = posexplode(array(*map(xxhash64, keys))).alias("place", "value")
    hot_keys = (
        df.select(*keys)
        .sample(SKEW_SAMPLE_FRACTION, seed=0)
        .select(key_hashes)
        .groupBy("place", "value")
        .agg(expr(f"count(*) / double({SKEW_SAMPLE_FRACTION}) AS rows"))
        .filter(f"rows >= {HOT_KEY_MIN_ROWS}")
    )
    salt_counts = {key: {} for key in keys}
    # At most this many values can each account for NEGLIGIBLE_SKEW_FRACTION of the rows.
    for key_index, key_hash, count in hot_keys.orderBy(desc("rows")).take(
        round(len(keys) / NEGLIGIBLE_SKEW_FRACTION)
    ):
        salt_counts[keys[key_index]][key_hash] = min(
            int(count / ROWS_PER_SALT), MAX_SALTS
        )
    return salt_counts


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: JoinType,
    spread_by: str,
    salt_counts: Mapping[int, int],
    num_partitions: int | None,
) -> DataFrame:
    hot_keys = broadcast(
        create_local_dataframe(df.sparkSession, salt_counts.items(), SALT_COUNTS_SCHEMA)
    )
    # Cast before hashing so both sides agree on the hot keys, even if their key types differ.
    key_hash = xxhash64(col(key).try_cast(dict(df.dtypes)[key]))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.withColumn("_hash", key_hash).join(
            hot_keys, "_hash", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop(
            *SALT_COUNTS_SCHEMA.names
        )

    row_salt = pmod(F.hash(spread_by), num_salts)
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    salted_sides = add_salt(df, row_salt), add_salt(lookup, exploded_salts)
    return _partitioned_join(*salted_sides, [key, "_salt"], how, num_partitions).drop(
        "_salt"
    )


def join_group_values(
    df: DataFrame, group_values: DataFrame, by: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Join per-group values onto each row. The join is null-safe, matching ``groupBy`` semantics."""
    group_key = struct(*by)
    return lookup_join(
        df.withColumn("_group", group_key),
        group_values.withColumn("_group", group_key).drop(*by),
        "_group",
        spread_by=spread_by,
    ).drop("_group")

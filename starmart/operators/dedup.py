"""Deduplicate rows by key.

Both operators are aggregations, so each task partially aggregates its rows before the shuffle and a
heavily duplicated key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = "row_seq"
) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key. Null is treated as a regular key value."""
    return _deduplicate_by_key(df, keys, order_col, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = "row_seq"
) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key. Null is treated as a regular key value."""
    return _deduplicate_by_key(df, keys, order_col, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_func: Callable[[Column, str], Column],
) -> DataFrame:
    """Keep one row per key. All columns are shuffled, so callers should select only those they need first."""
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(non_key_struct, order_col).alias("_row"))
        .select(*keys, "_row.*")
    )

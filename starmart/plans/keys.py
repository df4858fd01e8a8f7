"""Validation of the star schema's four primary keys and three foreign keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit

from starmart.operators.constraints import (
    foreign_key_violations,
    primary_key_violations,
)
from starmart.operators.joins import estimated_bytes
from starmart.operators.shaping import stack
from starmart.schemas import DIM_COMPANY, DIMENSIONS, FACT, STAR_TABLES, Star
from starmart.storage import materialize, scratch_scope

PRIMARY_KEY = "primary key"
FOREIGN_KEY = "foreign key"
# A value occurs as an incoming primary key, a stored primary key, or an incoming job's foreign key.
KEY_ROLES = ("offered", "stored", "needed")
# Key range pruning is worth an extra scan once the stored fact is this many times the incoming size.
PRUNING_PAYS_FROM = 4
# Each key value maps to one bit in a bucket of 64 consecutive values. Null has its own bucket.
BITMAP_BUCKET_EXPR = "shiftright(key_value, 6) AS word"
BIT_MASK_EXPR = "shiftleft(1L, int(key_value & 63))"


class KeyViolation(NamedTuple):
    """Count and range of the values that violate a table's primary key or the foreign key to it."""

    table_name: str
    kind: str
    key_column: str
    values: int
    lowest: int | None
    highest: int | None

    def __str__(self) -> str:
        constraint = f"{self.kind} {self.table_name}.{self.key_column}"
        return f"{constraint} by {self.values} value(s) from {self.lowest} to {self.highest}"


class KeyViolationError(ValueError):
    """Raised when rows violate key constraints. Use ``find_key_violations`` to list every value."""

    def __init__(self, violations: Sequence[KeyViolation]):
        super().__init__("the rows violate " + "; ".join(map(str, violations)))
        self.violations = violations


def check_keys(incoming: Star, stored: Star) -> None:
    """Raise ``KeyViolationError`` if appending ``incoming`` to ``stored`` would violate a key constraint.

    Pre-existing violations within the stored tables are ignored.
    """
    occurrences = _get_key_occurrences(incoming, stored)
    if not _all_keys_valid(occurrences):
        with scratch_scope(occurrences.sparkSession):
            by_constraint = _find_violating_values(occurrences).groupBy(
                "table_name", "kind", "key_column"
            )
            summaries = by_constraint.agg(
                count("*"), F.min("key_value"), F.max("key_value")
            ).collect()
        raise KeyViolationError(sorted(KeyViolation(*row) for row in summaries))


def find_key_violations(incoming: Star, stored: Star) -> DataFrame:
    """Return every key value that causes ``check_keys`` to reject ``incoming``."""
    return _find_violating_values(_get_key_occurrences(incoming, stored))


def _get_key_occurrences(incoming: Star, stored: Star) -> DataFrame:
    """Return each key occurrence with its ``STAR_TABLES`` index (``place``) and role from ``KEY_ROLES``."""
    if estimated_bytes(stored.fact) > PRUNING_PAYS_FROM * estimated_bytes(
        incoming.fact
    ):
        stored = _filter_to_incoming_key_range(stored, incoming)
    primary_keys = (
        star[table].selectExpr(
            f"{index} AS place", f"{table.key} AS key_value", f"'{role}' AS role"
        )
        for role, star in (("offered", incoming), ("stored", stored))
        for index, table in enumerate(STAR_TABLES)
    )
    stack_args = ", ".join(
        f"{STAR_TABLES.index(table)}, {table.key}" for table in DIMENSIONS
    )
    foreign_keys = incoming.fact.selectExpr(
        f"stack(3, {stack_args}) AS (place, key_value)", "'needed' AS role"
    )
    return stack([*primary_keys, foreign_keys])


def _all_keys_valid(occurrences: DataFrame) -> bool:
    return _find_invalid_buckets(occurrences).count() == 0


def _find_invalid_buckets(occurrences: DataFrame) -> DataFrame:
    """Validate keys as bitmaps of 64 consecutive values, which minimizes the shuffle for dense keys.

    A bucket is invalid if it has primary keys that are already stored (``taken``), unmatched foreign
    keys (``absent``), or null or duplicate incoming primary keys (``is_crowded``).
    """
    buckets = occurrences.groupBy("place", expr(BITMAP_BUCKET_EXPR)).agg(
        expr("count_if(role = 'offered') AS offers"),
        *(
            expr(
                f"bit_or(if(role = '{role}', coalesce({BIT_MASK_EXPR}, 0), 0)) AS {role}"
            )
            for role in KEY_ROLES
        ),
    )
    return buckets.selectExpr(
        "place",
        "word",
        "offers > bit_count(offered) AS is_crowded",
        "offered & stored AS taken",
        "needed & ~(offered | stored) AS absent",
    ).filter("is_crowded OR taken <> 0 OR absent <> 0")


def _find_violating_values(occurrences: DataFrame) -> DataFrame:
    """Decode the invalid buckets into key values.

    Per-value counts are computed only for tables with null or duplicate incoming primary keys.
    """
    invalid_buckets = materialize(_find_invalid_buckets(occurrences))
    table_indexes = [
        index
        for (index,) in invalid_buckets.filter("is_crowded")
        .select("place")
        .distinct()
        .collect()
    ]
    null_or_duplicate_keys = (
        occurrences.filter(
            (col("role") == "offered") & col("place").isin(table_indexes)
        )
        .groupBy("place", "key_value")
        .agg(expr("count(*) AS offers"))
        .filter("key_value IS NULL OR offers > 1")
        .selectExpr(
            "place", BITMAP_BUCKET_EXPR, f"coalesce({BIT_MASK_EXPR}, 1) AS taken"
        )
    )
    unpivot_expr = (
        f"stack(2, '{PRIMARY_KEY}', taken, '{FOREIGN_KEY}', absent) AS (kind, bits)"
    )
    return (
        stack([invalid_buckets, null_or_duplicate_keys])
        .groupBy("place", "word")
        .agg(expr("bit_or(taken) AS taken"), expr("bit_or(absent) AS absent"))
        .selectExpr("place", "word", unpivot_expr)
        .filter("bits <> 0")
        .withColumn("bit", expr("explode(sequence(0, 63))"))
        .filter("getbit(bits, bit) = 1")
        .select(
            get(lit([table.name for table in STAR_TABLES]), "place").alias(
                "table_name"
            ),
            "kind",
            get(lit([table.key for table in STAR_TABLES]), "place").alias("key_column"),
            expr("shiftleft(word, 6) + bit AS key_value"),
        )
    )


def _filter_to_incoming_key_range(stored: Star, incoming: Star) -> Star:
    """Filter each stored table to the min/max range of the incoming keys.

    New surrogate keys are greater than all stored ones, so Parquet statistics skip those tables
    entirely and a small load avoids scanning a large warehouse.
    """
    key_columns = [table.key for table in STAR_TABLES]
    incoming_keys = stack(
        [
            incoming.fact.select(key_columns),
            *(incoming[t].select(t.key) for t in DIMENSIONS),
        ]
    )
    ranges = incoming_keys.selectExpr(
        [f"array(min({key}), max({key})) AS {key}" for key in key_columns]
    ).first()
    return Star(
        *(stored[t].filter(col(t.key).between(*ranges[t.key])) for t in STAR_TABLES)
    )


def find_raw_key_conflicts(
    postings: DataFrame,
    companies: DataFrame,
    stored_fact: DataFrame,
    stored_companies: DataFrame,
) -> DataFrame:
    """Return the job and company IDs in a raw batch that are null, duplicated or already stored."""
    checks = ((FACT, postings, stored_fact), (DIM_COMPANY, companies, stored_companies))
    return stack(
        primary_key_violations(incoming, table.key, stored).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table, incoming, stored in checks
    )


def find_orphan_keys(star: Star) -> DataFrame:
    """Return one row per job and foreign key that has no matching dimension row."""
    return stack(
        foreign_key_violations(star.fact, star[table], table.key, FACT.key).selectExpr(
            "job_id", f"'{table.key}' AS key_column", f"{table.key} AS key_value"
        )
        for table in DIMENSIONS
    )

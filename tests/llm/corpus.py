"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "row",
        "key",
        "digest",
        "data",
        "size",
        "count",
        "block",
        "node",
        "group",
        "shard",
        "slot",
        "score",
    ),
    *(
        "spans",
        "kept",
        "n_words",
        "token_ids",
        "redacted",
        "predicted",
        "share",
        "column0",
        "a.b",
    ),
)
# Null, empty, whitespace-only and unusual Unicode texts; a duplicate row; an ID with two texts; and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "İstanbul ΣΊΣΥΦΟΣ 漢字 😀 a\x00b \xa0 \x1c \x85 é"),
    (9005, "twice the very same row, and long enough to have fifty bytes in it"),
    (9005, "twice the very same row, and long enough to have fifty bytes in it"),
    (9005, "the same id again, and long enough to have fifty bytes in it as well"),
    (None, "twice the very same row, and long enough to have fifty bytes in it"),
    (None, None),
]


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows, **extra_columns: pa.DataType) -> DataFrame:
    """Create a two-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), **extra_columns})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(2)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))

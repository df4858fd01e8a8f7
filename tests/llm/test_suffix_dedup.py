import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from starmart.llm import prefix_doubling, queries
from starmart.llm.arrays import hash_tuples
from starmart.llm.suffix_dedup import remove_repeated_passages
from starmart.operators import numbering
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)


def brute_force_dedup(rows, width):
    """Yield each document's ID, byte length, removed span starts and ends, and remaining bytes."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_id_by_ngram = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - width + 1):
            first_id_by_ngram.setdefault(data[start : start + width], doc_id)
    for doc_id, data in rows:
        removed = [False] * len(data)
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_id_by_ngram[data[start : start + width]] < doc_id
            ):
                removed[start : start + width] = [True] * width
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        yield doc_id, len(data), [span[0] for span in spans], [
            span[-1] + 1 for span in spans
        ], remaining


def generate_overlapping_texts():
    """Generate documents that share substrings, including sparse IDs, exact duplicates and periodic texts."""
    rng = random.Random(1)
    source = generate_text(0, 600, "abcdéß漢")
    rows = []
    for i in range(120):
        starts = [rng.randrange(len(source)) for _ in range(rng.randint(1, 5))]
        fragments = (
            source[start : start + rng.randint(5, 150)] + generate_text(start, 2)
            for start in starts
        )
        rows.append(((i * 37 % 100 - 50) * 10 ** (i % 3 * 7), "".join(fragments)))
    rows += [(200 + i, "ab" * (20 + 7 * i) + "\x00" * 30 * i) for i in range(5)]
    rows += [(300 + i, source[:80]) for i in range(60)]
    rows += [
        (400, generate_text(7, 20_000) + source),
        (401, "x" + generate_text(7, 20_000)),
    ]
    return rows + EDGE_CASE_ROWS


@pytest.mark.parametrize("width", [16, 50, 131])
def test_dedup_matches_brute_force_across_many_blocks(spark, width):
    docs = with_clashing_columns(documents(spark, generate_overlapping_texts()))
    result = remove_repeated_passages(docs, width, block_bytes=3_000)
    columns = ("doc_id", "n_bytes", "spans.start", "spans.end", "kept")
    assert_rows(
        result.select(*columns), brute_force_dedup(generate_overlapping_texts(), width)
    )


def test_length_threshold_is_exact_and_matches_never_cross_document_boundaries(spark):
    text = generate_text(3, 60).replace(" ", "_")
    rows = list(
        enumerate(
            [
                text[:100],
                text[100:200],
                f"<{text[:49]}>",
                f"<<{text[1:51]}>",
                text[70:130],
            ],
            1,
        )
    )
    deduped_df = remove_repeated_passages(documents(spark, rows)).selectExpr(
        "doc_id", "string(kept)"
    )
    assert dict(deduped_df.collect()) == dict(rows) | {4: "<<>"}


def test_skewed_ids_and_rows_match_brute_force_and_span_multiple_partitions(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(numbering, "RUN_PIECE", 20)
    rows = [
        (5, f"{generate_text(i % 9, 15)} {generate_text(100 + i, 15)}")
        for i in range(600)
    ]
    rows += [(3, generate_text(2, 30)), (8, generate_text(150, 30))] + [
        (7, f"{generate_text(4, 15)} {generate_text(50, 15)}")
    ] * 600
    result = remove_repeated_passages(documents(spark, rows), block_bytes=10_000)
    result = result.select(
        "*", "spans.start", "spans.end", spark_partition_id().alias("task")
    ).toArrow()
    assert_rows(
        result.select(["doc_id", "n_bytes", "start", "end", "kept"]),
        brute_force_dedup(rows, 50),
    )
    assert len({row["task"] for row in result.to_pylist() if row["doc_id"] == 7}) > 4


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_rerank_distinguishes_pairs_with_colliding_sort_keys():
    left = np.array([1, 2, 1, 2], np.uint64)
    ranks, is_repeated = prefix_doubling._rerank(np.arange(4), left, -hash_tuples(left))
    assert ranks.tolist() == [0, 1, 0, 1] and is_repeated.all()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    rows = zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(starts),
            sha256(remaining).hexdigest(),
        )
        for doc_id, size, starts, _, remaining in brute_force_dedup(rows, 50)
    ]
    assert_rows(queries.suffix_dedup(spark, sample_dir), expected)

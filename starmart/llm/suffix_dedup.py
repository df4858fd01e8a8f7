"""Remove passages that a document duplicates from earlier documents.

This is the exact substring deduplication of Lee et al., "Deduplicating Training Data Makes Language
Models Better" (2022). The distinct texts are concatenated in id order, and their suffixes are ranked
by ``prefix_doubling``. A suffix whose rank points into an earlier document starts a duplicate span.

Most suffixes are unique, so a prefilter avoids sorting them. Each window of the threshold length
selects an *anchor*, a substring of about 60% of it, by its content alone (the mod-minimizer of Groot
Koerkamp and Pibiri, 2024). Equal windows select equal anchors, so a window whose anchor is in no other
document cannot be a duplicate. The prefilter only prunes candidates; the ranks decide what is removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, min_by, shiftright

from starmart.llm.arrays import (
    find_equal_runs,
    hash_tuples,
    lengths_to_offsets,
    concat_ranges,
)
from starmart.llm.blocks import (
    BLOCK_BYTES,
    BLOCK_SCHEMA,
    DocumentFrequencyCounter,
    cogroup_with_blocks,
    serialize_block,
)
from starmart.llm.prefix_doubling import (
    INITIAL_DEPTH,
    OFFSET_BITS,
    WORD_BYTES,
    minimizers,
    rank_suffixes,
    read_ranks,
    read_64bit_words,
)
from starmart.llm.texts import text_bytes, text_digest
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import (
    POSITION_BUCKET_SHIFTS,
    expand_runs,
    has_long_runs,
    with_prefix_sum,
)
from starmart.storage import create_scratch_folder, scratch_scope, settle

SPANS_TYPE = "array<struct<start: long, end: long>>"
# Texts that share an id are ordered within hash range buckets: 2**8 coarse ones and 2**20 fine ones.
HASH_RANGE_SHIFTS = (56, 44)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Reads ``doc_id`` and ``text`` (as UTF-8 bytes). Matches never cross document boundaries and are found
    in the original input, not in the trimmed text. Returns for each row ``doc_id``, ``n_bytes``, ``spans``
    (the maximal removed ranges, as byte offsets with exclusive ends) and ``kept`` (the remaining bytes; a
    span boundary can split a multi-byte character).

    Null, empty and short texts are kept in full, as are repeats within one text. Rows with the same id
    are not deduplicated against each other. Rows with a null id pass through and are never matched. A task
    holds about ``block_bytes`` of text, plus the longest text, and up to 100 times that in arrays.
    """
    if min_bytes < INITIAL_DEPTH:
        raise ValueError(f"min_bytes must be at least {INITIAL_DEPTH}")
    spark = docs.sparkSession
    rows = docs.select(
        col("doc_id").cast("long"), text_bytes().alias("data"), text_digest()
    )
    is_eligible = col("doc_id").isNotNull() & (length("data") >= min_bytes)
    texts = rows.filter(is_eligible)

    text_counts = settle(
        texts.groupBy(
            "doc_id", "digest", length("data").cast("long").alias("n_bytes")
        ).count()
    )
    first_occurrences = settle(
        text_counts.groupBy("digest", "n_bytes").agg(
            F.min("doc_id").alias("doc_id"), min_by("count", "doc_id").alias("count")
        )
    )
    blocks = settle(_build_blocks(texts, first_occurrences, block_bytes))
    counter = DocumentFrequencyCounter(blocks.count())
    ranks_path = f"{create_scratch_folder(spark, 'ranks')}/rows"
    with scratch_scope(spark):
        anchor_counts = settle(
            counter.count(blocks, partial(_anchors_by_document, min_bytes))
        )
        segments = settle(
            cogroup_with_blocks(
                anchor_counts,
                blocks,
                partial(_filter_candidate_segments, min_bytes, counter),
                BLOCK_SCHEMA,
            )
        )
        ranks = rank_suffixes(segments, min_bytes, counter.buckets, ranks_path)

    output_schema = (
        f"doc_id long, count long, n_bytes long, spans {SPANS_TYPE}, kept binary"
    )
    trimmed = cogroup_with_blocks(
        ranks, blocks, partial(_remove_duplicate_spans, min_bytes), output_schema
    )
    exact_duplicates = text_counts.join(
        first_occurrences, ["doc_id", "digest"], "left_anti"
    ).selectExpr(
        "doc_id",
        "count",
        "n_bytes",
        f"CAST(array(struct(0, n_bytes)) AS {SPANS_TYPE})",
        "X''",
    )
    passthrough = rows.filter(~is_eligible).selectExpr(
        "doc_id", "length(data)", "array()", "data"
    )
    spread_by = "doc_id" if has_long_runs(text_counts, "count") else None
    expanded = expand_runs(
        trimmed.union(exact_duplicates), "copy", "count", spread_by=spread_by
    )
    return expanded.drop("copy", "count").union(passthrough)


def _build_blocks(
    texts: DataFrame, first_occurrences: DataFrame, block_bytes: int
) -> DataFrame:
    """Pack the distinct texts into blocks in id order.

    Each text gets its ``position`` and an ``id_position``, the position of the first text with the same id.
    A separator byte after each text keeps a rank pair from extending into the next text.
    """

    def encode_position(offset_col: str) -> Column:
        return expr(
            f"shiftleft({offset_col} DIV {block_bytes}, {OFFSET_BITS}) + {offset_col} % {block_bytes}"
        )

    positions = _with_byte_offsets(
        first_occurrences.selectExpr("*", "n_bytes + 1 AS room")
    ).select(
        "doc_id",
        "digest",
        "count",
        expr(f"before DIV {block_bytes} AS block"),
        encode_position("before").alias("position"),
        encode_position("id_before").alias("id_position"),
    )

    def pack_block(rows: pa.Table) -> pa.Table:
        serialized = serialize_block(
            rows.drop_columns(["block", "digest"]).sort_by("position")
        )
        return pa.table({"block": rows["block"][:1], "rows": [serialized]})

    join_keys = ["doc_id", "digest"]
    return (
        texts.dropDuplicates(join_keys)
        .join(settle(positions), join_keys)
        .groupBy("block")
        .applyInArrow(pack_block, BLOCK_SCHEMA)
    )


def _with_byte_offsets(texts: DataFrame) -> DataFrame:
    """Add the byte offset of each text (``before``) and of its id (``id_before``) as prefix sums of ``room``.

    Offsets are computed across ids and then within each id, so an id can have any number of texts.
    """
    id_sizes = texts.groupBy("doc_id").agg(F.sum("room").alias("id_room"))
    id_ranges = [shiftright("doc_id", bits) for bits in POSITION_BUCKET_SHIFTS]
    id_offsets = with_prefix_sum(id_sizes, "id_before", "id_room", "doc_id", id_ranges)
    texts = settle(lookup_join(texts, id_offsets, "doc_id", spread_by="digest"))

    shared_id_texts = texts.filter("room < id_room").selectExpr(
        "*", "(xxhash64(digest) AS hash, digest) AS order"
    )
    hash_ranges = [shiftright("order.hash", bits) for bits in HASH_RANGE_SHIFTS]
    shared_id_texts = with_prefix_sum(
        shared_id_texts, "within_id", "room", "order", hash_ranges, by=["doc_id"]
    ).drop("order")
    unique_id_texts = texts.filter("room = id_room").withColumn("within_id", lit(0))
    return unique_id_texts.unionByName(shared_id_texts).withColumn(
        "before", expr("id_before + within_id")
    )


def _concat_block_texts(rows: pa.Table) -> tuple[bytes, np.ndarray]:
    """Return a buffer with each text at its block offset, and those offsets followed by the total length."""
    padding = rows["position"][0].as_py() % (1 << OFFSET_BITS)
    offsets = padding + lengths_to_offsets(
        pc.binary_length(rows["data"]).to_numpy() + 1
    )
    return bytes(padding) + b"\0".join([*rows["data"].to_pylist(), b""]), offsets


def _find_anchors(
    data: bytes, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's hash, and the start offset and length of the run of windows that select it."""
    n_candidates = (min_bytes - WORD_BYTES + 1) // 2
    last_word = min_bytes - n_candidates + 1 - WORD_BYTES
    words = read_64bit_words(data)
    window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes)
    window_anchors = minimizers(words, 2 * n_candidates)[window_starts]
    window_anchors -= np.int32(n_candidates) * (
        window_anchors - window_starts >= n_candidates
    )
    run_starts, run_lengths = find_equal_runs(window_anchors)
    anchors = window_anchors[run_starts]
    hashes = hash_tuples(
        *(
            words[anchors + offset]
            for offset in (*range(0, last_word, WORD_BYTES), last_word)
        )
    )
    return hashes, window_starts[run_starts], run_lengths


def _anchors_by_document(min_bytes: int, rows: pa.Table) -> np.ndarray:
    data, offsets = _concat_block_texts(rows)
    hashes, window_starts, _ = _find_anchors(data, offsets, min_bytes)
    doc_indices = np.searchsorted(offsets, window_starts, "right")
    order = np.argsort(hashes, kind="stable")
    return hashes[order[find_equal_runs(hashes[order], doc_indices[order])[0]]]


def _filter_candidate_segments(
    min_bytes: int,
    counter: DocumentFrequencyCounter,
    block: int,
    rows: pa.Table,
    counts: pa.Table,
) -> pa.Table:
    """Return the segments of a block covered by windows whose anchor also occurs in another document."""
    data, offsets = _concat_block_texts(rows)
    hashes, window_starts, run_lengths = _find_anchors(data, offsets, min_bytes)
    is_shared = counter.lookup(hashes, counts) > 1
    starts, ends = _merge(
        window_starts[is_shared],
        (window_starts + run_lengths)[is_shared] + min_bytes - 1,
    )
    texts = pa.array([data[start:end] for start, end in zip(starts, ends)], pa.binary())
    segments = pa.table({"position": (block << OFFSET_BITS) + starts, "data": texts})
    return pa.table({"block": [block], "rows": [serialize_block(segments)]})


def _merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals. Both ``starts`` and ``ends`` must be sorted ascending."""
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def _remove_duplicate_spans(
    min_bytes: int, block: int, rows: pa.Table, parcels: pa.Table
) -> pa.Table:
    ranks = read_ranks(block, parcels)
    spans, trimmed_texts = [], []
    for row in rows.select(["data", "position", "id_position"]).to_pylist():
        data, offset = row["data"], row["position"] - (block << OFFSET_BITS)
        match_starts = np.flatnonzero(
            ranks[offset : offset + len(data)] < row["id_position"]
        )
        starts, ends = (
            bounds.tolist() for bounds in _merge(match_starts, match_starts + min_bytes)
        )
        spans.append(list(zip(starts, ends)))
        trimmed_texts.append(
            b"".join(
                data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
            )
        )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "count": rows["count"],
            "n_bytes": pc.binary_length(rows["data"]).cast(pa.int64()),
            "spans": pa.array(
                spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            ),
            "kept": pa.array(trimmed_texts, pa.binary()),
        }
    )

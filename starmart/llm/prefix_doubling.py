"""Rank the suffixes of a corpus using distributed prefix doubling.

Implements Manber and Myers (1993) with the discarding technique of Dementiev et al., "Better External
Memory Suffix Array Construction" (2008). At depth ``h``, two suffixes have the same rank if their first
``h`` bytes are equal. Sorting the pairs ``(rank[i], rank[i + h])`` gives the ranks at depth ``2h``. A
suffix with a unique pair stays unique and is discarded. An 8-byte word serves as its own rank, so the
depths are 16, 32 and so on, with a shorter final step that ends exactly at the threshold.

A suffix is identified by its *position*: the block ID in the upper 32 bits and the offset in the lower 32.
Its rank is the minimum position among equal suffixes. Ranks therefore need no global numbering, point to
the first occurrence of the string, and increase with the position along a repeated passage, which allows
consecutive suffixes to be run-length encoded as one record.

Each step sorts twice. Each block first sorts and deduplicates its pairs locally, so even a string that
makes up a third of the corpus emits only one pair per block. Spark then shuffles the pairs into buckets,
where they are sorted and reranked, and shuffles the new ranks back to the blocks.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.arrays import (
    find_equal_runs,
    hash_tuples,
    lengths_to_offsets,
    concat_ranges,
)
from starmart.llm.blocks import (
    MESSAGE_SCHEMA,
    exchange_messages,
    unpack_messages,
    build_records,
    pack_messages,
    deserialize_blocks,
)
from starmart.storage import settle

WORD_BYTES = 8
INITIAL_DEPTH = 2 * WORD_BYTES
OFFSET_BITS = 32
# Split runs where the rank reaches a multiple of 2**RUN_BITS, so frequent passages do not skew one bucket.
RUN_BITS = 6
UNRANKED = np.iinfo(np.int64).max

# Record layouts for runs of consecutive suffixes, storing their leading bytes, rank pairs or ranks.
TEXT_RUN_DTYPE = np.dtype([("position", "<i8"), ("length", "u1"), ("text", "<u8", 3)])
PAIR_RUN_DTYPE = np.dtype(
    [("position", "<i8"), ("length", "u1"), ("left", "<i8"), ("gap", "<i8")]
)
RANK_RUN_DTYPE = np.dtype([("position", "<i8"), ("length", "u1"), ("distance", "<i8")])

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def read_64bit_words(data: bytes) -> np.ndarray:
    """Return the 64-bit word at each byte offset, zero-padded and including 16 offsets past the end."""
    return np.ndarray(
        len(data) + 2 * WORD_BYTES, "<u8", data + bytes(3 * WORD_BYTES), strides=(1,)
    )


def minimizers(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the word with the minimum hash in each sliding window, taking the first on ties."""
    min_hashes = words * np.uint64(0x9E3779B97F4A7C15)
    min_hashes &= np.uint64(0xFFFFFFFF << 32)
    min_hashes |= np.arange(len(words), dtype=np.uint32)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        current_size += step
    return min_hashes.astype(np.int32)


def rank_suffixes(
    segments: DataFrame, threshold: int, buckets: int, path: str
) -> DataFrame:
    """Run prefix doubling until every suffix is unique or ranked by its first ``threshold`` bytes.

    ``segments`` contains blocks whose rows have an ascending ``position`` and the ``data`` starting there.
    A suffix ends at the end of its segment. Returns the rank messages, persisted at ``path``, which each
    block can decode with ``read_ranks``.
    """

    def emit_initial_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, rows in deserialize_blocks(batches):
            yield from _initial_pairs(buckets, block, rows).to_batches()

    depth = INITIAL_DEPTH
    ranks = exchange_messages(
        segments.mapInArrow(emit_initial_pairs, MESSAGE_SCHEMA),
        partial(_rank_in_bucket, _read_text_runs),
    )
    while depth < threshold:
        ranks = settle(ranks)
        if ranks.isEmpty():
            break
        offset = min(depth, threshold - depth)
        pairs = exchange_messages(ranks, partial(_next_pairs, offset, buckets))
        ranks = exchange_messages(pairs, partial(_rank_in_bucket, _read_pair_runs))
        depth += offset
    return settle(ranks, path)


def read_ranks(block: int, parcels: pa.Table) -> np.ndarray:
    """Return the rank at each block offset up to the last ranked one. Unique suffixes are ``UNRANKED``."""
    block_start = block << OFFSET_BITS
    runs = unpack_messages(parcels, RANK_RUN_DTYPE)
    offsets = concat_ranges(runs["position"] - block_start, runs["length"])
    ranks = np.full(offsets.max(initial=-1) + 1, UNRANKED)
    np.minimum.at(
        ranks,
        offsets,
        concat_ranges(runs["position"] - runs["distance"], runs["length"]),
    )
    # Resolve local duplicates through their first occurrence in the block, the only one ranked globally.
    duplicate_offsets = offsets[ranks[offsets] >= block_start]
    ranks[duplicate_offsets] = ranks[ranks[duplicate_offsets] - block_start]
    return ranks


def _initial_pairs(buckets: int, block: int, segments: pa.Table) -> pa.Table:
    """Emit a block's initial 16-byte pairs, bucketed by minimizer so adjacent pairs usually share a bucket."""
    words = read_64bit_words(b"".join(segments["data"].to_pylist()))
    sizes = pc.binary_length(segments["data"]).to_numpy()
    offsets = concat_ranges(lengths_to_offsets(sizes)[:-1], sizes - INITIAL_DEPTH + 1)
    positions = concat_ranges(
        segments["position"].to_numpy(), sizes - INITIAL_DEPTH + 1
    )
    is_first, local_rank_messages = _rank_in_block(
        block, positions, words[offsets], words[offsets + WORD_BYTES]
    )
    offsets = offsets[is_first]
    minimizer_offsets = minimizers(words, WORD_BYTES + 1)[offsets]
    starts, lengths = find_equal_runs(
        offsets - np.arange(len(offsets)), minimizer_offsets
    )
    text = words[offsets[starts, None] + WORD_BYTES * np.arange(3)]
    padding_mask = np.arange(3 * WORD_BYTES) >= lengths[:, None] + INITIAL_DEPTH - 1
    text.view(np.uint8)[padding_mask] = 0
    runs = build_records(TEXT_RUN_DTYPE, positions[is_first][starts], lengths, text)
    receivers = hash_tuples(words[minimizer_offsets[starts]]) % np.uint64(buckets)
    return pa.concat_tables(
        [local_rank_messages, pack_messages(receivers, block, runs)]
    )


def _next_pairs(offset: int, buckets: int, block: int, parcels: pa.Table) -> pa.Table:
    ranks = read_ranks(block, parcels)
    is_ranked = ranks != UNRANKED
    offsets = np.flatnonzero(is_ranked[:-offset] & is_ranked[offset:])
    positions = (block << OFFSET_BITS) + offsets
    left = ranks[offsets]
    right = ranks[offsets + offset]
    is_first, local_rank_messages = _rank_in_block(block, positions, left, right)
    positions, left, gap = positions[is_first], left[is_first], (right - left)[is_first]
    starts, lengths = find_equal_runs(
        positions - np.arange(len(left)), positions - left, gap, left >> RUN_BITS
    )
    runs = build_records(
        PAIR_RUN_DTYPE, positions[starts], lengths, left[starts], gap[starts]
    )
    receivers = hash_tuples(runs["left"] >> RUN_BITS, runs["gap"]) % np.uint64(buckets)
    return pa.concat_tables(
        [local_rank_messages, pack_messages(receivers, block, runs)]
    )


def _read_text_runs(parcels: pa.Table) -> Pairs:
    runs = unpack_messages(parcels, TEXT_RUN_DTYPE)
    words = read_64bit_words(runs["text"].tobytes())
    offsets = concat_ranges(3 * WORD_BYTES * np.arange(len(runs)), runs["length"])
    return (
        concat_ranges(runs["position"], runs["length"]),
        words[offsets],
        words[offsets + WORD_BYTES],
    )


def _read_pair_runs(parcels: pa.Table) -> Pairs:
    runs = unpack_messages(parcels, PAIR_RUN_DTYPE)
    left = concat_ranges(runs["left"], runs["length"])
    return (
        concat_ranges(runs["position"], runs["length"]),
        left,
        left + np.repeat(runs["gap"], runs["length"]),
    )


def _rank_in_block(
    block: int, positions: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, pa.Table]:
    """Return a mask of each pair's first occurrence in the block and a message with the ranks of duplicates.

    The message is routed to a negative bucket ID reserved for this block, which passes it straight back.
    """
    ranks, is_duplicate = _rerank(positions, left, right)
    runs = _encode_rank_runs(positions[is_duplicate], ranks[is_duplicate])
    return ranks == positions, pack_messages(
        np.full(len(runs), -1 - block), block, runs
    )


def _rank_in_bucket(
    read_pairs: Callable[[pa.Table], Pairs], bucket: int, parcels: pa.Table
) -> pa.Table:
    if bucket < 0:
        return parcels.set_column(0, "receiver", parcels["sender"])
    positions, left, right = read_pairs(parcels)
    ranks, is_duplicate = _rerank(positions, left, right)
    runs = _encode_rank_runs(positions[is_duplicate], ranks[is_duplicate])
    return pack_messages(runs["position"] >> OFFSET_BITS, bucket, runs)


def _rerank(
    positions: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's rank (the minimum position among equal pairs) and whether it occurs more than once."""
    # Sorting on one hashed key is several times faster than on two. Fall back to both keys on a collision.
    keys = hash_tuples(left) + right.view(np.uint64)
    order = np.argsort(keys)
    starts, sizes = find_equal_runs(left[order], right[order])
    group_keys = keys[order[starts]]
    if (group_keys[1:] == group_keys[:-1]).any():
        order = np.lexsort((right, left))
        starts, sizes = find_equal_runs(left[order], right[order])
    ranks = np.empty_like(positions)
    is_duplicate = np.empty(len(positions), bool)
    ranks[order] = np.repeat(np.minimum.reduceat(positions[order], starts), sizes)
    is_duplicate[order] = np.repeat(sizes > 1, sizes)
    return ranks, is_duplicate


def _encode_rank_runs(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    distances = positions - ranks
    starts, lengths = find_equal_runs(
        positions - np.arange(len(ranks)), distances, ranks >> RUN_BITS
    )
    return build_records(RANK_RUN_DTYPE, positions[starts], lengths, distances[starts])

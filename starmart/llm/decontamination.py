"""Detect benchmark questions and answers in training documents with an Aho-Corasick automaton.

Texts are normalised and tokenised into words: A-Z is lower-cased, and non-alphanumeric ASCII characters
are delimiters. One automaton indexes every n-gram of every benchmark item and scans each document once.
Each word is encoded as two symbols, which makes the automaton a third the size of a character-level one
and lets match offsets be converted to word indices and mapped back to the source text. Scanning does not
shuffle documents.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise, repeat

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    flatten,
    struct,
    xxhash64,
)

from starmart.llm.texts import (
    passthrough_columns,
    map_values,
    text_bytes,
    text_digest,
    row_as_struct,
)
from starmart.operators.joins import lookup_join
from starmart.operators.shaping import stack
from starmart.storage import settle

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
NORMALIZATION_TABLE = bytes(
    byte if WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
UNKNOWN_WORD = "  "

SPANS_TYPE = "array<struct<start: long, end: long>>"
RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
# Columns accumulated from earlier passes and merged in the final pass.
ACCUMULATED_COLUMNS = ("item_ids", "word_spans")

Item = tuple[str | None, list[bytes]]


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    keep: Sequence[str] = ("doc_id",),
    automaton_words: int = 100_000,
) -> DataFrame:
    """Find spans where each row's ``text`` shares ``ngram_size`` consecutive words with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns; pass a question and its answer as two rows with the
    same id. A shorter item is matched in full, and an item with no words is ignored. Output columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by any match;
    - ``item_ids``: the distinct matched ids, as sorted strings. Items with a null id match but are not listed;
    - ``word_spans`` and ``spans``: the merged match spans, as word offsets and as code point offsets into
      the source text, with exclusive ends.

    Null text is treated as empty. An automaton uses up to 2 kB per word in every Python worker, so a
    benchmark larger than ``automaton_words`` is matched in multiple passes, with the same result. Each
    pass reads ``docs`` and materialises only its hits, never the texts.
    """
    if ngram_size < 1:
        raise ValueError("window must be positive")
    sc = docs.sparkSession.sparkContext
    previous_hit_cols = [array().cast("array<string>"), array().cast(SPANS_TYPE)]
    previous_hits = []
    for chunk, next_chunk in pairwise(
        chain(_chunk_benchmark(benchmark, ngram_size, automaton_words), [None])
    ):
        matcher = sc.broadcast(_build_automaton(chunk, ngram_size))
        scan = partial(_scan_texts, matcher)
        if next_chunk is not None:
            texts = docs.select(text_digest(), "text")
            hits = map_values(
                texts,
                [*previous_hit_cols, text_bytes()],
                scan,
                RESULT_SCHEMA,
                ["digest"],
            ).filter("n_hit > 0")
            previous_hits.append(settle(hits.select("digest", *ACCUMULATED_COLUMNS)))
            matcher.destroy()
    if previous_hits:
        docs = _join_previous_hits(docs, stack(previous_hits), keep)
        previous_hit_cols = list(map(coalesce, ACCUMULATED_COLUMNS, previous_hit_cols))
    return map_values(
        docs, [*previous_hit_cols, text_bytes()], scan, RESULT_SCHEMA, keep
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Drop rows that share an n-gram with any benchmark item, preserving all columns."""
    packed_df = docs.select(row_as_struct(docs), "text")
    return (
        find_benchmark_overlap(packed_df, benchmark, ngram_size, keep=["row"])
        .filter("n_hit = 0")
        .select("row.*")
    )


def _join_previous_hits(
    docs: DataFrame, hits: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Left-join ``ACCUMULATED_COLUMNS`` onto the ``keep`` and ``text`` columns; texts without hits get nulls."""
    # Duplicate texts have identical hits, so each set has at most one element per pass.
    hits_by_digest = hits.groupBy("digest").agg(
        *(flatten(collect_set(name)).alias(name) for name in ACCUMULATED_COLUMNS)
    )
    row = struct(
        *passthrough_columns(dict.fromkeys([*keep, "text"]), ACCUMULATED_COLUMNS)
    )
    packed_df = docs.select(
        row.alias("row"), text_digest(), xxhash64(row.cast("string")).alias("spread")
    )
    joined_df = lookup_join(
        packed_df, settle(hits_by_digest), "digest", "left", spread_by="spread"
    )
    return joined_df.select("row.*", *ACCUMULATED_COLUMNS)


def _tokenize(data: bytes) -> list[bytes]:
    return data.translate(NORMALIZATION_TABLE).split()


def _chunk_benchmark(
    benchmark: DataFrame, ngram_size: int, max_words: int
) -> Iterator[list[Item]]:
    """Yield one or more chunks of about ``max_words`` words. Longer items are split into overlapping segments."""
    items = benchmark.select(col("item_id").cast("string"), text_bytes())
    chunk, chunk_size = [], 0
    for item_id, data in items.toLocalIterator():
        words = _tokenize(bytes(data))
        for start in range(0, max(len(words) - ngram_size, 0) + bool(words), max_words):
            segment = words[start : start + max_words + ngram_size - 1]
            if chunk and chunk_size + len(segment) > max_words:
                yield chunk
                chunk, chunk_size = [], 0
            chunk.append((item_id, segment))
            chunk_size += len(segment)
    yield chunk


def _build_automaton(
    items: Iterable[Item], ngram_size: int
) -> tuple[dict[bytes, str], ahocorasick.Automaton]:
    """Build the word-to-symbols table and an automaton mapping each n-gram to its length and item ids."""
    symbols, ids_by_pattern = {}, defaultdict(set)
    for item_id, words in items:
        for word in words:
            # The first and second symbols use disjoint ranges, so a match cannot start inside a word.
            high, low = divmod(len(symbols), 64)
            symbols.setdefault(word, chr(64 + low) + chr(128 + high))
        encoded = "".join(map(symbols.get, words))
        for start in range(max(len(words) - ngram_size, 0) + 1):
            ids_by_pattern[encoded[2 * start : 2 * (start + ngram_size)]].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in ids_by_pattern.items():
        automaton.add_word(pattern, (len(pattern) // 2, frozenset(item_ids - {None})))
    automaton.make_automaton()
    return symbols, automaton


def _scan_texts(
    matcher: Broadcast,
    earlier_items: pa.Array,
    earlier_spans: pa.Array,
    texts: pa.Array,
) -> list:
    symbols, automaton = matcher.value
    rows = []
    for item_ids, spans, data in zip(
        earlier_items.to_pylist(), earlier_spans.to_pylist(), texts.to_pylist()
    ):
        words = _tokenize(data)
        hits = [(span["start"], span["end"]) for span in spans]
        matched_id_sets = set()
        if symbols:
            encoded = "".join(map(symbols.get, words, repeat(UNKNOWN_WORD)))
            for last_index, (length, matched_ids) in automaton.iter(encoded):
                end = last_index // 2 + 1
                hits.append((end - length, end))
                matched_id_sets.add(matched_ids)
        word_spans = _merge_hit_spans(hits)
        n_hit = sum(end - start for start, end in word_spans)
        rows.append(
            (
                len(words),
                n_hit,
                sorted(set(item_ids).union(*matched_id_sets)),
                word_spans,
                _to_source_offsets(word_spans, data),
            )
        )
    return list(zip(*rows))


def _merge_hit_spans(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _to_source_offsets(
    word_spans: list[tuple[int, int]], data: bytes
) -> list[tuple[int, int]]:
    if not word_spans:
        return []
    word_offsets = [
        match.span() for match in WORD.finditer(data.decode("utf-8", "replace"))
    ]
    return [
        (word_offsets[start][0], word_offsets[end - 1][1]) for start, end in word_spans
    ]

"""Language identification with hyperdimensional profiles.

Follows Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016).
Every letter has a random vector of +1 and -1. An n-gram's vector *binds* its letter vectors: each is
permuted by its position, and they are multiplied. A text's profile *bundles* its n-grams by summing
their vectors, a language's prototype bundles its texts, and a text is assigned to the prototype with
the highest cosine similarity.

Letter vectors are derived from code points, so they match across tasks without a shared lookup table.
All sums are integers, so the prototypes do not depend on how the rows are partitioned.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from starmart.llm.arrays import (
    find_equal_runs,
    hash_tuples,
    lengths_to_segment_ids,
    sliding_windows,
)
from starmart.llm.texts import slice_batches, decode_texts, map_texts, text_bytes

UNDETERMINED = "und"
SPACE = ord(" ")
SLICE_BYTES = 1 << 18
# Distinct n-grams per page. A task keeps one page of vectors in memory, regardless of text size.
PAGE_NGRAMS = 1 << 15


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as profiles. Case is ignored, and each run of non-letters collapses to one space."""

    dimensions: int = 4096
    ngram: int = 3

    def __post_init__(self):
        if self.dimensions % 64 or not 0 < self.ngram <= self.dimensions // 64:
            raise ValueError(
                "dimensions must be a multiple of 64, and at least 64 times the n-gram length"
            )

    def bundle(self, texts: Sequence[str], targets: np.ndarray) -> np.ndarray:
        """Return a matrix whose row ``t`` sums the profiles of the texts with target ``t``.

        N-grams are weighted by 1 + floor(log2(count in the text)), so one repeated word cannot dominate.
        """
        letters, text_ids = _normalized_code_points(texts)
        windows = sliding_windows(text_ids, self.ngram)
        starts = np.flatnonzero(windows[0] == windows[-1])
        encoded = pa.array(
            hash_tuples(*sliding_windows(letters, self.ngram))[starts]
        ).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.int64)
        ngram_starts = np.empty(len(encoded.dictionary), np.int64)
        ngram_starts[ngram_ids] = starts

        keys, counts = np.unique(
            text_ids[starts] * len(ngram_starts) + ngram_ids, return_counts=True
        )
        text_ids, ngram_ids = np.divmod(keys, max(len(ngram_starts), 1))
        shape = (
            len(ngram_starts) // PAGE_NGRAMS + 1,
            int(targets.max()) + 1,
            PAGE_NGRAMS,
        )
        keys = np.ravel_multi_index(
            (ngram_ids // PAGE_NGRAMS, targets[text_ids], ngram_ids % PAGE_NGRAMS),
            shape,
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        weights = np.bincount(inverse, 1 + np.floor(np.log2(counts))).astype(np.int64)
        pages, target_ids, rows = np.unravel_index(keys, shape)

        @lru_cache(maxsize=1)
        def get_page_vectors(page: int) -> np.ndarray:
            return self._bind(
                letters, ngram_starts[page * PAGE_NGRAMS : (page + 1) * PAGE_NGRAMS]
            )

        bundles = np.zeros((shape[1], self.dimensions), np.int64)
        for start, length in zip(*find_equal_runs(pages, target_ids)):
            run = slice(start, start + length)
            bundles[target_ids[start]] += _weighted_sum(
                get_page_vectors(pages[start]), rows[run], weights[run]
            )
        return bundles

    def _bind(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return bit-packed vectors for the n-grams at ``starts``. A set bit is -1, so XOR multiplies."""
        alphabet, letter_ids = np.unique(
            letters[starts[:, None] + np.arange(self.ngram)], return_inverse=True
        )
        vectors = hash_tuples(alphabet[:, None], np.arange(self.dimensions // 64))
        ngram_vectors = np.zeros((len(starts), self.dimensions // 64), np.uint64)
        for position, column in enumerate(letter_ids.reshape(-1, self.ngram).T):
            ngram_vectors ^= np.roll(vectors, position, axis=1)[column]
        return ngram_vectors.view(np.uint8)


def _weighted_sum(
    vectors: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute a weighted sum of bit-packed vectors, one weight bit at a time, using uint8 accumulators."""
    negative_counts = np.zeros(8 * vectors.shape[1], np.int64)
    for bit in range(int(weights.max()).bit_length()):
        selected_rows = rows[weights >> bit & 1 == 1]
        for start in range(0, len(selected_rows), 255):
            bits = np.unpackbits(vectors[selected_rows[start : start + 255]], axis=1)
            negative_counts += bits.sum(axis=0, dtype=np.uint8).astype(np.int64) << bit
    return weights.sum() - 2 * negative_counts


def _normalized_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with single spaces around words, and the text index of each."""
    padded = [f" {unicodedata.normalize('NFC', text).lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_ids = lengths_to_segment_ids([len(text) for text in padded])
    lookup_table = np.full(code_points.max() + 1, SPACE, np.uint64)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup_table[code_point] = code_point
    letters = lookup_table[code_points]
    keep_mask = np.ones(len(letters), bool)
    keep_mask[1:] = (
        (letters[1:] != SPACE)
        | (letters[:-1] != SPACE)
        | (text_ids[1:] != text_ids[:-1])
    )
    return letters[keep_mask], text_ids[keep_mask]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class LanguageModel:
    encoder: Encoder
    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's language and cosine similarity. Ties go to the language that sorts first."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        profiles = _normalize_rows(self.encoder.bundle(texts, np.arange(len(texts))))
        scores = np.einsum("td,ld->tl", profiles, self.prototypes)
        has_letters = [any(map(str.isalpha, text)) for text in texts]
        labels = np.where(
            has_letters,
            np.array(self.languages, object)[scores.argmax(axis=1)],
            UNDETERMINED,
        )
        return labels.tolist(), scores.max(axis=1).clip(0, 1).round(9) * has_letters


def fit_language_model(
    docs: DataFrame, encoder: Encoder = Encoder(), max_languages: int = 1000
) -> LanguageModel:
    """Fit one prototype per ``lang`` from the ``text`` of all rows with a non-null language.

    The model is sent to every task, so more than ``max_languages`` languages raises ``ValueError``.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), text_bytes()
    )
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    language_ids = {language: index for index, language in enumerate(languages)}

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in slice_batches(batches, SLICE_BYTES):
            encoded_labels = batch.column(0).dictionary_encode()
            bundles = encoder.bundle(
                decode_texts(batch.column(1)), encoded_labels.indices.to_numpy()
            )
            for language, bundle in zip(encoded_labels.dictionary.to_pylist(), bundles):
                sums[language_ids[language]] += bundle
        if sums:
            yield pa.record_batch(
                {"language": list(sums), "bundle": list(sums.values())}
            )

    totals = (
        labelled.mapInArrow(bundle_partition, "language long, bundle array<long>")
        .select("language", posexplode("bundle").alias("dimension", "value"))
        .groupBy("language", "dimension")
        .sum("value")
    )
    rows, columns, values = (column.to_numpy() for column in totals.toArrow().columns)
    prototypes = np.zeros((len(languages), encoder.dimensions))
    prototypes[rows, columns] = values
    return LanguageModel(encoder, languages, _normalize_rows(prototypes))


def identify_language(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``lang_pred`` and ``score`` (cosine similarity, from 0 to 1) for each row's ``text``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model was
    fitted on no rows.
    """
    result_schema = "lang_pred string, score double"
    return map_texts(docs, model.predict, result_schema, keep, slice_size=SLICE_BYTES)

"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Encoding processes the distinct words of a partition in batches of a few megabytes of text. An inverted index
maps each mergeable pair to its positions. Applicable merges run in ascending rank order, each vectorized over
all its positions, and a merge updates only the position lists of the two pairs that it creates.
"""

import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from tokenizers import Regex
from tokenizers.normalizers import Replace

from starmart.llm.arrays import (
    distinct,
    find_equal_runs,
    lengths_to_offsets,
    concat_ranges,
)
from starmart.llm.texts import decode_texts, map_texts, map_values

# Byte-level pre-tokenization regex, with placeholders for the letter, number and whitespace classes.
WORD_PATTERN = (
    "'(?:s|t|re|ve|m|ll|d)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
# Bytes that map to their own code point in a vocabulary file. The others map to U+0100 and up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
SLICE_BYTES = 6 << 20
INDEX_BATCH_SIZE = 1 << 20
WORD_END, MERGED_AWAY = -1, -2


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class Vocabulary:
    pieces: list[bytes]
    byte_ids: list[int]
    # One (left id, right id, merged id) row per merge rule, ordered by rank.
    merges: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a byte-level BPE vocabulary from ``tokenizers`` JSON. Truncation and padding are ignored."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        unprintable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
        char_to_byte |= {
            chr(0x100 + offset): byte for offset, byte in enumerate(unprintable)
        }

        token_to_id = config["model"]["vocab"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pieces = [b""] * (max(*token_to_id.values(), *special_ids.values()) + 1)
        for token, token_id in (token_to_id | special_ids).items():
            is_byte_encoded = char_to_byte.keys() >= set(token)
            pieces[token_id] = (
                bytes(map(char_to_byte.get, token))
                if is_byte_encoded
                else token.encode()
            )
        byte_ids = [
            token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        return cls(
            pieces, byte_ids, np.array(merges, np.int32).reshape(-1, 3), special_ids
        )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class PairIndex:
    """A doubly linked list of tokens with an index from merge rank to the pair's start positions.

    Entries are invalidated lazily: those made stale by a merge are skipped when their rank is processed.
    """

    def __init__(self, tokens: np.ndarray, merges: np.ndarray):
        self.tokens = tokens
        self.merges = merges
        keys = _pair_keys(merges[:, 0], merges[:, 1])
        self.rank_of_key = np.argsort(keys).astype(np.int32)
        self.keys = np.append(keys[self.rank_of_key], np.iinfo(np.int64).max)
        self.before = np.arange(-1, len(tokens) - 1, dtype=np.int32)
        self.after = self.before + 2
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for starts in np.array_split(
            self.before[1:], len(tokens) // INDEX_BATCH_SIZE + 1
        ):
            self._add(starts)

    def merge_all(self) -> np.ndarray:
        """Apply all pending merges in ascending rank order and return the resulting tokens."""
        while self.active:
            rank = heapq.heappop(self.active)
            self._merge(np.concatenate(self.positions.pop(rank)), *self.merges[rank])
        return self.tokens[self.tokens != MERGED_AWAY]

    def _merge(
        self, starts: np.ndarray, left_id: int, right_id: int, merged_id: int
    ) -> None:
        starts = starts[
            (self.tokens[starts] == left_id)
            & (self.tokens[self.after[starts]] == right_id)
        ]
        if not len(starts):
            return
        if left_id == right_id:
            # Pairs overlap in a run of identical tokens, so merge every other pair from the left.
            starts = np.sort(starts)
            _, lengths = find_equal_runs(
                np.cumsum(self.before[starts] != np.roll(starts, 1))
            )
            starts = starts[concat_ranges(np.zeros_like(lengths), lengths) % 2 == 0]
        right_positions = self.after[starts]
        self.tokens[starts], self.tokens[right_positions] = merged_id, MERGED_AWAY
        self.after[starts] = self.after[right_positions]
        self.before[self.after[right_positions]] = starts
        self._add(distinct(np.concatenate([self.before[starts], starts])))

    def _add(self, starts: np.ndarray) -> None:
        keys = _pair_keys(self.tokens[starts], self.tokens[self.after[starts]])
        key_indices = np.searchsorted(self.keys, keys)
        is_mergeable = self.keys[key_indices] == keys
        ranks = self.rank_of_key[key_indices[is_mergeable]]
        order = np.argsort(ranks)
        ranks = ranks[order]
        starts = starts[is_mergeable][order]
        run_offsets, run_lengths = find_equal_runs(ranks)
        for rank, offset, length in zip(
            ranks[run_offsets].tolist(), run_offsets.tolist(), run_lengths.tolist()
        ):
            if rank not in self.positions:
                heapq.heappush(self.active, rank)
            self.positions.setdefault(rank, []).append(starts[offset : offset + length])


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Pack each token id pair into an int64 key, which is negative if either id is ``WORD_END``."""
    return left_ids.astype(np.int64) << 32 | right_ids


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.special = sorted(vocabulary.special_ids, key=len, reverse=True)
        self.around_special = re.compile(
            f"({'|'.join(map(re.escape, self.special)) or '(?!)'})"
        )
        # The BMP-only pattern is several times faster, and few texts use code points above U+FFFF.
        self.basic_words = _word_pattern(0x10000)
        self.all_words = _word_pattern(0x110000)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        word_to_index = defaultdict(
            count(len(self.special)).__next__, zip(self.special, count())
        )
        word_indices = [
            np.fromiter(map(word_to_index.__getitem__, self._split(text)), np.int32)
            for text in texts
        ]
        regular_ids = _encode_words(
            self.vocabulary, list(word_to_index)[len(self.special) :]
        )
        special_ids = [[self.vocabulary.special_ids[token]] for token in self.special]
        distinct_encodings = pa.concat_arrays(
            [pa.array(special_ids, regular_ids.type), regular_ids]
        )
        word_encodings = distinct_encodings.take(np.concatenate(word_indices))
        text_offsets = lengths_to_offsets([len(indices) for indices in word_indices])
        return pa.ListArray.from_arrays(
            word_encodings.offsets.take(text_offsets), word_encodings.values
        )

    def _split(self, text: str) -> list[str]:
        pattern = (
            self.basic_words
            if text.isascii() or not NON_BMP_PATTERN.search(text)
            else self.all_words
        )
        words = []
        for index, part in enumerate(self.around_special.split(text)):
            words += [part] if index % 2 else pattern.findall(part)
        return words


def _word_pattern(code_point_limit: int) -> re.Pattern:
    """Compile ``WORD_PATTERN`` for code points below ``code_point_limit``.

    Each Unicode version adds letters, so the character classes are derived from the ``tokenizers`` library.
    """
    code_points = np.r_[0:0xD800, 0xE000:code_point_limit].astype("<u4")
    alphabet = code_points.tobytes().decode("utf-32-le")
    classes = {}
    for name, class_pattern in CHARACTER_CLASSES.items():
        chars = Replace(Regex(f"[^{class_pattern}]++"), "").normalize_str(alphabet)
        starts, lengths = find_equal_runs(
            np.frombuffer(chars.encode("utf-32-le"), "<u4") - np.arange(len(chars))
        )
        classes[name] = "".join(
            f"{chars[start]}-{chars[start + n - 1]}"
            for start, n in zip(starts, lengths)
        )
    return re.compile(WORD_PATTERN.format(**classes))


def _encode_words(vocabulary: Vocabulary, words: Iterable[str]) -> pa.ListArray:
    # The byte 0xFF never occurs in UTF-8, so it is safe to use as a word delimiter.
    data = np.frombuffer(b"\xff".join([b"", *map(str.encode, words), b""]), np.uint8)
    tokens = np.array([*vocabulary.byte_ids[:-1], WORD_END], np.int32)[data]
    ids = PairIndex(tokens, vocabulary.merges).merge_all()
    boundaries = np.flatnonzero(ids == WORD_END)
    return pa.ListArray.from_arrays(
        boundaries - np.arange(len(boundaries)), ids[ids != WORD_END]
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Encode each row's ``text`` as ``token_ids``. Null or empty text yields an empty array.

    Special tokens are not added automatically, but any that appear in the text map to their ids. With
    ``verify``, the ids are decoded in the same task, and ``round_trip`` indicates whether the result
    matches the original text.
    """
    encoder = Encoder(vocabulary)
    pieces = pa.array(vocabulary.pieces, pa.binary())

    def encode_batch(texts: list[str]) -> list:
        ids = encoder.encode(texts)
        return (
            [ids, list(map(str.__eq__, texts, _decode(pieces, ids)))]
            if verify
            else [ids]
        )

    output_schema = (
        "token_ids array<int>, round_trip boolean" if verify else "token_ids array<int>"
    )
    return map_texts(docs, encode_batch, output_schema, keep, slice_size=SLICE_BYTES)


def decode_tokens(
    encoded_df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids`` to ``text``, including special tokens.

    Null and unknown ids are skipped, a null array yields an empty string, and invalid UTF-8 sequences
    are replaced with U+FFFD.
    """
    pieces = pa.array(vocabulary.pieces, pa.binary())
    inputs = [coalesce("token_ids", array())]
    return map_values(
        encoded_df,
        inputs,
        lambda id_lists: [_decode(pieces, id_lists)],
        "text string",
        keep,
    )


def _decode(pieces: pa.BinaryArray, id_lists: pa.ListArray) -> list[str]:
    ids = id_lists.flatten()
    in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(pieces)))
    token_bytes = pieces.take(pc.if_else(in_vocabulary, ids, None)).fill_null(b"")
    bytes_by_row = pa.ListArray.from_arrays(
        lengths_to_offsets(id_lists.value_lengths().to_numpy()), token_bytes
    )
    return decode_texts(pc.binary_join(bytes_by_row, b""))

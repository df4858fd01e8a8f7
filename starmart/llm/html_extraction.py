"""Extract the main text of web pages with a recurrent block labeller.

Based on Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model" (2020).
A page is represented as a sequence of leaf blocks. Each block is encoded as a feature vector of its tag
path, innermost page section, hashed bag of words and a few hand-crafted features. A bidirectional LSTM
processes the whole page and classifies each block as article text or boilerplate.
"""

from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from starmart.llm.arrays import lengths_to_segment_ids
from starmart.llm.html_blocks import (
    HEADINGS,
    PATH_BIT,
    NUM_PATH_BITS,
    Block,
    leaf_blocks,
)
from starmart.llm.html_examples import (
    Example,
    generate_layout_examples,
    infer_labels_from_markup,
)
from starmart.llm.lstm import BiLstm
from starmart.llm.texts import bounded_sample, decode_texts, map_texts, text_bytes

WORD_HASH_BUCKETS = 64
BLOCK_BATCH_SIZE = 4_096
# Longer training pages are split into sequences of this many blocks. Inference always uses the whole page.
TRAINING_BLOCKS = 100


def vectorize_blocks(blocks: list[Block]) -> Iterator[np.ndarray]:
    """Yield feature vectors for a page's blocks in batches of at most ``BLOCK_BATCH_SIZE`` rows."""
    parent_ratios = _text_shares(blocks, [block.parent for block in blocks])
    region_ratios = _text_shares(blocks, [block.region for block in blocks])
    regions_with_h1 = {block.region for block in blocks if block.tag == "h1"}
    previous_blocks = blocks[:1] + blocks
    for start in range(0, len(blocks), BLOCK_BATCH_SIZE):
        batch = blocks[start : start + BLOCK_BATCH_SIZE]
        block_features = [
            _block_features(block, previous_blocks[index])
            for index, block in enumerate(batch, start)
        ]
        context_features = [
            (
                parent_ratios[block.parent],
                region_ratios[block.region],
                block.region in regions_with_h1,
            )
            for block in batch
        ]
        yield np.hstack(
            [
                _path_vectors(batch),
                _word_vectors(batch),
                block_features,
                context_features,
            ],
            dtype=np.float32,
        )


def _text_shares(
    blocks: list[Block], group_keys: list[Hashable]
) -> dict[Hashable, float]:
    """Return each group's non-link character count, normalised by the maximum across groups."""
    char_counts = Counter()
    for block, key in zip(blocks, group_keys):
        char_counts[key] += len(block.text) * (1 - block.link_share)
    max_count = max([1, *char_counts.values()])
    return {key: count / max_count for key, count in char_counts.items()}


def _path_vectors(blocks: list[Block]) -> np.ndarray:
    """Return a multi-hot vector per block: its path bits followed by its innermost region's bits."""
    n_bits = NUM_PATH_BITS + len(PATH_BIT)
    paths = (block.path | block.region.parts << NUM_PATH_BITS for block in blocks)
    packed = b"".join(path.to_bytes(n_bits // 8 + 1, "little") for path in paths)
    return np.unpackbits(
        np.frombuffer(packed, np.uint8).reshape(len(blocks), -1), 1, n_bits, "little"
    )


def _word_vectors(blocks: list[Block]) -> np.ndarray:
    """Return hashed term frequencies per block, smoothed towards zero for short blocks."""
    words = [block.text.lower().encode().split() for block in blocks]
    lengths = np.array([len(block_words) for block_words in words])
    buckets = (
        np.array(
            [crc32(word) for block_words in words for word in block_words], np.int64
        )
        % WORD_HASH_BUCKETS
    )
    counts = np.bincount(
        lengths_to_segment_ids(lengths) * WORD_HASH_BUCKETS + buckets,
        minlength=len(blocks) * WORD_HASH_BUCKETS,
    )
    return counts.reshape(len(blocks), -1) / (lengths[:, None] + 4)


def _block_features(block: Block, previous: Block) -> tuple[float, ...]:
    return (
        1,
        min(len(block.text).bit_length(), 10) / 5 - 1,
        block.link_share,
        block.text.endswith((".", "!", "?", "。")),
        "©" in block.text,
        block.tag == "p",
        block.tag in HEADINGS,
        block.region is previous.region,
        block.parent == previous.parent,
        block.depth > previous.depth,
        block.depth < previous.depth,
    )


def train_block_labeller(examples: Iterable[Example]) -> BiLstm:
    """Train a labeller on per-page ``(blocks, labels)`` pairs, where True marks article text."""
    vectors, labels = [], []
    for blocks, page_labels in examples:
        if blocks:
            split_indices = range(TRAINING_BLOCKS, len(blocks), TRAINING_BLOCKS)
            vectors += np.split(
                np.concatenate(list(vectorize_blocks(blocks))), split_indices
            )
            labels += np.split(np.array(page_labels, np.float32), split_indices)
    labeller = BiLstm(vectors[0].shape[1])
    labeller.fit(vectors, labels)
    return labeller


def fit_block_labeller(
    pages: DataFrame,
    sample_pages: int = 400,
    sample_bytes: int = 8 << 20,
    n_layouts: int = 1_500,
) -> BiLstm:
    """Train a labeller without manual annotation, as described in ``html_examples``.

    Uses a random sample of the ``html`` column, limited by ``sample_pages`` and ``sample_bytes``, plus
    ``n_layouts`` synthetic pages. The synthetic pages alone are sufficient if ``pages`` is empty.
    """
    sample = bounded_sample(pages.select("html"), "html", sample_pages, sample_bytes)
    parsed = map(
        leaf_blocks,
        sorted(decode_texts(sample.select(text_bytes("html")).toArrow()[0])),
    )
    labelled = [
        (blocks, labels)
        for blocks in parsed
        if (labels := infer_labels_from_markup(blocks))
    ]
    texts = [
        block.text
        for blocks, labels in labelled
        for block, is_article in zip(blocks, labels)
        if is_article
    ]
    return train_block_labeller(
        [*labelled, *generate_layout_examples(texts, n_layouts)]
    )


def extract_article_texts(labeller: BiLstm, pages: Sequence[str]) -> list[str]:
    parsed = [leaf_blocks(html) for html in pages]
    embeddings = [
        labeller.embed(vectors)
        for blocks in parsed
        for vectors in vectorize_blocks(blocks)
    ]
    lengths = np.array([len(blocks) for blocks in parsed])
    predictions = iter(
        labeller.logits(np.concatenate(embeddings), lengths) > 0 if embeddings else ()
    )
    return [
        "\n".join([block.text for block in blocks if next(predictions)])
        for blocks in parsed
    ]


def extract_main_text(
    pages: DataFrame, labeller: BiLstm, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Extract the article from each row's ``html`` into ``text``, one block per line in document order.

    Character references are decoded, and whitespace within a block, including ``<br>``, is collapsed to a
    single space. Null pages, empty pages and pages without an article produce an empty string.
    """
    return map_texts(
        pages,
        lambda html: [extract_article_texts(labeller, html)],
        "text string",
        keep,
        "html",
    )

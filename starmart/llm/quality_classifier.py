"""Text quality classifier using a linear support vector machine on naive Bayes features.

Implements NBSVM (Wang and Manning, "Baselines and Bigrams", 2012). Each text is represented as a set of
hashed n-grams. Each binary feature is scaled by its log-count ratio between the two classes, and a
hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008).

N-grams are built from words and word *shapes*, such as ``Aa,`` or ``A!!``, with a dedicated shape for a word
that repeats the previous one. Shapes generalize to words and languages absent from the training data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, xxhash64
from xxhash import xxh3_64_intdigest

from starmart.llm.arrays import (
    distinct,
    hash_tuples,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sigmoid,
    sliding_windows,
)
from starmart.llm.texts import bounded_sample, map_texts, row_as_struct
from starmart.storage import materialize

FEATURE_BITS = 20
WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3, 4, 6, 8)
SHAPE_RULES = (
    (r"\p{Lu}+", "A"),
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"\p{N}+", "0"),
)
MARGIN_SCALE = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    # Row and byte limits for the random sample of labelled rows used for training.
    sample_rows: int = 20_000
    sample_bytes: int = 32 << 20
    smoothing: float = 1.0
    cost: float = 10.0
    max_epochs: int = 30
    tolerance: float = 0.05


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the sigmoid of each text's scaled margin. The decision boundary is 0.5."""
        text_ids, features = ngram_indicators(texts)
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(text_ids, values * values, len(texts)))
        dot_products = np.bincount(
            text_ids, values * self.weights[features], len(texts)
        )
        return sigmoid(
            MARGIN_SCALE * (dot_products / np.maximum(norms, 1e-9) + self.bias)
        )


def ngram_indicators(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays."""
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pa.array(texts, pa.large_string()))
    )
    tokens = token_lists.flatten().dictionary_encode()
    text_ids = lengths_to_segment_ids(token_lists.value_lengths().to_numpy())
    token_ids = tokens.indices.to_numpy()
    shapes = tokens.dictionary
    for pattern, symbol in SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    word_hashes = _hash_strings(pc.utf8_lower(tokens.dictionary))[token_ids]
    shape_hashes = ~_hash_strings(shapes)[token_ids]
    shape_hashes[1:][
        (token_ids[1:] == token_ids[:-1]) & (text_ids[1:] == text_ids[:-1])
    ] = 0

    packed_pairs = []
    for hashes, ngram_sizes in (
        (word_hashes, WORD_NGRAMS),
        (shape_hashes, SHAPE_NGRAMS),
    ):
        for n in ngram_sizes:
            window_text_ids = sliding_windows(text_ids, n)
            features = (
                hash_tuples(*sliding_windows(hashes, n)) >> np.uint64(64 - FEATURE_BITS)
            ).view(np.int64)
            packed_pairs.append(
                (window_text_ids[0] << FEATURE_BITS | features)[
                    window_text_ids[0] == window_text_ids[-1]
                ]
            )
    return np.divmod(distinct(np.concatenate(packed_pairs)), 1 << FEATURE_BITS)


def _hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, strings.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Other label values, including nulls, are ignored. Multiple labels for a document are resolved by majority
    vote, and ties are dropped. Duplicate texts count once per label. With no labels, every score is 0.5.
    With only one class, that class is predicted for every text.
    """
    votes = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("share"))
    )
    # Cap the labels so they can be broadcast, which avoids shuffling the texts for the join.
    sampled_labels = materialize(
        votes.filter("share <> 0.5")
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.sample_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_docs.selectExpr("share > 0.5 AS good", "text")
    sample = bounded_sample(examples, "text", config.sample_rows, config.sample_bytes)

    def featurize(texts: list[str]) -> list[pa.Array]:
        text_ids, features = ngram_indicators(texts)
        offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
        return [pa.ListArray.from_arrays(offsets, features.astype(np.int32))]

    keyed_sample = sample.withColumn("key", xxhash64("good", "text"))
    table = map_texts(
        keyed_sample, featurize, "features array<int>", ["key", "good"]
    ).toArrow()
    order = np.argsort(table["key"].to_numpy())
    feature_rows = [table["features"][i].values.to_numpy() for i in order]
    is_positive = table["good"].to_numpy()[order]
    ratios = log_count_ratios(feature_rows, is_positive, config.smoothing)
    return QualityModel(
        ratios,
        *dual_coordinate_descent(
            feature_rows, np.where(is_positive, 1.0, -1.0), ratios, config
        ),
    )


def log_count_ratios(
    feature_rows: Sequence[np.ndarray], is_positive: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each feature's document frequency in the positive and negative classes.

    Smoothing pseudo-counts are proportional to class size, so an unseen feature has a log ratio of 0
    regardless of class imbalance.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS))
    for features, label in zip(feature_rows, is_positive.astype(int)):
        counts[label, features] += 1
    class_sizes = np.bincount(is_positive.astype(int), minlength=2)
    if not class_sizes.all():
        return np.zeros(1 << FEATURE_BITS, np.float32)
    rates = counts / class_sizes[:, None] + smoothing / class_sizes.min()
    return np.log(rates[1] / rates[0]).astype(np.float32)


def dual_coordinate_descent(
    feature_rows: Sequence[np.ndarray],
    signed_labels: np.ndarray,
    ratios: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize ``|w|^2 / 2 + cost * hinge loss``.

    Each row's vector consists of the L2-normalized ``ratios`` of its features and a constant 1 for the bias.
    """
    weights = np.zeros(len(ratios), np.float32)
    bias = 0.0
    duals = np.zeros(len(feature_rows))
    vectors = [
        ratios[features] / max(np.linalg.norm(ratios[features]), 1e-9)
        for features in feature_rows
    ]
    rng = np.random.default_rng(0)
    for _ in range(config.max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(feature_rows)):
            features, vector, label = (
                feature_rows[i],
                vectors[i],
                float(signed_labels[i]),
            )
            gradient = label * (float(weights.take(features) @ vector) + bias) - 1
            if (
                gradient >= 0
                and duals[i] == 0
                or gradient <= 0
                and duals[i] == config.cost
            ):
                continue
            max_violation = max(max_violation, abs(gradient))
            new_dual = min(
                max(duals[i] - gradient / (float(vector @ vector) + 1), 0), config.cost
            )
            step, duals[i] = float(new_dual - duals[i]) * label, new_dual
            weights[features] += step * vector
            bias += step
        if max_violation < config.tolerance:
            break
    return weights, bias


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``score`` (0 to 1, higher is better) and ``predicted`` (1 if score >= 0.5) for each ``text``.

    Null, empty and blank texts are all scored as a single empty token.
    """

    def predict_batch(texts: list[str]) -> list[np.ndarray]:
        scores = model.scores(texts)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return map_texts(docs, predict_batch, "score double, predicted int", keep)


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter out rows classified as low quality, preserving all input columns."""
    rows = docs.select(row_as_struct(docs), "text")
    return (
        score_quality(rows, model, keep=["row"]).filter("predicted = 1").select("row.*")
    )

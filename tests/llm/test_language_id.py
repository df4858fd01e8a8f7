import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import language_id, queries
from starmart.llm.arrays import hash_tuples
from starmart.llm.language_id import Encoder, fit_language_model, identify_language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)

# Synthetic languages, two of which share most of their letters.
ALPHABETS = {"aa": "abcdef", "bb": "cdefgh", "gr": "αβγδεζ"}


def labelled_documents(spark):
    rows = [
        (seed, generate_text(seed, 80, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for seed in range(9)
    ]
    return documents(
        spark, [*rows, (1, "qqq www", None), (None, None, "aa")], lang=pa.string()
    )


@pytest.mark.parametrize("page_ngrams", [language_id.PAGE_NGRAMS, 7])
def test_profile_is_sum_of_bound_and_permuted_letter_vectors(monkeypatch, page_ngrams):
    monkeypatch.setattr(language_id, "PAGE_NGRAMS", page_ngrams)

    def encode_letter(character, position):
        bits = np.unpackbits(
            hash_tuples(np.array([ord(character)]), np.arange(4)).view(np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 64 * position)

    text = " " + generate_text(1, 400) + " "
    expected = sum(
        (1 + int(math.log2(count)))
        * encode_letter(ngram[0], 0)
        * encode_letter(ngram[1], 1)
        * encode_letter(ngram[2], 2)
        for ngram, count in Counter(zip(text, text[1:], text[2:])).items()
    )
    profiles = Encoder(dimensions=256).bundle(
        ["", text.upper().replace(" ", ", 1 ")], np.arange(2)
    )
    assert not profiles[0].any() and profiles[1].tolist() == expected.tolist()


def test_long_text_with_large_alphabet_does_not_materialize_all_ngram_vectors():
    text = "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x6000, 400_000)))
    tracemalloc.start()
    try:
        Encoder().bundle([text], np.arange(1))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(text) * Encoder().dimensions // 8


def test_predicts_language_for_unseen_and_edge_case_texts(spark):
    model = fit_language_model(with_clashing_columns(labelled_documents(spark)))
    rows = [
        (doc_id, generate_text(50, 30, alphabet))
        for doc_id, alphabet in enumerate(ALPHABETS.values())
    ]
    rows += [(3, "12 + 34 ½"), (4, "1 " * 200_000 + rows[2][1]), *EDGE_CASE_ROWS]
    scored_rows = identify_language(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    predicted = {row.doc_id: row.lang_pred for row in scored_rows}
    assert [predicted[doc_id] for doc_id in range(5)] == ["aa", "bb", "gr", "und", "gr"]
    assert [predicted[doc_id] for doc_id in (9001, 9002, 9003)] == ["und"] * 3
    assert predicted[9004] in ALPHABETS


def test_prototypes_do_not_depend_on_partitioning(spark):
    model_a, model_b = (
        fit_language_model(labelled_documents(spark).repartition(n_partitions))
        for n_partitions in (1, 5)
    )
    assert np.array_equal(model_a.prototypes, model_b.prototypes)


def test_handles_empty_input_and_rejects_too_many_languages(spark):
    model = fit_language_model(documents(spark, [], lang=pa.string()))
    assert model.predict(["words"])[0] == ["und"]
    assert identify_language(documents(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(labelled_documents(spark), max_languages=2)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).filter("held_out")
    labels_df = queries.read_table(spark, sample_dir, "documents")
    assert (
        predictions_df.join(labels_df, "doc_id")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )

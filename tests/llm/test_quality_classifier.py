import math

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.quality_classifier import (
    TrainingConfig,
    drop_low_quality,
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
    ngram_indicators,
    score_quality,
)
from starmart.llm.texts import bounded_sample
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def generate_synthetic_text(seed):
    """Generate clean text for odd seeds, and text corrupted with symbols or repeated words for even seeds."""
    text = generate_text(seed, 60)
    if seed % 2:
        return text
    return (
        text.replace(" ", "$$$ ")
        if seed % 4
        else " ".join(f"{word} " * 9 for word in text.split()[:6])
    )


def test_log_count_ratios_compare_feature_rates_between_classes():
    rows = [np.array(features) for features in ([0, 1], [0], [0], [1, 2])]
    ratios = log_count_ratios(rows, np.array([True, True, True, False]), smoothing=1)
    assert ratios[:4] == pytest.approx(
        [math.log(2), math.log(2 / 3), math.log(1 / 2), 0]
    )


def test_coordinate_descent_maximizes_margin():
    rows = [np.array([0]), np.array([1])]
    signs = np.array([1.0, -1.0])
    weights, bias = dual_coordinate_descent(
        rows, signs, np.array([2.0, -3.0]), TrainingConfig(tolerance=1e-6)
    )
    assert [*weights, bias] == pytest.approx([1, 1, 0], abs=1e-3)


def test_features_do_not_depend_on_other_texts_in_batch():
    doc_indices, features = ngram_indicators(["x a", "a b a", "a", ""])
    assert (
        features[doc_indices == 1].tolist() == ngram_indicators(["a b a"])[1].tolist()
    )


def test_classifies_unseen_texts_despite_edge_case_rows_and_labels(spark):
    rows = [(i, generate_synthetic_text(i)) for i in range(200)] + [
        (201, generate_text(0, 60_000))
    ]
    docs_df = with_clashing_columns(documents(spark, rows + EDGE_CASE_ROWS))
    label_rows = [(i, i % 2) for i in range(150)] + [
        (1, 1),
        (2, 1),
        (3, None),
        (None, 0),
        (777, 0),
    ]
    model = fit_quality_model(docs_df, labels(spark, label_rows))
    scored_rows = score_quality(docs_df, model).collect()
    assert len(scored_rows) == len(rows + EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert (
        len({row.score for row in scored_rows if row.doc_id in (9001, 9002, 9003)}) == 1
    )
    filtered_df = drop_low_quality(docs_df.filter("doc_id BETWEEN 150 AND 201"), model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(151, 202, 2)
    )


@pytest.mark.parametrize(
    "known, predicted", [([], 1), ([(9004, 0)], 0), ([(9004, 1)], 1)]
)
def test_prediction_is_constant_with_no_labels_or_single_class(spark, known, predicted):
    model = fit_quality_model(documents(spark, EDGE_CASE_ROWS), labels(spark, known))
    assert (model.scores(["", "any words"]) >= 0.5).tolist() == [predicted] * 2


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        score_quality(
            docs_df, fit_quality_model(docs_df, labels(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df = documents(
        spark, [(i, f"{i:010d}") for i in range(50)] * 3 + [(99, "x" * 900)]
    )
    assert [
        bounded_sample(docs_df, "text", 80, max_bytes).count()
        for max_bytes in (75, 800)
    ] == [7, 50]
    assert bounded_sample(docs_df, "text", 5, 10_000).count() == 5


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions_df = queries.quality_classifier(spark, sample_dir).filter("held_out")
    labels_df = queries.read_table(spark, sample_dir, "labels")
    assert (
        predictions_df.join(labels_df, "doc_id")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        > 0.98
    )

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from starmart.llm import queries
from starmart.llm.quality_rules import BASE_COLUMNS, apply_quality_rules, jensen_shannon
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)


def compute_reference_base_metrics(doc_id, text):
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeat_starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    n_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def generate_sentences(seed, stop_words):
    """Generate synthetic prose in which every other word is one of the language's stop words."""
    rng = random.Random(seed)
    return (
        " ".join(
            f"{rng.choice(stop_words)} {word}"
            for word in generate_text(seed, 100).split()
        )
        + "."
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ("a ", "b ", "a ", "b\n", "#é😀 ", "\n", " \r\n")
    rows = [(i, "".join(rng.choices(fragments[: 2 + i % 6], k=i))) for i in range(90)]
    rows += [
        (100, "x " * 8),
        (101, "x " * 9),
        (102, generate_text(1, 60_000) + " " + generate_text(1, 11)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "if(doc_id < 50, 'a', NULL) AS lang"
    )
    metrics_df = apply_quality_rules(docs_df).select("doc_id", *BASE_COLUMNS)
    assert_rows(metrics_df, [compute_reference_base_metrics(*row) for row in rows])


def test_texts_are_evaluated_against_per_language_statistics(spark, no_broadcast):
    english = ("the", "of", "and")
    german = ("der", "die", "und")
    clean = [(i, generate_sentences(i, english), "en") for i in range(20)]
    clean += [(i, generate_sentences(i, german), "de") for i in range(20, 40)]
    exempt = [
        (40, generate_text(40, 30), "en"),
        (41, generate_text(41, 200), "rare"),
        (42, generate_text(42, 200), None),
    ]
    low_quality = [
        (50, generate_text(50, 200), "en"),
        (51, generate_sentences(51, german), "en"),
        (52, generate_text(52, 30).upper(), "en"),
    ]
    low_quality += [
        (53, generate_sentences(53, english).replace(" ", "### "), "en")
    ] * 25
    result_df = apply_quality_rules(
        documents(spark, clean + exempt + low_quality, lang=pa.string())
    )
    assert_rows(
        result_df.select("doc_id", "kept"),
        [(row[0], row[0] < 50) for row in clean + exempt + low_quality],
    )


def test_jensen_shannon_distance_matches_formula(spark):
    def compute_distance(counts, reference):
        return (
            spark.range(1)
            .select(jensen_shannon(lit(counts), lit(reference)))
            .first()[0]
        )

    divergence = (math.log2(4 / 3) + 0.5 * math.log2(2 / 3) + 0.5) / 2
    assert compute_distance([100, 0], [0.5, 0.5]) == pytest.approx(
        math.sqrt(divergence - 1 / (800 * math.log(2)))
    )
    assert compute_distance([5, 5], [0.5, 0.5]) == 0


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [], lang=pa.string())).collect() == []


def test_quality_filter_agrees_with_labels_on_sample_data(spark, sample_dir):
    result_df = queries.quality_rules(spark, sample_dir).filter("NOT base_failed")
    labelled_df = result_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.2

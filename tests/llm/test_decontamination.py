import random
import re

import pytest

from starmart.llm import decontamination, queries
from starmart.llm.decontamination import drop_contaminated, find_benchmark_overlap
from starmart.storage import settle
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)

# Synthetic benchmark items: long and short texts, two that overlap, a duplicate ID, and edge cases.
BENCHMARK_ITEMS = [
    *(
        (10, generate_text(1, 70)),
        (9, generate_text(1, 14)),
        (3, "Short, one!"),
        (3, "Étape 漢字"),
        (4, "?!"),
        (5, None),
    ),
    (None, "fifty bytes"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(doc_id, text):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = tokenize_words(item)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
            if item
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions |= set(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("automaton_words", [100_000, 40])
def test_single_and_multi_pass_overlap_match_brute_force(spark, automaton_words):
    rng, item_words, rows = random.Random(4), generate_text(1, 70).split(), []
    for i in range(60):
        quote = rng.choice((" ", "_", ",\n")).join(
            item_words[i : i + rng.randint(8, 25)]
        )
        rows.append(
            (
                i,
                f"{generate_text(i + 5, 6)} {quote.upper()} short {rng.choice(('one', 'ones'))}",
            )
        )
    rows += [
        (70, "étape 漢字"),
        (71, generate_text(2, 50_000) + " Étape-漢字"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    overlap_df = find_benchmark_overlap(
        docs_df, benchmark(spark), automaton_words=automaton_words
    )
    assert_rows(
        overlap_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        [brute_force_contamination(*row) for row in rows],
    )


def test_multi_pass_materializes_only_matches(spark, no_broadcast, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        decontamination,
        "settle",
        lambda df: materialized.append(settle(df)) or materialized[-1],
    )
    rows = [(i, generate_text(i, 70)) for i in range(50)] + [
        (1, generate_text(1, 70)),
        (None, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    keep_columns = ["doc_id", "text", *CLASHING_NAMES]
    single_pass_df, multi_pass_df = (
        find_benchmark_overlap(
            docs_df, benchmark(spark), keep=keep_columns, automaton_words=n_words
        ).orderBy("doc_id")
        for n_words in (100_000, 30)
    )
    assert (
        multi_pass_df.columns == single_pass_df.columns
        and multi_pass_df.collect() == single_pass_df.collect()
    )
    assert len(materialized) > 2 and all(
        df.count() <= 2 and "text" not in df.columns for df in materialized
    )


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 née: SHORT --\n one. And Étape 漢字"
    spans = (
        find_benchmark_overlap(documents(spark, [(1, text)]), benchmark(spark))
        .first()
        .spans
    )
    assert [text[start:end] for start, end in spans] == ["SHORT --\n one", "Étape 漢字"]


def test_drops_only_contaminated_rows(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if "fifty" not in (row[1] or "")],
    )


def test_handles_empty_benchmark_or_documents(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        find_benchmark_overlap(documents(spark, []), benchmark(spark)).collect() == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    overlap_df = queries.benchmark_decontamination(spark, sample_dir)
    assert_matches_sql(overlap_df, queries.BENCHMARK_OVERLAP_SQL, sample_dir)

import random
from hashlib import sha256
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from starmart.llm import queries
from starmart.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from starmart.operators import numbering
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def links(shingle_sets, threshold_percent):
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            yield i, j, len(left & right) / len(left | right)


def brute_force_clusters(rows, similarity):
    shingle_sets = [shingles(text, similarity.words) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j, _ in links(shingle_sets, similarity.percent):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), doc_shingles, doc_label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, label in zip(rows, labels)
            if label == doc_label and row[0] is not None
        ]
        yield doc_id, len(doc_shingles), min(member_ids, default=None)


def generate_near_duplicate_texts():
    """Generate rows by applying successive random edits, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(2), []
    for seed in range(12):
        versions = [generate_text(seed, rng.choice((3, 8, 30, 60))).split()]
        for _ in range(18):
            words = list(rng.choice(versions))
            position = rng.choice((0, len(words), rng.randrange(len(words) + 1)))
            words[position : position + rng.randint(0, 3)] = generate_text(
                rng.randrange(6), rng.randint(0, 5)
            ).split()
            versions.append(words)
        texts += [rng.choice((" ", "\n", "\t ")).join(words) for words in versions]
    texts += [texts[40]] * 40 + [
        texts[41].upper(),
        generate_text(99, 9_000),
        generate_text(99, 8_000),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=1, percent=60)]
)
def test_clusters_match_brute_force(spark, similarity):
    docs_df = with_clashing_columns(documents(spark, generate_near_duplicate_texts()))
    assert_rows(
        cluster_near_duplicates(docs_df, similarity),
        brute_force_clusters(generate_near_duplicate_texts(), similarity),
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark, no_broadcast):
    texts = sorted({text or "" for _, text in generate_near_duplicate_texts()})
    digests = [sha256(text.encode()).digest() for text in texts]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, generate_near_duplicate_texts())
    )
    expected = [
        (*sorted([digests[i], digests[j]]), jaccard)
        for i, j, jaccard in links([shingles(text, 5) for text in texts], 75)
    ]
    digest_args = "(left_digest, right_digest)"
    assert_rows(
        pairs_df.selectExpr(f"least{digest_args}", f"greatest{digest_args}", "jaccard"),
        expected,
    )
    assert members_df.count() == len(generate_near_duplicate_texts())


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    # Eight and seven words give four and three shingles: exactly 75% similarity. Nine and seven are below the threshold.
    rows = [
        (5, generate_text(1, 8)),
        (3, generate_text(1, 7)),
        (7, generate_text(2, 9)),
        (8, generate_text(2, 7)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        {*rows} - {rows[0], (None, EDGE_CASE_ROWS[4][1])},
    )


def test_heavily_duplicated_row_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(numbering, "RUN_PIECE", 20)
    clusters = cluster_near_duplicates(
        documents(spark, [(5, generate_text(1, 8))] * 601 + [(3, generate_text(1, 7))])
    )
    clusters = clusters.withColumn("task", spark_partition_id()).toArrow()
    assert_rows(clusters.drop_columns("task"), [(5, 4, 3)] * 601 + [(3, 3, 3)])
    assert len(clusters["task"].unique()) > 4


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    clusters_df = queries.jaccard_join(spark, sample_dir)
    assert_matches_sql(clusters_df, queries.NEAR_DUPLICATE_CLASSES_SQL, sample_dir)

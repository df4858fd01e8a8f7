"""Queries that run each operator on a dataset directory, with the signature ``(spark, data_dir)``.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each as ``<name>.parquet``. The
queries return counts and digests instead of the operators' large outputs, for auditing and comparing runs.
Where a result can be expressed in SQL, the equivalent DuckDB query is defined next to the function.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from starmart.llm.bpe import Vocabulary, decode_tokens, encode_texts, tokenizer_path
from starmart.llm.decontamination import find_benchmark_overlap
from starmart.llm.html_extraction import extract_main_text, fit_block_labeller
from starmart.llm.jaccard_join import cluster_near_duplicates
from starmart.llm.language_id import fit_language_model, identify_language
from starmart.llm.pii import detect_pii, fit_pii_model
from starmart.llm.pii_candidates import BASE_KINDS
from starmart.llm.pii_examples import synthetic_examples
from starmart.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from starmart.llm.quality_rules import apply_quality_rules
from starmart.llm.sharding import assign_shards
from starmart.llm.suffix_dedup import remove_repeated_passages

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the third of the documents held out from training. Rows with a null ``doc_id`` are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality classifier on the labelled ``docs``, excluding the held-out set."""
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.from_file(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing 50-byte substrings that occur in documents with smaller IDs."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    return identify_language(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"), vocabulary
    ).selectExpr(
        "*",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
    )
    summary_columns = ["doc_id", "n_tokens", "ids_sha256"]
    return decode_tokens(encoded, vocabulary, summary_columns).selectExpr(
        *summary_columns, "sha2(text, 256) AS decoded_sha256"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


LOWERED_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
BENCHMARK_WORDS_SQL = (
    rf"regexp_extract_all({LOWERED_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
WINDOWS_SQL = "[array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]"
BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {BENCHMARK_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {BENCHMARK_WORDS_SQL} AS words, least(len(words), 10) AS width
    FROM benchmark WHERE width > 0),
item_windows AS (SELECT item, unnest({WINDOWS_SQL}) AS phrase FROM items),
doc_windows AS (
    SELECT row_id, width, unnest(range(len(words) - width + 1)) AS start, unnest({WINDOWS_SQL}) AS phrase
    FROM docs, (SELECT DISTINCT width FROM items)),
hits AS (
    SELECT row_id, item, unnest(range(start, start + width)) AS place
    FROM doc_windows JOIN item_windows USING (phrase))
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (row_id)
GROUP BY row_id, doc_id, n_words
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document. Returns counts and a digest of the base spans, plus a list of all spans."""
    detections = detect_pii(
        read_table(spark, data_dir, "documents"), fit_pii_model(synthetic_examples())
    )

    def format_spans_sql(spans_column: str) -> str:
        return f"array_join(transform({spans_column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return detections.withColumn(
        "base", expr("filter(spans, span -> span.base)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality score and predicted label of each document."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out(), "score", "predicted")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose five-word shingles have Jaccard similarity >= 0.75."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


# Assumes doc_id is unique.
NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({LOWERED_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words,
           least(len(words), 5) AS width
    FROM documents),
shingles AS (SELECT DISTINCT doc_id, unnest({WINDOWS_SQL}) AS shingle FROM docs WHERE width > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sets AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.reached)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def balanced_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards of nearly equal byte size."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")

"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and tokenize.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. ``DATA_DIR`` contains ``documents``,
``labels`` and ``benchmark``, each as ``<name>.parquet``. Set ``TOKENIZER_DIR`` to the tokenizer directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, when

from starmart.llm.bpe import encode_texts
from starmart.llm.decontamination import drop_contaminated
from starmart.llm.jaccard_join import drop_near_duplicates
from starmart.llm.pii import detect_pii, fit_pii_model
from starmart.llm.pii_examples import synthetic_examples
from starmart.llm.quality_classifier import drop_low_quality
from starmart.llm.queries import (
    train_quality_model,
    read_table,
    load_default_vocabulary,
)
from starmart.llm.texts import row_as_struct
from starmart.session import build_session
from starmart.storage import create_scratch_folder, scratch_scope, settle


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all documents if none are labeled."""
    return drop_low_quality(docs, train_quality_model(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, plus all documents with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Rows without PII are unchanged."""
    input_df = docs.select(row_as_struct(docs), "text")
    pii_df = detect_pii(input_df, fit_pii_model(synthetic_examples()), keep=["row"])
    redacted_row = col("row").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(isnull("redacted"), col("row")).otherwise(redacted_row)
    return pii_df.select(output_row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original text).

    Null text produces no tokens. Existing columns with these names are overwritten.
    """
    input_df = docs.select(
        row_as_struct(docs.drop("token_ids", "n_tokens", "round_trip")), "text"
    )
    encoded_df = encode_texts(
        input_df, load_default_vocabulary(), keep=["row"], verify=True
    )
    return encoded_df.selectExpr(
        "row.*", "token_ids", "bigint(size(token_ids)) AS n_tokens", "round_trip"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage's output is materialized as Parquet in a new directory named after the stage, under
    ``output_dir`` or a scratch directory, and read back by the next stage.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = settle(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    tokens = run(build_session(), arguments.data_dir, arguments.output_dir)
    tokens.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()

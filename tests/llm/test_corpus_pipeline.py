import pyarrow as pa
from pyspark.sql.functions import length

import corpus_pipeline
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    with_clashing_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = documents(
        spark,
        [(doc_id, None, quality) for doc_id, quality in labels],
        quality=pa.int32(),
    )
    labels_df.drop("text").write.parquet(f"{data_dir}/labels.parquet")
    documents(spark, benchmark_items).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(i, generate_text(i, 80)) for i in range(30)] + [
        (30, generate_text(30, 30_000))
    ]
    low_quality = [
        (i, generate_text(i, 80).replace(" ", "### ")) for i in range(40, 60)
    ]
    # A near-duplicate, a quoted benchmark item, and a synthetic email address.
    injected = [
        (70, generate_text(1, 78)),
        (71, f"{generate_text(71, 60)} {generate_text(500, 12)}"),
    ]
    injected += [(72, f"{generate_text(72, 80)} a@b.example")]
    labels = [
        (doc_id, int(not 40 <= doc_id < 60))
        for doc_id, _ in clean[:25] + low_quality[:15] + EDGE_CASE_ROWS[:5]
    ]
    write_tables(
        spark,
        tmp_path,
        clean + low_quality + injected + EDGE_CASE_ROWS,
        labels,
        [(1, generate_text(500, 20))],
    )

    tokens_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    deduplicated_edge_cases = [
        *EDGE_CASE_ROWS[:5],
        EDGE_CASE_ROWS[6],
        EDGE_CASE_ROWS[8],
    ]
    final_rows = [
        *clean,
        (72, f"{generate_text(72, 80)} [EMAIL]"),
        *deduplicated_edge_cases,
    ]
    expected_by_stage = [
        clean + injected + EDGE_CASE_ROWS,
        clean + injected[1:] + deduplicated_edge_cases,
        clean + injected[2:] + deduplicated_edge_cases,
        final_rows,
    ]
    for (stage_name, _), rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage_name}")
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
        )
        valid_df = stage_df.filter("n_chars <=> length(text) AND row = 'extra'")
        assert_rows(valid_df.select("doc_id", "text"), rows)
    round_trip_df = tokens_df.filter(
        "round_trip AND (n_tokens > 0) = (coalesce(text, '') <> '')"
    )
    assert_rows(round_trip_df.select("doc_id", "text"), final_rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

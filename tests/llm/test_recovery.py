"""Test that operators that shuffle return the same result after executor loss."""

import pyarrow as pa
import pytest

from starmart.llm import queries
from tests.compare import in_order
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.test_executor_loss import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.suffix_dedup,
        queries.quality_rules,
        queries.jaccard_join,
        queries.balanced_sharding,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, tmp_path, no_broadcast, query):
    rows = [
        (i, generate_text(i % 9, 60 + i % 4), "aa") for i in range(60)
    ] + EDGE_CASE_ROWS
    documents(spark, rows, lang=pa.string()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = query(spark, str(tmp_path))
    rows_before_loss = in_order(result_df.collect())
    simulate_executor_loss(spark)
    assert (
        len(rows_before_loss) == len(rows)
        and in_order(result_df.collect()) == rows_before_loss
    )

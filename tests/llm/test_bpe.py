from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import queries
from starmart.llm.bpe import (
    Encoder,
    Vocabulary,
    decode_tokens,
    encode_texts,
    tokenizer_path,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)

TEXT_FRAGMENTS = (*" \n\t\xa0\x1fa0!-", "  ", "'s", "'LL", "aa", "the", "<|endoftext|>")
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(queries.load_default_vocabulary())


@settings(deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_token_ids_match_reference_tokenizer(encoder, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(texts).to_pylist() == expected


def test_edge_case_rows_round_trip(spark, encoder, library):
    rows = [
        (1, "a" * 100_001),
        (2, generate_text(1, 30_000)),
        (3, " " * 5_000 + "x<|endoftext|>࢏'s"),
        *EDGE_CASE_ROWS,
    ]
    encoded_df = encode_texts(
        with_clashing_columns(documents(spark, rows)), encoder.vocabulary
    )
    decoded_df = decode_tokens(
        encoded_df, encoder.vocabulary, keep=["doc_id", "token_ids"]
    )
    assert_rows(
        decoded_df,
        [(doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows],
    )


def test_decoding_unknown_ids_and_invalid_utf8_matches_reference_tokenizer(
    spark, encoder, library
):
    id_lists = [
        None,
        [],
        [64, None, -1, 10**6, 65],
        library.encode("😀").ids[:1] + [50256],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    expected = ["", "", "ab", library.decode(id_lists[3], skip_special_tokens=False)]
    assert_rows(decode_tokens(encoded_df, encoder.vocabulary), enumerate(expected))


def test_empty_input_returns_no_rows(spark, encoder):
    encoded_df = encode_texts(documents(spark, []), encoder.vocabulary)
    assert decode_tokens(encoded_df, encoder.vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(tokenizer_path("word_bpe_49k.json"))


def test_query_matches_reference_tokenizer_on_sample_data(spark, sample_dir, library):
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library.encode(row["text"], add_special_tokens=False).ids
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, sample_dir), expected)

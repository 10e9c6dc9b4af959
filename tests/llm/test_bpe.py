import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from namelink.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_documents,
    encode_documents,
    merge_bytes,
)
from namelink.llm.perfect_hash import PerfectHash
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_df_rows

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return Tokenizer(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 5_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = [b"key %d" % i for i in range(size)]
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(size))


def test_equal_ranks_merge_left_to_right():
    assert merge_bytes(b"aaaaa", SINGLE_BYTE_VOCAB | {b"aa": 256}) == [
        256,
        256,
        ord("a"),
    ]


def test_pre_token_in_vocabulary_bypasses_merges():
    tokenizer = Tokenizer(SINGLE_BYTE_VOCAB | {b"abc": 300})
    assert tokenizer.encode(pa.array(["abc", "abcd"])).to_pylist() == [
        [300],
        list(b"abcd"),
    ]


def test_rejects_vocabulary_missing_single_bytes():
    with pytest.raises(ValueError, match="single bytes"):
        Tokenizer({b"a": 0})


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"])
            | st.sampled_from(" \n\t'stehr1")
        ),
        min_size=1,
    )
)
def test_encode_matches_tiktoken(tokenizer, library, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_documents_round_trip(spark, tokenizer, library):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(500_000, 1)),
        (2, "ab" * 5_000),
        (3, "<|endoftext|>"),
        (4, " " * 2_000 + "x"),
    ]
    result_df = decode_documents(
        encode_documents(make_documents_df(spark, rows), tokenizer), tokenizer
    ).drop("text")
    assert_df_rows(
        result_df,
        [
            (i, library.encode_ordinary(text or ""), (text or "").encode())
            for i, text in rows
        ],
    )


def test_invalid_token_ids_decode_to_null(spark):
    token_id_lists = [[104, 105], None, [], [1, 999], [-1], [None], [256], [33]]
    ids_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "row int, token_ids array<int>"
    ).coalesce(1)
    decoded_df = decode_documents(
        ids_df, Tokenizer(SINGLE_BYTE_VOCAB | {b"ab": 257})
    ).drop("token_ids")
    assert_df_rows(
        decoded_df, enumerate([b"hi", None, b"", None, None, None, None, b"!"])
    )

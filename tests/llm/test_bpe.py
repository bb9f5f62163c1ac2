"""Test that chunked BPE encoding matches whole-text encoding for any split and decodes to the original text."""

import hashlib
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pickrank.llm import bpe
from pickrank.llm.queries import token_round_trip
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.made_up import generate_text, table, with_clashing_columns

TEXT_FRAGMENTS = [
    *"aelrstv'10.-= \n\t\xa0\x1cé語📈\u0301\u0378",
    "'ll",
    "  ",
    "tion",
    "aaaaaaa",
    "0000000",
    "=======",
    "\n" * 7,
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join) | st.text(
    max_size=30
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def at_once(ranks):
    encoding = tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module", params=[1, 5])
def fine(request, ranks):
    return bpe.Tokenizer(ranks, leaf_chars=request.param)


@settings(max_examples=600, deadline=None)
@given(TEXTS, TEXTS)
def test_join_matches_encoding_of_concatenated_text(fine, at_once, left, right):
    assert (
        fine.join(at_once(left), at_once(right))
        == fine.encode(left + right)
        == at_once(left + right)
    )
    assert fine.decode(at_once(left)) == left.encode()


@pytest.mark.parametrize("unit", ["a", "\n", "=", "語", "0", "abc"])
def test_encodes_repeated_text_that_shifts_tokens_after_chunk_boundary(
    ranks, at_once, monkeypatch, unit
):
    monkeypatch.setattr(bpe, "_LONGEST_WINDOW", 1000)
    text = "x " + unit * 9_001 + "y"
    assert bpe.Tokenizer(ranks, leaf_chars=101).encode(text) == at_once(text)


def test_round_trips_millions_of_consecutive_spaces(ranks):
    tokenizer = bpe.Tokenizer(ranks)
    text = "x" + " " * 2_000_000 + "y"
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_block_encoding_handles_edge_case_rows(spark, ranks, at_once):
    long_text = generate_text(1, 400, "pt") + "📈" * 50
    docs = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|>"),
        (4, long_text),
        (4, long_text),
        (4, long_text[1:]),
        (None, long_text),
        (None, "a"),
    ]
    tokenizer = bpe.Tokenizer(ranks, leaf_chars=16)
    encoded_df = bpe.encode_texts(
        with_clashing_columns(table(spark, "documents", docs)),
        tokenizer,
        block_chars=37,
    )
    decoded_df = encoded_df.withColumn(
        "decoded", bpe.decoded_bytes(F.col("token_ids"), tokenizer)
    )
    assert_same_rows(
        decoded_df,
        [(doc_id, at_once(text or ""), (text or "").encode()) for doc_id, text in docs],
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark, ranks, at_once):
    # 0xFF is invalid UTF-8 and simulates corrupt input.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert collect_rows(bpe.encode_texts(docs_df, bpe.Tokenizer(ranks))) == [
        (1, at_once("a\ufffd"))
    ]


def test_digests_match_reference_on_sample_data(spark, folders, at_once):
    def compute_digests(text):
        token_ids = at_once(text)
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            len(token_ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text, *_ in read_table_rows(folders["sf0.01"], "documents")
    ]
    assert_same_rows(token_round_trip(spark, folders["sf0.01"]), expected)

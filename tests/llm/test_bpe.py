"""Tests for byte-pair encoding, using tiktoken as the reference and round trips to verify decoding."""

import os
import time
from collections import Counter
from functools import cache
from hashlib import sha256
from struct import pack

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clicksieve.llm import bpe, queries
from clicksieve.session import create_small_df
from tests.helpers import count_rows
from tests.llm.corpora import make_edge_case_rows


def make_reference_encoder(vocabulary: bpe.Vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return cache(encoding.encode_ordinary)


def pack_token_ids(token_ids: list[int]) -> bytes:
    return pack(f"<{len(token_ids)}I", *token_ids)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.Vocabulary.load(
        spark, f"file://{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY_FILE}"
    )


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return bpe.Encoder(vocabulary).encode, make_reference_encoder(vocabulary)


@settings(max_examples=500, deadline=None)
@given(text=st.text() | st.text("ab e'st\n\r\t\x1c\x85  -=01日é", max_size=80))
def test_token_ids_match_tiktoken_for_arbitrary_text(encoders, text):
    encode, reference_encode = encoders
    assert encode(text) == pack_token_ids(reference_encode(text))


def test_pretokenization_matches_tiktoken_across_code_points(encoders):
    encode, reference_encode = encoders
    for start in range(0, 0x34000, 0x800):
        text = "".join(
            f"{chr(code_point)}'s"
            for code_point in range(start, start + 0x800)
            if not 0xD800 <= code_point < 0xE000
        )
        assert encode(text) == pack_token_ids(reference_encode(text)), hex(start)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    st.text("abc", max_size=40),
)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, text):
    """The generated ranks are in arbitrary order, and many tokens are unreachable by merges."""
    all_tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    vocabulary = bpe.Vocabulary({token: rank for rank, token in enumerate(all_tokens)})
    assert bpe.Encoder(vocabulary).encode(text) == pack_token_ids(
        make_reference_encoder(vocabulary)(text)
    )


@pytest.mark.parametrize("unit", ["a", "-", " ", "the", "日本"])
def test_long_pretoken_encodes_in_linear_time(encoders, unit):
    encode, reference_encode = encoders
    assert encode(unit * 3_001) == pack_token_ids(reference_encode(unit * 3_001))
    start = time.process_time()
    encode(unit * 200_000)
    assert time.process_time() - start < 10


def test_edge_case_rows_round_trip(odd_documents, vocabulary, encoders):
    expected_ids = [tuple(encoders[1](row[1] or "")) for row in make_edge_case_rows()]
    expected = Counter(
        (row[0], len(ids), ids, (row[1] or "").encode())
        for row, ids in zip(make_edge_case_rows(), expected_ids)
    )
    assert (
        count_rows(bpe.decode(bpe.encode(odd_documents, vocabulary), vocabulary))
        == expected
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    valid_id = vocabulary.ranks[b"a"]
    array_df = create_small_df(
        spark,
        zip([[valid_id], None, [valid_id, -1], [10**6], [None]]),
        "token_ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(array_df, vocabulary).collect()] == [
        b"a",
        b"",
        None,
        None,
        None,
    ]
    binary_df = create_small_df(
        spark, zip([pack_token_ids([valid_id]), None, b"\x01"]), "token_ids binary"
    )
    assert [row.decoded for row in bpe.decode(binary_df, vocabulary).collect()] == [
        b"a",
        b"",
        None,
    ]


def test_empty_input_returns_empty_output(no_documents):
    assert queries.tokenize_documents(no_documents).isEmpty()


def test_query_matches_tiktoken(spark, data_dir, encoders):
    rows = [
        (*row[:2], encoders[1](row.text))
        for row in queries.read_table(spark, data_dir, "documents").collect()
    ]
    expected = Counter(
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in rows
    )
    assert count_rows(queries.bpe_round_trip(spark, data_dir)) == expected

"""Tests that byte-level BPE matches tiktoken on unchunked texts and round-trips losslessly."""

import struct
from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from kerbledger.llm import byte_bpe, queries
from kerbledger.llm.tables import RANK_FILE, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    load_sample_texts,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def rank_file():
    return resolve_tokenizer_path(RANK_FILE)


@pytest.fixture(scope="module")
def library(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@settings(max_examples=500, deadline=None)
@given(st.text(" \n\t\u00a0\x1c'slreA1.東、é", max_size=40), st.integers(1, 5))
def test_splitting_at_safe_boundaries_preserves_pretokenization(text, chunk_chars):
    chunks = byte_bpe.split_at_safe_boundaries(text, chunk_chars)
    pieces = [
        piece
        for chunk in chunks
        for piece in regex.findall(byte_bpe.SPLIT_PATTERN, chunk)
    ]
    assert pieces == regex.findall(byte_bpe.SPLIT_PATTERN, text)


@pytest.mark.parametrize("chunk_chars", [2, byte_bpe.CHUNK_CHARS])
def test_token_ids_match_tiktoken_and_decode_to_original_text(
    spark, rank_file, library, chunk_chars
):
    texts = [*EDGE_CASE_TEXTS * 2, " ".join(generate_words(0, 30_000)), "ab" * 30_000]
    documents_df = make_documents_df(spark, texts).withColumns(
        {"ids": lit(1), "decoded": lit(2)}
    )
    encoded_df = byte_bpe.encode(documents_df, rank_file, chunk_chars=chunk_chars)
    decoded_df = byte_bpe.decode(encoded_df, rank_file)
    assert decoded_df.columns == ["doc_id", "ids", "n_tokens", "decoded"]
    for (_, ids, n_tokens, decoded), text in zip(
        collect_sorted_rows(decoded_df), texts, strict=True
    ):
        assert ids == library.encode_ordinary(text or "")
        assert (n_tokens, decoded) == (len(ids), (text or "").encode())


def test_long_whitespace_run_round_trips(spark, rank_file):
    text = "a" + " " * 2_000_000 + "b"
    tokens_df = byte_bpe.encode(
        make_documents_df(spark, [text]), rank_file, packed=True, verify=True
    )
    row = byte_bpe.decode(tokens_df, rank_file).first()
    assert row.lossless and row.decoded == text.encode()


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, rank_file, library):
    partial_utf8_id = library.encode_single_token(b"\xc3")
    id_lists = [[partial_utf8_id], None, [], [10**6], [-1], [None]]
    tokens_df = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, ids array<int>"
    )
    decoded = [
        row[-1] for row in sorted(byte_bpe.decode(tokens_df, rank_file).collect())
    ]
    assert decoded == [b"\xc3", b"", b"", None, None, None]


def test_empty_input_produces_no_tokens(spark, rank_file):
    assert byte_bpe.decode(
        byte_bpe.encode(make_documents_df(spark, []), rank_file), rank_file
    ).isEmpty()


def test_round_trip_query_hashes_token_ids_and_bytes(spark, data_root, library):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        return doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads)

    expected = sorted(
        build_expected_row(*row)
        for row in load_sample_texts(f"{data_root}/sf0.01").items()
    )
    assert (
        collect_sorted_rows(queries.round_trip_bpe(spark, f"{data_root}/sf0.01"))
        == expected
    )

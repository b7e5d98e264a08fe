"""Tests for tokenization against whole-text encoding, and for lossless token file round trips."""

import json
import os
import struct
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from kerbledger.llm import queries, token_files, tokenizing
from kerbledger.llm.tables import TOKENIZER_FILE, resolve_tokenizer_path
from kerbledger.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    load_sample_texts,
)
from tests.support import (
    SimulatedInterruption,
    interrupt,
    collect_sorted_rows,
    read_visible_files,
)

TOKENS_SCHEMA = "doc_id bigint, ids binary"


def pack_token_ids(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def whole_text_encoder(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def library():
    return whole_text_encoder(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder():
    return tokenizing._Encoder(resolve_tokenizer_path(TOKENIZER_FILE))


@settings(max_examples=500, deadline=None)
@example(texts=["a\n\n", "b"])
@given(
    texts=st.lists(
        st.text(" \n\t\u00a0\u2003\x1c'slreA1._東é", max_size=30), min_size=1
    )
)
def test_piecewise_encoding_matches_whole_text_encoding(encoder, library, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "REMEMBERED_PIECES", 50)
        ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(library, texts)
    )


def test_full_cache_evicts_entries_for_new_words(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 50)
    encoder = tokenizing._Encoder(resolve_tokenizer_path(TOKENIZER_FILE))
    cache_misses = []
    encoder.encode(pa.array([" ".join(generate_words(1, 50))]))
    encode_pieces = encoder._ids
    text = " ".join(generate_words(2, 20))
    monkeypatch.setattr(
        encoder,
        "_ids",
        lambda pieces: cache_misses.extend(pieces) or encode_pieces(pieces),
    )
    for _ in range(3):
        encoder.encode(pa.array([text]))
    assert cache_misses == [text]
    assert len(encoder.pieces) <= 50


def test_long_piece_is_fully_encoded_but_not_cached(library):
    encoder = tokenizing._Encoder(resolve_tokenizer_path(TOKENIZER_FILE))
    text = "東京" * 500 + " word"
    assert encoder.encode(pa.array([text]))[0].tolist() == library(text)
    assert encoder.pieces.to_pylist() == [b" word"]


def test_worker_reuses_encoder_across_tasks(spark, monkeypatch):
    class CountingEncoder:
        def __init__(self, _):
            self.batches = 0

        def encode(self, _):
            self.batches += 1
            return np.array([os.getpid(), self.batches], "<u4"), np.array([0, 2])

    monkeypatch.setattr(tokenizing, "_Encoder", CountingEncoder)
    num_tasks = 8 * spark.sparkContext.defaultParallelism
    texts_df = spark.range(0, num_tasks, 1, num_tasks).select(lit("word").alias("text"))
    pid_batch_pairs = [
        ids
        for (ids,) in collect_sorted_rows(tokenizing.tokenize(texts_df, "unread.json"))
    ]
    assert len(set(pid_batch_pairs)) == num_tasks


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_tokenize_matches_reference_ids_for_each_tokenizer(spark, name):
    texts = [*EDGE_CASE_TEXTS * 2, " ".join(generate_words(0, 30_000))]
    encode = whole_text_encoder(name)
    documents_df = make_documents_df(spark, texts).withColumn("ids", lit("clashes"))
    tokens_df = tokenizing.tokenize(
        documents_df, resolve_tokenizer_path(name), end_id=2
    )
    assert collect_sorted_rows(tokens_df) == [
        (n, pack_token_ids([*encode(text), 2])) for n, text in enumerate(texts)
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1])))
)
def test_stream_vbyte_round_trips_all_byte_widths(documents):
    ranks = np.array(sum(documents, []), "<u4")
    lengths = np.array(list(map(len, documents)), int)
    streams = (
        b"".join(part.to_pylist())
        for part in token_files.encode_stream_vbyte(ranks, lengths)
    )
    control, data = (np.frombuffer(stream, np.uint8) for stream in streams)
    assert (
        token_files.decode_stream_vbyte(control, data, lengths).tolist()
        == ranks.tolist()
    )


def test_shard_stores_control_bytes_followed_by_frequency_ranks(spark, tmp_path):
    ids = [900, 256, 900, *range(256)]
    write_token_files(
        spark.createDataFrame([(1, pack_token_ids(ids))], TOKENS_SCHEMA), str(tmp_path)
    )
    assert json.loads((tmp_path / "ranks.json").read_text()) == [900, *range(257)]
    control = bytes([0b0100, *[0] * 63, 0b01_0000])
    data = bytes([0, 1, 1, 0, *range(1, 256), 0, 1, 0])
    assert [*read_visible_files(tmp_path / "shards").values()] == [
        b"SVB1" + (65).to_bytes(8, "little") + control + data
    ]


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    rows = [(None, [5]), (-3, []), (7, [1, 2]), (7, [1, 2]), (8, list(range(70_000)))]
    rows += [(2**62 + n, [n] * (n % 5)) for n in range(300)]
    input_rows = [
        (doc_id, pack_token_ids(ids) if doc_id != -3 else None)
        for doc_id, ids in reversed(rows)
    ]
    tokens_df = spark.createDataFrame(input_rows, TOKENS_SCHEMA).withColumn(
        "range", lit("clashes")
    )
    output_dir = f"{tmp_path}/odd name %41"
    write_token_files(tokens_df, output_dir, shard_tokens=200)
    offsets = np.cumsum([0, *(len(ids) for _, ids in rows)])
    expected = [
        (doc_id, offset, len(ids), pack_token_ids(ids))
        for (doc_id, ids), offset in zip(rows, offsets)
    ]
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == [
        *expected[1:],
        expected[0],
    ]


def test_write_can_be_retried_after_interruption_but_not_after_completion(
    spark, tmp_path, monkeypatch
):
    tokens_df = spark.createDataFrame([(1, pack_token_ids([4, 5]))], TOKENS_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(token_files, "with_overall_place", interrupt)
        write_token_files(tokens_df, str(tmp_path))
    write_token_files(tokens_df, str(tmp_path))
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == [
        (1, 0, 2, pack_token_ids([4, 5]))
    ]
    with pytest.raises(FileExistsError):
        write_token_files(tokens_df, str(tmp_path))


def test_empty_input_writes_empty_index(spark, tmp_path):
    tokens_df = tokenizing.tokenize(
        make_documents_df(spark, []), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    write_token_files(tokens_df, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_round_trip_query_matches_reference_ids(spark, data_root, library):
    expected, offset = [], 0
    for doc_id, text in sorted(load_sample_texts(f"{data_root}/sf0.01").items()):
        ids = [*library(text), 2]
        expected.append((doc_id, offset, len(ids), crc32(pack_token_ids(ids))))
        offset += len(ids)
    assert (
        collect_sorted_rows(
            queries.round_trip_token_files(spark, f"{data_root}/sf0.01")
        )
        == expected
    )

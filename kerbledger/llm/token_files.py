"""Read and write token ids as compact binary shards, sorted by ascending document id.

    <folder>/ranks.json     token ids by descending frequency; tokens are stored as their rank here
    <folder>/shards/*.svb   b"SVB1", control byte count (8 bytes), control bytes, data bytes
    <folder>/index/         Parquet: per shard, its `start` in the token stream and its documents

The encoding is Stream VByte (Lemire et al., 2018). A rank takes one to four little-endian bytes,
and a control byte holds the lengths of four ranks, lowest bits first. Each document is zero-padded
to a multiple of four ranks. The index is written last, so a folder without one is incomplete.
"""

import json
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbledger.llm.batches import (
    split_binary,
    flatten_binary,
    lengths_to_offsets,
    split_batch,
    with_arrow_columns,
)
from kerbledger.llm.id_ranges import find_range_index, compute_range_boundaries
from kerbledger.operators.large_groups import with_overall_place
from kerbledger.sources import files
from kerbledger.sources.scratch import truncate_lineage, temporary_folder

MAGIC = b"SVB1"
HEADER_BYTES = len(MAGIC) + 8
# Exclusive upper bound on token ids, which keeps each task's rank lookup table under 16 MB.
MAX_VOCABULARY = 1 << 22
SHARD_TOKENS = 1 << 22

# For each control byte, a mask of which of the 16 bytes of its four 32-bit ranks are stored.
_EXTRA_BYTES = np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3
STORED_BYTE_MASKS = (np.arange(4) <= _EXTRA_BYTES[:, :, None]).reshape(256, 16)


def _compute_padded_layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the documents' control byte offsets and a mask of the non-padding positions."""
    run_lengths = np.column_stack([lengths, -lengths % 4]).ravel()
    return lengths_to_offsets((lengths + 3) // 4), np.repeat(
        np.tile([True, False], len(lengths)), run_lengths
    )


def encode_stream_vbyte(
    ranks: np.ndarray, lengths: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Encode a flat array of ranks into control bytes and data bytes per document."""
    control_offsets, is_token = _compute_padded_layout(lengths)
    values = np.zeros(is_token.size, "<u4")
    values[is_token] = ranks
    codes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = values.view(np.uint8)[STORED_BYTE_MASKS.take(control, axis=0).ravel()]
    data_offsets = lengths_to_offsets(STORED_BYTE_MASKS.sum(axis=1)[control])[
        control_offsets
    ]
    return split_binary(control, control_offsets), split_binary(data, data_offsets)


def decode_stream_vbyte(
    control: np.ndarray, data: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode control and data bytes into a flat array of ranks, given the document lengths."""
    values = np.zeros(16 * control.size, np.uint8)
    values[STORED_BYTE_MASKS.take(control, axis=0).ravel()] = data
    return values.view("<u4")[_compute_padded_layout(lengths)[1]]


def _resolve_shard_uri(spark: SparkSession, folder: str) -> str:
    """Return the shard folder as a URI that Arrow's file systems can open from a task."""
    return quote(files.qualify_path(spark, f"{folder}/shards"), safe="/:@")


def _rank_ids_by_frequency(tokens_df: DataFrame) -> np.ndarray:
    """Return distinct token ids by descending frequency, then id. Counts are combined per task."""

    def count_tokens(batches):
        counts = np.zeros(0, np.int64)
        for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
            ids, _ = flatten_binary(chunk["ids"], "<u4")
            if ids.max(initial=0) >= MAX_VOCABULARY:
                raise ValueError(f"Token ids must lie below {MAX_VOCABULARY}.")
            updated_counts = np.bincount(ids, minlength=counts.size)
            updated_counts[: counts.size] += counts
            counts = updated_counts
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_tokens, "token bigint, uses bigint"
    )
    totals = (
        partial_counts_df.groupBy("token").agg(F.sum("uses").alias("uses")).toArrow()
    )
    ranked = totals.sort_by([("uses", "descending"), ("token", "ascending")])
    return ranked["token"].to_numpy().astype("<u4")


def _encode_token_ids(tokens_df: DataFrame, rank_to_id: np.ndarray) -> DataFrame:
    """Replace `ids` with their `length`, `control` bytes and `data` bytes."""
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, "<u4")
    id_to_rank[rank_to_id] = np.arange(rank_to_id.size)

    def encode_batch(column):
        ids, offsets = flatten_binary(column, "<u4")
        return np.diff(offsets), *encode_stream_vbyte(
            id_to_rank.take(ids), np.diff(offsets)
        )

    output_types = {"length": "bigint", "control": "binary", "data": "binary"}
    return with_arrow_columns(
        tokens_df, encode_batch, ["ids"], output_types, drops=["ids"]
    )


def _group_into_shards(
    documents: Iterable[dict], shard_tokens: int
) -> Iterator[list[dict]]:
    shard, size = [], 0
    for document in documents:
        if size >= shard_tokens:
            yield shard
            shard, size = [], 0
        shard.append(document)
        # Apply a minimum size per document so that the shard's index row is bounded too.
        size += max(document["length"], 64)
    yield shard


def _write_shards(sorted_df: DataFrame, uri: str, shard_tokens: int) -> DataFrame:
    """Write each `range` of documents as shards, and return one row per shard.

    Task retries are idempotent: file names and contents depend only on the input rows, and each
    shard is committed by renaming a temporary file.
    """

    def write_partition(batches):
        file_system, folder = FileSystem.from_uri(uri)
        rows = (
            row
            for batch in batches
            for chunk in split_batch(batch)
            for row in chunk.to_pylist()
        )
        for range_index, documents in groupby(rows, itemgetter("range")):
            file_system.create_dir(folder)
            for shard_index, shard in enumerate(
                _group_into_shards(documents, shard_tokens)
            ):
                doc_ids, lengths, controls, data = zip(
                    *map(itemgetter("id", "length", "control", "data"), shard)
                )
                name = f"{range_index:07d}-{shard_index:05d}.svb"
                temp_path = f"{folder}/_draft-{uuid4().hex}"
                control_size = sum(map(len, controls)).to_bytes(8, "little")
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(b"".join([MAGIC, control_size, *controls, *data]))
                file_system.move(temp_path, f"{folder}/{name}")
                list_columns = (
                    pa.array([values], pa.list_(pa.int64()))
                    for values in (doc_ids, lengths)
                )
                columns = [pa.array([name]), pa.array([sum(lengths)]), *list_columns]
                yield pa.record_batch(
                    columns, names=["shard", "tokens", "doc_ids", "lengths"]
                )

    schema = "shard string, tokens bigint, doc_ids array<bigint>, lengths array<bigint>"
    return sorted_df.mapInArrow(write_partition, schema)


def write_token_files(
    tokens_df: DataFrame,
    folder: str,
    id_column: str = "doc_id",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write the `ids` produced by `tokenize` to a new folder, keyed by integer document id.

    A shard is closed once it reaches `shard_tokens`; documents are never split. All rows are kept:
    null document ids sort first, duplicate ids are ordered by length and encoded bytes, and null
    `ids` are treated as empty. Other columns are ignored, and empty input produces an empty index.
    """
    spark = tokens_df.sparkSession
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds token files.")
    tokens_df = tokens_df.select(col(id_column).cast("bigint").alias("id"), "ids")
    with temporary_folder(spark) as staging_dir:
        tokens_df.write.parquet(f"{staging_dir}/ids", compression="zstd")
        staged_df = spark.read.schema(tokens_df.schema).parquet(f"{staging_dir}/ids")
        rank_to_id = _rank_ids_by_frequency(staged_df)
        sorted_df = (
            _encode_token_ids(staged_df, rank_to_id)
            .withColumn(
                "range",
                find_range_index(col("id"), compute_range_boundaries(staged_df, "id")),
            )
            .repartition("range")
            .sortWithinPartitions("range", "id", "length", "control", "data")
        )
        shards_df = truncate_lineage(
            _write_shards(sorted_df, _resolve_shard_uri(spark, folder), shard_tokens)
        )
    files.write_text(spark, f"{folder}/ranks.json", json.dumps(rank_to_id.tolist()))
    start = (col("running_total") - col("tokens")).alias("start")
    index_df = with_overall_place(shards_df, ["shard"], weight="tokens")
    index_df.select("shard", start, "doc_ids", "lengths").write.parquet(
        f"{folder}/index"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and packed `ids`."""
    index_df = spark.read.parquet(f"{folder}/index")
    rank_to_id = np.array(
        json.loads(files.read_text(spark, f"{folder}/ranks.json")), "<u4"
    )
    uri = _resolve_shard_uri(spark, folder)

    def read_partition(batches):
        file_system, shard_dir = FileSystem.from_uri(uri)
        for name, start, doc_ids, lengths in (
            row for b in batches for row in zip(*b.columns)
        ):
            with file_system.open_input_stream(f"{shard_dir}/{name}") as stream:
                content = stream.read()
            if not content.startswith(MAGIC):
                raise ValueError(f"{name} is not a token shard.")
            control_size = int.from_bytes(content[len(MAGIC) : HEADER_BYTES], "little")
            body = np.frombuffer(content, np.uint8)[HEADER_BYTES:]
            sizes = lengths.values.to_numpy()
            ids = rank_to_id.take(
                decode_stream_vbyte(body[:control_size], body[control_size:], sizes)
            )
            offsets = lengths_to_offsets(sizes)
            starts = start.as_py() + offsets[:-1]
            columns = [doc_ids.values, starts, sizes, split_binary(ids, offsets)]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

    # Repartition explicitly: Spark would size tasks by the index, which is tiny next to the shards.
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), index_df.count()
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return index_df.repartition(max(num_partitions, 1)).mapInArrow(
        read_partition, schema
    )

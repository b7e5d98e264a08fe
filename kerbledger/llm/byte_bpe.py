"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

from base64 import b64decode
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame

from kerbledger.llm.batches import iter_strings, with_arrow_columns

# The GPT-2 pre-tokenization pattern. A token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions where a SPLIT_PATTERN match always ends, regardless of context: between non-whitespace
# and whitespace, and between a letter and a digit or punctuation mark.
SAFE_BOUNDARY = regex.compile(r"(?<=\S)[ \t\r\n]|(?<=[A-Za-z\u4e00-\u9fa5])[!-@、。，]")
CHUNK_CHARS = 20_000


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split the text at the first safe boundary after every `chunk_chars` characters."""
    start = 0
    while boundary := SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Codec:
    """Holds a rank file's contents, which are serialized to tasks to build encoders lazily."""

    def __init__(self, rank_file: str):
        self.content = Path(rank_file).read_bytes()

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        fields = self.content.split()
        ranks = dict(zip(map(b64decode, fields[0::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def unsplitting(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def encode(self, text: str, chunk_chars: int) -> np.ndarray:
        id_arrays = []
        for chunk in split_at_safe_boundaries(text, chunk_chars):
            if len(chunk) <= 2 * chunk_chars:
                id_arrays.append(self.splitting.encode_to_numpy(chunk))
            else:
                # tiktoken's regex engine overflows its stack on very long runs of whitespace.
                pretokens = regex.findall(SPLIT_PATTERN, chunk)
                id_arrays.extend(map(self.unsplitting.encode_to_numpy, pretokens))
        return np.concatenate(id_arrays, dtype="<u4")


def encode(
    documents: DataFrame,
    rank_file: str,
    packed: bool = False,
    verify: bool = False,
    text_column: str = "text",
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Replace the text column with token `ids` and the token count, `n_tokens`.

    The ids are an array or, if `packed` is set, a binary value of little-endian 32-bit integers.
    No special tokens are used. Long texts are encoded in chunks, which does not affect the ids.
    Null and empty texts produce no ids. Rows are encoded independently, and other columns are
    preserved unless an output column has the same name. The rank file is read on the driver.

    If `verify` is set, the ids are also decoded, and `lossless` flags whether the text round-trips.
    """
    codec = _Codec(rank_file)

    def encode_batch(texts):
        batch_ids = [codec.encode(text, chunk_chars) for text in iter_strings(texts)]
        yield [ids.tobytes() if packed else ids.view("<i4") for ids in batch_ids]
        yield list(map(len, batch_ids))
        if verify:
            decoded = (codec.splitting.decode_bytes(ids.tolist()) for ids in batch_ids)
            yield [
                raw == text.encode() for raw, text in zip(decoded, iter_strings(texts))
            ]

    output_types = {"ids": "binary" if packed else "array<int>", "n_tokens": "bigint"}
    output_types |= {"lossless": "boolean"} if verify else {}
    return with_arrow_columns(
        documents, encode_batch, [text_column], output_types, drops=[text_column]
    )


def decode(tokens: DataFrame, rank_file: str, ids_column: str = "ids") -> DataFrame:
    """Decode packed or unpacked token ids into a binary `decoded` column.

    The output is binary because a token can end in the middle of a character. A null ids value
    decodes to empty bytes. If any single id is null or missing from the rank file, `decoded` is
    null. An existing `decoded` column is replaced.
    """
    codec = _Codec(rank_file)

    def decode_ids(ids):
        ids = (
            np.frombuffer(ids, "<u4").tolist() if isinstance(ids, bytes) else ids or []
        )
        try:
            return codec.splitting.decode_bytes(ids)
        except (KeyError, OverflowError, TypeError):
            return None

    def decode_batch(batch_ids):
        return [[decode_ids(ids.as_py()) for ids in batch_ids]]

    return with_arrow_columns(tokens, decode_batch, [ids_column], {"decoded": "binary"})

"""Tokenize text using a Hugging Face `tokenizers` file."""

from collections.abc import Sequence
from functools import cached_property
from pathlib import Path
from string import ascii_letters, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kerbledger.llm.batches import (
    split_binary,
    flatten_binary,
    lengths_to_offsets,
    iter_strings,
    with_arrow_columns,
)

REMEMBERED_PIECES = 500_000
# Longer pieces rarely repeat. They are re-encoded in each batch to bound worker memory.
MAX_CACHED_PIECE_BYTES = 48
# Exponential decay applied to each cached piece's `uses` score after every batch.
DECAY_FACTOR = 0.95
PIECES_PER_CALL = 200


def _build_byte_class_table(members: Sequence[int]) -> bytes:
    """Build a `bytes.translate` table that maps `members` to 1 and all other bytes to 0."""
    return bytes(byte in members for byte in range(256))


IS_SPACE = _build_byte_class_table(whitespace.encode())
IS_LETTER = _build_byte_class_table(ascii_letters.encode())
IS_PUNCT_OR_DIGIT = _build_byte_class_table((punctuation + digits).encode())
# The leading UTF-8 bytes of all Unicode whitespace characters.
MAY_START_SPACE = _build_byte_class_table([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag the byte offsets in concatenated texts where splitting or joining changes no token."""
    raw = data.tobytes()
    is_space, may_start_space, is_letter, is_punct_or_digit = (
        np.frombuffer(raw.translate(table), bool)
        for table in (IS_SPACE, MAY_START_SPACE, IS_LETTER, IS_PUNCT_OR_DIGIT)
    )
    is_safe = np.zeros(data.size + 1, bool)
    is_safe[:-2] = is_space[:-1] & ~may_start_space[1:]
    # Ignore the lookahead at a text's last byte, since it reads into the next text.
    is_safe[offsets - 1] = False
    is_safe[1:-1] |= is_letter[:-1] & is_punct_or_digit[1:]
    return is_safe


class _Encoder:
    """Serializable wrapper that lazily builds a tokenizer from its file's content on the workers.

    A byte-level tokenizer encodes a word the same way regardless of context, so texts are split
    into word-like pieces and only those missing from the worker's cache are tokenized.
    """

    def __init__(self, tokenizer_file: str):
        self.content = Path(tokenizer_file).read_text(encoding="utf-8")
        self.pieces = pa.array([], pa.binary())
        self.piece_ids = pa.array([], pa.binary())
        self.uses = np.zeros(0, np.float32)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def token_bytes(self) -> np.ndarray | None:
        """Byte length of each token by id, or None if the tokenizer is not plain byte-level."""
        pre_tokenizer = self.tokenizer.pre_tokenizer
        vocabulary = self.tokenizer.get_vocab()
        if not (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self.tokenizer.normalizer is None
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and all(
                token.special
                for token in self.tokenizer.get_added_tokens_decoder().values()
            )
        ):
            return None
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _ids(self, pieces: list[str]) -> np.ndarray:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return np.array(
            self.tokenizer.encode_batch_fast([pieces], **options)[0].ids, "<u4"
        )

    def _learn(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece as packed ids, merging pieces where safe to cut tokenizer overhead."""
        data, offsets = flatten_binary(pieces, "u1")
        is_run_start = ~_find_safe_boundaries(data, offsets)[offsets]
        is_run_start[::PIECES_PER_CALL] = True
        run_offsets = offsets[is_run_start]
        runs = (
            split_binary(data, run_offsets)
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        batches = np.split(
            runs, run_offsets.searchsorted(offsets[PIECES_PER_CALL::PIECES_PER_CALL])
        )
        ids = np.concatenate([self._ids(batch.tolist()) for batch in batches])
        return split_binary(
            ids, lengths_to_offsets(self.token_bytes[ids]).searchsorted(offsets)
        )

    def _remember(
        self, pieces: pa.Array, piece_ids: pa.Array, used_indices: np.ndarray
    ) -> None:
        """Cache up to `REMEMBERED_PIECES` short pieces, evicting those least used recently."""
        scores = np.zeros(len(pieces), np.float32)
        scores[used_indices] = (
            pc.binary_length(pieces).to_numpy()[used_indices] <= MAX_CACHED_PIECE_BYTES
        )
        scores[: self.uses.size] += DECAY_FACTOR * self.uses
        excess = scores.size - REMEMBERED_PIECES
        keep_mask = scores > (
            np.partition(scores, excess - 1)[excess - 1] if excess > 0 else 0
        )
        self.pieces, self.piece_ids = pieces.filter(keep_mask), piece_ids.filter(
            keep_mask
        )
        self.uses = scores[keep_mask]

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return each piece's packed ids, encoding cache misses and updating the cache."""
        matches = pc.index_in(self.pieces, distinct_pieces)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.pieces) + np.arange(len(misses))
        piece_ids = pa.concat_arrays([self.piece_ids, self._learn(misses)])
        self._remember(
            pa.concat_arrays([self.pieces, misses]), piece_ids, cache_indices
        )
        return piece_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        if self.token_bytes is None:
            ids = [self._ids([text]) for text in iter_strings(texts)]
            return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

        data, text_offsets = flatten_binary(texts, "u1")
        is_boundary = _find_safe_boundaries(data, text_offsets)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pieces = split_binary(data, boundaries).dictionary_encode()
        ids, piece_offsets = flatten_binary(
            self._look_up(pieces.dictionary).take(pieces.indices), "<u4"
        )
        return ids, piece_offsets[boundaries.searchsorted(text_offsets)]


def tokenize(
    documents_df: DataFrame,
    tokenizer_file: str,
    end_id: int | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Replace the text with `ids`: its tokens, then `end_id`, as little-endian 32-bit integers.

    The tokenizer adds no special tokens and encodes any in the input as ordinary text. Nulls are
    treated as empty strings, and nothing is truncated. Rows are encoded independently; other
    columns pass through unless named `ids`. The tokenizer file is read on the driver.
    """
    encoder = _Encoder(tokenizer_file)
    # Workers keep broadcast values between tasks, so each reuses the encoder from its first task.
    worker_cache = documents_df.sparkSession.sparkContext.broadcast({})

    def tokenize_batch(texts):
        ids, offsets = worker_cache.value.setdefault("encoder", encoder).encode(texts)
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(offsets.size)
        return [split_binary(ids, offsets)]

    return with_arrow_columns(
        documents_df,
        tokenize_batch,
        [text_column],
        {"ids": "binary"},
        drops=[text_column],
    )

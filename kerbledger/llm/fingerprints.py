"""Incremental text fingerprints based on homomorphic hashing of paragraph multisets.

Each paragraph is hashed into a wide vector of 16-bit lanes, and a fingerprint is the sum of its
paragraphs' vectors modulo 2**16 (LtHash: Bellare and Micciancio, 1997). Fingerprints are therefore
independent of paragraph order, and a paragraph can be added or removed without reading the others.

The identity lanes are uniformly random and determine equality. Each similarity lane holds the
square root of the paragraph's length with a random sign. These are summed the same way, and their
cosine similarity estimates the fraction of two texts made up of shared paragraphs.

A paragraph is a non-empty line, so null, empty and blank-line-only texts have the zero
fingerprint. Because sums wrap around, 65,536 copies of one paragraph cancel out.
"""

from collections import Counter
from hashlib import shake_128
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    shiftleft,
    shiftright,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, IntegerType

from kerbledger.llm.batches import iter_strings

IDENTITY_LANES = 64
SIMILARITY_LANES = 128
LANES = IDENTITY_LANES + SIMILARITY_LANES
MODULUS = 1 << 16
PARAGRAPH_BATCH_SIZE = 4096


def _count_paragraphs(text: str) -> Counter:
    return Counter(filter(None, text.encode().split(b"\n")))


def _sum_paragraph_vectors(counts: Counter) -> np.ndarray:
    """Sum the paragraphs' hash vectors weighted by their counts, which may be negative."""
    total = np.zeros(LANES, np.uint16)
    digest_size = 2 * IDENTITY_LANES + SIMILARITY_LANES // 8
    for paragraphs in batched(filter(counts.get, counts), PARAGRAPH_BATCH_SIZE):
        digests = b"".join(
            shake_128(paragraph).digest(digest_size) for paragraph in paragraphs
        )
        hashes = np.frombuffer(digests, "<u2").reshape(len(paragraphs), -1)
        signs = (
            2
            * np.unpackbits(hashes[:, IDENTITY_LANES:].view(np.uint8), axis=1).view(
                "i1"
            )
            - 1
        )
        batch_counts = np.array([counts[paragraph] for paragraph in paragraphs])
        sqrt_lengths = np.sqrt(list(map(len, paragraphs))).astype(int)
        lanes = [
            batch_counts @ hashes[:, :IDENTITY_LANES],
            batch_counts * sqrt_lengths @ signs,
        ]
        total += np.concatenate(lanes).astype(np.uint16)
    return total.astype(np.int32)


@arrow_udf(ArrayType(IntegerType()))
def fingerprint(text: pa.Array) -> pa.Array:
    """Compute the fingerprint of each full text as an array of lanes."""
    fingerprints = [
        _sum_paragraph_vectors(_count_paragraphs(value)) for value in iter_strings(text)
    ]
    return pa.array(fingerprints, pa.list_(pa.int32()))


@arrow_udf(ArrayType(IntegerType()))
def change(before: pa.Array, after: pa.Array) -> pa.Array:
    """Compute the fingerprint delta of an edit, hashing only added and removed paragraphs."""

    def compute_delta(old_text, new_text):
        counts = _count_paragraphs(new_text)
        counts.subtract(_count_paragraphs(old_text))
        return _sum_paragraph_vectors(counts)

    return pa.array(
        list(map(compute_delta, iter_strings(before), iter_strings(after))),
        pa.list_(pa.int32()),
    )


def add(base: Column, delta: Column) -> Column:
    """Return the fingerprint after inserting the paragraphs represented by `delta`."""
    return zip_with(base, delta, lambda x, y: (x + y) % MODULUS)


def subtract(base: Column, delta: Column) -> Column:
    """Return the fingerprint after deleting the paragraphs represented by `delta`."""
    return zip_with(base, delta, lambda x, y: pmod(x - y, lit(MODULUS)))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of text in shared paragraphs (about +/-0.09); 1 if fingerprints match."""

    def to_signed(lane):
        return shiftright(shiftleft(lane, 16), 16).cast("double")

    def dot(*vectors):
        lanes = (
            F.slice(vector, IDENTITY_LANES + 1, SIMILARITY_LANES) for vector in vectors
        )
        products = zip_with(*lanes, lambda x, y: to_signed(x) * to_signed(y))
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    cosine = try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))
    return when(left == right, 1.0).otherwise(
        least(greatest(cosine, lit(0.0)), lit(1.0))
    )


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a hex string with four digits per lane."""
    return lower(
        array_join(transform(lanes, lambda lane: lpad(F.hex(lane), 4, "0")), "")
    )


def with_fingerprint(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add each text's `fingerprint`, replacing any existing column of that name."""
    return documents.withColumn("fingerprint", fingerprint(text_column))


def aggregate_fingerprints(df: DataFrame, *keys: str) -> DataFrame:
    """Compute one `fingerprint` per group over all of its paragraphs, including duplicates.

    Two snapshots of a source with equal fingerprints contain the same paragraphs, regardless of how
    they are distributed across documents. Null keys form their own group. Rows are partially
    aggregated before the shuffle.
    """
    lane_sums = (
        coalesce(F.sum(get("fingerprint", lane)), lit(0)) for lane in range(LANES)
    )
    lanes = array(*((total % MODULUS).cast("int") for total in lane_sums))
    return df.groupBy(*keys).agg(lanes.alias("fingerprint"))

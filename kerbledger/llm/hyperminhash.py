"""HyperMinHash sketches of word shingles, as computed inside tasks.

After Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017). The top bits of a shingle's
hash choose a bucket. Of a bucket's smallest hash, a 16-bit register keeps the count of leading
zeros and the mantissa bits after the first one. An empty bucket's register is 0.
"""

import numpy as np
import xxhash

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# The bits of a hash that a register is taken from: as many as a double holds exactly.
FRACTION_BITS = 53


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer, a bijection that spreads every bit over all 64."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _generate_odd_constants(count: int) -> np.ndarray:
    return _splitmix64_finalize(np.arange(1, count + 1, dtype=np.uint64)) | 1


def _generate_densification_ranks() -> np.ndarray:
    """For lender (row) and borrower (column), a fixed random rank above the lender's number."""
    ranks = (_generate_odd_constants(BUCKETS * BUCKETS) >> 48).reshape(
        BUCKETS, BUCKETS
    ) + 1
    np.fill_diagonal(ranks, 0)
    return (
        ranks.astype(np.int32) << BUCKET_BITS
        | np.arange(BUCKETS, dtype=np.int32)[:, None]
    )


MULTIPLIERS = _generate_odd_constants(BUCKETS)
DENSIFICATION_RANKS = _generate_densification_ranks()


def build_shingle_set(text: str, width: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's runs of `width` words.

    Words are split at ASCII white space, with A to Z in lower case. Fewer words are one shingle.
    """
    words = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.encode().lower().split()), np.uint64
    )
    if not words.size:
        return words
    hashes = np.sort(
        _splitmix64_finalize(np.correlate(words, MULTIPLIERS[: min(width, words.size)]))
    )
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a sorted set of hashes."""
    buckets = (shingles >> 64 - BUCKET_BITS).astype(np.intp)
    smallest = np.flatnonzero(np.diff(buckets, prepend=-1))
    fractions = shingles[smallest] << BUCKET_BITS >> 64 - FRACTION_BITS | 1
    significands, bit_lengths = np.frexp(fractions.astype(np.float64))
    mantissas = ((2 * significands - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(BUCKETS, "<u2")
    registers[buckets[smallest]] = (
        FRACTION_BITS - bit_lengths + 1 << MANTISSA_BITS | mantissas
    )
    return registers


def compute_band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """One key per band of `band_size` registers; none for the sketch of an empty set.

    An empty bucket borrows the register of a filled one, in an order that all sketches share
    (Shrivastava, "Optimal Densification", 2017), so short texts are banded like long ones.
    """
    filled = np.flatnonzero(registers)
    if not filled.size:
        return np.empty(0, np.int64)
    lenders = DENSIFICATION_RANKS[filled].min(axis=0) % BUCKETS
    terms = (lenders << 16 | registers[lenders]).astype(np.uint64) * MULTIPLIERS
    bands = terms[: BUCKETS - BUCKETS % band_size].reshape(-1, band_size)
    return bands.sum(axis=1).view(np.int64)


def expected_collisions(size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
    """How many registers agree by accident between disjoint sets of these sizes.

    A bucket's minimum is exponentially distributed, and a register tells values apart only down
    to a step that halves with each leading zero.
    """
    rate = size[:, None] / BUCKETS
    other_rate = other_size[:, None] / BUCKETS
    octaves = 0.5 ** np.arange(1, 33)
    beyond = np.exp(-(rate + other_rate) * octaves)
    density = rate * other_rate / (rate + other_rate) * beyond * (1 - beyond)
    return BUCKETS * density @ octaves / (1 << MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray,
    other_registers: np.ndarray,
    size: np.ndarray,
    other_size: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Per pair of non-empty sketches, the corrected estimate and the buckets that it rests on."""
    filled = np.count_nonzero(registers | other_registers, axis=1)
    agreeing = np.count_nonzero(registers == other_registers, axis=1) - (
        BUCKETS - filled
    )
    return (agreeing - expected_collisions(size, other_size)) / filled, filled

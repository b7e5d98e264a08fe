"""SimHash fingerprints of word windows and multi-index hashing keys, as native column expressions.

A window's features are its two-word shingles, and each of the 64 fingerprint bits is the majority
value of that bit across their hashes. The 64 counters are bit-sliced: bit plane k holds bit k of
every counter, so a few bitwise operations add a shingle to all of them at once.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS


def _carry_save_add_sql(planes: Sequence[str], hash_a: str, hash_b: str) -> list[str]:
    """Build SQL expressions that add two hashes to the bit planes, producing one extra plane."""
    lowest_plane, *higher_planes = planes
    sums = [f"{lowest_plane} ^ {hash_a} ^ {hash_b}"]
    carry = f"(({hash_a} & {hash_b}) | ({lowest_plane} & ({hash_a} | {hash_b})))"
    for plane in higher_planes:
        sums.append(f"{plane} ^ {carry}")
        carry = f"({plane} & {carry})"
    return [*sums, carry]


def _bit_threshold_sql(planes: Sequence[str], threshold: int) -> str:
    """Build a SQL expression for the mask of bits whose counter is at least `threshold`."""
    mask = "-1L"
    for bit_index, plane in enumerate(planes):
        mask = f"({plane} {'&' if threshold >> bit_index & 1 else '|'} {mask})"
    return mask


def compute_window_fingerprints(windows: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode each row into one row per odd `width`, with that window's `fingerprint`.

    Each input row has a text's word `hashes` and the `start` offset of its windows. Widths are
    measured in shingles, and wider windows build on the counters of narrower ones.
    """

    def shingle_hash_sql(offset):
        return f"xxhash64(get(hashes, start + {offset}), get(hashes, start + {offset + 1}))"

    input_columns = windows.columns
    retained_columns = list(input_columns)
    planes = [shingle_hash_sql(0)]
    for width in range(1, max(widths) + 1, 2):
        if width > 1:
            sums = _carry_save_add_sql(
                planes, shingle_hash_sql(width - 2), shingle_hash_sql(width - 1)
            )
            planes = [f"plane_{bit_index}" for bit_index in range(width.bit_length())]
            windows = windows.selectExpr(
                *retained_columns, *map("{} AS {}".format, sums, planes)
            )
        if width in widths or width % 8 == 7:
            # Spark codegen starts a new method at each explode. A single method for all widths
            # would be too large for the JVM to compile.
            majority = _bit_threshold_sql(planes, width // 2 + 1)
            windows = windows.selectExpr(
                "*", f"explode(array({majority})) AS of_{width}"
            )
            retained_columns.append(f"of_{width}")
    fingerprints = posexplode(array(*(f"of_{width}" for width in widths)))
    return windows.select(
        *input_columns, fingerprints.alias("rung", "fingerprint")
    ).select(
        *input_columns, lit(list(widths))[col("rung")].alias("width"), "fingerprint"
    )


def compute_block_keys(fingerprint: Column, width: Column) -> Column:
    """Return one key per fingerprint bit block. Keys never collide across blocks or widths."""

    def build_key(block):
        bits = shiftrightunsigned(fingerprint, block * BLOCK_BITS)
        key_prefix = shiftleft(width * BLOCKS + block, BLOCK_BITS)
        return bits.bitwiseAND((1 << BLOCK_BITS) - 1).bitwiseOR(key_prefix)

    return array(*map(build_key, range(BLOCKS)))


def generate_probe_masks(radius: int) -> list[int]:
    """Return masks to apply to one side's keys so that fingerprints within `radius` share a key.

    If two fingerprints differ in at most `radius` bits, some block differs in at most
    `radius // BLOCKS` bits (Norouzi et al., "Fast Search in Hamming Space with Multi-Index
    Hashing", 2012).
    """
    combinations_by_distance = (
        combinations(range(BLOCK_BITS), distance)
        for distance in range(radius // BLOCKS + 1)
    )
    return [
        sum(1 << bit for bit in bits)
        for bit_sets in combinations_by_distance
        for bits in bit_sets
    ]

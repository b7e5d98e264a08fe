"""Mergeable, fixed-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Duplicates have no effect."""
    return hll_sketch_agg(value, _HLL_PRECISION)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count from a sketch, independent of insertion order.

    A sketch keeps a running estimate that depends on insertion order. Merging the sketch with
    itself discards that estimate, so the result is computed from the registers alone.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))

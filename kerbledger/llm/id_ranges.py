"""Range partitioning on integer ids, for sorting wide rows in a single pass.

Spark's built-in range partitioning recomputes its entire input to sample it. These boundaries are
sampled from the id column alone. They only affect how work is distributed, never the result.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    from_json,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 8


def compute_range_boundaries(df: DataFrame, id_column: str) -> list[int]:
    """Return sorted ids from `df` that split it into roughly equal ranges, starting at the minimum."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = num_partitions * RANGES_PER_PARTITION * SAMPLES_PER_RANGE
    ids = df.select(col(id_column).alias("id")).dropna()
    num_ids, min_id = ids.select(count("id"), F.min("id")).first()
    if not num_ids:
        return []
    sampled_rows = (
        ids.filter(pmod(xxhash64("id"), lit(num_ids)) < sample_size)
        .distinct()
        .collect()
    )
    return sorted({min_id, *(row.id for row in sampled_rows)})[::SAMPLES_PER_RANGE]


def find_range_index(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the boundaries that are at most `value` using binary search. Return 0 for null."""
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<bigint>")
    steps = [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]

    def advance(index, step):
        return when(
            get(boundary_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)

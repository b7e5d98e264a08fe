"""Skew-aware window and join operators for groups that are too large for one task.

Spark's built-in operators send each group to a single task, and one terminal or one set of
duplicates may account for a third of all rows. These operators keep a group spread across
partitions and exchange only partial aggregates. The results are exact.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from kerbledger.functions.numbers import sum_or_zero
from kerbledger.sources.scratch import truncate_lineage

NUM_SALT_BUCKETS = 4096
# Row count threshold for treating a key as a hot key.
BUSY_ROWS = 100_000
# Maximum number of hot keys to broadcast. Any other key holds at most 1/10,000 of all rows.
BUSY_KEYS = 10_000
# Session config key and default for the maximum table size that `join_lookup_table` broadcasts.
BROADCAST_THRESHOLD_CONF = "spark.kerbledger.broadcastBytes"
DEFAULT_BROADCAST_THRESHOLD_BYTES = 64 << 20


def join_lookup_table(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    row_bytes: Column | int = 64,
    frequency: str | None = None,
) -> DataFrame:
    """Join `df` to a materialized lookup table, first estimating its size at `row_bytes` per row.

    If the table fits within `BROADCAST_THRESHOLD_CONF`, it is broadcast to avoid a shuffle;
    otherwise both sides are shuffled. For skewed join keys, set `frequency` to the table's per-key
    row count column: hot keys are then salted, and the column is dropped from the result.
    """
    broadcast_threshold = int(
        df.sparkSession.conf.get(
            BROADCAST_THRESHOLD_CONF, str(DEFAULT_BROADCAST_THRESHOLD_BYTES)
        )
    )
    lookup_df = table.drop(frequency) if frequency else table
    if table.select(sum_or_zero(lit(row_bytes))).first()[0] <= broadcast_threshold:
        return df.join(broadcast(lookup_df), keys, how)
    if not frequency:
        return df.join(lookup_df, keys, how)

    hot_keys = truncate_lineage(
        table.filter(col(frequency) > BUSY_ROWS)
        .orderBy(desc(frequency))
        .limit(BUSY_KEYS)
        .select(*keys, ceil(col(frequency) / BUSY_ROWS).cast("int").alias("salts"))
    )
    num_salts = coalesce("salts", lit(1))

    def with_salt(side_df, salt):
        return (
            side_df.join(broadcast(hot_keys), keys, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    salted_df = with_salt(df, pmod(spark_partition_id(), num_salts))
    replicated_lookup = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def join_skewed_keys(
    df: DataFrame, table: DataFrame, keys: list[str], frequency: str
) -> DataFrame:
    """Inner join `df` to a narrow table that has one row per key and is cheap to rescan.

    The table's `frequency` column is an upper bound on each key's row count. The hottest keys use
    a broadcast join and the rest use a shuffle join. Adaptive query execution detects skew by
    compressed size, so it would miss millions of nearly identical rows.
    """
    hot_keys = table.filter(col(frequency) >= BUSY_ROWS)
    lookup_df = table.drop(frequency)
    if hot_keys.isEmpty():
        return df.join(lookup_df, keys)
    hot_lookup = truncate_lineage(
        hot_keys.orderBy(desc(frequency)).limit(BUSY_KEYS).drop(frequency)
    )
    remaining_df = df.join(broadcast(hot_lookup), keys, "left_anti")
    return df.join(broadcast(hot_lookup), keys).unionByName(
        remaining_df.join(lookup_df, keys)
    )


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the minimum `value` per group as column `name`. Rows with null keys are dropped.

    Each group is salted by a hash of `value`, and only the salts that occur are joined back.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64(value), lit(NUM_SALT_BUCKETS)))
    group_minima = (
        salted_df.groupBy(*keys, "salt")
        .agg(F.min(value).alias(name))
        .withColumn(name, F.min(name).over(Window.partitionBy(*keys)))
    )
    return salted_df.join(group_minima, [*keys, "salt"]).select(*df.columns, name)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], piece: Column
) -> DataFrame:
    """Add `previous`: the `order_by` columns of the group's preceding row, or null for the first.

    `order_by` must be unique within a group, and `piece` must split the group into contiguous
    sub-partitions, such as days. Only the first and last row of each sub-partition go through the
    group-wide window.
    """
    sort_key = struct(*order_by)
    subpartition_window = Window.partitionBy(*keys, piece).orderBy(*order_by)
    lagged_df = df.withColumns(
        {
            "previous": lag(sort_key).over(subpartition_window),
            "ends_piece": lead(lit(False), default=True).over(subpartition_window),
        }
    ).withColumn("starts_piece", col("previous").isNull())
    first_rows = (
        lagged_df.filter(col("starts_piece") | col("ends_piece"))
        .withColumn(
            "previous", lag(sort_key).over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter("starts_piece")
    )
    remaining_rows = lagged_df.filter(~col("starts_piece"))
    return remaining_rows.unionByName(first_rows).drop("starts_piece", "ends_piece")


def with_overall_place(
    df: DataFrame, order_by: Sequence[Column | str], weight: str | None = None
) -> DataFrame:
    """Add `place`, a 1-based global row number in the given order.

    With an integer `weight` column, also add its `running_total` (including the current row) and
    its `grand_total`. Rows are range-partitioned and materialized; one count and one sum per
    partition are collected to compute the partition offsets.
    """
    partitioned_df = truncate_lineage(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    partition_stats = (
        partitioned_df.groupBy("range")
        .agg(F.count("*"), sum_or_zero(weight or lit(0)))
        .collect()
    )
    stats_by_id = {
        partition_id: (count, total) for partition_id, count, total in partition_stats
    }
    counts, totals = zip(
        *(stats_by_id.get(i, (0, 0)) for i in range(max(stats_by_id, default=0) + 1))
    )

    def get_partition_offset(partition_totals):
        offsets_sql = ", ".join(
            f"{offset}L" for offset in accumulate(partition_totals, initial=0)
        )
        return get(expr(f"array({offsets_sql})"), col("range"))

    partition_window = Window.partitionBy("range").orderBy(*order_by)
    new_columns = {
        "place": get_partition_offset(counts) + row_number().over(partition_window)
    }
    if weight:
        cumulative_window = partition_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        new_columns["running_total"] = get_partition_offset(totals) + F.sum(
            weight
        ).over(cumulative_window)
        new_columns["grand_total"] = lit(sum(totals)).cast("bigint")
    return partitioned_df.withColumns(new_columns).drop("range")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    weight: str | None = None,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Compute nearest-rank percentiles of `value` per group, one column per `percentiles` entry.

    For a group of n rows, the result is the value at rank ceil(percentile * n / 100). Rows are
    pre-aggregated by distinct value, so the window only sorts a histogram. An integer `weight`
    column acts as a frequency weight. Columns listed in `totals` are also summed per group.
    """
    value_window = Window.partitionBy(*keys).orderBy(value)
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_exprs = [F.sum(name).alias(name) for name in totals]
    histogram = (
        df.groupBy(*keys, value)
        .agg((F.sum(weight) if weight else F.count("*")).alias("frequency"), *sum_exprs)
        .withColumns(
            {
                "reached": F.sum("frequency").over(value_window),
                "group_size": F.sum("frequency").over(full_window),
            }
        )
    )

    def compute_quantile(percentile):
        reaches_percentile = col("reached") * 100 >= col("group_size") * percentile
        return F.min(when(reaches_percentile, col(value)))

    quantile_exprs = (
        compute_quantile(percentile).alias(name)
        for name, percentile in percentiles.items()
    )
    return histogram.groupBy(*keys).agg(*quantile_exprs, *sum_exprs)

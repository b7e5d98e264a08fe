"""Compact the small files that late deliveries leave in the date partitions of a `silver_store`."""

from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_arrays,
    regexp_extract,
    row_number,
    struct,
)

from kerbledger.functions.numbers import integer_divide
from kerbledger.functions.times import transaction_date, week_start
from kerbledger.operators.large_groups import join_lookup_table
from kerbledger.schemas import SILVER_SCHEMA
from kerbledger.sources.scratch import truncate_lineage
from kerbledger.sources.silver import DAY_COLUMN, silver_store, with_partition_date

ROWS_PER_FILE = 100_000
# Approximate number of rows that fit in a task's memory when it sorts by date before writing.
ROWS_PER_TASK = 750_000
# Rows are counted in blocks of this many consecutive rows of a source file.
BLOCK_ROWS = 8192
# Large source files are split into row ranges (`stretch`), so each row is compared with at most
# this many output file boundaries.
FILES_PER_STRETCH = 32


def _with_positions(df: DataFrame, delivery: Column, rows_per_file: int) -> DataFrame:
    """Add each row's `position` in its source Parquet file, its `block` and its `part`.

    A `group` is a (delivery, date) pair. A `part` identifies a group's rows within one row range
    (`stretch`) of a source file.
    """
    position = col("_metadata.row_index")
    group = struct(delivery.alias("delivery"), DAY_COLUMN).alias("group")
    range_index = integer_divide(
        integer_divide(position, rows_per_file), FILES_PER_STRETCH
    ).alias("stretch")
    part = struct(group, "_metadata.file_path", range_index)
    block = integer_divide(position, BLOCK_ROWS)
    return df.withColumns({"part": part, "block": block, "position": position})


def _count_block_rows(indexed: DataFrame) -> DataFrame:
    """Count rows per `part` and `block`, adding each block's offset in its group as `rows_before`."""
    group_window = Window.partitionBy("part.group").orderBy("part", "block")
    row_offset = F.sum("count").over(group_window) - col("count")
    return truncate_lineage(
        indexed.groupBy("part", "block").count().withColumn("rows_before", row_offset)
    )


def _compute_file_boundaries(
    indexed: DataFrame, blocks: DataFrame, rows_per_file: int
) -> DataFrame:
    """Return `rows_before` and `cuts` (positions of rows that complete an output file) per `part`.

    Only blocks containing a boundary row are sorted, and the sort excludes the payment columns.
    """
    keys = ["part", "block"]
    boundary_blocks = blocks.filter(
        col("rows_before") % rows_per_file + col("count") >= rows_per_file
    )
    group_row_number = col("rows_before") + row_number().over(
        Window.partitionBy(keys).orderBy("position")
    )
    boundary_rows = (
        join_lookup_table(
            indexed.select(*keys, "position"), boundary_blocks, keys, row_bytes=512
        )
        .withColumn("place", group_row_number)
        .filter(col("place") % rows_per_file == 0)
    )
    return (
        blocks.unionByName(boundary_rows, allowMissingColumns=True)
        .groupBy("part")
        .agg(
            F.min("rows_before").alias("rows_before"),
            collect_list("position").alias("cuts"),
        )
    )


def _plan_task_layout(blocks: DataFrame) -> tuple[DataFrame, int, int]:
    """Assign consecutive row ranges to groups, aligning each delivery to the start of a new task.

    Returns the starting row offset of each `group`, the rows per task and the number of tasks.
    """
    groups = blocks.groupBy("part.group").agg(F.sum("count").alias("count"))
    delivery_sizes = dict(groups.groupBy("group.delivery").sum("count").collect()) or {
        "": 1
    }
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    rows_per_task = min(ceil(sum(delivery_sizes.values()) / parallelism), ROWS_PER_TASK)
    *task_offsets, num_tasks = accumulate(
        (ceil(size / rows_per_task) for size in delivery_sizes.values()), initial=0
    )
    first_task_id = map_from_arrays(lit(list(delivery_sizes)), lit(task_offsets))[
        col("group.delivery")
    ]
    delivery_window = Window.partitionBy("group.delivery").orderBy("group")
    row_offset = F.sum("count").over(delivery_window) - col("count")
    group_start = (first_task_id.cast("bigint") * rows_per_task + row_offset).alias(
        "group_start"
    )
    return groups.select("group", group_start), rows_per_task, num_tasks


def _repartition_by_output_file(
    df: DataFrame, delivery: Column, rows_per_file: int
) -> DataFrame:
    """Shuffle a Parquet scan once so that each task holds complete output files for one delivery.

    For each delivery and date, only the last file may be partially filled. A row's output file is
    derived from its source file position and row counts, so a date partition does not have to be
    processed by a single task.
    """
    indexed = _with_positions(df, delivery, rows_per_file)
    blocks = _count_block_rows(indexed)
    group_offsets, rows_per_task, num_tasks = _plan_task_layout(blocks)
    parts = _compute_file_boundaries(indexed, blocks, rows_per_file).withColumn(
        "group", col("part.group")
    )
    parts = truncate_lineage(parts.join(group_offsets, "group").drop("group"))
    num_prior_boundaries = F.size(
        F.filter("cuts", lambda boundary: boundary < col("position"))
    )
    file_number = (
        integer_divide(col("rows_before"), rows_per_file) + num_prior_boundaries
    )
    task_id = integer_divide(
        col("group_start") + file_number * rows_per_file, rows_per_task
    ).cast("int")
    joined = join_lookup_table(
        indexed.select(*SILVER_SCHEMA, DAY_COLUMN, "part", "position"),
        parts,
        ["part"],
        row_bytes=512,
    )
    assigned = joined.select(*SILVER_SCHEMA, DAY_COLUMN, task_id.alias("task"))
    return assigned.repartitionById(num_tasks, "task").drop("task")


def write_silver_by_delivery(
    silver: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Create a `silver_store` from Parquet-backed Silver, with separate files per arrival week."""
    arrival_week = week_start(transaction_date(col("server_time")))
    delivery_key = coalesce(arrival_week.cast("string"), lit(""))
    repartitioned = _repartition_by_output_file(
        with_partition_date(silver), delivery_key, rows_per_file
    )
    table = silver_store(silver.sparkSession, path)
    table.create(repartitioned, rebalance=False, rows_per_file=rows_per_file)


def compact_silver(
    spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
) -> list:
    """Rewrite date partitions that have excess files in a single commit, and return their dates.

    Superseded files are then deleted if this run wrote them. Files from earlier runs are left for
    a retention job, which can find them through `superseded_folders`.
    """
    table = silver_store(spark, path)
    if not table.versions():
        return []
    per_file = table.read().groupBy(DAY_COLUMN, "_metadata.file_path").count()
    excess_files = count("*") - F.ceil(F.sum("count") / rows_per_file)
    per_day = per_file.groupBy(DAY_COLUMN).agg(excess_files.alias("surplus"))
    partition_dates = table.partitions_of(per_day.filter("surplus > 0"))
    if partition_dates:
        repartitioned = _repartition_by_output_file(
            table.read(partition_dates), lit(""), rows_per_file
        )
        table.replace(repartitioned, rebalance=False, rows_per_file=rows_per_file)
        table.expire()
    return partition_dates


def count_stored_files(spark: SparkSession, path: str) -> DataFrame:
    """Count the table's data files in storage per date partition, including superseded files."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
    listing = spark.read.load(f"{path}/data", "binaryFile", **options)
    partition_date = regexp_extract(
        "path", rf"/{DAY_COLUMN}=([^/]+)/[^/]+\z", 1
    ).try_cast("date")
    return listing.groupBy(partition_date.alias(DAY_COLUMN)).agg(
        count("*").alias("files")
    )

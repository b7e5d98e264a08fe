"""Streaming jobs that ingest uploaded exports and monitor data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_date,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from kerbledger.functions.text import data_lines
from kerbledger.functions.times import week_start
from kerbledger.operators.faults import (
    VALUE_RULES,
    count_validation_failures,
    split_valid_and_invalid_rows,
)
from kerbledger.operators.uploads import bronze_rows, content_hash, with_layout
from kerbledger.sources.snapshots import SnapshotTable
from kerbledger.streaming.runtime import (
    StateSize,
    start_append_stream,
    start_upsert_stream,
)

_CONTENT_SALT_BUCKETS = 256


def start_bronze_to_silver(
    bronze: DataFrame, root: str, every: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append valid rows to `<root>/silver` and rows that fail a value rule to `quarantine`."""
    valid_df, invalid_df = split_valid_and_invalid_rows(bronze, VALUE_RULES)
    return (
        start_append_stream(valid_df, root, "silver", every),
        start_append_stream(invalid_df, root, "quarantine", every),
    )


def _ledger_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root}/ledger", "entered_on")


def _build_ledger_entries(hashed_df: DataFrame) -> DataFrame:
    is_accepted = col("missing_columns").isNull()
    loaded_rows = when(is_accepted, size(data_lines(col("content")))).otherwise(0)
    first_upload = F.min(struct("uploaded_at", "file_path"))
    return (
        with_layout(hashed_df)
        .withColumn("today", current_date())
        .groupBy("content_hash")
        .agg(
            first_upload["file_path"].alias("first_path"),
            first_upload["uploaded_at"].alias("first_uploaded_at"),
            count("*").alias("uploads"),
            F.max(is_accepted).alias("accepted"),
            F.max(loaded_rows).cast("bigint").alias("loaded_rows"),
            F.min("today").alias("entered_on"),
        )
    )


def start_upload_loader(
    uploads: DataFrame, root: str, every: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append each distinct, readable file's rows to `<root>/bronze` once and maintain a ledger.

    The ledger is partitioned by the date the content was first ingested, so a batch rewrites only
    today's partition and those of re-uploaded files. Files are deduplicated within salt buckets
    first, so a file that is uploaded many times does not skew a single task.
    """
    ledger = _ledger_table(uploads.sparkSession, root)
    hashed_df = uploads.withColumn("content_hash", content_hash())
    new_files_df = (
        hashed_df.withColumn(
            "salt", pmod(xxhash64("file_path"), lit(_CONTENT_SALT_BUCKETS))
        )
        .select("content_hash", "salt", "content")
        .dropDuplicates(["content_hash", "salt"])
        .dropDuplicates(["content_hash"])
    )
    return (
        start_append_stream(
            bronze_rows(new_files_df, keep=["content_hash"]), root, "bronze", every
        ),
        start_upsert_stream(
            _build_ledger_entries(hashed_df),
            ledger,
            ["content_hash"],
            every,
            StateSize.LARGE,
        ),
    )


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Return the first upload, upload count and loaded row count for each content hash."""
    return _ledger_table(spark, root).read().drop("entered_on")


def _quality_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root}/quality", "week")


def start_quality_monitor(
    bronze: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the `count_validation_failures` results for each park and arrival date.

    Malformed rows never fail the query.
    """
    table = _quality_table(bronze.sparkSession, root)
    counts_df = count_validation_failures(bronze).withColumn(
        "week", week_start(col("arrival_date"))
    )
    return start_upsert_stream(
        counts_df, table, ["park_code", "arrival_date"], every, StateSize.SMALL
    )


def read_quality(spark: SparkSession, root: str) -> DataFrame:
    """Return the current data quality counts and alerts."""
    return _quality_table(spark, root).read().drop("week")

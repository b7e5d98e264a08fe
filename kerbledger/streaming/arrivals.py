"""Streaming file sources, always read with an explicit schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size, when
from pyspark.sql.streaming import DataStreamReader

from kerbledger.functions.text import (
    csv_fields,
    split_csv_records,
    field_at,
    header_line,
    find_header_indices,
)
from kerbledger.schemas import BRONZE_SCHEMA, BRONZE_HEADERS, to_ddl
from kerbledger.sources.tables import TABLE_SCHEMAS
from kerbledger.sources.whole_files import BINARY_FILE_SCHEMA, as_uploads

# A backlog is processed in micro-batches of about this size, each committed separately.
MAX_BYTES_PER_TRIGGER = 64 * 2**30


def _stream_reader(
    spark: SparkSession, schema: Mapping[str, str], batch_bytes: int
) -> DataStreamReader:
    return spark.readStream.schema(to_ddl(schema)).options(
        maxBytesPerTrigger=batch_bytes,
        # By default Spark ignores files that are a week older than the newest it has seen.
        maxFileAge="36500d",
    )


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: Mapping[str, str],
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream Parquet files as they land in a folder."""
    return _stream_reader(spark, schema, batch_bytes).parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table from `data_dir`. The braces form a glob that matches a file or a folder."""
    return stream_parquet(spark, f"{data_dir}/{{{name}.parquet}}", TABLE_SCHEMAS[name])


def stream_bronze(
    spark: SparkSession, folder: str, batch_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream CSV exports as all-string Bronze rows, loading each file whole.

    Malformed files do not fail the stream. Fields are mapped by each file's header, and missing or
    duplicated columns are null. A record with the wrong field count cannot be mapped, so it becomes
    an all-null row, which the quality monitor counts.
    """
    content = col("content")
    header = col("header")
    fields = col("fields")
    records_df = (
        stream_uploads(spark, folder, batch_bytes)
        .withColumn("header", csv_fields(header_line(content)))
        .withColumns(
            {
                "places": find_header_indices(header, BRONZE_HEADERS),
                "width": size(header),
            }
        )
        .select(
            "places",
            "width",
            posexplode(split_csv_records(content)).alias("number", "record"),
        )
        .filter("number > 0")
        .withColumn("fields", csv_fields(col("record")))
        .withColumn("fields", when(size(fields) == col("width"), fields))
    )
    return records_df.select(
        *(
            field_at(fields, col("places")[index]).alias(name)
            for index, name in enumerate(BRONZE_SCHEMA)
        )
    )


def stream_uploads(
    spark: SparkSession, folder: str, batch_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream incoming files as one row per file, with its path, upload time and full content."""
    return as_uploads(
        _stream_reader(spark, BINARY_FILE_SCHEMA, batch_bytes)
        .format("binaryFile")
        .load(folder)
    )

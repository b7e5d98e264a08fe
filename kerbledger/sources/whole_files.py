"""Read folders of many small text files as DataFrames with one row per file."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, substr, unix_micros

from kerbledger.sources import files

# Schema of Spark's `binaryFile` source.
BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def _modification_time_utc() -> Column:
    since_epoch = expr("INTERVAL '0.000001' SECOND") * unix_micros("modificationTime")
    return expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch


def as_uploads(files_df: DataFrame) -> DataFrame:
    """Convert `binaryFile` rows to `file_path`, `uploaded_at` and `content` columns."""
    return files_df.select(
        col("path").alias("file_path"),
        _modification_time_utc().alias("uploaded_at"),
        col("content").cast("string").alias("content"),
    )


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-empty files under a folder, for `kerbledger.operators.uploads`.

    Each row holds a whole file, so use `read_bronze` for exports of hundreds of megabytes.
    """
    return as_uploads(_scan(spark, folder))


def read_store_objects(spark: SparkSession, stores: Mapping[str, str]) -> DataFrame:
    """Read the non-empty files of named Gold stores, for `kerbledger.operators.report_stores`."""

    def read_store(name, folder):
        key_start = len(files.qualify_path(spark, folder)) + 2
        return _scan(spark, folder).select(
            lit(name).alias("store_name"),
            substr("path", lit(key_start)).alias("object_key"),
            col("content").cast("string").alias("body"),
            _modification_time_utc().alias("modified_at"),
        )

    return reduce(
        DataFrame.unionByName, (read_store(*store) for store in stores.items())
    )

"""Silver storage layouts: flat, partitioned by day, snapshot table and labelled town exports."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, regexp_replace, substring, xxhash64

from kerbledger.functions.parking import town_name
from kerbledger.functions.times import transaction_date
from kerbledger.schemas import BUSINESS_LABELS, SILVER_SCHEMA, to_ddl
from kerbledger.sources.csv_format import (
    MULTILINE_OPTIONS,
    WRITE_OPTIONS,
    read_options,
    write_csv,
)
from kerbledger.sources.partitioned import partitioned_writer
from kerbledger.sources.snapshots import SnapshotTable

DAY_COLUMN = "transaction_date"
FILE_FORMATS = ("csv", "parquet")
LAYOUTS = (*FILE_FORMATS, "by_day", "merged")


def write_silver(
    silver_df: DataFrame, folder: str, file_format: str = "csv", mode: str = "overwrite"
) -> None:
    """Write the 26 Silver columns as CSV with a header or as Parquet, overwriting by default."""
    if file_format == "csv":
        write_csv(silver_df.select(*SILVER_SCHEMA), folder, mode)
    else:
        silver_df.select(*SILVER_SCHEMA).write.save(folder, file_format, mode)


def read_silver(
    spark: SparkSession,
    folder: str,
    file_format: str = "csv",
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a Silver folder with its declared schema. Empty strings in CSV are read as null.

    CSV files are read in splits unless they contain multiline values. For externally written
    folders, pass `multi_line` to skip the detection scan. A header that does not match the Silver
    schema fails the job instead of misaligning columns.
    """
    reader = spark.read.format(file_format).schema(to_ddl(SILVER_SCHEMA))
    if file_format == "csv":
        reader = reader.options(
            **read_options(spark, folder, multi_line), enforceSchema="false"
        )
    return reader.load(folder).select(*SILVER_SCHEMA)


def with_partition_date(silver_df: DataFrame) -> DataFrame:
    """Add the partition date column, which is null if the terminal timestamp cannot be parsed."""
    return silver_df.withColumn(DAY_COLUMN, transaction_date(col("terminal_date")))


def write_silver_by_day(silver_df: DataFrame, folder: str) -> None:
    """Write Silver as Parquet partitioned by day, overwriting only the days in the input."""
    writer = partitioned_writer(
        with_partition_date(silver_df.select(*SILVER_SCHEMA)), DAY_COLUMN
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)


def read_silver_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Read Silver partitioned by day. Filters on `transaction_date` prune partitions."""
    return spark.read.schema(to_ddl({**SILVER_SCHEMA, DAY_COLUMN: "date"})).parquet(
        folder
    )


def read_silver_week(spark: SparkSession, folder: str, first_day: date) -> DataFrame:
    """Read the seven days starting at `first_day`, pruning all other partitions."""
    last_day = first_day + timedelta(days=6)
    return read_silver_by_day(spark, folder).filter(
        col(DAY_COLUMN).between(first_day, last_day)
    )


def silver_store(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the Silver table that corrections are merged into: 26 columns, partitioned by day."""
    return SnapshotTable(spark, path, DAY_COLUMN)


def open_silver(spark: SparkSession, folder: str, layout: str = "csv") -> DataFrame:
    """Read Silver in any of its `LAYOUTS`. Partitioned ones add `transaction_date` for pruning."""
    if layout == "by_day":
        return read_silver_by_day(spark, folder)
    if layout == "merged":
        return silver_store(spark, folder).read()
    return read_silver(spark, folder, layout)


def _town_folder(town: Column) -> Column:
    """Build a portable folder name with a hash suffix, so similar town names do not collide."""
    slug = substring(regexp_replace(town, "[^A-Za-z0-9]+", "_"), 1, 60)
    return concat(slug, lit("-"), F.hex(xxhash64(town)))


def write_town_exports(labelled_df: DataFrame, folder: str) -> None:
    """Overwrite the export with one CSV partition per town, plus one for rows without a town."""
    town = _town_folder(town_name(col(BUSINESS_LABELS["park"])))
    writer = partitioned_writer(labelled_df.withColumn("town", town), "town")
    writer.mode("overwrite").options(
        **WRITE_OPTIONS, partitionOverwriteMode="static"
    ).csv(folder)


def read_town_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all town exports with Silver column names, prepending a `town` column."""
    csv_schema = {
        BUSINESS_LABELS[name]: data_type for name, data_type in SILVER_SCHEMA.items()
    }
    reader = spark.read.schema(to_ddl(csv_schema)).options(
        **MULTILINE_OPTIONS, enforceSchema="false"
    )
    df = reader.csv(folder, recursiveFileLookup=True).toDF(*SILVER_SCHEMA)
    return df.select(town_name(col("park")).alias("town"), *SILVER_SCHEMA)

"""Helpers that set up input directories and catalog databases for the predefined queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kerbledger.sources.bronze import write_bronze
from kerbledger.sources.catalog import create_database
from kerbledger.sources.scratch import temporary_folder
from kerbledger.sources.silver import write_silver
from kerbledger.sources.tables import load_table


def load_stored_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Silver table written by previous runs."""
    return load_table(spark, data_dir, "silver_transactions")


@contextmanager
def exports_as_csv(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary directory containing the new export batch in its raw CSV format."""
    with temporary_folder(spark) as temp_dir:
        write_bronze(load_table(spark, data_dir, "meter_exports"), f"{temp_dir}/raw")
        yield f"{temp_dir}/raw"


@contextmanager
def silver_as_csv(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary directory containing the existing Silver table as CSV with headers."""
    with temporary_folder(spark) as temp_dir:
        write_silver(load_stored_silver(spark, data_dir), f"{temp_dir}/processed")
        yield f"{temp_dir}/processed"


def new_database(spark: SparkSession, work_dir: str) -> str:
    """Create an empty database under `work_dir` and return its name."""
    database = f"parking_{uuid4().hex[:12]}"
    create_database(spark, database, f"{work_dir}/catalog")
    return database

"""Write-audit-publish workflow that publishes a star schema only after all its data tests pass.

    <target>/clean_<id>/      one snapshot: `silver`, `quarantine` and the six tables
    <target>/published        pointer file containing the name of the published snapshot

Each snapshot has a database of the same name. Publishing replaces only the pointer file, so readers
see either the old snapshot or the new one. Older and unpublished snapshots are left for a retention
job to remove.
"""

from datetime import datetime
from posixpath import basename

from pyspark.sql import SparkSession

from kerbledger.operators.cleaning import split_clean_rows
from kerbledger.plans.silver import register_silver
from kerbledger.plans.star_schema import StarSchema
from kerbledger.plans.together import run_concurrently
from kerbledger.sources import catalog, files
from kerbledger.sources.scratch import store
from kerbledger.sources.silver import write_silver


def _register_edition(spark: SparkSession, folder: str) -> tuple[StarSchema, str]:
    """Register a snapshot's database and Silver table, and return its star schema and table name."""
    database = basename(folder)
    catalog.create_database(spark, database, f"{folder}/catalog")
    clean_table = register_silver(spark, f"{folder}/silver", database, "parquet")
    return StarSchema(spark, database), clean_table


def publish_clean_marts(
    spark: SparkSession,
    silver_table: str,
    target: str,
    loaded_at: datetime | None = None,
) -> StarSchema:
    """Write cleaned Silver to a new snapshot, then build, test and publish its star schema.

    A `DataTestFailure` or an interrupted run leaves the published snapshot unchanged. The source
    Silver table is never modified.
    """
    folder = files.create_owned_folder(spark, f"{target}/clean_")
    valid_rows, quarantined_rows = split_clean_rows(
        catalog.read_table(spark, silver_table)
    )
    run_concurrently(
        spark,
        lambda: write_silver(valid_rows, f"{folder}/silver", "parquet"),
        lambda: store(quarantined_rows, f"{folder}/quarantine"),
    )
    star_schema, clean_table = _register_edition(spark, folder)
    star_schema.build(clean_table, folder, loaded_at)
    star_schema.require_passing_tests()
    files.write_text(spark, f"{target}/published", star_schema.database)
    return star_schema


def get_published_marts(spark: SparkSession, target: str) -> StarSchema:
    """Return the published star schema, registering it first if it is missing from the catalog."""
    database = files.read_text(spark, f"{target}/published")
    if not spark.catalog.databaseExists(database):
        star_schema, clean_table = _register_edition(spark, f"{target}/{database}")
        star_schema.register(clean_table, f"{target}/{database}")
    return StarSchema(spark, database)

"""Ingestion queries that validate, standardize and write export batches and uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from kerbledger.analytics import quality
from kerbledger.functions.text import blank_to_null
from kerbledger.operators import faults
from kerbledger.operators.standardize import add_placeholders, standardize
from kerbledger.plans import silver as jobs
from kerbledger.queries.workspace import (
    exports_as_csv,
    new_database,
    load_stored_silver,
)
from kerbledger.sources.catalog import describe_table
from kerbledger.sources.scratch import create_scratch_folder
from kerbledger.sources.silver import read_silver, read_town_exports, write_silver
from kerbledger.sources.tables import load_table


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the new export batch, write it to Silver and return the result."""
    output_dir = create_scratch_folder(spark, "silver")
    with exports_as_csv(spark, data_dir) as exports_dir:
        jobs.bronze_to_silver(spark, exports_dir, output_dir)
    return add_placeholders(read_silver(spark, output_dir))


def catalog_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the Silver CSV schema, register the table and describe its columns via the catalog."""
    work_dir = create_scratch_folder(spark, "catalog")
    silver_dir = f"{work_dir}/processed"
    write_silver(load_stored_silver(spark, data_dir), silver_dir)
    return describe_table(
        spark, jobs.catalog_silver(spark, silver_dir, new_database(spark, work_dir))
    )


def export_labelled_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the new batch per town and read it back with Silver column names."""
    output_dir = create_scratch_folder(spark, "towns")
    jobs.export_delivery(load_table(spark, data_dir, "meter_exports"), output_dir)
    return read_town_exports(spark, output_dir)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route resent rows to Silver or quarantine and return each row's destination and reasons."""
    work_dir = create_scratch_folder(spark, "quarantine")
    resent_df = load_table(spark, data_dir, "resent_exports")
    jobs.quarantine_delivery(
        resent_df, "resent_exports", f"{work_dir}/silver", f"{work_dir}/quarantine"
    )
    return faults.with_failure_reasons(resent_df).select(
        *faults.BRONZE_ID_COLUMNS,
        *(blank_to_null(col(name)).alias(name) for name in ("meter_date", "amount")),
        when(isnull("reasons"), "silver").otherwise("quarantine").alias("destination"),
        "reasons",
    )


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded files into one all-string Bronze table, recording rejected files separately."""
    files_df = load_table(spark, data_dir, "export_files")
    return jobs.accept_uploads(files_df, create_scratch_folder(spark, "refused"))


def profile_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the new batch's columns: missing and unparseable values, lengths and cardinality."""
    return quality.profile_columns(load_table(spark, data_dir, "meter_exports"))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the new batch's drift from Silver in payment methods, hours and amounts per park."""
    batch_df = standardize(load_table(spark, data_dir, "meter_exports"))
    return quality.compute_batch_drift(load_stored_silver(spark, data_dir), batch_df)


def stable_park_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a deterministic park code from each town name and flag collisions."""
    return quality.derive_stable_park_codes(
        load_table(spark, data_dir, "meter_exports")
    )

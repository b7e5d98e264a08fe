"""Jobs that load deliveries into Silver, register it in the catalog and export it."""

import logging
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from kerbledger.operators.faults import split_valid_and_invalid_rows
from kerbledger.operators.gate import gate_failure, to_silver
from kerbledger.operators.standardize import apply_business_labels, standardize
from kerbledger.operators.uploads import bronze_rows, refused_files
from kerbledger.operators.versions import (
    build_dedupe_report,
    select_retained_rows,
    aggregate_payment_versions,
)
from kerbledger.plans.together import run_concurrently
from kerbledger.schemas import SILVER_SCHEMA, to_ddl
from kerbledger.sources import catalog
from kerbledger.sources.bronze import read_bronze_with_action
from kerbledger.sources.files import require_source_outside_target
from kerbledger.sources.scratch import truncate_lineage, store
from kerbledger.sources.silver import (
    read_silver,
    write_silver,
    write_silver_by_day,
    write_town_exports,
)

log = logging.getLogger(__name__)

SILVER_TABLE = "processed"

# Override type inference for amounts, which may all be integers or use scientific notation.
_KNOWN_TYPES = {"amount": SILVER_SCHEMA["amount"]}


def _load_validated_silver(
    spark: SparkSession, source: str, multi_line: bool
) -> DataFrame:
    """Validate the export files and their rows in one pass and return them as Silver rows."""
    bronze_df, validation_error = read_bronze_with_action(
        spark, source, gate_failure, multi_line
    )
    if validation_error:
        raise validation_error
    return standardize(bronze_df)


def bronze_to_silver(
    spark: SparkSession,
    source: str,
    target: str,
    file_format: str = "csv",
    multi_line: bool = False,
) -> int:
    """Validate the CSV exports in `source`, overwrite Silver in `target` and return the row count.

    Validation completes before any write, so a `GateFailure` or `BrokenExport` leaves
    Silver unchanged.
    """
    require_source_outside_target(spark, source, target)
    silver_df = _load_validated_silver(spark, source, multi_line)
    write_metrics = Observation()
    write_silver(
        silver_df.observe(write_metrics, count("*").alias("rows")), target, file_format
    )
    return write_metrics.get["rows"]


def catalog_silver(spark: SparkSession, folder: str, database: str) -> str:
    """Register a CSV folder with its inferred schema and return the table name."""
    table = f"{database}.{SILVER_TABLE}"
    inferred_schema = catalog.infer_schema(spark, folder, _KNOWN_TYPES)
    catalog.create_database(spark, database)
    catalog.register_text_table(spark, table, folder, inferred_schema)
    return table


def rediscover_silver(
    spark: SparkSession, folder: str, database: str
) -> tuple[str, list[str]]:
    """Infer a Silver CSV folder's schema, register it and return the table name and schema drift.

    Drift covers columns that are missing, undeclared or incompatible with their declared type.
    Other columns keep their declared type, so numeric strings keep their leading zeros.
    """
    inferred_schema = catalog.infer_schema(
        spark, folder, _KNOWN_TYPES, unfilled=SILVER_SCHEMA
    )

    def get_type_rank(dtype):
        return catalog.WIDENING_TYPES.index("bigint" if dtype == "int" else dtype)

    compatible_types = {
        n: SILVER_SCHEMA[n]
        for n in inferred_schema
        if n in SILVER_SCHEMA
        and get_type_rank(inferred_schema[n]) <= get_type_rank(SILVER_SCHEMA[n])
    }
    schema_drift = [
        f"{name} is {inferred_schema.get(name, 'missing')}, declared {SILVER_SCHEMA.get(name, 'nowhere')}"
        for name in SILVER_SCHEMA | inferred_schema
        if name not in compatible_types
    ]
    if schema_drift:
        log.warning(
            "Silver departs from its declared schema: %s", "; ".join(schema_drift)
        )
    table = f"{database}.{SILVER_TABLE}"
    catalog.create_database(spark, database)
    catalog.register_text_table(
        spark, table, folder, inferred_schema | compatible_types
    )
    return table, schema_drift


def register_silver(
    spark: SparkSession, folder: str, database: str, file_format: str = "csv"
) -> str:
    """Register a known Silver folder with the declared schema and return the table name.

    Unlike `catalog_silver`, this reads no data and cannot infer a numeric type for an all-digit
    string column.
    """
    table = f"{database}.{SILVER_TABLE}"
    catalog.create_database(spark, database)
    catalog.register_table(spark, table, folder, to_ddl(SILVER_SCHEMA), file_format)
    return table


def export_towns(
    spark: SparkSession, source: str, target: str, multi_line: bool = False
) -> None:
    """Validate the CSV exports in `source` and overwrite the labelled town exports in `target`."""
    require_source_outside_target(spark, source, target)
    write_town_exports(
        apply_business_labels(_load_validated_silver(spark, source, multi_line)), target
    )


def export_delivery(bronze_df: DataFrame, target: str) -> None:
    """Validate a delivery and overwrite the labelled town exports; `GateFailure` writes nothing."""
    write_town_exports(apply_business_labels(to_silver(bronze_df)), target)


def partition_silver_by_day(spark: SparkSession, source: str, target: str) -> None:
    """Copy Silver CSV to a date-partitioned Parquet table, overwriting matching partitions."""
    require_source_outside_target(spark, source, target)
    write_silver_by_day(read_silver(spark, source), target)


def dedupe_silver(
    spark: SparkSession, source: str, target: str, file_format: str = "csv"
) -> DataFrame:
    """Overwrite `target` with each payment's latest version and return a deduplication report."""
    require_source_outside_target(spark, source, target)
    versions_df = truncate_lineage(
        aggregate_payment_versions(read_silver(spark, source, file_format))
    )
    write_silver(select_retained_rows(versions_df), target, file_format)
    return build_dedupe_report(versions_df)


def accept_uploads(uploads_df: DataFrame, rejects_path: str) -> DataFrame:
    """Return Bronze rows from readable uploads; record the rest, with reasons, in `rejects_path`."""
    store(refused_files(uploads_df), rejects_path)
    return bronze_rows(uploads_df)


def delivery_folder(table: str, delivery: str) -> str:
    """Return a delivery's partition path. Reloading the delivery overwrites only that partition."""
    if not re.fullmatch(r"[\w.-]+", delivery, re.ASCII):
        raise ValueError(
            f"A delivery name takes letters, digits, '.', '_' and '-': {delivery!r}"
        )
    return f"{table}/delivery={delivery}"


def quarantine_delivery(
    bronze_df: DataFrame, delivery: str, silver: str, quarantine: str
) -> None:
    """Write a delivery's valid rows to a Parquet Silver table and quarantine the invalid rows."""
    valid_df, invalid_df = split_valid_and_invalid_rows(bronze_df)
    run_concurrently(
        bronze_df.sparkSession,
        lambda: write_silver(valid_df, delivery_folder(silver, delivery), "parquet"),
        lambda: store(invalid_df, delivery_folder(quarantine, delivery)),
    )

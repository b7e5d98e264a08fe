"""Parquet tables in a data folder, each stored as `<name>.parquet`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from kerbledger.schemas import BRONZE_SCHEMA, SILVER_SCHEMA, UPLOADS_SCHEMA, to_ddl

TABLE_SCHEMAS = {
    "meter_exports": BRONZE_SCHEMA,
    "resent_exports": BRONZE_SCHEMA,
    "silver_transactions": SILVER_SCHEMA,
    "export_files": UPLOADS_SCHEMA,
    "known_terminals": {
        "terminal_id": "bigint",
        "park_id": "bigint",
        "terminal_description": "string",
        "address": "string",
        "zone_name": "string",
        "circuit_type": "string",
        "load_timestamp": "timestamp_ntz",
    },
    "known_parks": {
        "park_id": "bigint",
        "park_name": "string",
        "load_timestamp": "timestamp_ntz",
    },
    "report_objects": {
        "store_name": "string",
        "object_key": "string",
        "body": "string",
        "modified_at": "timestamp_ntz",
    },
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def literal_table(
    spark: SparkSession, schema: Mapping[str, str], rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Build a small or empty DataFrame from literals, without needing a Python worker."""
    records = array(*(struct(*map(lit, row)) for row in rows))
    fields = ", ".join(f"`{name}`: {data_type}" for name, data_type in schema.items())
    return spark.range(0, 1, 1, 1).select(
        inline(records.cast(f"array<struct<{fields}>>"))
    )

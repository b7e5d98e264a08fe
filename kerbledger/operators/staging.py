"""Typed staging view of Silver, the source for all dimension and fact tables."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from kerbledger.functions.text import all_of, blank_to_null
from kerbledger.functions.times import parse_meter_time
from kerbledger.schemas import PAYMENT_ID_COLUMNS

# Maps each staging column to its Silver source column and target data type.
STAGING_COLUMNS = {
    "payment_method": ("payment_mean", "string"),
    "transaction_origin": ("origin", "string"),
    "server_timestamp": ("server_time", "timestamp_ntz"),
    "terminal_timestamp": ("terminal_date", "timestamp_ntz"),
    "terminal_id": ("terminal_code", "bigint"),
    "amount": ("amount", "decimal(10,2)"),
    "total_duration_minutes": ("total_duration_in_mins", "int"),
    "paid_duration_minutes": ("paid_duration_in_mins", "int"),
    "system_id": ("system_id", "bigint"),
    "printed_id": ("printed_id", "bigint"),
    "zone_name": ("zone_desc", "string"),
    "circuit_type": ("circuit_desc", "string"),
    "park_id": ("park_code", "bigint"),
    "park_name": ("park", "string"),
    "terminal_description": ("terminal_description", "string"),
    "transaction_type": ("type", "string"),
    "address": ("address", "string"),
    "user_type": ("user_type", "bigint"),
    "end_timestamp": ("end_date", "timestamp_ntz"),
    "free_duration_mins": ("free_duration", "int"),
    "currency": ("currency", "string"),
    "banking_id": ("banking_id", "string"),
    "product_name": ("product_name", "string"),
    "user_name": ("user_name", "string"),
}

_METER_TIME_PATTERN = r"\A(\d\d)/(\d\d)/(?!0000)(\d{4}) (\d\d:\d\d)\z"


def filter_complete_ids(silver: DataFrame) -> DataFrame:
    """Keep rows with a non-null system ID, park code and terminal code."""
    return silver.filter(all_of(col(name).isNotNull() for name in PAYMENT_ID_COLUMNS))


@cache
def _staged_columns(strict: bool) -> tuple[Column, ...]:
    def cast_column(source, data_type):
        if data_type == "string":
            return blank_to_null(col(source).cast("string"))
        if data_type == "timestamp_ntz":
            return parse_meter_time(col(source).cast("string"), strict)
        return col(source).try_cast(data_type)

    return tuple(
        cast_column(*spec).alias(name) for name, spec in STAGING_COLUMNS.items()
    )


def staging_sql(silver_table: str) -> str:
    """`stage_transactions` as a query on a table, which is the only form that a catalog keeps."""

    def build_cast_sql(source, data_type):
        string_sql = f"cast(`{source}` AS string)"
        iso_sql = (
            f"regexp_replace({string_sql}, r'{_METER_TIME_PATTERN}', '$3-$2-$1 $4:00')"
        )
        timestamp_sql = f"if({string_sql} RLIKE r'{_METER_TIME_PATTERN}', try_cast({iso_sql} AS timestamp_ntz), NULL)"
        sql_by_type = {
            "string": f"nullif({string_sql}, '')",
            "timestamp_ntz": timestamp_sql,
        }
        return sql_by_type.get(data_type, f"try_cast(`{source}` AS {data_type})")

    columns = ", ".join(
        f"{build_cast_sql(*spec)} AS {name}" for name, spec in STAGING_COLUMNS.items()
    )
    has_complete_ids = " AND ".join(
        f"{name} IS NOT NULL" for name in PAYMENT_ID_COLUMNS
    )
    return f"SELECT {columns} FROM {silver_table} WHERE {has_complete_ids}"


def stage_columns(silver: DataFrame, strict: bool = False) -> DataFrame:
    """Rename and cast Silver columns for the star schema, regardless of their catalog types.

    Empty and unparseable values become null. With `strict`, an unparseable timestamp fails the job.
    """
    return silver.select(*_staged_columns(strict))


def stage_transactions(silver: DataFrame, strict: bool = False) -> DataFrame:
    """Return one typed row per Silver row that has all three IDs, without deduplicating."""
    return stage_columns(filter_complete_ids(silver), strict)

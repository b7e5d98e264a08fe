"""Transform Bronze rows into Silver rows.

Every step is a row-preserving projection, so it needs no shuffle and runs unchanged on streaming
DataFrames. Data quality checks for Silver are in `kerbledger.operators.gate`.
"""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from kerbledger.functions.numbers import read_duration, read_integer, read_number
from kerbledger.functions.parking import (
    duration_label,
    normalize_payment,
    whole_minutes,
)
from kerbledger.functions.text import blank_to_null
from kerbledger.schemas import (
    BRONZE_SCHEMA,
    BUSINESS_LABELS,
    PLACEHOLDER_COLUMNS,
    SILVER_SCHEMA,
)

# Bronze columns that are renamed in Silver.
BRONZE_TO_SILVER_NAMES = {
    "park_name": "park",
    "meter_desc": "terminal_description",
    "user_number": "user_type",
    "server_date": "server_time",
    "meter_date": "terminal_date",
    "meter_code": "terminal_code",
    "card_trans_id": "banking_id",
}

# The amount is in euros, the free duration in minutes, and the total and paid durations in seconds.
MEASURE_PARSERS = {
    "amount": read_number,
    "total_duration": read_duration,
    "paid_duration": read_duration,
    "free_duration": read_duration,
}


@cache
def _parse_text_column(name: str) -> Column:
    default_parser = read_integer if BRONZE_SCHEMA[name] == "bigint" else blank_to_null
    return MEASURE_PARSERS.get(name, default_parser)(col(name))


def cast_measures(bronze: DataFrame) -> DataFrame:
    """Cast Bronze measures and IDs. Empty strings and unparseable numbers become null."""
    string_columns = (
        name
        for name, data_type in bronze.dtypes
        if name in BRONZE_SCHEMA and data_type == "string"
    )
    return bronze.withColumns(
        {name: _parse_text_column(name) for name in string_columns}
    )


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str] = BRONZE_TO_SILVER_NAMES
) -> DataFrame:
    """Rename columns using `mapping`, by default from Bronze to Silver names."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def add_placeholders(df: DataFrame, fill: str | None = "") -> DataFrame:
    """Assign `fill` to the three Silver placeholder columns, which no export populates."""
    return df.withColumns(dict.fromkeys(PLACEHOLDER_COLUMNS, lit(fill).cast("string")))


def conform_columns(
    df: DataFrame, columns: Iterable[str], fill: str | None = ""
) -> DataFrame:
    """Select exactly `columns` in the given order, using `fill` for any missing column."""
    existing_columns = set(df.columns)
    fill_value = lit(fill).cast("string")
    return df.select(
        *(
            name if name in existing_columns else fill_value.alias(name)
            for name in columns
        )
    )


@cache
def _derived_columns() -> dict[str, Column]:
    total_seconds = col("total_duration")
    paid_seconds = col("paid_duration")
    return {
        "payment_mean": normalize_payment(col("payment_mean")),
        "total_duration": duration_label(total_seconds),
        "paid_duration": duration_label(paid_seconds),
        "total_duration_in_mins": whole_minutes(total_seconds),
        "paid_duration_in_mins": whole_minutes(paid_seconds),
    }


def standardize(bronze: DataFrame) -> DataFrame:
    """Convert Bronze rows to Silver without validating, parsing timestamps or rounding amounts."""
    derived = cast_measures(bronze.select(*BRONZE_SCHEMA)).withColumns(
        _derived_columns()
    )
    return conform_columns(rename_columns(derived), SILVER_SCHEMA)


def apply_business_labels(silver: DataFrame) -> DataFrame:
    """Rename Silver columns to the business labels used by towns and set placeholders to null."""
    return rename_columns(
        add_placeholders(silver, fill=None).select(*SILVER_SCHEMA), BUSINESS_LABELS
    )

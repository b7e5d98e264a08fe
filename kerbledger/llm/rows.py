"""Helpers for passing input columns through an operator's joins without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def pack_rows(df: DataFrame, **derived_columns: Column) -> DataFrame:
    """Pack all columns into a `row` struct to avoid name collisions, and add derived columns."""
    aliased = (column.alias(name) for name, column in derived_columns.items())
    return df.select(struct("*").alias("row"), *aliased)


def unpack_rows(df: DataFrame, /, **extra_columns: Column) -> DataFrame:
    """Unpack the `row` struct and add extra columns, replacing any with the same name."""
    columns = {name: col("row")[name] for name in df.schema["row"].dataType.names}
    aliased = {
        name.lower(): column.alias(name)
        for name, column in (columns | extra_columns).items()
    }
    return df.select(*aliased.values())

"""Conversions for monetary amounts, which are aggregated as integer cents.

Sums of bigint cents are exact in any order and stay in Spark's fixed-width aggregation buffers,
which makes them several times cheaper than sums of decimals. Cents are converted back to euros
only for output.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when
from pyspark.sql.types import DecimalType


def to_money(amount: Column) -> Column:
    """Cast a double to decimal(10,2), rounding half away from zero; null on NaN or overflow."""
    return amount.try_cast("decimal(10,2)")


def money_to_cents(amount: Column) -> Column:
    """Convert a decimal with scale 2 to integer cents."""
    return (amount * 100).cast("bigint")


def to_cents(amount: Column) -> Column:
    """Convert a double to integer cents, with the same rounding and null handling as `to_money`.

    Only amounts near a half-cent boundary or the decimal(10,2) limit need the decimal cast.
    For all others, double arithmetic gives the same result without formatting the number.
    """
    scaled = amount * 100
    rounded = rint(scaled)
    use_fast_path = (F.abs(amount) < 9e7) & (F.abs(scaled - rounded) < 0.49)
    return when(use_fast_path, rounded.try_cast("bigint")).otherwise(
        money_to_cents(to_money(amount))
    )


def cents_to_euros(cents: Column | str) -> Column:
    """Convert cents to euros as a double."""
    return (col(cents) if isinstance(cents, str) else cents) / 100


def cents_to_decimal_euros(cents: Column) -> Column:
    """Convert cents to euros as an exact decimal, for persisted tables."""
    return (cents.cast("decimal(18,0)") * Decimal("0.01")).cast("decimal(18,2)")


def cast_decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, for display and export."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})

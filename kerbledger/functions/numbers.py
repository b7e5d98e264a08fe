"""Numeric string parsing and exact integer arithmetic.

Unparseable strings become null regardless of the session's ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, floor, lit, log2, when

_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def is_number(text: Column) -> Column:
    """Check for ASCII digits with an optional sign, decimal point and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def read_number(text: Column) -> Column:
    """Parse a string as a double. Exponents, decimal commas and currency symbols yield null."""
    return when(is_number(text), text.try_cast("double"))


def read_integer(text: Column) -> Column:
    """Parse a string as a bigint (`007` is 7); null if it has a decimal point or overflows."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def read_duration(text: Column) -> Column:
    """Parse a string as a 32-bit integer, truncating toward zero."""
    return read_number(text).try_cast("int")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without the precision loss of double division."""
    return call_function("div", dividend, lit(divisor))


def rounded_mean(total: Column, count: Column) -> Column:
    """Round `total / count` to an integer, half away from zero; null if `count` is 0."""
    magnitude = integer_divide(F.abs(total) * 2 + count, count * 2)
    return when(count > 0, when(total < 0, -magnitude).otherwise(magnitude))


def log_scale_bucket(value: Column) -> Column:
    """Bucket an integer on a log scale: 0 if null, 1 if <= 0, then two buckets per doubling."""
    positive_bucket = when(value > 0, floor(log2(value) * 2 + 1e-9).cast("int") + 2)
    return positive_bucket.when(value.isNull(), 0).otherwise(1)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 if there are no non-null values."""
    value = col(value) if isinstance(value, str) else value
    return null_to_zero(F.sum(value if where is None else when(where, value)))

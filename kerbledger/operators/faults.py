"""Row-level validation rules for Bronze data.

The quality gate, quarantine, merge and live monitor all share these rules. Each is evaluated on the
output of `cast_measures` and is true for a failing row. A comparison with null is not a failure.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, struct, to_date, when

from kerbledger.functions.parking import normalize_payment
from kerbledger.functions.text import any_of, concat_matching_names
from kerbledger.functions.times import (
    MINUTES_PER_DAY,
    minutes_between,
    parse_meter_time,
)
from kerbledger.operators.payments import with_non_null_column
from kerbledger.operators.standardize import MEASURE_PARSERS, cast_measures, standardize
from kerbledger.schemas import BRONZE_SCHEMA, PAYMENT_METHODS

BRONZE_ID_COLUMNS = ("system_id", "park_code", "meter_code")


def has_any_id() -> Column:
    """Check that at least one of the three id columns is non-null."""
    return any_of(col(name).isNotNull() for name in BRONZE_ID_COLUMNS)


def missing_id() -> Column:
    """Flag rows where any of the three id columns is null."""
    return any_of(col(name).isNull() for name in BRONZE_ID_COLUMNS)


def bad_time() -> Column:
    """Flag rows with a missing or unparseable payment timestamp."""
    return parse_meter_time(col("meter_date")).isNull()


def bad_amount() -> Column:
    """Flag rows with a missing or unparseable amount."""
    return col("amount").isNull()


def negative_value() -> Column:
    """Flag rows with a negative amount or duration."""
    return any_of(col(name) < 0 for name in MEASURE_PARSERS)


def paid_exceeds_total() -> Column:
    """Flag rows where the paid duration exceeds the ticket's total duration."""
    return col("paid_duration") > col("total_duration")


def unknown_method() -> Column:
    """Flag rows whose payment method is set but is neither coins nor card (case-insensitive)."""
    return ~normalize_payment(col("payment_mean")).isin(*PAYMENT_METHODS)


def late() -> Column:
    """Flag late-arriving rows, received by the server more than 24 hours after the payment."""
    paid_at = parse_meter_time(col("meter_date"))
    received_at = parse_meter_time(col("server_date"))
    return minutes_between(paid_at, received_at) > MINUTES_PER_DAY


VALIDATION_RULES = {
    "missing_id": missing_id,
    "bad_time": bad_time,
    "bad_amount": bad_amount,
    "negative_value": negative_value,
    "paid_exceeds_total": paid_exceeds_total,
    "unknown_method": unknown_method,
    "late": late,
}

# A single row violating one of these rules fails the whole batch at the quality gate.
VALUE_RULES = ("negative_value", "paid_exceeds_total")
MERGE_RULES = ("missing_id", *VALUE_RULES)
QUARANTINE_RULES = ("missing_id", "bad_time", "bad_amount", *VALUE_RULES)


def _cast_preserving_raw(bronze: DataFrame) -> DataFrame:
    return cast_measures(bronze.withColumn("raw", struct(*BRONZE_SCHEMA)))


def _build_failure_reasons(rule_names: Sequence[str]) -> Column:
    return concat_matching_names(
        {name: VALIDATION_RULES[name]() for name in rule_names}
    )


def with_failure_reasons(
    bronze: DataFrame, rule_names: Sequence[str] = QUARANTINE_RULES
) -> DataFrame:
    """Add `reasons` to the raw rows: failed rules in order, comma-separated, or null if valid."""
    return _cast_preserving_raw(bronze).select(
        "raw.*", _build_failure_reasons(rule_names).alias("reasons")
    )


def split_valid_and_invalid_rows(
    bronze: DataFrame, rule_names: Sequence[str] = QUARANTINE_RULES
) -> tuple[DataFrame, DataFrame]:
    """Return valid rows standardized to Silver, and raw invalid rows with their failure reasons."""
    typed_df = _cast_preserving_raw(bronze)
    reasons = _build_failure_reasons(rule_names)
    valid_df = with_non_null_column(typed_df, "sound", when(reasons.isNull(), True))
    invalid_df = with_non_null_column(typed_df, "reasons", reasons)
    return standardize(valid_df), invalid_df.select("raw.*", "reasons")


def count_validation_failures(bronze: DataFrame) -> DataFrame:
    """Count rows and failures per park and arrival date. `alert` flags quality gate violations."""
    arrival_date = to_date(parse_meter_time(col("server_date"))).alias("arrival_date")
    failure_counts = (
        count_if(rule()).alias(name) for name, rule in VALIDATION_RULES.items()
    )
    return (
        cast_measures(bronze)
        .groupBy("park_code", arrival_date)
        .agg(count("*").alias("row_count"), *failure_counts)
        .withColumn("alert", any_of(col(name) > 0 for name in VALUE_RULES))
    )

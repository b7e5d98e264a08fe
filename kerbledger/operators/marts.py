"""Star schema models: a date spine, three dimensions and three daily fact tables.

Averages are computed last, from additive counts and sums. Each model therefore accepts either
staged rows or any `aggregate_totals` output that retains the columns it needs. This lets one scan
feed several models, and lets a fact table be updated incrementally without rereading old payments.

Dimensions are deduplicated on the full row, not the key: a renamed park or a relocated terminal
appears more than once, which the uniqueness tests are meant to report.
"""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayofmonth,
    explode,
    month,
    quarter,
    sequence,
    to_date,
    try_divide,
    year,
)

from kerbledger.functions.money import cents_to_decimal_euros, money_to_cents
from kerbledger.functions.numbers import rounded_mean
from kerbledger.functions.parking import terminal_key
from kerbledger.functions.times import day_type, iso_weekday, timestamp_ntz_literal
from kerbledger.schemas import CARD, COINS

TERMINAL_ATTRIBUTES = ("terminal_description", "address", "zone_name", "circuit_type")

PAYMENT_GRAIN = ("transaction_date", "payment_method")
PARK_GRAIN = ("transaction_date", "park_id", "park_name")
TERMINAL_GRAIN = (
    "transaction_date",
    "terminal_id",
    "park_id",
    "park_name",
    "zone_name",
    "circuit_type",
    "address",
)
# The coarsest grain from which all non-terminal models can be derived.
SHARED_GRAIN = (*PARK_GRAIN, "payment_method")


@cache
def _additive_aggregates() -> dict[str, Column]:
    method = col("payment_method")
    return {
        "total_transactions": count("*"),
        "coins_transactions": count_if(method == COINS),
        "card_transactions": count_if(method == CARD),
        "amount_count": count("amount"),
        "amount_cents": F.sum(money_to_cents(col("amount"))),
        "duration_count": count("total_duration_minutes"),
        "duration_sum": F.sum("total_duration_minutes"),
        "paid_duration_count": count("paid_duration_minutes"),
        "paid_duration_sum": F.sum("paid_duration_minutes"),
    }


def _with_transaction_date(staged: DataFrame) -> DataFrame:
    if "terminal_timestamp" not in staged.columns:
        return staged
    return staged.withColumn("transaction_date", to_date("terminal_timestamp"))


def aggregate_totals(staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute additive totals per key from staged rows, or roll up totals from a finer grain."""
    totals = _additive_aggregates()
    if set(totals) <= set(staged.columns):
        totals = {name: F.sum(name) for name in totals}
    return (
        _with_transaction_date(staged)
        .groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in totals.items()))
    )


def filter_has_payment_method(staged: DataFrame) -> DataFrame:
    """Keep rows with a non-null payment method, including unrecognized methods."""
    return staged.filter(col("payment_method").isNotNull())


def filter_valid_event_time(staged: DataFrame) -> DataFrame:
    """Keep rows with a valid terminal timestamp."""
    return _with_transaction_date(staged).filter(col("transaction_date").isNotNull())


def add_load_timestamp(
    df: DataFrame, column_name: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Add a load timestamp column. `loaded_at` defaults to the current UTC time."""
    return df.withColumn(
        column_name, timestamp_ntz_literal(loaded_at or datetime.now(timezone.utc))
    )


def _mean_euros(count_column: str) -> Column:
    return cents_to_decimal_euros(rounded_mean(col("amount_cents"), col(count_column)))


@cache
def revenue_measures() -> dict[str, Column]:
    """Return the park and terminal fact measures as expressions over `aggregate_totals` output.

    The average value divides by all transactions, so rows with a null amount lower it.
    """
    return {
        "total_revenue": cents_to_decimal_euros(col("amount_cents")),
        "total_transactions": col("total_transactions"),
        "avg_transaction_value": _mean_euros("total_transactions"),
        "avg_duration_minutes": try_divide("duration_sum", "duration_count"),
        "avg_paid_duration_minutes": try_divide(
            "paid_duration_sum", "paid_duration_count"
        ),
        "coins_transactions": col("coins_transactions"),
        "card_transactions": col("card_transactions"),
    }


def aggregate_revenue(staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate revenue, transaction counts, durations and payment mix by any staging columns."""
    measures = revenue_measures()
    return aggregate_totals(staged, keys).withColumns(measures).select(*keys, *measures)


def payment_counts(staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count card and coin payments per key. Other methods are excluded from both counts."""
    return aggregate_revenue(staged, keys).select(
        *keys, "card_transactions", "coins_transactions"
    )


def revenue_per_transaction(staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return revenue, transaction count and average transaction value per key."""
    measures = ("total_revenue", "total_transactions", "avg_transaction_value")
    return aggregate_revenue(staged, keys).select(*keys, *measures)


def date_bounds(staged: DataFrame) -> DataFrame:
    """Return one row with the first and last transaction dates, or nulls if there are none."""
    day = col("transaction_date")
    return _with_transaction_date(staged).agg(
        F.min(day).alias("start_date"), F.max(day).alias("end_date")
    )


def date_spine(staged: DataFrame) -> DataFrame:
    """Generate every date from the first payment to the last, including dates with no payments."""
    days = sequence("start_date", "end_date")
    return date_bounds(staged).select(explode(days).alias("date_day"))


def date_spine_sql(staging_view: str) -> str:
    """Return the SQL equivalent of `date_spine` over the staging view, for use as a catalog view."""
    start_date, end_date = (
        f"to_date({agg_func}(terminal_timestamp))" for agg_func in ("min", "max")
    )
    return f"SELECT explode(sequence({start_date}, {end_date})) AS date_day FROM {staging_view}"


def dim_dates(spine: DataFrame) -> DataFrame:
    """Build the date dimension with calendar attributes for each date in the spine."""
    day = col("date_day")
    return spine.select(
        day.alias("date_id"),
        year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
        iso_weekday(day).alias("day_of_week"),
        quarter(day).alias("quarter"),
        day_type(day).alias("day_type"),
    )


def dim_parks(staged: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Build the park dimension with one row per distinct park ID and name."""
    parks = staged.select("park_id", "park_name").distinct()
    return add_load_timestamp(parks, "load_timestamp", loaded_at)


def with_terminal_key(terminals: DataFrame) -> DataFrame:
    """Select the terminal IDs and attributes, adding `terminal_pk` as the first column."""
    key = terminal_key(col("terminal_id"), col("park_id")).alias("terminal_pk")
    return terminals.select(key, "terminal_id", "park_id", *TERMINAL_ATTRIBUTES)


def dim_terminals(staged: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Build the terminal dimension with one row per terminal and distinct attribute combination."""
    terminals = staged.select("terminal_id", "park_id", *TERMINAL_ATTRIBUTES).distinct()
    return add_load_timestamp(with_terminal_key(terminals), "load_timestamp", loaded_at)


def fact_daily_payment(staged: DataFrame) -> DataFrame:
    """Build daily facts per payment method. Undated rows are grouped under a null date.

    Unlike in the other fact tables, the average amount excludes rows with a null amount.
    """
    return aggregate_totals(filter_has_payment_method(staged), PAYMENT_GRAIN).select(
        *PAYMENT_GRAIN,
        col("total_transactions").alias("transaction_count"),
        cents_to_decimal_euros(col("amount_cents")).alias("total_amount"),
        _mean_euros("amount_count").alias("avg_amount"),
        try_divide("duration_sum", "duration_count").alias("avg_duration_minutes"),
    )


def fact_daily_park(staged: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Build daily facts per park ID and name, excluding undated rows."""
    facts = aggregate_revenue(filter_valid_event_time(staged), PARK_GRAIN)
    return add_load_timestamp(facts, "loaded_at", loaded_at)


def fact_daily_terminal(
    staged: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Build daily facts per terminal and site, excluding undated rows."""
    facts = aggregate_revenue(filter_valid_event_time(staged), TERMINAL_GRAIN)
    return add_load_timestamp(facts, "loaded_at", loaded_at)

"""Parsed views of Silver for reports and audits.

These views retain the Silver columns, convert empty labels to null and add:

    paid_at, received_at, ends_at   the terminal, server and end timestamps
    transaction_date, week_start    the payment date and the Monday of its week
    cents                           the amount in integer cents

Catalyst prunes unused columns all the way down to the scan.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, isnotnull

from kerbledger.functions.money import cents_to_euros, to_cents
from kerbledger.functions.numbers import sum_or_zero
from kerbledger.functions.text import blank_to_null
from kerbledger.functions.times import parse_meter_time, week_start
from kerbledger.operators.staging import filter_complete_ids
from kerbledger.schemas import CARD, COINS

_TEXT_COLUMNS = (
    "payment_mean",
    "zone_desc",
    "circuit_desc",
    "park",
    "terminal_description",
    "address",
    "banking_id",
)


@cache
def _parse_time_column(name: str) -> Column:
    return parse_meter_time(col(name))


@cache
def _parsed_columns() -> dict[str, Column]:
    day = col("paid_at").cast("date")
    return {
        **{name: blank_to_null(col(name)) for name in _TEXT_COLUMNS},
        "received_at": _parse_time_column("server_time"),
        "ends_at": _parse_time_column("end_date"),
        "transaction_date": day,
        "week_start": week_start(day),
        "cents": to_cents(col("amount")),
    }


def with_non_null_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive expression as column `name` and keep rows where it is not null.

    Predicate pushdown inlines a projected expression into any filter on it, evaluating it twice.
    `explode` acts as an optimization barrier that prevents this.
    """
    return df.withColumn(name, explode(array(expr))).filter(isnotnull(name))


def all_rows(silver: DataFrame) -> DataFrame:
    """Return all Silver rows with the parsed columns added."""
    return silver.withColumn(
        "paid_at", _parse_time_column("terminal_date")
    ).withColumns(_parsed_columns())


def dated_rows(silver: DataFrame) -> DataFrame:
    """Return parsed rows with a valid terminal timestamp, including those with missing IDs."""
    return with_non_null_column(
        silver, "paid_at", _parse_time_column("terminal_date")
    ).withColumns(_parsed_columns())


def payments(silver: DataFrame) -> DataFrame:
    """Return parsed rows with all three IDs."""
    return all_rows(filter_complete_ids(silver))


def dated_payments(silver: DataFrame) -> DataFrame:
    """Return parsed rows with all three IDs and a valid terminal timestamp."""
    return dated_rows(filter_complete_ids(silver))


def is_card_payment() -> Column:
    """Check whether the payment method is exactly `Card`."""
    return col("payment_mean") == CARD


def is_coin_payment() -> Column:
    """Check whether the payment method is exactly `Coins`."""
    return col("payment_mean") == COINS


def count_transactions() -> Column:
    """Count rows as `transactions`, including duplicates."""
    return count("*").alias("transactions")


def sum_cents() -> Column:
    """Sum amounts as `cents`, returning 0 if there are none."""
    return sum_or_zero("cents").alias("cents")


def sum_revenue(condition: Column | None = None, name: str = "revenue") -> Column:
    """Sum amounts in euros for rows matching `condition`, returning 0 if there are none."""
    return cents_to_euros(sum_or_zero("cents", condition)).alias(name)

"""Weekly summary of revenue and payment methods per park.

The summary reads all of Silver, so unlike the star schema it includes rows with missing IDs.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc_nulls_last

from kerbledger.functions.money import cents_to_euros
from kerbledger.functions.numbers import rounded_mean
from kerbledger.functions.text import any_of
from kerbledger.functions.times import to_naive_utc
from kerbledger.operators.payments import is_card_payment, is_coin_payment, dated_rows


class Boundary(StrEnum):
    """Rule for selecting the seven days of the previous week.

    CALENDAR is Monday to Sunday, matching the report's folder name. RUN_TIME selects the days whose
    midnight falls between the two Mondays at the run's time of day, which is Tuesday to Monday
    for any run after 00:00. It exists for compatibility with report series that used this boundary.
    """

    CALENDAR = "calendar"
    RUN_TIME = "run_time"


class WeekBounds(NamedTuple):
    """Start and end dates of the week before a run, and the start date of the run's week."""

    last_monday: date
    last_sunday: date
    this_monday: date


def week_bounds(run_time: datetime) -> WeekBounds:
    """Return the week bounds for a run, based on its UTC date."""
    run_date = to_naive_utc(run_time).date()
    monday = run_date - timedelta(days=run_date.weekday())
    return WeekBounds(monday - timedelta(days=7), monday - timedelta(days=1), monday)


def report_days(
    run_time: datetime, boundary: Boundary = Boundary.CALENDAR
) -> list[date]:
    """Return the seven dates in a run's reporting period."""
    is_shifted = (
        Boundary(boundary) is Boundary.RUN_TIME
        and to_naive_utc(run_time).time() > time.min
    )
    start_date = week_bounds(run_time).last_monday + timedelta(
        days=1 if is_shifted else 0
    )
    return [start_date + timedelta(days=offset) for offset in range(7)]


def filter_previous_week(
    silver: DataFrame, run_time: datetime, boundary: Boundary = Boundary.CALENDAR
) -> DataFrame:
    """Return parsed rows dated in the week before the run.

    Dates are matched as string prefixes, so the filter is pushed down to the scan and rows from
    other weeks are never parsed. Date-partitioned Silver is pruned to seven partitions.
    """
    days = report_days(run_time, boundary)
    if "transaction_date" in silver.columns:
        silver = silver.filter(col("transaction_date").between(days[0], days[-1]))
    date_filters = (
        col("terminal_date").startswith(f"{day:%d/%m}/{day.year:04} ") for day in days
    )
    return dated_rows(silver.filter(any_of(date_filters)))


def summarize_by_park(df: DataFrame, keys: Sequence[str] = ("park",)) -> DataFrame:
    """Compute the six report metrics per exact park name from a `kerbledger.operators.payments` view.

    The transaction count includes only rows with a terminal code. Both averages ignore nulls.
    """
    cents = col("cents")
    minutes = col("paid_duration_in_mins")
    mean_minutes = rounded_mean(F.sum(minutes), count(minutes))
    return df.groupBy(*keys).agg(
        cents_to_euros(F.sum(cents)).alias("total_revenue"),
        count("terminal_code").alias("total_transactions"),
        cents_to_euros(rounded_mean(F.sum(cents), count(cents))).alias(
            "avg_transaction_value"
        ),
        mean_minutes.cast("double").alias("avg_paid_duration_mins"),
        count_if(is_card_payment()).alias("card_transactions"),
        count_if(is_coin_payment()).alias("coin_transactions"),
    )


def sort_by_revenue(summary: DataFrame) -> DataFrame:
    """Sort by revenue descending with nulls last, breaking ties by park name."""
    return summary.orderBy(desc_nulls_last("total_revenue"), "park")


def weekly_summary(
    silver: DataFrame, run_time: datetime, boundary: Boundary = Boundary.CALENDAR
) -> DataFrame:
    """Build the report for the week before the run, sorted by revenue."""
    return sort_by_revenue(
        summarize_by_park(filter_previous_week(silver, run_time, boundary))
    )


def summarize_by_week(silver: DataFrame) -> DataFrame:
    """Compute report metrics per park for every Monday-to-Sunday week. Supports streaming input."""
    return summarize_by_park(dated_rows(silver), ("week_start", "park"))

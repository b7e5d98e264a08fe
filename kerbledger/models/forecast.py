"""Forecast each park's daily revenue for the coming week.

A day's forecast is the park's level times its weekday factor, both fitted on its full history.
The level is exponentially weighted by week, so it adapts quickly to a new tariff. Weekday factors
change slowly, so they weight all weeks equally and shrink toward the pooled factors when a park
has few payments. A week without payments is treated as a closure rather than low demand if
payments later resume.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count_if,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    pmod,
    rint,
    try_divide,
    when,
)

from kerbledger.analytics.revenue import fill_idle_days, aggregate_daily_park_totals
from kerbledger.functions.money import cents_to_euros
from kerbledger.functions.numbers import null_to_zero, sum_or_zero

HALF_LIFE_WEEKS = 2
# Prior weight of the weekday factors pooled over all parks, as a number of payments.
PRIOR_PAYMENTS = 300


def forecast_park_revenue(silver_df: DataFrame, cutoff: date) -> DataFrame:
    """Forecast seven days from `cutoff` for each park with earlier payments, fitted only on those.

    Each row also includes the actual revenue and a naive baseline: the revenue seven days earlier.
    """
    day = col("transaction_date")
    cents = col("cents")
    last_day = cutoff + timedelta(days=6)
    days_ahead = datediff(day, lit(cutoff))
    age_weeks = -floor(days_ahead / 7)
    is_training = col("learnt")
    weight = when(is_training, F.pow(0.5, age_weeks / HALF_LIFE_WEEKS))
    revenue = greatest(cents, lit(0))
    forecast_date = date_add(lit(cutoff), pmod(days_ahead, lit(7)))
    park_window = Window.partitionBy("park_code")
    weekday_window = Window.partitionBy("forecast_date")
    daily_df = aggregate_daily_park_totals(silver_df).filter(day <= last_day)
    daily_df = daily_df.withColumn(
        "open_weeks", collect_set(when(age_weeks > 0, age_weeks)).over(park_window)
    )
    training_condition = array_contains("open_weeks", age_weeks) | age_weeks.between(
        1, array_min("open_weeks")
    )

    def exact_sum(value):
        """Sum as decimals so that, unlike with doubles, the result is independent of row order."""
        return F.sum(value.cast("decimal(38,20)")).cast("double")

    weekdays_df = (
        fill_idle_days(daily_df, None, lit(last_day))
        .withColumn("learnt", training_condition)
        .groupBy("park_code", forecast_date.alias("forecast_date"))
        .agg(
            count_if(age_weeks > 0).alias("earlier_days"),
            sum_or_zero("transactions", is_training).alias("payments"),
            rint(avg(when(is_training, revenue))).alias("usual"),
            rint(exact_sum(revenue * weight) / exact_sum(weight)).alias("lately"),
            sum_or_zero(cents, age_weeks == 0).alias("actual"),
            sum_or_zero(cents, age_weeks == 1).alias("naive"),
        )
    )

    def weekday_factor(name):
        return try_divide(col(name), avg(name).over(park_window))

    pooled_factor = coalesce(weekday_factor("pooled"), lit(1.0))
    park_factor = coalesce(weekday_factor("usual"), pooled_factor)
    payment_count = F.sum("payments").over(park_window)
    smoothed_factor = (park_factor * payment_count + pooled_factor * PRIOR_PAYMENTS) / (
        payment_count + PRIOR_PAYMENTS
    )
    return (
        weekdays_df.withColumn("pooled", F.sum("usual").over(weekday_window))
        .withColumns(
            {
                "forecast": rint(
                    null_to_zero(avg("lately").over(park_window)) * smoothed_factor
                ),
                "has_history": F.max("earlier_days").over(park_window) > 0,
            }
        )
        .filter("has_history")
        .select(
            "park_code",
            "forecast_date",
            *(
                cents_to_euros(name).alias(f"{name}_revenue")
                for name in ("forecast", "actual", "naive")
            ),
        )
    )

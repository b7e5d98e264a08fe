"""Impute the amounts that terminals failed to report.

An estimate is the paid duration times the median hourly price of the most specific training group:
the same tariff and week, falling back to the same tariff, zone or park, then all parks. Medians are
robust to tenfold and zero amounts, and recent weeks weigh more to pick up tariff changes quickly.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    rint,
    sequence,
    when,
)

from kerbledger.functions.money import cents_to_euros
from kerbledger.functions.numbers import integer_divide
from kerbledger.functions.times import MINUTES_PER_HOUR
from kerbledger.models.tariffs import TARIFF_KEY, hourly_cents
from kerbledger.operators.large_groups import exact_quantiles
from kerbledger.operators.payments import dated_payments
from kerbledger.schemas import PAYMENT_ID_COLUMNS
from kerbledger.sources.scratch import truncate_lineage

LEVELS = (*TARIFF_KEY, "week_start")
# With fewer tickets than this, a single faulty one could determine the median.
MIN_TICKETS = 3
# A ticket's weight halves with each week of age, down to 1.
LOOKBACK_WEEKS = 8


def _get_payments_with_duration(silver_df: DataFrame) -> DataFrame:
    return dated_payments(silver_df).filter(col("paid_duration_in_mins") > 0)


def fit_hourly_prices(silver_df: DataFrame, cutoff: date) -> DataFrame:
    """Compute weighted median `hourly` cents before the cutoff at each `depth` of `LEVELS`."""
    age_weeks = integer_divide(datediff(lit(cutoff), "transaction_date") - 1, 7)
    weight = F.pow(2, greatest(LOOKBACK_WEEKS - age_weeks, lit(0))).cast("bigint")
    counts_df = (
        _get_payments_with_duration(silver_df)
        .filter((col("transaction_date") < cutoff) & isnotnull("cents"))
        .groupBy(*LEVELS, greatest(hourly_cents(), lit(0)).alias("price"))
        .agg(F.sum(weight).alias("weight"), count("*").alias("tickets"))
        .withColumn("depth", explode(sequence(lit(1), lit(len(LEVELS)))))
        .withColumns({n: when(col("depth") > i, col(n)) for i, n in enumerate(LEVELS)})
    )
    return exact_quantiles(
        counts_df,
        ("depth", *LEVELS),
        "price",
        {"hourly": 50},
        weight="weight",
        totals=["tickets"],
    )


def _global_median_price(prices_df: DataFrame) -> Column:
    """Return the median of the park-level prices, weighted by ticket count."""
    parks_df = prices_df.filter(col("depth") == 1)
    median_df = exact_quantiles(
        parks_df, ["depth"], "hourly", {"overall": 50}, weight="tickets"
    )
    return median_df.select("overall").scalar()


def impute_missing_amounts(silver_df: DataFrame, cutoff: date) -> DataFrame:
    """Estimate amounts for rows missing one and, for validation, all rows from the cutoff on.

    Holdout amounts are never used for fitting. An estimate is null only without training data.
    """
    prices_df = truncate_lineage(fit_hourly_prices(silver_df, cutoff))
    target_df = _get_payments_with_duration(silver_df).filter(
        (col("transaction_date") >= cutoff) | isnull("cents")
    )
    reliable_df = prices_df.filter(col("tickets") >= MIN_TICKETS)
    fallback_columns = []
    for depth in range(len(LEVELS), 0, -1):
        join_keys = list(LEVELS[:depth])
        name = f"hourly_{depth}"
        level_df = reliable_df.filter(col("depth") == depth).select(
            *join_keys, col("hourly").alias(name)
        )
        target_df = target_df.join(level_df, join_keys, "left")
        fallback_columns.append(name)
    global_median = _global_median_price(prices_df)
    hours = col("paid_duration_in_mins") / MINUTES_PER_HOUR
    return target_df.select(
        *PAYMENT_ID_COLUMNS,
        "paid_at",
        col("paid_duration_in_mins").alias("paid_minutes"),
        cents_to_euros("cents").alias("amount"),
        cents_to_euros(rint(coalesce(*fallback_columns, global_median) * hours)).alias(
            "estimated_amount"
        ),
    )

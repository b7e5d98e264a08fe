"""Parking demand reports covering time of week, stay duration and terminal usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    get,
    hll_union_agg,
    hour,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
)

from kerbledger.functions.money import cents_to_euros
from kerbledger.functions.numbers import null_to_zero, integer_divide, sum_or_zero
from kerbledger.functions.sketches import distinct_estimate, distinct_sketch
from kerbledger.functions.text import first_matching_name
from kerbledger.functions.times import MINUTES_PER_HOUR, day_type
from kerbledger.operators.payments import (
    is_card_payment,
    is_coin_payment,
    count_transactions,
    dated_payments,
    payments,
    sum_revenue,
)

HOURS_PER_WEEK = 7 * 24
DURATION_BUCKET_BOUNDS = (30, 60, 120, 240)
PERCENTILES = (25, 50, 75, 95, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def day_type_demand(silver: DataFrame) -> DataFrame:
    """Compute weekday and weekend revenue per active terminal-day, by park and circuit."""
    terminal_days = count_distinct("terminal_code", "transaction_date")
    return (
        dated_payments(silver)
        .groupBy(
            "park_code",
            "circuit_desc",
            day_type(col("transaction_date")).alias("day_type"),
        )
        .agg(
            count_transactions(),
            sum_revenue(),
            terminal_days.alias("terminal_days"),
            (cents_to_euros(sum_or_zero("cents")) / terminal_days).alias(
                "revenue_per_terminal_day"
            ),
            avg("paid_duration_in_mins").alias("avg_paid_minutes"),
        )
    )


def hourly_demand(silver: DataFrame) -> DataFrame:
    """Aggregate payments per park for all 168 hours of the week, zero-filling empty hours."""
    measures = ("transactions", "revenue", "card_transactions", "coin_transactions")
    hour_of_week = col("slot")
    parks_df = (
        dated_payments(silver)
        .groupBy("park_code", (weekday("paid_at") * 24 + hour("paid_at")).alias("slot"))
        .agg(
            count_transactions(),
            sum_revenue(),
            count_if(is_card_payment()).alias("card_transactions"),
            count_if(is_coin_payment()).alias("coin_transactions"),
        )
        .groupBy("park_code")
        .agg(
            map_from_entries(
                collect_list(struct(hour_of_week, struct(*measures)))
            ).alias("week"),
            F.sum("transactions").alias("park_transactions"),
        )
    )
    filled_measures = {
        name: null_to_zero(try_element_at("week", hour_of_week)[name])
        for name in measures
    }
    all_hours = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    return parks_df.withColumn("slot", all_hours).select(
        "park_code",
        (integer_divide(hour_of_week, 24) + 1).cast("int").alias("day_of_week"),
        (hour_of_week % 24).alias("hour_of_day"),
        *(value.alias(name) for name, value in filled_measures.items()),
        (filled_measures["transactions"] / col("park_transactions")).alias(
            "park_share"
        ),
    )


def stay_length_bands(silver: DataFrame) -> DataFrame:
    """Compute revenue, free minutes and revenue per paid hour by park, user type and duration bucket."""
    paid_minutes = col("paid_duration_in_mins")
    duration_bucket = first_matching_name(
        {
            "unknown": paid_minutes.isNull() | (paid_minutes < 0),
            **{
                f"under_{bound}": paid_minutes < bound
                for bound in DURATION_BUCKET_BOUNDS
            },
            f"{DURATION_BUCKET_BOUNDS[-1]}_plus": lit(True),
        }
    )
    has_hourly_rate = isnotnull("cents") & (paid_minutes > 0)
    paid_hours = (
        F.sum(when(has_hourly_rate, paid_minutes.cast("double"))) / MINUTES_PER_HOUR
    )
    return (
        payments(silver)
        .groupBy("park_code", "user_type", duration_bucket.alias("band"))
        .agg(
            count("*").alias("tickets"),
            sum_revenue(),
            sum_or_zero("free_duration").alias("free_minutes"),
            (cents_to_euros(sum_or_zero("cents", has_hourly_rate)) / paid_hours).alias(
                "revenue_per_paid_hour"
            ),
        )
    )


def compute_ticket_quantiles(silver: DataFrame) -> DataFrame:
    """Compute approximate percentiles of ticket price and paid minutes per park in a single pass.

    Each estimate is an observed value with a rank error of at most 0.05%.
    """
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    measures = {
        "amount": cents_to_euros("cents"),
        "paid_minutes": col("paid_duration_in_mins").cast("double"),
    }
    summaries = (
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for name in measures
    )
    return (
        payments(silver)
        .withColumns(measures)
        .groupBy("park_code")
        .agg(array(*summaries).alias("summaries"))
        .select("park_code", inline("summaries"))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .withColumn("percentile", get(lit(list(PERCENTILES)), "index"))
        .select("park_code", "measure", "percentile", "value_count", "estimate")
    )


def build_daily_sketches(silver: DataFrame) -> DataFrame:
    """Count transactions and build fixed-size HLL sketches of payments and terminals per park and day."""
    return (
        dated_payments(silver)
        .groupBy("park_code", "transaction_date")
        .agg(
            count_transactions(),
            distinct_sketch("system_id").alias("payments"),
            distinct_sketch("terminal_code").alias("terminals"),
        )
    )


def estimate_rolling_distinct_counts(
    sketches_df: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct payments and terminals over a trailing window from `build_daily_sketches`."""
    return (
        sketches_df.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(
            "park_code", date_add("transaction_date", "age").alias("transaction_date")
        )
        .agg(
            F.min("age").alias("youngest"),
            F.sum("transactions").alias("transactions"),
            distinct_estimate(hll_union_agg("payments")).alias("payments_estimate"),
            distinct_estimate(hll_union_agg("terminals")).alias("terminals_estimate"),
        )
        .filter(col("youngest") == 0)
        .drop("youngest")
    )

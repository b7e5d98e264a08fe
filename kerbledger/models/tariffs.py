"""Estimate effective hourly rates and detect the dates on which they changed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, try_divide, var_pop

from kerbledger.functions.money import cents_to_euros
from kerbledger.functions.numbers import integer_divide
from kerbledger.functions.times import MINUTES_PER_HOUR
from kerbledger.operators.large_groups import exact_quantiles
from kerbledger.operators.payments import dated_payments, payments

TARIFF_KEY = ("park_code", "zone_desc", "user_type")


def is_priced() -> Column:
    """Check that the amount and the paid duration are both positive."""
    return (col("cents") > 0) & (col("paid_duration_in_mins") > 0)


def hourly_cents() -> Column:
    """Return the row's hourly rate, truncated to whole cents."""
    return integer_divide(col("cents") * MINUTES_PER_HOUR, col("paid_duration_in_mins"))


def fit_zone_tariffs(silver: DataFrame) -> DataFrame:
    """Fit a least-squares hourly rate per park, zone and user type, without removing outliers.

    `fit` is the uncentred R-squared, which is 1 when the rate matches every ticket exactly.
    """
    minutes = col("paid_duration_in_mins").cast("double")
    cents = col("cents").cast("double")
    sum_xy = F.sum(minutes * cents)
    sum_xx = F.sum(minutes * minutes)
    sum_yy = F.sum(cents * cents)
    return (
        payments(silver)
        .filter(is_priced())
        .groupBy(*TARIFF_KEY)
        .agg(
            count("*").alias("tickets"),
            cents_to_euros(sum_xy / sum_xx * MINUTES_PER_HOUR).alias("hourly_rate"),
            (sum_xy * sum_xy / (sum_xx * sum_yy)).alias("fit"),
        )
    )


def find_best_splits(
    series_df: DataFrame, keys: Sequence[str], value_col: str, min_segment_days: int
) -> DataFrame:
    """Find the single change point that minimizes squared error in each daily integer series.

    Each segment has at least `min_segment_days` days; exact ties go to the earliest split. Returns
    the keys, `days`, `change_date` (the first day of the second segment), `mean_before`,
    `mean_after` and `explained`, the fraction of variance explained by the split.

    With S the sum over all n days and S1 the sum over the first n1, a split reduces the squared
    error by (S1 * n - S * n1)^2 / (n1 * (n - n1) * n). Splits are compared by integer quotient and
    then by remainder, so that floating-point error cannot break a tie.
    """
    date_window = Window.partitionBy(*keys).orderBy("transaction_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n, n1, s, s1 = map(col, ("days", "days_before", "total", "total_before"))
    candidate_splits = series_df.withColumns(
        {
            "days": count("*").over(full_window),
            "days_before": count("*").over(preceding_window),
            "total": F.sum(value_col).over(full_window),
            "total_before": F.sum(value_col).over(preceding_window),
            "variance": var_pop(value_col).over(full_window),
        }
    ).filter((n1 >= min_segment_days) & (n - n1 >= min_segment_days))

    contrast = (s1 * n - s * n1).cast("decimal(18,0)")
    size_product = n1 * (n - n1)
    squared_contrast = contrast * contrast
    remainder = squared_contrast % size_product
    split_stats = struct(
        ((squared_contrast - remainder) / size_product).alias("gain"),
        (remainder.cast("double") / size_product).alias("gain_fraction"),
        (-n1).alias("earliness"),
        col("transaction_date").alias("change_date"),
        (s1 / n1).alias("mean_before"),
        ((s - s1) / (n - n1)).alias("mean_after"),
        try_divide(
            squared_contrast.cast("double") / size_product, n * n * col("variance")
        ).alias("explained"),
    )
    output_cols = (
        f"best.{name}"
        for name in ("change_date", "mean_before", "mean_after", "explained")
    )
    return (
        candidate_splits.groupBy(*keys, "days")
        .agg(F.max(split_stats).alias("best"))
        .select(*keys, "days", *output_cols)
    )


def detect_tariff_changes(silver: DataFrame, min_segment_days: int = 7) -> DataFrame:
    """Find the most likely change date of the median hourly price for each park and zone."""
    zone_keys = ("park_code", "zone_desc")
    priced_payments = dated_payments(silver).filter(
        is_priced() & isnotnull("zone_desc")
    )
    prices = priced_payments.withColumn("hourly", hourly_cents())
    daily_medians = exact_quantiles(
        prices, (*zone_keys, "transaction_date"), "hourly", {"price": 50}
    )
    return find_best_splits(daily_medians, zone_keys, "price", min_segment_days).select(
        *zone_keys,
        col("days").alias("priced_days"),
        "change_date",
        cents_to_euros("mean_before").alias("price_before"),
        cents_to_euros("mean_after").alias("price_after"),
    )

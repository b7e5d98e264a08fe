"""Predict the probability that a payment was made by card rather than coins.

Card usage rises with the amount and varies by site. The model starts from the fleet-wide card share
in the payment's amount band, and scales the odds by the terminal's lift: its observed over expected
card and coin counts. Terminals with few payments are smoothed toward their park, and small parks
toward the fleet. All sums use integers, so results are deterministic.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from kerbledger.functions.numbers import null_to_zero, log_scale_bucket
from kerbledger.operators.payments import (
    is_card_payment,
    is_coin_payment,
    dated_payments,
)
from kerbledger.schemas import PAYMENT_ID_COLUMNS, PAYMENT_METHODS, TERMINAL_ID_COLUMNS
from kerbledger.sources.scratch import truncate_lineage

# Weight of the park or fleet prior, as a pseudo-count of payments per method.
PRIOR_PAYMENTS = 3
_SHARE_SCALE = 1_000_000
_MIN_PROBABILITY = 0.001


def _fleet_card_share(counts_df: DataFrame) -> Column:
    """Return the fleet-wide card share for a row's `band` in millionths; 50% for unseen bands."""
    share = (F.sum("cards") + 1) / (F.sum("cards") + F.sum("coins") + 2)
    bands_df = counts_df.groupBy("band").agg(
        (share * _SHARE_SCALE).cast("bigint").alias("share")
    )
    share_by_band = bands_df.agg(
        map_from_entries(collect_list(struct("band", "share")))
    ).scalar()
    return coalesce(try_element_at(share_by_band, col("band")), lit(_SHARE_SCALE // 2))


def _aggregate_method_counts(counts_df: DataFrame) -> DataFrame:
    """Sum observed and expected card and coin payments per terminal, with park subtotals."""
    total = col("cards") + col("coins")
    share = col("share")
    method_counts = struct(
        F.sum("cards").alias("cards"),
        F.sum("coins").alias("coins"),
        F.sum(total * share).alias("expected_cards"),
        F.sum(total * (_SHARE_SCALE - share)).alias("expected_coins"),
    )
    return counts_df.rollup(*map(col, TERMINAL_ID_COLUMNS)).agg(
        method_counts.alias("habit")
    )


def _smoothed_lift(level: str, method: str, prior: Column) -> Column:
    """Return a method's observed-to-expected ratio, smoothed toward `prior` for small counts."""
    observed = null_to_zero(f"{level}.{method}")
    expected = null_to_zero(f"{level}.expected_{method}") / _SHARE_SCALE
    return (observed + PRIOR_PAYMENTS * prior) / (expected + PRIOR_PAYMENTS)


def _card_probability() -> Column:
    def score_method(method, fleet_share):
        return fleet_share * _smoothed_lift(
            "at_terminal", method, _smoothed_lift("in_park", method, lit(1.0))
        )

    card_score = score_method("cards", col("share"))
    coin_score = score_method("coins", _SHARE_SCALE - col("share"))
    return _MIN_PROBABILITY + (1 - 2 * _MIN_PROBABILITY) * card_score / (
        card_score + coin_score
    )


def predict_payment_method(silver_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict `card_probability` for unlabelled rows and labelled holdout rows from the cutoff on.

    Training uses only Card and Coins rows before the cutoff. The bank reference is never read.
    """
    payments_df = dated_payments(silver_df).withColumn(
        "band", log_scale_bucket(col("cents"))
    )
    is_labelled = col("payment_mean").isin(*PAYMENT_METHODS)
    is_before_cutoff = col("transaction_date") < cutoff
    counts_df = truncate_lineage(
        payments_df.filter(is_labelled & is_before_cutoff)
        .groupBy(*TERMINAL_ID_COLUMNS, "band")
        .agg(
            count_if(is_card_payment()).alias("cards"),
            count_if(is_coin_payment()).alias("coins"),
        )
    )
    card_share = _fleet_card_share(counts_df)
    rollup_df = truncate_lineage(
        _aggregate_method_counts(counts_df.withColumn("share", card_share))
    )
    parks_df = rollup_df.filter(isnull("terminal_code")).drop("terminal_code")
    return (
        payments_df.filter(isnull("payment_mean") | (is_labelled & ~is_before_cutoff))
        .join(
            rollup_df.withColumnRenamed("habit", "at_terminal"),
            list(TERMINAL_ID_COLUMNS),
            "left",
        )
        .join(parks_df.withColumnRenamed("habit", "in_park"), "park_code", "left")
        .withColumn("share", card_share)
        .withColumn("card_probability", _card_probability())
        .select(*PAYMENT_ID_COLUMNS, "paid_at", "payment_mean", "card_probability")
    )

"""Rank payments by how anomalous they are for their terminal, to prioritize fraud and fault checks.

Each feature is binned and scored as the log ratio of the terminal's highest bin frequency to that
of the payment's bin (histogram-based outlier score, Goldstein and Dengel, 2012). Bin counts exclude
the payment itself, and the fleet-wide histogram acts as a prior for terminals with few payments.
The hourly price is also a feature, since a tenfold amount on a short stay can look like a normal
amount on a long one.

Scores are scaled to integers. Only a few thousand distinct totals can occur, so ranks are computed
from a histogram of totals without sorting the payments.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    hour,
    log,
    map_from_entries,
    rint,
    struct,
    transform_values,
    when,
)

from kerbledger.functions.money import cents_to_euros
from kerbledger.functions.numbers import null_to_zero, integer_divide, log_scale_bucket
from kerbledger.functions.text import first_matching_name
from kerbledger.models.tariffs import hourly_cents
from kerbledger.operators.large_groups import with_overall_place
from kerbledger.operators.payments import is_card_payment, is_coin_payment, payments
from kerbledger.schemas import PAYMENT_ID_COLUMNS, TERMINAL_ID_COLUMNS
from kerbledger.sources.scratch import truncate_lineage

FEATURES = ("amount", "length", "price", "hour", "method")
# Weight of the fleet-wide prior at each terminal, as a pseudo-count of payments.
PRIOR_PAYMENTS = 10

_BIN_COLUMNS = tuple(f"{name}_bin" for name in FEATURES)
_BINS_PER_FEATURE = 256
_SCORE_SCALE = 100


def _with_bins(df: DataFrame) -> DataFrame:
    """Add `<feature>_bin` for each feature, offset so that bin ids are unique across features."""
    minutes = col("paid_duration_in_mins")
    bins = {
        "amount": log_scale_bucket(col("cents")),
        "length": log_scale_bucket(minutes),
        "price": log_scale_bucket(col("hourly")),
        "hour": null_to_zero(hour("paid_at") + 1),
        "method": when(is_card_payment(), 1).when(is_coin_payment(), 2).otherwise(0),
    }
    offset_bins = {
        f"{name}_bin": bins[name] + index * _BINS_PER_FEATURE
        for index, name in enumerate(FEATURES)
    }
    return df.withColumn("hourly", when(minutes > 0, hourly_cents())).withColumns(
        offset_bins
    )


def _collect_bin_map(value_col: str) -> Column:
    """Aggregate into a map from bin id to `value_col`. There are only a few hundred bins."""
    return map_from_entries(collect_list(struct("bin", value_col))).alias(value_col)


def _fleet_shares(bin_counts: DataFrame) -> Column:
    """Return a scalar subquery that maps each bin to its share of all payments."""
    bin_totals = bin_counts.groupBy("bin").agg(F.sum("rows").alias("rows"))
    fleet_histogram = bin_totals.agg(
        _collect_bin_map("rows"), (F.sum("rows") / len(FEATURES)).alias("payments")
    )
    shares = transform_values("rows", lambda _, count: count / col("payments"))
    return fleet_histogram.select(shares).scalar()


def _score_terminal_bins(combination_counts: DataFrame) -> DataFrame:
    """Build a `points` map per terminal, from each observed bin to its scaled outlier score."""
    bin_counts = (
        combination_counts.withColumn("bin", explode(array(*_BIN_COLUMNS)))
        .groupBy(*TERMINAL_ID_COLUMNS, "bin")
        .agg(F.sum("count").alias("rows"))
    )
    smoothed_count = (
        col("rows") - 1 + PRIOR_PAYMENTS * _fleet_shares(bin_counts)[col("bin")]
    )

    def get_feature_index(bin_id):
        return integer_divide(bin_id, _BINS_PER_FEATURE).cast("int")

    def get_max_count(feature_index):
        return F.max(
            when(get_feature_index(col("bin")) == feature_index, col("others"))
        )

    def score_bin(bin_id, count):
        log_ratio = log(get("commonest", get_feature_index(bin_id)) / count)
        return rint(log_ratio * _SCORE_SCALE).cast("int")

    return (
        bin_counts.withColumn("others", smoothed_count)
        .groupBy(*TERMINAL_ID_COLUMNS)
        .agg(
            _collect_bin_map("others"),
            array(*map(get_max_count, range(len(FEATURES)))).alias("commonest"),
        )
        .select(
            *TERMINAL_ID_COLUMNS, transform_values("others", score_bin).alias("points")
        )
    )


def _rank_scores(scored_combinations: DataFrame) -> DataFrame:
    """Rank each `total` score as 1 plus the number of payments with a higher score."""
    histogram = scored_combinations.groupBy("total").agg(
        F.sum("count").alias("payments")
    )
    ranked_df = with_overall_place(histogram, [desc("total")], weight="payments")
    return ranked_df.select(
        "total", (col("running_total") - col("payments") + 1).alias("place")
    )


def score_unusual_transactions(silver: DataFrame) -> DataFrame:
    """Return each payment with its feature scores, total score, top feature and rank (`place`).

    Payments with the same score share a rank. Scores and ranks both come from a single aggregation
    that counts payments per terminal and bin combination.
    """
    binned_payments = _with_bins(payments(silver))
    feature_scores = {name: col(f"{name}_points") for name in FEATURES}
    combination_counts = truncate_lineage(
        binned_payments.groupBy(*TERMINAL_ID_COLUMNS, *_BIN_COLUMNS).count()
    )
    terminal_bin_scores = truncate_lineage(_score_terminal_bins(combination_counts))

    def with_scores(binned_df):
        return (
            binned_df.join(terminal_bin_scores, list(TERMINAL_ID_COLUMNS))
            .withColumns(
                {
                    f"{name}_points": col("points")[col(f"{name}_bin")]
                    for name in FEATURES
                }
            )
            .withColumn("total", reduce(add, feature_scores.values()))
        )

    max_score = greatest(*feature_scores.values())
    return (
        with_scores(binned_payments)
        .join(_rank_scores(with_scores(combination_counts)), "total", "left")
        .select(
            *PAYMENT_ID_COLUMNS,
            "paid_at",
            cents_to_euros("cents").alias("amount"),
            col("paid_duration_in_mins").alias("paid_minutes"),
            "payment_mean",
            *(
                (feature_scores[name] / _SCORE_SCALE).alias(f"{name}_score")
                for name in FEATURES
            ),
            (col("total") / _SCORE_SCALE).alias("score"),
            first_matching_name(
                {name: feature_scores[name] == max_score for name in FEATURES}
            ).alias("main_reason"),
            "place",
        )
    )

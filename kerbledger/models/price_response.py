"""Estimate the effect of tariff increases on demand and revenue using difference-in-differences.

Tariff increases are detected from each park's own prices. Each treated park is compared, before and
after its increase, with daily activity in the control parks, whose prices never changed.
Seasonality and holidays cancel out to the extent that they affect all parks equally.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log,
    rint,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from kerbledger.analytics.fleet import CLOCK_SKEW_THRESHOLD_MINUTES
from kerbledger.analytics.revenue import fill_idle_days
from kerbledger.functions.numbers import sum_or_zero
from kerbledger.functions.times import minutes_between
from kerbledger.models.tariffs import (
    TARIFF_KEY,
    find_best_splits,
    hourly_cents,
    is_priced,
)
from kerbledger.operators.large_groups import exact_quantiles
from kerbledger.operators.payments import count_transactions, dated_payments, sum_cents
from kerbledger.sources.scratch import truncate_lineage

MIN_PERIOD_DAYS = 7
# A step in a park's price index counts as a tariff change if it meets both thresholds.
MIN_LOG_STEP = 0.04
MIN_EXPLAINED_VARIANCE = 0.5

_PRICE_INDEX_SCALE = 10_000
_PARK_DAY_KEY = ("park_code", "transaction_date")
_OUTCOMES = ("transactions", "cents")


def _aggregate_by_price(silver_df: DataFrame) -> DataFrame:
    """Total payments by tariff, day and hourly price, excluding rows misdated by clock skew."""
    lag = minutes_between(col("paid_at"), col("received_at"))
    return (
        dated_payments(silver_df)
        .filter(coalesce(lag <= CLOCK_SKEW_THRESHOLD_MINUTES, lit(True)))
        .groupBy(
            *TARIFF_KEY,
            "transaction_date",
            when(is_priced(), hourly_cents()).alias("hourly"),
        )
        .agg(count_transactions(), sum_cents())
    )


def _detect_price_steps(counts_df: DataFrame) -> DataFrame:
    """Find each park's strongest price change point and flag whether it is a tariff change.

    A day's index is the median log price of its tickets, each taken relative to its own tariff's
    median, so that a mix shift between zones or classes is not mistaken for a new tariff.
    """
    priced_df = counts_df.filter(col("hourly") > 0)
    medians_df = exact_quantiles(
        priced_df, TARIFF_KEY, "hourly", {"usual": 50}, weight="transactions"
    )
    relative_log_price = rint(
        log(col("hourly") / col("usual")) * _PRICE_INDEX_SCALE
    ).cast("bigint")
    relative_df = priced_df.join(medians_df, list(TARIFF_KEY)).withColumn(
        "relative", relative_log_price
    )
    index_df = exact_quantiles(
        relative_df, _PARK_DAY_KEY, "relative", {"index": 50}, weight="transactions"
    )
    step = (col("mean_after") - col("mean_before")) / _PRICE_INDEX_SCALE
    has_changed = (F.abs(step) >= MIN_LOG_STEP) & (
        col("explained") >= MIN_EXPLAINED_VARIANCE
    )
    return find_best_splits(index_df, ["park_code"], "index", MIN_PERIOD_DAYS).select(
        "park_code", "change_date", step.alias("step"), has_changed.alias("changed")
    )


def _fit_day_effects(
    spans: np.ndarray, span_totals: np.ndarray, day_totals: np.ndarray
) -> np.ndarray:
    """Fit the day factors of a "park level * day factor" model by iterative proportional fitting.

    `spans` holds the start and exclusive stop day indices of each park group's service span.
    """

    def safe_divide(total, exposure):
        return np.divide(total, exposure, out=np.zeros(len(total)), where=exposure > 0)

    (starts, stops), factors = spans, np.ones(len(day_totals))
    while True:
        prefix_sums = np.concatenate([[0], factors.cumsum()])
        levels = safe_divide(span_totals, prefix_sums[stops] - prefix_sums[starts])
        opening, closing = (
            np.bincount(indices, levels, prefix_sums.size) for indices in spans
        )
        factors, previous_factors = (
            safe_divide(day_totals, (opening - closing).cumsum()[:-1]),
            factors,
        )
        if np.allclose(factors, previous_factors, rtol=1e-8):
            return factors


def _build_control_series(control_days_df: DataFrame) -> DataFrame:
    """Estimate the control parks' day effects per outcome, adjusted for which parks were open.

    A park is in service from its first payment to its last, so openings and closures do not shift
    the series. Only totals per day and service span are collected, bounded by the date range.
    """
    day = unix_date("transaction_date")
    sums = [F.sum(greatest(name, lit(0))).alias(name) for name in _OUTCOMES]
    day_totals = (
        control_days_df.groupBy(day.alias("day")).agg(*sums).toArrow().sort_by("day")
    )
    service_bounds = (F.min(day).alias("start"), (F.max(day) + 1).alias("stop"))
    parks_df = control_days_df.groupBy("park_code").agg(*service_bounds, *sums)
    span_totals = (
        parks_df.groupBy("start", "stop").agg(*sums).orderBy("start", "stop").toArrow()
    )
    spans = np.searchsorted(
        day_totals["day"], [span_totals["start"], span_totals["stop"]]
    )
    effects = {
        f"control_{name}": _fit_day_effects(
            spans, span_totals[name].to_numpy(), day_totals[name].to_numpy()
        )
        for name in _OUTCOMES
    }
    table = pa.table(
        {"transaction_date": day_totals["day"].cast(pa.date32()), **effects}
    )
    return control_days_df.sparkSession.createDataFrame(table)


def _log_ratio(outcome: str, in_period: Column) -> tuple[Column, Column]:
    """Return aggregates for an outcome's log treated-to-control ratio in a period and its variance.

    The variance is that of a ratio estimator, with days as the sampling units.
    """
    treated = when(in_period, col(outcome).cast("double"))
    control = when(in_period, col(f"control_{outcome}").cast("double"))
    ratio = try_divide(F.sum(treated), F.sum(control))
    squared_error = (
        F.sum(treated**2)
        - 2 * ratio * F.sum(treated * control)
        + ratio**2 * F.sum(control**2)
    )
    correction = try_divide(count(treated), count(treated) - 1)
    return log(ratio), try_divide(
        F.abs(squared_error) * correction, F.sum(treated) ** 2
    )


def _is_post_increase() -> Column:
    return col("transaction_date") >= col("change_date")


def _estimate_effect(outcome: str) -> tuple[Column, Column]:
    """Return aggregates for an outcome's log change relative to controls and its standard error."""
    before, variance_before = _log_ratio(outcome, ~_is_post_increase())
    after, variance_after = _log_ratio(outcome, _is_post_increase())
    return after - before, sqrt(variance_before + variance_after)


def _inverse_variance_weight() -> Column:
    """Return an aggregate for the inverse variance of the elasticity, assuming Poisson counts."""
    before = sum_or_zero("transactions", ~_is_post_increase())
    after = sum_or_zero("transactions", _is_post_increase())
    return try_divide(col("step") ** 2 * before * after, before + after)


def _with_pooled_elasticity(parks_df: DataFrame) -> DataFrame:
    """Add the parks' mean elasticity, weighted by `precision`, and its standard error."""
    weight = col("precision")
    estimates_df = parks_df.dropna(subset=["elasticity", "elasticity_error"])
    mean = F.sum(weight * col("elasticity")) / F.sum(weight)
    standard_error = sqrt(F.sum((weight * col("elasticity_error")) ** 2)) / F.sum(
        weight
    )
    pooled = struct(
        mean.alias("pooled_elasticity"), standard_error.alias("pooled_error")
    )
    with_pooled_df = parks_df.withColumn("pooled", estimates_df.agg(pooled).scalar())
    return with_pooled_df.select("*", "pooled.*").drop("pooled", "precision")


def estimate_price_response(silver_df: DataFrame) -> DataFrame:
    """Return one row per park that raised its tariff, or no rows if there are no control parks.

    The three changes are fractions: -0.1 means 10% less than the controls suggest. `elasticity` is
    the log change in transactions over that in price, reported with its standard error. Per-park
    estimates are noisy, so every row also includes the elasticity pooled over all treated parks.
    """
    counts_df = truncate_lineage(_aggregate_by_price(silver_df))
    steps_df = truncate_lineage(_detect_price_steps(counts_df))
    daily_df = counts_df.groupBy(*_PARK_DAY_KEY).agg(
        F.sum("transactions").alias("transactions"), sum_cents()
    )
    control_parks_df = steps_df.filter(~col("changed"))
    control_series_df = _build_control_series(
        daily_df.join(control_parks_df, "park_code", "left_semi")
    )
    (demand_effect, demand_error), (revenue_effect, _) = _estimate_effect(
        "transactions"
    ), _estimate_effect("cents")
    treated_parks_df = truncate_lineage(
        fill_idle_days(daily_df, first=None, last=col("transaction_date"))
        .join(steps_df.filter(col("changed") & (col("step") > 0)), "park_code")
        .join(control_series_df, "transaction_date")
        .groupBy("park_code", "change_date", "step")
        .agg(
            expm1("step").alias("price_change"),
            expm1(demand_effect).alias("demand_change"),
            expm1(revenue_effect).alias("revenue_change"),
            (demand_effect / col("step")).alias("elasticity"),
            (demand_error / col("step")).alias("elasticity_error"),
            count("*").alias("days_compared"),
            _inverse_variance_weight().alias("precision"),
        )
        .withColumn("control_parks", control_parks_df.agg(count("*")).scalar())
        .drop("step")
    )
    return _with_pooled_elasticity(treated_parks_df)

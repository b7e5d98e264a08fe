"""Estimate each terminal's demand had it been in service on all of its park's active days.

Payments are modelled as a terminal level times a park-day factor and fitted by iterative
proportional fitting. Terminals with the same first and last day are interchangeable in that fit,
so it runs on one row per park and service span, regardless of the number of terminals.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from kerbledger.analytics.revenue import aggregate_daily_park_totals
from kerbledger.operators.payments import count_transactions, dated_payments
from kerbledger.schemas import TERMINAL_ID_COLUMNS

_SERVICE_SPAN_COLUMNS = ["park_code", "first_day", "last_day"]
_FITTED_SCHEMA = (
    "park_code bigint, first_day int, last_day int, service_days bigint, scale double"
)


def estimate_full_period_demand(
    silver_df: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return each terminal's service days, and its actual and expected full-period transactions."""

    def fit_park(spans_pdf: pd.DataFrame, daily_pdf: pd.DataFrame) -> pd.DataFrame:
        daily_pdf = daily_pdf.sort_values("day")
        starts = np.searchsorted(daily_pdf["day"], spans_pdf["first_day"], side="left")
        stops = np.searchsorted(daily_pdf["day"], spans_pdf["last_day"], side="right")
        span_totals = spans_pdf["transactions"].to_numpy()
        num_bins = len(daily_pdf) + 1
        factors = np.ones(len(daily_pdf))
        for _ in range(iterations):
            prefix_sums = np.concatenate([[0.0], factors.cumsum()])
            levels = span_totals / (prefix_sums[stops] - prefix_sums[starts])
            deltas = np.bincount(starts, levels, num_bins) - np.bincount(
                stops, levels, num_bins
            )
            factors = daily_pdf["transactions"].to_numpy() / deltas.cumsum()[:-1]
        fitted_pdf = spans_pdf.assign(
            service_days=stops - starts, scale=levels / span_totals * factors.sum()
        )
        return fitted_pdf.drop(columns="transactions")

    day = unix_date("transaction_date")
    terminals_df = (
        dated_payments(silver_df)
        .groupBy(*TERMINAL_ID_COLUMNS)
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            count_transactions(),
        )
    )
    spans_df = terminals_df.groupBy(*_SERVICE_SPAN_COLUMNS).agg(
        F.sum("transactions").alias("transactions")
    )
    daily_df = aggregate_daily_park_totals(silver_df).select(
        col("park_code").alias("park"), day.alias("day"), "transactions"
    )
    cogrouped = spans_df.groupBy("park_code").cogroup(daily_df.groupBy("park"))
    fitted_df = cogrouped.applyInPandas(fit_park, _FITTED_SCHEMA)
    expected = (col("transactions") * col("scale")).alias("expected_transactions")
    return terminals_df.join(fitted_df, _SERVICE_SPAN_COLUMNS).select(
        *TERMINAL_ID_COLUMNS, "service_days", "transactions", expected
    )

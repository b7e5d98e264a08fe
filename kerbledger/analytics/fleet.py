"""Terminal health reports covering clocks, uploads, printers and card readers.

Rows can be heavily skewed towards one terminal, so no window here runs over raw payments. They
are first aggregated by minute or day, which bounds partition size, or partitioned by day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lead,
    lit,
    pmod,
    to_date,
    when,
)

from kerbledger.functions.numbers import sum_or_zero
from kerbledger.functions.text import any_of
from kerbledger.functions.times import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    minutes_between,
)
from kerbledger.operators.large_groups import exact_quantiles, with_previous_row
from kerbledger.operators.payments import (
    is_card_payment,
    is_coin_payment,
    count_transactions,
    dated_payments,
    dated_rows,
    payments,
    sum_revenue,
    with_non_null_column,
)
from kerbledger.schemas import PAYMENT_METHODS, TERMINAL_ID_COLUMNS

# Ticket numbers run from 1000 to 9999, then wrap around.
TICKET_NUMBERS = 9000
# Upload lag above this threshold is attributed to terminal clock skew.
CLOCK_SKEW_THRESHOLD_MINUTES = 30 * MINUTES_PER_DAY


def upload_lag(silver: DataFrame) -> DataFrame:
    """Compute exact quantiles of payment upload lag in minutes, per park and day."""
    lag = col("lag")
    group_keys = ("park_code", "transaction_date")
    quantiles = {"median_lag": 50, "p95_lag": 95, "max_lag": 100}
    outlier_conditions = {
        "negative_lags": lag < 0,
        "over_one_day": lag > MINUTES_PER_DAY,
    }
    count_conditions = {"transactions": lit(True), **outlier_conditions}
    lag_minutes = minutes_between(col("paid_at"), col("received_at"))
    lags_df = with_non_null_column(payments(silver), "lag", lag_minutes)
    flagged_df = lags_df.withColumns(
        {name: condition.cast("int") for name, condition in count_conditions.items()}
    )
    daily_df = exact_quantiles(
        flagged_df, group_keys, "lag", quantiles, totals=list(count_conditions)
    )
    return daily_df.select(*group_keys, "transactions", *quantiles, *outlier_conditions)


def ticket_time_audit(silver: DataFrame) -> DataFrame:
    """Count rows per terminal with unparseable or implausible timestamps or a duration mismatch."""
    paid_at = col("paid_at")
    received_at = col("received_at")
    ends_at = col("ends_at")
    duration_minutes = minutes_between(paid_at, ends_at)
    failure_conditions = {
        "unreadable_time": paid_at.isNull() | received_at.isNull() | ends_at.isNull(),
        "clock_ahead": paid_at > received_at,
        "clock_behind": minutes_between(paid_at, received_at)
        > CLOCK_SKEW_THRESHOLD_MINUTES,
        "ends_too_early": ends_at <= paid_at,
        "length_mismatch": ~col("total_duration_in_mins").between(
            duration_minutes - 1, duration_minutes + 1
        ),
    }
    return (
        payments(silver)
        .groupBy(*TERMINAL_ID_COLUMNS)
        .agg(
            count_transactions(),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
            count_if(any_of(failure_conditions.values())).alias("faulty_rows"),
        )
    )


def ticket_number_gaps(silver: DataFrame, largest_step: int = 100) -> DataFrame:
    """Find gaps in each terminal's ticket sequence, which indicate printed tickets never uploaded.

    A step greater than `largest_step` is treated as a counter reset.
    """
    order_columns = ("paid_at", "printed_id")
    valid_df = dated_rows(silver.dropna(subset=[*TERMINAL_ID_COLUMNS, "printed_id"]))
    tickets_df = valid_df.select(*TERMINAL_ID_COLUMNS, *order_columns).distinct()
    current_id = col("printed_id")
    previous_id = col("previous.printed_id")
    step = pmod(
        current_id % TICKET_NUMBERS - previous_id % TICKET_NUMBERS, lit(TICKET_NUMBERS)
    )
    return (
        with_previous_row(
            tickets_df, TERMINAL_ID_COLUMNS, order_columns, piece=to_date("paid_at")
        )
        .filter(step.between(2, largest_step))
        .select(
            *TERMINAL_ID_COLUMNS,
            col("previous.paid_at").alias("previous_time"),
            previous_id.alias("previous_printed_id"),
            col("paid_at").alias("next_time"),
            current_id.alias("next_printed_id"),
            (step - 1).alias("missing_tickets"),
        )
    )


def compute_terminal_coverage(
    silver: DataFrame, known_terminals_df: DataFrame
) -> DataFrame:
    """Classify each terminal as `active`, `idle` (listed but without payments) or `unlisted`.

    Payments and listings are unioned rather than joined, so duplicate listings cannot cause fan-out.
    """
    payments_df = payments(silver).select(
        *TERMINAL_ID_COLUMNS, "cents", "paid_at", lit(False).alias("listing")
    )
    listings_df = known_terminals_df.select(
        col("park_id").alias("park_code"),
        col("terminal_id").alias("terminal_code"),
        lit(True).alias("listing"),
    )
    listing_count = count_if("listing")
    transaction_count = count_if(~col("listing"))
    status = (
        when(listing_count == 0, "unlisted")
        .when(transaction_count == 0, "idle")
        .otherwise("active")
    )
    return (
        payments_df.unionByName(listings_df, allowMissingColumns=True)
        .groupBy(*TERMINAL_ID_COLUMNS)
        .agg(
            status.alias("status"),
            listing_count.alias("listings"),
            transaction_count.alias("transactions"),
            sum_revenue(),
            F.max("paid_at").alias("last_payment"),
        )
    )


def _compute_cumulative_park_counts(payments_df: DataFrame) -> DataFrame:
    """Return each park's inclusive and exclusive running counts by minute, and its last payment time."""
    cumulative_window = Window.partitionBy("park_code").orderBy("paid_at")
    park_window = Window.partitionBy("park_code")
    return (
        payments_df.groupBy("park_code", "paid_at")
        .agg(count_transactions())
        .withColumn("through", F.sum("transactions").over(cumulative_window))
        .withColumn("before", col("through") - col("transactions"))
        .withColumn("park_last", F.max("paid_at").over(park_window))
    )


def terminal_silences(silver: DataFrame, hours: int = 72) -> DataFrame:
    """Find terminal inactivity gaps longer than `hours` and count the park's payments during each.

    A gap that lasts until the park's last payment is `ongoing`. Every reported gap spans midnight,
    so only each day's first and last payment are needed. The park's count is the difference of two
    running totals, which avoids a range join between gaps and payments.
    """
    if hours < 24:
        raise ValueError(
            "Silences are searched between days, so they last at least 24 hours."
        )
    payments_df = dated_payments(silver)
    gaps_df = (
        payments_df.groupBy(*TERMINAL_ID_COLUMNS, to_date("paid_at").alias("day"))
        .agg(F.min("paid_at").alias("first"), F.max("paid_at").alias("silent_from"))
        .withColumn(
            "resumed",
            lead("first").over(Window.partitionBy(*TERMINAL_ID_COLUMNS).orderBy("day")),
        )
    )

    def exceeds_gap_threshold(end_column):
        return (
            minutes_between(col("silent_from"), col(end_column))
            > hours * MINUTES_PER_HOUR
        )

    cumulative_df = _compute_cumulative_park_counts(payments_df)
    paid_at = col("paid_at")
    start_counts_df = cumulative_df.select(
        "park_code", paid_at.alias("silent_from"), "through", "park_last"
    )
    end_counts_df = cumulative_df.select(
        "park_code", paid_at.alias("silent_until"), "before"
    )
    return (
        gaps_df.filter(isnull("resumed") | exceeds_gap_threshold("resumed"))
        .join(start_counts_df, ["park_code", "silent_from"])
        .withColumn("silent_until", coalesce("resumed", "park_last"))
        .filter(exceeds_gap_threshold("silent_until"))
        .join(end_counts_df, ["park_code", "silent_until"])
        .select(
            *TERMINAL_ID_COLUMNS,
            "silent_from",
            "silent_until",
            isnull("resumed").alias("ongoing"),
            minutes_between(col("silent_from"), col("silent_until")).alias(
                "silent_minutes"
            ),
            (col("before") - col("through")).alias("park_transactions"),
        )
    )


def card_reader_outages(silver: DataFrame, min_coin_payments: int = 10) -> DataFrame:
    """Find long coin-only runs between a terminal's card payments or after its last one."""
    per_minute_df = (
        dated_payments(silver.filter(col("payment_mean").isin(*PAYMENT_METHODS)))
        .groupBy(*TERMINAL_ID_COLUMNS, "paid_at")
        .agg(
            bool_or(is_card_payment()).alias("took_card"),
            count_if(is_coin_payment()).alias("coins"),
            F.sum("cents").alias("cents"),
        )
    )
    terminal_window = Window.partitionBy(*TERMINAL_ID_COLUMNS).orderBy("paid_at")
    preceding_window = terminal_window.rowsBetween(Window.unboundedPreceding, -1)
    is_coin_only = ~col("took_card")
    card_paid_at = when(~is_coin_only, col("paid_at"))
    coin_paid_at = when(is_coin_only, col("paid_at"))
    # A minute with a card payment is grouped with the run it ends and supplies its `next_card_at`.
    return (
        per_minute_df.withColumn(
            "last_card_at", F.max(card_paid_at).over(preceding_window)
        )
        .filter(isnotnull("last_card_at"))
        .groupBy(*TERMINAL_ID_COLUMNS, "last_card_at")
        .agg(
            F.max(card_paid_at).alias("next_card_at"),
            F.min(coin_paid_at).alias("first_coin_at"),
            F.max(coin_paid_at).alias("last_coin_at"),
            sum_or_zero("coins", is_coin_only).alias("coin_transactions"),
            sum_revenue(is_coin_only, "coin_revenue"),
        )
        .filter(col("coin_transactions") >= min_coin_payments)
    )

"""Finance audits that reconcile totals and flag payments for review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from kerbledger.functions.money import cents_to_euros
from kerbledger.functions.numbers import integer_divide, sum_or_zero
from kerbledger.functions.text import all_of
from kerbledger.functions.times import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    to_minute_index,
    add_minutes,
)
from kerbledger.operators.payments import (
    all_rows,
    is_card_payment,
    count_transactions,
    dated_payments,
    dated_rows,
    sum_revenue,
)
from kerbledger.schemas import (
    CARD,
    PAYMENT_ID_COLUMNS,
    SILVER_SCHEMA,
    TERMINAL_ID_COLUMNS,
)


def weekly_late_revenue(silver: DataFrame, report_hour: int = 8) -> DataFrame:
    """Summarize payments that arrived after the Monday report cutoff, per week and park name."""
    cutoff_offset_minutes = 7 * MINUTES_PER_DAY + report_hour * MINUTES_PER_HOUR
    cutoff = add_minutes(col("week_start").cast("timestamp_ntz"), cutoff_offset_minutes)
    is_late = col("received_at") > cutoff
    return (
        dated_rows(silver)
        .groupBy("week_start", "park")
        .agg(
            count_transactions(),
            sum_revenue(),
            count_if(is_late).alias("late_transactions"),
            sum_revenue(is_late, "late_revenue"),
            count_if(isnull("received_at")).alias("unknown_arrival"),
            F.max("received_at").alias("complete_at"),
        )
    )


def compute_weekly_restatements(
    added_df: DataFrame, removed_df: DataFrame
) -> DataFrame:
    """Compute the net revenue change from added and removed Silver rows, per week and park name."""
    is_added = col("gained")
    inserts_df = added_df.select(*SILVER_SCHEMA, lit(True).alias("gained"))
    deletes_df = removed_df.select(*SILVER_SCHEMA, lit(False).alias("gained"))
    delta_cents = sum_or_zero("cents", is_added) - sum_or_zero("cents", ~is_added)
    return (
        dated_rows(inserts_df.unionByName(deletes_df))
        .groupBy("week_start", "park")
        .agg(
            count_if(is_added).alias("added_rows"),
            count_if(~is_added).alias("removed_rows"),
            cents_to_euros(delta_cents).alias("revenue_change"),
        )
    )


def reconcile_gold_and_marts(silver: DataFrame) -> DataFrame:
    """Reconcile Silver totals with the subset each published output counts, per week and park name.

    The weekly report requires a date, plus a terminal code to count a transaction. The park fact
    table requires a date and all ids. The payment fact table requires all ids and a payment method.
    """
    has_date = col("week_start").isNotNull()
    has_all_ids = all_of(col(name).isNotNull() for name in PAYMENT_ID_COLUMNS)
    in_park_fact = has_all_ids & has_date
    in_payment_fact = has_all_ids & isnotnull("payment_mean")
    totals_df = (
        all_rows(silver)
        .groupBy("week_start", "park")
        .agg(
            count("*").alias("silver_rows"),
            sum_revenue(name="silver_revenue"),
            count_if(has_date & isnotnull("terminal_code")).alias("gold_transactions"),
            sum_revenue(has_date, "gold_revenue"),
            count_if(in_park_fact).alias("park_fact_transactions"),
            sum_revenue(in_park_fact, "park_fact_revenue"),
            count_if(in_payment_fact).alias("payment_fact_transactions"),
            sum_revenue(in_payment_fact, "payment_fact_revenue"),
        )
    )
    totals_match = all_of(
        (col(f"{output}_transactions") == col("silver_rows"))
        & (col(f"{output}_revenue") == col("silver_revenue"))
        for output in ("gold", "park_fact", "payment_fact")
    )
    return totals_df.withColumn("agrees", totals_match)


def banking_reference_audit(silver: DataFrame) -> DataFrame:
    """Summarize card payments with a missing or shared bank reference, per park and day.

    Rows are pre-aggregated by bank reference, park and day, so even a placeholder reference used
    by most payments yields a window partition of at most parks * days rows. Null references need
    no comparison and are salted by park and day to avoid skew.
    """
    daily_df = (
        dated_payments(silver)
        .groupBy("banking_id", "park_code", "transaction_date")
        .agg(
            count_transactions(),
            count_if(is_card_payment()).alias("cards"),
            sum_or_zero("cents", is_card_payment()).alias("cents"),
            F.min("system_id").alias("lowest_id"),
            F.max("system_id").alias("highest_id"),
        )
    )
    is_missing = isnull("banking_id")
    is_shared = col("shared")
    null_key_salt = when(is_missing, xxhash64("park_code", "transaction_date"))
    reference_window = Window.partitionBy("banking_id", null_key_salt)
    has_multiple_ids = F.min("lowest_id").over(reference_window) < F.max(
        "highest_id"
    ).over(reference_window)
    return (
        daily_df.withColumn("shared", ~is_missing & has_multiple_ids)
        .groupBy("park_code", "transaction_date")
        .agg(
            F.sum("cards").alias("card_transactions"),
            sum_revenue(name="card_revenue"),
            sum_or_zero("cards", is_missing).alias("unreferenced_transactions"),
            sum_revenue(is_missing, "unreferenced_revenue"),
            sum_or_zero("cards", is_shared).alias("shared_transactions"),
            sum_revenue(is_shared, "shared_revenue"),
            sum_or_zero(col("transactions") - col("cards"), ~is_missing).alias(
                "stray_references"
            ),
        )
    )


def double_charge_suspects(silver: DataFrame, within_minutes: int = 2) -> DataFrame:
    """Find refund candidates: card tickets repeating an amount at a terminal within `within_minutes`.

    Resent rows of the same ticket are deduplicated first. Tickets are compared in time buckets of
    at least an hour. Those near the end of a bucket are replicated into the next as predecessors,
    so pairs that cross a boundary are not missed.
    """
    bucket_minutes = max(MINUTES_PER_HOUR, within_minutes)
    card_payments_df = silver.filter(
        (col("payment_mean") == CARD) & isnotnull("printed_id")
    )
    minute = col("minute")
    base_bucket = integer_divide(minute, bucket_minutes)
    last_bucket = integer_divide(minute + within_minutes, bucket_minutes)
    bucket_window = Window.partitionBy(
        *TERMINAL_ID_COLUMNS, "cents", "stretch"
    ).orderBy(minute, "printed_id")
    return (
        dated_payments(card_payments_df)
        .filter(col("cents") > 0)
        .groupBy(
            *TERMINAL_ID_COLUMNS,
            col("paid_at").alias("charged_at"),
            "printed_id",
            "cents",
        )
        .agg(F.min("system_id").alias("system_id"))
        .withColumn("minute", to_minute_index(col("charged_at")))
        .withColumn("stretch", explode(sequence(base_bucket, last_bucket)))
        .withColumns(
            {
                "previous_printed_id": lag("printed_id").over(bucket_window),
                "minutes_apart": (minute - lag(minute).over(bucket_window)).cast("int"),
            }
        )
        .filter(
            (col("stretch") == base_bucket) & (col("minutes_apart") <= within_minutes)
        )
        .select(
            *TERMINAL_ID_COLUMNS,
            "charged_at",
            "printed_id",
            cents_to_euros("cents").alias("amount"),
            "system_id",
            "previous_printed_id",
            "minutes_apart",
        )
    )


def draw_audit_sample(
    silver: DataFrame, sample_size: int = 20, seed: int = 42
) -> DataFrame:
    """Sample up to `sample_size` distinct payments per park and week, with sampling weights.

    Payments with the smallest seeded hashes are selected, so row order and duplicates do not affect
    the sample, and each task emits only its local top `sample_size` rows per stratum.
    """
    stratum_columns = ["park_code", "week_start"]
    payment_key = ["system_id", "terminal_code"]
    payments_df = (
        dated_payments(silver).select(*stratum_columns, *payment_key).distinct()
    )
    sample_hash = xxhash64(lit(seed), *stratum_columns, *payment_key)
    sample_df = payments_df.withColumn(
        "draw",
        row_number().over(
            Window.partitionBy(*stratum_columns).orderBy(sample_hash, *payment_key)
        ),
    ).filter(col("draw") <= sample_size)
    counts_df = payments_df.groupBy(*stratum_columns).agg(
        count("*").alias("population")
    )
    weight = (col("population") / least("population", lit(sample_size))).alias("weight")
    return sample_df.join(counts_df, stratum_columns).select(
        *stratum_columns, "draw", *payment_key, "population", weight
    )

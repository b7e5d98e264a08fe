"""Streaming jobs that incrementally update revenue aggregates.

State holds one row per park and period, so it grows with the date range rather than the number of
payments. Each batch emits only changed rows, and only their weekly partitions are rewritten.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, to_date, window
from pyspark.sql.streaming import StreamingQuery

from kerbledger.functions.times import week_start
from kerbledger.operators import marts
from kerbledger.operators.payments import (
    is_card_payment,
    count_transactions,
    dated_payments,
    sum_revenue,
)
from kerbledger.operators.staging import stage_transactions
from kerbledger.operators.standardize import standardize
from kerbledger.operators.weekly import summarize_by_week
from kerbledger.sources.gold import advance_latest, write_weekly_reports
from kerbledger.sources.snapshots import SnapshotTable
from kerbledger.streaming.runtime import (
    KEPT_VERSIONS,
    StateSize,
    start_foreach_batch,
    start_upsert_stream,
)


def _park_facts_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root}/park_facts", "week")


def start_daily_park_facts(
    bronze: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily park fact table, updating past dates when late data arrives."""
    table = _park_facts_table(bronze.sparkSession, root)
    staged_df = marts.filter_valid_event_time(stage_transactions(standardize(bronze)))
    facts_df = marts.aggregate_revenue(staged_df, marts.PARK_GRAIN)
    facts_with_week_df = facts_df.withColumn(
        "week", week_start(col("transaction_date"))
    )
    return start_upsert_stream(
        facts_with_week_df, table, marts.PARK_GRAIN, every, StateSize.SMALL
    )


def read_daily_park_facts(spark: SparkSession, root: str) -> DataFrame:
    """Return the current daily park fact table."""
    return _park_facts_table(spark, root).read().drop("week")


def _summaries_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root}/summaries", "week_start")


def start_weekly_reports(
    bronze: DataFrame,
    root: str,
    gold: str,
    every: str | None = None,
    as_of: date = date.max,
) -> StreamingQuery:
    """Republish the report for each week a batch changes, then advance the latest-report pointer.

    The pointer tracks the most recent week and never moves back. Pass `as_of` to stop clock skew
    from moving it into the future: weeks that start later are published but do not advance it.
    """
    spark = bronze.sparkSession
    table = _summaries_table(spark, root)

    def write_batch(batch_df, _):
        updated_weeks = table.upsert(batch_df, ["week_start", "park"])
        table.expire(KEPT_VERSIONS)
        if updated_weeks:
            published_weeks = write_weekly_reports(table.read(updated_weeks), gold)
            if started_weeks := [week for week in published_weeks if week <= as_of]:
                advance_latest(spark, gold, max(started_weeks))

    summaries_df = summarize_by_week(standardize(bronze))
    return start_foreach_batch(
        summaries_df, root, "summaries", write_batch, every, StateSize.SMALL
    )


def read_weekly_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Return the current summary rows for all weeks."""
    return _summaries_table(spark, root).read()


def _windows_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root}/windows", "week")


def start_sliding_revenue(
    bronze: DataFrame,
    root: str,
    every: str | None = None,
    length: str = "60 minutes",
    step: str = "15 minutes",
) -> StreamingQuery:
    """Maintain revenue per park over payment-time windows of `length` that slide by `step`."""
    table = _windows_table(bronze.sparkSession, root)
    revenue_df = (
        dated_payments(standardize(bronze))
        .groupBy("park_code", window("paid_at", length, step))
        .agg(
            count_transactions(),
            sum_revenue(),
            count_if(is_card_payment()).alias("card_transactions"),
        )
        .select(
            "park_code",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "transactions",
            "revenue",
            "card_transactions",
            week_start(to_date("window.start")).alias("week"),
        )
    )
    return start_upsert_stream(
        revenue_df, table, ["park_code", "window_start"], every, StateSize.SMALL
    )


def read_sliding_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Return the current revenue for every window that contains payments."""
    return _windows_table(spark, root).read().drop("week")

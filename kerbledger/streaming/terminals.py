"""Streaming jobs that track each terminal's status and sessionize its payments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from kerbledger.functions.money import cents_to_euros
from kerbledger.functions.times import MINUTES_PER_HOUR, minutes_between, add_minutes
from kerbledger.operators.payments import (
    is_card_payment,
    count_transactions,
    dated_payments,
    sum_cents,
    sum_revenue,
)
from kerbledger.operators.standardize import standardize
from kerbledger.sources.snapshots import SnapshotTable
from kerbledger.streaming.runtime import KEPT_VERSIONS, start_foreach_batch

METER_KEY = ("park_code", "meter_code")
INACTIVITY_HOURS = 48
SESSION_GAP_MINUTES = 30

# Batch ID of the compacted status partition. It sorts before all real batch IDs.
_COMPACTED_BATCH_ID = -1


def _parse_payments(bronze: DataFrame) -> DataFrame:
    return dated_payments(standardize(bronze)).withColumnRenamed(
        "terminal_code", "meter_code"
    )


def _status_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root}/status", "batch")


def _get_current_status(table: SnapshotTable) -> DataFrame:
    status_df = table.read()
    metrics = struct(*status_df.drop(*METER_KEY, "batch").columns)
    latest_df = status_df.groupBy(*METER_KEY).agg(
        max_by(metrics, "batch").alias("latest")
    )
    return latest_df.select(*METER_KEY, "latest.*")


def start_terminal_status(
    bronze: DataFrame, root: str, every: str | None = None, compact_after: int = 50
) -> StreamingQuery:
    """Maintain each terminal's running revenue and latest payment, with one state row per terminal.

    Each batch writes only the terminals it changed. Once there are more than `compact_after` batch
    partitions, they are compacted into one.
    """
    table = _status_table(bronze.sparkSession, root)

    def write_batch(batch_df, batch_id):
        table.replace(batch_df.withColumn("batch", lit(batch_id).cast("bigint")))
        table.expire(KEPT_VERSIONS)
        if len(batches := table.versions()) > compact_after:
            compacted_df = _get_current_status(table).withColumn(
                "batch", lit(_COMPACTED_BATCH_ID).cast("bigint")
            )
            table.replace(compacted_df, batches)
            table.expire(KEPT_VERSIONS)

    latest_payment = F.max(struct("paid_at", "cents"))
    status_df = (
        _parse_payments(bronze)
        .groupBy(*METER_KEY)
        .agg(
            count_transactions(),
            sum_revenue(),
            latest_payment["paid_at"].alias("last_payment_at"),
            cents_to_euros(latest_payment["cents"]).alias("last_amount"),
            F.max(when(is_card_payment(), col("paid_at"))).alias("last_card_at"),
        )
    )
    return start_foreach_batch(status_df, root, "status", write_batch, every)


def read_terminal_status(
    spark: SparkSession, root: str, quiet_hours: int = INACTIVITY_HOURS
) -> DataFrame:
    """Return the current status of each terminal.

    A terminal is `quiet` if its last payment lags its park's latest by more than `quiet_hours`.
    The flag can change without a new payment at the terminal, so it is computed at read time.
    """
    status_df = _get_current_status(_status_table(spark, root))
    park_latest_df = status_df.groupBy("park_code").agg(
        F.max("last_payment_at").alias("park_latest")
    )
    lag_minutes = minutes_between(col("last_payment_at"), col("park_latest"))
    is_inactive = (lag_minutes > quiet_hours * MINUTES_PER_HOUR).alias("quiet")
    return status_df.join(park_latest_df, "park_code").select(
        *status_df.columns, is_inactive
    )


def merge_sessions(intervals_df: DataFrame) -> DataFrame:
    """Merge each terminal's intervals that overlap or are less than the session gap apart.

    The input has at most one interval per minute plus one per stored session, so a terminal's
    window partition is bounded by the time range regardless of payment volume.
    """
    window_spec = Window.partitionBy(*METER_KEY).orderBy(
        "session_start", "last_payment_at"
    )
    previous_end = F.max("last_payment_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        minutes_between(previous_end, col("session_start")) >= SESSION_GAP_MINUTES
    )
    return (
        intervals_df.withColumn("opens", is_new_session)
        .withColumn("session", count_if("opens").over(window_spec))
        .groupBy(*METER_KEY, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_payment_at").alias("last_payment_at"),
            F.sum("transactions").alias("transactions"),
            sum_cents(),
        )
        .drop("session")
    )


def _sessions_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root}/sessions", "ends_on")


def _find_affected_partitions(
    table: SnapshotTable, intervals_df: DataFrame
) -> list[date]:
    """Return the partitions with a session on any day within the session gap of a new payment.

    Dates are compared as epoch days, since a bad timestamp offset by the gap may fall outside the
    range of Python's `date`.
    """
    gap_offsets = (-SESSION_GAP_MINUTES, SESSION_GAP_MINUTES)
    day_exprs = (
        unix_date(to_date(add_minutes(col("session_start"), offset)))
        for offset in gap_offsets
    )
    epoch_days = [
        day
        for (day,) in intervals_df.select(explode(array(*day_exprs)))
        .distinct()
        .collect()
    ]
    if not epoch_days:
        return []
    candidates_df = table.read().filter(unix_date("ends_on") >= min(epoch_days))
    bound_exprs = (unix_date(to_date(F.min("session_start"))), unix_date("ends_on"))
    partition_ranges = candidates_df.groupBy("ends_on").agg(*bound_exprs).collect()
    return [
        ends_on
        for ends_on, first, last in partition_ranges
        if any(first <= day <= last for day in epoch_days)
    ]


def start_terminal_sessions(
    bronze: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain per-terminal sessions of consecutive payments less than 30 minutes apart.

    Spark finalizes session windows at the watermark, but here an arbitrarily late payment can
    bridge two sessions. The output table therefore serves as the state: each batch is merged with
    the affected date partitions and overwrites them, recording its batch ID in the same commit.
    """
    table = _sessions_table(bronze.sparkSession, root)

    def write_batch(batch_df, batch_id):
        if table.has_applied("stream", batch_id):
            return
        intervals_df = (
            batch_df.groupBy(*METER_KEY, col("paid_at").alias("session_start"))
            .agg(count_transactions(), sum_cents())
            .withColumn("last_payment_at", col("session_start"))
        )
        affected_partitions = (
            _find_affected_partitions(table, intervals_df) if table.exists() else []
        )
        if affected_partitions:
            intervals_df = intervals_df.unionByName(
                table.read(affected_partitions).drop("ends_on")
            )
        sessions_df = merge_sessions(intervals_df).withColumn(
            "ends_on", to_date("last_payment_at")
        )
        table.replace(
            sessions_df, affected_partitions, source="stream", sequence=batch_id
        )
        table.expire(KEPT_VERSIONS)

    payments_df = _parse_payments(bronze).select(*METER_KEY, "paid_at", "cents")
    return start_foreach_batch(payments_df, root, "sessions", write_batch, every)


def read_terminal_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Return the current sessions, including those with a single payment."""
    sessions_df = _sessions_table(spark, root).read()
    return sessions_df.withColumn("revenue", cents_to_euros("cents")).drop(
        "cents", "ends_on"
    )

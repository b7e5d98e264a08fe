"""Streaming jobs that deduplicate resent payments and match corrections to their originals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, date_sub, explode, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from kerbledger.functions.money import cents_to_euros
from kerbledger.functions.numbers import integer_divide
from kerbledger.functions.times import MINUTES_PER_HOUR, to_minute_index, week_start
from kerbledger.operators.large_groups import join_lookup_table
from kerbledger.operators.payments import dated_payments, payments, with_non_null_column
from kerbledger.operators.standardize import standardize
from kerbledger.schemas import PAYMENT_ID_COLUMNS
from kerbledger.sources.append_log import AppendLog
from kerbledger.streaming.runtime import deduplicate_stream, start_foreach_batch

# Maximum delay for a resend to count as a correction. History is partitioned by whole weeks.
CORRECTION_PERIOD = timedelta(weeks=2)

_PAYMENTS_SCHEMA = {
    "system_id": "bigint",
    "park_code": "bigint",
    "meter_code": "bigint",
    "meter_timestamp": "timestamp_ntz",
    "amount": "double",
    "server_timestamp": "timestamp_ntz",
}
_ID_SCHEMA = dict.fromkeys(PAYMENT_ID_COLUMNS, "bigint")
_VERSIONS_SCHEMA = {
    **_ID_SCHEMA,
    "received_at": "timestamp_ntz",
    "cents": "bigint",
    "resent": "boolean",
}
_ADJUSTMENTS_SCHEMA = {
    **_ID_SCHEMA,
    "original_at": "timestamp_ntz",
    "resent_at": "timestamp_ntz",
    "original_amount": "double",
    "resent_amount": "double",
    "adjustment": "double",
}


def _payments_log(spark: SparkSession, root: str) -> AppendLog:
    return AppendLog(
        spark, f"{root}/payments", _PAYMENTS_SCHEMA, filed_by="meter_timestamp"
    )


def start_resend_filter(
    bronze: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append each payment to `<root>/payments` when it is first seen.

    Payments are deduplicated on their IDs, payment time and amount, so a correction with a different
    amount is kept. Duplicates can arrive arbitrarily late, so keys are never evicted from state.
    """
    first_received_at = F.min("received_at").alias("server_timestamp")
    dedup_keys = [*PAYMENT_ID_COLUMNS, "paid_at", "cents"]
    new_payments_df = deduplicate_stream(
        dated_payments(standardize(bronze)), dedup_keys, first_received_at
    ).select(
        "system_id",
        "park_code",
        col("terminal_code").alias("meter_code"),
        col("paid_at").alias("meter_timestamp"),
        cents_to_euros("cents").alias("amount"),
        "server_timestamp",
    )
    table = _payments_log(bronze.sparkSession, root)
    return start_foreach_batch(new_payments_df, root, "payments", table.write, every)


def read_distinct_payments(spark: SparkSession, root: str) -> DataFrame:
    """Return the deduplicated payments processed so far."""
    return _payments_log(spark, root).read().drop("batch")


def _adjustments_log(spark: SparkSession, root: str) -> AppendLog:
    return AppendLog(
        spark, f"{root}/adjustments", _ADJUSTMENTS_SCHEMA, filed_by="resent_at"
    )


def _to_version_records(silver: DataFrame, resent: bool) -> DataFrame:
    received_df = with_non_null_column(
        payments(silver), "received_at", col("received_at")
    )
    return received_df.withColumn("resent", lit(resent)).select(*_VERSIONS_SCHEMA)


def _match_resends_to_originals(versions_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the (original, resend) pairs where at least one side arrived in batch `batch_id`.

    Each resend is joined first to the nearby hourly buckets that contain originals of its payment,
    then to those originals. This limits skew by partitioning a payment with many versions by hour.
    """

    def select_versions(resent, prefix):
        return versions_df.filter(col("resent") == resent).select(
            *PAYMENT_ID_COLUMNS,
            col("received_at").alias(f"{prefix}_at"),
            col("cents").alias(f"{prefix}_cents"),
            col("batch").alias(f"{prefix}_batch"),
        )

    def to_week_start(col_name):
        return week_start(to_date(col_name))

    lookback_days = range(0, CORRECTION_PERIOD.days + 1, 7)
    candidate_weeks = array(
        *(date_sub(to_week_start("resent_at"), days) for days in lookback_days)
    )
    hour_bucket = integer_divide(to_minute_index(col("original_at")), MINUTES_PER_HOUR)
    originals_df = select_versions(False, "original").withColumns(
        {"week": to_week_start("original_at"), "hour": hour_bucket}
    )
    resends_df = select_versions(True, "resent").withColumn(
        "week", explode(candidate_weeks)
    )
    join_keys = [*PAYMENT_ID_COLUMNS, "week"]
    is_new_original = col("original_batch") == batch_id
    is_new_resend = col("resent_batch") == batch_id
    hour_buckets_df = originals_df.groupBy(*join_keys, "hour").agg(
        bool_or(is_new_original).alias("has_new")
    )
    pairs_df = (
        resends_df.join(hour_buckets_df, join_keys)
        .filter(is_new_resend | col("has_new"))
        .join(originals_df, [*join_keys, "hour"])
        .filter(is_new_resend | is_new_original)
    )
    delay = col("resent_at") - col("original_at")
    return pairs_df.filter(
        (delay > timedelta(0)) & (delay <= CORRECTION_PERIOD)
    ).select(
        *PAYMENT_ID_COLUMNS,
        "original_at",
        "resent_at",
        cents_to_euros("original_cents").alias("original_amount"),
        cents_to_euros("resent_cents").alias("resent_amount"),
        cents_to_euros(col("resent_cents") - col("original_cents")).alias("adjustment"),
    )


def start_correction_matcher(
    silver: DataFrame, resent: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append each resend received within 14 days after its original to `<root>/adjustments`.

    Either side can arrive first and arbitrarily late, so a stream-stream join would keep all of
    Silver in state indefinitely. Instead, each batch's distinct versions are written to a log
    partitioned by week of server time. A batch scans only the weeks within the correction period
    and shuffles only the rows that match its payment IDs.
    """
    versions_log = AppendLog(
        silver.sparkSession,
        f"{root}/versions",
        _VERSIONS_SCHEMA,
        filed_by="received_at",
    )
    adjustments_log = _adjustments_log(silver.sparkSession, root)

    def write_batch(batch_df, batch_id):
        versions_log.write(batch_df.distinct(), batch_id)
        weeks = versions_log.weeks_near(batch_id, CORRECTION_PERIOD)
        candidates_df = versions_log.read(weeks)
        is_earlier_batch = col("batch") < batch_id
        new_versions_df = candidates_df.filter(col("batch") == batch_id)

        def filter_to_batch_payments(df):
            return join_lookup_table(
                df,
                new_versions_df.select(*PAYMENT_ID_COLUMNS),
                list(PAYMENT_ID_COLUMNS),
                "left_semi",
            )

        versions_df = new_versions_df.unionByName(
            filter_to_batch_payments(candidates_df.filter(is_earlier_batch))
        )
        reported_df = filter_to_batch_payments(
            adjustments_log.read(weeks).filter(is_earlier_batch)
        ).select(*_ADJUSTMENTS_SCHEMA)
        adjustments_log.write(
            _match_resends_to_originals(versions_df, batch_id).subtract(reported_df),
            batch_id,
        )

    combined_df = _to_version_records(silver, resent=False).unionByName(
        _to_version_records(standardize(resent), resent=True)
    )
    return start_foreach_batch(combined_df, root, "adjustments", write_batch, every)


def read_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Return all pairs matched so far, with the adjustment (resent minus original amount)."""
    return _adjustments_log(spark, root).read().drop("batch")

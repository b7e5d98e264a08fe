"""Streaming queries. Each runs until its input is exhausted, then returns the persisted output."""

from pyspark.sql import DataFrame, SparkSession

from kerbledger.functions.money import cast_decimals_to_doubles
from kerbledger.sources.bronze import combine_exports
from kerbledger.sources.scratch import create_scratch_folder
from kerbledger.sources.silver import read_silver
from kerbledger.streaming import loading, resends, revenue, terminals
from kerbledger.streaming.arrivals import stream_table
from kerbledger.streaming.runtime import await_queries


def _stream_new_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "meter_exports")


def _stream_combined_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    resent_df = stream_table(spark, data_dir, "resent_exports")
    return combine_exports(_stream_new_delivery(spark, data_dir), resent_df)


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the new and resent batches into Silver and return it, excluding quarantined rows."""
    root = create_scratch_folder(spark, "stream")
    await_queries(
        *loading.start_bronze_to_silver(
            _stream_combined_deliveries(spark, data_dir), root
        )
    )
    return read_silver(spark, f"{root}/silver", "parquet")


def stream_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uploaded files and return the ingestion ledger, deduplicated by file content."""
    root = create_scratch_folder(spark, "stream")
    await_queries(
        *loading.start_upload_loader(
            stream_table(spark, data_dir, "export_files"), root
        )
    )
    return loading.read_ledger(spark, root)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and late rows in both export batches per park and arrival date, with alerts."""
    root = create_scratch_folder(spark, "stream")
    await_queries(
        loading.start_quality_monitor(
            _stream_combined_deliveries(spark, data_dir), root
        )
    )
    return loading.read_quality(spark, root)


def stream_daily_park_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the new export batch and return the daily park fact table."""
    root = create_scratch_folder(spark, "stream")
    await_queries(
        revenue.start_daily_park_facts(_stream_new_delivery(spark, data_dir), root)
    )
    return cast_decimals_to_doubles(revenue.read_daily_park_facts(spark, root))


def stream_weekly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the new export batch and return the published report rows for every week."""
    root = create_scratch_folder(spark, "stream")
    await_queries(
        revenue.start_weekly_reports(
            _stream_new_delivery(spark, data_dir), root, f"{root}/gold"
        )
    )
    return revenue.read_weekly_summaries(spark, root)


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per park over one-hour windows that slide every 15 minutes."""
    root = create_scratch_folder(spark, "stream")
    await_queries(
        revenue.start_sliding_revenue(_stream_new_delivery(spark, data_dir), root)
    )
    return revenue.read_sliding_revenue(spark, root)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the new export batch and return its deduplicated payments."""
    root = create_scratch_folder(spark, "stream")
    await_queries(
        resends.start_resend_filter(_stream_new_delivery(spark, data_dir), root)
    )
    return resends.read_distinct_payments(spark, root)


def stream_match_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join resent payments to their originals and return the resulting adjustments."""
    root = create_scratch_folder(spark, "stream")
    silver_df = stream_table(spark, data_dir, "silver_transactions")
    resent_df = stream_table(spark, data_dir, "resent_exports")
    await_queries(resends.start_correction_matcher(silver_df, resent_df, root))
    return resends.read_adjustments(spark, root)


def stream_terminal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's latest payment and revenue, flagging inactive terminals."""
    root = create_scratch_folder(spark, "stream")
    await_queries(
        terminals.start_terminal_status(_stream_new_delivery(spark, data_dir), root)
    )
    return terminals.read_terminal_status(spark, root)


def stream_terminal_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each terminal's payments into activity sessions."""
    root = create_scratch_folder(spark, "stream")
    await_queries(
        terminals.start_terminal_sessions(_stream_new_delivery(spark, data_dir), root)
    )
    return terminals.read_terminal_sessions(spark, root)

"""Audit queries for terminals and payments."""

from pyspark.sql import DataFrame, SparkSession

from kerbledger.analytics import finance, fleet, linkage
from kerbledger.queries.workspace import load_stored_silver
from kerbledger.sources.tables import load_table


def upload_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment upload latency per park and day."""
    return fleet.upload_lag(load_stored_silver(spark, data_dir))


def ticket_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each terminal for clock errors and end times inconsistent with the paid duration."""
    return fleet.ticket_time_audit(load_stored_silver(spark, data_dir))


def ticket_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in ticket numbers, where a terminal printed tickets but never uploaded them."""
    return fleet.ticket_number_gaps(load_stored_silver(spark, data_dir))


def terminal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all terminals, flagging known ones without revenue and unknown ones with revenue."""
    known_terminals_df = load_table(spark, data_dir, "known_terminals")
    return fleet.compute_terminal_coverage(
        load_stored_silver(spark, data_dir), known_terminals_df
    )


def terminal_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminal payment gaps longer than three days, with the park's activity during each."""
    return fleet.terminal_silences(load_stored_silver(spark, data_dir))


def card_reader_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long runs of coin-only payments at terminals that previously accepted cards."""
    return fleet.card_reader_outages(load_stored_silver(spark, data_dir))


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card payments that repeat an amount at the same terminal within two minutes."""
    return finance.double_charge_suspects(load_stored_silver(spark, data_dir))


def banking_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report card revenue that cannot be traced to a unique bank reference, per park and day."""
    return finance.banking_reference_audit(load_stored_silver(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 20 weighted payments per park and week."""
    return finance.draw_audit_sample(load_stored_silver(spark, data_dir))


def link_payment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each system ID to the group of IDs that refer to the same payment."""
    return linkage.link_payment_records(load_stored_silver(spark, data_dir))

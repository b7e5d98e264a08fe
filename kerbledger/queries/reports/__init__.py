"""Queries that compute, publish and read weekly reports, as single steps or full pipeline runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbledger.analytics import finance
from kerbledger.operators.report_stores import resolve_latest_reports
from kerbledger.operators.weekly import Boundary, weekly_summary
from kerbledger.plans import gold as jobs
from kerbledger.plans import weekly_run as runs
from kerbledger.queries.workspace import (
    exports_as_csv,
    new_database,
    silver_as_csv,
    load_stored_silver,
)
from kerbledger.sources import gold
from kerbledger.sources.scratch import create_scratch_folder
from kerbledger.sources.tables import load_table

# Mondays within the sample data's date range; pass `run_time` to override them.
REPORT_TIME = datetime(2024, 1, 22, 8)
BACKFILL_TIME = datetime(2024, 2, 5, 8)
WEEKLY_RUN_TIME = datetime(2024, 3, 4)


def weekly_summary_calendar(
    spark: SparkSession, data_dir: str, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return revenue per park for the Monday-to-Sunday week before `run_time`, highest first."""
    return weekly_summary(
        load_stored_silver(spark, data_dir), run_time, Boundary.CALENDAR
    )


def silver_to_gold(
    spark: SparkSession, data_dir: str, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Publish the scheduled Monday report and read it back via the latest-report pointer.

    The week's cutoff is the run's time of day.
    """
    gold_dir = create_scratch_folder(spark, "gold")
    with silver_as_csv(spark, data_dir) as silver_dir:
        jobs.silver_to_gold(spark, silver_dir, gold_dir, run_time)
    return gold.read_latest_report(spark, gold_dir)


def backfill_weekly_reports(
    spark: SparkSession, data_dir: str, run_time: datetime = BACKFILL_TIME
) -> DataFrame:
    """Publish and return the reports for all completed weeks."""
    gold_dir = create_scratch_folder(spark, "gold")
    week_starts = jobs.backfill_weekly_reports(
        load_stored_silver(spark, data_dir), gold_dir, run_time
    )
    return gold.read_weekly_reports(spark, gold_dir, week_starts)


def read_latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report for each Gold store, or the reason it is unavailable."""
    return resolve_latest_reports(load_table(spark, data_dir, "report_objects"))


def weekly_run(
    spark: SparkSession, data_dir: str, run_time: datetime = WEEKLY_RUN_TIME
) -> DataFrame:
    """Run the weekly pipeline on the new export batch and return its report."""
    work_dir = create_scratch_folder(spark, "weekly")
    with exports_as_csv(spark, data_dir) as exports_dir:
        return runs.weekly_run(
            spark,
            exports_dir,
            work_dir,
            run_time,
            database=new_database(spark, work_dir),
        )


def weekly_run_with_marts(
    spark: SparkSession, data_dir: str, run_time: datetime = WEEKLY_RUN_TIME
) -> DataFrame:
    """Run the weekly pipeline with marts on the new batch and return the status of each stage."""
    work_dir = create_scratch_folder(spark, "weekly")
    database = new_database(spark, work_dir)
    with exports_as_csv(spark, data_dir) as exports_dir:
        run_log_df = runs.weekly_run_with_marts(
            spark, exports_dir, work_dir, run_time, database=database
        )
    return run_log_df.drop("error")


def weekly_late_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue each Monday report missed due to payments that arrived after it ran."""
    return finance.weekly_late_revenue(load_stored_silver(spark, data_dir))


def reconcile_gold_and_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile weekly report totals with fact table totals computed from the same rows."""
    return finance.reconcile_gold_and_marts(load_stored_silver(spark, data_dir))

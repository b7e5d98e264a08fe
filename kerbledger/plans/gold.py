"""Jobs that publish weekly reports. The latest-report pointer is always updated last."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbledger.operators import weekly
from kerbledger.operators.weekly import Boundary
from kerbledger.sources.gold import (
    advance_latest,
    publish_latest,
    write_weekly_report,
    write_weekly_reports,
)
from kerbledger.sources.silver import open_silver


def publish_last_week(
    silver: DataFrame, gold: str, run_time: datetime, boundary: Boundary
) -> str:
    """Publish the previous week's report, update the pointer and return the folder name."""
    summary_df = weekly.summarize_by_park(
        weekly.filter_previous_week(silver, run_time, boundary)
    )
    folder_name = write_weekly_report(
        summary_df, gold, weekly.week_bounds(run_time).last_monday
    )
    publish_latest(silver.sparkSession, gold, folder_name)
    return folder_name


def silver_to_gold(
    spark: SparkSession,
    silver: str,
    gold: str,
    run_time: datetime,
    boundary: Boundary = Boundary.RUN_TIME,
    layout: str = "csv",
) -> str:
    """Run `publish_last_week` on a stored Silver folder. This is the scheduled Monday job."""
    return publish_last_week(
        open_silver(spark, silver, layout), gold, run_time, boundary
    )


def backfill_weekly_reports(
    silver: DataFrame, gold: str, run_time: datetime
) -> list[date]:
    """Publish all complete, non-empty weeks in a single scan and return their start dates.

    Each week's file is fully overwritten, so a rerun creates no duplicates.
    """
    current_week_start = weekly.week_bounds(run_time).this_monday
    complete_weeks_df = weekly.summarize_by_week(silver).filter(
        col("week_start") < current_week_start
    )
    week_starts = write_weekly_reports(complete_weeks_df, gold)
    if week_starts:
        advance_latest(silver.sparkSession, gold, max(week_starts))
    return week_starts

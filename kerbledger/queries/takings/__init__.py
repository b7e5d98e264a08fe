"""Revenue, demand and occupancy queries."""

from pyspark.sql import DataFrame, SparkSession

from kerbledger.analytics import demand, occupancy, revenue
from kerbledger.queries.workspace import load_stored_silver
from kerbledger.sources.scratch import create_scratch_folder, store


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a park's revenue deviates sharply from its baseline for that weekday."""
    return revenue.daily_revenue_anomalies(load_stored_silver(spark, data_dir))


def park_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per park with rolling 7-day and month-to-date totals."""
    return revenue.park_daily_trend(load_stored_silver(spark, data_dir))


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank parks by weekly revenue and compare each with the previous week."""
    return revenue.week_over_week(load_stored_silver(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly revenue by park, zone and circuit, with subtotals and a grand total."""
    return revenue.revenue_rollup(load_stored_silver(spark, data_dir))


def top_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terminals by revenue for each park and week."""
    return revenue.top_terminals(load_stored_silver(spark, data_dir))


def terminal_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all terminals by revenue and assign ABC classes."""
    return revenue.terminal_revenue_classes(load_stored_silver(spark, data_dir))


def day_type_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekday and weekend revenue per active terminal for on- and off-street parking."""
    return demand.day_type_demand(load_stored_silver(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by park, day of week and hour."""
    return demand.hourly_demand(load_stored_silver(spark, data_dir))


def stay_length_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parking duration distribution and revenue per hour for each customer class."""
    return demand.stay_length_bands(load_stored_silver(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of ticket price and parking duration per park."""
    return demand.compute_ticket_quantiles(load_stored_silver(spark, data_dir))


def approx_rolling_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day distinct payment and terminal counts per park from stored sketches."""
    sketches_df = demand.build_daily_sketches(load_stored_silver(spark, data_dir))
    return demand.estimate_rolling_distinct_counts(
        store(sketches_df, create_scratch_folder(spark, "sketches"))
    )


def hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paid occupancy per park, zone and clock hour."""
    return occupancy.hourly_occupancy(load_stored_silver(spark, data_dir))


def peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak count of concurrently valid tickets per park and day, and when it occurred."""
    return occupancy.peak_occupancy(load_stored_silver(spark, data_dir))

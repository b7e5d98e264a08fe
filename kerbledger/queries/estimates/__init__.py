"""Model queries. Predictive models train on data before a cutoff and are evaluated on the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbledger.models import (
    amounts,
    forecast,
    full_period,
    payment_method,
    price_response,
    site_kinds,
    tariffs,
    unusual,
)
from kerbledger.queries.workspace import load_stored_silver

# Start of the last week in the sample tables; pass `cutoff` to override.
CUTOFF_DATE = date(2024, 1, 29)


def fit_zone_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective hourly rate per park, zone and customer class."""
    return tariffs.fit_zone_tariffs(load_stored_silver(spark, data_dir))


def detect_tariff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the most likely date and size of a tariff change for each park and zone."""
    return tariffs.detect_tariff_changes(load_stored_silver(spark, data_dir))


def estimate_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand and revenue changes between parks with and without a tariff increase."""
    return price_response.estimate_price_response(load_stored_silver(spark, data_dir))


def terminal_full_period_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each terminal's sales had it been in service on all of its park's active days."""
    return full_period.estimate_full_period_demand(load_stored_silver(spark, data_dir))


def cluster_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster terminals into four site types by their hourly payment profile."""
    return site_kinds.cluster_terminals(load_stored_silver(spark, data_dir))


def score_unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all payments by anomaly score relative to their terminal."""
    return unusual.score_unusual_transactions(load_stored_silver(spark, data_dir))


def forecast_park_revenue(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Return forecast and actual revenue per park for the week starting at `cutoff`."""
    return forecast.forecast_park_revenue(load_stored_silver(spark, data_dir), cutoff)


def impute_missing_amounts(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Impute missing payment amounts and predict amounts for all payments from `cutoff` onward."""
    return amounts.impute_missing_amounts(load_stored_silver(spark, data_dir), cutoff)


def predict_payment_method(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Predict card probability for unlabelled payments and labelled ones from `cutoff` onward."""
    return payment_method.predict_payment_method(
        load_stored_silver(spark, data_dir), cutoff
    )

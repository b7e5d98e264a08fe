"""Data quality reports: diagnostics for failed data tests, profiling and batch drift detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    hour,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log,
    lower,
    min_by,
    struct,
    trim,
    when,
)

from kerbledger.functions.money import cents_to_euros
from kerbledger.functions.numbers import null_to_zero, integer_divide
from kerbledger.functions.parking import normalize_payment, stable_park_code, town_name
from kerbledger.functions.sketches import distinct_estimate, distinct_sketch
from kerbledger.functions.text import (
    blank_to_null,
    first_matching_name,
    concat_matching_names,
)
from kerbledger.functions.times import parse_meter_time
from kerbledger.operators.marts import TERMINAL_ATTRIBUTES
from kerbledger.operators.payments import (
    all_rows,
    count_transactions,
    payments,
    sum_revenue,
)
from kerbledger.operators.standardize import MEASURE_PARSERS, cast_measures
from kerbledger.schemas import PAYMENT_ID_COLUMNS, PAYMENT_METHODS
from kerbledger.sources.scratch import truncate_lineage

_TIME_COLUMNS = ("end_date", "server_date", "meter_date")
_COLUMN_PARSERS = MEASURE_PARSERS | dict.fromkeys(_TIME_COLUMNS, parse_meter_time)
_MAX_AMOUNT_BIN = 20


def null_test_failures(silver: DataFrame) -> DataFrame:
    """Return one row per staged payment and failed not-null test, with the raw timestamp strings."""
    tested_columns = {"terminal_timestamp": "paid_at", "amount": "cents"}
    null_columns = array(
        *(
            when(isnull(parsed_column), name)
            for name, parsed_column in tested_columns.items()
        )
    )
    raw_timestamps = (
        blank_to_null(col(name)).alias(name)
        for name in ("server_time", "terminal_date")
    )
    return (
        payments(silver)
        .select(
            explode(null_columns).alias("column_name"),
            *PAYMENT_ID_COLUMNS,
            *raw_timestamps,
        )
        .filter(col("column_name").isNotNull())
    )


def duplicate_system_ids(silver: DataFrame) -> DataFrame:
    """Find system ids that appear on multiple rows and classify each duplicate by `kind`.

    A `collision` spans terminals or timestamps and so covers distinct payments, a `changed` id has
    multiple amounts, and a `copy` is the same payment resent.
    """
    per_terminal_df = (
        payments(silver)
        .groupBy(*PAYMENT_ID_COLUMNS)
        .agg(
            count("*").alias("rows"),
            F.min("paid_at").alias("earliest"),
            F.max("paid_at").alias("latest"),
            F.min("cents").alias("smallest"),
            F.max("cents").alias("largest"),
            F.sum("cents").alias("cents"),
        )
    )
    duplicate_kind = (
        when((count("*") > 1) | (F.min("earliest") < F.max("latest")), "collision")
        .when(F.min("smallest") < F.max("largest"), "changed")
        .otherwise("copy")
    )
    return (
        per_terminal_df.groupBy("system_id")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("terminals"),
            duplicate_kind.alias("kind"),
            cents_to_euros(F.sum("cents")).alias("total_amount"),
            cents_to_euros(F.max("largest")).alias("largest_amount"),
        )
        .filter(col("row_count") > 1)
    )


def find_dimension_conflicts(
    dim_parks: DataFrame, dim_terminals: DataFrame
) -> DataFrame:
    """Find duplicate dimension keys and the attributes that differ between their rows.

    An attribute is `conflicting` if it has multiple non-null values, and `incomplete` if it is null
    in some rows but not all.
    """

    def summarize_conflicts(model_name, dim_df, key_column, attributes):
        conflict_checks = {name: F.min(name) < F.max(name) for name in attributes}
        partial_null_checks = {
            name: count(name).between(1, count("*") - 1) for name in attributes
        }
        return dim_df.groupBy(
            lit(model_name).alias("model"),
            dim_df[key_column].cast("string").alias("key"),
        ).agg(
            count("*").alias("row_count"),
            concat_matching_names(conflict_checks).alias("conflicting"),
            concat_matching_names(partial_null_checks).alias("incomplete"),
        )

    parks_df = summarize_conflicts("dim_parks", dim_parks, "park_id", ["park_name"])
    terminals_df = summarize_conflicts(
        "dim_terminals", dim_terminals, "terminal_pk", TERMINAL_ATTRIBUTES
    )
    return parks_df.unionByName(terminals_df).filter(col("row_count") > 1)


def park_name_variants(silver: DataFrame) -> DataFrame:
    """List variants of each park's most frequent name, with the type of difference and their revenue.

    Weekly reports group by exact name, so each variant's revenue is reported on a separate row.
    Names that differ in `unicode_form` look identical, e.g. precomposed versus combining accents.
    """
    park_name = col("park")
    canonical_name = col("usual_name")
    name_totals_df = truncate_lineage(
        all_rows(silver)
        .filter(isnotnull("park_code"))
        .groupBy("park_code", "park")
        .agg(count_transactions(), sum_revenue())
    )
    frequency_order = when(
        park_name.isNotNull(), struct(-col("transactions"), park_name)
    )
    canonical_df = name_totals_df.groupBy("park_code").agg(
        min_by(park_name, frequency_order).alias("usual_name")
    )
    difference = first_matching_name(
        {
            "missing": park_name.isNull(),
            "spacing": trim(park_name) == trim(canonical_name),
            "case": lower(trim(park_name)) == lower(trim(canonical_name)),
            "unicode_form": collate(park_name, "UNICODE")
            == collate(canonical_name, "UNICODE"),
            "spelling": lit(True),
        }
    )
    return (
        name_totals_df.join(canonical_df, "park_code")
        .filter(~park_name.eqNullSafe(canonical_name))
        .select(
            "park_code",
            park_name,
            canonical_name,
            difference.alias("difference"),
            "transactions",
            "revenue",
        )
    )


def unaccepted_payment_methods(silver: DataFrame) -> DataFrame:
    """Summarize payment methods other than Coins and Card, which the coin and card totals omit."""
    return (
        payments(silver)
        .filter(~col("payment_mean").isin(*PAYMENT_METHODS))
        .groupBy("payment_mean")
        .agg(
            count_transactions(),
            count_distinct("park_code").alias("parks"),
            cents_to_euros(F.sum("cents")).alias("revenue"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )


def derive_stable_park_codes(bronze: DataFrame) -> DataFrame:
    """Return each town's name-derived code, the number of towns sharing it, and its recorded code."""
    return (
        cast_measures(bronze.select("park_name", "park_code"))
        .groupBy("park_name")
        .agg(F.min("park_code").alias("recorded_code"), count_transactions())
        .groupBy(town_name(col("park_name")).alias("town"))
        .agg(
            F.min("recorded_code").alias("recorded_code"),
            F.sum("transactions").alias("rows"),
        )
        .filter(col("town").isNotNull())
        .withColumn("stable_code", stable_park_code(col("town")))
        .select(
            "town",
            "stable_code",
            count("*").over(Window.partitionBy("stable_code")).alias("towns_sharing"),
            "recorded_code",
            col("rows").alias("transactions"),
        )
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile each raw column: missing and unparseable values, max length and approximate cardinality.

    Runs in a single pass with a fixed-size sketch per column; no input rows are shuffled.
    """

    def build_column_profile(name, is_string):
        value = blank_to_null(col(name)) if is_string else col(name)
        # Sketch strings as binary to avoid decoding every value.
        sketch = distinct_sketch(value.cast("binary") if is_string else value)
        parser = _COLUMN_PARSERS.get(name)
        is_unparseable = (
            value.isNotNull() & parser(value).isNull() if parser else lit(False)
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("missing"),
            count_if(is_unparseable).alias("unreadable"),
            F.max(length(value.cast("string"))).alias("max_length"),
            null_to_zero(distinct_estimate(sketch)).alias("distinct_estimate"),
        )

    profiles = array(
        *(
            build_column_profile(name, dtype == "string")
            for name, dtype in bronze.dtypes
        )
    )
    return bronze.agg(profiles.alias("profiles")).select(inline("profiles"))


def _bin_drift_features(silver: DataFrame, is_new: bool) -> DataFrame:
    method = normalize_payment(col("payment_mean"))
    cents = col("cents")
    amount_bin = greatest(
        lit(0), least(lit(_MAX_AMOUNT_BIN), integer_divide(cents, 100))
    )
    return payments(silver).select(
        "park_code",
        lit(is_new).alias("is_new"),
        null_to_zero(array_position(lit(list(PAYMENT_METHODS)), method)).alias(
            "method"
        ),
        hour("paid_at").cast("bigint").alias("hour"),
        when(cents.isNotNull(), amount_bin).alias("amount"),
    )


def compute_batch_drift(baseline_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) between two Silver datasets per park and feature.

    The features are payment method, hour and amount in whole euros. Additive smoothing adds 0.5 to
    every observed bin in both datasets to avoid zero proportions. Values above about 0.25 are
    commonly interpreted as significant drift.
    """
    features = ["method", "hour", "amount"]
    bin_counts_df = (
        _bin_drift_features(baseline_df, is_new=False)
        .unionByName(_bin_drift_features(batch_df, is_new=True))
        .groupBy("park_code", *features)
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
        .unpivot(["park_code", "old", "new"], features, "feature", "bin")
        .groupBy("park_code", "feature", "bin")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    feature_window = Window.partitionBy("park_code", "feature")
    smoothed_shares = {
        f"{count_column}_share": (col(count_column) + 0.5)
        / F.sum(col(count_column) + 0.5).over(feature_window)
        for count_column in ("old", "new")
    }
    old_share = col("old_share")
    new_share = col("new_share")
    return (
        bin_counts_df.withColumns(smoothed_shares)
        .groupBy("park_code", "feature")
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            F.sum((new_share - old_share) * log(new_share / old_share)).alias(
                "stability_index"
            ),
        )
        .filter((col("old_rows") > 0) & (col("new_rows") > 0))
    )

"""Clean and deduplicate Silver so that all declared star schema data tests pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
)

from kerbledger.functions.text import any_of, blank_to_null, first_matching_name
from kerbledger.operators.large_groups import join_lookup_table
from kerbledger.operators.payments import all_rows
from kerbledger.schemas import (
    PAYMENT_ID_COLUMNS,
    PAYMENT_METHODS,
    SILVER_SCHEMA,
    TERMINAL_ID_COLUMNS,
)
from kerbledger.sources.scratch import truncate_lineage

UNKNOWN = "unknown"
SITE_COLUMNS = ("terminal_description", "address", "zone_desc", "circuit_desc")

_VERSION_ORDER = (
    "received_at",
    "cents",
    "paid_at",
    *TERMINAL_ID_COLUMNS,
    "payment_mean",
)


def _compute_column_modes(
    df: DataFrame, keys: list[str], columns: tuple[str, ...]
) -> DataFrame:
    """Return the row count (`rows`) and column modes per key. Ties go to the smallest value."""
    exploded_values = posexplode(array(*(blank_to_null(col(name)) for name in columns)))
    unpivoted_df = df.select(*keys, exploded_values.alias("place", "value"))
    value_counts = unpivoted_df.groupBy(*unpivoted_df.columns).count()

    def compute_mode(column_index):
        is_candidate = (col("place") == column_index) & isnotnull("value")
        most_frequent = F.min(when(is_candidate, struct(-col("count"), "value")))
        return coalesce(most_frequent["value"], lit(UNKNOWN)).alias(
            columns[column_index]
        )

    row_count = (F.sum("count") / len(columns)).alias("rows")
    return truncate_lineage(
        value_counts.groupBy(*keys).agg(
            row_count, *map(compute_mode, range(len(columns)))
        )
    )


def split_clean_rows(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split Silver into clean rows and unmodified rejected rows with a rejection `reason`.

    A valid row has all three ids, a payment time, an amount and a known or null payment method.
    Valid rows are deduplicated by system id, keeping the last one received by the server. The park
    name and site columns are replaced with their modes among the valid rows of the park and the
    terminal respectively, so that each park has one name and each terminal has one site.
    """
    reason = first_matching_name(
        {
            "missing_id": any_of(map(isnull, PAYMENT_ID_COLUMNS)),
            "bad_time": isnull("paid_at"),
            "bad_amount": isnull("cents"),
            "unknown_method": ~col("payment_mean").isin(*PAYMENT_METHODS),
        }
    )
    checked_df = all_rows(silver.withColumn("row", struct(*SILVER_SCHEMA))).withColumn(
        "reason", reason
    )
    valid_df = checked_df.filter(isnull("reason"))
    latest_df = valid_df.groupBy("system_id").agg(
        F.max(struct(*_VERSION_ORDER, "row"))["row"].alias("row"),
        count("*").alias("rows"),
    )
    latest_df = truncate_lineage(latest_df.select("row.*", "rows"))
    valid_df = valid_df.select("row.*")

    latest_duplicates = latest_df.filter("rows > 1")
    all_duplicates = join_lookup_table(
        valid_df,
        latest_duplicates.select("system_id", "rows"),
        ["system_id"],
        frequency="rows",
    )
    superseded_df = all_duplicates.select(*SILVER_SCHEMA).exceptAll(
        latest_duplicates.select(*SILVER_SCHEMA)
    )
    invalid_df = checked_df.filter(isnotnull("reason")).select("row.*", "reason")

    clean_df = latest_df.drop("rows")
    for keys, columns in (
        (["park_code"], ("park",)),
        (list(TERMINAL_ID_COLUMNS), SITE_COLUMNS),
    ):
        row_bytes = 96 + octet_length(concat(*columns))
        modes_df = _compute_column_modes(valid_df, keys, columns)
        clean_df = join_lookup_table(
            clean_df.drop(*columns),
            modes_df,
            keys,
            row_bytes=row_bytes,
            frequency="rows",
        )
    return clean_df.select(*SILVER_SCHEMA), invalid_df.union(
        superseded_df.withColumn("reason", lit("repeated_id"))
    )

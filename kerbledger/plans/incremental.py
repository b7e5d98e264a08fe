"""Jobs that incrementally merge a delivery into stored tables.

Each job rewrites only the affected partitions and commits them atomically, so an interrupted run
leaves either the old or the new table. Reruns are idempotent.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from kerbledger.functions.parking import park_bucket
from kerbledger.functions.times import timestamp_ntz_literal
from kerbledger.operators import marts, versions
from kerbledger.operators.faults import MERGE_RULES, split_valid_and_invalid_rows
from kerbledger.operators.staging import stage_transactions
from kerbledger.operators.terminals import TERMINAL_KEY, current_terminals
from kerbledger.plans.silver import delivery_folder
from kerbledger.plans.together import run_concurrently
from kerbledger.schemas import SILVER_SCHEMA
from kerbledger.sources import files
from kerbledger.sources.scratch import truncate_lineage, store
from kerbledger.sources.silver import DAY_COLUMN, silver_store, with_partition_date
from kerbledger.sources.snapshots import SnapshotTable

# Above this threshold, changed IDs are not broadcast, so the affected partitions are shuffled.
FEW_CHANGES = 1_000_000
TERMINAL_BUCKETS = 16


def init_silver_store(silver: DataFrame, path: str) -> None:
    """Create a `silver_store` with its initial data."""
    silver_store(silver.sparkSession, path).create(
        with_partition_date(silver.select(*SILVER_SCHEMA))
    )


def merge_into_silver(
    bronze_df: DataFrame, delivery: str, path: str, rejects_path: str
) -> DataFrame:
    """Upsert a delivery of corrections and late-arriving payments and return the upserted rows.

    Rows with a missing ID or an invalid value go to `rejects_path` with their reasons. Only date
    partitions that gain or lose a row are rewritten, and only large change sets shuffle them.
    """
    spark = bronze_df.sparkSession
    table = silver_store(spark, path)
    existing_df = table.read()
    valid_df, invalid_df = split_valid_and_invalid_rows(bronze_df, MERGE_RULES)
    changes_df, _ = run_concurrently(
        spark,
        lambda: truncate_lineage(versions.compute_merge_changes(existing_df, valid_df)),
        lambda: store(invalid_df, delivery_folder(rejects_path, delivery)),
    )
    upserts_df = with_partition_date(changes_df.select(*SILVER_SCHEMA))
    old_partitions_df = changes_df.select(explode("stored_days"))
    if affected_days := table.partitions_of(
        upserts_df.select(DAY_COLUMN).union(old_partitions_df)
    ):
        unchanged_df = versions.get_unchanged_rows(
            table.read(affected_days), changes_df
        )
        table.replace(
            upserts_df.unionByName(unchanged_df),
            affected_days,
            rebalance=changes_df.count() > FEW_CHANGES,
        )
    return changes_df


def park_fact_store(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the daily park fact table, with sums for its averages and each day's `last_delivery`."""
    return SnapshotTable(spark, path, DAY_COLUMN)


def refresh_park_facts(silver: DataFrame, delivery: str, path: str) -> bool:
    """Add a delivery's payments to the park fact table without rescanning earlier payments.

    The delivery name is committed with its partitions. Returns False if it was already applied.
    """
    table = park_fact_store(silver.sparkSession, path)
    if table.has_applied(delivery):
        return False
    totals_df = marts.aggregate_totals(
        marts.filter_valid_event_time(stage_transactions(silver)), marts.PARK_GRAIN
    )
    if table.exists():
        incoming_df = truncate_lineage(totals_df)
        existing_df = table.read(table.partitions_of(incoming_df)).select(
            *incoming_df.columns
        )
        totals_df = marts.aggregate_totals(
            existing_df.unionByName(incoming_df), marts.PARK_GRAIN
        )
    facts_df = totals_df.withColumns(
        {**marts.revenue_measures(), "last_delivery": lit(delivery)}
    )
    table.replace(facts_df, source=delivery)
    return True


def terminal_store(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the terminal table, bucketed by park so a town's delivery rewrites few partitions."""
    return SnapshotTable(spark, path, "bucket")


def _with_bucket(terminals_df: DataFrame, path: str) -> DataFrame:
    num_buckets = int(files.read_text(terminals_df.sparkSession, f"{path}/buckets"))
    bucket_col = park_bucket(col("park_id"), num_buckets).alias("bucket")
    return terminals_df.select(
        *TERMINAL_KEY, *marts.TERMINAL_ATTRIBUTES, "load_timestamp", bucket_col
    )


def init_terminal_store(
    known_terminals: DataFrame, path: str, buckets: int = TERMINAL_BUCKETS
) -> None:
    """Create a `terminal_store` with its initial data. The bucket count is fixed at creation."""
    table = terminal_store(known_terminals.sparkSession, path)
    if not table.exists():
        files.write_text(table.spark, f"{path}/buckets", str(buckets))
    table.create(_with_bucket(known_terminals, path))


def upsert_terminals(silver: DataFrame, path: str, loaded_at: datetime) -> DataFrame:
    """Upsert terminals, keeping one current row per terminal, and return each with its action.

    Unchanged rows keep their load timestamp.
    """
    table = terminal_store(silver.sparkSession, path)
    current_df = truncate_lineage(current_terminals(table.read(), silver))
    is_changed = col("action").isin("inserted", "updated")
    load_time = when(is_changed, timestamp_ntz_literal(loaded_at)).otherwise(
        col("listed_at")
    )
    timestamped_df = current_df.withColumn("load_timestamp", load_time)
    affected_df = timestamped_df.filter(is_changed | (col("listings") > 1))
    if affected_buckets := table.partitions_of(_with_bucket(affected_df, path)):
        table.replace(
            _with_bucket(timestamped_df, path).filter(
                col("bucket").isin(affected_buckets)
            )
        )
    return current_df.drop("listed_at", "listings")

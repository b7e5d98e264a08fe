"""Table maintenance queries that handle duplicates, corrections and late-arriving rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nanvl

from kerbledger.analytics import finance
from kerbledger.functions.money import (
    cast_decimals_to_doubles,
    cents_to_euros,
    to_cents,
)
from kerbledger.functions.numbers import sum_or_zero
from kerbledger.operators import faults, marts, terminals, versions
from kerbledger.operators.payments import all_rows
from kerbledger.operators.standardize import standardize
from kerbledger.plans import compaction, incremental, silver
from kerbledger.plans.corrections import CorrectionRun
from kerbledger.queries.reports import BACKFILL_TIME
from kerbledger.queries.workspace import silver_as_csv, load_stored_silver
from kerbledger.schemas import PAYMENT_ID_COLUMNS
from kerbledger.sources.scratch import truncate_lineage, create_scratch_folder, store
from kerbledger.sources.silver import DAY_COLUMN, read_silver_by_day, silver_store
from kerbledger.sources.tables import load_table, table_path

DELIVERY_LOAD_TIME = datetime(2024, 3, 11, 8)


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each payment to Silver and return it with duplicate totals."""
    source_dir = table_path(data_dir, "silver_transactions")
    return silver.dedupe_silver(
        spark, source_dir, create_scratch_folder(spark, "deduped"), "parquet"
    )


def merge_resent_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the resent batch into Silver and return each row marked kept, updated or inserted."""
    work_dir = create_scratch_folder(spark, "merge")
    resent_df = load_table(spark, data_dir, "resent_exports")
    path = f"{work_dir}/silver"
    incremental.init_silver_store(load_stored_silver(spark, data_dir), path)
    changes_df = incremental.merge_into_silver(
        resent_df, "resent_exports", path, f"{work_dir}/refused"
    )
    merged_df = versions.with_merge_actions(
        silver_store(spark, path).read(), changes_df
    )
    return all_rows(merged_df).select(
        *PAYMENT_ID_COLUMNS,
        col("received_at").alias("server_timestamp"),
        nanvl("amount", lit(None)).alias("amount"),
        "payment_mean",
        "action",
    )


def weekly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows that the resent batch would affect, without applying the merge."""
    silver_df = load_stored_silver(spark, data_dir)
    resent_df = load_table(spark, data_dir, "resent_exports")
    valid_df, _ = faults.split_valid_and_invalid_rows(resent_df, faults.MERGE_RULES)
    changes_df = truncate_lineage(versions.compute_merge_changes(silver_df, valid_df))
    return finance.compute_weekly_restatements(
        changes_df, versions.get_replaced_rows(silver_df, changes_df)
    )


def correction_run(
    spark: SparkSession, data_dir: str, run_time: datetime = BACKFILL_TIME
) -> DataFrame:
    """Compare daily fact and weekly report totals before and after applying the resent batch."""
    run = CorrectionRun(spark, create_scratch_folder(spark, "corrections"), run_time)
    run.start(load_stored_silver(spark, data_dir))
    before_df = truncate_lineage(run.figures().withColumn("moment", lit("before")))
    run.apply(load_table(spark, data_dir, "resent_exports"), "resent_exports")
    agg_exprs = (
        sum_or_zero(measure, col("moment") == snapshot).alias(f"{measure}_{snapshot}")
        for measure in ("rows", "transactions", "revenue")
        for snapshot in ("before", "after")
    )
    snapshots_df = before_df.union(run.figures().withColumn("moment", lit("after")))
    return snapshots_df.groupBy("output_name", "period_start").agg(*agg_exprs)


def refresh_park_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the daily park fact table with the new batch and flag rewritten days."""
    path = create_scratch_folder(spark, "park_facts")
    batch_name = "meter_exports"
    incremental.refresh_park_facts(
        load_stored_silver(spark, data_dir), "silver_transactions", path
    )
    batch_df = standardize(load_table(spark, data_dir, batch_name))
    incremental.refresh_park_facts(batch_df, batch_name, path)
    is_refreshed = (col("last_delivery") == batch_name).alias("refreshed")
    facts_df = cast_decimals_to_doubles(incremental.park_fact_store(spark, path).read())
    return facts_df.select(*marts.PARK_GRAIN, *marts.revenue_measures(), is_refreshed)


def upsert_known_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new batch into the terminal table and return each terminal with its action."""
    path = create_scratch_folder(spark, "terminals")
    incremental.init_terminal_store(
        load_table(spark, data_dir, "known_terminals"), path
    )
    batch_df = standardize(load_table(spark, data_dir, "meter_exports"))
    return incremental.upsert_terminals(batch_df, path, DELIVERY_LOAD_TIME)


def terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each terminal's address, zone and circuit."""
    history_df = terminals.terminal_history(load_stored_silver(spark, data_dir))
    return store(history_df, create_scratch_folder(spark, "terminal_history"))


def fill_missing_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments missing an address, zone or circuit, filled by a point-in-time lookup."""
    history_df = terminal_history(spark, data_dir)
    return terminals.fill_missing_sites(load_stored_silver(spark, data_dir), history_df)


def partition_silver_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert Silver CSV to a table partitioned by day and return per-partition statistics."""
    output_dir = create_scratch_folder(spark, "by_day")
    with silver_as_csv(spark, data_dir) as source_dir:
        silver.partition_silver_by_day(spark, source_dir, output_dir)
    partitioned_df = read_silver_by_day(spark, output_dir).withColumnRenamed(
        DAY_COLUMN, "folder"
    )
    return (
        all_rows(partitioned_df)
        .groupBy(col("folder").alias(DAY_COLUMN))
        .agg(
            count("*").alias("row_count"),
            count_distinct("park_code").alias("parks"),
            cents_to_euros(F.sum("cents")).alias("revenue"),
            F.max("received_at").alias("last_arrival"),
        )
    )


def compact_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Silver and return each day's before/after file counts, final row count and revenue."""
    path = create_scratch_folder(spark, "compaction")
    compaction.write_silver_by_delivery(load_stored_silver(spark, data_dir), path)
    before_df = truncate_lineage(
        compaction.count_stored_files(spark, path).toDF(DAY_COLUMN, "files_before")
    )
    compaction.compact_silver(spark, path)
    after_df = compaction.count_stored_files(spark, path).toDF(
        DAY_COLUMN, "files_after"
    )
    compacted_df = (
        silver_store(spark, path)
        .read()
        .select(DAY_COLUMN, "amount", lit(1).alias("row_count"))
    )
    count_exprs = (
        F.sum(name).alias(name) for name in ("files_before", "files_after", "row_count")
    )
    return (
        compacted_df.unionByName(before_df, allowMissingColumns=True)
        .unionByName(after_df, allowMissingColumns=True)
        .groupBy(DAY_COLUMN)
        .agg(
            *count_exprs,
            cents_to_euros(F.sum(to_cents(col("amount")))).alias("revenue"),
        )
        .withColumn("rewritten", col("files_after") < col("files_before"))
    )

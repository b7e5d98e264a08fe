"""Record linkage for payments re-entered under new system ids and bank references."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from kerbledger.operators.components import connected_components
from kerbledger.operators.large_groups import join_skewed_keys
from kerbledger.operators.payments import payments
from kerbledger.sources.scratch import truncate_lineage

RECORD_KEY = ["park_code", "system_id"]


def _build_edges(payments_df: DataFrame) -> DataFrame:
    """Build an edge from each record to the smallest id with the same bank reference or ticket.

    This yields the same connected components as linking all pairs, with at most two edges per row.
    """
    raw_timestamp = col("terminal_date")
    separator = lit(" ")
    ticket_key = concat(
        lit("t"), "terminal_code", separator, "printed_id", separator, raw_timestamp
    )
    match_keys = array(
        concat(lit("b"), "banking_id"), when(isnotnull("paid_at"), ticket_key)
    )
    match_keys_df = payments_df.select(
        *RECORD_KEY, explode(match_keys).alias("trace")
    ).filter(isnotnull("trace"))
    shared_keys_df = truncate_lineage(
        match_keys_df.groupBy("park_code", "trace")
        .agg(
            F.min("system_id").alias("low"),
            F.max("system_id").alias("highest"),
            count("*").alias("rows"),
        )
        .filter(col("low") < col("highest"))
        .drop("highest")
    )
    return (
        join_skewed_keys(match_keys_df, shared_keys_df, ["park_code", "trace"], "rows")
        .filter(col("low") < col("system_id"))
        .select("park_code", col("system_id").alias("high"), "low")
        .distinct()
    )


def link_payment_records(silver: DataFrame) -> DataFrame:
    """Return each park and system id with the smallest id and the size of its linked group.

    Records within a park are linked if they share a bank reference, or a terminal, ticket number
    and timestamp. Links are transitive, so each group is a connected component.
    """
    payments_df = payments(silver)
    members_df = connected_components(_build_edges(payments_df), "park_code").toDF(
        *RECORD_KEY, "group_id"
    )
    group_sizes_df = truncate_lineage(
        members_df.groupBy("park_code", "group_id").agg(
            (count("*") + 1).alias("group_size")
        )
    )
    roots_df = group_sizes_df.withColumn("system_id", col("group_id"))
    groups_df = group_sizes_df.withColumn("rows", col("group_size"))
    linked_df = join_skewed_keys(
        members_df, groups_df, ["park_code", "group_id"], "rows"
    )
    # Union the linked records so that one shuffle both deduplicates records and assigns their groups.
    return (
        payments_df.select(*RECORD_KEY)
        .unionByName(linked_df, allowMissingColumns=True)
        .unionByName(roots_df)
        .groupBy(*RECORD_KEY)
        .agg(
            coalesce(F.max("group_id"), "system_id").alias("group_id"),
            coalesce(F.max("group_size"), lit(1)).alias("group_size"),
        )
    )

"""Deduplication and upsert logic for payments, keyed by system ID, park code and terminal code.

The retained version is the maximum of a struct of the ordering columns followed by the row data.
Nulls rank lowest in each field, the result is independent of input order, and partial aggregation
keeps one candidate per payment in each task regardless of the number of duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    struct,
    when,
)

from kerbledger.functions.money import cents_to_euros
from kerbledger.functions.numbers import null_to_zero, sum_or_zero
from kerbledger.functions.times import parse_meter_time
from kerbledger.operators.large_groups import join_lookup_table
from kerbledger.operators.payments import payments
from kerbledger.schemas import PAYMENT_ID_COLUMNS, SILVER_SCHEMA
from kerbledger.sources.scratch import truncate_lineage

_DEDUPE_ORDER = ("received_at", "cents", "paid_at", "payment_mean")
_MERGE_ORDER = ("received_at", "amount", "payment_mean")

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def aggregate_payment_versions(
    silver: DataFrame, order_by: tuple[str, ...] = _DEDUPE_ORDER
) -> DataFrame:
    """Compute each payment's retained version (`kept`), `copies` and `all_cents` in one shuffle."""
    details = struct(
        *(name for name in SILVER_SCHEMA if name not in PAYMENT_ID_COLUMNS)
    )
    return (
        payments(silver.withColumn("details", details))
        .groupBy(*PAYMENT_ID_COLUMNS)
        .agg(
            F.max(struct(*order_by, "details")).alias("kept"),
            count("*").alias("copies"),
            sum_or_zero("cents").alias("all_cents"),
        )
    )


def select_retained_rows(versions: DataFrame) -> DataFrame:
    """Extract the Silver rows retained by `aggregate_payment_versions`."""
    return versions.select(*PAYMENT_ID_COLUMNS, "kept.details.*").select(*SILVER_SCHEMA)


def get_latest_versions(silver: DataFrame) -> DataFrame:
    """Deduplicate payments, returning the full, unmodified row of each latest version.

    Versions are ranked by server timestamp, then amount, terminal timestamp and payment method,
    all descending.
    """
    return select_retained_rows(aggregate_payment_versions(silver))


def build_dedupe_report(versions: DataFrame) -> DataFrame:
    """Report retained values, row counts and dropped amounts from `aggregate_payment_versions`."""
    return versions.select(
        *PAYMENT_ID_COLUMNS,
        col("kept.received_at").alias("server_timestamp"),
        col("kept.paid_at").alias("terminal_timestamp"),
        cents_to_euros("kept.cents").alias("amount"),
        "kept.payment_mean",
        "copies",
        cents_to_euros(col("all_cents") - null_to_zero("kept.cents")).alias(
            "dropped_amount"
        ),
    )


def _received_at() -> Column:
    return parse_meter_time(col("server_time"))


def compute_merge_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the source rows to upsert into Silver, at most one per payment, with their `action`.

    The source is deduplicated by server timestamp, then amount and payment method, all descending.
    The retained row is an insert if the payment is not in the target, or an update if its server
    timestamp is later than that of every matching target row. `stored_days` lists the transaction
    dates of those target rows.

    The target is filtered with a broadcast semi-join on the source IDs, so shuffle size scales with
    the delivery rather than the full history, unless there are too many IDs to broadcast.
    """
    deduplicated = truncate_lineage(
        select_retained_rows(aggregate_payment_versions(source, _MERGE_ORDER))
    )
    existing = (
        payments(_join_on_payment_ids(target, deduplicated, "left_semi"))
        .groupBy(*PAYMENT_ID_COLUMNS)
        .agg(
            F.max("received_at").alias("stored_at"),
            collect_set(struct("transaction_date")).alias("stored_days"),
        )
    )
    is_newer = coalesce(_received_at() > col("stored_at"), _received_at().isNotNull())
    action = (
        when(isnull("stored_days"), INSERTED).when(is_newer, UPDATED).alias("action")
    )
    stored_days = col("stored_days.transaction_date").alias("stored_days")
    joined = deduplicated.join(existing, list(PAYMENT_ID_COLUMNS), "left")
    return joined.select(*SILVER_SCHEMA, action, stored_days).filter(
        col("action").isNotNull()
    )


def _join_on_payment_ids(target: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    return join_lookup_table(
        target, lookup.select(*PAYMENT_ID_COLUMNS), list(PAYMENT_ID_COLUMNS), how
    )


def get_replaced_rows(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the target rows replaced by updates in `changes`."""
    return _join_on_payment_ids(
        target, changes.filter(col("action") == UPDATED), "left_semi"
    )


def get_unchanged_rows(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return target rows unaffected by `changes`, including duplicates and rows with missing IDs."""
    return _join_on_payment_ids(
        target, changes.filter(col("action") == UPDATED), "left_anti"
    )


def with_merge_actions(merged: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the merge `action` to each merged Silver row, defaulting to `kept`."""
    actions = changes.select(*PAYMENT_ID_COLUMNS, "action")
    return merged.join(actions, list(PAYMENT_ID_COLUMNS), "left").fillna(
        {"action": KEPT}
    )

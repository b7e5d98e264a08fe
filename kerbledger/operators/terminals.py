"""Terminal reference data: the current snapshot and each terminal's site history (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from kerbledger.functions.text import blank_to_null, concat_matching_names
from kerbledger.operators.data_tests import find_orphan_rows
from kerbledger.operators.marts import TERMINAL_ATTRIBUTES, with_terminal_key
from kerbledger.operators.payments import count_transactions, dated_payments
from kerbledger.operators.staging import stage_transactions
from kerbledger.schemas import PAYMENT_ID_COLUMNS, TERMINAL_ID_COLUMNS
from kerbledger.sources.scratch import truncate_lineage

TERMINAL_KEY = ("park_id", "terminal_id")

_SITE_COLUMNS = ("address", "zone_desc", "circuit_desc")


def _normalize_known_terminals(known_terminals: DataFrame) -> DataFrame:
    return known_terminals.withColumns(
        {name: blank_to_null(col(name)) for name in TERMINAL_ATTRIBUTES}
    )


def orphan_terminals(known_terminals: DataFrame, known_parks: DataFrame) -> DataFrame:
    """Return known terminals whose park is missing from `known_parks`, preserving duplicates."""
    orphans = find_orphan_rows(
        _normalize_known_terminals(known_terminals), known_parks, "park_id", "park_id"
    )
    return with_terminal_key(orphans)


def current_terminals(known_terminals: DataFrame, silver: DataFrame) -> DataFrame:
    """Return one row per terminal found in the reference data or payments, with its merge `action`.

    All four attributes come from the terminal's latest payment, falling back to `known_terminals`.
    Ties are broken by the greatest attribute values. The action is `inserted`, `retained` (known
    but with no dated payments), `unchanged` or `updated`. `listings` is the terminal's row count in
    `known_terminals`, and `listed_at` is the load timestamp of the selected row.
    """
    attributes = struct(*TERMINAL_ATTRIBUTES).alias("attributes")
    # max() over a struct requires a sort, so first reduce payments to sites with a hash aggregation.
    observed = (
        stage_transactions(silver)
        .groupBy(*TERMINAL_KEY, *TERMINAL_ATTRIBUTES)
        .agg(F.max("terminal_timestamp").alias("terminal_timestamp"))
        .filter(isnotnull("terminal_timestamp"))
        .groupBy(*TERMINAL_KEY)
        .agg(F.max(struct("terminal_timestamp", attributes)).alias("seen"))
    )
    existing = (
        _normalize_known_terminals(known_terminals)
        .groupBy(*TERMINAL_KEY)
        .agg(
            F.max(struct(attributes, "load_timestamp")).alias("listed"),
            count("*").alias("listings"),
        )
    )
    attributes_match = col("seen.attributes").eqNullSafe(col("listed.attributes"))
    action = (
        when(col("listed").isNull(), "inserted")
        .when(col("seen").isNull(), "retained")
        .when(attributes_match & (col("listings") == 1), "unchanged")
        .otherwise("updated")
    )
    return (
        observed.join(existing, list(TERMINAL_KEY), "full")
        .withColumn("current", coalesce("seen.attributes", "listed.attributes"))
        .select(
            *TERMINAL_KEY,
            "current.*",
            col("seen.terminal_timestamp").alias("last_seen"),
            action.alias("action"),
            "listings",
            col("listed.load_timestamp").alias("listed_at"),
        )
    )


def terminal_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each terminal's address, zone and circuit.

    A version covers consecutive payment minutes with the same site, using the greatest site value
    in each minute. Versions have no gaps or overlaps; `valid_to` is exclusive and is null for the
    current version. Payments are pre-aggregated to one row per minute, so a terminal's window
    partition is bounded by the time range regardless of its transaction volume.
    """
    per_minute = (
        dated_payments(silver)
        .dropna(subset=_SITE_COLUMNS)
        .groupBy(*TERMINAL_ID_COLUMNS, "paid_at")
        .agg(F.max(struct(*_SITE_COLUMNS)).alias("site"), count_transactions())
    )
    terminal_window = Window.partitionBy(*TERMINAL_ID_COLUMNS).orderBy("paid_at")
    unbounded_window = terminal_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = per_minute.withColumns(
        {
            "continues": lag("site").over(terminal_window).eqNullSafe(col("site")),
            "before": F.sum("transactions").over(terminal_window) - col("transactions"),
            "overall": F.sum("transactions").over(unbounded_window),
        }
    ).filter(~col("continues"))
    cumulative_transactions = coalesce(lead("before").over(terminal_window), "overall")
    return version_starts.select(
        *TERMINAL_ID_COLUMNS,
        row_number().over(terminal_window).alias("version"),
        "site.*",
        col("paid_at").alias("valid_from"),
        lead("paid_at").over(terminal_window).alias("valid_to"),
        (cumulative_transactions - col("before")).alias("transactions"),
    )


def with_site_version(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add `site`, the `terminal_history` version as of each row's `paid_at`, or null if none exists.

    A range join would pair every payment with every version of its terminal. Instead, versions are
    forward-filled over the distinct minutes and attached to the rows with an equi-join.
    """
    join_keys = [*TERMINAL_ID_COLUMNS, "paid_at"]
    version_starts = history.select(
        *TERMINAL_ID_COLUMNS,
        col("valid_from").alias("paid_at"),
        struct("version", *_SITE_COLUMNS).alias("start"),
    )
    site_lookup = truncate_lineage(
        df.select(*join_keys)
        .distinct()
        .unionByName(version_starts, allowMissingColumns=True)
        .withColumn(
            "site",
            F.max("start").over(
                Window.partitionBy(*TERMINAL_ID_COLUMNS).orderBy("paid_at")
            ),
        )
        .filter(isnull("start"))
        .drop("start")
    )
    return df.join(site_lookup, join_keys, "left").select(*df.columns, "site")


def fill_missing_sites(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Return dated payments missing an address, zone or circuit, filled from `terminal_history`.

    `missing` lists the columns that were null and `version` identifies the history version used.
    `version` is null if the payment predates its terminal's first version.
    """
    missing_columns = concat_matching_names(
        {name: isnull(name) for name in _SITE_COLUMNS}
    )
    incomplete = (
        dated_payments(silver)
        .withColumn("missing", missing_columns)
        .filter(isnotnull("missing"))
    )
    return with_site_version(incomplete, history).select(
        *PAYMENT_ID_COLUMNS,
        "paid_at",
        "missing",
        "site.version",
        *(coalesce(name, f"site.{name}").alias(name) for name in _SITE_COLUMNS),
    )

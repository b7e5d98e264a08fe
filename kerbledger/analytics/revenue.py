"""Revenue reports over payments that have all three IDs. Rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    make_date,
    percentile,
    rank,
    row_number,
    sequence,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
    year,
)

from kerbledger.functions.money import cents_to_euros
from kerbledger.functions.numbers import null_to_zero
from kerbledger.operators.large_groups import with_overall_place
from kerbledger.operators.payments import (
    is_card_payment,
    is_coin_payment,
    count_transactions,
    dated_payments,
    payments,
    sum_cents,
    sum_revenue,
)
from kerbledger.schemas import TERMINAL_ID_COLUMNS
from kerbledger.sources.scratch import truncate_lineage

# ABC thresholds, as a percentage of total revenue. A terminal gets the first class whose
# threshold exceeds the cumulative share of all higher-ranked terminals.
REVENUE_CLASSES = {"A": 80, "B": 95}

_DAILY_METRICS = ("transactions", "cents")


def aggregate_daily_park_totals(silver: DataFrame) -> DataFrame:
    """Aggregate `transactions` and `cents` by park and day, omitting days without payments."""
    grouped = dated_payments(silver).groupBy("park_code", "transaction_date")
    return grouped.agg(count_transactions(), sum_cents())


def fill_idle_days(
    daily_df: DataFrame, first: Column | None, last: Column
) -> DataFrame:
    """Zero-fill missing dates from `first` to `last` in `aggregate_daily_park_totals` output.

    If `first` is None, each park starts at its own earliest date. To avoid a calendar join, each
    row is exploded over the dates up to the park's next row, and the generated rows inherit its
    other columns. A bad terminal clock can create a gap of thousands of years, so gaps are split
    and repartitioned by year before they are filled.
    """
    day = col("transaction_date")
    park_window = Window.partitionBy("park_code").orderBy(day)
    is_first_row = lag(day).over(park_window).isNull()
    ranges_df = daily_df.withColumns(
        {
            "from": day if first is None else when(is_first_row, first).otherwise(day),
            "until": coalesce(date_sub(lead(day).over(park_window), 1), last),
        }
    )
    yearly_df = ranges_df.withColumn(
        "year", explode(sequence(year("from"), year("until")))
    )
    start = greatest("from", make_date("year", lit(1), lit(1)))
    end = least("until", make_date("year", lit(12), lit(31)))
    metrics = {
        name: null_to_zero(when(col("filled") == day, col(name)))
        for name in _DAILY_METRICS
    }
    return (
        yearly_df.repartition("park_code", "year")
        .withColumn("filled", explode(sequence(start, end)))
        .withColumns({**metrics, "transaction_date": col("filled")})
        .select(*daily_df.columns)
    )


def park_daily_trend(silver: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per park with rolling 7-day and month-to-date revenue.

    Both metrics use a window partitioned by park and month. Each partition also includes the six
    preceding days as lookback for the rolling sum.
    """
    daily_df = truncate_lineage(aggregate_daily_park_totals(silver))
    day = col("transaction_date")
    filled_df = fill_idle_days(
        daily_df, daily_df.agg(F.min(day)).scalar(), daily_df.agg(F.max(day)).scalar()
    )
    window_months = array_distinct(
        array(trunc(day, "month"), trunc(date_add(day, 6), "month"))
    )
    month_window = Window.partitionBy("park_code", "month").orderBy(day)
    in_month = day >= col("month")
    metrics = {
        "revenue": cents_to_euros("cents"),
        "revenue_7_days": cents_to_euros(
            F.sum("cents").over(month_window.rowsBetween(-6, 0))
        ),
        "revenue_month_to_date": cents_to_euros(
            F.sum(when(in_month, col("cents"))).over(month_window)
        ),
    }
    return (
        filled_df.withColumn("month", explode(window_months))
        .withColumns(metrics)
        .filter(in_month)
        .select("park_code", day, "transactions", *metrics)
    )


def daily_revenue_anomalies(silver: DataFrame, deviations: int = 5) -> DataFrame:
    """Classify daily revenue as `high`, `low` or `normal` for its park and weekday.

    Uses the median and the median absolute deviation (MAD), which are robust to outliers. Both
    are multiples of 0.25 cents, so the floating-point comparison is exact.
    """
    weekday_window = Window.partitionBy("park_code", "weekday")
    residual = col("cents") - col("usual")
    mad = col("spread")
    is_outlier = (mad > 0) & (F.abs(residual) > deviations * mad)
    return (
        aggregate_daily_park_totals(silver)
        .withColumn("weekday", weekday("transaction_date"))
        .withColumn("usual", percentile("cents", 0.5).over(weekday_window))
        .withColumn("spread", percentile(F.abs(residual), 0.5).over(weekday_window))
        .select(
            "park_code",
            "transaction_date",
            cents_to_euros("cents").alias("revenue"),
            cents_to_euros("usual").alias("usual_revenue"),
            cents_to_euros(mad).alias("usual_deviation"),
            when(~is_outlier, "normal")
            .when(residual > 0, "high")
            .otherwise("low")
            .alias("verdict"),
        )
    )


def week_over_week(silver: DataFrame) -> DataFrame:
    """Rank parks by weekly revenue and compare revenue and card share with the previous week."""
    card_share = try_divide(
        count_if(is_card_payment()), count_if(is_card_payment() | is_coin_payment())
    )
    weekly_df = (
        dated_payments(silver)
        .groupBy("park_code", "week_start")
        .agg(sum_cents(), card_share.alias("card_share"))
    )
    park_window = Window.partitionBy("park_code").orderBy(unix_date("week_start"))
    previous_week_window = park_window.rangeBetween(-7, -7)
    rank_window = Window.partitionBy("week_start").orderBy(desc("cents"))
    previous_cents = F.max("cents").over(previous_week_window)
    return weekly_df.select(
        "park_code",
        "week_start",
        cents_to_euros("cents").alias("revenue"),
        rank().over(rank_window).alias("revenue_rank"),
        "card_share",
        cents_to_euros(previous_cents).alias("previous_revenue"),
        F.max("card_share").over(previous_week_window).alias("previous_card_share"),
        try_divide(col("cents") - previous_cents, previous_cents).alias(
            "revenue_change"
        ),
    )


def revenue_rollup(silver: DataFrame) -> DataFrame:
    """Roll up transactions, revenue and distinct terminals by month, park, zone and circuit.

    `depth` is the number of dimensions a row is grouped by, which distinguishes a subtotal from a
    null zone. Payments are pre-aggregated per terminal, so only those totals are expanded across
    the five grouping sets.
    """
    dimensions = ("month_start", "park_code", "zone_desc", "circuit_desc")
    return (
        dated_payments(silver)
        .withColumn("month_start", trunc("transaction_date", "month"))
        .groupBy(*dimensions, "terminal_code")
        .agg(count_transactions(), sum_cents())
        .withColumn("terminal_park", col("park_code"))
        .rollup(*map(col, dimensions))
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            F.sum("transactions").alias("transactions"),
            sum_revenue(),
            count_distinct("terminal_park", "terminal_code").alias("terminals"),
        )
        .select("depth", *dimensions, "transactions", "revenue", "terminals")
    )


def top_terminals(silver: DataFrame, places: int = 5) -> DataFrame:
    """Return the top terminals by revenue per park and week, with their share of park revenue.

    Park totals are joined after ranking. Computing them in a second window would prevent Spark
    from applying the top-N limit within each task before the shuffle.
    """
    group_keys = ["park_code", "week_start"]
    terminal_totals_df = truncate_lineage(
        dated_payments(silver)
        .groupBy(*group_keys, "terminal_code")
        .agg(sum_cents(), count_transactions())
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("cents"), "terminal_code"
    )
    park_totals_df = terminal_totals_df.groupBy(*group_keys).agg(
        F.sum("cents").alias("park_cents")
    )
    return (
        terminal_totals_df.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .join(park_totals_df, group_keys)
        .select(
            *group_keys,
            "place",
            "terminal_code",
            cents_to_euros("cents").alias("revenue"),
            "transactions",
            try_divide("cents", "park_cents").alias("park_share"),
        )
    )


def terminal_revenue_classes(silver: DataFrame) -> DataFrame:
    """Rank all terminals by revenue and assign ABC classes at 80% and 95% cumulative share."""
    terminal_totals_df = payments(silver).groupBy(*TERMINAL_ID_COLUMNS).agg(sum_cents())
    ranked_df = with_overall_place(
        terminal_totals_df, [desc("cents"), *TERMINAL_ID_COLUMNS], weight="cents"
    )
    running_total = col("running_total")
    total = col("grand_total")
    preceding_cents = (running_total - col("cents")).cast("decimal(22,0)")
    total_cents = total.cast("decimal(22,0)")
    class_exprs = (
        when(preceding_cents * 100 < total_cents * pct, name)
        for name, pct in REVENUE_CLASSES.items()
    )
    return ranked_df.select(
        *TERMINAL_ID_COLUMNS,
        cents_to_euros("cents").alias("revenue"),
        "place",
        when(total > 0, running_total / total).alias("cumulative_share"),
        when(total > 0, coalesce(*class_exprs, lit("C"))).alias("revenue_class"),
    )

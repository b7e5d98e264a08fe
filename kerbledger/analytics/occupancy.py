"""Paid occupancy reports. A ticket is valid over the half-open interval [paid_at, ends_at)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_date,
    when,
)

from kerbledger.functions.numbers import integer_divide, sum_or_zero
from kerbledger.functions.times import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    to_minute_index,
    from_minute_index,
)
from kerbledger.operators.payments import payments, with_non_null_column

# Durations that exceed this limit or are not positive indicate a faulty terminal.
MAX_TICKET_MINUTES = 7 * MINUTES_PER_DAY


def _get_ticket_intervals(silver: DataFrame) -> DataFrame:
    """Return tickets that have a valid duration, with `start` and `end` as minute indexes."""
    start, end = col("start"), col("end")
    tickets_df = payments(silver).select(
        "park_code",
        "zone_desc",
        to_minute_index(col("paid_at")).alias("start"),
        to_minute_index(col("ends_at")).alias("end"),
    )
    has_valid_duration = (end - start).between(1, MAX_TICKET_MINUTES)
    return with_non_null_column(tickets_df, "end", when(has_valid_duration, end))


def hourly_occupancy(silver: DataFrame) -> DataFrame:
    """Aggregate tickets, arrivals and paid minutes per park, zone and clock hour.

    Tickets are pre-aggregated by first and last hour before being exploded into hours, so the
    exploded row count scales with the date range rather than the number of payments.
    """
    start = col("start")
    end = col("end")
    hour = col("hour")
    hour_ranges_df = (
        _get_ticket_intervals(silver)
        .groupBy(
            "park_code",
            "zone_desc",
            integer_divide(start, MINUTES_PER_HOUR).alias("first_hour"),
            integer_divide(end - 1, MINUTES_PER_HOUR).alias("last_hour"),
        )
        .agg(
            count("*").alias("tickets"),
            F.sum(start % MINUTES_PER_HOUR).alias("minutes_before"),
            F.sum(pmod(-end, lit(MINUTES_PER_HOUR))).alias("minutes_after"),
        )
    )
    is_first_hour = hour == col("first_hour")
    is_last_hour = hour == col("last_hour")
    occupied_minutes = (
        F.sum("tickets") * MINUTES_PER_HOUR
        - sum_or_zero("minutes_before", is_first_hour)
        - sum_or_zero("minutes_after", is_last_hour)
    )
    return (
        hour_ranges_df.withColumn("hour", explode(sequence("first_hour", "last_hour")))
        .withColumn("hour_start", from_minute_index(hour * MINUTES_PER_HOUR))
        .groupBy("park_code", "zone_desc", "hour_start")
        .agg(
            F.sum("tickets").alias("tickets"),
            sum_or_zero("tickets", is_first_hour).alias("arrivals"),
            occupied_minutes.alias("occupied_minutes"),
            (occupied_minutes / MINUTES_PER_HOUR).alias("avg_vehicles"),
        )
    )


def peak_occupancy(silver: DataFrame) -> DataFrame:
    """Return the peak concurrent ticket count per park and day, and the first minute it is reached.

    Intervals are split at midnight, so each day is a running sum of at most 1,440 net changes.
    """
    start = col("start")
    end = col("end")
    day = col("day")
    day_start = day * MINUTES_PER_DAY
    day_range = sequence(
        integer_divide(start, MINUTES_PER_DAY), integer_divide(end - 1, MINUTES_PER_DAY)
    )
    valid_from = greatest(start, day_start)
    valid_until = least(end, day_start + MINUTES_PER_DAY)
    start_event = struct(valid_from.alias("minute"), lit(1).alias("change"))
    end_event = struct(valid_until.alias("minute"), lit(-1).alias("change"))
    cumulative_window = Window.partitionBy("park_code", day).orderBy("minute")
    peak_at = from_minute_index(-col("peak.earliness"))
    return (
        _get_ticket_intervals(silver)
        .withColumn("day", explode(day_range))
        .select("park_code", day, inline(array(start_event, end_event)))
        .groupBy("park_code", day, "minute")
        .agg(F.sum("change").alias("change"))
        .withColumn("valid", F.sum("change").over(cumulative_window))
        .groupBy("park_code", day)
        .agg(F.max(struct("valid", (-col("minute")).alias("earliness"))).alias("peak"))
        .select(
            "park_code",
            to_date(peak_at).alias("occupancy_date"),
            col("peak.valid").alias("peak_tickets"),
            peak_at.alias("peak_at"),
        )
    )

"""Helpers for wall-clock timestamps and Monday-to-Sunday weeks.

Terminals record timestamps without a time zone. These helpers use `timestamp_ntz` throughout and
avoid `date_trunc` and `timestampdiff`, which convert through the session time zone and give wrong
results in the hour skipped by daylight saving time.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    raise_error,
    substring,
    trunc,
    weekday,
    when,
)

from kerbledger.functions.numbers import integer_divide

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR


def parse_meter_time(text: Column, strict: bool = False) -> Column:
    """Parse a string in the exact format `dd/MM/yyyy HH:mm` as a `timestamp_ntz`.

    Invalid values become null, or fail the job if `strict` is set and they are non-empty. The bytes
    are rearranged into ISO format and cast, at a third of the cost of a pattern match. With the
    separators and seconds in place, the cast accepts only digits between them.
    """
    raw_bytes, dash = text.cast("binary"), lit(b"-")

    def slice_bytes(position, length=1):
        return substring(raw_bytes, position, length)

    day = slice_bytes(1, 2)
    month = slice_bytes(4, 2)
    year = slice_bytes(7, 4)
    time_part = slice_bytes(11, 6)
    separators = concat(
        slice_bytes(3), slice_bytes(6), slice_bytes(11), slice_bytes(14)
    )
    is_well_formed = (
        (F.length(raw_bytes) == 16) & (separators == b"// :") & (year != b"0000")
    )
    iso_string = concat(year, dash, month, dash, day, time_part, lit(b":00")).cast(
        "string"
    )
    parsed = when(is_well_formed, iso_string.try_cast("timestamp_ntz"))
    if strict:
        parse_error = raise_error(concat(lit("Unreadable time: "), text))
        return coalesce(parsed, when(text != "", parse_error))
    return parsed


def transaction_date(text: Column) -> Column:
    """Extract the date from a meter timestamp string; null if it cannot be parsed."""
    return parse_meter_time(text).cast("date")


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a `timestamp_ntz` literal independent of the session and system time zones."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the wall-clock minutes from `start` to `end` as a bigint."""
    return integer_divide((end - start).cast("bigint"), 60)


def add_minutes(timestamp: Column, minutes: Column | int) -> Column:
    """Add wall-clock minutes to a timestamp."""
    return timestamp + expr("INTERVAL '1' MINUTE") * minutes


def to_minute_index(timestamp: Column) -> Column:
    """Return minutes since 0001-01-01: never negative, and a multiple of 1440 at midnight."""
    return minutes_between(timestamp_ntz_literal(datetime.min), timestamp)


def from_minute_index(minute_index: Column) -> Column:
    """Convert a minute index to a timestamp. Inverse of `to_minute_index`."""
    return add_minutes(timestamp_ntz_literal(datetime.min), minute_index)


def iso_weekday(day: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def day_type(day: Column) -> Column:
    """Return `Weekend` for Saturday and Sunday, otherwise `Weekday`."""
    return when(iso_weekday(day) >= 6, "Weekend").otherwise("Weekday")


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")

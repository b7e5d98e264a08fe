"""Column expressions for parking labels, keys and codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    floor,
    lit,
    md5,
    pmod,
    regexp_replace,
    substring,
    when,
    xxhash64,
)

from kerbledger.functions.numbers import null_to_zero, integer_divide
from kerbledger.functions.text import blank_to_null
from kerbledger.schemas import CARD, COINS

# Match every string that uppercases to COINS or CARD, including the dotless i and long s. Using
# a regex avoids the seconds `upper` spends loading its Unicode tables on each executor.
_PAYMENT_METHOD_PATTERNS = {
    COINS: r"(?i)\Aco[i\u0131]n[s\u017f]\z",
    CARD: r"(?i)\Acard\z",
}


def normalize_payment(method: Column) -> Column:
    """Normalize known payment methods to Silver's casing; leave other values as is, untrimmed."""
    exact_matches = (
        when(method.isin(name.upper(), name), name) for name in _PAYMENT_METHOD_PATTERNS
    )
    regex_matches = (
        when(method.rlike(pattern), name)
        for name, pattern in _PAYMENT_METHOD_PATTERNS.items()
    )
    return coalesce(*exact_matches, *regex_matches, method)


def whole_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes, rounding down and preserving nulls."""
    return floor(seconds / 60)


def duration_label(seconds: Column) -> Column:
    """Format seconds as `2 h 15 m`, without padding or day rollover; null becomes `0 h 0 m`."""
    minutes = null_to_zero(whole_minutes(seconds))
    return concat_ws(" ", integer_divide(minutes, 60), lit("h"), minutes % 60, lit("m"))


def terminal_key(terminal_code: Column, park_code: Column) -> Column:
    """Build the composite key `<terminal>-<park>`; null if either part is null."""
    return concat(terminal_code.cast("string"), lit("-"), park_code.cast("string"))


def park_bucket(park_code: Column, num_buckets: int) -> Column:
    """Hash a park code into one of `num_buckets` buckets to bound the storage partition count."""
    return pmod(xxhash64(park_code), lit(num_buckets)).cast("int")


def town_name(park_name: Column) -> Column:
    """Strip the `IRL_` prefix from a park name; null if the result is empty."""
    return blank_to_null(regexp_replace(park_name, r"\AIRL_", ""))


def stable_park_code(town: Column) -> Column:
    """Hash a town name to a deterministic code from 1000 to 9999. Collisions are possible."""
    hash_prefix = conv(substring(md5(town), 1, 4), 16, 10).cast("int")
    return hash_prefix % 9000 + 1000

"""Test column expressions against Python reference implementations. Malformed text is synthetic."""

import csv
import random
from datetime import datetime, timedelta, timezone
from io import StringIO
from itertools import combinations, product

import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from kerbledger.functions import money, numbers, parking, text, times
from tests import plain, support
from tests.odd_tables import AMOUNTS, BAD_TIMES, NUMBER_TEXTS


def applied(spark, function, values, data_type="string") -> list:
    df = support.make_df(spark, {"value": data_type}, [(value,) for value in values])
    return [result for (result,) in df.select(function(col("value"))).collect()]


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with support.settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def generate_two_character_substitutions(original: str, alphabet: str):
    for i, j in combinations(range(len(original)), 2):
        for first_char, second_char in product(alphabet, repeat=2):
            chars = list(original)
            chars[i], chars[j] = first_char, second_char
            yield "".join(chars)


def test_parse_meter_time_accepts_only_valid_times_in_exact_format(either_ansi_mode):
    texts = [
        None,
        *BAD_TIMES,
        *generate_two_character_substitutions("29/02/2024 10:15", "013 /:-+.TZ\t"),
    ]
    parsed = applied(either_ansi_mode, times.parse_meter_time, texts)
    assert dict(zip(texts, parsed)) == {
        value: plain.read_time(value) for value in texts
    }


def test_strict_parsing_error_includes_invalid_value(spark):
    def parse_strict(column):
        return times.parse_meter_time(column, strict=True)

    assert applied(spark, parse_strict, ["", None]) == [None, None]
    with pytest.raises(SparkRuntimeException, match="31/02/2024"):
        applied(spark, parse_strict, ["31/02/2024 10:15"])


def test_minutes_between_ignores_dst_gap(spark):
    def minutes_since_midnight(column):
        midnight = times.timestamp_ntz_literal(datetime(2024, 3, 31))
        return times.minutes_between(midnight, times.parse_meter_time(column))

    assert applied(
        spark, minutes_since_midnight, ["31/03/2024 01:30", "31/03/2024 03:00"]
    ) == [90, 180]


def test_minute_index_round_trips(spark):
    timestamps = [
        datetime(1600, 1, 1),
        datetime(2024, 3, 31, 1, 30),
        datetime(9999, 12, 30, 23, 59),
    ]

    def round_trip(column):
        return times.from_minute_index(times.to_minute_index(column))

    assert applied(spark, round_trip, timestamps, "timestamp_ntz") == timestamps


def test_to_naive_utc_converts_timezone_aware_datetime():
    tokyo_time = datetime(2024, 1, 22, 8, tzinfo=timezone(timedelta(hours=9)))
    assert times.to_naive_utc(tokyo_time) == datetime(2024, 1, 21, 23)


def test_number_and_duration_parsing_matches_reference(either_ansi_mode):
    texts = [
        None,
        *NUMBER_TEXTS,
        "2147483647.9",
        "2147483648",
        "-2147483648.9",
        "-2147483649",
    ]
    texts += map("".join, product("07.-+ e", repeat=4))
    for parser_name in ("read_number", "read_duration"):
        expected = list(map(getattr(plain, parser_name), texts))
        assert (
            applied(either_ansi_mode, getattr(numbers, parser_name), texts) == expected
        )


def test_read_integer_rejects_decimals_and_int64_overflow(either_ansi_mode):
    cases = {
        "007": 7,
        " -3 ": -3,
        "3.0": None,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert applied(either_ansi_mode, numbers.read_integer, cases) == list(
        cases.values()
    )


def test_cents_conversion_uses_shortest_decimal_representation(either_ansi_mode):
    rng = random.Random(0)
    amounts = [None, float("inf"), 99999999.99, *AMOUNTS]
    amounts += [thousandths / 1000 for thousandths in range(-3000, 3000)]
    amounts += [(rng.randrange(10**10) * 10 + 5) / 1000 for _ in range(3000)]

    def to_cents_via_decimal(column):
        return money.money_to_cents(money.to_money(column))

    expected = list(map(plain.read_cents, amounts))
    assert applied(either_ansi_mode, money.to_cents, amounts, "double") == expected
    assert (
        applied(either_ansi_mode, to_cents_via_decimal, amounts, "double") == expected
    )


@pytest.mark.parametrize("count, means", [(2, [101, -101, 0, None]), (0, [None] * 4)])
def test_rounded_mean_rounds_half_away_from_zero(spark, count, means):
    def mean(column):
        return numbers.rounded_mean(column, lit(count))

    assert applied(spark, mean, [201, -201, 0, None], "bigint") == means


def test_normalize_payment_matches_uppercased_values_without_trimming(spark):
    methods = [
        "COINS",
        "coins",
        "co\u0131n\u017f",
        "CO\u0130NS",
        "cARD",
        "CARD ",
        "card\n",
        "APP",
    ]
    expected = [{"COINS": "Coins", "CARD": "Card"}.get(m.upper(), m) for m in methods]
    assert applied(spark, parking.normalize_payment, [*methods, None]) == [
        *expected,
        None,
    ]


def test_durations_convert_to_minutes_and_labels(spark):
    seconds = [3599, 8100, 59, 90000, None]
    assert applied(spark, parking.whole_minutes, seconds, "int") == [
        59,
        135,
        0,
        1500,
        None,
    ]
    labels = ["0 h 59 m", "2 h 15 m", "0 h 0 m", "25 h 0 m", "0 h 0 m"]
    assert applied(spark, parking.duration_label, seconds, "int") == labels


def test_terminal_key_is_null_when_terminal_code_is_null(spark):
    def build_terminal_key(column):
        return parking.terminal_key(column, lit(4120))

    assert applied(spark, build_terminal_key, [7, None], "bigint") == ["7-4120", None]


def test_derives_town_names_and_stable_park_codes(spark):
    names = ["IRL_Cork", "IRL_IRL_Cork", "x IRL_Cork", "IRL_"]
    assert applied(spark, parking.town_name, names) == [
        "Cork",
        "IRL_Cork",
        "x IRL_Cork",
        None,
    ]
    codes = {
        "Dublin": 3734,
        "Cork": 1044,
        "Galway": 8797,
        "Wicklow": 9541,
        "Sligo": 6566,
    }
    assert applied(spark, parking.stable_park_code, codes) == list(codes.values())


_RECORDS = strategies.lists(
    strategies.text('a ,"\\\u00e9', max_size=5), min_size=1, max_size=6
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(records=strategies.lists(_RECORDS, min_size=30, max_size=30))
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    buffer = StringIO()
    csv.writer(buffer).writerows(records)
    assert applied(spark, text.csv_fields, buffer.getvalue().splitlines()) == records


def test_bom_and_empty_lines_are_ignored(spark):
    contents = ["\ufeff\r\n\nA,B\r\n1,2\n\n \r\n3", "A", ""]
    assert applied(spark, text.header_line, contents) == ["A,B", "A", ""]
    assert applied(spark, text.data_lines, contents) == [["1,2", " ", "3"], [], []]

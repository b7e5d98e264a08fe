"""Validate sketches and samples against exact results computed in pure Python."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from statistics import mean

from kerbledger.analytics import demand, finance
from kerbledger.queries import audits, loading, takings
from kerbledger.queries.workspace import load_stored_silver
from kerbledger.schemas import BRONZE_SCHEMA
from tests import plain
from tests.support import collect_sorted_rows


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def duplicate_and_repartition(silver_df):
    return silver_df.unionByName(silver_df).repartition(5)


def test_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, either_dir
):
    sorted_values = {}
    for park, rows in plain.group_rows(plain.payments(either_dir), "park_code").items():
        sorted_values[park, "amount"] = sorted(
            row.cents / 100 for row in rows if row.cents is not None
        )
        minutes = (row.paid_duration_in_mins for row in rows)
        sorted_values[park, "paid_minutes"] = sorted(
            value for value in minutes if value is not None
        )

    actual = collect_sorted_rows(takings.approx_ticket_quantiles(spark, either_dir))
    expected_keys = [
        (*key, percentile)
        for key in sorted(sorted_values)
        for percentile in (25, 50, 75, 95, 99)
    ]
    assert [row[:3] for row in actual] == expected_keys
    for park, measure, percentile, value_count, estimate in actual:
        values = sorted_values[park, measure]
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert value_count == len(values) and lower_rank < upper_rank
        assert (
            100 * lower_rank / len(values) - 0.5
            <= percentile
            <= 100 * upper_rank / len(values) + 0.5
        )


def test_rolling_distinct_counts_use_trailing_seven_day_window(spark, either_dir):
    daily_payments = plain.group_rows(
        plain.dated_payments(either_dir), "park_code", "day"
    )
    actual = collect_sorted_rows(takings.approx_rolling_distincts(spark, either_dir))
    assert [row[:2] for row in actual] == sorted(daily_payments)
    for park, day, transaction_count, approx_payments, approx_terminals in actual:
        window_rows = [
            row
            for lag in range(7)
            for row in daily_payments.get((park, day - timedelta(lag)), [])
        ]
        assert transaction_count == len(window_rows)
        assert is_close(approx_payments, len({row.system_id for row in window_rows}))
        assert is_close(
            approx_terminals, len({row.terminal_code for row in window_rows})
        )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, data_root):
    def collect_estimates(silver_df):
        rolling_df = demand.estimate_rolling_distinct_counts(
            demand.build_daily_sketches(silver_df)
        )
        return collect_sorted_rows(rolling_df.drop("transactions"))

    silver_df = load_stored_silver(spark, f"{data_root}/sf0.1")
    assert collect_estimates(duplicate_and_repartition(silver_df)) == collect_estimates(
        silver_df
    )


def test_column_profiles(spark, either_dir):
    parsers = {
        "amount": plain.read_number,
        "date": plain.read_time,
        "duration": plain.read_duration,
    }
    rows = plain.read_rows(either_dir, "meter_exports")
    profiles = loading.profile_export_columns(spark, either_dir).collect()
    assert [profile.column_name for profile in profiles] == list(BRONZE_SCHEMA)
    for name, *exact_stats, distinct_estimate in profiles:
        values = [str(row[name]) for row in rows if row[name] not in (None, "")]
        parse = parsers.get(name.split("_")[-1], str)
        unparseable_count = sum(parse(value) is None for value in values)
        max_length = max(map(len, values), default=None)
        assert exact_stats == [
            len(rows),
            len(rows) - len(values),
            unparseable_count,
            max_length,
        ]
        assert is_close(distinct_estimate, len(set(values)))
        assert values or distinct_estimate == 0


def test_audit_sample_is_uniform_and_stratified_by_park_and_week(spark, either_dir):
    strata = plain.group_rows(plain.dated_payments(either_dir), "park_code", "monday")
    sample = audits.audit_sample(spark, either_dir).collect()
    sample_by_stratum = plain.group_rows(sample, "park_code", "week_start")
    relative_ranks = []
    assert sample_by_stratum.keys() == strata.keys()
    for stratum, sampled_rows in sample_by_stratum.items():
        population = sorted(
            {(row.system_id, row.terminal_code) for row in strata[stratum]}
        )
        ranks = {
            population.index((row.system_id, row.terminal_code)) for row in sampled_rows
        }
        size = min(20, len(population))
        assert len(ranks) == size
        assert sorted(row.draw for row in sampled_rows) == list(range(1, size + 1))
        assert {(row.population, row.weight) for row in sampled_rows} == {
            (len(population), len(population) / size)
        }
        relative_ranks += [(rank + 0.5) / len(population) for rank in ranks]
    standard_error = (12 * len(sample)) ** -0.5
    assert abs(mean(relative_ranks) - 0.5) < 4 * standard_error


def test_audit_sample_depends_on_seed_not_duplicates_or_partitioning(spark, odd_dir):
    silver_df = load_stored_silver(spark, odd_dir)
    sample = collect_sorted_rows(finance.draw_audit_sample(silver_df))
    assert (
        collect_sorted_rows(
            finance.draw_audit_sample(duplicate_and_repartition(silver_df))
        )
        == sample
    )
    assert collect_sorted_rows(finance.draw_audit_sample(silver_df, seed=7)) != sample

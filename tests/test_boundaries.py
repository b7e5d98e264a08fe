"""Boundary tests for audit and report rules, using synthetic rows and hand-computed results."""

import math
from datetime import date, datetime

import pytest

from kerbledger.analytics import demand, finance, fleet, occupancy, quality, revenue
from kerbledger.models.tariffs import fit_zone_tariffs
from kerbledger.operators import marts, terminals
from kerbledger.operators.staging import stage_transactions
from kerbledger.sources.tables import TABLE_SCHEMAS
from tests.support import assert_same_rows, make_df, silver_frame, silver_row

_TIMESTAMP_COLUMNS = {
    "paid": "terminal_date",
    "received": "server_time",
    "ends": "end_date",
}


def jan_datetime(day: int, hour: int = 9, minute: int = 0) -> datetime:
    """Return a datetime in January 2024. Mondays are the 1st, 8th, 15th, 22nd and 29th."""
    return datetime(2024, 1, day, hour, minute)


def jan_date(day: int) -> date:
    return date(2024, 1, day)


def pay(paid=jan_datetime(15), **values) -> dict:
    def format_value(value):
        return f"{value:%d/%m/%Y %H:%M}" if isinstance(value, datetime) else value

    overrides = {"park_code": 1, "paid": paid, **values}
    return silver_row(
        **{
            _TIMESTAMP_COLUMNS.get(name, name): format_value(value)
            for name, value in overrides.items()
        }
    )


@pytest.fixture
def expect(spark):
    def assert_output(transform, rows, expected):
        assert_same_rows(transform(silver_frame(spark, rows)).collect(), expected)

    return assert_output


class TestFleet:
    def test_upload_lag_one_day_threshold_is_exclusive(self, expect):
        arrival_times = [
            jan_datetime(15, 8, 59),
            jan_datetime(15),
            jan_datetime(16),
            jan_datetime(16, 9, 1),
            "?",
        ]
        rows = [pay(received=time) for time in arrival_times]
        expect(fleet.upload_lag, rows, [(1, jan_date(15), 4, 0, 1441, 1441, 1, 1)])

    def test_time_audit_flags_rows_one_minute_past_each_threshold(self, expect):
        valid_rows = [
            pay(received=jan_datetime(15), ends=jan_datetime(15, 10, 1)),
            pay(
                jan_datetime(1), received=jan_datetime(31), ends=jan_datetime(1, 9, 59)
            ),
            pay(ends=jan_datetime(15, 9, 1), total_duration_in_mins=None),
        ]
        invalid_rows = [
            pay(received=jan_datetime(15, 8, 59), ends=jan_datetime(15, 10, 2)),
            pay(
                jan_datetime(1),
                received=jan_datetime(31, 9, 1),
                ends=jan_datetime(1, 9, 58),
            ),
            pay(ends=jan_datetime(15), total_duration_in_mins=0),
            pay(ends="15/1/2024 10:00"),
        ]
        expect(
            fleet.ticket_time_audit,
            valid_rows + invalid_rows,
            [(1, 1, 7, 1, 1, 1, 1, 2, 4)],
        )

    def test_ticket_gaps_handle_wraparound_and_treat_step_over_100_as_reset(
        self, expect
    ):
        ticket_numbers = [9999, 1000, 1100, 1201, 9998, 1000]
        rows = [
            pay(jan_datetime(day), printed_id=number)
            for day, number in enumerate(ticket_numbers, start=1)
        ]
        gaps = [
            (1, 1, jan_datetime(2), 1000, jan_datetime(3), 1100, 99),
            (1, 1, jan_datetime(5), 9998, jan_datetime(6), 1000, 1),
        ]
        expect(fleet.ticket_number_gaps, rows * 2, gaps)

    def test_duplicate_known_terminal_does_not_double_count_revenue(
        self, spark, expect
    ):
        terminal_rows = [
            {"park_id": 1, "terminal_id": terminal_id} for terminal_id in (1, 1, 2)
        ]
        known_terminals_df = make_df(
            spark, TABLE_SCHEMAS["known_terminals"], terminal_rows
        )
        expect(
            lambda silver_df: fleet.compute_terminal_coverage(
                silver_df, known_terminals_df
            ),
            [pay(), pay("?", park_code=2, amount=None)],
            [
                (1, 1, "active", 2, 1, 2.0, jan_datetime(15)),
                (1, 2, "idle", 1, 0, 0.0, None),
                (2, 1, "unlisted", 0, 1, 0.0, None),
            ],
        )

    def test_72_hour_inactivity_threshold_is_exclusive(self, expect):
        first_terminal_rows = [
            pay(time)
            for time in (jan_datetime(1), jan_datetime(4), jan_datetime(7, 9, 1))
        ]
        other_terminal_rows = [
            pay(jan_datetime(4), terminal_code=2),
            pay(jan_datetime(4, 9, 1), terminal_code=3),
        ]
        expect(
            fleet.terminal_silences,
            first_terminal_rows + other_terminal_rows,
            [
                (1, 1, jan_datetime(4), jan_datetime(7, 9, 1), False, 4321, 1),
                (1, 2, jan_datetime(4), jan_datetime(7, 9, 1), True, 4321, 1),
            ],
        )

    def test_outages_exclude_coin_payments_in_same_minute_as_card_payment(self, expect):
        coin_counts = {1: 10, 2: 1, 3: 9, 4: 1, 5: 10}
        rows = [
            pay(jan_datetime(day), payment_mean="Coins")
            for day in coin_counts
            for _ in range(coin_counts[day])
        ]
        rows += [
            pay(jan_datetime(2)),
            pay(jan_datetime(4)),
            pay(jan_datetime(6), payment_mean="APP"),
        ]
        expect(
            fleet.card_reader_outages,
            rows,
            [(1, 1, jan_datetime(4), None, jan_datetime(5), jan_datetime(5), 10, 20.0)],
        )


class TestRevenue:
    def test_trailing_window_spans_seven_days_across_month_boundary(self, expect):
        rows = [
            pay(datetime(2023, 12, 31), amount=1.0),
            pay(jan_datetime(1)),
            pay(jan_datetime(7), amount=4.0),
        ]
        expect(
            revenue.park_daily_trend,
            rows,
            [
                (1, date(2023, 12, 31), 1, 1.0, 1.0, 1.0),
                (1, jan_date(1), 1, 2.0, 3.0, 2.0),
                *((1, jan_date(day), 0, 0.0, 3.0, 2.0) for day in range(2, 7)),
                (1, jan_date(7), 1, 4.0, 6.0, 6.0),
            ],
        )

    def test_five_deviation_anomaly_threshold_is_exclusive(self, expect):
        monday_revenue = {1: 4.99, 8: 9.0, 15: 10.0, 22: 11.0, 29: 15.0}
        expect(
            revenue.daily_revenue_anomalies,
            [
                pay(jan_datetime(day), amount=amount)
                for day, amount in monday_revenue.items()
            ],
            [
                (1, jan_date(d), a, 10.0, 1.0, "low" if d == 1 else "normal")
                for d, a in monday_revenue.items()
            ],
        )

    def test_ties_share_rank_and_missing_prior_week_yields_nulls(self, expect):
        rows = [
            pay(jan_datetime(7, 23, 59)),
            pay(jan_datetime(1), park_code=2, payment_mean="APP"),
            pay(jan_datetime(8, 0, 0), amount=3.0, payment_mean="Coins"),
            pay(jan_datetime(22)),
        ]
        expect(
            revenue.week_over_week,
            rows,
            [
                (1, jan_date(1), 2.0, 1, 1.0, None, None, None),
                (2, jan_date(1), 2.0, 1, None, None, None, None),
                (1, jan_date(8), 3.0, 1, 0.0, 2.0, 1.0, 0.5),
                (1, jan_date(22), 2.0, 1, 1.0, None, None, None),
            ],
        )

    def test_rollup_depth_distinguishes_null_zone_from_subtotal(self, expect):
        expect(
            revenue.revenue_rollup,
            [pay(zone_desc="", circuit_desc=None), pay(park_code=2)],
            [
                (0, None, None, None, None, 2, 4.0, 2),
                (1, jan_date(1), None, None, None, 2, 4.0, 2),
                *(
                    (depth, jan_date(1), 1, None, None, 1, 2.0, 1)
                    for depth in (2, 3, 4)
                ),
                (2, jan_date(1), 2, None, None, 1, 2.0, 1),
                (3, jan_date(1), 2, "Red", None, 1, 2.0, 1),
                (4, jan_date(1), 2, "Red", "On-street", 1, 2.0, 1),
            ],
        )

    def test_sixth_terminal_is_excluded_but_counted_in_share_denominator(self, expect):
        rows = [
            pay(terminal_code=n, amount=5.0 if n == 6 else 1.0) for n in range(1, 7)
        ]
        tied_rows = [(1, jan_date(15), n + 1, n, 1.0, 1, 0.1) for n in range(1, 5)]
        expect(
            revenue.top_terminals,
            rows,
            [(1, jan_date(15), 1, 6, 5.0, 1, 0.5), *tied_rows],
        )

    def test_abc_class_thresholds_are_inclusive_at_80_and_95_percent(self, expect):
        amounts = (45.0, 35.0, 15.0, 5.0)
        expect(
            revenue.terminal_revenue_classes,
            [pay(terminal_code=n, amount=amount) for n, amount in enumerate(amounts)],
            [
                (1, 0, 45.0, 1, 0.45, "A"),
                (1, 1, 35.0, 2, 0.8, "A"),
                (1, 2, 15.0, 3, 0.95, "B"),
                (1, 3, 5.0, 4, 1.0, "C"),
            ],
        )


class TestOccupancy:
    def test_hourly_occupancy_treats_end_time_as_exclusive(self, expect):
        invalid_rows = [pay(ends=jan_datetime(15)), pay(ends=jan_datetime(22, 9, 1))]
        expect(
            occupancy.hourly_occupancy,
            [pay(jan_datetime(15, 9, 30), ends=jan_datetime(15, 11)), *invalid_rows],
            [
                (1, "Red", jan_datetime(15), 1, 1, 30, 0.5),
                (1, "Red", jan_datetime(15, 10), 1, 0, 60, 1.0),
            ],
        )

    def test_adjacent_ticket_intervals_do_not_overlap(self, expect):
        max_duration_row = pay(jan_datetime(20, 0), ends=jan_datetime(27, 0))
        rows = [
            pay(ends=jan_datetime(16, 0)),
            pay(jan_datetime(15, 8), ends=jan_datetime(15)),
            max_duration_row,
        ]
        daily_peaks = [
            (1, jan_date(day), 1, jan_datetime(day, 0)) for day in range(20, 27)
        ]
        expect(
            occupancy.peak_occupancy,
            rows,
            [(1, jan_date(15), 1, jan_datetime(15, 8)), *daily_peaks],
        )


class TestFinance:
    def test_row_received_at_monday_8am_cutoff_is_not_late(self, expect):
        rows = [
            pay(received=time, park="P")
            for time in (jan_datetime(22, 8), jan_datetime(22, 8, 1), None)
        ]
        expect(
            finance.weekly_late_revenue,
            rows,
            [(jan_date(15), "P", 3, 6.0, 1, 2.0, 1, jan_datetime(22, 8, 1))],
        )

    def test_reconciliation_reflects_row_filters_of_each_output(self, expect):
        rows = [
            pay(park="A"),
            pay(park="B", amount=1.0, terminal_code=None),
            pay(park="B", amount=2.0, system_id=None),
            pay(park="B", amount=4.0, payment_mean=""),
            pay("?", park="B", amount=8.0),
        ]
        expect(
            finance.reconcile_gold_and_marts,
            rows,
            [
                (jan_date(15), "A", 1, 2.0, 1, 2.0, 1, 2.0, 1, 2.0, True),
                (jan_date(15), "B", 3, 7.0, 2, 7.0, 1, 4.0, 0, 0.0, False),
                (None, "B", 1, 8.0, 0, 0.0, 0, 0.0, 1, 8.0, False),
            ],
        )

    def test_payment_moved_across_week_boundary_restates_both_weeks(
        self, spark, expect
    ):
        removed_df = silver_frame(spark, [pay(jan_datetime(14, 23, 59), park="P")] * 2)
        expect(
            lambda added_df: finance.compute_weekly_restatements(added_df, removed_df),
            [pay(jan_datetime(15, 0), park="P", amount=3.0), pay("?")],
            [(jan_date(8), "P", 0, 2, -4.0), (jan_date(15), "P", 1, 0, 3.0)],
        )

    def test_shared_banking_reference_requires_distinct_system_ids(self, expect):
        rows = [
            *[pay(banking_id="own", amount=1.0)] * 2,
            pay(banking_id="both", system_id=2, amount=4.0),
            pay(
                jan_datetime(16),
                banking_id="both",
                system_id=3,
                park_code=2,
                payment_mean=None,
            ),
            *(
                pay(banking_id=blank, system_id=n, amount=8.0)
                for n, blank in ((4, ""), (5, None))
            ),
        ]
        expect(
            finance.banking_reference_audit,
            rows,
            [
                (1, jan_date(15), 5, 22.0, 2, 16.0, 1, 4.0, 0),
                (2, jan_date(16), 0, 0.0, 0, 0.0, 0, 0.0, 1),
            ],
        )

    def test_double_charge_window_spans_two_minutes_across_hour_boundary(self, expect):
        times = [
            jan_datetime(15, 9, 59),
            jan_datetime(15, 10, 1),
            jan_datetime(15, 10, 4),
        ]
        rows = [pay(time, printed_id=n, system_id=n) for n, time in enumerate(times)]
        rows += [
            pay(times[2], printed_id=2, system_id=9),
            pay(times[2], printed_id=3, amount=2.01),
        ]
        expect(
            finance.double_charge_suspects, rows, [(1, 1, times[1], 1, 2.0, 1, 0, 2)]
        )


class TestDemand:
    def test_weekend_covers_saturday_through_end_of_sunday(self, expect):
        times = [
            jan_datetime(19, 23, 59),
            jan_datetime(20, 0),
            jan_datetime(20),
            jan_datetime(22, 0),
        ]
        rows = [
            *map(pay, times),
            pay(jan_datetime(21, 23, 59), paid_duration_in_mins=30),
        ]
        expect(
            demand.day_type_demand,
            rows,
            [
                (1, "On-street", "Weekday", 2, 4.0, 2, 2.0, 60.0),
                (1, "On-street", "Weekend", 3, 6.0, 2, 3.0, 50.0),
            ],
        )

    def test_hourly_demand_has_168_buckets_starting_monday(self, expect):
        nonzero_demand = {(1, 0): (3, 6.0, 3, 0, 0.75), (7, 23): (1, 2.0, 0, 1, 0.25)}
        buckets = [(day, hour) for day in range(1, 8) for hour in range(24)]
        expect(
            demand.hourly_demand,
            [
                *[pay(jan_datetime(15, 0))] * 3,
                pay(jan_datetime(21, 23, 59), payment_mean="Coins"),
            ],
            [
                (1, *bucket, *nonzero_demand.get(bucket, (0, 0.0, 0, 0, 0.0)))
                for bucket in buckets
            ],
        )

    def test_stay_length_bands_include_lower_bound(self, expect):
        durations = (None, -1, 0, 29, 30, 59, 60, 119, 120, 239, 240)
        expect(
            demand.stay_length_bands,
            [
                pay(paid_duration_in_mins=minutes, free_duration=5)
                for minutes in durations
            ],
            [
                (1, 1, "unknown", 2, 4.0, 10, None),
                (1, 1, "under_30", 2, 4.0, 10, 120 / 29),
                (1, 1, "under_60", 2, 4.0, 10, 240 / 89),
                (1, 1, "under_120", 2, 4.0, 10, 240 / 179),
                (1, 1, "under_240", 2, 4.0, 10, 240 / 359),
                (1, 1, "240_plus", 1, 2.0, 5, 0.5),
            ],
        )

    def test_tariff_regression_has_no_intercept_and_excludes_free_tickets(self, expect):
        free_tickets = [pay(amount=0.004), pay(paid_duration_in_mins=0)]
        rows = [
            pay(amount=1.0),
            pay(amount=3.0, paid_duration_in_mins=120),
            *free_tickets,
        ]
        expect(fit_zone_tariffs, rows, [(1, "Red", 1, 2, 7 / 5, 49 / 50)])


class TestQuality:
    def test_reports_row_once_per_failed_not_null_test(self, expect):
        rows = [
            pay("?", received="", amount=1e8),
            pay(amount=99999999.99),
            pay("", system_id=None),
        ]
        failures = [
            (name, 1, 1, 1, None, "?") for name in ("amount", "terminal_timestamp")
        ]
        expect(quality.null_test_failures, rows, failures)

    def test_classifies_duplicate_ids_as_copy_changed_or_collision(self, expect):
        duplicates = [
            pay("?", amount=2.004),
            pay(amount=2.005),
            pay(jan_datetime(16)),
            pay(park_code=2),
        ]
        rows = [
            row | {"system_id": n} for n in range(4) for row in (pay(), duplicates[n])
        ]
        expect(
            quality.duplicate_system_ids,
            [*rows, pay(system_id=9)],
            [
                (0, 2, 1, "copy", 4.0, 2.0),
                (1, 2, 1, "changed", 4.01, 2.01),
                (2, 2, 1, "collision", 4.0, 2.0),
                (3, 2, 2, "collision", 4.0, 2.0),
            ],
        )

    def test_distinguishes_missing_from_conflicting_dimension_attributes(self, expect):
        def find_conflicts(silver_df):
            staged_df = stage_transactions(silver_df)
            return quality.find_dimension_conflicts(
                marts.dim_parks(staged_df), marts.dim_terminals(staged_df)
            )

        expect(
            find_conflicts,
            [
                pay(),
                pay(park="", address=None, zone_desc="Blue"),
                *[pay(park_code=2)] * 2,
            ],
            [
                ("dim_parks", "1", 2, None, "park_name"),
                ("dim_terminals", "1-1", 2, "zone_name", "address"),
            ],
        )

    def test_classifies_park_name_variants(self, expect):
        canonical_name = "Dún"
        variants = {
            None: "missing",
            f"{canonical_name} ": "spacing",
            canonical_name.upper(): "case",
            "Dún": "unicode_form",
            "Dun": "spelling",
        }
        expect(
            quality.park_name_variants,
            [pay(park=name) for name in (canonical_name, canonical_name, *variants)],
            [
                (1, name, canonical_name, difference, 1, 2.0)
                for name, difference in variants.items()
            ],
        )

    def test_payment_method_check_flags_case_and_whitespace_but_ignores_nulls(
        self, expect
    ):
        rows = [
            pay(payment_mean=method) for method in ("Card", "Coins", None, "", "Card ")
        ]
        expect(
            quality.unaccepted_payment_methods,
            [*rows, pay("?", payment_mean="coins", amount=None)],
            [
                ("Card ", 1, 1, 2.0, jan_date(15), jan_date(15)),
                ("coins", 1, 1, None, None, None),
            ],
        )

    def test_drift_detects_hour_shift_but_ignores_case_and_caps_amounts_at_20(
        self, spark, expect
    ):
        batch_rows = [
            pay(jan_datetime(15, 10), payment_mean="cARD", amount=99.0),
            pay(park_code=2),
        ]
        expect(
            lambda baseline_df: quality.compute_batch_drift(
                baseline_df, silver_frame(spark, batch_rows)
            ),
            [pay(jan_datetime(15, 9, 59), amount=20.0)],
            [
                (1, "method", 1, 1, 0.0),
                (1, "amount", 1, 1, 0.0),
                (1, "hour", 1, 1, math.log(3)),
            ],
        )


class TestSites:
    ROWS = [
        pay(jan_datetime(day), address=address)
        for day, address in zip((2, 3, 3, 4), "AABA")
    ]

    def test_reverting_to_previous_site_creates_new_version(self, expect):
        zone_and_circuit = ("Red", "On-street")
        expect(
            terminals.terminal_history,
            [*self.ROWS, pay(jan_datetime(5), address="")],
            [
                (1, 1, 1, "A", *zone_and_circuit, jan_datetime(2), jan_datetime(3), 1),
                (1, 1, 2, "B", *zone_and_circuit, jan_datetime(3), jan_datetime(4), 2),
                (1, 1, 3, "A", *zone_and_circuit, jan_datetime(4), None, 1),
            ],
        )

    def test_fill_missing_sites_treats_version_start_as_inclusive(self, expect):
        expected_sites = {
            jan_datetime(2, 8, 59): (None, None),
            jan_datetime(3, 8, 59): (1, "A"),
            jan_datetime(3): (2, "B"),
        }
        expect(
            lambda silver_df: terminals.fill_missing_sites(
                silver_df, terminals.terminal_history(silver_df)
            ),
            [
                *self.ROWS,
                *(pay(time, address=None, zone_desc="Own") for time in expected_sites),
            ],
            [
                (1, 1, 1, time, "address", *expected_sites[time], "Own", "On-street")
                for time in expected_sites
            ],
        )

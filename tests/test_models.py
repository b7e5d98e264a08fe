"""Test fitted models against held-out days, brute-force references and synthetic effects."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    format_string,
    lit,
    regexp_replace,
    sequence,
    when,
)

from kerbledger.functions.times import transaction_date
from kerbledger.models.amounts import impute_missing_amounts
from kerbledger.models.forecast import forecast_park_revenue
from kerbledger.models.payment_method import predict_payment_method
from kerbledger.models.price_response import estimate_price_response
from kerbledger.models.site_kinds import (
    cluster_terminals,
    build_hourly_profiles,
    refine_clusters,
)
from kerbledger.models.unusual import score_unusual_transactions
from kerbledger.queries import estimates
from kerbledger.queries.estimates import CUTOFF_DATE
from kerbledger.queries.workspace import load_stored_silver
from kerbledger.schemas import TERMINAL_ID_COLUMNS
from tests import plain
from tests.support import (
    assert_same_rows,
    format_meter_time,
    collect_sorted_rows,
    silver_frame,
    silver_row,
)


def ids(row) -> tuple:
    return row.system_id, row.park_code, row.terminal_code, row.paid_at


def overwrite_column_from_cutoff(silver_df, column, value):
    is_holdout = transaction_date(col("terminal_date")) >= CUTOFF_DATE
    return silver_df.withColumn(
        column, when(is_holdout, value).otherwise(col(column))
    ).repartition(3)


class TestForecast:
    def test_returns_seven_days_per_park_with_actual_and_naive_revenue(
        self, spark, odd_dir
    ):
        rows_by_park_day = plain.group_rows(
            plain.dated_payments(odd_dir), "park_code", "day"
        )

        def sum_revenue(park, day):
            return (
                sum(row.cents or 0 for row in rows_by_park_day.get((park, day), []))
                / 100
            )

        expected = [
            (park, day, sum_revenue(park, day), sum_revenue(park, day - timedelta(7)))
            for park in {park for park, day in rows_by_park_day if day < CUTOFF_DATE}
            for day in (CUTOFF_DATE + timedelta(offset) for offset in range(7))
        ]
        forecasts = estimates.forecast_park_revenue(spark, odd_dir).collect()
        assert_same_rows([row[:2] + row[3:] for row in forecasts], expected)
        assert all(0 <= row.forecast_revenue < math.inf for row in forecasts)

    def test_beats_seasonal_naive_baseline(self, spark, data_root):
        forecasts = estimates.forecast_park_revenue(
            spark, f"{data_root}/sf0.1"
        ).collect()
        error = sum(abs(row.forecast_revenue - row.actual_revenue) for row in forecasts)
        assert error <= 0.95 * sum(
            abs(row.naive_revenue - row.actual_revenue) for row in forecasts
        )

    def test_holdout_rows_do_not_leak_into_forecast(self, spark, odd_dir):
        def collect_forecasts(silver_df):
            return collect_sorted_rows(
                forecast_park_revenue(silver_df, CUTOFF_DATE).drop("actual_revenue")
            )

        silver_df = load_stored_silver(spark, odd_dir)
        assert collect_forecasts(
            overwrite_column_from_cutoff(silver_df, "amount", 99.0)
        ) == collect_forecasts(silver_df)

    def test_old_history_contributes_to_forecast(self, spark):
        def forecast_sunday(old_sunday_amount):
            rows = [
                silver_row(
                    terminal_date=format_meter_time(
                        datetime(2024, 1, 28, 9), days=-days_ago
                    ),
                    amount=(
                        old_sunday_amount
                        if days_ago > 100 and days_ago % 7 == 0
                        else 50.0
                    ),
                )
                for days_ago in range(364)
            ]
            return collect_sorted_rows(
                forecast_park_revenue(silver_frame(spark, rows), CUTOFF_DATE)
            )[-1][2]

        assert forecast_sunday(50.0) == 50.0
        assert forecast_sunday(500.0) > 100

    def test_outlier_timestamp_does_not_add_zero_revenue_days(self, spark):
        days = [format_meter_time(datetime(2024, 1, 15, 9), days=n) for n in range(14)]
        rows = [
            silver_row(terminal_date=day, amount=50.0)
            for day in [*days, "01/01/2023 00:00"]
        ]
        forecasts = forecast_park_revenue(
            silver_frame(spark, rows), CUTOFF_DATE
        ).collect()
        assert sum(row.forecast_revenue for row in forecasts) == pytest.approx(
            350, abs=0.05
        )

    def test_accepts_sparse_or_stale_history_and_skips_parks_without_history(
        self, spark
    ):
        start_times = {
            1: "28/01/2024 09:00",
            2: "01/01/2023 00:00",
            3: "29/01/2024 00:00",
        }
        rows = [
            silver_row(park_code=park, terminal_date=time)
            for park, time in start_times.items()
        ]
        forecasts = forecast_park_revenue(
            silver_frame(spark, rows), CUTOFF_DATE
        ).collect()
        assert Counter(row.park_code for row in forecasts) == {1: 7, 2: 7}
        assert all(row.forecast_revenue >= 0 for row in forecasts)


class TestAmounts:
    def test_estimates_missing_amounts_and_holdout_rows(self, spark, odd_dir):
        expected = [
            (
                *ids(row),
                row.paid_duration_in_mins,
                None if row.cents is None else row.cents / 100,
            )
            for row in plain.dated_payments(odd_dir)
            if (row.paid_duration_in_mins or 0) > 0
            and (row.cents is None or row.day >= CUTOFF_DATE)
        ]
        imputed_rows = estimates.impute_missing_amounts(spark, odd_dir).collect()
        assert_same_rows([row[:-1] for row in imputed_rows], expected)
        assert all(0 <= row.estimated_amount < math.inf for row in imputed_rows)

    @pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
    def test_halves_flat_rate_baseline_error(self, spark, data_root, scale):
        train_rows = [
            row
            for row in plain.dated_payments(f"{data_root}/{scale}")
            if (row.paid_duration_in_mins or 0) > 0
            and row.cents is not None
            and row.day < CUTOFF_DATE
        ]
        flat_rate = (
            sum(r.cents for r in train_rows)
            / 100
            / sum(r.paid_duration_in_mins for r in train_rows)
        )
        imputed_rows = (
            estimates.impute_missing_amounts(spark, f"{data_root}/{scale}")
            .dropna()
            .collect()
        )
        mae = mean(abs(row.estimated_amount - row.amount) for row in imputed_rows)
        assert (
            mae
            <= mean(
                abs(row.paid_minutes * flat_rate - row.amount) for row in imputed_rows
            )
            / 2
        )

    def test_holdout_amounts_do_not_leak_into_estimates(self, spark, odd_dir):
        def collect_estimates(silver_df):
            return collect_sorted_rows(
                impute_missing_amounts(silver_df, CUTOFF_DATE).drop("amount")
            )

        silver_df = load_stored_silver(spark, odd_dir)
        assert collect_estimates(
            overwrite_column_from_cutoff(silver_df, "amount", 99.0)
        ) == collect_estimates(silver_df)

    @pytest.mark.parametrize("learning_rows, estimate", [(1, 3.0), (0, None)])
    def test_unseen_park_falls_back_to_global_price(
        self, spark, learning_rows, estimate
    ):
        unseen_row = silver_row(
            park_code=9, zone_desc=None, amount=None, paid_duration_in_mins=90
        )
        silver_df = silver_frame(spark, [unseen_row, *[silver_row()] * learning_rows])
        assert collect_sorted_rows(
            impute_missing_amounts(silver_df, CUTOFF_DATE), "estimated_amount"
        ) == [(estimate,)]


class TestPaymentMethod:
    def test_predicts_missing_methods_and_labelled_holdout_rows(self, spark, odd_dir):
        expected = [
            (*ids(row), row.payment_mean or None)
            for row in plain.dated_payments(odd_dir)
            if not row.payment_mean
            or (row.payment_mean in ("Card", "Coins") and row.day >= CUTOFF_DATE)
        ]
        predictions = estimates.predict_payment_method(spark, odd_dir).collect()
        assert_same_rows([row[:-1] for row in predictions], expected)
        assert all(0 < row.card_probability < 1 for row in predictions)

    @pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
    def test_beats_global_card_share_baseline(self, spark, data_root, scale):
        rows = plain.dated_payments(f"{data_root}/{scale}")
        train_counts = Counter(
            row.payment_mean for row in rows if row.day < CUTOFF_DATE
        )
        card_share = train_counts["Card"] / (
            train_counts["Card"] + train_counts["Coins"]
        )
        predictions = (
            estimates.predict_payment_method(spark, f"{data_root}/{scale}")
            .dropna()
            .collect()
        )

        def log_loss(row, probability):
            return -math.log(
                probability if row.payment_mean == "Card" else 1 - probability
            )

        model_loss = mean(log_loss(row, row.card_probability) for row in predictions)
        assert model_loss <= 0.97 * mean(
            log_loss(row, card_share) for row in predictions
        )

    def test_holdout_labels_and_banking_ids_do_not_leak_into_predictions(
        self, spark, odd_dir
    ):
        def collect_predictions(silver_df):
            return collect_sorted_rows(
                predict_payment_method(silver_df, CUTOFF_DATE).drop("payment_mean")
            )

        silver_df = load_stored_silver(spark, odd_dir)
        coins_as_card = regexp_replace("payment_mean", "Coins", "Card")
        relabelled_df = overwrite_column_from_cutoff(
            silver_df, "payment_mean", coins_as_card
        )
        assert collect_predictions(
            relabelled_df.withColumn("banking_id", lit("x"))
        ) == collect_predictions(silver_df)


class TestSiteKinds:
    @staticmethod
    def profiles_and_distances(assignments, data_dir):
        rows_by_terminal = plain.group_rows(
            plain.dated_payments(data_dir), *TERMINAL_ID_COLUMNS
        )
        assert sorted(row[:2] for row in assignments) == sorted(
            terminal for terminal, rows in rows_by_terminal.items() if len(rows) >= 20
        )
        hours_per_terminal = (
            [row.paid_at.hour for row in rows_by_terminal[terminal[:2]]]
            for terminal in assignments
        )
        counts = np.array(
            [np.bincount(hours, minlength=24) for hours in hours_per_terminal]
        )
        assert [row[2:4] for row in assignments] == list(
            zip(counts.sum(axis=1), counts.argmax(axis=1))
        )
        profiles = counts / counts.sum(axis=1, keepdims=True)
        labels = np.array([row.cluster_id for row in assignments])
        centroids = {
            label: profiles[labels == label].mean(axis=0) for label in set(labels)
        }
        return profiles, {
            k: np.linalg.norm(profiles - c, axis=1) for k, c in centroids.items()
        }

    def test_terminals_are_assigned_to_nearest_centroid(self, spark, either_dir):
        assignments = estimates.cluster_terminals(spark, either_dir).collect()
        _, distances = self.profiles_and_distances(assignments, either_dir)
        assigned_distances = np.array(
            [distances[row.cluster_id][index] for index, row in enumerate(assignments)]
        )
        assert [row.distance for row in assignments] == pytest.approx(
            assigned_distances, abs=1e-12
        )
        assert (
            np.mean(assigned_distances <= np.min(list(distances.values()), axis=0))
            >= 0.95
        )

    @pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
    def test_four_clusters_explain_at_least_half_of_variance(
        self, spark, data_root, scale
    ):
        assignments = estimates.cluster_terminals(
            spark, f"{data_root}/{scale}"
        ).collect()
        profiles, distances = self.profiles_and_distances(
            assignments, f"{data_root}/{scale}"
        )
        assert set(distances) == {0, 1, 2, 3}
        total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
        assert sum(row.distance**2 for row in assignments) <= total_sum_of_squares / 2

    def test_clustering_is_independent_of_partitioning(self, spark, data_root):
        silver_df = load_stored_silver(spark, f"{data_root}/sf0.01")
        result_df = cluster_terminals(silver_df.repartition(7))
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            cluster_terminals(silver_df)
        )

    def test_finds_three_small_clusters_among_20_000_terminals(self, spark):
        code = col("terminal_code")
        meter_time = format_string(
            "15/01/2024 %02d:00", when(code < 60, code % 3).otherwise(9)
        )
        silver_df = silver_frame(spark, [silver_row()]).withColumn(
            "terminal_code", explode(sequence(lit(0), lit(19_999)))
        )
        assignments_df = cluster_terminals(
            silver_df.withColumn("terminal_date", meter_time), fewest_payments=1
        )
        cluster_stats_df = (
            assignments_df.groupBy("cluster_id")
            .agg(count("*"), F.max("distance"))
            .drop("cluster_id")
        )
        assert collect_sorted_rows(cluster_stats_df) == [(20, 0.0)] * 3 + [
            (19_940, 0.0)
        ]

    def test_empty_cluster_is_reseeded(self, spark):
        rows = [
            silver_row(terminal_code=n, terminal_date=f"15/01/2024 0{n}:00")
            for n in (0, 1)
        ]
        initial_centroids = np.array([np.eye(24)[0], np.full(24, 9.0)])
        assignments_df, _ = refine_clusters(
            build_hourly_profiles(silver_frame(spark, rows), 1), initial_centroids
        )
        assert collect_sorted_rows(assignments_df, "cluster_id") == [(0,), (1,)]

    def test_identical_terminals_form_one_cluster(self, spark):
        rows = [silver_row(terminal_code=code) for code in (1, 2)] * 20
        assignments_df = cluster_terminals(silver_frame(spark, rows))
        assert (
            collect_sorted_rows(assignments_df, "cluster_id", "distance")
            == [(0, 0.0)] * 2
        )


def fit_reference_park_model(rows):
    daily_counts = Counter(row.day for row in rows)
    rows_by_terminal = plain.group_rows(rows, *TERMINAL_ID_COLUMNS)
    date_ranges = {
        t: (min(r.day for r in group), max(r.day for r in group))
        for t, group in rows_by_terminal.items()
    }
    active_days = {
        t: [d for d in daily_counts if first <= d <= last]
        for t, (first, last) in date_ranges.items()
    }
    day_factors = dict.fromkeys(daily_counts, 1.0)
    for _ in range(10):
        base_rates = {
            t: len(rows_by_terminal[t]) / sum(day_factors[d] for d in active_days[t])
            for t in rows_by_terminal
        }
        day_factors = {
            d: daily_counts[d]
            / sum(base_rates[t] for t in base_rates if d in active_days[t])
            for d in daily_counts
        }
    return [
        (
            *t,
            len(active_days[t]),
            len(rows_by_terminal[t]),
            base_rates[t] * sum(day_factors.values()),
        )
        for t in base_rates
    ]


def test_full_period_demand_against_brute_force(spark, either_dir):
    park_groups = plain.group_rows(
        plain.dated_payments(either_dir), "park_code"
    ).values()
    expected = [
        terminal for rows in park_groups for terminal in fit_reference_park_model(rows)
    ]
    assert_same_rows(
        estimates.terminal_full_period_demand(spark, either_dir).collect(), expected
    )


class TestUnusualPayments:
    def test_injected_anomalies_rank_highest_with_expected_reasons(self, spark):
        rng = random.Random(0)
        start_time = datetime(2024, 1, 15, 9)
        normal_rows = [
            silver_row(
                system_id=system_id,
                terminal_code=system_id % 3,
                terminal_date=format_meter_time(start_time, minutes=rng.randrange(480)),
                paid_duration_in_mins=(minutes := rng.choice([30, 60, 300])),
                amount=minutes / 30,
            )
            for system_id in range(10, 400)
        ]
        anomalous_rows = [
            silver_row(system_id=1, paid_duration_in_mins=30, amount=10.0),
            silver_row(system_id=2, terminal_date="15/01/2024 03:00"),
            silver_row(system_id=3, payment_mean="APP"),
        ]
        ranked_df = score_unusual_transactions(
            silver_frame(spark, normal_rows + anomalous_rows)
        )
        top_rows = collect_sorted_rows(
            ranked_df.filter("place <= 3"), "system_id", "main_reason"
        )
        assert top_rows == [(1, "price"), (2, "hour"), (3, "method")]

    def test_ranks_all_payments_by_descending_score(self, spark, odd_dir):
        scored_rows = estimates.score_unusual_transactions(spark, odd_dir).collect()
        assert_same_rows(map(ids, scored_rows), map(ids, plain.payments(odd_dir)))
        scores = np.array([row.score for row in scored_rows])
        assert scores.min() >= 0
        assert [row.place for row in scored_rows] == [
            1 + (scores > score).sum() for score in scores
        ]


class TestPriceResponse:
    @staticmethod
    def four_weeks(park, tickets_before, tickets_after, price_after):
        rows = []
        for day in range(28):
            tickets, price = (
                (tickets_before, 2.0) if day < 14 else (tickets_after, price_after)
            )
            meter_time = format_meter_time(datetime(2024, 1, 1, 9), days=day)
            rows += [
                silver_row(park_code=park, terminal_date=meter_time, amount=price)
            ] * tickets
        return rows

    def test_separates_price_effect_from_shared_seasonality(self, spark):
        control_rows = self.four_weeks(1, 10, 20, 2.0) + self.four_weeks(2, 5, 10, 2.0)
        unusable_rows = [
            silver_row(park_code=3, terminal_date=None),
            silver_row(park_code=4, amount=0),
        ]
        silver_df = silver_frame(
            spark, control_rows + unusable_rows + self.four_weeks(3, 10, 18, 2.5)
        )
        (result,) = estimate_price_response(silver_df).collect()
        assert (result.park_code, result.change_date) == (3, date(2024, 1, 15))
        assert (result.control_parks, result.days_compared) == (2, 28)
        effects = (
            result.price_change,
            result.demand_change,
            result.revenue_change,
            result.elasticity,
        )
        expected = (0.25, -0.1, 0.125, math.log(0.9) / math.log(1.25))
        assert effects == pytest.approx(expected, abs=1e-3)

    @pytest.mark.parametrize("open_days", [slice(14, None), slice(None, 17)])
    def test_control_park_opening_or_closing_does_not_bias_elasticity(
        self, spark, open_days
    ):
        partial_control_rows = self.four_weeks(2, 1, 1, 2.0)[open_days] * 10
        rows = (
            self.four_weeks(1, 10, 10, 2.0)
            + partial_control_rows
            + self.four_weeks(3, 10, 10, 2.5)
        )
        (result,) = estimate_price_response(silver_frame(spark, rows)).collect()
        assert (result.control_parks, result.elasticity) == (
            2,
            pytest.approx(0, abs=1e-5),
        )

    def test_pooled_elasticity_is_weighted_by_volume(self, spark):
        treated_rows = self.four_weeks(2, 40, 32, 2.5) + self.four_weeks(3, 5, 5, 2.5)
        silver_df = silver_frame(spark, self.four_weeks(1, 5, 5, 2.0) + treated_rows)
        high_volume_weight = 40 * 32 / 72
        low_volume_weight = 5 * 5 / 10
        expected = pytest.approx(
            -high_volume_weight / (high_volume_weight + low_volume_weight), abs=1e-3
        )
        assert (
            collect_sorted_rows(estimate_price_response(silver_df), "pooled_elasticity")
            == [(expected,)] * 2
        )

    def test_returns_no_estimate_without_control_parks(self, spark):
        single_park_df = silver_frame(spark, self.four_weeks(3, 10, 9, 2.5))
        assert estimate_price_response(single_park_df).isEmpty()

    def test_price_increases_match_zone_tariff_changes(self, spark, data_root):
        park_increases = estimates.estimate_price_response(
            spark, f"{data_root}/sf0.1"
        ).collect()
        zone_changes_df = estimates.detect_tariff_changes(spark, f"{data_root}/sf0.1")
        zone_increases_df = zone_changes_df.filter("price_after > price_before")
        assert park_increases
        assert {row[:2] for row in park_increases} <= set(
            collect_sorted_rows(zone_increases_df, "park_code", "change_date")
        )

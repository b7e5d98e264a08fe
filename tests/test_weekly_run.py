"""Tests for retries, failure handling and restarts in the two weekly pipelines."""

import os

import pytest

from kerbledger.plans import gold, silver
from kerbledger.plans.weekly_run import StageFailure, weekly_run, weekly_run_with_marts
from tests.nine_payments import NINE_PAYMENTS, RUN_TIME, EXPECTED_TUESDAY_TO_MONDAY
from tests.support import (
    SimulatedInterruption,
    bronze_row,
    collect_sorted_rows,
    read_visible_files,
    write_export,
)


@pytest.fixture
def run(spark, tmp_path, database):
    def run_job(job, rows, **kwargs):
        write_export(tmp_path / "raw" / "town.csv", rows)
        exports_dir = str(tmp_path / "raw")
        root = str(tmp_path)
        return job(spark, exports_dir, root, RUN_TIME, database=database, **kwargs)

    return run_job


def inject_transient_failures(monkeypatch, module, name, times) -> list:
    """Patch a function to fail on its first `times` calls and return the list of recorded calls."""
    calls, original_func = [], getattr(module, name)

    def flaky_wrapper(*args):
        calls.append(args)
        if len(calls) <= times:
            raise SimulatedInterruption
        return original_func(*args)

    monkeypatch.setattr(module, name, flaky_wrapper)
    return calls


def test_supports_relative_paths_with_spaces(spark, tmp_path, database):
    write_export(tmp_path / "new exports" / "town.csv", NINE_PAYMENTS)
    exports_dir, root = (
        os.path.relpath(tmp_path / name) for name in ("new exports", "data lake")
    )
    report = weekly_run(
        spark, exports_dir, root, RUN_TIME, pause_seconds=0, database=database
    )
    assert report.collect() == EXPECTED_TUESDAY_TO_MONDAY
    assert spark.table(f"{database}.processed").count() == 9


def test_stage_succeeds_after_two_retries(spark, run, database, monkeypatch):
    calls = inject_transient_failures(monkeypatch, gold, "publish_latest", times=2)
    assert (
        run(weekly_run, NINE_PAYMENTS, pause_seconds=0).collect()
        == EXPECTED_TUESDAY_TO_MONDAY
    )
    assert len(calls) == 3
    assert spark.table(f"{database}.processed").count() == 9


def test_run_fails_after_three_attempts_and_succeeds_on_restart(
    run, tmp_path, monkeypatch
):
    inject_transient_failures(monkeypatch, gold, "write_weekly_report", times=3)
    with pytest.raises(StageFailure) as exc_info:
        run(weekly_run, NINE_PAYMENTS, pause_seconds=0)
    assert exc_info.value.stage == "silver_to_gold"
    assert read_visible_files(tmp_path / "gold") == {}

    assert run(weekly_run, NINE_PAYMENTS).collect() == EXPECTED_TUESDAY_TO_MONDAY
    assert len(read_visible_files(tmp_path / "gold")) == 2


def test_rejected_delivery_is_not_retried_or_published(run, tmp_path, monkeypatch):
    calls = inject_transient_failures(monkeypatch, silver, "bronze_to_silver", times=0)
    with pytest.raises(StageFailure, match="bronze_to_silver.*non_negative"):
        run(weekly_run, [bronze_row(amount="-1")])
    assert len(calls) == 1
    assert list(read_visible_files(tmp_path)) == ["raw/town.csv"]


def test_all_six_stages_succeed_on_valid_data(run):
    run_log = run(weekly_run_with_marts, NINE_PAYMENTS[:3], silver_format="parquet")
    assert collect_sorted_rows(run_log) == [
        (1, "bronze_to_silver", "succeeded", 3, None),
        (2, "catalog_silver", "succeeded", 3, None),
        (3, "silver_to_gold", "succeeded", 0, None),
        (4, "build_star_schema", "succeeded", 2, None),
        (5, "run_data_tests", "succeeded", 0, None),
        (6, "read_latest_report", "succeeded", 0, None),
    ]


def test_failed_data_tests_skip_report_read_but_keep_upstream_outputs(
    spark, run, tmp_path
):
    run(weekly_run_with_marts, NINE_PAYMENTS)
    *_, tests_stage, report_stage = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "run_log"))
    )
    assert tests_stage[:4] == (5, "run_data_tests", "failed", 5)
    assert "dim_terminals.terminal_pk.unique" in tests_stage[4]
    assert report_stage == (6, "read_latest_report", "skipped", None, None)
    assert all(
        read_visible_files(tmp_path / output) for output in ("silver", "gold", "marts")
    )


def test_rejected_delivery_skips_all_downstream_stages(run):
    first_stage, *downstream_stages = collect_sorted_rows(
        run(weekly_run_with_marts, [])
    )
    assert first_stage[:4] == (1, "bronze_to_silver", "failed", None)
    assert [stage[2:] for stage in downstream_stages] == [("skipped", None, None)] * 5

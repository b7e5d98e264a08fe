"""Tests for computing, publishing and resolving weekly reports."""

import json
from datetime import date, datetime

import pytest

from kerbledger.operators.report_stores import resolve_latest_reports
from kerbledger.operators.standardize import standardize
from kerbledger.operators.weekly import Boundary, report_days, weekly_summary
from kerbledger.plans import gold as jobs
from kerbledger.schemas import GOLD_SCHEMA, GOLD_LABELS
from kerbledger.sources import files
from kerbledger.sources.gold import ReportUnavailable, read_latest_report
from kerbledger.sources.silver import (
    read_silver_by_day,
    write_silver,
    write_silver_by_day,
)
from kerbledger.sources.whole_files import read_store_objects
from tests.nine_payments import (
    EXPECTED_MONDAY_TO_SUNDAY,
    NINE_PAYMENTS,
    RUN_TIME,
    EXPECTED_TUESDAY_TO_MONDAY,
)
from tests.support import (
    SimulatedInterruption,
    bronze_frame,
    interrupt,
    read_csv_file,
    collect_sorted_rows,
    silver_frame,
    silver_row,
    read_visible_files,
)

POINTER_PATH = "weekly_summary/latest_report.json"
REPORT_PATH = "weekly_summary/week_15012024_21012024/report.csv"


@pytest.fixture
def silver(spark):
    return standardize(bronze_frame(spark, NINE_PAYMENTS))


def publish(silver, gold_path, run_time=RUN_TIME):
    return jobs.publish_last_week(silver, str(gold_path), run_time, Boundary.CALENDAR)


def read_latest_report_folder(gold_path) -> str:
    return json.loads((gold_path / POINTER_PATH).read_text())["folder_name"]


@pytest.mark.parametrize(
    "run_time, boundary, first_day",
    [
        (datetime(2024, 1, 22), Boundary.CALENDAR, 15),
        (datetime(2024, 1, 28, 23, 59), Boundary.CALENDAR, 15),
        (datetime(2024, 1, 22), Boundary.RUN_TIME, 15),
        (datetime(2024, 1, 24, 0, 1), Boundary.RUN_TIME, 16),
    ],
)
def test_report_days_respects_week_boundary(run_time, boundary, first_day):
    assert report_days(run_time, boundary) == [
        date(2024, 1, first_day + n) for n in range(7)
    ]


def test_weekly_summary_matches_expected_rows(silver):
    assert weekly_summary(silver, RUN_TIME).collect() == EXPECTED_MONDAY_TO_SUNDAY
    assert (
        weekly_summary(silver, RUN_TIME, Boundary.RUN_TIME).collect()
        == EXPECTED_TUESDAY_TO_MONDAY
    )


def test_date_partitioned_silver_produces_same_summary(spark, silver, tmp_path):
    write_silver_by_day(silver, str(tmp_path))
    partitioned_df = read_silver_by_day(spark, str(tmp_path))
    assert (
        weekly_summary(partitioned_df, RUN_TIME).collect() == EXPECTED_MONDAY_TO_SUNDAY
    )


def test_silver_to_gold_publishes_one_report_and_pointer(spark, silver, tmp_path):
    silver_path = str(tmp_path / "silver")
    gold_path = tmp_path / "gold"
    write_silver(silver, silver_path)
    assert (
        jobs.silver_to_gold(spark, silver_path, str(gold_path), RUN_TIME)
        == "week_15012024_21012024/"
    )
    assert set(read_visible_files(gold_path)) == {POINTER_PATH, REPORT_PATH}
    assert read_latest_report_folder(gold_path) == "week_15012024_21012024/"
    assert (
        read_latest_report(spark, str(gold_path)).collect()
        == EXPECTED_TUESDAY_TO_MONDAY
    )


def test_report_sorts_by_revenue_then_park_and_avoids_scientific_notation(
    spark, tmp_path
):
    park_amounts = [
        ("unknown", None),
        ("b", 2.0),
        ("a", 2.0),
        ("rich", 2e7),
        ("poor", 0.0),
    ]
    publish(
        silver_frame(spark, [silver_row(park=p, amount=a) for p, a in park_amounts]),
        tmp_path,
    )
    header, *rows = read_csv_file(tmp_path / REPORT_PATH)
    assert header == list(GOLD_LABELS.values())
    assert [row[:2] for row in rows] == [
        ["rich", "20000000.00"],
        ["a", "2.00"],
        ["b", "2.00"],
        ["poor", "0.00"],
        ["unknown", ""],
    ]


def test_rerun_overwrites_only_its_week_even_with_empty_report(spark, silver, tmp_path):
    publish(silver, tmp_path, datetime(2024, 1, 15))
    publish(silver, tmp_path)
    original_files = read_visible_files(tmp_path)

    publish(silver_frame(spark, []), tmp_path)
    assert read_latest_report(spark, str(tmp_path)).isEmpty()
    header = ",".join(GOLD_LABELS.values())
    assert read_visible_files(tmp_path) == original_files | {
        REPORT_PATH: f"{header}\n".encode()
    }


def test_interrupted_publish_preserves_previous_report(silver, tmp_path, monkeypatch):
    publish(silver, tmp_path, datetime(2024, 1, 15))
    original_files = read_visible_files(tmp_path)
    monkeypatch.setattr(files, "move_into_place", interrupt)
    with pytest.raises(SimulatedInterruption):
        publish(silver, tmp_path)
    assert read_visible_files(tmp_path) == original_files


def test_backfill_publishes_completed_weeks_and_points_to_latest(
    spark, tmp_path, monkeypatch
):
    days = ["31/12/2023", "01/01/2024", "07/01/2024", "22/01/2024"]
    silver = silver_frame(
        spark, [silver_row(terminal_date=f"{day} 07:00") for day in days]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(jobs, "advance_latest", interrupt)
        jobs.backfill_weekly_reports(silver, str(tmp_path), RUN_TIME)

    week_starts = jobs.backfill_weekly_reports(silver, str(tmp_path), RUN_TIME)
    assert week_starts == [date(2023, 12, 25), date(2024, 1, 1)]
    assert len(read_visible_files(tmp_path)) == 3
    assert read_latest_report_folder(tmp_path) == "week_01012024_07012024/"
    assert collect_sorted_rows(
        read_latest_report(spark, str(tmp_path)), "total_transactions"
    ) == [(2,)]


# These pointers are deliberately missing or invalid.
@pytest.mark.parametrize(
    "pointer, status",
    [
        (None, "no_pointer"),
        ('{"folder_name": "we', "bad_json"),
        ('["marked/"]', "bad_json"),
        ('{"folder": "marked/"}', "no_folder_name"),
        ('{"folder_name": "gone/"}', "empty_folder"),
        ('{"folder_name": "marked/"}', "no_csv"),
    ],
)
def test_report_lookup_failure_raises_with_specific_status(
    spark, tmp_path, pointer, status
):
    (tmp_path / "weekly_summary" / "marked").mkdir(parents=True)
    (tmp_path / "weekly_summary" / "marked" / "_SUCCESS").touch()
    if pointer is not None:
        (tmp_path / POINTER_PATH).write_text(pointer)
    with pytest.raises(ReportUnavailable) as exc_info:
        read_latest_report(spark, str(tmp_path))
    assert exc_info.value.status == status


def test_invalid_pointer_does_not_affect_other_stores(spark, silver, tmp_path):
    stores = {name: str(tmp_path / name) for name in ("broken", "sound")}
    for folder in stores.values():
        publish(silver, folder)
    files.write_text(spark, f"{stores['broken']}/{POINTER_PATH}", "{}")

    reports_df = resolve_latest_reports(read_store_objects(spark, stores))
    assert collect_sorted_rows(reports_df, "store_name", "line_number", "status") == [
        ("broken", 0, "no_folder_name"),
        ("sound", 1, "ok"),
        ("sound", 2, "ok"),
    ]
    assert (
        collect_sorted_rows(reports_df.filter("status = 'ok'"), *GOLD_SCHEMA)
        == EXPECTED_MONDAY_TO_SUNDAY
    )


def test_republished_week_contains_one_csv(spark, silver, tmp_path):
    week_dir = (tmp_path / REPORT_PATH).parent
    week_dir.mkdir(parents=True)
    for name in ("a.csv", "b.csv"):
        (week_dir / name).write_text("stale")
    publish(silver, tmp_path)
    assert [path.name for path in week_dir.glob("*.csv")] == ["a.csv"]
    assert [path.read_text() for path in week_dir.glob("b.csv.superseded-*")] == [
        "stale"
    ]
    assert (
        read_latest_report(spark, str(tmp_path)).collect() == EXPECTED_MONDAY_TO_SUNDAY
    )

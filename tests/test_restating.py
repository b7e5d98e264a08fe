"""Test rewrite scope and failure recovery for correction runs and the cleaned star schema."""

from datetime import date, datetime

import pytest

from kerbledger.plans import clean_marts
from kerbledger.plans.corrections import FACT_MEASURES, CorrectionRun
from kerbledger.plans.star_schema import DataTestFailure
from kerbledger.schemas import SILVER_SCHEMA
from kerbledger.sources import gold
from tests.support import (
    SimulatedInterruption,
    bronze_frame,
    bronze_row,
    sort_rows,
    interrupt,
    collect_sorted_rows,
    silver_frame,
    silver_row,
    read_visible_files,
)


def test_interrupted_correction_completes_on_retry_and_preserves_unaffected_outputs(
    spark, tmp_path, monkeypatch
):
    run = CorrectionRun(spark, str(tmp_path), datetime(2024, 2, 5))
    first_day = date(2024, 1, 1)
    misdated_row = silver_row(
        system_id=2, terminal_date="22/01/2024 09:00", park="Typo"
    )
    run.start(
        silver_frame(
            spark, [silver_row(terminal_date="01/01/2024 09:00"), misdated_row]
        )
    )
    first_report = tmp_path / "gold/weekly_summary/week_01012024_07012024/report.csv"
    published_at = first_report.stat().st_mtime_ns

    correction_df = bronze_frame(
        spark, [bronze_row(system_id=2, server_date="01/02/2024 00:00")]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(gold, "write_weekly_reports", interrupt)
        run.apply(correction_df, "resent")
    run.apply(correction_df, "resent")

    periods = [(first_day, 1, 1, 2.0), (date(2024, 1, 15), 1, 1, 2.0)]
    outputs = sorted([*FACT_MEASURES, "weekly_report"])
    assert collect_sorted_rows(run.figures()) == [
        (name, *period) for name in outputs for period in periods
    ]
    assert collect_sorted_rows(run.read("dim_parks"), "park_name") == [("IRL_Dublin",)]
    assert run.read("dim_dates").count() == 15
    assert (
        gold.latest_folder_name(spark, f"{tmp_path}/gold") == "week_15012024_21012024/"
    )
    assert gold.read_weekly_reports(
        spark, f"{tmp_path}/gold", [date(2024, 1, 22)]
    ).isEmpty()
    assert first_report.stat().st_mtime_ns == published_at
    assert (
        len(list(tmp_path.glob(f"marts/fact_*/data/*/transaction_date={first_day}")))
        == 3
    )

    files_before = [
        read_visible_files(tmp_path / layer) for layer in ("silver", "marts", "gold")
    ]
    run.apply(correction_df, "resent")
    assert [
        read_visible_files(tmp_path / layer) for layer in ("silver", "marts", "gold")
    ] == files_before


def test_clean_marts_quarantine_invalid_rows_and_publish_only_when_data_tests_pass(
    spark, tmp_path, database, monkeypatch
):
    valid_rows = [
        silver_row(zone_desc="Blue", park=None),
        silver_row(system_id=2, payment_mean="", park=""),
    ]
    rejections = [
        (valid_rows[1], "repeated_id"),
        (silver_row(amount=1.0, park=None), "repeated_id"),
        (silver_row(park_code=None), "missing_id"),
        (silver_row(terminal_date="?"), "bad_time"),
        (silver_row(amount=None), "bad_amount"),
        (silver_row(payment_mean="APP"), "unknown_method"),
    ]
    silver_frame(spark, valid_rows + [row for row, _ in rejections]).createTempView(
        database
    )
    published_db = clean_marts.publish_clean_marts(
        spark, database, str(tmp_path)
    ).database
    quarantine_df = spark.read.parquet(f"{tmp_path}/{published_db}/quarantine")
    assert collect_sorted_rows(quarantine_df) == sort_rows(
        (*row.values(), reason) for row, reason in rejections
    )

    monkeypatch.setattr(
        clean_marts, "split_clean_rows", lambda df: (df, df.select(*SILVER_SCHEMA))
    )
    with pytest.raises(DataTestFailure):
        clean_marts.publish_clean_marts(spark, database, str(tmp_path))
    spark.sql(f"DROP DATABASE {published_db} CASCADE")
    facts_df = clean_marts.get_published_marts(spark, str(tmp_path)).read(
        "fact_daily_terminal"
    )
    assert collect_sorted_rows(
        facts_df, "park_name", "zone_name", "total_transactions"
    ) == [("unknown", "Red", 2)]

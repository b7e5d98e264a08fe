"""Tests that streaming jobs produce the same tables regardless of batching and restarts."""

import json
import random
from collections.abc import Callable
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

import duckdb
import pytest

from kerbledger.functions.money import cast_decimals_to_doubles
from kerbledger.operators.faults import BRONZE_ID_COLUMNS
from kerbledger.queries import live
from kerbledger.schemas import BRONZE_HEADERS
from kerbledger.sources.gold import latest_folder_name
from kerbledger.sources.silver import read_silver
from kerbledger.sources.snapshots import open_table
from kerbledger.sources.tables import TABLE_SCHEMAS
from kerbledger.streaming import loading, resends, revenue, runtime, terminals
from kerbledger.streaming.arrivals import stream_bronze, stream_table, stream_uploads
from kerbledger.streaming.runtime import await_queries
from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    bronze_row,
    csv_text,
    read_csv_file,
    collect_sorted_rows,
    settings,
    silver_row,
    write_data_dir,
    write_export,
    write_parquet,
)


class Job(NamedTuple):
    tables: tuple[str, ...]
    start: Callable
    read: Callable


def with_unioned_streams(start):
    return lambda new_df, resent_df, root: start(new_df.unionByName(resent_df), root)


NEW = ("meter_exports",)
BOTH = ("meter_exports", "resent_exports")
JOBS = {
    "stream_bronze_to_silver": Job(
        BOTH,
        with_unioned_streams(loading.start_bronze_to_silver),
        lambda spark, root: read_silver(spark, f"{root}/silver", "parquet"),
    ),
    "stream_export_files": Job(
        ("export_files",), loading.start_upload_loader, loading.read_ledger
    ),
    "stream_quality_monitor": Job(
        BOTH, with_unioned_streams(loading.start_quality_monitor), loading.read_quality
    ),
    "stream_daily_park_facts": Job(
        NEW,
        revenue.start_daily_park_facts,
        lambda spark, root: cast_decimals_to_doubles(
            revenue.read_daily_park_facts(spark, root)
        ),
    ),
    "stream_weekly_reports": Job(
        NEW,
        lambda bronze, root: revenue.start_weekly_reports(bronze, root, f"{root}/gold"),
        revenue.read_weekly_summaries,
    ),
    "stream_sliding_revenue": Job(
        NEW, revenue.start_sliding_revenue, revenue.read_sliding_revenue
    ),
    "stream_match_corrections": Job(
        ("silver_transactions", "resent_exports"),
        resends.start_correction_matcher,
        resends.read_adjustments,
    ),
    "stream_terminal_status": Job(
        NEW, terminals.start_terminal_status, terminals.read_terminal_status
    ),
    "stream_terminal_sessions": Job(
        NEW, terminals.start_terminal_sessions, terminals.read_terminal_sessions
    ),
}


def await_streams(queries) -> None:
    await_queries(*(queries if isinstance(queries, tuple) else [queries]))


def delete_checkpoint_commit(root, batch_id: int) -> None:
    """Delete a batch's checkpoint commits to simulate a crash after its output was written."""
    commits = list(root.glob(f"checkpoints/*/commits/*{batch_id}*"))
    assert commits
    for path in commits:
        path.unlink()


def make_extreme_timestamp_rows() -> dict[str, list]:
    """Return rows for each table with the earliest and latest parseable timestamps."""
    pairs = [
        ("01/01/0001 00:00", "01/01/0001 00:01"),
        ("31/12/9999 23:58", "31/12/9999 23:59"),
    ]
    exports = [
        bronze_row(meter_date=time, server_date=time) for pair in pairs for time in pair
    ]
    return {
        "meter_exports": exports,
        "resent_exports": exports,
        "silver_transactions": [
            silver_row(terminal_date=t, server_time=t) for t, _ in pairs
        ],
        "export_files": [("wild.csv", datetime.max, csv_text(exports))],
    }


def split_into_three_batches(tables: dict, name: str) -> list[list]:
    """Randomly split a table into three batches, adding extreme-timestamp rows to the second."""
    shuffled = random.Random(0).sample(tables[name], len(tables[name]))
    return [
        shuffled[0::3],
        shuffled[1::3] + make_extreme_timestamp_rows()[name],
        shuffled[2::3],
    ]


@pytest.fixture(scope="module")
def arrived_dir(tmp_path_factory, odd_tables):
    tables = {
        name: sum(split_into_three_batches(odd_tables, name), [])
        for name in make_extreme_timestamp_rows()
    }
    return write_data_dir(tmp_path_factory.mktemp("arrived"), **tables)


def run_with_restarts(spark, folder, job: Job, tables: dict):
    """Run the job once for each of three batches, replaying the second, and return its output."""
    root = folder / "job"
    for batch_id in range(3):
        for table in job.tables:
            batch_path = folder / f"{table}.parquet" / f"{batch_id}.parquet"
            write_parquet(
                batch_path,
                TABLE_SCHEMAS[table],
                split_into_three_batches(tables, table)[batch_id],
            )
        streams = (stream_table(spark, str(folder), table) for table in job.tables)
        await_streams(job.start(*streams, str(root)))
        if batch_id == 1:
            delete_checkpoint_commit(root, batch_id)
    return job.read(spark, str(root))


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unaffected_by_restarts_and_late_rows(
    spark, tmp_path, odd_tables, arrived_dir, name
):
    result = run_with_restarts(spark, tmp_path, JOBS[name], odd_tables)
    # Window bounds around extreme timestamps overflow `datetime`; DuckDB returns those as strings.
    rows = duckdb.from_arrow(result.toArrow()).fetchall()
    assert_matches_sql(result.dtypes, rows, getattr(live, name), arrived_dir)


def test_deduplication_keeps_each_payment_from_its_first_batch(
    spark, tmp_path, odd_tables
):
    first_seen = {}
    for rows in split_into_three_batches(odd_tables, "meter_exports"):
        for row in sorted(
            rows, key=lambda r: plain.read_time(r["server_date"]) or datetime.max
        ):
            payment_key = (
                *(row[name] for name in BRONZE_ID_COLUMNS),
                plain.read_time(row["meter_date"]),
            )
            cents = plain.read_cents(plain.read_number(row["amount"]))
            if None not in payment_key:
                amount = None if cents is None else cents / 100
                first_seen.setdefault(
                    (*payment_key, amount), plain.read_time(row["server_date"])
                )

    job = Job(NEW, resends.start_resend_filter, resends.read_distinct_payments)
    result = run_with_restarts(spark, tmp_path, job, odd_tables)
    assert_same_rows(
        result.collect(),
        [(*key, server_time) for key, server_time in first_seen.items()],
    )


def ingest_batch(spark, tmp_path, start, name, rows, *folders):
    write_export(tmp_path / "raw" / f"{name}.csv", rows)
    await_streams(
        start(stream_bronze(spark, str(tmp_path / "raw")), str(tmp_path), *folders)
    )


def test_quarantined_rows_keep_raw_values_and_failure_reasons(spark, tmp_path):
    rows = [bronze_row(), bronze_row(amount="-02.0"), bronze_row(paid_duration="3601")]
    ingest_batch(spark, tmp_path, loading.start_bronze_to_silver, "monday", rows)
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantined_df, "amount", "reasons") == [
        ("-02.0", "negative_value"),
        ("2.0", "paid_exceeds_total"),
    ]


def test_duplicate_upload_after_restart_loads_no_rows(spark, tmp_path):
    for name in ("first", "again"):
        path = tmp_path / "raw" / f"{name}.csv"
        write_export(path, [bronze_row()] * 2, headers=BRONZE_HEADERS[::-1])
        uploads = stream_uploads(spark, str(tmp_path / "raw"))
        await_streams(loading.start_upload_loader(uploads, str(tmp_path)))

    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "bronze")), "park_code")
        == [("3734",)] * 2
    )
    assert collect_sorted_rows(
        loading.read_ledger(spark, str(tmp_path)), "uploads", "loaded_rows"
    ) == [(2, 2)]


def test_late_rows_republish_their_week_without_moving_the_pointer_back(
    spark, tmp_path
):
    reports_dir = tmp_path / "gold" / "weekly_summary"
    late_row = bronze_row(meter_date="31/12/2023 09:00")
    latest_row = bronze_row()
    latest_report = reports_dir / "week_15012024_21012024" / "report.csv"
    start = revenue.start_weekly_reports
    gold_path = str(tmp_path / "gold")
    ingest_batch(spark, tmp_path, start, "monday", [late_row, latest_row], gold_path)
    published_at = latest_report.stat().st_mtime_ns

    ingest_batch(spark, tmp_path, start, "tuesday", [late_row], gold_path)
    assert (
        read_csv_file(reports_dir / "week_25122023_31122023" / "report.csv")[1][1]
        == "4.00"
    )
    assert latest_report.stat().st_mtime_ns == published_at
    pointer = json.loads((reports_dir / "latest_report.json").read_text())
    assert pointer == {"folder_name": "week_15012024_21012024/"}


@pytest.mark.parametrize(
    "guard, pointer",
    [
        ({}, "week_27129999_020110000/"),
        ({"as_of": date(2024, 1, 15)}, "week_15012024_21012024/"),
    ],
)
def test_pointer_targets_latest_week_up_to_optional_as_of_date(
    spark, tmp_path, guard, pointer
):
    days = ("01/01/0001", "15/01/2024", "31/12/9999")
    rows = [bronze_row(meter_date=f"{day} 09:00") for day in days]
    gold_path = tmp_path / "gold"
    start = partial(revenue.start_weekly_reports, **guard)
    ingest_batch(spark, tmp_path, start, "monday", rows, str(gold_path))
    assert sorted(
        report.parent.name for report in gold_path.glob("*/*/report.csv")
    ) == [
        "week_01010001_07010001",
        "week_15012024_21012024",
        "week_27129999_020110000",
    ]
    assert latest_folder_name(spark, str(gold_path)) == pointer


def test_late_payment_merges_two_sessions_across_midnight(spark, tmp_path):
    def ingest_and_read_sessions(name, *timestamps):
        rows = [bronze_row(meter_date=timestamp) for timestamp in timestamps]
        ingest_batch(spark, tmp_path, terminals.start_terminal_sessions, name, rows)
        return collect_sorted_rows(
            terminals.read_terminal_sessions(spark, str(tmp_path)), "transactions"
        )

    assert ingest_and_read_sessions(
        "first", "15/01/2024 23:30", "16/01/2024 00:28"
    ) == [(1,), (1,)]
    assert ingest_and_read_sessions("late", "15/01/2024 23:59") == [(3,)]


def test_starting_stream_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    ingest_batch(spark, tmp_path, resends.start_resend_filter, "empty", [])
    assert spark.conf.getAll == original_conf
    assert resends.read_distinct_payments(spark, str(tmp_path)).isEmpty()


def test_small_state_store_limits_partition_count(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        ingest_batch(
            spark, tmp_path, revenue.start_daily_park_facts, "monday", [bronze_row()]
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    assert len(list(tmp_path.glob("checkpoints/park_facts/state/0/[0-9]*"))) == 16


def test_csv_stream_maps_columns_by_name_and_isolates_malformed_records(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    valid_rows = [bronze_row(address='two\r\n"lines"'), bronze_row(system_id=2)]
    headers = ("X", *BRONZE_HEADERS[::-1])
    write_export(
        raw_dir / "reordered.csv", valid_rows, headers=headers, line_end="\r\n"
    )
    # Deliberately malformed: two unclosed quotes and one extra comma.
    csv_template = csv_text(
        [bronze_row(system_id=system_id, address="{}") for system_id in (3, 4, 5)]
    )
    (raw_dir / "broken.csv").write_text(
        "\ufeff" + csv_template.format('"open', '"too', "a,b"), "utf-8"
    )
    await_streams(
        loading.start_bronze_to_silver(
            stream_bronze(spark, str(raw_dir)), str(tmp_path)
        )
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/silver"), "system_id", "address", "amount"
    ) == [
        (1, 'two\r\n"lines"', 2.0),
        (2, "1 Main Street, Dublin", 2.0),
        (3, '"open', 2.0),
        (4, '"too', 2.0),
        (None, None, None),
    ]


def test_terminal_status_stores_per_batch_deltas_until_compaction(spark, tmp_path):
    def ingest_and_read_stored_rows(name, *meter_codes):
        start = partial(terminals.start_terminal_status, compact_after=2)
        ingest_batch(
            spark,
            tmp_path,
            start,
            name,
            [bronze_row(meter_code=code) for code in meter_codes],
        )
        return collect_sorted_rows(
            open_table(spark, f"{tmp_path}/status").read(), "batch", "meter_code"
        )

    assert ingest_and_read_stored_rows("all", 1, 2) == [(0, 1), (0, 2)]
    assert ingest_and_read_stored_rows("one", 2) == [(0, 1), (0, 2), (1, 2)]
    assert ingest_and_read_stored_rows("again", 2) == [(-1, 1), (-1, 2)]
    delete_checkpoint_commit(tmp_path, 2)
    ingest_and_read_stored_rows("none")
    status_df = terminals.read_terminal_status(spark, str(tmp_path))
    assert collect_sorted_rows(status_df, "meter_code", "transactions") == [
        (1, 1),
        (2, 3),
    ]


def test_stream_expires_superseded_table_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "KEPT_VERSIONS", 1)
    with settings(spark, {runtime.SMALL_STATE_PARTITIONS_KEY: "1"}):
        for name in "abcd":
            ingest_batch(
                spark, tmp_path, revenue.start_daily_park_facts, name, [bronze_row()]
            )
    table = open_table(spark, f"{tmp_path}/park_facts")
    assert collect_sorted_rows(table.read(), "total_transactions") == [(4,)]
    assert collect_sorted_rows(
        spark.read.parquet(*table.superseded_folders()), "total_transactions"
    ) == [(3,)]

"""Test that incremental loads into stored tables are atomic and idempotent."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from kerbledger.operators.large_groups import BROADCAST_THRESHOLD_CONF
from kerbledger.operators.versions import get_latest_versions, compute_merge_changes
from kerbledger.plans import compaction, incremental
from kerbledger.schemas import SILVER_SCHEMA
from kerbledger.sources import files
from kerbledger.sources.scratch import truncate_lineage
from kerbledger.sources.silver import DAY_COLUMN, silver_store
from kerbledger.sources.snapshots import SnapshotTable
from kerbledger.sources.tables import TABLE_SCHEMAS
from tests.support import (
    SimulatedInterruption,
    bronze_frame,
    bronze_row,
    make_df,
    interrupt,
    collect_sorted_rows,
    settings,
    count_shuffled_rows,
    silver_frame,
    silver_row,
    read_visible_files,
)

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


def counts(spark, *rows):
    return make_df(spark, {"day": "date", "name": "string", "n": "int"}, rows)


def test_upsert_matches_null_keys_and_preserves_other_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "day")
    table.create(counts(spark, (MONDAY, "a", 1), (None, None, 2), (None, "b", 3)))
    previous_df = table.read()
    files_before = table.read([MONDAY]).inputFiles()

    table.upsert(counts(spark, (None, None, 4), (TUESDAY, "a", 5)), ["day", "name"])
    assert collect_sorted_rows(table.read(), "n") == [(1,), (3,), (4,), (5,)]
    assert collect_sorted_rows(previous_df, "n") == [(1,), (2,), (3,)]
    assert table.read([MONDAY]).inputFiles() == files_before
    assert collect_sorted_rows(
        spark.read.parquet(*table.superseded_folders()), "n"
    ) == [(2,), (3,)]


def test_read_before_create_and_repeated_create_raise(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "day")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(counts(spark))
    assert (table.read().columns, table.read().count()) == (["day", "name", "n"], 0)
    with pytest.raises(FileExistsError):
        table.create(counts(spark))


def test_concurrent_write_conflict_fails_second_commit(spark, tmp_path, monkeypatch):
    table = SnapshotTable(spark, str(tmp_path), "day")

    def commit_after_concurrent_write(*args, **kwargs):
        monkeypatch.undo()
        table.replace(counts(spark, (MONDAY, "rival", 1)))
        files.write_text(*args, **kwargs)

    monkeypatch.setattr(files, "write_text", commit_after_concurrent_write)
    with pytest.raises(Py4JJavaError, match="already exists"):
        table.replace(counts(spark, (MONDAY, "slower", 2)))
    assert collect_sorted_rows(table.read(), "name") == [("rival",)]


def test_get_latest_versions_keeps_entire_latest_row(spark):
    latest = silver_row(server_time="01/02/2024 00:00", amount=1.005, address="new")
    other_terminal = silver_row(terminal_code=2)
    versions = [
        silver_row(amount=9.0),
        latest,
        latest,
        silver_row(server_time="?"),
        other_terminal,
    ]
    latest_df = get_latest_versions(silver_frame(spark, versions))
    assert collect_sorted_rows(latest_df) == collect_sorted_rows(
        silver_frame(spark, [latest, other_terminal])
    )


class TestMerge:
    STAYING = [silver_row(system_id=2, terminal_date="16/01/2024 09:00")] * 2
    STORED = [silver_row(system_id=1), silver_row(system_id=1, amount=3.0), *STAYING]
    MOVED, RESENT = "17/01/2024 09:00", "18/01/2024 09:00"
    DELIVERY = [
        bronze_row(system_id=1, meter_date=MOVED, server_date=RESENT, address="new"),
        bronze_row(system_id=2, amount="99"),
        bronze_row(system_id=3, meter_date=MOVED),
        bronze_row(system_id=4, amount="-1"),
    ]

    @pytest.fixture
    def table(self, spark, tmp_path):
        incremental.init_silver_store(
            silver_frame(spark, self.STORED), str(tmp_path / "silver")
        )
        return silver_store(spark, str(tmp_path / "silver"))

    def merge(self, table):
        bronze_df = bronze_frame(table.spark, self.DELIVERY)
        return incremental.merge_into_silver(
            bronze_df, "resent", table.path, f"{table.path}-refused"
        )

    @pytest.mark.parametrize("broadcast_limit", [0, 100])
    def test_upserts_full_rows_and_rewrites_only_affected_partitions(
        self, spark, table, monkeypatch, broadcast_limit
    ):
        monkeypatch.setattr(incremental, "FEW_CHANGES", broadcast_limit)
        files_before = table.read([TUESDAY]).inputFiles()
        with settings(spark, {BROADCAST_THRESHOLD_CONF: str(64 * broadcast_limit)}):
            changes_df = self.merge(table)

        assert collect_sorted_rows(changes_df, "system_id", "action") == [
            (1, "updated"),
            (3, "inserted"),
        ]
        updated = silver_row(
            terminal_date=self.MOVED, server_time=self.RESENT, address="new"
        )
        expected = [
            updated,
            silver_row(system_id=3, terminal_date=self.MOVED),
            *self.STAYING,
        ]
        assert collect_sorted_rows(table.read(), *SILVER_SCHEMA) == collect_sorted_rows(
            silver_frame(spark, expected)
        )
        assert table.read([TUESDAY]).inputFiles() == files_before

    def test_is_idempotent(self, spark, table, tmp_path):
        self.merge(table)
        files_before = read_visible_files(tmp_path / "silver")
        assert self.merge(table).isEmpty()
        assert read_visible_files(tmp_path / "silver") == files_before
        rejected_df = spark.read.parquet(f"{table.path}-refused")
        assert collect_sorted_rows(rejected_df, "system_id", "reasons") == [
            (4, "negative_value")
        ]

    def test_failure_before_commit_leaves_table_unchanged(
        self, spark, table, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
            patch.setattr(files, "move_into_place", interrupt)
            self.merge(table)
        assert collect_sorted_rows(table.read(), *SILVER_SCHEMA) == collect_sorted_rows(
            silver_frame(spark, self.STORED)
        )

        self.merge(table)
        assert collect_sorted_rows(table.read(), "system_id") == [
            (1,),
            (2,),
            (2,),
            (3,),
        ]


def test_small_delivery_does_not_shuffle_unmatched_stored_rows(spark):
    stored_df = truncate_lineage(
        silver_frame(spark, [silver_row(system_id=n) for n in range(5000)])
    )
    delivery_rows = [
        silver_row(system_id=n, server_time="01/02/2024 00:00")
        for n in range(4993, 5003)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changes_df = compute_merge_changes(
            stored_df, silver_frame(spark, delivery_rows)
        )
        assert count_shuffled_rows(changes_df) == 10 + 7


class TestCompaction:
    ARRIVALS = [*["15/01/2024 11:00"] * 5, *["22/01/2024 00:00"] * 2, "?"]
    ROWS = [
        *(silver_row(server_time=time, system_id=n) for n, time in enumerate(ARRIVALS)),
        *[silver_row(terminal_date="16/01/2024 09:00")] * 5,
    ]

    @pytest.fixture
    def table(self, spark, tmp_path):
        silver_df = truncate_lineage(silver_frame(spark, self.ROWS).repartition(3))
        compaction.write_silver_by_delivery(silver_df, str(tmp_path), rows_per_file=4)
        return silver_store(spark, str(tmp_path))

    def assert_holds(self, table, monday_files):
        file_counts_df = compaction.count_stored_files(table.spark, table.path)
        assert collect_sorted_rows(file_counts_df) == [
            (MONDAY, monday_files),
            (TUESDAY, 2),
        ]
        assert collect_sorted_rows(table.read(), *SILVER_SCHEMA) == collect_sorted_rows(
            silver_frame(table.spark, self.ROWS)
        )

    def test_rewrites_only_fragmented_partitions_and_is_idempotent(self, spark, table):
        self.assert_holds(table, monday_files=4)
        assert compaction.compact_silver(spark, table.path, 4) == [MONDAY]
        self.assert_holds(table, monday_files=2)
        assert compaction.compact_silver(spark, table.path, 4) == []

    def test_failure_keeps_original_files_active(self, spark, table, monkeypatch):
        files_before = table.read().inputFiles()
        monkeypatch.setattr(files, "move_into_place", interrupt)
        with pytest.raises(SimulatedInterruption):
            compaction.compact_silver(spark, table.path, 4)
        assert sorted(table.read().inputFiles()) == sorted(files_before)

    def test_previous_run_files_are_superseded_but_not_deleted(
        self, spark, table, monkeypatch
    ):
        monkeypatch.setattr(files, "_OWN_FOLDERS", set())
        compaction.compact_silver(spark, table.path, 4)
        self.assert_holds(table, monday_files=4 + 2)
        assert spark.read.parquet(*table.superseded_folders()).count() == 8

    def test_each_write_shuffles_its_rows_once(self, spark, tmp_path, monkeypatch):
        shuffle_counts = []
        original_replace = SnapshotTable.replace

        def replace_spy(table, rows, **kwargs):
            shuffle_counts.append(count_shuffled_rows(rows))
            original_replace(table, rows, **kwargs)

        monkeypatch.setattr(SnapshotTable, "replace", replace_spy)
        compaction.write_silver_by_delivery(
            truncate_lineage(silver_frame(spark, self.ROWS)), str(tmp_path), 4
        )
        compaction.compact_silver(spark, str(tmp_path), 4)
        assert shuffle_counts == [13, 8]

    @pytest.mark.parametrize("block_rows", [3, 50])
    def test_files_reach_target_size_across_blocks_and_tasks(
        self, spark, tmp_path, monkeypatch, block_rows
    ):
        monkeypatch.setattr(compaction, "BLOCK_ROWS", block_rows)
        monkeypatch.setattr(compaction, "FILES_PER_STRETCH", 8)
        monkeypatch.setattr(compaction, "ROWS_PER_TASK", 7)
        days = ["15/01/2024 09:00", "?"] * 55
        arrivals = [*["15/01/2024 11:00"] * 3, "22/01/2024 00:00", "?"] * 22
        rows = [
            silver_row(terminal_date=day, server_time=arrival)
            for day, arrival in zip(days, arrivals)
        ]
        silver_df = truncate_lineage(silver_frame(spark, rows).coalesce(2))
        path = str(tmp_path)

        def count_rows_per_file():
            stored_df = silver_store(spark, path).read()
            assert collect_sorted_rows(
                stored_df, *SILVER_SCHEMA
            ) == collect_sorted_rows(silver_df)
            return collect_sorted_rows(
                stored_df.groupBy(DAY_COLUMN, "_metadata.file_path").count(),
                DAY_COLUMN,
                "count",
            )

        compaction.write_silver_by_delivery(silver_df, path, 5)
        assert count_rows_per_file() == [
            (day, n) for day in (MONDAY, None) for n in [1, 1, 3, *[5] * 10]
        ]
        compaction.compact_silver(spark, path, 5)
        assert count_rows_per_file() == [(MONDAY, 5)] * 11 + [(None, 5)] * 11


def test_refresh_park_facts_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    path = str(tmp_path)
    table = incremental.park_fact_store(spark, path)
    history = [silver_row(), silver_row(), silver_row(terminal_date="16/01/2024 09:00")]
    incremental.refresh_park_facts(silver_frame(spark, history), "history", path)
    files_before = table.read([TUESDAY]).inputFiles()

    late_df = silver_frame(spark, [silver_row(amount=None, total_duration_in_mins=30)])
    assert incremental.refresh_park_facts(late_df, "late", path)
    assert not incremental.refresh_park_facts(late_df, "late", path)
    metric_columns = (
        "total_transactions",
        "avg_transaction_value",
        "avg_duration_minutes",
    )
    assert collect_sorted_rows(table.read([MONDAY]), *metric_columns) == [
        (3, Decimal("1.33"), 50.0)
    ]
    assert table.read([TUESDAY]).inputFiles() == files_before


def test_upsert_terminals_keeps_one_row_per_terminal(spark, tmp_path):
    path = str(tmp_path)
    initial_load_time = datetime(2023, 10, 2)
    upsert_time = datetime(2024, 1, 22)
    site = ("1-Dublin", "1 Main Street, Dublin")
    terminal_zones = [(1, "Red"), (2, "Blue"), (3, "Blue"), (3, "Green")]
    existing_rows = [
        (code, 3734, *site, zone, "On-street", initial_load_time)
        for code, zone in terminal_zones
    ]
    incremental.init_terminal_store(
        make_df(spark, TABLE_SCHEMAS["known_terminals"], existing_rows), path
    )
    delivery_df = silver_frame(
        spark, [silver_row(terminal_code=code) for code in (1, 2, 4)]
    )

    incremental.upsert_terminals(delivery_df, path, upsert_time)
    stored_df = incremental.terminal_store(spark, path).read()
    assert collect_sorted_rows(
        stored_df, "terminal_id", "zone_name", "load_timestamp"
    ) == [
        (1, "Red", initial_load_time),
        (2, "Red", upsert_time),
        (3, "Green", initial_load_time),
        (4, "Red", upsert_time),
    ]
    files_before = read_visible_files(tmp_path)
    incremental.upsert_terminals(delivery_df, path, datetime(2024, 1, 29))
    assert read_visible_files(tmp_path) == files_before

"""CLI tests, run in-process with the shared test SparkSession."""

import pytest

from kerbledger import cli
from tests.nine_payments import (
    EXPECTED_MONDAY_TO_SUNDAY,
    NINE_PAYMENTS,
    EXPECTED_TUESDAY_TO_MONDAY,
)
from tests.support import (
    bronze_row,
    collect_sorted_rows,
    silver_row,
    read_visible_files,
    write_data_dir,
    write_export,
)

MONDAY_RUN_TIME_ARG = "--run-time 2024-01-22T08:00"


@pytest.fixture
def run(spark, tmp_path, database):
    """Provide a CLI runner that expands `~` to `tmp_path` and returns the exit code."""
    write_export(tmp_path / "raw" / "town.csv", NINE_PAYMENTS)

    def run_command(command):
        argv = [
            arg.replace("~", str(tmp_path))
            for arg in command.format(db=database).split()
        ]
        return cli.run(spark, cli.build_parser().parse_args(argv))

    return run_command


def test_individual_stages_produce_latest_report(spark, run, tmp_path, capsys):
    assert run("latest-report ~/gold") == 1
    assert run("bronze-to-silver ~/raw ~/silver") == 0
    assert (
        run(f"silver-to-gold ~/silver ~/gold --boundary calendar {MONDAY_RUN_TIME_ARG}")
        == 0
    )
    assert "IRL_Cork" in capsys.readouterr().out
    assert run("--output ~/report latest-report ~/gold") == 0
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "report")))
        == EXPECTED_MONDAY_TO_SUNDAY
    )


def test_weekly_run_end_to_end(spark, run, tmp_path):
    assert (
        run(
            "--output ~/report weekly-run ~/raw ~/lake --database {db} "
            + MONDAY_RUN_TIME_ARG
        )
        == 0
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "report")))
        == EXPECTED_TUESDAY_TO_MONDAY
    )


def test_invalid_data_exits_with_code_1_and_logs_failed_check(run, tmp_path, caplog):
    write_export(tmp_path / "raw" / "refund.csv", [bronze_row(amount="-1")])
    assert run("bronze-to-silver ~/raw ~/silver") == 1
    assert run("weekly-run ~/raw ~/lake --with-marts --database {db}") == 1
    assert "non_negative" in caplog.text


@pytest.mark.parametrize(
    "line",
    [
        "--output ~/out check-exports ~/raw",
        "--output ~/out check-files ~/raw",
        "quarantine ~/raw ~/out --delivery monday",
        "export-towns ~/raw ~/out",
        "refresh-park-facts ~/raw ~/out --delivery monday",
        "stream-silver ~/raw ~/out",
        "stream-uploads ~/raw ~/out",
        "stream-reports ~/raw ~/state ~/out",
    ],
)
def test_commands_reading_exports_write_output(run, tmp_path, line):
    assert run(line) == 0
    assert any(
        name.endswith((".csv", ".parquet"))
        for name in read_visible_files(tmp_path / "out")
    )


def test_commands_reading_silver_write_output(run, tmp_path, caplog):
    run("bronze-to-silver ~/raw ~/silver")
    assert run("catalog-silver ~/silver --database {db}") == 0
    assert run("partition-by-day ~/silver ~/days") == 0
    assert run("backfill ~/days ~/gold --layout by_day") == 0
    assert run("dedupe ~/silver ~/latest") == 0
    assert run("build-marts ~/silver ~/parks --only dim_parks --database {db}") == 0
    assert run("build-marts ~/silver ~/marts --database {db}") == 1
    assert "dim_terminals.terminal_pk.unique" in caplog.text
    for output_dir in ("days", "gold", "latest", "parks", "marts"):
        assert read_visible_files(tmp_path / output_dir)


def test_merged_corrections_propagate_to_report_and_marts(
    spark, run, tmp_path, database
):
    write_export(
        tmp_path / "late" / "town.csv", [bronze_row(system_id=10, park_name="Sligo")]
    )
    run("bronze-to-silver ~/raw ~/silver")
    assert run("merge ~/late ~/silver ~/lake --delivery late") == 0
    source_args = "--layout merged ~/lake/silver"
    assert (
        run(f"--output ~/out silver-to-gold {source_args} ~/gold --run-time 2024-01-22")
        == 0
    )
    assert (
        run(f"build-marts {source_args} ~/marts --only dim_parks --database {database}")
        == 0
    )

    expected_parks = [("IRL_Cork",), ("IRL_Dublin",), ("Sligo",)]
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")), "park")
        == expected_parks
    )
    assert (
        collect_sorted_rows(spark.table(f"{database}.dim_parks"), "park_name")
        == expected_parks
    )


def test_show_table_reads_stream_table_output(spark, run, tmp_path):
    assert run("stream-table terminal-status ~/raw ~/live") == 0
    assert run("--output ~/out show-table terminal-status ~/live") == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "transactions"
    ) == [(2,), (2,), (3,)]


def test_upsert_terminals_initializes_from_known_terminals(
    spark, run, tmp_path, odd_dir
):
    known_terminals_path = f"{odd_dir}/known_terminals.parquet"
    assert (
        run(f"--output ~/out upsert-terminals ~/raw {known_terminals_path} ~/terminals")
        == 0
    )
    assert ("inserted", 3) in collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out"))
    )


def test_registered_query_respects_as_of_time(spark, run, tmp_path):
    rows = [silver_row(), silver_row(terminal_date="03/06/2024 09:00", amount=7.0)]
    write_data_dir(tmp_path / "tables", silver_transactions=rows)
    assert (
        run("--output ~/out query weekly_summary_calendar ~/tables --as-of 2024-06-10")
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "total_revenue"
    ) == [(7.0,)]


def test_lists_superseded_partition_after_correction_and_compaction(
    spark, run, tmp_path
):
    write_export(
        tmp_path / "late" / "town.csv", [bronze_row(system_id=10, address="two\nlines")]
    )
    run("bronze-to-silver ~/raw ~/silver")
    assert run("correct ~/late ~/silver ~/lake --delivery late") == 1
    assert run("correct ~/late ~/silver ~/lake --delivery late --multi-line") == 0
    assert run("compact ~/lake/silver") == 0
    assert run("--output ~/out superseded ~/lake/silver") == 0
    ((partition_path,),) = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out"))
    )
    assert partition_path.endswith("transaction_date=2024-01-15")


def test_table_validation_and_stale_days_commands(spark, run, tmp_path):
    (tmp_path / "tests.toml").write_text('processed.amount = ["not_null"]')
    run("bronze-to-silver ~/raw ~/silver")
    run("build-marts ~/silver ~/marts --database {db}")
    assert run("--output ~/failing test-tables ~/tests.toml --database {db}") == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "failing")), "row_count"
    ) == [(1,)]
    assert run("--output ~/stale stale-days --database {db}") == 0
    assert spark.read.parquet(str(tmp_path / "stale")).isEmpty()

"""Tests for reading CSV exports with varying layouts from disk."""

import random

import pytest
from kerbledger.operators.standardize import cast_measures
from kerbledger.plans.silver import bronze_to_silver
from kerbledger.schemas import BRONZE_SCHEMA, BRONZE_HEADERS
from kerbledger.sources.bronze import BrokenExport, read_bronze, write_bronze
from kerbledger.sources.silver import read_silver
from tests.support import (
    bronze_frame,
    bronze_row,
    csv_text,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    read_visible_files,
    write_export,
)


def test_resolves_columns_by_header_per_file(spark, tmp_path):
    rows = [bronze_row(system_id=i, address='"A", 2\\3 ') for i in range(4)]
    write_export(tmp_path / "plain.csv", rows[:1] * 2)
    write_export(
        tmp_path / "back to front.csv", rows[1:2], headers=BRONZE_HEADERS[::-1]
    )
    write_export(
        tmp_path / "wide.csv",
        rows[2:3],
        headers=("X", *BRONZE_HEADERS),
        line_end="\r\n",
    )
    (tmp_path / "marked.csv").write_bytes(
        ("\ufeff\n" + csv_text(rows[3:]) + "\n").encode()
    )
    (tmp_path / "empty.csv").touch()
    write_export(tmp_path / "header only.csv", [])

    expected_df = cast_measures(bronze_frame(spark, [rows[0], *rows]))
    assert collect_sorted_rows(
        cast_measures(read_bronze(spark, str(tmp_path)))
    ) == collect_sorted_rows(expected_df)


def test_reads_different_column_orders_in_single_scan(spark, tmp_path):
    rows = [bronze_row(system_id=i) for i in range(39)]
    rows.append(bronze_row(system_id=39, address="two\nlines"))
    for i, row in enumerate(rows):
        headers = random.Random(i).sample(BRONZE_HEADERS, len(BRONZE_HEADERS))
        write_export(tmp_path / f"town {i}.csv", [row], headers=headers)

    bronze_df = cast_measures(read_bronze(spark, str(tmp_path), multi_line=True))
    assert collect_sorted_rows(bronze_df) == collect_sorted_rows(
        cast_measures(bronze_frame(spark, rows))
    )
    assert get_executed_plan(bronze_df).count("FileScan csv") == 1


def write_export_with_unquoted_addresses(path, addresses, **csv_options):
    """Write a deliberately malformed export by inserting addresses without CSV quoting."""
    rows = [bronze_row(system_id=i, address="{}") for i in range(len(addresses))]
    path.write_text(csv_text(rows, **csv_options).format(*addresses))


@pytest.mark.parametrize(
    "beside", [BRONZE_HEADERS, ("X", *BRONZE_HEADERS)], ids=["alike", "mixed"]
)
@pytest.mark.parametrize(
    "addresses",
    [
        ['"two\nlines"', '6" kerb', "plain"],
        ["a", '"open', "b", "c", '"open', "d"],
        ["one,more"],
    ],
    ids=["line break", "unclosed quotes", "long record"],
)
def test_malformed_file_raises_with_filename_before_writing(
    spark, tmp_path, beside, addresses
):
    raw_dir = tmp_path / "raw"
    silver_dir = tmp_path / "silver"
    write_export(raw_dir / "sound.csv", [bronze_row()], headers=beside)
    write_export(silver_dir / "earlier.csv", [])
    write_export_with_unquoted_addresses(raw_dir / "broken.csv", addresses)
    with pytest.raises(BrokenExport, match="broken.csv"):
        bronze_to_silver(spark, str(raw_dir), str(silver_dir))
    assert list(read_visible_files(silver_dir)) == ["earlier.csv"]


def test_multi_line_mode_accepts_line_breaks_but_rejects_unclosed_quotes(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    silver_dir = str(tmp_path / "silver")
    raw_dir.mkdir()
    write_export_with_unquoted_addresses(
        raw_dir / "town.csv", ['"two\nlines"', '6" kerb', "plain"]
    )
    bronze_to_silver(spark, str(raw_dir), silver_dir, multi_line=True)

    write_export_with_unquoted_addresses(
        raw_dir / "town.csv", ["a", '"open', "b", "c", '"open', "d"]
    )
    with pytest.raises(Exception, match="town.csv"):
        bronze_to_silver(spark, str(raw_dir), silver_dir, multi_line=True)
    loaded_rows = collect_sorted_rows(
        read_silver(spark, silver_dir), "system_id", "address", "amount"
    )
    assert loaded_rows == [
        (0, "two\nlines", 2.0),
        (1, '6" kerb', 2.0),
        (2, "plain", 2.0),
    ]


def test_bronze_to_silver_scans_exports_twice(spark, tmp_path):
    def get_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(counters.getBytesRead() for counters in statistics)

    export_path = tmp_path / "raw" / "city.csv"
    write_export(export_path, [bronze_row()] * 50_000)
    bytes_before = get_bytes_read()
    assert (
        bronze_to_silver(spark, str(export_path.parent), str(tmp_path / "silver"))
        == 50_000
    )
    assert (
        get_bytes_read() - bytes_before
    ) / export_path.stat().st_size == pytest.approx(2, abs=0.2)


def test_bronze_round_trip_preserves_text(spark, tmp_path, odd_tables):
    bronze_df = bronze_frame(spark, odd_tables["resent_exports"])
    write_bronze(bronze_df, str(tmp_path / "raw"))
    reloaded_df = read_bronze(spark, str(tmp_path / "raw"))
    assert collect_sorted_rows(cast_measures(reloaded_df)) == collect_sorted_rows(
        cast_measures(bronze_df)
    )


@pytest.mark.parametrize(
    "instead", [(), ("currency",), ("CURRENCY ",), ("CURRENCY", "CURRENCY")]
)
def test_drops_column_with_missing_or_invalid_header_in_any_file(
    spark, tmp_path, instead
):
    other_headers = [name for name in BRONZE_HEADERS if name != "CURRENCY"]
    write_export(tmp_path / "good.csv", [bronze_row()])
    write_export(
        tmp_path / "bad.csv", [bronze_row()], headers=[*other_headers, *instead]
    )
    assert set(BRONZE_SCHEMA) - set(read_bronze(spark, str(tmp_path)).columns) == {
        "currency"
    }


def test_empty_directory_returns_empty_dataframe_with_bronze_columns(spark, tmp_path):
    bronze_df = read_bronze(spark, str(tmp_path))
    assert (bronze_df.columns, bronze_df.count()) == (list(BRONZE_SCHEMA), 0)


def test_large_export_is_split_into_multiple_partitions(spark, tmp_path):
    write_export(tmp_path / "city.csv", [bronze_row(system_id=i) for i in range(500)])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        bronze_df = cast_measures(read_bronze(spark, str(tmp_path)))
        assert bronze_df.selectExpr("spark_partition_id()").distinct().count() > 5
        assert collect_sorted_rows(bronze_df, "system_id") == [(i,) for i in range(500)]

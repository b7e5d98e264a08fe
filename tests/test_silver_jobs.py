"""Tests for the files and catalog tables produced by the Silver jobs."""

from datetime import date
from itertools import chain, product

import pytest
from kerbledger.plans import silver as jobs
from kerbledger.schemas import BRONZE_SCHEMA, BUSINESS_LABELS, SILVER_SCHEMA
from kerbledger.sources import catalog
from kerbledger.sources.silver import (
    read_silver,
    read_silver_by_day,
    read_silver_week,
    write_silver,
    write_silver_by_day,
)
from tests.nine_payments import NINE_PAYMENTS
from tests.support import (
    bronze_frame,
    bronze_row,
    read_csv_file,
    collect_sorted_rows,
    settings,
    silver_frame,
    silver_row,
    read_visible_files,
    write_export,
)


@pytest.mark.parametrize(
    "job", [jobs.bronze_to_silver, jobs.export_towns, jobs.dedupe_silver]
)
@pytest.mark.parametrize("target", ["raw", "raw/", "raw/.."])
def test_jobs_reject_overwriting_their_input(spark, tmp_path, job, target):
    write_export(tmp_path / "raw" / "town.csv", NINE_PAYMENTS)
    with pytest.raises(ValueError, match="its own input"):
        job(spark, str(tmp_path / "raw"), f"{tmp_path}/{target}")
    assert list(read_visible_files(tmp_path)) == ["raw/town.csv"]


def test_silver_csv_header_follows_schema_order(spark, tmp_path):
    reordered_df = silver_frame(spark, [silver_row()]).select(*sorted(SILVER_SCHEMA))
    write_silver(reordered_df, str(tmp_path))
    assert {tuple(read_csv_file(path)[0]) for path in tmp_path.glob("*.csv")} == {
        tuple(SILVER_SCHEMA)
    }


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    combinations = (
        product('a",\\ \n\r#\t\ufeff', repeat=length) for length in (1, 2, 3)
    )
    texts = sorted("".join(chars) for chars in chain(*combinations))
    rows = [
        silver_row(payment_mean=text, address=text, user_name=text) for text in texts
    ]
    write_silver(silver_frame(spark, rows), str(tmp_path))
    actual = collect_sorted_rows(
        read_silver(spark, str(tmp_path)), "payment_mean", "address", "user_name"
    )
    assert actual == [(text, text, text) for text in texts]


def test_silver_csv_is_splittable_unless_it_has_multiline_values(
    spark, tmp_path, database
):
    def get_partition_count_and_addresses():
        table = catalog.read_table(
            spark, jobs.register_silver(spark, str(tmp_path), database)
        )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
            results = [
                df.selectExpr("spark_partition_id()", "address").distinct().collect()
                for df in (read_silver(spark, str(tmp_path)), table)
            ]
        assert sorted(results[0]) == sorted(results[1])
        return len({partition_id for partition_id, _ in results[0]}), {
            address for _, address in results[0]
        }

    write_silver(
        silver_frame(spark, [silver_row(address="a")] * 500).coalesce(1), str(tmp_path)
    )
    assert get_partition_count_and_addresses()[0] > 5

    header, line, *_ = next(tmp_path.glob("*.csv")).read_text().splitlines()
    (tmp_path / "foreign.csv").write_text(f"{header}\n{line}\n")
    assert get_partition_count_and_addresses()[0] > 5

    (tmp_path / "foreign.csv").write_text(
        f"{header}\n{line}\n".replace(",a,", ',"b\nc",')
    )
    assert get_partition_count_and_addresses() == (2, {"a", "b\nc"})


def test_whitespace_padded_integer_keeps_full_precision(spark, tmp_path, database):
    (tmp_path / "part.csv").write_text(f"id\n {2**62 + 1}\n6\n")
    table = catalog.read_table(
        spark, jobs.catalog_silver(spark, str(tmp_path), database)
    )
    assert (table.dtypes, collect_sorted_rows(table)) == (
        [("id", "bigint")],
        [(6,), (2**62 + 1,)],
    )


def test_rediscovery_reports_schema_drift_and_preserves_declared_strings(
    spark, tmp_path, database
):
    row = silver_row(address="a", banking_id="007", printed_id="x", user_type="") | {
        "extra": 1
    }
    del row["origin"]
    (tmp_path / "part.csv").write_text(
        f"{','.join(row)}\n{','.join(map(str, row.values()))}"
    )
    table, schema_drift = jobs.rediscover_silver(spark, str(tmp_path), database)
    assert schema_drift == [
        "origin is missing, declared string",
        "printed_id is string, declared bigint",
        "extra is bigint, declared nowhere",
    ]
    assert collect_sorted_rows(
        spark.table(table), "banking_id", "printed_id", "extra"
    ) == [("007", "x", 1)]


def test_reregistering_table_refreshes_files_and_schema(spark, tmp_path, database):
    (tmp_path / "part.csv").write_text("id,note\n1,2\n")
    table = jobs.catalog_silver(spark, str(tmp_path), database)
    assert collect_sorted_rows(catalog.read_table(spark, table)) == [(1, 2)]

    (tmp_path / "part.csv").write_text('id,note,amount\n1,"a,\nb",3\n2.5,,4\n')
    jobs.catalog_silver(spark, str(tmp_path), database)
    assert collect_sorted_rows(catalog.describe_table(spark, table)) == [
        (1, "id", "double", 2, 0),
        (2, "note", "string", 2, 1),
        (3, "amount", "double", 2, 0),
    ]


def test_last_row_can_widen_inferred_type(spark, tmp_path):
    lines = [
        "whole,fraction,huge,text,late,never",
        *["1,1,1,1,,"] * 500,
        f"1,.5,{2**63},1e3,1,",
    ]
    (tmp_path / "part.csv").write_text("\n".join(lines))
    assert catalog.infer_schema(spark, str(tmp_path)) == {
        "whole": "bigint",
        "fraction": "double",
        "huge": "double",
        "text": "string",
        "late": "bigint",
        "never": "string",
    }


def test_registration_does_not_drop_managed_table(spark, tmp_path, database):
    catalog.create_database(spark, database)
    spark.range(3).write.saveAsTable(f"{database}.processed")
    with pytest.raises(ValueError, match="not an external table"):
        jobs.register_silver(spark, str(tmp_path), database)
    assert spark.table(f"{database}.processed").count() == 3


def test_export_writes_files_per_town_with_business_labels(spark, tmp_path):
    park_names = [
        "IRL_Cork",
        "Cork",
        "IRL_cork",
        "IRL_Cork ",
        "IRL_../..",
        "IRL_",
        None,
    ]
    delivery = bronze_frame(spark, [bronze_row(park_name=name) for name in park_names])
    jobs.export_delivery(delivery, str(tmp_path))

    exports = [read_csv_file(path) for path in tmp_path.glob("*/*.csv")]
    assert {tuple(header) for header, *_ in exports} == {
        tuple(BUSINESS_LABELS.values())
    }
    park_index = list(SILVER_SCHEMA).index("park")
    assert sorted(sorted(row[park_index] for row in rows) for _, *rows in exports) == [
        ["", "IRL_"],
        ["Cork", "IRL_Cork"],
        ["IRL_../.."],
        ["IRL_Cork "],
        ["IRL_cork"],
    ]


def write_daily_partitions(spark, folder, days, **overrides):
    rows = [
        silver_row(terminal_date=f"{day}/01/2024 09:00", **overrides) for day in days
    ]
    write_silver_by_day(silver_frame(spark, rows), str(folder))


def test_daily_write_overwrites_only_affected_partitions(spark, tmp_path):
    write_daily_partitions(spark, tmp_path, [15, 16, 99], system_id=1)
    write_daily_partitions(spark, tmp_path, [16], system_id=2)
    silver_df = read_silver_by_day(spark, str(tmp_path))
    assert silver_df.dtypes == [*SILVER_SCHEMA.items(), ("transaction_date", "date")]
    assert collect_sorted_rows(silver_df, "transaction_date", "system_id") == [
        (date(2024, 1, 15), 1),
        (date(2024, 1, 16), 2),
        (None, 1),
    ]


def test_read_silver_week_prunes_other_partitions(spark, tmp_path):
    write_daily_partitions(spark, tmp_path, range(14, 23))
    for day in (14, 22):
        # Deliberately corrupted, so that opening these files would fail the read.
        for path in tmp_path.glob(f"transaction_date=2024-01-{day}/*.parquet"):
            path.write_text("not parquet")
    assert len(read_silver_week(spark, str(tmp_path), date(2024, 1, 15)).collect()) == 7


def test_each_row_is_written_exactly_once_to_silver_or_quarantine(spark, tmp_path):
    silver_path = str(tmp_path / "silver")
    quarantine_path = str(tmp_path / "quarantine")
    invalid_row = bronze_row(
        system_id=None, meter_date="", amount="2,50", total_duration="-1"
    )
    for delivery in ("monday", "tuesday", "monday"):
        bronze = bronze_frame(spark, [bronze_row(), bronze_row(), invalid_row])
        jobs.quarantine_delivery(bronze, delivery, silver_path, quarantine_path)

    assert (
        collect_sorted_rows(read_silver(spark, silver_path, "parquet"))
        == [tuple(silver_row().values())] * 4
    )
    reasons = "missing_id,bad_time,bad_amount,negative_value,paid_exceeds_total"
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(quarantine_path), *BRONZE_SCHEMA, "reasons"
    )
    assert quarantined_rows == [(*invalid_row.values(), reasons)] * 2


def test_delivery_folder_rejects_path_traversal():
    with pytest.raises(ValueError, match="delivery name"):
        jobs.delivery_folder("silver", "x/../..")

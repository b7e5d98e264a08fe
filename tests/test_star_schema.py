"""Tests for the star schema built from the nine sample payments and for its data tests."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import dayofmonth

from kerbledger.operators import data_tests
from kerbledger.operators.staging import stage_transactions
from kerbledger.operators.standardize import standardize
from kerbledger.plans.silver import register_silver
from kerbledger.plans.star_schema import TABLES, VIEWS, DataTestFailure, StarSchema
from kerbledger.sources import catalog
from kerbledger.sources.silver import write_silver
from tests.nine_payments import NINE_PAYMENTS, RUN_TIME
from tests.support import (
    SimulatedInterruption,
    bronze_frame,
    bronze_row,
    make_df,
    interrupt,
    collect_sorted_rows,
    read_visible_files,
)


def register_silver_rows(spark, folder, database, rows) -> str:
    write_silver(standardize(bronze_frame(spark, rows)), str(folder / "silver"))
    return register_silver(spark, str(folder / "silver"), database)


def build_test_star_schema(spark, folder, database, rows) -> StarSchema:
    star = StarSchema(spark, database)
    star.build(
        register_silver_rows(spark, folder, database, rows),
        str(folder / "marts"),
        RUN_TIME,
    )
    return star


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    return build_test_star_schema(
        spark, tmp_path_factory.mktemp("star"), "nine_payments", NINE_PAYMENTS
    )


def test_models_are_registered_as_views_or_external_tables(spark, star):
    table_types = {
        model: spark.catalog.getTable(star.name(model)).tableType
        for model in VIEWS + TABLES
    }
    assert table_types == dict.fromkeys(VIEWS, "VIEW") | dict.fromkeys(
        TABLES, "EXTERNAL"
    )


def test_summary_reports_row_counts_and_totals_per_model(star):
    assert collect_sorted_rows(
        star.summary(), "model", "row_count", "transactions", "revenue"
    ) == [
        ("date_spine", 9, None, None),
        ("dim_dates", 9, None, None),
        ("dim_parks", 2, None, None),
        ("dim_terminals", 4, None, None),
        ("fact_daily_park", 5, 7, 20.51),
        ("fact_daily_payment", 5, 7, 24.51),
        ("fact_daily_terminal", 5, 7, 20.51),
        ("stage_transactions", 8, 8, 27.51),
    ]


def test_null_amount_lowers_only_the_park_average(star):
    day_filter = dayofmonth("transaction_date").isin(15, 17)
    by_method = collect_sorted_rows(
        star.read("fact_daily_payment").filter(day_filter), "avg_amount"
    )
    by_park = collect_sorted_rows(
        star.read("fact_daily_park").filter(day_filter), "avg_transaction_value"
    )
    assert by_method == [(Decimal("1.01"),), (Decimal("4.00"),)]
    assert by_park == [(Decimal("1.01"),), (Decimal("2.00"),)]


def test_date_dimension_numbers_weekdays_from_monday(star):
    assert collect_sorted_rows(star.read("dim_dates"))[:2] == [
        (date(2024, 1, 14), 2024, 1, 14, 7, 1, "Weekend"),
        (date(2024, 1, 15), 2024, 1, 15, 1, 1, "Weekday"),
    ]


def test_park_and_terminal_models_include_load_timestamp(star):
    for model in (
        "dim_parks",
        "dim_terminals",
        "fact_daily_park",
        "fact_daily_terminal",
    ):
        assert {row[-1] for row in star.read(model).collect()} == {RUN_TIME}


def test_data_test_failure_lists_all_failed_tests(star):
    with pytest.raises(DataTestFailure) as exc_info:
        star.require_passing_tests()
    assert exc_info.value.tests == [
        "dim_terminals.terminal_pk.unique",
        "fact_daily_payment.payment_method.accepted_values",
        "fact_daily_payment.transaction_date.not_null",
        "stage_transactions.amount.not_null",
        "stage_transactions.terminal_timestamp.not_null",
    ]


def test_each_data_test_type_returns_its_failing_rows(star):
    terminals = star.read("dim_terminals")
    staged = star.read("stage_transactions")
    assert collect_sorted_rows(
        data_tests.find_null_rows(staged, "amount"), "system_id"
    ) == [(4,)]
    assert collect_sorted_rows(
        data_tests.find_duplicate_keys(terminals, "terminal_pk")
    ) == [("1-1044", 2)]
    unaccepted_df = data_tests.find_unaccepted_values(
        staged, "payment_method", ["Coins", "Card"]
    )
    assert collect_sorted_rows(unaccepted_df) == [("APP", 1)]
    cork_park_df = star.read("dim_parks").filter("park_id = 1044")
    orphans = data_tests.find_orphan_rows(terminals, cork_park_df, "park_id", "park_id")
    assert collect_sorted_rows(orphans, "terminal_pk") == [("1-3734",), ("2-3734",)]


def test_views_persist_across_sessions(spark, star):
    new_session_star = StarSchema(spark.newSession(), star.database)
    assert [new_session_star.read(view).count() for view in VIEWS] == [8, 9]


def test_staging_view_matches_stage_transactions(spark, odd_dir, database):
    table = register_silver(
        spark, f"{odd_dir}/silver_transactions.parquet", database, "parquet"
    )
    StarSchema(spark, database).expose_views(table)
    view = spark.table(f"{database}.stage_transactions")
    staged = stage_transactions(spark.table(table))
    assert (view.dtypes, collect_sorted_rows(view)) == (
        staged.dtypes,
        collect_sorted_rows(staged),
    )


def test_stored_failures_match_counts_and_are_overwritten_on_rerun(
    spark, star, tmp_path, database
):
    def count_failures(test, df):
        count_distinct = test.kind in ("unique", "accepted_values")
        assert df.columns == star.read(test.model).columns
        return (
            *test.key,
            (df.select(test.column).distinct() if count_distinct else df).count(),
        )

    failures = star.store_failures(f"{tmp_path}/failures")
    assert sorted(
        count_failures(*item) for item in failures.items()
    ) == collect_sorted_rows(star.test().drop("passed"))

    build_test_star_schema(spark, tmp_path, database, [bronze_row()]).store_failures(
        f"{tmp_path}/failures"
    )
    assert spark.read.parquet(f"{tmp_path}/failures/*").isEmpty()


def test_runs_data_tests_from_custom_config(spark):
    tables = {
        "child": make_df(
            spark, {"code": "string"}, [(code,) for code in ("a", "b", "b", "", None)]
        ),
        "parent": make_df(spark, {"key": "string"}, [("a",), ("a",), (None,)]),
    }
    tests = data_tests.parse_tests("""
        child.code = ["not_null", "unique", { relationships = ["parent", "key"] }]
        parent.key = [{ accepted_values = ["a"] }]
        """)
    assert collect_sorted_rows(data_tests.list_failing_values(tables.get, tests)) == [
        ("child", "code", "not_null", None, 2),
        ("child", "code", "relationships", "b", 2),
        ("child", "code", "unique", "b", 2),
        ("parent", "key", "accepted_values", None, 0),
    ]
    assert [
        row[3]
        for row in collect_sorted_rows(data_tests.run_data_tests(tables.get, tests))
    ] == [2, 2, 1, 0]


@pytest.mark.parametrize(
    "test", ['"positive"', '"accepted_values"', '{ relationships = ["a"] }']
)
def test_parse_tests_rejects_invalid_config(test):
    with pytest.raises(ValueError, match="model.column"):
        data_tests.parse_tests(f"model.column = [{test}]")


def test_rebuild_after_interruption_leaves_no_stale_rows(
    spark, star, tmp_path, database, monkeypatch
):
    build_test_star_schema(
        spark, tmp_path, database, [bronze_row(park_code=1)]
    ).require_passing_tests()
    rebuilt_star = StarSchema(spark, database)
    table = register_silver_rows(spark, tmp_path, database, NINE_PAYMENTS)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(catalog, "register_table", interrupt)
        rebuilt_star.build(table, str(tmp_path / "marts"), RUN_TIME)

    rebuilt_star.build(table, str(tmp_path / "marts"), RUN_TIME)
    for model in TABLES:
        assert collect_sorted_rows(rebuilt_star.read(model)) == collect_sorted_rows(
            star.read(model)
        )


def test_build_table_builds_only_the_requested_table(spark, star, tmp_path, database):
    partial_star = StarSchema(spark, database)
    silver_table = f"{star.database}.processed"
    parks = partial_star.build_table("dim_parks", silver_table, str(tmp_path), RUN_TIME)
    assert collect_sorted_rows(parks) == collect_sorted_rows(star.read("dim_parks"))
    assert {name.split("/")[0] for name in read_visible_files(tmp_path)} == {
        "dim_parks"
    }
    with pytest.raises(ValueError, match="date_spine"):
        partial_star.build_table("date_spine", silver_table, str(tmp_path))

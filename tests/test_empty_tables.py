"""Test queries on empty tables, excluding ingestion jobs whose validation rejects empty input."""

import pytest
from kerbledger.plans.weekly_run import StageFailure
from kerbledger.queries import all_queries, duckdb_sql
from tests.support import assert_matches_sql, run_selected_queries, write_data_dir

VALIDATED_JOBS = ("bronze_to_silver", "export_labelled_silver", "weekly_run")
QUERIES = all_queries()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    yield from run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in VALIDATED_JOBS]
)
def test_query_handles_empty_tables(empty_results, empty_dir, name):
    dtypes, rows = empty_results[name].result()
    if duckdb_sql(QUERIES[name]):
        assert_matches_sql(dtypes, rows, QUERIES[name], empty_dir)
    elif name == "profile_export_columns":
        assert {row[1:] for row in rows} == {(0, 0, 0, None, 0)}
    else:
        assert rows == []

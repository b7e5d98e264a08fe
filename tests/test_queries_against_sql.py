"""Test that each query with reference SQL returns the same columns, types and rows as that SQL."""

import pytest

from kerbledger.queries import all_queries, duckdb_sql
from tests.support import assert_matches_sql, run_selected_queries

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if duckdb_sql(query)
}


@pytest.fixture(scope="module")
def sample_results(request, spark, data_root):
    yield from run_selected_queries(request, spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    yield from run_selected_queries(request, spark, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(sample_results, data_root, name):
    dtypes, rows = sample_results[name].result()
    assert_matches_sql(dtypes, rows, QUERIES_WITH_SQL[name], f"{data_root}/sf0.01")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases(odd_results, odd_dir, name):
    dtypes, rows = odd_results[name].result()
    assert_matches_sql(dtypes, rows, QUERIES_WITH_SQL[name], odd_dir)
    assert rows

"""Test data builders and result comparison helpers. All test data is synthetic."""

import csv
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from kerbledger.operators.large_groups import BROADCAST_THRESHOLD_CONF
from kerbledger.queries import all_queries, duckdb_sql
from kerbledger.schemas import BRONZE_SCHEMA, BRONZE_HEADERS, SILVER_SCHEMA
from kerbledger.sources.tables import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def format_meter_time(timestamp: datetime, **offset) -> str:
    return f"{timestamp + timedelta(**offset):%d/%m/%Y %H:%M}"


def bronze_row(**values) -> dict:
    return {
        "park_code": 3734,
        "park_name": "IRL_Dublin",
        "meter_desc": "1-Dublin",
        "address": "1 Main Street, Dublin",
        "user_number": 1,
        "end_date": "15/01/2024 10:00",
        "free_duration": "0",
        "currency": "EUR",
        "server_date": "15/01/2024 11:00",
        "meter_date": "15/01/2024 09:00",
        "meter_code": 1,
        "amount": "2.0",
        "payment_mean": "CARD",
        "total_duration": "3600",
        "paid_duration": "3600",
        "system_id": 1,
        "printed_id": 1000,
        "zone_desc": "Red",
        "circuit_desc": "On-street",
        "origin": "PND",
        "card_trans_id": None,
    } | values


def silver_row(**values) -> dict:
    return {
        "payment_mean": "Card",
        "origin": "PND",
        "server_time": "15/01/2024 11:00",
        "terminal_date": "15/01/2024 09:00",
        "terminal_code": 1,
        "amount": 2.0,
        "total_duration": "1 h 0 m",
        "paid_duration": "1 h 0 m",
        "total_duration_in_mins": 60,
        "paid_duration_in_mins": 60,
        "system_id": 1,
        "printed_id": 1000,
        "zone_desc": "Red",
        "circuit_desc": "On-street",
        "park_code": 3734,
        "park": "IRL_Dublin",
        "terminal_description": "1-Dublin",
        "address": "1 Main Street, Dublin",
        "type": "",
        "user_type": 1,
        "end_date": "15/01/2024 10:00",
        "free_duration": 0,
        "currency": "EUR",
        "banking_id": None,
        "product_name": "",
        "user_name": "",
    } | values


def arrow_table(column_types: dict[str, str], rows) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in column_types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    assert all(set(record) <= set(column_types) for record in records)
    return pa.Table.from_pylist(records, schema)


def make_df(spark, column_types: dict[str, str], rows):
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return spark.createDataFrame(arrow_table(column_types, rows), schema)


def bronze_frame(spark, rows):
    return make_df(spark, BRONZE_SCHEMA, rows)


def silver_frame(spark, rows):
    return make_df(spark, SILVER_SCHEMA, rows)


def write_parquet(path: Path, column_types: dict[str, str], rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(column_types, rows), path)


def write_data_dir(folder: Path, **tables) -> str:
    """Write every source table to `folder` and return its path. Omitted tables are written empty."""
    for name, column_types in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", column_types, tables.get(name, []))
    return str(folder)


def csv_text(rows, headers=BRONZE_HEADERS, line_end="\n") -> str:
    """Serialize Bronze rows as a CSV export with the given headers."""

    def format_field(value):
        text = "" if value is None else str(value)
        needs_quotes = any(char in text for char in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [headers, *([row.get(name.lower()) for name in headers] for row in rows)]
    return "".join(",".join(map(format_field, line)) + line_end for line in lines)


def write_export(path: Path, rows, **csv_options) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(csv_text(rows, **csv_options).encode())


def read_csv_file(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def read_visible_files(folder: Path) -> dict[str, bytes]:
    """Return the contents of non-hidden files under `folder`, keyed by relative path."""
    paths = (path for path in folder.rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


class SimulatedInterruption(Exception):
    """Raised to simulate a job being interrupted mid-run."""


def interrupt(*_, **__):
    raise SimulatedInterruption


def sort_rows(rows) -> list[tuple]:
    def to_sort_key(value):
        if isinstance(value, float):
            return f"{value:.8e}"
        return str(value) if isinstance(value, datetime) else value

    return sorted(
        map(tuple, rows), key=lambda row: [(v is None, to_sort_key(v)) for v in row]
    )


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, with nulls last."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13)
    return left == right


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert all(
            values_equal(*pair) for pair in zip(row, expected_row, strict=True)
        ), (row, expected_row)
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: str):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(dtypes, rows, query, data_dir: str) -> None:
    """Assert that the schema and rows match the result of the query's DuckDB SQL."""
    cursor = connect_duckdb(data_dir).execute(duckdb_sql(query))
    columns = [(name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in dtypes]
    assert columns == [(name, str(dtype)) for name, dtype, *_ in cursor.description]
    assert_same_rows(rows, cursor.fetchall())


def run_selected_queries(request, spark, data_dir: str):
    """Yield `(dtypes, rows)` futures, keyed by `name`, for the queries a fixture's tests select.

    A single small query leaves most cores idle, so queries run concurrently in separate sessions.
    """

    def run_query(name):
        df = all_queries()[name](spark.newSession(), data_dir)
        return df.dtypes, df.collect()

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def disable_broadcast_joins(spark):
    """Temporarily disable broadcast joins so every lookup uses the large-table code path."""
    return settings(
        spark,
        {BROADCAST_THRESHOLD_CONF: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]


def count_shuffled_rows(df) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        metric = node.metrics().get("shuffleRecordsWritten")
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())

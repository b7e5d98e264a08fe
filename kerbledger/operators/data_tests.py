"""Data tests declared in TOML, with one table per model and a list of tests per column.

    [payments]
    system_id = ["not_null", "unique"]
    method = [{ accepted_values = ["Coins", "Card"] }]
    park_id = [{ relationships = ["parks", "park_id"] }]

A test passes if it finds no failing rows. Blank strings are treated as null, and nulls fail only
the `not_null` test.
"""

import tomllib
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, octet_length

from kerbledger.functions.numbers import sum_or_zero
from kerbledger.functions.text import blank_to_null
from kerbledger.operators.large_groups import join_lookup_table
from kerbledger.sources.scratch import truncate_lineage
from kerbledger.sources.tables import literal_table

TEST_KEY = ("model", "column_name", "test_name")

# Loads a model's DataFrame by name.
TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class DataTest:
    """A column-level test. `arguments` holds the accepted values or the parent model and column."""

    model: str
    column: str
    kind: str
    arguments: tuple = ()

    def __post_init__(self):
        arg_count = len(self.arguments)
        expected_counts = {
            "not_null": 0,
            "unique": 0,
            "relationships": 2,
            "accepted_values": arg_count or 1,
        }
        if expected_counts.get(self.kind) != arg_count:
            raise ValueError(
                f"{'.'.join(self.key)} is no known test with {arg_count} arguments."
            )

    @property
    def key(self) -> tuple[str, str, str]:
        """The test's values for the `TEST_KEY` columns."""
        return self.model, self.column, self.kind

    @property
    def labels(self) -> list[Column]:
        """The test's key as literal columns named after `TEST_KEY`."""
        return [lit(value).alias(name) for name, value in zip(TEST_KEY, self.key)]


def parse_tests(toml_text: str) -> tuple[DataTest, ...]:
    """Parse data test definitions from a TOML string."""
    return tuple(
        DataTest(model, column, kind, tuple(arguments))
        for model, columns in tomllib.loads(toml_text).items()
        for column, tests in columns.items()
        for test in tests
        for kind, arguments in (
            test.items() if isinstance(test, dict) else [(test, ())]
        )
    )


STAR_TESTS = parse_tests(
    (files(__package__) / "star_schema_tests.toml").read_text("utf-8")
)


def has_matching_row(df: DataFrame, predicate: Column) -> bool:
    """Return whether any row matches the predicate, stopping at the first match."""
    return not df.filter(predicate).isEmpty()


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return df.filter(col(column).isNull())


def _count_values(df: DataFrame, column: str) -> DataFrame:
    non_null_df = df.filter(col(column).isNotNull())
    return non_null_df.groupBy(column).agg(count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their `row_count`."""
    return _count_values(df, column).filter(col("row_count") > 1)


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return non-null values that are not in `accepted_values`, with their `row_count`."""
    return _count_values(df.filter(~col(column).isin(*accepted_values)), column)


def find_orphan_rows(
    child_df: DataFrame, parent_df: DataFrame, foreign_key: str, parent_key: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no match in the parent."""
    parent_keys = parent_df.select(col(parent_key).alias("parent_key"))
    non_null_df = child_df.filter(col(foreign_key).isNotNull())
    return non_null_df.join(
        parent_keys, col(foreign_key) == col("parent_key"), "left_anti"
    )


def _count_failures_by_column(
    df: DataFrame, model: str, test_name: str, count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Count failures in a single aggregation and return one report row per column."""
    counts_df = df.agg(
        *(count_expr.alias(column) for column, count_expr in count_exprs.items())
    )
    return counts_df.unpivot([], list(count_exprs), "column_name", "failures").select(
        lit(model).alias("model"),
        "column_name",
        lit(test_name).alias("test_name"),
        "failures",
    )


def _get_tested_column(test: DataTest, read_table: TableReader) -> Column:
    is_string = dict(read_table(test.model).dtypes).get(test.column) == "string"
    return blank_to_null(col(test.column)) if is_string else col(test.column)


def _read_with_tested_value(test: DataTest, read_table: TableReader) -> DataFrame:
    return read_table(test.model).withColumn(
        "tested_value", _get_tested_column(test, read_table)
    )


def _find_failing_values(test: DataTest, read_table: TableReader) -> DataFrame:
    """Return each failing `tested_value` with its `row_count`."""
    df = _read_with_tested_value(test, read_table)
    value_col = "tested_value"
    match test.kind:
        case "not_null":
            return (
                find_null_rows(df, value_col)
                .groupBy(value_col)
                .agg(count("*").alias("row_count"))
            )
        case "unique":
            return find_duplicate_keys(df, value_col)
        case "accepted_values":
            return find_unaccepted_values(df, value_col, test.arguments)
        case _:
            parent_model, parent_key = test.arguments
            parent_keys = read_table(parent_model).select(parent_key).distinct()
            return find_orphan_rows(
                _count_values(df, value_col), parent_keys, value_col, parent_key
            )


def find_failing_rows(test: DataTest, read_table: TableReader) -> DataFrame:
    """Return the model's full rows that fail the test, including duplicates."""
    df = _read_with_tested_value(test, read_table)
    if test.kind == "not_null":
        return find_null_rows(df, "tested_value").drop("tested_value")
    failing_values = truncate_lineage(_find_failing_values(test, read_table))
    row_bytes = 48 + octet_length(col("tested_value").cast("string"))
    return join_lookup_table(
        df, failing_values, ["tested_value"], "inner", row_bytes, "row_count"
    ).drop("tested_value")


def list_failing_values(
    read_table: TableReader, tests: Sequence[DataTest]
) -> DataFrame:
    """List each `failing_value` (as a string) and `row_count` per test; null and 0 if it passes."""
    read_table, value_as_string = cache(read_table), col("tested_value").cast(
        "string"
    ).alias("failing_value")
    per_test_dfs = (
        _find_failing_values(test, read_table).select(
            *test.labels, value_as_string, "row_count"
        )
        for test in tests
    )
    failing_values = truncate_lineage(reduce(DataFrame.union, per_test_dfs))
    schema = {
        **dict.fromkeys([*TEST_KEY, "failing_value"], "string"),
        "row_count": "bigint",
    }
    all_tests = literal_table(
        failing_values.sparkSession, schema, [(*test.key, None, 0) for test in tests]
    )
    failed_tests = failing_values.select(*TEST_KEY).distinct()
    return failing_values.unionByName(
        all_tests.join(failed_tests, list(TEST_KEY), "left_anti")
    )


def run_data_tests(
    read_table: TableReader, tests: Sequence[DataTest] = STAR_TESTS
) -> DataFrame:
    """Run the tests and report the number of `failures` for each.

    `unique` and `accepted_values` count distinct values; the other tests count rows. All not-null
    tests of a model share one scan.
    """
    read_table, null_counts, reports = cache(read_table), defaultdict(dict), []
    for test in tests:
        if test.kind == "not_null":
            null_counts[test.model][test.column] = count_if(
                _get_tested_column(test, read_table).isNull()
            )
        else:
            failure_count = (
                sum_or_zero("row_count") if test.kind == "relationships" else count("*")
            )
            failing_values = _find_failing_values(test, read_table)
            reports.append(
                _count_failures_by_column(
                    failing_values, test.model, test.kind, {test.column: failure_count}
                )
            )
    reports += [
        _count_failures_by_column(read_table(model), model, "not_null", counts)
        for model, counts in null_counts.items()
    ]
    return reduce(DataFrame.unionByName, reports).withColumn(
        "passed", col("failures") == 0
    )

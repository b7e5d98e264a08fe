"""Star schema queries: individual models, the full build and data tests."""

from datetime import datetime
from functools import partial, reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from kerbledger.analytics import quality
from kerbledger.functions.money import cast_decimals_to_doubles
from kerbledger.operators import data_tests, marts, staging, terminals
from kerbledger.operators.standardize import standardize
from kerbledger.plans import clean_marts
from kerbledger.plans.silver import rediscover_silver, register_silver
from kerbledger.plans.star_schema import StarSchema
from kerbledger.queries.workspace import new_database, load_stored_silver
from kerbledger.schemas import to_ddl
from kerbledger.sources.catalog import materialize_view, read_table, register_table
from kerbledger.sources.scratch import truncate_lineage, create_scratch_folder
from kerbledger.sources.silver import write_silver
from kerbledger.sources.tables import TABLE_SCHEMAS, load_table, table_path

LOAD_TIME = datetime(2024, 2, 5, 8)
# Columns that identify the rows failing a test. Not every model has all of them.
TRACE_COLUMNS = (
    "system_id",
    "park_id",
    "terminal_id",
    "terminal_timestamp",
    "transaction_date",
    "payment_method",
    "park_name",
    *marts.TERMINAL_ATTRIBUTES,
)


def _create_empty_star_schema(
    spark: SparkSession, data_dir: str
) -> tuple[StarSchema, str, str]:
    """Return an empty star schema in a new database, its Silver table name and output directory."""
    output_dir = create_scratch_folder(spark, "marts")
    star_schema = StarSchema(spark, new_database(spark, output_dir))
    silver_dir = table_path(data_dir, "silver_transactions")
    return (
        star_schema,
        register_silver(spark, silver_dir, star_schema.database, "parquet"),
        output_dir,
    )


def _build_table(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    star_schema, silver_table, output_dir = _create_empty_star_schema(spark, data_dir)
    return cast_decimals_to_doubles(
        star_schema.build_table(model, silver_table, output_dir, LOAD_TIME)
    )


def _build_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    star_schema, silver_table, output_dir = _create_empty_star_schema(spark, data_dir)
    star_schema.build(silver_table, output_dir, LOAD_TIME)
    return star_schema


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed rows that have all three ids, exposed as the view `stage_transactions`."""
    staged_df = staging.stage_transactions(load_stored_silver(spark, data_dir))
    return materialize_view(staged_df, "stage_transactions")


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the `date_spine` view with every date from the first payment to the last."""
    return materialize_view(
        marts.date_spine(stage_transactions(spark, data_dir)), "date_spine"
    )


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the date dimension table."""
    return _build_table(spark, data_dir, "dim_dates")


def dim_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the park dimension table."""
    return _build_table(spark, data_dir, "dim_parks")


def dim_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the terminal dimension table."""
    return _build_table(spark, data_dir, "dim_terminals")


def fact_daily_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the daily fact table at payment method grain."""
    return _build_table(spark, data_dir, "fact_daily_payment")


def fact_daily_park(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the daily fact table at park grain."""
    return _build_table(spark, data_dir, "fact_daily_park")


def fact_daily_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the daily fact table at terminal grain."""
    return _build_table(spark, data_dir, "fact_daily_terminal")


def payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count card and coin payments per terminal for cash collection planning."""
    return marts.payment_counts(
        stage_transactions(spark, data_dir), ("park_id", "terminal_id")
    )


def revenue_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average revenue per transaction by park and zone over the full history."""
    staged_df = stage_transactions(spark, data_dir)
    return cast_decimals_to_doubles(
        marts.revenue_per_transaction(staged_df, ("park_id", "zone_name"))
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all eight models and return the row count and revenue of each."""
    return _build_star_schema(spark, data_dir).summary()


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 22 declared tests on a freshly built star schema and report their failures."""
    return _build_star_schema(spark, data_dir).test()


def run_declared_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export or reference table value that fails a test in `source_tests.toml`."""
    database = new_database(spark, create_scratch_folder(spark, "declared"))
    tests = data_tests.parse_tests(
        (files(__name__) / "source_tests.toml").read_text("utf-8")
    )

    def register_and_read(name):
        table = f"{database}.{name}"
        table_dir = table_path(data_dir, name)
        register_table(spark, table, table_dir, to_ddl(TABLE_SCHEMAS[name]), "parquet")
        return read_table(spark, table)

    return data_tests.list_failing_values(register_and_read, tests)


def store_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the failing rows of all 22 tests, each with its test and failing value."""

    def label_failures(test, df):
        failing_value = df[test.column].cast("string").alias("failing_value")
        return df.select(
            *test.labels,
            failing_value,
            *(name for name in TRACE_COLUMNS if name in df.columns),
        )

    failures = _build_star_schema(spark, data_dir).store_failures(
        create_scratch_folder(spark, "failures")
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    failures_df = reduce(
        union_by_name, (label_failures(*item) for item in failures.items())
    )
    return failures_df.select(*data_tests.TEST_KEY, "failing_value", *TRACE_COLUMNS)


def publish_clean_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a star schema cleaned to pass all tests and return its denormalized terminal fact."""
    _, silver_table, output_dir = _create_empty_star_schema(spark, data_dir)
    clean_marts.publish_clean_marts(spark, silver_table, output_dir, LOAD_TIME)
    star_schema = clean_marts.get_published_marts(spark, output_dir)
    terminal_keys = ["park_id", "terminal_id"]
    measures = (
        "total_transactions",
        "total_revenue",
        "card_transactions",
        "coins_transactions",
    )
    return cast_decimals_to_doubles(
        star_schema.read("fact_daily_terminal")
        .select("transaction_date", *terminal_keys, *measures)
        .join(star_schema.read("dim_terminals"), terminal_keys)
        .join(star_schema.read("dim_parks"), "park_id")
        .select(
            "transaction_date",
            *terminal_keys,
            "park_name",
            *marts.TERMINAL_ATTRIBUTES,
            *measures,
        )
    )


def stale_mart_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new batch to Silver, then find the stale mart dates from a new Spark session."""
    work_dir = create_scratch_folder(spark, "marts")
    silver_dir = f"{work_dir}/processed"
    database = new_database(spark, work_dir)
    write_silver(load_stored_silver(spark, data_dir), silver_dir)
    silver_table = register_silver(spark, silver_dir, database)
    parsed_df = truncate_lineage(read_table(spark, silver_table))
    StarSchema(spark, database, parsed_df).build(silver_table, work_dir, LOAD_TIME)

    write_silver(
        standardize(load_table(spark, data_dir, "meter_exports")),
        silver_dir,
        mode="append",
    )
    rediscover_silver(spark, silver_dir, database)
    stale_days_df = cast_decimals_to_doubles(
        StarSchema(spark.newSession(), database).stale_days()
    )
    stale_days_df.write.parquet(f"{work_dir}/stale_days")
    return spark.read.parquet(f"{work_dir}/stale_days")


def null_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that fail not-null tests, with the raw values that failed to parse."""
    return quality.null_test_failures(load_stored_silver(spark, data_dir))


def duplicate_system_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the system IDs that fail the uniqueness test as copies, changes or collisions."""
    return quality.duplicate_system_ids(load_stored_silver(spark, data_dir))


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parks and terminals that fail uniqueness tests, with the conflicting columns."""
    staged_df = stage_transactions(spark, data_dir)
    return quality.find_dimension_conflicts(
        marts.dim_parks(staged_df), marts.dim_terminals(staged_df)
    )


def park_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a park across multiple rows of the weekly report."""
    return quality.park_name_variants(load_stored_silver(spark, data_dir))


def unaccepted_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment methods other than Coins and Card, with their revenue."""
    return quality.unaccepted_payment_methods(load_stored_silver(spark, data_dir))


def orphan_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terminals in `known_terminals` whose park is missing from `known_parks`."""
    reference_dfs = (
        load_table(spark, data_dir, name) for name in ("known_terminals", "known_parks")
    )
    return terminals.orphan_terminals(*reference_dfs)

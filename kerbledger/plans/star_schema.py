"""Build the star schema from the registered Silver table and read its models by name."""

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, concat_ws, count, lit, to_date

from kerbledger.functions.numbers import sum_or_zero
from kerbledger.operators import data_tests, marts
from kerbledger.operators.staging import stage_transactions, staging_sql
from kerbledger.plans.together import run_concurrently
from kerbledger.sources import catalog
from kerbledger.sources.scratch import truncate_lineage, store

VIEWS = ("stage_transactions", "date_spine")
TABLES = (
    "dim_dates",
    "dim_parks",
    "dim_terminals",
    "fact_daily_payment",
    "fact_daily_park",
    "fact_daily_terminal",
)
_TERMINAL_TABLES = ("dim_terminals", "fact_daily_terminal")
_TIMESTAMPED_TABLE_BUILDERS = {
    "dim_parks": marts.dim_parks,
    "dim_terminals": marts.dim_terminals,
    "fact_daily_park": marts.fact_daily_park,
    "fact_daily_terminal": marts.fact_daily_terminal,
}


class DataTestFailure(Exception):
    """Raised when data tests fail. `tests` holds the names of the failed tests."""

    def __init__(self, tests: list[str]):
        super().__init__(f"Failed tests: {', '.join(tests)}")
        self.tests = tests


@dataclass(frozen=True)
class StarSchema:
    """A database's eight models, available as `<database>.<model>` to sessions sharing its catalog.

    The two views are temporary only if Silver itself is a temporary view, in which case they are
    named `<database>_<model>`. If `parsed` (a materialized copy of Silver) is provided, builds and
    tests read from it, so the Silver CSV is parsed only once.
    """

    spark: SparkSession
    database: str
    parsed: DataFrame | None = None

    def name(self, model: str) -> str:
        """Return the model's SQL identifier."""
        temp_view_name = f"{self.database}_{model}"
        is_temporary = model in VIEWS and self.spark.catalog.tableExists(temp_view_name)
        return temp_view_name if is_temporary else f"{self.database}.{model}"

    def read(self, model: str) -> DataFrame:
        """Read a model by name."""
        if model in VIEWS and self.parsed is not None:
            staged_df = stage_transactions(self.parsed)
            return marts.date_spine(staged_df) if model == "date_spine" else staged_df
        return catalog.read_table(self.spark, self.name(model))

    def expose_views(self, silver_table: str) -> None:
        """Create the staging and date spine views, which store no data and reflect current Silver."""
        is_persistent = not self.spark.catalog.getTable(silver_table).isTemporary
        source = silver_table
        for model, build_sql in zip(VIEWS, (staging_sql, marts.date_spine_sql)):
            view_sql = build_sql(catalog.quoted(source))
            temp_view_name = f"{self.database}_{model}"
            if is_persistent:
                self.spark.catalog.dropTempView(temp_view_name)
                catalog.create_view(self.spark, f"{self.database}.{model}", view_sql)
            else:
                catalog.materialize_view(self.spark.sql(view_sql), temp_view_name)
            source = self.name(model)

    def register(self, silver_table: str, target: str) -> None:
        """Register previously built models in this catalog."""
        self.expose_views(silver_table)
        for model in TABLES:
            folder = f"{target}/{model}"
            schema = self.spark.read.parquet(folder).schema
            catalog.register_table(
                self.spark, self.name(model), folder, schema, "parquet"
            )

    def build(
        self, silver_table: str, target: str, loaded_at: datetime | None = None
    ) -> None:
        """Fully refresh all models. Rerunning after an interruption produces the same tables.

        The two terminal tables scale with the fleet, so each is built from staging in one shuffle.
        The other four share a single pre-aggregation that yields a few totals per park and day.
        """
        loaded_at = loaded_at or datetime.now(timezone.utc)
        catalog.create_database(self.spark, self.database)
        staged_df = self._staged(silver_table)
        rebuild_table = partial(self._replace, target=target, loaded_at=loaded_at)

        def rebuild_small_tables():
            totals_df = truncate_lineage(
                marts.aggregate_totals(staged_df, marts.SHARED_GRAIN)
            )
            small_tables = (model for model in TABLES if model not in _TERMINAL_TABLES)
            run_concurrently(
                self.spark,
                *(partial(rebuild_table, model, totals_df) for model in small_tables),
            )

        large_table_tasks = (
            partial(rebuild_table, model, staged_df) for model in _TERMINAL_TABLES
        )
        create_views = partial(self.expose_views, silver_table)
        run_concurrently(
            self.spark, rebuild_small_tables, *large_table_tasks, create_views
        )

    def build_table(
        self,
        model: str,
        silver_table: str,
        target: str,
        loaded_at: datetime | None = None,
    ) -> DataFrame:
        """Fully refresh one of the six tables and return it, leaving the others unchanged."""
        if model not in TABLES:
            raise ValueError(f"{model!r} is none of {', '.join(TABLES)}.")
        catalog.create_database(self.spark, self.database)
        return self._replace(model, self._staged(silver_table), target, loaded_at)

    def test(self) -> DataFrame:
        """Run all data tests and return their results without modifying any model."""
        return data_tests.run_data_tests(self.read)

    def require_passing_tests(self) -> None:
        """Run all data tests, then raise `DataTestFailure` if any failed."""
        test_name_col = concat_ws(".", *data_tests.TEST_KEY)
        failed_tests = (
            self.test().filter(~col("passed")).select(test_name_col).collect()
        )
        if failed_tests:
            raise DataTestFailure(sorted(test for (test,) in failed_tests))

    def store_failures(self, target: str) -> dict[data_tests.DataTest, DataFrame]:
        """Overwrite `<target>/<model>.<column>.<test>` with each test's complete failing rows."""

        def write_failing_rows(test):
            failing_df = data_tests.find_failing_rows(test, self.read)
            return store(failing_df, f"{target}/{'.'.join(test.key)}")

        tests = data_tests.STAR_TESTS
        return dict(
            zip(
                tests,
                run_concurrently(
                    self.spark, *(partial(write_failing_rows, t) for t in tests)
                ),
            )
        )

    def stale_days(self) -> DataFrame:
        """Reconcile the views with the tables for each date in the spine and flag `stale` dates."""
        cols_by_model = {
            "date_spine": ("date_day", lit(True).alias("in_spine")),
            "dim_dates": (col("date_id").alias("date_day"), lit(True).alias("listed")),
            "stage_transactions": (
                to_date("terminal_timestamp").alias("date_day"),
                lit(1).alias("live_transactions"),
                col("amount").alias("live_revenue"),
            ),
            "fact_daily_park": (
                col("transaction_date").alias("date_day"),
                col("total_transactions").alias("stored_transactions"),
                col("total_revenue").alias("stored_revenue"),
            ),
        }
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        combined_df = reduce(
            union_by_name,
            (self.read(model).select(*cols_by_model[model]) for model in cols_by_model),
        )
        measure_cols = [
            name
            for name in combined_df.columns
            if name.startswith(("live_", "stored_"))
        ]
        has_count_mismatch = col("live_transactions") != col("stored_transactions")
        return (
            combined_df.groupBy("date_day")
            .agg(
                *(sum_or_zero(name).alias(name) for name in measure_cols),
                (count("listed") > 0).alias("in_calendar"),
                bool_or("in_spine").alias("in_spine"),
            )
            .filter("in_spine")
            .withColumn("stale", ~col("in_calendar") | has_count_mismatch)
            .drop("in_spine")
        )

    def summary(self) -> DataFrame:
        """Return each model's materialization, row count, transaction count and revenue."""
        revenue_fact_aggs = (F.sum("total_transactions"), F.sum("total_revenue"))
        aggs_by_model = {
            "stage_transactions": (count("*"), F.sum("amount")),
            "fact_daily_payment": (F.sum("transaction_count"), F.sum("total_amount")),
            "fact_daily_park": revenue_fact_aggs,
            "fact_daily_terminal": revenue_fact_aggs,
        }

        def summarize_model(model):
            transactions, revenue = aggs_by_model.get(model, (lit(None), lit(None)))
            default_count = lit(0 if model in aggs_by_model else None)
            return self.read(model).agg(
                lit(model).alias("model"),
                lit("view" if model in VIEWS else "table").alias("stored_as"),
                count("*").alias("row_count"),
                coalesce(transactions, default_count)
                .cast("bigint")
                .alias("transactions"),
                revenue.cast("double").alias("revenue"),
            )

        return reduce(DataFrame.unionByName, map(summarize_model, (*VIEWS, *TABLES)))

    def _staged(self, silver_table: str) -> DataFrame:
        if self.parsed is not None:
            return stage_transactions(self.parsed)
        return stage_transactions(catalog.read_table(self.spark, silver_table))

    def _replace(
        self, model: str, staged_df: DataFrame, target: str, loaded_at: datetime | None
    ) -> DataFrame:
        """Build a table from staged or pre-aggregated rows and write it to `<target>/<model>`."""
        if model == "dim_dates":
            model_df = marts.dim_dates(marts.date_spine(staged_df))
        elif model == "fact_daily_payment":
            model_df = marts.fact_daily_payment(staged_df)
        else:
            model_df = _TIMESTAMPED_TABLE_BUILDERS[model](staged_df, loaded_at)
        return catalog.materialize_table(
            model_df, self.name(model), f"{target}/{model}"
        )

"""Query entry points for every job: functions of `(spark, data_dir)` that return a DataFrame.

`data_dir` contains the Parquet tables defined in `kerbledger.sources.tables`. Queries that write
data use a new folder under `spark.checkpoint.dir` and return the written data, so they never
modify their input or each other's output. That folder exists only for the lifetime of the
application; to persist tables, call the jobs in `kerbledger.plans` with your own paths.
Each call registers its tables in a new database, so run queries without a persistent metastore.

Where a query can be expressed in SQL, an adjacent `<name>.sql` provides the DuckDB equivalent.
"""

from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "loading",
    "reports",
    "marts",
    "upkeep",
    "audits",
    "takings",
    "estimates",
    "live",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def duckdb_sql(query: Query) -> str | None:
    """Return the standalone DuckDB statement for a query function, or None if it has none.

    The statement is prefixed with `readings.sql`, which holds the shared value-parsing logic.
    """
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    preamble_sql = (files(__name__) / "readings.sql").read_text(encoding="utf-8")
    return f"{preamble_sql}\nSELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"

"""Register and read tables and views in the session's catalog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, lit, struct, when
from pyspark.sql.types import StructType

from kerbledger.functions.numbers import is_number, read_integer
from kerbledger.schemas import to_ddl
from kerbledger.sources.csv_format import read_options
from kerbledger.sources.files import qualify_path

# Ordered from narrowest to widest.
WIDENING_TYPES = ("bigint", "double", "string")
_INITIAL_SAMPLE_ROWS = 100


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, by default in the catalog's warehouse folder."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)"
    if location is None:
        spark.sql(statement, {"database": database})
    else:
        params = {"database": database, "location": qualify_path(spark, location)}
        spark.sql(f"{statement} LOCATION :location", params)


def _infer_narrowest_types(
    text: DataFrame, places: Sequence[int]
) -> dict[int, str | None]:
    """Map each column index in `places` to the narrowest type that fits, or None if all null."""

    def type_rank(value):
        is_integer = read_integer(value).isNotNull()
        return when(is_integer, 0).when(is_number(value), 1).when(value.isNotNull(), 2)

    if not places:
        return {}
    max_ranks = text.select(
        *(F.max(type_rank(text[index])) for index in places)
    ).first()
    return {
        index: None if rank is None else WIDENING_TYPES[rank]
        for index, rank in zip(places, max_ranks)
    }


def infer_schema(
    spark: SparkSession,
    folder: str,
    known: Mapping[str, str] | None = None,
    unfilled: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Infer column names and types from all rows of a folder of CSV files with headers.

    A column is bigint if every value is a 64-bit integer, double if every value is numeric, and
    string otherwise, ignoring surrounding spaces. `known` overrides the type of columns with at
    least one non-null value. `unfilled` sets the type of all-null columns, which default to string.

    One non-numeric value makes a column a string, so an initial sample resolves most string
    columns and the full scan parses only the rest.
    """
    known, unfilled = known or {}, unfilled or {}
    raw_df = spark.read.options(**read_options(spark, folder)).csv(folder)
    types = _infer_narrowest_types(
        raw_df.limit(_INITIAL_SAMPLE_ROWS), range(len(raw_df.columns))
    )
    types |= _infer_narrowest_types(
        raw_df, [index for index in types if types[index] != "string"]
    )
    return {
        name: (
            known.get(name, types[index])
            if types[index]
            else unfilled.get(name, "string")
        )
        for index, name in enumerate(raw_df.columns)
    }


def _unregister_table(spark: SparkSession, name: str) -> None:
    """Drop a view or external table. Reject managed tables, since dropping one deletes its data."""
    if spark.catalog.tableExists(name):
        kind = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}.get(
            spark.catalog.getTable(name).tableType
        )
        if kind is None:
            raise ValueError(f"{name} exists and is not an external table.")
        spark.sql(f"DROP {kind} IDENTIFIER(:name)", {"name": name})


def register_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType | str,
    file_format: str,
) -> None:
    """Register the folder as the external table `name`, replacing any existing definition.

    Data files are not modified, and a managed table with that name raises an error. Re-register a
    CSV folder when its files change, since the catalog entry records whether they are splittable.
    """
    _unregister_table(spark, name)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    options = read_options(spark, folder) if file_format == "csv" else {}
    # The catalog would resolve a relative path against the database location.
    spark.catalog.createTable(
        name, qualify_path(spark, folder), file_format, schema, **options
    )


def register_text_table(
    spark: SparkSession, name: str, folder: str, columns: Mapping[str, str]
) -> None:
    """Register a CSV folder as the all-string table `<name>_text` and the typed view `name`.

    Spark's CSV reader parses space-padded integers as null, whereas a cast handles them.
    """
    casts = (
        f"try_cast(`{column}` AS {dtype}) AS `{column}`"
        for column, dtype in columns.items()
    )
    _unregister_table(spark, name)
    register_table(
        spark, f"{name}_text", folder, to_ddl(dict.fromkeys(columns, "string")), "csv"
    )
    create_view(spark, name, f"SELECT {', '.join(casts)} FROM {quoted(f'{name}_text')}")


def quoted(name: str) -> str:
    """Quote a table name, optionally database-qualified, for use in SQL."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a persistent view whose column types evolve with its source tables."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(name)} WITH SCHEMA TYPE EVOLUTION AS {query}"
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a registered table or view."""
    return spark.table(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Return the position, type, row count and null count of each column of a registered table."""
    df = read_table(spark, name)
    column_stats = (
        struct(
            lit(index + 1).alias("position"),
            lit(column).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(df[index].isNull()).alias("null_count"),
        )
        for index, (column, data_type) in enumerate(df.dtypes)
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a temporary view and read it back. No data is persisted."""
    df.createOrReplaceTempView(name)
    return read_table(df.sparkSession, name)


def materialize_table(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Overwrite a Parquet table, register it and read it back."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(folder)
    register_table(spark, name, folder, df.schema, "parquet")
    return read_table(spark, name)

"""Read and write directories of raw CSV exports.

Spark binds CSV columns by position and pads or truncates records to fit the schema. Column order
varies by town and some records have unclosed quotes, so each batch is validated before use. The
reader first assumes that all files share one header and verifies this in the same pass. If the
headers differ, it falls back to resolving columns from each file's own header.
"""

from collections.abc import Callable
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    crc32,
    every,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    size,
    struct,
    trim,
    when,
)

from kerbledger.functions.text import all_of, any_of, csv_fields, find_header_indices
from kerbledger.schemas import BRONZE_SCHEMA, BRONZE_HEADERS, to_ddl
from kerbledger.sources.csv_format import CSV_OPTIONS, read_multiline_marker, write_csv
from kerbledger.sources.scratch import truncate_lineage
from kerbledger.sources.tables import literal_table

Outcome = TypeVar("Outcome")

# A first line containing none of these markers is treated as data, not a header.
_HEADER_MARKERS = ("_CODE", "_DATE", "_ID")


class BrokenExport(Exception):
    """Raised when a record's field count differs from its header's.

    `file` is the first file that contains a malformed record.
    """

    def __init__(self, file: str, records: int):
        super().__init__(
            f"{records} records do not fit their header, the first of them in {file}. "
            "Look for an unclosed quote, or ask for multi-line reading if values hold line breaks."
        )
        self.file = file


def _read_non_blank_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).filter(trim("value") != "")


def _scan(
    spark: SparkSession, path: str, num_fields: int, multi_line: bool, header: bool
) -> DataFrame:
    """Read the first `num_fields` fields of each record, along with its source `file`.

    The corrupt record column `misfit` holds the raw text of records with a different field count.
    """
    schema = to_ddl(
        {f"field_{index}": "string" for index in range(num_fields)}
        | {"misfit": "string"}
    )
    records = spark.read.options(**CSV_OPTIONS).csv(
        path,
        schema,
        header=header,
        multiLine=multi_line,
        columnNameOfCorruptRecord="misfit",
        # In multi-line mode, two unclosed quotes would otherwise merge all records between them.
        unescapedQuoteHandling="RAISE_ERROR" if multi_line else None,
    )
    return records.withColumn("file", col("_metadata.file_path"))


def _run_with_record_check(
    records: DataFrame, action: Callable[[DataFrame], Outcome]
) -> tuple[Outcome, BrokenExport | None]:
    observation = Observation()
    malformed_file = when(col("broken"), col("file"))
    observed_df = records.observe(
        observation,
        F.min(malformed_file).alias("file"),
        count(malformed_file).alias("records"),
    )
    result = action(observed_df.drop("file", "broken"))
    return result, (
        BrokenExport(**observation.get) if observation.get["records"] else None
    )


def _file_checksum() -> Column:
    return crc32(col("_metadata.file_path").cast("binary"))


def _read_with_header(
    spark: SparkSession,
    path: str,
    header: list[str],
    multi_line: bool,
    observation: Observation | None,
) -> DataFrame:
    """Read all files using a single shared header.

    If provided, `observation` collects a checksum of the paths of the files with that header.
    """
    raw_df = _scan(spark, path, len(header), multi_line, header=False)
    is_header = all_of(
        raw_df[index].eqNullSafe(name or None) for index, name in enumerate(header)
    )
    if observation:
        raw_df = raw_df.observe(
            observation, F.sum(when(is_header, _file_checksum())).alias("headed")
        )
    unique_names = (name for name in BRONZE_HEADERS if header.count(name) == 1)
    columns = (f"field_{header.index(name)} AS {name.lower()}" for name in unique_names)
    return raw_df.filter(~is_header).selectExpr(
        *columns, "file", "misfit IS NOT NULL AS broken"
    )


def _read_file_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-empty `file`, with its column names in `header`.

    Data lines share one grouping key per file split, so only a few rows per split are shuffled.
    """
    line = col("value")
    candidates_df = (
        _read_non_blank_lines(spark, path)
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            when(any_of(map(line.contains, _HEADER_MARKERS)), line)
            .otherwise("")
            .alias("header"),
            monotonically_increasing_id().alias("place"),
        )
        .groupBy("file", "split", "header")
        .agg(F.min("place").alias("place"))
    )
    first_line = min_by("header", struct("split", "place"))
    return candidates_df.groupBy("file").agg(csv_fields(first_line).alias("header"))


def _read_mixed_headers(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Read files with differing headers.

    Records are joined to their file's column indices, so one plan handles any number of layouts.
    """
    header_indices = find_header_indices(col("header"), BRONZE_HEADERS).alias("places")
    layouts_df = truncate_lineage(
        _read_file_headers(spark, path).select(
            "file", header_indices, size("header").alias("width")
        )
    )
    index_by_name = {
        name: col("places")[index] for index, name in enumerate(BRONZE_SCHEMA)
    }
    summary = layouts_df.agg(
        F.max("width").alias("width"),
        *(every(index_by_name[name].isNotNull()).alias(name) for name in BRONZE_SCHEMA),
    ).first()

    raw_df = _scan(spark, path, summary.width, multi_line, header=True)
    fields = array(*raw_df.columns[: summary.width])
    # The scan marks every record in a file with fewer columns as corrupt, so count its delimiters.
    unquoted = regexp_replace("misfit", r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"?', "")
    comma_count = octet_length(unquoted) - octet_length(replace(unquoted, lit(",")))
    # The scan only detects corrupt records if no fields are pruned, which `size` ensures here.
    is_malformed = coalesce(comma_count + 1, size("fields")) != col("width")
    columns = (
        get("fields", index_by_name[name]).alias(name)
        for name in BRONZE_SCHEMA
        if summary[name]
    )
    joined_df = raw_df.select("file", "misfit", fields.alias("fields")).join(
        layouts_df, "file", "left"
    )
    return joined_df.select(*columns, "file", is_malformed.alias("broken"))


def read_bronze_with_action(
    spark: SparkSession,
    path: str,
    action: Callable[[DataFrame], Outcome],
    multi_line: bool = False,
) -> tuple[DataFrame, Outcome]:
    """Return the same DataFrame as `read_bronze`, plus the result of running `action` on it.

    The files are validated during the action to avoid an extra pass, so it must scan every row.
    It runs a second time if the headers differ, and must therefore have no side effects.
    """
    first_row = (
        _read_non_blank_lines(spark, path)
        .select(csv_fields(col("value")).alias("header"))
        .first()
    )
    if first_row is None:
        empty_df = literal_table(spark, dict.fromkeys(BRONZE_SCHEMA, "string"))
        return empty_df, action(empty_df)

    multi_line = multi_line or bool(read_multiline_marker(spark, path))
    observation = Observation()
    result, error = _run_with_record_check(
        _read_with_header(spark, path, first_row.header, multi_line, observation),
        action,
    )
    expected_checksum = (
        spark.read.load(path, "binaryFile").select(F.sum(_file_checksum())).first()[0]
    )
    if observation.get["headed"] == expected_checksum:
        records = _read_with_header(spark, path, first_row.header, multi_line, None)
    else:
        records = _read_mixed_headers(spark, path, multi_line)
        result, error = _run_with_record_check(records, action)
    if error:
        raise error
    return records.drop("file", "broken"), result


def read_bronze(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV files with headers into one all-string DataFrame with lowercase Bronze column names.

    Extra columns are dropped. A column that is missing, duplicated or spelled differently in any
    file is omitted, so downstream validation can report it. A record with too many or too few
    fields raises `BrokenExport`.

    By default, each line is a record and large files are split across tasks. With `multi_line`, or
    if `write_bronze` left a multi-line marker, quoted values may span lines and each file is read
    by a single task.
    """
    return read_bronze_with_action(spark, path, lambda df: df.count(), multi_line)[0]


def combine_exports(*exports: DataFrame) -> DataFrame:
    """Union export batches on their common columns, keeping duplicates."""
    common_columns = [
        name for name in exports[0].columns if all(name in df.columns for df in exports)
    ]
    return reduce(DataFrame.unionByName, (df.select(*common_columns) for df in exports))


def write_bronze(bronze_df: DataFrame, path: str) -> None:
    """Write a batch to a new directory in the terminal export format: CSV with uppercase headers."""
    write_csv(bronze_df.select(*BRONZE_SCHEMA).toDF(*BRONZE_HEADERS), path)

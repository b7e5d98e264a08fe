"""CSV dialect for all layers: header row, doubled quotes, literal backslashes, no trimming.

Files with multiline values must be read by a single task; all others are splittable. Writers
record which case applies in an empty marker file. The marker name ends with the folder size, so
it is invalidated when files are added or changed.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr, lit, octet_length, replace

from kerbledger.sources import files

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Cap the rows per file to keep tasks small even when files are not splittable.
WRITE_OPTIONS = {**CSV_OPTIONS, "lineSep": "\n", "maxRecordsPerFile": "1000000"}
MULTILINE_OPTIONS = {**CSV_OPTIONS, "multiLine": "true"}

_MULTILINE_MARKERS = {False: "_single-line", True: "_multi-line"}


def write_csv(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write the DataFrame as CSV and record whether the folder contains multiline values."""
    spark = df.sparkSession
    observation = Observation()
    had_multiline = (
        mode == "append"
        and files.exists(spark, folder)
        and has_multiline_values(spark, folder)
    )
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    checks = (
        rf"contains(`{name}`, '\n') OR contains(`{name}`, '\r')"
        for name in string_columns
    )
    multiline_count = count_if(expr(" OR ".join(checks) or "false")).alias("breaks")
    df.observe(observation, multiline_count).write.options(**WRITE_OPTIONS).csv(
        folder, mode
    )
    marker = _MULTILINE_MARKERS[had_multiline or observation.get["breaks"] > 0]
    files.touch(spark, f"{folder}/{marker}-{files.folder_bytes(spark, folder)}")


def read_multiline_marker(spark: SparkSession, folder: str) -> bool | None:
    """Return the multiline flag recorded by `write_csv`, or None if it is missing or stale."""
    size = files.folder_bytes(spark, folder) if files.exists(spark, folder) else 0
    markers = {
        flag: f"{folder}/{name}-{size}" for flag, name in _MULTILINE_MARKERS.items()
    }
    return next((flag for flag in markers if files.exists(spark, markers[flag])), None)


def has_multiline_values(spark: SparkSession, folder: str) -> bool:
    """Check well-formed CSV for multiline values, scanning the files if no valid marker exists."""
    multi_line = read_multiline_marker(spark, folder)
    if multi_line is not None:
        return multi_line
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return not spark.read.text(folder).filter(quote_count % 2 == 1).isEmpty()


def read_options(
    spark: SparkSession, folder: str, multi_line: bool | None = None
) -> dict:
    """Return CSV reader options that allow splits when safe. `multi_line` overrides detection."""
    multi_line = (
        has_multiline_values(spark, folder) if multi_line is None else multi_line
    )
    return MULTILINE_OPTIONS if multi_line else CSV_OPTIONS

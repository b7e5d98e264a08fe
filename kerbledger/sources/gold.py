"""The Gold store: one CSV report per week, and a pointer to the latest.

    <gold>/weekly_summary/week_<ddMMyyyy>_<ddMMyyyy>/report.csv
    <gold>/weekly_summary/latest_report.json

Day-first folder names do not sort by date, so readers must follow the pointer. Reports are
written to a staging folder and then renamed, so the pointer never references a partial report,
even while that week is being republished.
"""

import json
from collections.abc import Iterable
from datetime import date, datetime
from enum import StrEnum
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit, regexp_extract, to_date

from kerbledger.schemas import GOLD_SCHEMA, GOLD_LABELS, to_ddl
from kerbledger.sources import files
from kerbledger.sources.csv_format import MULTILINE_OPTIONS, WRITE_OPTIONS
from kerbledger.sources.tables import literal_table

REPORTS_PREFIX = "weekly_summary/"
POINTER_KEY = f"{REPORTS_PREFIX}latest_report.json"

# Spark would write large doubles in scientific notation, which report consumers do not accept.
_DECIMAL_OUTPUT_TYPES = {
    "total_revenue": "decimal(30,2)",
    "avg_transaction_value": "decimal(30,2)",
    "avg_paid_duration_mins": "decimal(30,1)",
}


class ReportStatus(StrEnum):
    """Outcomes of resolving a store's pointer, in the order they are checked."""

    NO_POINTER = "no_pointer"
    BAD_JSON = "bad_json"
    NO_FOLDER_NAME = "no_folder_name"
    EMPTY_FOLDER = "empty_folder"
    NO_CSV = "no_csv"
    EMPTY_REPORT = "empty_report"
    OK = "ok"


class ReportUnavailable(Exception):
    """Raised when the pointer does not resolve to a report; `status` gives the reason."""

    def __init__(self, status: ReportStatus, path: str):
        super().__init__(f"{status}: {path}")
        self.status = status


def week_label(monday: date) -> str:
    """Return the folder name for the week starting on `monday`, with a trailing slash."""
    # Unlike `date`, NumPy can represent the Sunday after 31/12/9999, which a stuck clock may report.
    bounds = (str(np.datetime64(monday) + days).split("-") for days in (0, 6))
    start, end = (f"{day}{month}{year}" for year, month, day in bounds)
    return f"week_{start}_{end}/"


def _parse_week_label(label: str) -> date:
    return datetime.strptime(
        label.removeprefix("week_").partition("_")[0], "%d%m%Y"
    ).date()


def _find_report_file(names: Iterable[str]) -> str | None:
    """Return the first CSV file name in sort order, or None if there is none."""
    return min((name for name in names if name.endswith(".csv")), default=None)


def _report_path(spark: SparkSession, gold: str, monday: date) -> str:
    folder = f"{gold}/{REPORTS_PREFIX}{week_label(monday)}"
    return folder + (_find_report_file(files.list_names(spark, folder)) or "report.csv")


def _archive_extra_reports(spark: SparkSession, gold: str, monday: date) -> None:
    """Keep the first CSV in a week's folder and rename the rest so readers ignore them."""
    folder = f"{gold}/{REPORTS_PREFIX}{week_label(monday)}"
    for name in [
        name for name in files.list_names(spark, folder) if name.endswith(".csv")
    ][1:]:
        archive_path = f"{folder}{name}.superseded-{uuid4().hex[:8]}"
        files.move_into_place(spark, folder + name, archive_path, replace=False)


def write_weekly_reports(summaries_df: DataFrame, gold: str) -> list[date]:
    """Publish one sorted CSV per `week_start` and return the week start dates written.

    One Spark job writes all weeks. Each task holds one row per park for each of its weeks,
    regardless of payment volume. Folders for other weeks are left unchanged.
    """
    spark = summaries_df.sparkSession
    report_df = (
        summaries_df.repartition("week_start")
        .sortWithinPartitions("week_start", desc_nulls_last("total_revenue"), "park")
        .withColumns(
            {
                name: col(name).cast(dtype)
                for name, dtype in _DECIMAL_OUTPUT_TYPES.items()
            }
        )
        .select(
            "week_start",
            *(col(name).alias(label) for name, label in GOLD_LABELS.items()),
        )
    )
    with files.draft_folder(spark, gold) as staging_folder:
        writer = report_df.write.partitionBy("week_start").options(**WRITE_OPTIONS)
        writer.option("maxRecordsPerFile", 0).csv(staging_folder, mode="append")
        mondays = list(
            map(
                date.fromisoformat,
                files.partition_values(spark, staging_folder, "week_start"),
            )
        )
        for monday in mondays:
            folder = f"{staging_folder}/week_start={monday}"
            staged_file = (
                f"{folder}/{_find_report_file(files.list_names(spark, folder))}"
            )
            files.move_into_place(spark, staged_file, _report_path(spark, gold, monday))
            _archive_extra_reports(spark, gold, monday)
    return mondays


def write_empty_report(spark: SparkSession, gold: str, monday: date) -> None:
    """Publish a header-only report for the week."""
    header = ",".join(GOLD_LABELS.values())
    files.write_text(spark, _report_path(spark, gold, monday), f"{header}\n")
    _archive_extra_reports(spark, gold, monday)


def write_weekly_report(summary_df: DataFrame, gold: str, monday: date) -> str:
    """Publish one week's report, header-only if it has no rows, and return its folder name."""
    spark = summary_df.sparkSession
    if not write_weekly_reports(summary_df.withColumn("week_start", lit(monday)), gold):
        write_empty_report(spark, gold, monday)
    return week_label(monday)


def publish_latest(spark: SparkSession, gold: str, folder_name: str) -> None:
    """Update the latest-report pointer. Call this only after the report has been published."""
    files.write_text(
        spark, f"{gold}/{POINTER_KEY}", json.dumps({"folder_name": folder_name})
    )


def latest_folder_name(spark: SparkSession, gold: str) -> str:
    """Read the latest report's folder name from the pointer file."""
    path = f"{gold}/{POINTER_KEY}"
    if not files.exists(spark, path):
        raise ReportUnavailable(ReportStatus.NO_POINTER, path)
    try:
        pointer = json.loads(files.read_text(spark, path))
    except ValueError as error:
        raise ReportUnavailable(ReportStatus.BAD_JSON, path) from error
    if not isinstance(pointer, dict):
        raise ReportUnavailable(ReportStatus.BAD_JSON, path)
    folder_name = pointer.get("folder_name")
    if not (isinstance(folder_name, str) and folder_name):
        raise ReportUnavailable(ReportStatus.NO_FOLDER_NAME, path)
    return folder_name


def advance_latest(spark: SparkSession, gold: str, monday: date) -> None:
    """Move the pointer to the given week unless it already references a later one."""
    try:
        latest_monday = _parse_week_label(latest_folder_name(spark, gold))
    except (ReportUnavailable, ValueError):
        latest_monday = date.min
    if monday >= latest_monday:
        publish_latest(spark, gold, week_label(monday))


def _scan_reports(spark: SparkSession, paths: list[str]) -> DataFrame:
    csv_schema = {
        GOLD_LABELS[name]: data_type for name, data_type in GOLD_SCHEMA.items()
    }
    report_df = (
        spark.read.schema(to_ddl(csv_schema)).options(**MULTILINE_OPTIONS).csv(paths)
    )
    return report_df.select("_metadata.file_path", "*").toDF("file_path", *GOLD_SCHEMA)


def read_latest_report(spark: SparkSession, gold: str) -> DataFrame:
    """Read the latest report. Raise `ReportUnavailable` if the pointer cannot be resolved."""
    folder = f"{gold}/{REPORTS_PREFIX}{latest_folder_name(spark, gold)}".rstrip("/")
    names = files.list_names(spark, folder)
    if not names:
        raise ReportUnavailable(ReportStatus.EMPTY_FOLDER, folder)
    report_file = _find_report_file(names)
    if report_file is None:
        raise ReportUnavailable(ReportStatus.NO_CSV, folder)
    return _scan_reports(spark, [f"{folder}/{report_file}"]).select(*GOLD_SCHEMA)


def read_weekly_reports(
    spark: SparkSession, gold: str, mondays: Iterable[date]
) -> DataFrame:
    """Read the given weeks' reports, prepending `week_start` and `folder_name` columns."""
    paths = [_report_path(spark, gold, monday) for monday in mondays]
    if not paths:
        return literal_table(
            spark, {"week_start": "date", "folder_name": "string", **GOLD_SCHEMA}
        )
    week_pattern = r"(week_([0-9]{8})_[0-9]{8}/)[^/]+\z"
    return _scan_reports(spark, paths).select(
        to_date(regexp_extract("file_path", week_pattern, 2), "ddMMyyyy").alias(
            "week_start"
        ),
        regexp_extract("file_path", week_pattern, 1).alias("folder_name"),
        *GOLD_SCHEMA,
    )

"""End-to-end weekly pipelines, from raw exports to the published report.

The output root contains `silver/` and `gold/`; the run with marts adds `marts/` and `run_log/`.
Each stage fully overwrites its output, so a restart gives the same result as an uninterrupted run.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kerbledger.operators.gate import GateFailure
from kerbledger.operators.weekly import Boundary, week_bounds
from kerbledger.plans import gold, silver
from kerbledger.plans.star_schema import DataTestFailure, StarSchema
from kerbledger.sources.bronze import BrokenExport
from kerbledger.sources.catalog import read_table
from kerbledger.sources.gold import read_latest_report, read_weekly_reports
from kerbledger.sources.scratch import truncate_lineage, store
from kerbledger.sources.tables import literal_table

log = logging.getLogger(__name__)

MAX_RETRIES = 2
RUN_LOG_SCHEMA = {
    "stage_number": "int",
    "stage": "string",
    "status": "string",
    "result_count": "bigint",
    "error": "string",
}


class StageFailure(Exception):
    """Raised when the pipeline fails at `stage`."""

    def __init__(self, stage: str, error: Exception | str):
        super().__init__(f"Stage {stage} failed: {error}")
        self.stage = stage


@dataclass(frozen=True)
class WeeklyRun:
    """Configuration for a weekly run, with one method per pipeline stage."""

    spark: SparkSession
    exports: str
    root: str
    run_time: datetime
    database: str = "parking"
    boundary: Boundary = Boundary.RUN_TIME
    silver_format: str = "csv"
    multi_line: bool = False

    @property
    def _table(self) -> str:
        return f"{self.database}.{silver.SILVER_TABLE}"

    @property
    def _rows(self) -> DataFrame:
        return read_table(self.spark, self._table)

    @property
    def _silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def _gold(self) -> str:
        return f"{self.root}/gold"

    def bronze_to_silver(self) -> int:
        """Validate the exports, overwrite Silver and return the number of rows written."""
        return silver.bronze_to_silver(
            self.spark, self.exports, self._silver, self.silver_format, self.multi_line
        )

    def catalog_silver(self) -> None:
        """Register Silver with its declared schema."""
        silver.register_silver(
            self.spark, self._silver, self.database, self.silver_format
        )

    def silver_to_gold(self) -> DataFrame:
        """Publish the report, update the latest-report pointer and return the published rows."""
        gold.publish_last_week(self._rows, self._gold, self.run_time, self.boundary)
        return read_weekly_reports(
            self.spark, self._gold, [week_bounds(self.run_time).last_monday]
        )

    def read_latest_report(self) -> DataFrame:
        """Read the report referenced by the latest-report pointer."""
        return read_latest_report(self.spark, self._gold)


class WeeklyRunWithMarts(WeeklyRun):
    """A weekly run that also builds marts. Silver CSV is parsed once and reused across stages."""

    @cached_property
    def _rows(self) -> DataFrame:
        return (
            truncate_lineage(super()._rows)
            if self.silver_format == "csv"
            else super()._rows
        )

    def catalog_silver(self) -> int:
        """Register Silver, inferring the schema if it is CSV, and return its row count."""
        if self.silver_format == "csv":
            silver.rediscover_silver(self.spark, self._silver, self.database)
        else:
            super().catalog_silver()
        return self._rows.count()

    def build_star_schema(self) -> DataFrame:
        """Rebuild the marts with `run_time` as the load timestamp and return the terminal fact."""
        star_schema = StarSchema(self.spark, self.database, self._rows)
        star_schema.build(self._table, f"{self.root}/marts", self.run_time)
        return star_schema.read("fact_daily_terminal")

    def run_data_tests(self) -> int:
        """Run data tests on the marts. Return 0 if all pass, otherwise raise `DataTestFailure`."""
        StarSchema(self.spark, self.database, self._rows).require_passing_tests()
        return 0


def _run_with_retries(stage: Callable, pause_seconds: float):
    """Run a stage with retries. Validation failures are deterministic, so they are not retried."""
    for attempt in range(MAX_RETRIES + 1):
        try:
            return stage()
        except Exception as error:
            if attempt == MAX_RETRIES or isinstance(error, GateFailure | BrokenExport):
                raise StageFailure(stage.__name__, error) from error
            log.warning(
                "Stage %s failed and will be tried again: %s", stage.__name__, error
            )
            time.sleep(pause_seconds * 2**attempt)


def weekly_run(
    spark: SparkSession,
    exports: str,
    root: str,
    run_time: datetime,
    pause_seconds: float = 60,
    **settings,
) -> DataFrame:
    """Load and register Silver, then publish and return the report. `settings` go to `WeeklyRun`.

    A failed stage is retried up to twice with exponential backoff before raising `StageFailure`.
    """
    run = WeeklyRun(spark, exports, root, run_time, **settings)
    for stage in (run.bronze_to_silver, run.catalog_silver, run.silver_to_gold):
        _run_with_retries(stage, pause_seconds)
    return _run_with_retries(run.read_latest_report, pause_seconds)


def weekly_run_with_marts(
    spark: SparkSession, exports: str, root: str, run_time: datetime, **settings
) -> DataFrame:
    """Run the pipeline with mart builds and tests. Return the stored run log, one row per stage.

    The first failure ends the run without retries: the error is logged, later stages are skipped
    and the outputs of earlier stages are preserved.
    """
    run = WeeklyRunWithMarts(spark, exports, root, run_time, **settings)
    stages = {
        "bronze_to_silver": run.bronze_to_silver,
        "catalog_silver": run.catalog_silver,
        "silver_to_gold": lambda: run.silver_to_gold().count(),
        "build_star_schema": lambda: run.build_star_schema().count(),
        "run_data_tests": run.run_data_tests,
        "read_latest_report": lambda: run.read_latest_report().count(),
    }
    log_entries, has_failed = [], False
    for stage_number, (name, stage) in enumerate(stages.items(), start=1):
        try:
            outcome = (
                ("skipped", None, None) if has_failed else ("succeeded", stage(), None)
            )
        except Exception as error:
            log.error("Stage %s failed: %s", name, error)
            failed_test_count = (
                len(error.tests) if isinstance(error, DataTestFailure) else None
            )
            outcome, has_failed = ("failed", failed_test_count, str(error)), True
        log_entries.append((stage_number, name, *outcome))
    return store(literal_table(spark, RUN_LOG_SCHEMA, log_entries), f"{root}/run_log")

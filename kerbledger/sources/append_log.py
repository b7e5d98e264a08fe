"""Parquet tables that a stream appends to, one micro-batch at a time.

    <table>/week=<Monday>/batch=<number>/*.parquet

Writes are idempotent: a replayed batch overwrites its own partitions, so it adds no duplicates.
Week is the top-level partition, so a lookback over a few weeks avoids listing files in the others.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from kerbledger.functions.times import week_start
from kerbledger.schemas import to_ddl
from kerbledger.sources import files
from kerbledger.sources.partitioned import partitioned_writer
from kerbledger.sources.tables import literal_table


@dataclass(frozen=True)
class AppendLog:
    """A table of `columns` at `path`, partitioned by the week of the timestamp column `filed_by`."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    filed_by: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch using dynamic partition overwrite."""
        week = week_start(to_date(self.filed_by)).alias("week")
        output_df = df.select(*self.columns, week, lit(batch_id).alias("batch"))
        writer = partitioned_writer(output_df, "week", "batch")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def weeks_near(self, batch_id: int, max_distance: timedelta) -> list[date]:
        """Return the week partitions within `max_distance` of any week the batch wrote to."""
        weeks = self._weeks()
        batch_weeks = [
            w
            for w in weeks
            if files.exists(self.spark, f"{self._folder(w)}/batch={batch_id}")
        ]
        return [
            week
            for week in weeks
            if any(abs(week - other) <= max_distance for other in batch_weeks)
        ]

    def read(self, weeks: Collection[date] | None = None) -> DataFrame:
        """Read the given week partitions (all by default), including the `batch` ID column."""
        schema = {**self.columns, "batch": "bigint"}
        partition_dirs = [
            self._folder(week)
            for week in self._weeks()
            if weeks is None or week in weeks
        ]
        if not partition_dirs:
            return literal_table(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*partition_dirs).select(*schema)

    def _weeks(self) -> list[date]:
        return list(
            map(
                date.fromisoformat,
                files.partition_values(self.spark, self.path, "week"),
            )
        )

    def _folder(self, week: date) -> str:
        return f"{self.path}/week={week}"

"""Correction pipeline: merge a delivery into Silver and restate only the affected outputs.

The root directory contains `silver/`, `refused/`, `marts/`, `gold/` and `restated.json`. The JSON
state file records the Silver partition versions the outputs were built from. It is overwritten only
after a run completes, so the next run finishes any work left by an interrupted one.
"""

import json
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, to_date

from kerbledger.functions.numbers import sum_or_zero
from kerbledger.operators import marts
from kerbledger.operators.staging import stage_transactions
from kerbledger.operators.weekly import summarize_by_week, week_bounds
from kerbledger.plans.incremental import merge_into_silver, init_silver_store
from kerbledger.plans.together import run_concurrently
from kerbledger.sources import files, gold
from kerbledger.sources.scratch import store
from kerbledger.sources.silver import DAY_COLUMN, silver_store
from kerbledger.sources.snapshots import SnapshotTable

# Maps each fact table to its (transaction count, revenue) columns.
FACT_MEASURES = {
    "fact_daily_payment": ("transaction_count", "total_amount"),
    "fact_daily_park": ("total_transactions", "total_revenue"),
    "fact_daily_terminal": ("total_transactions", "total_revenue"),
}


def _week_start(day: str) -> date:
    parsed = date.fromisoformat(day)
    return parsed - timedelta(days=parsed.weekday())


@dataclass(frozen=True)
class CorrectionRun:
    """Maintains the outputs under `root`. Weeks ending after `run_time` are not reported yet."""

    spark: SparkSession
    root: str
    run_time: datetime

    @property
    def silver(self) -> SnapshotTable:
        """The Silver table that deliveries are merged into."""
        return silver_store(self.spark, f"{self.root}/silver")

    def start(self, silver_df: DataFrame) -> None:
        """Run the initial load of Silver, the star schema and the weekly reports."""
        init_silver_store(silver_df, self.silver.path)
        self.restate()

    def apply(self, bronze_df: DataFrame, delivery: str) -> None:
        """Merge a delivery and refresh all outputs. This operation is idempotent."""
        merge_into_silver(bronze_df, delivery, self.silver.path, f"{self.root}/refused")
        self.restate()

    def restate(self) -> None:
        """Rewrite fact partitions and reports for changed Silver days, then update the pointer."""
        state = self._record()
        versions = self.silver.versions()
        changed_days = {
            day for day, _ in versions.items() ^ dict(state["versions"]).items()
        }
        if changed_days or not versions:
            self._restate_marts(changed_days)
        weeks = self._restate_reports(changed_days, versions, state["weeks"])
        if weeks:
            gold.publish_latest(self.spark, self._gold, gold.week_label(weeks[-1]))
        new_state = {"versions": sorted(versions.items(), key=str), "weeks": weeks}
        files.write_text(
            self.spark, f"{self.root}/restated.json", json.dumps(new_state, default=str)
        )

    def read(self, model: str) -> DataFrame:
        """Read a stored fact or dimension table."""
        table = self._by_day(model)
        return (
            table.read()
            if model in FACT_MEASURES
            else self.spark.read.parquet(table.path)
        )

    def figures(self) -> DataFrame:
        """Return stored `rows`, `transactions` and `revenue` by `output_name` and `period_start`."""

        def summarize_output(name, df, period_col, transactions_col, revenue_col):
            keys = lit(name).alias("output_name"), df[period_col].alias("period_start")
            return df.groupBy(*keys).agg(
                count("*").alias("rows"),
                F.sum(transactions_col).alias("transactions"),
                sum_or_zero(df[revenue_col].cast("decimal(18,2)"))
                .cast("double")
                .alias("revenue"),
            )

        reports_df = gold.read_weekly_reports(
            self.spark, self._gold, self._record()["weeks"]
        )
        summaries = [
            summarize_output(name, self.read(name), DAY_COLUMN, *FACT_MEASURES[name])
            for name in FACT_MEASURES
        ]
        summaries.append(
            summarize_output(
                "weekly_report",
                reports_df,
                "week_start",
                *FACT_MEASURES["fact_daily_park"],
            )
        )
        return reduce(DataFrame.union, summaries)

    @property
    def _gold(self) -> str:
        return f"{self.root}/gold"

    def _by_day(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/marts/{name}", DAY_COLUMN)

    def _record(self) -> dict:
        path = f"{self.root}/restated.json"
        if not files.exists(self.spark, path):
            return {"versions": [], "weeks": set()}
        state = json.loads(files.read_text(self.spark, path))
        return state | {"weeks": set(map(date.fromisoformat, state["weeks"]))}

    def _restate_marts(self, changed_days: set[str | None]) -> None:
        """Refresh the marts. Dimensions use `daily_sites` to avoid scanning unchanged Silver days."""
        staged_df = stage_transactions(self.silver.read(changed_days))
        loaded_at = self.run_time
        day_col = to_date("terminal_timestamp").alias(DAY_COLUMN)
        site_cols = ("terminal_id", "park_id", "park_name", *marts.TERMINAL_ATTRIBUTES)
        daily_tables = {
            "fact_daily_payment": marts.fact_daily_payment(staged_df),
            "fact_daily_park": marts.fact_daily_park(staged_df, loaded_at),
            "fact_daily_terminal": marts.fact_daily_terminal(staged_df, loaded_at),
            "daily_sites": staged_df.select(day_col, *site_cols).distinct(),
        }
        writes = (
            partial(self._by_day(name).replace, df, changed_days)
            for name, df in daily_tables.items()
        )
        run_concurrently(self.spark, *writes)

        sites_df = self._by_day("daily_sites").read()
        dimensions = {
            "dim_dates": marts.dim_dates(marts.date_spine(sites_df)),
            "dim_parks": marts.dim_parks(sites_df, loaded_at),
            "dim_terminals": marts.dim_terminals(sites_df, loaded_at),
        }
        marts_dir = f"{self.root}/marts"
        writes = (
            partial(store, df, f"{marts_dir}/{name}") for name, df in dimensions.items()
        )
        run_concurrently(self.spark, *writes)

    def _restate_reports(
        self, changed_days: set, versions: dict, published_weeks: set[date]
    ) -> list[date]:
        """Publish new or changed complete weeks and return all weeks with a non-empty report."""
        week_by_day = {day: _week_start(day) for day in versions if day}
        pending_weeks = {_week_start(day) for day in changed_days if day} | set(
            week_by_day.values()
        ) - published_weeks
        pending_weeks = {
            week
            for week in pending_weeks
            if week < week_bounds(self.run_time).this_monday
        }
        silver_df = self.silver.read(
            day for day, week in week_by_day.items() if week in pending_weeks
        )
        written_weeks = set(
            gold.write_weekly_reports(summarize_by_week(silver_df), self._gold)
            if pending_weeks
            else ()
        )
        for empty_week in pending_weeks - written_weeks:
            gold.write_empty_report(self.spark, self._gold, empty_week)
        return sorted(published_weeks - pending_weeks | written_weeks)

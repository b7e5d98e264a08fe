"""Command-line interface with one subcommand per job, intended to be run by a scheduler.

Exits with 0 on success and 1 if a validation check, data test or pipeline stage fails.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime, timezone
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbledger.operators.data_tests import list_failing_values, parse_tests
from kerbledger.operators.gate import GateFailure, gate_report
from kerbledger.operators.standardize import standardize
from kerbledger.operators.uploads import check_files
from kerbledger.operators.weekly import Boundary
from kerbledger.plans import (
    clean_marts,
    compaction,
    gold,
    incremental,
    silver,
    weekly_run,
)
from kerbledger.plans.corrections import CorrectionRun
from kerbledger.plans.star_schema import TABLES, DataTestFailure, StarSchema
from kerbledger.queries import all_queries
from kerbledger.session import build_session
from kerbledger.sources.bronze import BrokenExport, read_bronze
from kerbledger.sources.catalog import describe_table, materialize_view, read_table
from kerbledger.sources.files import read_text
from kerbledger.sources.gold import ReportUnavailable, read_latest_report
from kerbledger.sources.scratch import truncate_lineage
from kerbledger.sources.silver import FILE_FORMATS, LAYOUTS, open_silver, silver_store
from kerbledger.sources.snapshots import open_table
from kerbledger.sources.tables import literal_table
from kerbledger.sources.whole_files import read_uploads
from kerbledger.streaming import loading, resends, revenue, terminals
from kerbledger.streaming.arrivals import stream_bronze, stream_uploads
from kerbledger.streaming.runtime import await_queries

log = logging.getLogger(__name__)

_DATA_ERRORS = (
    BrokenExport,
    GateFailure,
    DataTestFailure,
    ReportUnavailable,
    weekly_run.StageFailure,
)

# Tables maintained from the export stream, as name: (start function, read function).
_STREAMING_TABLES = {
    "quality": (loading.start_quality_monitor, loading.read_quality),
    "park-facts": (revenue.start_daily_park_facts, revenue.read_daily_park_facts),
    "sliding-revenue": (revenue.start_sliding_revenue, revenue.read_sliding_revenue),
    "distinct-payments": (resends.start_resend_filter, resends.read_distinct_payments),
    "terminal-status": (
        terminals.start_terminal_status,
        terminals.read_terminal_status,
    ),
    "terminal-sessions": (
        terminals.start_terminal_sessions,
        terminals.read_terminal_sessions,
    ),
}


def _read_bronze_batch(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_bronze(spark, args.exports, args.multi_line)


def _get_silver_table(spark: SparkSession, args: Namespace) -> str:
    if args.layout in FILE_FORMATS:
        return silver.register_silver(spark, args.silver, args.database, args.layout)
    table = f"{args.database}_{silver.SILVER_TABLE}"
    materialize_view(open_silver(spark, args.silver, args.layout), table)
    return table


def _check_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the results of the nine data quality checks for a batch without loading it."""
    return gate_report(_read_bronze_batch(spark, args))


def _check_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List uploaded files that fail validation or duplicate an earlier file."""
    checked_df = check_files(read_uploads(spark, args.exports))
    return checked_df.dropna(how="all", subset=["failed_check", "duplicate_of"])


def _bronze_to_silver(spark: SparkSession, args: Namespace) -> None:
    """Validate a batch and overwrite Silver with it."""
    row_count = silver.bronze_to_silver(
        spark, args.exports, args.silver, args.format, args.multi_line
    )
    log.info("Wrote %d rows to %s", row_count, args.silver)


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Load a batch's valid rows into <root>/silver and invalid rows into <root>/quarantine."""
    bronze_df = _read_bronze_batch(spark, args)
    root = args.root
    silver.quarantine_delivery(
        bronze_df, args.delivery, f"{root}/silver", f"{root}/quarantine"
    )


def _catalog_silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer the schema of a Silver CSV directory and register it as a table."""
    return describe_table(
        spark, silver.catalog_silver(spark, args.silver, args.database)
    )


def _export_towns(spark: SparkSession, args: Namespace) -> None:
    """Validate a batch and export each town's payments with business-friendly labels."""
    silver.export_towns(spark, args.exports, args.target, args.multi_line)


def _partition_by_day(spark: SparkSession, args: Namespace) -> None:
    """Copy Silver CSV into a Parquet table partitioned by day."""
    silver.partition_silver_by_day(spark, args.silver, args.target)


def _dedupe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the latest version of each payment and show the payments that had duplicates."""
    deduped_df = silver.dedupe_silver(spark, args.silver, args.target, args.format)
    return deduped_df.filter(col("copies") > 1)


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert corrections into <root>/silver, initializing it from Silver if needed."""
    store_path = f"{args.root}/silver"
    rejected_path = f"{args.root}/refused"
    if not silver_store(spark, store_path).exists():
        incremental.init_silver_store(
            open_silver(spark, args.silver, args.layout), store_path
        )
    bronze_df = _read_bronze_batch(spark, args)
    changes_df = incremental.merge_into_silver(
        bronze_df, args.delivery, store_path, rejected_path
    )
    return changes_df.groupBy("action").count()


def _refresh_park_facts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the daily park fact table with a batch."""
    batch_df = standardize(_read_bronze_batch(spark, args))
    if not incremental.refresh_park_facts(batch_df, args.delivery, args.target):
        log.info("Delivery %s was already counted", args.delivery)


def _upsert_terminals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert into the terminal table, initializing it from the known terminals if needed."""
    if not incremental.terminal_store(spark, args.target).exists():
        incremental.init_terminal_store(spark.read.parquet(args.known), args.target)
    batch_df = standardize(_read_bronze_batch(spark, args))
    terminals_df = incremental.upsert_terminals(batch_df, args.target, args.run_time)
    return terminals_df.groupBy("action").count()


def _silver_to_gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish last week's report and update the latest-report pointer."""
    gold.silver_to_gold(
        spark, args.silver, args.gold, args.run_time, args.boundary, args.layout
    )
    return read_latest_report(spark, args.gold)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Republish the reports for all completed weeks."""
    silver_df = open_silver(spark, args.silver, args.layout)
    week_starts = gold.backfill_weekly_reports(silver_df, args.gold, args.run_time)
    log.info("Published %d weeks", len(week_starts))


def _latest_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the report referenced by the latest-report pointer."""
    return read_latest_report(spark, args.gold)


def _build_marts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register Silver, rebuild the star schema and run its data tests."""
    table = _get_silver_table(spark, args)
    if args.only:
        star_schema = StarSchema(spark, args.database)
        return star_schema.build_table(args.only, table, args.target, args.run_time)
    parsed_df = (
        truncate_lineage(read_table(spark, table)) if args.layout == "csv" else None
    )
    star_schema = StarSchema(spark, args.database, parsed_df)
    star_schema.build(table, args.target, args.run_time)
    if args.failures:
        star_schema.store_failures(args.failures)
    star_schema.require_passing_tests()
    return star_schema.summary()


def _publish_clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a star schema built from clean Silver rows if all data tests pass."""
    table = _get_silver_table(spark, args)
    return clean_marts.publish_clean_marts(
        spark, table, args.target, args.run_time
    ).summary()


def _find_stale_days(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the days for which the stored marts are out of sync with Silver."""
    return StarSchema(spark, args.database).stale_days().filter("stale")


def _test_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the data tests in a TOML file against catalog tables and show all failing values."""
    tests = parse_tests(read_text(spark, args.declaration))
    return list_failing_values(
        lambda name: read_table(spark, f"{args.database}.{name}"), tests
    )


def _apply_corrections(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge corrections and restate the marts and reports in <root>, initialized from Silver."""
    correction_run = CorrectionRun(spark, args.root, args.run_time)
    if not correction_run.silver.exists():
        correction_run.start(open_silver(spark, args.silver, args.layout))
    correction_run.apply(_read_bronze_batch(spark, args), args.delivery)
    return correction_run.figures()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in a Silver table maintained by merges."""
    compacted_days = compaction.compact_silver(spark, args.store, args.rows_per_file)
    log.info("Rewrote %d days", len(compacted_days))


def _list_superseded_dirs(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the directories a table no longer references, for a retention job to delete."""
    paths = open_table(spark, args.store).superseded_folders()
    return literal_table(spark, {"folder": "string"}, [(path,) for path in paths])


def _weekly_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the weekly pipeline from raw exports to the published report."""
    run_pipeline = (
        weekly_run.weekly_run_with_marts if args.with_marts else weekly_run.weekly_run
    )
    options = {
        "database": args.database,
        "boundary": args.boundary,
        "silver_format": args.format,
    }
    result_df = run_pipeline(spark, args.exports, args.root, args.run_time, **options)
    if args.with_marts and (
        failure := result_df.filter(col("status") == "failed").first()
    ):
        raise weekly_run.StageFailure(failure.stage, failure.error)
    return result_df


def _stream_silver(spark: SparkSession, args: Namespace) -> None:
    """Append incoming exports to <root>/silver, quarantining rows with invalid values."""
    bronze_df = stream_bronze(spark, args.exports)
    await_queries(*loading.start_bronze_to_silver(bronze_df, args.root, args.every))


def _stream_uploads(spark: SparkSession, args: Namespace) -> None:
    """Load incoming files into <root>/bronze, skipping duplicates and keeping an ingestion log."""
    await_queries(
        *loading.start_upload_loader(
            stream_uploads(spark, args.exports), args.root, args.every
        )
    )


def _stream_reports(spark: SparkSession, args: Namespace) -> None:
    """Update the weekly reports as exports arrive."""
    bronze_df = stream_bronze(spark, args.exports)
    as_of = (args.as_of or datetime.max).date()
    await_queries(
        revenue.start_weekly_reports(bronze_df, args.root, args.gold, args.every, as_of)
    )


def _stream_table(spark: SparkSession, args: Namespace) -> None:
    """Update a streaming table under <root> as exports arrive."""
    start_query, _ = _STREAMING_TABLES[args.table]
    await_queries(
        start_query(stream_bronze(spark, args.exports), args.root, args.every)
    )


def _show_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the current rows of a streaming table."""
    _, read = _STREAMING_TABLES[args.table]
    return read(spark, args.root)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables."""
    query = all_queries()[args.name]
    time_args = (
        {"run_time": args.as_of, "cutoff": args.as_of.date()} if args.as_of else {}
    )
    accepted_params = signature(query).parameters.keys() & time_args
    return query(
        spark, args.data_dir, **{name: time_args[name] for name in accepted_params}
    )


_COMMANDS = {
    "check-exports": (_check_exports, "exports --multi-line"),
    "check-files": (_check_files, "exports"),
    "bronze-to-silver": (_bronze_to_silver, "exports silver --format --multi-line"),
    "quarantine": (_quarantine, "exports root --delivery --multi-line"),
    "catalog-silver": (_catalog_silver, "silver --database"),
    "export-towns": (_export_towns, "exports target --multi-line"),
    "partition-by-day": (_partition_by_day, "silver target"),
    "dedupe": (_dedupe, "silver target --format"),
    "merge": (_merge, "exports silver root --delivery --layout --multi-line"),
    "refresh-park-facts": (
        _refresh_park_facts,
        "exports target --delivery --multi-line",
    ),
    "upsert-terminals": (
        _upsert_terminals,
        "exports known target --run-time --multi-line",
    ),
    "silver-to-gold": (_silver_to_gold, "silver gold --run-time --boundary --layout"),
    "backfill": (_backfill, "silver gold --run-time --layout"),
    "latest-report": (_latest_report, "gold"),
    "build-marts": (
        _build_marts,
        "silver target --only --failures --database --run-time --layout",
    ),
    "publish-clean": (_publish_clean, "silver target --database --run-time --layout"),
    "stale-days": (_find_stale_days, "--database"),
    "test-tables": (_test_tables, "declaration --database"),
    "correct": (
        _apply_corrections,
        "exports silver root --delivery --run-time --layout --multi-line",
    ),
    "compact": (_compact, "store --rows-per-file"),
    "superseded": (_list_superseded_dirs, "store"),
    "weekly-run": (
        _weekly_run,
        "exports root --with-marts --database --run-time --boundary --format --multi-line",
    ),
    "stream-silver": (_stream_silver, "exports root --every"),
    "stream-uploads": (_stream_uploads, "exports root --every"),
    "stream-reports": (_stream_reports, "exports root gold --every --as-of"),
    "stream-table": (_stream_table, "table exports root --every"),
    "show-table": (_show_table, "table root"),
    "query": (_query, "name data_dir --as-of"),
}


def _get_argument_specs() -> dict[str, dict]:
    """Return the `add_argument` options for each argument referenced in `_COMMANDS`."""
    return {
        "exports": {"help": "folder of raw CSV exports"},
        "silver": {"help": "Silver folder"},
        "gold": {"help": "folder of the published reports"},
        "known": {"help": "Parquet table of known terminals"},
        "target": {"help": "folder to write"},
        "root": {"help": "folder under which the job keeps its outputs"},
        "store": {"help": "folder of a table that merges or streams update in place"},
        "declaration": {"help": "TOML file that declares tests per table and column"},
        "data_dir": {"help": "folder of <table>.parquet files"},
        "name": {
            "choices": all_queries(),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
        "table": {"choices": _STREAMING_TABLES},
        "--delivery": {
            "required": True,
            "help": "a name by which a rerun is recognized",
        },
        "--database": {
            "default": "parking",
            "help": "catalog database (default: %(default)s)",
        },
        "--format": {
            "choices": FILE_FORMATS,
            "default": "csv",
            "help": "file format of Silver",
        },
        "--layout": {
            "choices": LAYOUTS,
            "default": "csv",
            "help": "how Silver is stored",
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": datetime.now(timezone.utc),
            "help": "ISO time of the run, in UTC unless it has an offset (default: now)",
        },
        "--as-of": {
            "type": datetime.fromisoformat,
            "help": "ISO run time or cutoff, for the jobs that have one",
        },
        "--boundary": {
            "type": Boundary,
            "choices": list(Boundary),
            "default": Boundary.RUN_TIME,
            "help": "which seven days count as last week (default: %(default)s)",
        },
        "--multi-line": {
            "action": "store_true",
            "help": "quoted values may hold line breaks",
        },
        "--failures": {"help": "folder in which to store the rows that fail each test"},
        "--rows-per-file": {"type": int, "default": compaction.ROWS_PER_FILE},
        "--only": {"choices": TABLES, "help": "rebuild just this table, without tests"},
        "--with-marts": {
            "action": "store_true",
            "help": "also build and test the star schema",
        },
        "--every": {"help": "keep running at this interval, such as '1 minute'"},
    }


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = ArgumentParser(prog="kerbledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    parser.add_argument(
        "--output", help="store the whole result in this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    arg_specs = _get_argument_specs()
    for name, (job, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def run(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command in the session and return its exit status."""
    try:
        result_df = args.job(spark, args)
    except _DATA_ERRORS as error:
        log.error("%s", error)
        return 1
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.show, truncate=False)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, start Spark and run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("kerbledger").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        return run(spark, args)

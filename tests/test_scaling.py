"""Scalability checks on query plans and file layout that results on small tables cannot reveal."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, when

from kerbledger.models.unusual import score_unusual_transactions
from kerbledger.operators import marts
from kerbledger.operators.staging import stage_transactions
from kerbledger.operators.standardize import standardize
from kerbledger.queries import audits, reports, takings
from kerbledger.queries.workspace import load_stored_silver
from kerbledger.sources import scratch
from kerbledger.sources.partitioned import partitioned_writer
from kerbledger.sources.tables import load_table
from tests.support import get_executed_plan, settings

# Lower the thresholds so the sample tables are too large to broadcast or to sort in one task.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_weekly_summary_pushes_down_filters_and_prunes_columns(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(reports.weekly_summary_calendar(spark, data_dir))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: struct<(.*)>", plan
    ).groups()
    assert pushed_filters.count("StringStartsWith(terminal_date") == 7
    assert len(read_schema.split(",")) == 6


def test_standardize_and_stage_avoid_shuffles_and_python_udfs(spark, data_dir):
    bronze = load_table(spark, data_dir, "meter_exports")
    assert not re.search(
        "Exchange|Python", get_executed_plan(stage_transactions(standardize(bronze)))
    )


def test_fact_table_uses_partial_aggregation_and_one_shuffle(spark, data_dir):
    staged = stage_transactions(load_stored_silver(spark, data_dir))
    plan = get_executed_plan(marts.fact_daily_terminal(staged))
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("query", [takings.top_terminals, audits.audit_sample])
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, query):
    assert re.search(
        "WindowGroupLimit .*Partial", get_executed_plan(query(spark, data_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        audits.terminal_silences,
        audits.ticket_number_gaps,
        audits.banking_reference_audit,
        takings.hourly_demand,
        takings.peak_occupancy,
        takings.terminal_revenue_classes,
    ],
)
def test_plan_avoids_broadcast_cartesian_join_and_single_partition(
    spark, data_dir, query
):
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_executed_plan(query(spark, data_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan)


def test_skewed_terminal_key_uses_skew_join(spark, data_dir):
    is_hot_key = col("system_id") % 2 == 0
    skewed_keys = {
        n: when(is_hot_key, 1).otherwise(col(n)) for n in ("park_code", "terminal_code")
    }
    silver = scratch.truncate_lineage(
        load_stored_silver(spark, data_dir).withColumns(skewed_keys).repartition(8)
    )
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(score_unusual_transactions(silver))


def test_partitioned_writer_splits_only_large_partitions(spark, tmp_path):
    df = spark.range(0, 80_000, 1, 8).withColumn(
        "day", (col("id") % 1000 == 0).cast("int")
    )
    with settings(spark, LARGE_TABLE_CONF):
        partitioned_writer(df, "day").parquet(str(tmp_path / "days"))
    large_day_files, small_day_files = (
        list(tmp_path.glob(f"days/day={day}/*.parquet")) for day in (0, 1)
    )
    assert len(large_day_files) > len(small_day_files) == 1


def test_truncate_lineage_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    paths = scratch.truncate_lineage(spark.range(3)).inputFiles()
    assert paths and all(path.startswith(f"file://{checkpoint_dir}/") for path in paths)


def test_temporary_folder_cleanup_preserves_sibling_folders(spark):
    sibling_folder = Path(scratch.create_scratch_folder(spark, "kept"))
    with scratch.temporary_folder(spark) as folder:
        assert Path(folder).parent == sibling_folder.parent
    assert sibling_folder.exists() and not Path(folder).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))

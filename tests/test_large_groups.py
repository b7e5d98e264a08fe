"""Test that operators that split large groups match a single pass over each group."""

import math
import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, spark_partition_id, when

from kerbledger.operators import large_groups
from kerbledger.operators.components import connected_components
from kerbledger.sources.scratch import truncate_lineage
from tests.support import (
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    settings,
    disable_broadcast_joins,
)

GROUPS = {
    "hot": random.Random(0).sample(range(-500, 500), 600),
    "sparse": [-1000, 7, 1000],
    "single": [3],
}
PAIRS = [(key, value) for key, values in GROUPS.items() for value in values]


@pytest.fixture
def rows(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield make_df(spark, {"key": "string", "value": "bigint"}, PAIRS)


@pytest.fixture(params=["no busy keys", "more busy keys than are broadcast"])
def either_skew(request, monkeypatch):
    if request.param != "no busy keys":
        monkeypatch.setattr(large_groups, "BUSY_ROWS", 3)
        monkeypatch.setattr(large_groups, "BUSY_KEYS", 1)


@pytest.mark.usefixtures("either_skew")
def test_join_preserves_rows_for_skewed_and_non_skewed_keys(rows):
    lookup_df = rows.groupBy("key").agg(
        count("*").alias("rows"), F.max("value").alias("top")
    )
    result_df = large_groups.join_skewed_keys(
        rows, truncate_lineage(lookup_df), ["key"], "rows"
    )
    assert collect_sorted_rows(result_df) == sorted(
        (key, value, max(GROUPS[key])) for key, value in PAIRS
    )


def test_group_minimum(rows):
    result_df = large_groups.with_group_minimum(rows, ["key"], "value", "least")
    assert collect_sorted_rows(result_df) == sorted(
        (key, value, min(GROUPS[key])) for key, value in PAIRS
    )


def test_previous_row_crosses_bucket_boundaries(rows):
    result_df = large_groups.with_previous_row(
        rows, ["key"], ["value"], floor(col("value") / 4)
    )
    assert collect_sorted_rows(result_df, "key", "value", "previous.value") == [
        (key, value, previous)
        for key in sorted(GROUPS)
        for previous, value in pairwise([None, *sorted(GROUPS[key])])
    ]


def test_global_ranks_and_running_totals(rows):
    result_df = large_groups.with_overall_place(
        rows, [desc("value"), "key"], weight="value"
    )
    keys, values = zip(*sorted(PAIRS, key=lambda pair: (-pair[1], pair[0])))
    ranks = range(1, len(PAIRS) + 1)
    expected = list(zip(ranks, keys, accumulate(values), [sum(values)] * len(PAIRS)))
    assert (
        collect_sorted_rows(result_df, "place", "key", "running_total", "grand_total")
        == expected
    )


def test_exact_quantiles(rows):
    percentiles = {"low": 1, "median": 50, "top": 100}
    result_df = large_groups.exact_quantiles(
        rows.unionByName(rows), ["key"], "value", percentiles
    )

    def compute_quantiles(values):
        return (
            sorted(values)[math.ceil(p * len(values) / 100) - 1]
            for p in percentiles.values()
        )

    assert collect_sorted_rows(result_df) == [
        (key, *compute_quantiles(GROUPS[key] * 2)) for key in sorted(GROUPS)
    ]


def find_roots_by_flood_fill(edges) -> dict[int, int]:
    roots = {node: node for edge in edges for node in edge}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


@pytest.mark.usefixtures("either_skew")
def test_connected_components_on_chains_stars_and_random_graphs(spark):
    rng = random.Random(0)
    graphs = {
        "chain": list(pairwise(range(200))),
        "shuffled chain": list(pairwise(rng.sample(range(200), 200))),
        "star around its largest": [(99, node) for node in range(99)],
        "random": [rng.sample(range(-150, 150), 2) for _ in range(170)] * 2,
    }
    edges = [
        (name, max(edge), min(edge)) for name, graph in graphs.items() for edge in graph
    ]
    schema = {"graph": "string", "high": "bigint", "low": "bigint"}
    assert collect_sorted_rows(
        connected_components(make_df(spark, schema, edges), "graph")
    ) == sorted(
        (name, node, root)
        for name, graph in graphs.items()
        for node, root in find_roots_by_flood_fill(graph).items()
        if node != root
    )


def test_lookup_table_is_broadcast_only_within_threshold(spark):
    df, lookup_df = spark.range(100), spark.range(10)
    threshold_conf = {
        large_groups.BROADCAST_THRESHOLD_CONF: "640",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, threshold_conf):
        assert "Broadcast" in get_executed_plan(
            large_groups.join_lookup_table(df, lookup_df, ["id"], row_bytes=64)
        )
        over_threshold_df = large_groups.join_lookup_table(
            df, lookup_df, ["id"], row_bytes=65
        )
        assert "Broadcast" not in get_executed_plan(over_threshold_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_skewed_key_preserves_join_result(spark, monkeypatch, how):
    monkeypatch.setattr(large_groups, "BUSY_ROWS", 50)
    join_key = when(col("id") % 10 < 8, -1).otherwise(col("id"))
    df = spark.range(0, 1000, 1, 16).withColumn("key", join_key)
    lookup_df = (
        df.groupBy("key")
        .count()
        .filter("key < 500")
        .withColumn("value", col("key") * 2)
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with disable_broadcast_joins(spark), settings(spark, no_coalesce_conf):
        joined_df = large_groups.join_lookup_table(
            df, lookup_df, ["key"], how, frequency="count"
        )
        joined_rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:-1] for row in joined_rows) == collect_sorted_rows(
        df.join(lookup_df.drop("count"), "key", how)
    )
    assert (
        how == "left_anti"
        or len({row.task for row in joined_rows if row.key == -1}) > 3
    )

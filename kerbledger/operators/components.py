"""Connected components by alternating small-star and large-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is polylogarithmic in the component size, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from kerbledger.operators.data_tests import has_matching_row
from kerbledger.operators.large_groups import join_skewed_keys
from kerbledger.sources.files import remove_owned_folder
from kerbledger.sources.scratch import create_scratch_folder, store


def _summarize_nodes(edges: DataFrame, group_col: str) -> DataFrame:
    """Return each node's `degree`, smallest lower neighbour (`lowest`) and `is_leaf` flag.

    A leaf has exactly one lower neighbour and no higher one. `lowest` and `is_leaf` are null for
    nodes without a lower neighbour. Once all other nodes are leaves, every component is a star
    rooted at its smallest node.
    """
    endpoints = array(
        struct(col("high").alias("node"), col("low").alias("lower")),
        struct(col("low").alias("node"), lit(None).alias("lower")),
    )
    is_leaf = (F.min("lower") == F.max("lower")) & (count("lower") == count("*"))
    return (
        edges.select(group_col, inline(endpoints))
        .groupBy(group_col, "node")
        .agg(
            count("*").alias("degree"),
            F.min("lower").alias("lowest"),
            when(count("lower") > 0, is_leaf).alias("is_leaf"),
        )
    )


def _shortcut_edges(edges: DataFrame, nodes: DataFrame, group_col: str) -> DataFrame:
    """Relink each node and its other lower neighbours to its grandparent, following `lowest`."""
    parent_links = nodes.select(group_col, "node", "lowest", "degree")
    first_hops = parent_links.withColumnRenamed("node", "high").filter(
        isnotnull("lowest")
    )
    second_hops = parent_links.toDF(group_col, "lowest", "beyond", "visitors")
    targets = join_skewed_keys(
        first_hops, second_hops, [group_col, "lowest"], "visitors"
    )
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        join_skewed_keys(edges, targets, [group_col, "high"], "degree")
        .select(
            group_col,
            source_node.alias("high"),
            coalesce("beyond", "lowest").alias("low"),
        )
        .distinct()
    )


def connected_components(edges: DataFrame, group_col: str) -> DataFrame:
    """Return `group_col`, `node` and `root` for every node except the smallest of each component.

    Each edge connects a `high` node to a smaller `low` node within one value of `group_col`. An
    iteration's scratch tables are deleted as soon as the next iteration has written its edges.
    """
    spark, previous_folder = edges.sparkSession, None
    while True:
        folder = create_scratch_folder(spark, "components")
        edges = store(edges, f"{folder}/edges")
        if previous_folder:
            remove_owned_folder(spark, previous_folder)
        nodes = store(_summarize_nodes(edges, group_col), f"{folder}/nodes")
        if not has_matching_row(nodes, ~col("is_leaf")):
            return nodes.filter("is_leaf").select(
                group_col, "node", col("lowest").alias("root")
            )
        edges = _shortcut_edges(edges, nodes, group_col)
        previous_folder = folder

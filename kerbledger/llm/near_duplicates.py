"""Cluster near-duplicate documents using LSH banding over HyperMinHash sketches.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as representative.
2. Split the sketches into bands. Documents that share a bucket in any band are candidates.
3. Filter candidates by estimated Jaccard similarity, then verify them on the full shingle sets.
4. Compute connected components over the verified pairs.

Only small buckets are expanded into pairs. Oversized buckets use prefix filtering on their members'
rarest shingles instead, which loses no matches and avoids enumerating all pairs of a large cluster.
"""

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
)

from kerbledger.llm.batches import flatten_binary, iter_strings, with_arrow_columns
from kerbledger.llm.hyperminhash import (
    BUCKETS,
    compute_band_keys,
    estimate_jaccard,
    registers_of,
    build_shingle_set,
)
from kerbledger.llm.rows import pack_rows, unpack_rows
from kerbledger.operators.components import connected_components
from kerbledger.operators.large_groups import join_lookup_table
from kerbledger.sources.scratch import truncate_lineage

DIGEST_COLUMNS = ["digest_high", "digest_low"]
# Prune a candidate pair if its Jaccard estimate is this many standard errors below the threshold.
STANDARD_ERRORS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents match if their shingles of `shingle_words` words have a Jaccard similarity of at
    least `percent`. With bands of 5 registers, the false negative rate is about one in a million at
    exactly 75% similarity and one in 600 million at 80%. A bucket is oversized (`crowded`) if it
    has at least `crowded_from` members.
    """

    percent: int = 75
    shingle_words: int = 5
    band_size: int = 5
    crowded_from: int = 16

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.crowded_from < 2:
            raise ValueError(
                "percent must lie in 1..100, and a crowd needs two members."
            )
        if not (0 < self.shingle_words <= BUCKETS and 0 < self.band_size <= BUCKETS):
            raise ValueError(
                f"Shingles and bands hold 1 to {BUCKETS} words or registers."
            )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Drop null ids and keep the greatest `text` per `id`, shuffling only rows with duplicate ids."""
    df = df.filter(isnotnull("id"))
    duplicate_ids = truncate_lineage(df.groupBy("id").count().filter("count > 1"))
    if duplicate_ids.isEmpty():
        return df
    is_greatest = row_number().over(Window.partitionBy("id").orderBy(desc("text"))) == 1
    deduplicated = join_lookup_table(
        df, duplicate_ids, ["id"], "left_semi", frequency="count"
    )
    deduplicated = (
        deduplicated.withColumn("greatest", is_greatest)
        .filter("greatest")
        .drop("greatest")
    )
    return join_lookup_table(
        df, duplicate_ids, ["id"], "left_anti", frequency="count"
    ).unionByName(deduplicated)


def _compute_lsh_buckets(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compute the `size`, 128-bit digest and LSH `buckets` of each text's shingle set."""

    def sketch_batch(column):
        sets = [
            build_shingle_set(text, rule.shingle_words) for text in iter_strings(column)
        ]
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), "<i8")
        buckets = [
            compute_band_keys(registers_of(shingles), rule.band_size)
            for shingles in sets
        ]
        return list(map(len, sets)), digests[0::2], digests[1::2], buckets

    output_schema = {
        "size": "bigint",
        **dict.fromkeys(DIGEST_COLUMNS, "bigint"),
        "buckets": "array<bigint>",
    }
    return with_arrow_columns(
        texts, sketch_batch, ["text"], output_schema, drops=["text"]
    )


def _compute_shingle_sets(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compute the set `size`, sketch `registers` and `shingles` for each text."""

    def shingle_batch(column):
        sets = [
            build_shingle_set(text, rule.shingle_words) for text in iter_strings(column)
        ]
        registers = [registers_of(shingles).tobytes() for shingles in sets]
        return (
            list(map(len, sets)),
            registers,
            [shingles.view(np.int64) for shingles in sets],
        )

    output_schema = {
        "size": "bigint",
        "registers": "binary",
        "shingles": "array<bigint>",
    }
    return with_arrow_columns(
        texts, shingle_batch, ["text"], output_schema, drops=["text"]
    )


def _find_shared_buckets(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return buckets with two or more members, capping `ids` at the oversized-bucket threshold.

    Spark also applies the rank limit before the shuffle, so no task receives an entire hot bucket.
    """
    bucket_window = Window.partitionBy("bucket").orderBy("id")
    return (
        members.withColumn("place", row_number().over(bucket_window))
        .filter(col("place") <= rule.crowded_from)
        .withColumn(
            "shared", (col("place") > 1) | lead("id").over(bucket_window).isNotNull()
        )
        .filter("shared")
        .groupBy("bucket")
        .agg(sort_array(collect_list("id")).alias("ids"))
        .withColumn("crowded", F.size("ids") == rule.crowded_from)
    )


def _find_candidates(buckets: DataFrame, members: DataFrame) -> DataFrame:
    """Return each `id` that shares a bucket, flagged `crowded` if any of its buckets is oversized."""
    oversized_bucket_members = join_lookup_table(
        members, buckets.filter("crowded").drop("ids"), ["bucket"]
    )
    small_bucket_members = buckets.filter("not crowded").select(
        explode("ids").alias("id"), "crowded"
    )
    candidates = small_bucket_members.unionByName(
        oversized_bucket_members.drop("bucket")
    )
    return candidates.groupBy("id").agg(F.max("crowded").alias("crowded"))


def _join_pair_columns(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Join `columns` onto both sides of each pair, prefixing those of `other` with `other_`.

    A hub is the `other` for its whole cluster, which skews that join. Both sides are plain
    shuffles, the plan shape that adaptive query execution needs to split a skewed key.
    """
    left = sets.select("id", *columns)
    right = left.toDF("other", *(f"other_{name}" for name in columns))
    return pairs.join(left, "id").join(right, "other")


def _generate_small_bucket_pairs(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Generate pairs within small buckets, excluding those the oversized-bucket search covers."""
    pairs = (
        buckets.filter("not crowded")
        .select("ids", posexplode("ids").alias("before", "id"))
        .select("id", explode(F.slice("ids", 1, col("before"))).alias("other"))
        .distinct()
    )
    flagged = _join_pair_columns(pairs, sets, "crowded")
    return flagged.filter("not (crowded and other_crowded)").select("id", "other")


def _confirmed(pairs: DataFrame, sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the pairs that pass both the sketch-based estimate and the exact Jaccard check."""
    threshold = rule.percent / 100

    def check_estimate(registers, other_registers, size, other_size):
        sketches = (
            flatten_binary(side, "<u2")[0] for side in (registers, other_registers)
        )
        matrices = (flat.reshape(-1, BUCKETS) for flat in sketches)
        jaccard, filled_count = estimate_jaccard(
            *matrices, size.to_numpy(), other_size.to_numpy()
        )
        error_margin = (
            STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / filled_count)
            + 1 / filled_count
        )
        return [jaccard + error_margin >= threshold]

    inputs = ["registers", "other_registers", "size", "other_size"]
    pair_sketches = _join_pair_columns(pairs, sets, "registers", "size")
    flagged = with_arrow_columns(
        pair_sketches, check_estimate, inputs, {"likely": "boolean"}, drops=inputs
    )
    intersection_size = F.size(array_intersect("shingles", "other_shingles")).cast(
        "bigint"
    )
    return (
        _join_pair_columns(flagged.filter("likely"), sets, "shingles", "size")
        .filter(
            intersection_size * (100 + rule.percent)
            >= expr("size + other_size") * rule.percent
        )
        .select("id", "other")
    )


def _select_prefix_shingles(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Select the shingles of each set that could be the rarest one shared with a matching set.

    Given the rarest shared shingle, the overlap is limited to it and the more frequent ones, so
    `reach` is an upper bound on the other set's size (the prefix and positional filters of Xiao et
    al., 2008). `centrality` scores how representative a set is of the input sets.
    """
    shingles = sets.select("id", "size", explode("shingles").alias("shingle"))
    counts = truncate_lineage(shingles.groupBy("shingle").count().filter("count > 1"))
    counts = counts.withColumn("holders", col("count"))
    frequency_window = Window.partitionBy("id").orderBy(desc("holders"), "shingle")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_overlap = row_number().over(frequency_window).cast("bigint")
    max_other_size = floor(max_overlap * (100 + rule.percent) / rule.percent) - col(
        "size"
    )
    return (
        join_lookup_table(shingles, counts, ["shingle"], frequency="count")
        .select(
            "shingle",
            "id",
            "size",
            max_other_size.alias("reach"),
            (F.sum("holders").over(unbounded_window) / sqrt("size")).alias(
                "centrality"
            ),
        )
        .filter(col("reach") * 100 >= col("size") * rule.percent)
    )


def _generate_hub_pairs(prefix_shingles: DataFrame) -> DataFrame:
    """Pair each set with its hub: the most central set that shares one of its prefix shingles."""
    hubs = prefix_shingles.groupBy("shingle").agg(
        F.max(struct("centrality", "id")).alias("hub"), count("*").alias("count")
    )
    return (
        join_lookup_table(
            prefix_shingles,
            truncate_lineage(hubs.filter("count > 1")),
            ["shingle"],
            frequency="count",
        )
        .groupBy("id")
        .agg(F.max("hub")["id"].alias("other"))
        .filter("id != other")
    )


def _generate_cross_hub_pairs(
    prefix_shingles: DataFrame, hub_pairs: DataFrame
) -> DataFrame:
    """Generate all candidate pairs that are not already connected through a common hub.

    Sets are first joined to groups keyed by shingle, size and hub, so a large cluster collapses
    to a few rows and is expanded only for a potential match outside the cluster.
    """
    with_hubs = join_lookup_table(
        prefix_shingles, hub_pairs, ["id"], "left"
    ).withColumn("hub", coalesce("other", "id"))
    larger = with_hubs.select("shingle", "size", "hub", "id", "reach")
    smaller = larger.filter("reach >= size")
    smaller = smaller.toDF("shingle", "other_size", "other_hub", "other", "other_reach")
    group_keys = ["shingle", "other_size", "other_hub"]
    groups = truncate_lineage(
        smaller.groupBy(*group_keys).agg(F.max("other_reach").alias("class_reach"))
    )
    return (
        larger.join(groups, "shingle")
        .filter(
            "hub != other_hub and other_size <= least(size, reach) and size <= class_reach"
        )
        .join(smaller, group_keys)
        .filter("size <= other_reach and (other_size < size or other < id)")
        .select("id", "other")
        .distinct()
    )


def _find_verified_pairs(
    texts: DataFrame, representatives: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return enough verified (`id`, `other`) pairs of distinct sets to connect every component."""
    members = representatives.select("id", explode("buckets").alias("bucket"))
    buckets = truncate_lineage(_find_shared_buckets(members, rule))
    candidates = truncate_lineage(_find_candidates(buckets, members))
    sets = truncate_lineage(
        _compute_shingle_sets(join_lookup_table(texts, candidates, ["id"]), rule)
    )

    prefix_shingles = truncate_lineage(
        _select_prefix_shingles(sets.filter("crowded"), rule)
    )
    hub_pairs = truncate_lineage(
        _confirmed(_generate_hub_pairs(prefix_shingles), sets.filter("crowded"), rule)
    )
    pairs = _generate_small_bucket_pairs(buckets, sets).union(
        _generate_cross_hub_pairs(prefix_shingles, hub_pairs)
    )
    return hub_pairs.union(_confirmed(pairs, sets, rule))


def _assign_components(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the `id`, `size` and connected `component` of each text. Ids must be unique."""
    banded = truncate_lineage(_compute_lsh_buckets(texts, rule))
    duplicate_sets = truncate_lineage(
        banded.filter("size > 0")
        .groupBy(*DIGEST_COLUMNS)
        .agg(F.min("id").alias("node"), count("*").alias("count"))
        .filter("count > 1")
    )
    joined = join_lookup_table(
        banded, duplicate_sets, DIGEST_COLUMNS, "left", frequency="count"
    )
    representatives = joined.filter("node is null or node = id")

    edges = _find_verified_pairs(texts, representatives, rule).select(
        lit(0).alias("graph"),
        greatest("id", "other").alias("high"),
        least("id", "other").alias("low"),
    )
    roots = connected_components(edges, "graph").drop("graph")
    duplicate_roots = truncate_lineage(
        join_lookup_table(duplicate_sets, roots, ["node"], "left").select(
            *DIGEST_COLUMNS, "count", coalesce("root", "node").alias("copy_root")
        )
    )
    with_roots = join_lookup_table(
        banded.drop("buckets"), roots.toDF("id", "root"), ["id"], "left"
    )
    return join_lookup_table(
        with_roots, duplicate_roots, DIGEST_COLUMNS, "left", frequency="count"
    ).select("id", "size", coalesce("copy_root", "root", "id").alias("component"))


def find_near_duplicate_groups(
    documents: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the component's smallest id) and `kept` for each id.

    Null or blank texts have no shingles and match nothing. Texts are never truncated. Rows with a
    null id are dropped, and rows with the same id are deduplicated by keeping the greatest text.
    Other columns are ignored. Empty input returns an empty result.
    """
    texts = _deduplicate_by_id(
        documents.select(id_column, text_column).toDF("id", "text")
    )
    return _assign_components(texts, rule).select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        col("component").alias("component_id"),
        (col("id") == col("component")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row that `find_near_duplicate_groups` keeps for each group, with all columns."""
    packed = _deduplicate_by_id(
        pack_rows(documents, id=col(id_column), text=col(text_column))
    )
    components = _assign_components(packed.select("id", "text"), rule)
    ids_to_drop = truncate_lineage(components.filter("id != component").select("id"))
    return unpack_rows(join_lookup_table(packed, ids_to_drop, ["id"], "left_anti"))

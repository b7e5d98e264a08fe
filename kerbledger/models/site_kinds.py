"""Cluster terminals into site types with k-means on their hourly payment profiles.

A single random initialization often merges two clusters and splits another, and MLlib's
initialization depends on partitioning. Candidate centroids are therefore sampled from all
terminals by hash, favouring those far from earlier candidates (k-means||, Bahmani et al., 2012).
The best clustering of the candidates is refined with Lloyd iterations over all terminals. Each
iteration collects only per-cluster sums to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    col,
    count_if,
    desc,
    expr,
    from_json,
    get,
    lit,
    log,
    posexplode,
    shiftrightunsigned,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from kerbledger.operators.payments import count_transactions, dated_payments
from kerbledger.schemas import TERMINAL_ID_COLUMNS
from kerbledger.sources.scratch import truncate_lineage

HOURS_PER_DAY = 24
SAMPLES_PER_CLUSTER = 4
NUM_INITIALIZATIONS = 20
# Every iteration reduces the error, so this limit is only reached if rounding makes ties oscillate.
MAX_ITERATIONS = 1000
# Refinement stops once at most this fraction of terminals would be reassigned to another cluster.
CONVERGENCE_TOLERANCE = 0.01

# Shares are summed as scaled integers so that the centroids do not depend on row order.
_SHARE_SCALE = 10**15


def build_hourly_profiles(silver: DataFrame, fewest_payments: int) -> DataFrame:
    """Return the `profile` of 24 hourly shares and peak hour per terminal with enough payments."""
    hourly_counts_sql = ", ".join(
        f"count_if(hour = {hour})" for hour in range(HOURS_PER_DAY)
    )
    return (
        dated_payments(silver)
        .select(*TERMINAL_ID_COLUMNS, F.hour("paid_at").alias("hour"))
        .groupBy(*TERMINAL_ID_COLUMNS)
        .agg(count_transactions(), expr(f"array({hourly_counts_sql})").alias("counts"))
        .filter(col("transactions") >= fewest_payments)
        .select(
            *TERMINAL_ID_COLUMNS,
            "transactions",
            (array_position("counts", array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("counts", lambda count: count / col("transactions")).alias(
                "profile"
            ),
        )
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return an array of squared distances from `profile` to each centroid."""
    centroids_col = from_json(lit(str(centroids.tolist())), "array<array<double>>")

    def squared_distance_to(centroid):
        squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(centroids_col, squared_distance_to)


def _with_nearest_centroid(
    profiles: DataFrame, centroids: np.ndarray, output_col: str
) -> DataFrame:
    nearest_index = array_position("distances", array_min("distances")) - 1
    distances_df = profiles.withColumn("distances", _squared_distances(centroids))
    return distances_df.withColumn(output_col, nearest_index.cast("int"))


def _find_farthest_profiles(
    profiles: DataFrame, centroids: np.ndarray, limit: int, divisor: Column
) -> list:
    """Return up to `limit` profiles, ranked by squared distance to nearest centroid / `divisor`."""
    distances_df = profiles.withColumn("gap", array_min(_squared_distances(centroids)))
    top_rows = distances_df.orderBy(
        desc(col("gap") / divisor), *TERMINAL_ID_COLUMNS
    ).take(limit)
    return [row.profile for row in top_rows if row.gap > 0]


def _sample_candidate_centroids(
    profiles: DataFrame, num_clusters: int, seed: int
) -> np.ndarray:
    """Sample at least `num_clusters` distinct profiles across all terminals, if that many exist."""
    candidates = []
    for round_index in range(num_clusters):
        hash_bits = shiftrightunsigned(
            xxhash64(lit(seed), lit(round_index), *TERMINAL_ID_COLUMNS), 12
        )
        # Dividing by exponential noise makes the top rows a sample weighted by squared distance.
        noise = -log((hash_bits + 0.5) / 2**52)
        centroids = np.array(candidates or [[0.0] * HOURS_PER_DAY])
        candidates += _find_farthest_profiles(
            profiles, centroids, SAMPLES_PER_CLUSTER * num_clusters, noise
        )
    return np.unique(candidates, axis=0)


def _init_centroids(
    profiles: DataFrame, candidates: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Return the best of several k-means++ runs on candidates weighted by their terminal counts."""
    rng = np.random.default_rng(seed)
    weights = np.ones(len(candidates))
    terminal_counts = (
        _with_nearest_centroid(profiles, candidates, "near").groupBy("near").count()
    )
    for candidate_index, count in terminal_counts.collect():
        weights[candidate_index] = count

    def compute_costs(centroids):
        return weights[:, None] * ((candidates[:, None, :] - centroids) ** 2).sum(
            axis=2
        )

    def run_kmeans():
        centroids = rng.choice(candidates, 1, p=weights / weights.sum())
        while (
            len(centroids) < num_clusters
            and (min_costs := compute_costs(centroids).min(axis=1)).any()
        ):
            centroids = np.vstack(
                [centroids, rng.choice(candidates, p=min_costs / min_costs.sum())]
            )
        for _ in range(10):
            labels = compute_costs(centroids).argmin(axis=1)
            cluster_weights = (
                weights * (labels == cluster_id) for cluster_id in np.unique(labels)
            )
            centroids = np.array(
                [np.average(candidates, 0, w) for w in cluster_weights]
            )
        return centroids

    return min(
        (run_kmeans() for _ in range(NUM_INITIALIZATIONS)),
        key=lambda centroids: compute_costs(centroids).min(axis=1).sum(),
    )


def _run_lloyd_iteration(
    assigned_df: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, set[int], float]:
    """Reassign terminals; return the new centroids, empty cluster ids and fraction reassigned."""
    scaled_share = (col("share") * _SHARE_SCALE).cast("bigint").cast("decimal(18,0)")
    cluster_stats = (
        _with_nearest_centroid(assigned_df, centroids, "nearest")
        .withColumn("moved", col("nearest") != col("cluster_id"))
        .select("nearest", "moved", posexplode("profile").alias("hour", "share"))
        .groupBy("nearest", "hour")
        .agg(
            F.sum(scaled_share).alias("units"),
            F.count("*").alias("terminals"),
            count_if("moved").alias("moved"),
        )
        .collect()
    )
    new_centroids = centroids.copy()
    for row in cluster_stats:
        new_centroids[row.nearest, row.hour] = int(row.units) / (
            row.terminals * _SHARE_SCALE
        )
    empty_clusters = set(range(len(centroids))) - {row.nearest for row in cluster_stats}
    return (
        new_centroids,
        empty_clusters,
        sum(row.moved for row in cluster_stats)
        / sum(row.terminals for row in cluster_stats),
    )


def refine_clusters(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Iterate to convergence and return the profiles with their `cluster_id`, and the centroids.

    An empty cluster is reinitialized at the profile farthest from all other centroids.
    """
    assigned_df = profiles.withColumn("cluster_id", lit(-1))
    empty_clusters = set()
    for _ in range(MAX_ITERATIONS):
        new_centroids, new_empty_clusters, reassigned_fraction = _run_lloyd_iteration(
            assigned_df, centroids
        )
        if reassigned_fraction <= CONVERGENCE_TOLERANCE and not empty_clusters:
            return assigned_df, centroids
        assigned_df = _with_nearest_centroid(profiles, centroids, "cluster_id")
        centroids = new_centroids
        empty_clusters = new_empty_clusters
        for cluster_id in empty_clusters:
            (centroids[cluster_id],) = _find_farthest_profiles(
                profiles, np.delete(centroids, cluster_id, axis=0), 1, lit(1)
            )
    raise RuntimeError(
        f"The kinds of site did not settle within {MAX_ITERATIONS} passes."
    )


def cluster_terminals(
    silver: DataFrame, num_clusters: int = 4, fewest_payments: int = 20, seed: int = 42
) -> DataFrame:
    """Return the cluster and distance to its centroid for each terminal with enough payments."""
    profiles = truncate_lineage(build_hourly_profiles(silver, fewest_payments))
    assigned_df = profiles.withColumn("cluster_id", lit(-1))
    centroids = np.zeros((1, HOURS_PER_DAY))
    if len(candidates := _sample_candidate_centroids(profiles, num_clusters, seed)):
        initial_centroids = _init_centroids(profiles, candidates, num_clusters, seed)
        assigned_df, centroids = refine_clusters(profiles, initial_centroids)
    distance = sqrt(get(_squared_distances(centroids), "cluster_id")).alias("distance")
    return assigned_df.select(
        *TERMINAL_ID_COLUMNS, "transactions", "peak_hour", "cluster_id", distance
    )

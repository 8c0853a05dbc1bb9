"""Random point generation and centroid initialisation, either random or learned from the data."""

import random
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.functions.draws import uniform_integer
from kithwork.operators.clustering.centroids import Centroid, has_converged
from kithwork.operators.clustering.lloyd import ClusterStats, PointSet
from kithwork.operators.clustering.nearest import assign_nearest

DEFAULT_SEED = 42
# Upper bound on coordinates, which start at 0: inclusive for generated points, exclusive for random centroids.
SQUARE_SIDE = 5000

_MAX_LEARNED_CENTROIDS = 256
_MAX_REFINEMENT_STEPS = 300
_SEEDING_ATTEMPTS = 12


def random_points(
    spark: SparkSession,
    n: int,
    seed: int = DEFAULT_SEED,
    rows_per_task: int = 10_000_000,
) -> DataFrame:
    """Generate ``n`` points with independent uniform integer coordinates. Partitioning does not affect the result."""
    if n < 0:
        raise ValueError("the number of points cannot be negative")
    num_partitions = max(spark.sparkContext.defaultParallelism, n // rows_per_task)
    return spark.range(n, numPartitions=num_partitions).select(
        *(
            uniform_integer(F.col("id"), axis, seed, 0, SQUARE_SIDE).alias(axis)
            for axis in "xy"
        )
    )


def random_centroids(
    k: int, seed: int = DEFAULT_SEED, low: int = 0, span: int = SQUARE_SIDE
) -> list[Centroid]:
    """Generate ``k`` centroids with random integer coordinates in ``[low, low + span)``, without reading any data."""
    rng = random.Random(seed)
    return [
        Centroid(centroid_id, low + rng.randrange(span), low + rng.randrange(span))
        for centroid_id in range(k)
    ]


def learn_clusters(
    points: PointSet, k: int, tolerance: float, seed: int = DEFAULT_SEED
) -> list[ClusterStats]:
    """Fit ``k`` non-empty clusters with centroids within ``tolerance`` of their means, initialising from the data.

    Candidates are oversampled uniformly from the distinct points and weighted by the number of points nearest
    to them. Initial centroids are fitted to the candidates, then refined on the full dataset. Sampling uses a
    hash of the coordinates, so the result does not depend on row order or partitioning. Fewer than ``k``
    clusters are returned only if there are fewer than ``k`` distinct points.
    """
    if not 1 <= k <= _MAX_LEARNED_CENTROIDS:
        raise ValueError(f"k must be between 1 and {_MAX_LEARNED_CENTROIDS}")
    candidates = _sample_distinct_points(points.rows, max(512, 16 * k), seed)
    if not candidates:
        return []
    with points.kept():
        weighted_candidates = points.clusters(candidates)
        if len(weighted_candidates) <= k:
            return weighted_candidates
        centroids = _choose_start(weighted_candidates, k, seed)
        for _ in range(_MAX_REFINEMENT_STEPS):
            clusters = points.clusters(centroids)
            centroids = [cluster.recentred(float) for cluster in clusters]
            if len(clusters) < k:
                centroids = _replenish_centroids(points.rows, centroids, k)
            elif has_converged(centroids, tolerance):
                return clusters
    raise RuntimeError(
        f"the centroids did not settle within {_MAX_REFINEMENT_STEPS} steps"
    )


def _to_centroids(coordinates) -> list[Centroid]:
    return [
        Centroid(centroid_id, float(x), float(y))
        for centroid_id, (x, y) in enumerate(coordinates)
    ]


def _sample_distinct_points(
    points: DataFrame, sample_size: int, seed: int
) -> list[Centroid]:
    """Return the ``sample_size`` distinct points with the lowest hashes (bottom-k sampling).

    Points are pre-filtered by a hash threshold to reduce the shuffle. If too few remain after
    deduplication, the threshold is raised and the query is retried.
    """
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "x", "y"), 11) / 2.0**53
    )
    fraction = 4 * sample_size / max(points.count(), 1)
    while True:
        candidates_df = (
            points.filter(normalized_hash < fraction)
            .select("x", "y")
            .distinct()
            .orderBy(normalized_hash, "x", "y")
        )
        sample = candidates_df.limit(sample_size).collect()
        if len(sample) == sample_size or fraction >= 1:
            return _to_centroids(sample)
        fraction *= 64


def _choose_start(
    candidates: Sequence[ClusterStats], k: int, seed: int
) -> list[Centroid]:
    """Cluster the weighted candidates from several k-means++ style seedings and return the lowest-cost centroids.

    Seeding and cost use distance rather than squared distance, so that a few extreme outliers do
    not each get their own centroid.
    """
    coords = np.array(
        [
            complex(candidate.centroid.x, candidate.centroid.y)
            for candidate in candidates
        ]
    )
    weights = np.array([candidate.n for candidate in candidates], dtype=float)
    rng = np.random.default_rng(seed)

    def run_trial() -> np.ndarray:
        centres = rng.choice(coords, 1, p=weights / weights.sum())
        min_distances = np.abs(coords - centres[0])
        while len(centres) < k:
            centres = np.append(
                centres,
                rng.choice(
                    coords, p=weights * min_distances / (weights @ min_distances)
                ),
            )
            min_distances = np.minimum(min_distances, np.abs(coords - centres[-1]))
        for _ in range(20):
            membership = (
                np.abs(coords - centres[:, None]).argmin(axis=0)
                == np.arange(k)[:, None]
            )
            cluster_weights = membership @ weights
            centres = np.divide(
                membership @ (weights * coords),
                cluster_weights,
                out=centres,
                where=cluster_weights > 0,
            )
        return centres

    trials = (run_trial() for _ in range(_SEEDING_ATTEMPTS))
    best_centres = min(
        trials,
        key=lambda centres: weights @ np.abs(coords - centres[:, None]).min(axis=0),
    )
    return _to_centroids(zip(best_centres.real, best_centres.imag))


def _replenish_centroids(
    points: DataFrame, centroids: Sequence[Centroid], k: int
) -> list[Centroid]:
    """Restore the list to ``k`` centroids by adding the distinct points furthest from their nearest centroid."""
    furthest_points = (
        assign_nearest(points.select("x", "y").distinct(), centroids)
        .orderBy(F.desc("distance"), "x", "y")
        .limit(k - len(centroids))
    )
    return _to_centroids(
        (point.x, point.y) for point in [*centroids, *furthest_points.collect()]
    )

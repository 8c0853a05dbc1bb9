"""Clustering quality metrics, convergence checks and comparisons between runs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.functions.geometry import euclidean_distance, squared_distance
from kithwork.operators.clustering.centroids import Centroid
from kithwork.operators.clustering.lloyd import (
    DEFAULT_THRESHOLD,
    PointSet,
    fit_multi_start,
)
from kithwork.operators.clustering.nearest import (
    assign_nearest,
    squared_distances,
    filter_valid_points,
)
from kithwork.operators.skew import skew_join
from kithwork.workspace import create_small_df


def cluster_quality(points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Compute each cluster's size ``n``, sum of squared errors ``sse``, ``radius`` and ``separation``.

    Separation is the simplified silhouette score: the mean of (b - a) / b, where a is a point's distance to its
    assigned centroid and b is its distance to the second nearest. It requires no pairwise point distances.
    """
    nearest_distance = F.col("distance")
    second_nearest_distance = F.sqrt(
        F.get(F.sort_array(squared_distances(centroids)), 1)
    )
    silhouette = F.when(F.col("runner_up") == 0, 0.0).otherwise(
        (F.col("runner_up") - nearest_distance) / F.col("runner_up")
    )
    return (
        assign_nearest(
            filter_valid_points(points).withColumn(
                "runner_up", second_nearest_distance
            ),
            centroids,
        )
        .groupBy("centroid_id")
        .agg(
            F.count("*").alias("n"),
            F.sum(squared_distance("x", "y", "centroid_x", "centroid_y")).alias("sse"),
            F.max(nearest_distance).alias("radius"),
            F.avg(silhouette).alias("separation"),
        )
    )


def cluster_outliers(
    points: DataFrame, centroids: Sequence[Centroid], factor: float = 9.0
) -> DataFrame:
    """Return points whose squared distance to their centroid exceeds ``factor`` times the cluster's mean squared error."""
    stats_rows = [
        (cluster.centroid.centroid_id, cluster.n, cluster.sse)
        for cluster in PointSet(points).clusters(centroids)
    ]
    stats_df = create_small_df(
        points.sparkSession, stats_rows, "centroid_id long, n long, sse double"
    )
    return (
        assign_nearest(filter_valid_points(points), centroids)
        .join(F.broadcast(stats_df), "centroid_id")
        .filter(
            squared_distance("x", "y", "centroid_x", "centroid_y") * F.col("n")
            > factor * F.col("sse")
        )
        .select("x", "y", "centroid_id", "distance")
    )


def cluster_migration(
    points: DataFrame, before: Sequence[Centroid], after: Sequence[Centroid]
) -> DataFrame:
    """Count the points ``n`` for each pair of centroid assignments under ``before`` and ``after``."""
    old_assignments = assign_nearest(filter_valid_points(points), before).selectExpr(
        "x", "y", "centroid_id as from_centroid"
    )
    return (
        assign_nearest(old_assignments, after)
        .groupBy("from_centroid", F.col("centroid_id").alias("to_centroid"))
        .agg(F.count("*").alias("n"))
    )


def compare_starts(
    points: DataFrame,
    initializations: Mapping[str, Sequence[Centroid]],
    max_steps: int,
    threshold: float,
) -> DataFrame:
    """Run k-means from each named initialisation and flag the lowest-SSE run for each k as ``best``."""
    with PointSet(points).kept() as point_set:
        runs = fit_multi_start(point_set, initializations, max_steps, threshold)
        clusters_per_run = point_set.clusters_of_each(
            [run.centroids or run.start for run in runs.values()]
        )
    sse_by_run = {
        name: sum(cluster.sse for cluster in clusters)
        for name, clusters in zip(runs, clusters_per_run)
    }
    best_by_k = {}
    for name in sorted(runs, key=lambda name: (sse_by_run[name], name)):
        best_by_k.setdefault(len(runs[name].start), name)
    rows = [
        (
            name,
            len(run.start),
            len(run.steps),
            run.converged,
            len(run.centroids),
            sse_by_run[name],
            name in best_by_k.values(),
        )
        for name, run in runs.items()
    ]
    schema = "set_name string, k int, steps_run int, converged boolean, centroids_left int, sse double, best boolean"
    return create_small_df(points.sparkSession, rows, schema)


def convergence_per_file(
    centroids_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the centroid count, maximum shift and convergence status for each ``file_name``."""
    shift = euclidean_distance("x", "y", "old_x", "old_y")
    return centroids_df.groupBy("file_name").agg(
        F.count("*").alias("centroids"),
        F.max(shift).alias("max_shift"),
        F.bool_and(F.coalesce(shift <= threshold, F.lit(False))).alias("converged"),
    )


def compute_partial_sums(
    points: DataFrame, centroids: Sequence[Centroid], *group_cols: str
) -> DataFrame:
    """Compute ``sum_x``, ``sum_y`` and ``n`` per centroid, grouped by ``group_cols``."""
    return sum_labelled_points(
        assign_nearest(filter_valid_points(points), centroids), *group_cols
    )


def sum_labelled_points(labelled_points: DataFrame, *group_cols: str) -> DataFrame:
    """Like ``compute_partial_sums``, for points that already have a ``centroid_id``."""
    sum_exprs = (
        F.sum(F.col(axis).cast("double")).alias(f"sum_{axis}") for axis in "xy"
    )
    return labelled_points.groupBy(*group_cols, "centroid_id").agg(
        *sum_exprs, F.count("*").alias("n")
    )


def merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge partial sums into ``n``, ``mean_x`` and ``mean_y`` per centroid, weighting every point equally."""
    return partial_sums.groupBy("centroid_id").agg(
        F.sum("n").alias("n"),
        (F.sum("sum_x") / F.sum("n")).alias("mean_x"),
        (F.sum("sum_y") / F.sum("n")).alias("mean_y"),
    )


def with_overall_means(partial_sums: DataFrame) -> DataFrame:
    """Add the centroid's overall ``mean_x`` and ``mean_y`` to each row of partial sums."""
    return skew_join(
        partial_sums, merge_partial_sums(partial_sums).drop("n"), "centroid_id"
    ).select(*partial_sums.columns, "mean_x", "mean_y")

"""Jobs for cluster assignment and evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.operators.clustering import diagnostics, nearest
from kithwork.operators.clustering.centroids import Centroid
from kithwork.operators.clustering.lloyd import (
    DEFAULT_MAX_STEPS,
    DEFAULT_THRESHOLD,
    PointSet,
    fit,
)
from kithwork.operators.clustering.sampling import importance_sample
from kithwork.operators.clustering.seeding import DEFAULT_SEED, random_centroids
from kithwork.operators.ranking import add_global_position, pin
from kithwork.plans.kmeans import read_initial_centroids
from kithwork.sources.centroid_files import parse_centroid_lines, collect_start_sets
from kithwork.sources.delimited import parse_points
from kithwork.sources.inputs import Data, read_table, read_tables
from kithwork.sources.label_files import sorted_label_lines
from kithwork.workspace import resolve_output_folder, create_small_df, store


def assign_nearest(
    spark: SparkSession, data: Data, start: str = "k1000", start_file: str | None = None
) -> DataFrame:
    """Assign each point to its nearest centroid and compute the distance to it."""
    return nearest.assign_nearest(
        read_table(spark, data, "points"),
        read_initial_centroids(spark, data, start, start_file),
    )


def order_by_cluster(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    start: str = "main",
    start_file: str | None = None,
) -> DataFrame:
    """Export labelled points as text files that are globally sorted by cluster when read in file name order."""
    output_dir = resolve_output_folder(spark, output, "order_by_cluster").require_new()
    lines = pin(
        sorted_label_lines(
            read_table(spark, data, "points"),
            read_initial_centroids(spark, data, start, start_file),
        )
    )
    lines.write.text(output_dir.path)
    return add_global_position(lines)


def centroids_converged(
    spark: SparkSession, data: Data, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Check whether the run that wrote each centroid file had converged."""
    centroid_rows = parse_centroid_lines(read_table(spark, data, "centroid_lines"))
    return diagnostics.convergence_per_file(centroid_rows, threshold)


def cluster_partial_sums(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    start: str = "main",
    start_file: str | None = None,
) -> DataFrame:
    """Write partial sums and counts per point file and centroid, then compute cluster means from that output."""
    output_dir = resolve_output_folder(
        spark, output, "cluster_partial_sums"
    ).require_new()
    points = parse_points(read_table(spark, data, "point_lines"))
    partial_sums = diagnostics.compute_partial_sums(
        points, read_initial_centroids(spark, data, start, start_file), "file_name"
    )
    partial_sums.write.parquet(output_dir.path)
    return diagnostics.with_overall_means(
        spark.read.schema(partial_sums.schema).parquet(output_dir.path)
    )


def cluster_means(
    spark: SparkSession, data: Data, start: str = "main", start_file: str | None = None
) -> DataFrame:
    """Compute the size and unrounded mean of each cluster."""
    partial_sums = diagnostics.compute_partial_sums(
        read_table(spark, data, "points"),
        read_initial_centroids(spark, data, start, start_file),
    )
    return diagnostics.merge_partial_sums(partial_sums)


def cluster_quality(
    spark: SparkSession,
    data: Data,
    steps: int = 3,
    start: str = "main",
    start_file: str | None = None,
) -> DataFrame:
    """Fit k-means, then compute each cluster's size, SSE, radius and separation from the other clusters."""
    points = read_table(spark, data, "points")
    return diagnostics.cluster_quality(
        points,
        _fit_centroids(
            points, read_initial_centroids(spark, data, start, start_file), steps
        ),
    )


def cluster_outliers(
    spark: SparkSession,
    data: Data,
    steps: int = 3,
    start: str = "main",
    start_file: str | None = None,
) -> DataFrame:
    """Fit k-means, then return the outliers in each cluster by distance to its centroid."""
    points = read_table(spark, data, "points")
    return diagnostics.cluster_outliers(
        points,
        _fit_centroids(
            points, read_initial_centroids(spark, data, start, start_file), steps
        ),
    )


def cluster_migration(
    spark: SparkSession,
    data: Data,
    steps: int = 3,
    start: str = "main",
    start_file: str | None = None,
) -> DataFrame:
    """Count points by their cluster assignments before and after refitting the centroids."""
    points = read_table(spark, data, "points")
    current_centroids = read_initial_centroids(spark, data, start, start_file)
    return diagnostics.cluster_migration(
        points, current_centroids, _fit_centroids(points, current_centroids, steps)
    )


def _fit_centroids(
    points: DataFrame, start: Sequence[Centroid], steps: int
) -> Sequence[Centroid]:
    return fit(PointSet(points), start, steps).centroids or start


def kmeans_choose_k(
    spark: SparkSession,
    data: Data,
    prefix: str = "trial_",
    threshold: float = DEFAULT_THRESHOLD,
    max_steps: int = DEFAULT_MAX_STEPS,
) -> DataFrame:
    """Run k-means from each initial centroid set matching the name prefix, and flag the best set for each k."""
    points, start_centroids = read_tables(spark, data, "points", "start_centroids")
    centroid_sets = collect_start_sets(
        start_centroids, F.col("set_name").startswith(prefix)
    )
    return diagnostics.compare_starts(points, centroid_sets, max_steps, threshold)


def kmeans_sampled(
    spark: SparkSession,
    data: Data,
    steps: int = 3,
    sample_size: int = 20_000,
    seed: int = DEFAULT_SEED,
    start: str = "main",
    start_file: str | None = None,
) -> DataFrame:
    """Fit k-means on a weighted random sample, then evaluate the centroids on the full dataset."""
    points = read_table(spark, data, "points")
    centroids = read_initial_centroids(spark, data, start, start_file)
    sample = store(importance_sample(points, centroids, sample_size, seed)).rows
    return _compute_cluster_stats(
        points, fit(PointSet(sample, weight="weight"), centroids, steps).centroids
    )


def random_start_coverage(
    spark: SparkSession, data: Data, k: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate random initial centroids and compute the point count and SSE for each."""
    return _compute_cluster_stats(
        read_table(spark, data, "points"), random_centroids(k, seed)
    )


def _compute_cluster_stats(
    points: DataFrame, centroids: Sequence[Centroid]
) -> DataFrame:
    clusters = PointSet(points).clusters(centroids) if centroids else []
    stats_by_centroid = {
        cluster.centroid: (cluster.n, cluster.sse) for cluster in clusters
    }
    rows = [
        (*centroid[:3], *stats_by_centroid.get(centroid, (0, 0.0)))
        for centroid in centroids
    ]
    return create_small_df(
        points.sparkSession,
        rows,
        "centroid_id long, x long, y long, n long, sse double",
    )

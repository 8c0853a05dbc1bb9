"""Coreset sampling: build a small weighted sample that approximates the full dataset for k-means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.operators.clustering.centroids import Centroid
from kithwork.operators.clustering.lloyd import PointSet
from kithwork.operators.clustering.nearest import assign_nearest
from kithwork.workspace import create_small_df


def importance_sample(
    points: DataFrame, initial_centroids: Sequence[Centroid], size: int, seed: int
) -> DataFrame:
    """Sample about ``size`` points as ``x``, ``y`` and ``weight``, the number of input points each represents.

    A uniform sample can miss small clusters, whose centroids would then be dropped, and the outliers that
    dominate the error. Half of the sample is therefore split equally among the initial clusters and half is
    allocated by squared distance (sensitivity sampling; Bachem et al., 2017). Duplicate points are grouped
    and selected by a seeded hash, so the sample does not depend on partitioning or row order.
    """
    if size < 1:
        raise ValueError("the sample size must be at least 1")
    point_set = PointSet(points)
    clusters = point_set.clusters(initial_centroids)
    total_sse = sum(cluster.sse for cluster in clusters) or 1.0
    shares = [
        (cluster.centroid.centroid_id, 1 / (len(clusters) * cluster.n))
        for cluster in clusters
    ]
    shares_df = create_small_df(
        points.sparkSession, shares, "centroid_id long, share double"
    )
    probability = (
        size
        / 2
        * F.col("count")
        * (F.col("share") + F.col("distance") * F.col("distance") / total_sse)
    )
    point_counts = point_set.rows.groupBy("x", "y").count()
    return (
        assign_nearest(point_counts, initial_centroids)
        .join(F.broadcast(shares_df), "centroid_id")
        .withColumn("one_in", F.greatest(F.ceil(1 / probability), F.lit(1)))
        .filter(F.pmod(F.xxhash64(F.lit(seed), "x", "y"), F.col("one_in")) == 0)
        .selectExpr("x", "y", "count * one_in as weight")
        .hint("rebalance")
    )

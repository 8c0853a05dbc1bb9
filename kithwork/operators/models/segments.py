"""Segment people by friend count and activity level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.operators.clustering.centroids import Centroid
from kithwork.operators.clustering.lloyd import PointSet
from kithwork.operators.clustering.nearest import assign_nearest
from kithwork.operators.clustering.seeding import DEFAULT_SEED, learn_clusters
from kithwork.operators.people import count_rows_per_person
from kithwork.workspace import store

_TOLERANCE = 0.01


def person_segments(
    profiles: DataFrame,
    friends: DataFrame,
    access_logs: DataFrame,
    k: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each registered person a ``segment`` and centroid by k-means on ln(1 + listings) and ln(1 + accesses).

    Many people have the same two counts, so the centroids are fitted on the distinct points, each
    weighted by its number of people.
    """
    counts = count_rows_per_person(
        profiles,
        friends_listed=friends.select("person_id"),
        accesses_made=access_logs.select("by_who"),
    )
    features = store(counts).rows.withColumns(
        {"x": F.log1p("friends_listed"), "y": F.log1p("accesses_made")}
    )
    weighted_points = store(features.groupBy("x", "y").count()).rows
    clusters = learn_clusters(
        PointSet(weighted_points, weight="count"), k, _TOLERANCE, seed
    )
    centroids = [cluster.centroid for cluster in clusters] or [Centroid(0, 0, 0)]
    return assign_nearest(features, centroids).selectExpr(
        *counts.columns,
        "int(centroid_id) as segment",
        "double(centroid_x) as centre_x",
        "double(centroid_y) as centre_y",
    )

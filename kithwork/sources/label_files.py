"""Write labelled points as ``cx,cy<TAB>x,y`` lines, grouped by cluster."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.functions.fields import array_literal, format_coordinate
from kithwork.operators.clustering.centroids import (
    Centroid,
    validate_and_sort_centroids,
)
from kithwork.operators.clustering.nearest import (
    assign_nearest,
    filter_valid_points,
    with_nearest_centroid_index,
)
from kithwork.sources.centroid_files import START_LINE_FORMAT, format_centroid_line

LABELS_FOLDER = "final_output"

_MIN_LINES_PER_FILE = 50_000
_LINES_PER_FILE = 10_000_000
# Spark pads part file numbers to five digits, so beyond this limit file names would not sort in partition order.
_MAX_FILES = 100_000


def write_labels(points: DataFrame, centroids: Sequence[Centroid], path: str) -> None:
    """Write labelled points grouped by cluster and ordered by centroid string. Fails if ``path`` exists.

    Each centroid's ``n`` is used as an estimate of its cluster size.
    """
    lines = (
        _partition_lines_by_cluster(points, centroids)
        if centroids
        else points.select(F.lit("")).limit(0)
    )
    lines.write.mode("errorifexists").text(path)


def _partition_lines_by_cluster(
    points: DataFrame, centroids: Sequence[Centroid]
) -> DataFrame:
    """Range-partition the lines by giving each cluster an offset range of its size and hashing its points into it.

    Splitting the full range evenly gives similarly sized files regardless of cluster skew, and avoids the
    sampling pass that a global sort would need.
    """
    centroids = validate_and_sort_centroids(centroids)
    labels = [
        format_centroid_line(centroid, START_LINE_FORMAT) for centroid in centroids
    ]
    sizes = [centroid.n for centroid in centroids]
    sorted_indices = sorted(range(len(centroids)), key=labels.__getitem__)
    start_offsets = dict(
        zip(sorted_indices, accumulate((sizes[i] for i in sorted_indices), initial=0))
    )
    num_files = _file_count(points, sum(sizes))

    index = F.col("place")
    start_offset = array_literal(
        [start_offsets[i] for i in range(len(centroids))], "long"
    )[index]
    # Salt the hash with the source partition ID so that duplicate points are also spread across files.
    offset = F.col("start") + F.pmod(
        F.xxhash64("x", "y", F.spark_partition_id()),
        array_literal(sizes, "long")[index],
    )
    return (
        with_nearest_centroid_index(
            filter_valid_points(points).select("x", "y"), centroids, "place"
        )
        .withColumn("start", start_offset)
        .withColumn("file", (offset / sum(sizes) * num_files).cast("int"))
        .repartitionById(num_files, "file")
        .sortWithinPartitions("start")
        .select(_format_label_line(array_literal(labels, "string")[index]))
    )


def _file_count(points: DataFrame, num_lines: int) -> int:
    parallelism = min(
        points.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_lines / _MIN_LINES_PER_FILE),
    )
    return min(max(parallelism, num_lines // _LINES_PER_FILE), _MAX_FILES)


def sorted_label_lines(points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Return the label lines globally sorted by centroid string, then numerically by x and y.

    The source partition ID is the last sort key, so Spark can place range boundaries even within a very
    large cluster or a long run of duplicate points.
    """
    centroid = _format_point("centroid_x", "centroid_y")
    partition_id = F.spark_partition_id()
    keyed = assign_nearest(filter_valid_points(points), centroids).select(
        centroid.alias("centroid"), "x", "y", partition_id.alias("origin")
    )
    return keyed.orderBy(keyed.columns).select(_format_label_line(F.col("centroid")))


def _format_point(x: str, y: str) -> Column:
    return F.concat(
        format_coordinate(F.col(x)), F.lit(","), format_coordinate(F.col(y))
    )


def _format_label_line(centroid: Column) -> Column:
    return F.concat(centroid, F.lit("\t"), _format_point("x", "y")).alias("line")

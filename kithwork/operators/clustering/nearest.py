"""Assign points to their nearest centroid. Centroids are shipped with the tasks, so no shuffle is needed."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.functions.barriers import with_pushdown_barrier
from kithwork.functions.fields import array_literal
from kithwork.functions.geometry import euclidean_distance
from kithwork.operators.clustering import kernels
from kithwork.operators.clustering.centroids import (
    Centroid,
    infer_coordinate_type,
    validate_and_sort_centroids,
)

# Up to this many centroids, generated code is faster than an Arrow UDF; above it, the code gets too large.
MAX_INLINE_CENTROIDS = 24


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Return the rows whose coordinates are both non-null and finite."""
    return points.filter(_has_valid_coordinates(points))


def _has_valid_coordinates(points: DataFrame) -> Column:
    dtypes = dict(points.dtypes)
    x_is_valid, y_is_valid = (
        (
            F.abs(axis) < float("inf")
            if dtypes[axis] in ("float", "double")
            else F.isnotnull(axis)
        )
        for axis in "xy"
    )
    return x_is_valid & y_is_valid


def squared_distances(centroids: Sequence[Centroid]) -> Column:
    """Return an array column of squared distances from the columns ``x`` and ``y`` to each centroid."""
    if len(centroids) > MAX_INLINE_CENTROIDS:
        xs, ys = (
            array_literal((getattr(centroid, axis) for centroid in centroids), "double")
            for axis in "xy"
        )
        return F.zip_with(
            xs, ys, lambda x, y: (F.col("x") - x) ** 2 + (F.col("y") - y) ** 2
        )

    def squared_diff_sql(axis: str, value: float) -> str:
        # Coalescing removes null checks, keeping the generated code small enough for the JVM to compile.
        diff = f"(coalesce(double({axis}), 0D) - {float(value)!r}D)"
        return f"{diff} * {diff}"

    terms = (
        f"{squared_diff_sql('x', centroid.x)} + {squared_diff_sql('y', centroid.y)}"
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(terms)})")


def assign_nearest(points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add ``centroid_id``, ``centroid_x``, ``centroid_y`` and ``distance``. Supports streaming DataFrames.

    Exact ties resolve to the lowest id. Rows with invalid coordinates are kept, with nulls in the new columns.
    """
    centroids = validate_and_sort_centroids(centroids)
    ids, xs, ys = zip(*(centroid[:3] for centroid in centroids))
    coordinate_type = infer_coordinate_type(xs + ys)
    convert = int if coordinate_type == "long" else float
    index_col = F.col("_place")
    centroid_cols = {
        "centroid_id": array_literal(ids, "long")[index_col],
        "centroid_x": array_literal(map(convert, xs), coordinate_type)[index_col],
        "centroid_y": array_literal(map(convert, ys), coordinate_type)[index_col],
    }
    return (
        with_nearest_centroid_index(points, centroids, "_place")
        .withColumns(centroid_cols)
        .withColumn(
            "distance", euclidean_distance("x", "y", "centroid_x", "centroid_y")
        )
        .drop("_place")
    )


def with_nearest_centroid_index(
    points: DataFrame, centroids: Sequence[Centroid], output_col: str
) -> DataFrame:
    """Add ``output_col``: the index of the nearest centroid (the first on a tie), or null for an invalid point."""
    if len(centroids) <= MAX_INLINE_CENTROIDS:
        df = points.withColumn("_squared", squared_distances(centroids))
        index_col = (
            F.array_position("_squared", F.array_min("_squared")).cast("int") - 1
        )
    else:
        df = points
        index_col = _nearest_centroid_index(centroids)
    return df.select(
        *points.columns,
        with_pushdown_barrier(
            **{output_col: F.when(_has_valid_coordinates(points), index_col)}
        ),
    )


def _nearest_centroid_index(centroids: Sequence[Centroid]) -> Column:
    search_index = kernels.NearestCentroidIndex(
        [(centroid.x, centroid.y) for centroid in centroids]
    )
    label_points = kernels.label

    @F.arrow_udf("int")
    def nearest_index_udf(x: pa.Array, y: pa.Array) -> pa.Array:
        return label_points(search_index, x, y)

    return nearest_index_udf(F.col("x").cast("double"), F.col("y").cast("double"))

"""Distance and rounding expressions for 2D coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(x1: str, y1: str, x2: str, y2: str) -> Column:
    """Return the squared Euclidean distance between two points, computed in doubles to avoid integer overflow."""
    dx = F.col(x1).cast("double") - F.col(x2)
    dy = F.col(y1).cast("double") - F.col(y2)
    return dx * dx + dy * dy


def euclidean_distance(x1: str, y1: str, x2: str, y2: str) -> Column:
    """Return the Euclidean distance between two points, given their coordinate column names."""
    return F.sqrt(squared_distance(x1, y1, x2, y2))


def round_half_up(value: Column) -> Column:
    """Round to the nearest integer, with ties toward +infinity: -2.5 gives -2, whereas ``round`` gives -3.

    The result remains a double, since a valid coordinate may be too large for any integer type.
    """
    nearest_even = F.rint(value)
    return nearest_even + (value - nearest_even == 0.5).cast("double")

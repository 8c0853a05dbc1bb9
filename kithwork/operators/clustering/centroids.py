"""The k-means model: a small list of centroids held on the driver and sent to every task."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kithwork.workspace import create_small_df

# Maximum number of centroids collected to the driver or sent to tasks at once.
MAX_CENTROIDS = 100_000


class Centroid(NamedTuple):
    """A cluster centre and, if produced by an iteration, its previous position and the number of points averaged."""

    centroid_id: int
    x: float
    y: float
    old_x: float | None = None
    old_y: float | None = None
    n: int | None = None

    @property
    def shift(self) -> float:
        """Distance moved in the last iteration; infinite for an initial centroid, which has not yet converged."""
        if self.old_x is None or self.old_y is None:
            return math.inf
        return math.hypot(self.x - self.old_x, self.y - self.old_y)


def has_converged(centroids: Sequence[Centroid], threshold: float | None) -> bool:
    """Return whether no centroid moved further than ``threshold``. Always false if ``threshold`` is ``None``."""
    return threshold is not None and all(
        centroid.shift <= threshold for centroid in centroids
    )


def validate_and_sort_centroids(centroids: Sequence[Centroid]) -> list[Centroid]:
    """Sort centroids by id, the tie-breaker. Raise ``ValueError`` if there are none, too many, or duplicate ids."""
    if not centroids:
        raise ValueError("the set of centroids is empty")
    if len(centroids) > MAX_CENTROIDS:
        raise ValueError(f"there are more than {MAX_CENTROIDS} centroids")
    if len({centroid.centroid_id for centroid in centroids}) < len(centroids):
        raise ValueError("two centroids have the same id")
    return sorted(centroids, key=lambda centroid: centroid.centroid_id)


def collect_bounded(df: DataFrame) -> list:
    """Collect centroid rows to the driver. Raise ``ValueError`` if there are more than ``MAX_CENTROIDS``."""
    rows = df.limit(MAX_CENTROIDS + 1).collect()
    if len(rows) > MAX_CENTROIDS:
        raise ValueError(f"there are more than {MAX_CENTROIDS} centroids")
    return rows


def build_step_df(spark: SparkSession, step: Sequence[Centroid]) -> DataFrame:
    """Build a DataFrame of one iteration's result, with one row per centroid."""
    return create_small_df(spark, step, _build_step_schema([step]))


def build_history_df(
    spark: SparkSession, steps: Sequence[Sequence[Centroid]]
) -> DataFrame:
    """Build a DataFrame of all iterations' results, with a zero-based ``iteration`` and each centroid's ``shift``."""
    rows = [
        (iteration, *centroid, centroid.shift)
        for iteration, step in enumerate(steps)
        for centroid in step
    ]
    return create_small_df(
        spark, rows, f"iteration int, {_build_step_schema(steps)}, shift double"
    )


def infer_coordinate_type(values: Sequence[float]) -> str:
    """Return ``long`` if all values are 64-bit integers, as is usual after an iteration; otherwise ``double``."""
    return (
        "long"
        if all(value == int(value) and abs(value) < 2**63 for value in values)
        else "double"
    )


def _build_step_schema(steps: Sequence[Sequence[Centroid]]) -> str:
    centroids = [centroid for step in steps for centroid in step]
    new_type = infer_coordinate_type(
        [value for centroid in centroids for value in (centroid.x, centroid.y)]
    )
    old_type = infer_coordinate_type(
        [value for centroid in centroids for value in (centroid.old_x, centroid.old_y)]
    )
    return f"centroid_id long, x {new_type}, y {new_type}, old_x {old_type}, old_y {old_type}, n long"

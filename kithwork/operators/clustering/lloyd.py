"""Lloyd's algorithm: assign every point to its nearest centroid, move each centroid to its points' mean.

A step is one pass. Each task reduces its points to a row of sums per centroid, so the shuffle carries no
points and a cluster that holds most of them costs no more than any other. Every step starts from the same
points, so the plan does not grow with the steps, and a lost executor costs only its own share of one pass.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.operators.clustering import kernels
from kithwork.operators.clustering.centroids import (
    Centroid,
    has_converged,
    validate_and_sort_centroids,
)
from kithwork.operators.clustering.nearest import (
    MAX_INLINE_CENTROIDS,
    squared_distances,
    filter_valid_points,
)
from kithwork.workspace import cached

# A run has converged when no centroid moves further than this; it gives up after this many steps.
DEFAULT_THRESHOLD = 30.0
DEFAULT_MAX_STEPS = 20

# If the tasks are known to give no more rows of sums than this, collecting them is cheaper than a shuffle.
_MAX_UNMERGED_SUMS = 10_000

RoundingFunction = Callable[[Fraction], float]


def half_up(mean: Fraction) -> int:
    """The nearest integer, with halves going toward +infinity."""
    return math.floor(mean + Fraction(1, 2))


class ClusterStats(NamedTuple):
    """The points nearest to a centroid: their number, their sums and their summed squared distance to it."""

    centroid: Centroid
    n: int
    sum_x: float
    sum_y: float
    sse: float

    def recentred(self, rounding: RoundingFunction = half_up) -> Centroid:
        """The centroid moved to the mean. The division is exact, so a half is always recognised."""
        x, y = (
            rounding(Fraction(total) / self.n) for total in (self.sum_x, self.sum_y)
        )
        return Centroid(
            self.centroid.centroid_id, x, y, self.centroid.x, self.centroid.y, self.n
        )


class PointSet:
    """The usable points of a table, each counting once or as often as the whole number in ``weight`` says."""

    def __init__(self, points: DataFrame, weight: str | None = None):
        columns = ["x", "y", weight] if weight else ["x", "y"]
        self.rows = filter_valid_points(points).select(
            *(F.col(name).cast("double") for name in columns)
        )
        self._weight = weight
        self._blocks = None
        self._tasks = math.inf

    @contextmanager
    def kept(self) -> Iterator["PointSet"]:
        """Cache the points for repeated passes, packed into blocks that reach NumPy without conversion."""
        if self._blocks is not None:
            yield self
            return
        blocks = self.rows.mapInArrow(kernels.pack, kernels.BLOCK_SCHEMA)
        tasks = self.rows.rdd.getNumPartitions()
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        # A few splits, or one file that cannot be split, would leave most cores idle in every pass.
        if tasks <= cores / 2:
            blocks, tasks = blocks.repartition(cores), cores
        with cached(blocks):
            self._blocks, self._tasks = blocks, tasks
            try:
                yield self
            finally:
                self._blocks, self._tasks = None, math.inf

    def clusters(self, centroids: Sequence[Centroid]) -> list[ClusterStats]:
        """The clusters of the centroids that are nearest to any point, in id order."""
        return self.clusters_of_each([centroids])[0]

    def counted(self, centroids: Sequence[Centroid]) -> list[Centroid]:
        """The centroids that are nearest to any point, unmoved, each with its number of points."""
        return [
            cluster.centroid._replace(n=cluster.n)
            for cluster in self.clusters(centroids)
        ]

    def clusters_of_each(
        self, centroid_lists: Sequence[Sequence[Centroid]]
    ) -> list[list[ClusterStats]]:
        """``clusters`` for several independent lists, in a single pass."""
        lists = [validate_and_sort_centroids(centroids) for centroids in centroid_lists]
        sums = self._partial_sums(lists)
        if self._tasks * sum(map(len, lists)) > _MAX_UNMERGED_SUMS:
            sums = sums.groupBy("run", "place").sum("n", "sum_x", "sum_y", "sse")
        clusters = [[] for _ in lists]
        for (run, place), rows in groupby(
            sorted(sums.collect()), key=lambda row: row[:2]
        ):
            totals = map(sum, zip(*(row[2:] for row in rows)))
            clusters[run].append(ClusterStats(lists[run][place], *totals))
        return clusters

    def _partial_sums(self, lists: Sequence[Sequence[Centroid]]) -> DataFrame:
        """Rows of ``kernels.SUM_COLUMNS`` that add up to the clusters.

        Bringing points to NumPy costs more than comparing them with a few centroids in generated code. It pays
        once they are packed, or when there are many centroids.
        """
        if (
            self._blocks is None
            and len(lists) == 1
            and len(lists[0]) <= MAX_INLINE_CENTROIDS
        ):
            weight = self._weight or "1"
            return self.rows.withColumn(
                "squared", squared_distances(lists[0])
            ).selectExpr(
                "0 as run",
                "array_position(squared, array_min(squared)) - 1 as place",
                f"bigint({weight}) as n",
                f"{weight} * x as sum_x",
                f"{weight} * y as sum_y",
                f"{weight} * array_min(squared) as sse",
            )
        runs = [
            kernels.NearestCentroidIndex([(each.x, each.y) for each in centroids])
            for centroids in lists
        ]
        source = self.rows if self._blocks is None else self._blocks
        return source.mapInArrow(
            partial(kernels.sum_clusters, runs), kernels.SUM_SCHEMA
        )


@dataclass
class KMeansRun:
    """The steps made from one start. A centroid that gets no point vanishes; the others keep their ids."""

    start: Sequence[Centroid]
    threshold: float | None = None
    steps: list[list[Centroid]] = field(default_factory=list)

    @property
    def centroids(self) -> Sequence[Centroid]:
        return self.steps[-1] if self.steps else self.start

    @property
    def converged(self) -> bool:
        return has_converged(self.centroids, self.threshold)


def validate_steps(steps: int) -> None:
    if steps < 1:
        raise ValueError("the number of steps must be at least 1")


def fit(
    points: PointSet,
    start: Sequence[Centroid],
    max_steps: int,
    threshold: float | None = None,
    rounding: RoundingFunction = half_up,
    after_step: Callable[[KMeansRun], None] | None = None,
) -> KMeansRun:
    """Make ``max_steps`` steps, or fewer if one moves no centroid further than ``threshold``.

    ``rounding`` turns each exact mean into the new coordinate: ``half_up``, ``math.trunc`` or ``float``.
    """
    return fit_multi_start(
        points, {"": start}, max_steps, threshold, rounding, after_step
    )[""]


def fit_multi_start(
    points: PointSet,
    starts: Mapping[str, Sequence[Centroid]],
    max_steps: int,
    threshold: float | None = None,
    rounding: RoundingFunction = half_up,
    after_step: Callable[[KMeansRun], None] | None = None,
) -> dict[str, KMeansRun]:
    """``fit`` from several named starts. The runs that are still going share every pass over the points."""
    validate_steps(max_steps)
    runs = {
        name: KMeansRun(validate_and_sort_centroids(start), threshold)
        for name, start in starts.items()
    }
    with points.kept() if max_steps > 1 else nullcontext():
        for _ in range(max_steps):
            going = [
                run for run in runs.values() if run.centroids and not run.converged
            ]
            if not going:
                break
            for run, clusters in zip(
                going, points.clusters_of_each([run.centroids for run in going])
            ):
                run.steps.append([cluster.recentred(rounding) for cluster in clusters])
                if after_step:
                    after_step(run)
    return runs


def update_clusters_online(
    totals: Sequence[ClusterStats], arrivals: PointSet
) -> list[ClusterStats]:
    """Online k-means: assign new points for good, and move each centroid to the mean of all it ever got.

    A centroid that gets no points stays where it is.
    """
    added = {
        each.centroid: each
        for each in arrivals.clusters([total.centroid for total in totals])
    }

    def grown(total: ClusterStats) -> ClusterStats:
        sums = (old + new for old, new in zip(total[1:], added[total.centroid][1:]))
        cluster = ClusterStats(total.centroid, *sums)
        return cluster._replace(centroid=cluster.recentred())

    return [grown(total) if total.centroid in added else total for total in totals]

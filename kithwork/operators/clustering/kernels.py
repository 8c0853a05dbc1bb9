"""Vectorised NumPy kernels that run on the executors over Arrow batches of points."""

import io
import math
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "block binary"
SUM_SCHEMA = "run int, place int, n long, sum_x double, sum_y double, sse double"

# Above this many centroids, a grid index prunes the candidates before any distances are computed.
_GRID_MIN_CENTROIDS = 16
# Size limits for building a grid (cells x centroids) and for one distance matrix (points x centroids).
_GRID_BUDGET = 100_000_000
_MAX_MATRIX_CELLS = 16_384


class NearestCentroidIndex:
    """Nearest-neighbour index over a fixed list of centroids. Exact ties resolve to the lowest index."""

    def __init__(self, coordinates: Sequence[tuple[float, float]]):
        self.x, self.y = np.array(coordinates, dtype=float).T.copy()
        self._grid = (
            _CandidateGrid(self.x, self.y)
            if len(self.x) > _GRID_MIN_CENTROIDS
            else None
        )

    def nearest(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid."""
        return self._try_all(x, y) if self._grid is None else self._try_candidates(x, y)

    def squared_distance(
        self, x: np.ndarray, y: np.ndarray, indices: np.ndarray | slice | int
    ) -> np.ndarray:
        dx, dy = x - self.x[indices], y - self.y[indices]
        dx *= dx
        dy *= dy
        dx += dy
        return dx

    def _try_all(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        indices = np.zeros(len(x), dtype=np.uint8)
        min_sq_dist = self.squared_distance(x, y, 0)
        for index in range(1, len(self.x)):
            sq_dist = self.squared_distance(x, y, index)
            # The index only increases, so taking the maximum updates the argmin without branching per point.
            np.maximum(
                indices, (sq_dist < min_sq_dist).view(np.uint8) * index, out=indices
            )
            np.minimum(min_sq_dist, sq_dist, out=min_sq_dist)
        return indices.astype(np.intp)

    def _try_candidates(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        offsets, counts, in_grid = self._grid.lookup(x, y)
        indices = self._grid.candidates[offsets]
        pending = np.flatnonzero(in_grid & (counts > 1))
        num_checked = 1
        while len(pending):
            coords = (x[pending], y[pending])
            candidates = self._grid.candidates[offsets[pending] + num_checked]
            is_closer = self.squared_distance(
                *coords, candidates
            ) < self.squared_distance(*coords, indices[pending])
            indices[pending[is_closer]] = candidates[is_closer]
            num_checked += 1
            pending = pending[counts[pending] > num_checked]
        out_of_grid = np.flatnonzero(~in_grid)
        for chunk in np.array_split(
            out_of_grid, 1 + len(out_of_grid) * len(self.x) // _MAX_MATRIX_CELLS
        ):
            indices[chunk] = self.squared_distance(
                x[chunk, None], y[chunk, None], slice(None)
            ).argmin(axis=1)
        return indices


class _CandidateGrid:
    """Uniform grid that maps each cell to the centroids that could be nearest to a point in it.

    A centroid is pruned if its minimum distance to the cell exceeds another centroid's maximum distance.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self._side = max(
            64, min(3 * math.isqrt(len(x)), math.isqrt(_GRID_BUDGET // len(x)))
        )
        self._bounds = [self._extent(coords) for coords in (x, y)]
        (min_dx2, max_dx2), (min_dy2, max_dy2) = map(
            self._squared_reach, self._bounds, (x, y)
        )
        counts, candidates = [], []
        for row_min_dx2, row_max_dx2 in zip(min_dx2, max_dx2):
            is_candidate = row_min_dx2 + min_dy2 <= (row_max_dx2 + max_dy2).min(
                axis=1, keepdims=True
            )
            counts.append(is_candidate.sum(axis=1))
            candidates.append(np.flatnonzero(is_candidate) % len(x))
        self.candidates = np.concatenate(candidates)
        self._counts = np.concatenate(counts)
        self._firsts = np.cumsum(self._counts) - self._counts

    @staticmethod
    def _extent(coords: np.ndarray) -> tuple[float, float]:
        """Return padded grid bounds for one axis, using quantiles so that outlier centroids do not widen them."""
        low, high = np.quantile(coords, [0.05, 0.95])
        margin = (high - low) * (0.06 + 1 / math.sqrt(len(coords))) + 1e-6 * (
            1 + abs(low)
        )
        return low - margin, high + margin

    def _squared_reach(
        self, bounds: tuple[float, float], coords: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum squared distance between each cell and each centroid along one axis."""
        edges, width = np.linspace(*bounds, self._side + 1, retstep=True)
        # Cells overlap slightly, so a point on a boundary can safely be assigned to either cell.
        below = edges[:-1, None] - width / 1000 - coords
        above = coords - edges[1:, None] - width / 1000
        return (
            np.maximum(np.maximum(below, above), 0) ** 2,
            np.minimum(below, above) ** 2,
        )

    def lookup(
        self, x: np.ndarray, y: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's offset into ``candidates``, its candidate count and whether it is inside the grid."""
        cell, in_grid = 0, True
        for (low, high), coords in zip(self._bounds, (x, y)):
            scaled = (coords - low) * (self._side / (high - low))
            cell = cell * self._side + scaled.clip(0, self._side - 1).astype(np.intp)
            in_grid = in_grid & (coords >= low) & (coords <= high)
        return self._firsts[cell], self._counts[cell], in_grid


def _to_float_array(column: pa.Array) -> np.ndarray:
    return (
        (column.fill_null(0) if column.null_count else column)
        .to_numpy()
        .astype(float, copy=False)
    )


def label(centres: NearestCentroidIndex, x: pa.Array, y: pa.Array) -> pa.Array:
    """Return the index of each point's nearest centroid as an Arrow array."""
    return pa.array(
        centres.nearest(_to_float_array(x), _to_float_array(y)).astype(np.int32)
    )


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each batch of points into one binary row, downcasting to the smallest lossless dtype."""
    for batch in batches:
        values = np.stack([_to_float_array(column) for column in batch.columns])
        with np.errstate(all="ignore"):
            downcasts = (values.astype(dtype) for dtype in (np.int16, np.float32))
            smallest = next(
                (array for array in downcasts if np.array_equal(array, values)), values
            )
        buffer = io.BytesIO()
        np.save(buffer, smallest)
        yield pa.record_batch({"block": [buffer.getvalue()]})


def _unpack_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Sequence[np.ndarray]]:
    """Yield the columns of each packed block or plain batch of points as NumPy arrays."""
    for batch in batches:
        if batch.schema.names == ["block"]:
            yield from (
                np.load(io.BytesIO(block.as_py())).astype(float)
                for block in batch["block"]
            )
        else:
            yield [_to_float_array(column) for column in batch.columns]


def sum_clusters(
    runs: Sequence[NearestCentroidIndex], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's points into one row of partial sums per run and non-empty cluster."""
    sums_per_run = [np.zeros((4, len(centres.x))) for centres in runs]
    for x, y, *weight in _unpack_batches(batches):
        for centres, totals in zip(runs, sums_per_run):
            indices = centres.nearest(x, y)
            terms = [x, y, centres.squared_distance(x, y, indices)]
            terms = (
                [weight[0], *(term * weight[0] for term in terms)]
                if weight
                else [None, *terms]
            )
            totals += [np.bincount(indices, term, len(centres.x)) for term in terms]
    for run_index, totals in enumerate(sums_per_run):
        indices = np.flatnonzero(totals[0]).astype(np.int32)
        n, sum_x, sum_y, sse = totals[:, indices]
        columns = [
            np.full_like(indices, run_index),
            indices,
            n.astype(np.int64),
            sum_x,
            sum_y,
            sse,
        ]
        yield pa.record_batch(columns, ["run", "place", "n", "sum_x", "sum_y", "sse"])

"""Vector-approximation file, or VA-file (Weber, Schek and Blott, 1998).

The distance between a vector and a query is their negated inner product. The VA-file quantizes each vector
component to a cell index. Scanning the cells gives a lower and an upper bound on every distance. Exact vectors
are then read in ascending order of lower bound, until the next bound exceeds the k-th smallest distance found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

NUM_CELLS = 64

_INT64_INFO = np.iinfo(np.int64)
# Bounds are computed in doubles and widened by this fraction of their terms to absorb rounding error.
_ROUNDING_TOLERANCE = 1e-9


class SearchResult(NamedTuple):
    """The top ``ids``, their ``scores``, and the number of exact vectors read to confirm them."""

    ids: np.ndarray
    scores: np.ndarray
    reads: int


_EMPTY_RESULT = SearchResult(np.zeros(0, np.int64), np.zeros(0, np.int64), 0)


class ApproximationFile(NamedTuple):
    """VA-file index. Component ``d`` of vector ``i`` lies between ``marks[cells[i, d], d]`` and the next boundary."""

    ids: np.ndarray
    vectors: np.ndarray
    marks: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> ApproximationFile:
        """Build a VA-file by quantizing each dimension into equal-frequency cells."""
        marks = np.sort(vectors, axis=0)[
            np.arange(NUM_CELLS + 1) * (len(vectors) - 1) // NUM_CELLS
        ]
        cells = [
            np.searchsorted(boundaries, values)
            for boundaries, values in zip(marks[1:-1].T, vectors.T)
        ]
        return cls(ids, vectors, marks, np.stack(cells, axis=1).astype(np.uint8))

    def search(
        self,
        queries: np.ndarray,
        k: int,
        exclude_mask: np.ndarray,
        prior_results: Sequence[SearchResult] = (),
    ) -> Iterator[SearchResult]:
        """Yield the top ``k`` results for each query, skipping vectors flagged in its row of ``exclude_mask``.

        Given ``prior_results`` from other VA-files, only vectors that could improve on them are read.
        """
        num_dims = self.vectors.shape[1]
        queries = np.pad(
            queries[:, :num_dims], [(0, 0), (0, max(0, num_dims - queries.shape[1]))]
        )
        lower, upper = self._distance_bounds(queries)
        upper[exclude_mask] = np.inf
        kth_idx = min(k, len(self.ids)) - 1
        kth_upper = np.partition(upper, kth_idx, axis=1)[:, kth_idx, None]
        prior_results = prior_results or [_EMPTY_RESULT] * len(queries)
        for query, bounds, mask, prior in zip(
            queries, lower, (lower <= kth_upper) & ~exclude_mask, prior_results
        ):
            candidates = np.flatnonzero(mask)
            yield self._read_until_certain(
                query, candidates[np.argsort(bounds[candidates])], bounds, k, prior
            )

    def _distance_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each query-vector distance, using only the quantized cells."""
        marks = self.marks.astype(float)
        queries = queries.astype(float)
        low, high = (
            np.take_along_axis(edges, self.cells, axis=0)
            for edges in (marks[:-1], marks[1:])
        )
        midpoint = queries @ ((low + high) / -2).T
        error = (
            np.abs(queries)
            @ ((high - low) / 2 + _ROUNDING_TOLERANCE * (np.abs(low) + np.abs(high))).T
        )
        return np.minimum(midpoint - error, _INT64_INFO.max), np.maximum(
            midpoint + error, _INT64_INFO.min
        )

    def _read_until_certain(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        lower: np.ndarray,
        k: int,
        prior: SearchResult,
    ) -> SearchResult:
        """Score candidates until the top ``k`` is final. Batch sizes double, so many ties take few iterations."""
        ids, scores, reads = prior.ids, prior.scores, 0
        while reads < len(candidates) and (
            len(ids) < k or lower[candidates[reads]] <= -float(scores[-1])
        ):
            batch = candidates[reads : max(k, 2 * reads)]
            ids = np.append(ids, self.ids[batch])
            scores = np.append(
                scores, _compute_exact_scores(self.vectors[batch], query)
            )
            top_k_idx = np.lexsort([ids, ~scores])[:k]
            ids = ids[top_k_idx]
            scores = scores[top_k_idx]
            reads = reads + len(batch)
        return SearchResult(ids, scores, prior.reads + reads)


def _compute_exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (
        np.abs(vectors.astype(float)) @ np.abs(query.astype(float))
    ).max() < _INT64_INFO.max / 2:
        return vectors @ query
    return np.clip(
        vectors.astype(object) @ query.astype(object), _INT64_INFO.min, _INT64_INFO.max
    ).astype(np.int64)

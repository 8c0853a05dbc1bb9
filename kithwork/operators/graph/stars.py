"""Map-side combiner for connected components: reduce each task's edges while preserving connectivity."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_stars(
    chunk_links: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Connect each vertex to the lowest-ranked vertex in its component, in chunks of about ``chunk_links`` edges.

    The input has the columns ``source``, ``target``, ``source_rank`` and ``target_rank``.
    """
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= chunk_links:
            yield _contract_to_stars(pa.Table.from_batches(chunk))
            chunk, num_rows = [], 0
    if num_rows:
        yield _contract_to_stars(pa.Table.from_batches(chunk))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    ranks = np.concatenate(
        [edges["source_rank"].to_numpy(), edges["target_rank"].to_numpy()]
    )
    vertices, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices], kind="stable")
    vertices = vertices[rank_order]
    src, dst = np.argsort(rank_order)[inverse_indices].reshape(2, -1)
    roots = find_component_roots(len(vertices), src, dst)
    non_roots = np.flatnonzero(roots != np.arange(len(vertices)))
    return pa.record_batch(
        {"source": vertices[non_roots], "target": vertices[roots[non_roots]]}
    )


def find_component_roots(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest vertex index in each vertex's connected component, given edges from ``src`` to ``dst``."""
    parent = np.arange(num_vertices)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent

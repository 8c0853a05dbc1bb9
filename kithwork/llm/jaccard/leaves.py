"""Exact similarity join within each region.

Core members are close enough to the pivot that the triangle inequality links them without any comparison. The
remaining members are compared with all members in size-bounded tiles. Matching pairs are not emitted: each output
row connects ``node`` to ``root`` and, if this is the node's home region, adds ``links`` to its link count.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.llm.jaccard.space import SimilarityThreshold
from kithwork.operators.graph.stars import find_component_roots
from kithwork.operators.skew import skew_join

# A tile compares two blocks. Each block holds about this many sets, or fewer if they exceed the typical set size.
SETS_PER_BLOCK = 1024
_TYPICAL_SET_SIZE = 512
_COLUMN_BATCH_SIZE = 2048


def join_cores(core_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    weighted_df = skew_join(core_df, sets_df.select("node", "copies"), "node")
    totals_df = weighted_df.groupBy("pivot").agg(F.sum("copies").alias("total"))
    links_expr = "if(home, total - copies, 0) as links"
    return skew_join(weighted_df, totals_df, "pivot").selectExpr(
        "node", "pivot as root", links_expr
    )


def join_tiles(
    members_df: DataFrame,
    sets_df: DataFrame,
    threshold: SimilarityThreshold,
    in_core: Column,
    block_sets: int,
) -> DataFrame:
    """Compare each region's blocks pairwise. Core blocks are numbered last, and core-to-core pairs are skipped."""
    sizes_df = skew_join(members_df, sets_df.select("node", "size"), "node")
    weight = F.greatest("size", F.lit(_TYPICAL_SET_SIZE))
    num_outer, num_core = (
        F.ceil(F.sum(weight * mask.cast("int")) / (block_sets * _TYPICAL_SET_SIZE))
        for mask in (~in_core, in_core)
    )
    block_counts_df = sizes_df.groupBy("pivot").agg(
        num_outer.alias("outer_blocks"), num_core.alias("core_blocks")
    )
    num_outer = F.col("outer_blocks")
    num_core = F.col("core_blocks")
    node_hash = F.xxhash64("node")
    block_id = F.when(in_core, num_outer + F.pmod(node_hash, num_core)).otherwise(
        F.pmod(node_hash, num_outer)
    )
    paired_block_ids = F.sequence(
        F.lit(0), F.when(in_core, num_outer).otherwise(num_outer + num_core) - 1
    )
    tile_members_df = skew_join(
        members_df, block_counts_df.filter(num_outer > 0), "pivot"
    )
    tile_input_df = skew_join(
        tile_members_df, sets_df.select("node", "copies", "shingles"), "node"
    )
    return (
        tile_input_df.select(
            "*", block_id.alias("block"), F.explode(paired_block_ids).alias("other")
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .groupBy("pivot", "low", "high")
        .applyInArrow(
            lambda tile: _join_tile(tile, threshold), "node long, root long, links long"
        )
    )


class _SparseBlock(NamedTuple):
    """A block as a sparse COO matrix, sorted by column: set ``rows[i]`` contains shingle ``columns[i]``."""

    size: int
    rows: np.ndarray
    columns: np.ndarray

    def dense(self, start_col: int, width: int) -> np.ndarray:
        start, end = np.searchsorted(self.columns, [start_col, start_col + width])
        matrix = np.zeros((self.size, width), np.float32)
        matrix[self.rows[start:end], self.columns[start:end] - start_col] = 1
        return matrix


def _join_tile(tile: pa.Table, threshold: SimilarityThreshold) -> pa.Table:
    node, is_home, copies, block, low, high = (
        tile[name].to_numpy()
        for name in ("node", "home", "copies", "block", "low", "high")
    )
    sizes = pc.list_value_length(tile["shingles"]).to_numpy()
    left_mask = block == low
    right_mask = block == high
    left_indices = np.flatnonzero(left_mask)
    right_indices = np.flatnonzero(right_mask)
    intersections = _count_intersections(
        pc.list_flatten(tile["shingles"]).to_numpy(), sizes, left_mask, right_mask
    )
    adjacency = threshold.links(
        intersections, sizes[left_indices, None] + sizes[right_indices] - intersections
    )
    rows, columns = np.nonzero(
        np.triu(adjacency, 1) if low[0] == high[0] else adjacency
    )
    src = left_indices[rows]
    dst = right_indices[columns]

    links = np.bincount(src, copies[dst], len(node)) + np.bincount(
        dst, copies[src], len(node)
    )
    root = find_component_roots(len(node), src, dst)
    return pa.table(
        {"node": node, "root": node[root], "links": links.astype(np.int64) * is_home}
    ).filter(links > 0)


def _count_intersections(
    shingles: np.ndarray,
    sizes: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
) -> np.ndarray:
    """Count the shingles shared by each left/right pair of distinct sets, using matrix multiplication."""
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_boundary = np.concatenate([[True], np.diff(shingles[order]) != 0, [True]])
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    set_ids, col_ids = set_ids[is_shared], np.cumsum(is_boundary[:-1][is_shared]) - 1
    left, right = (
        _SparseBlock(
            mask.sum(),
            (np.cumsum(mask) - 1)[set_ids[mask[set_ids]]],
            col_ids[mask[set_ids]],
        )
        for mask in (left_mask, right_mask)
    )
    intersections = np.zeros((left.size, right.size), np.int64)
    num_cols = col_ids.max(initial=-1) + 1
    for start_col in range(0, num_cols, _COLUMN_BATCH_SIZE):
        width = min(_COLUMN_BATCH_SIZE, num_cols - start_col)
        intersections += (
            left.dense(start_col, width) @ right.dense(start_col, width).T
        ).astype(np.int64)
    return intersections

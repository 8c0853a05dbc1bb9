"""Distributed exact top-k search for large sets of queries and vectors.

Vectors and queries are partitioned into blocks of bounded size, with one VA-file per vector block. Blocks are
shuffled in small bundles, and each VA-file bundle is joined to each query bundle exactly once to form a tile. This
balances the work regardless of data skew and never materialises individual query-vector pairs.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.llm.vectors.approximation import ApproximationFile
from kithwork.operators.ranking import top_per_group
from kithwork.workspace import store

# Target rows per block, reduced if the block would exceed BLOCK_COMPONENTS vector components.
BLOCK_ROWS = 8192
BLOCK_COMPONENTS = 1 << 19

# Bundling blocks reduces shuffle volume by this factor. Smaller bundles are used if tasks would otherwise be idle.
_BLOCKS_PER_BUNDLE = 8
_QUERY_BATCH_SIZE = 128
_BLOCK_SCHEMA = "ids binary, component_type string, vectors binary"
_VA_FILE_SCHEMA = f"{_BLOCK_SCHEMA}, marks binary, cells binary"


def to_fixed_point(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``; null if the vector is null or has a null or non-finite value."""
    values = embedding.cast("array<double>")
    all_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_k_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` highest-scoring vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by ascending
    ``vec_id``. With ``skip_own_id``, vectors that share a query's id are excluded from its results.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores are clamped
    to the int64 range. Duplicate vectors are returned as separate results; queries with the same id share one
    ranking. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_index = _index_vectors(queries, block_rows)
    vector_index = _index_vectors(vectors, block_rows)
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bundle_size = min(
        max(1, math.isqrt(query_index.blocks * vector_index.blocks // num_partitions)),
        _BLOCKS_PER_BUNDLE,
    )
    num_query_bundles, num_file_bundles = (
        math.ceil(side.blocks / bundle_size) for side in (query_index, vector_index)
    )

    def replicate_bundles(
        bundles: DataFrame, side: str, other_side: str, num_replicas: int
    ) -> DataFrame:
        other_bundle_id = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))
        )
        return bundles.toDF(f"{side}_no", side).withColumn(
            f"{other_side}_no", other_bundle_id
        )

    file_bundles = _bundle_blocks(
        vector_index, num_file_bundles, _serialize_va_file, _VA_FILE_SCHEMA
    )
    query_bundles = _bundle_blocks(
        query_index, num_query_bundles, _serialize_block, _BLOCK_SCHEMA
    )
    tiles = replicate_bundles(file_bundles, "files", "queries", num_query_bundles).join(
        # Force a sort-merge join: Spark cannot estimate either side's size in advance, so broadcasting is unsafe.
        replicate_bundles(query_bundles, "queries", "files", num_file_bundles).hint(
            "merge"
        ),
        ["files_no", "queries_no"],
    )
    candidates = tiles.mapInArrow(
        partial(_search_tiles, k, skip_own_id), "query_id long, vec_id long, score long"
    )
    top_k = top_per_group(candidates, "query_id", [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


class _IndexedVectors(NamedTuple):
    """A table's valid rows with unique row ids, the number of rows per block, and the number of blocks."""

    rows: DataFrame
    block_rows: int
    blocks: int


def _index_vectors(df: DataFrame, block_rows: int) -> _IndexedVectors:
    rows = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    rows = rows.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    indexed = store(
        rows.withColumn("row", F.monotonically_increasing_id()),
        longest=F.max(F.size("vector")),
    )
    rows_per_block = max(
        1, min(block_rows, BLOCK_COMPONENTS // (indexed.figures["longest"] or 1))
    )
    return _IndexedVectors(
        indexed.rows, rows_per_block, indexed.count // rows_per_block + 1
    )


def _bundle_blocks(
    indexed: _IndexedVectors,
    num_bundles: int,
    serialize: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Return each ``bundle`` with its serialized ``blocks``. Hashing by row id avoids skew from duplicate ids."""
    block_rows = indexed.block_rows

    def pack_bundle(table: pa.Table) -> pa.Table:
        chunks = (
            table.slice(start, block_rows) for start in range(0, len(table), block_rows)
        )
        blocks = [
            serialize(chunk["vec_id"].to_numpy(), _to_matrix(chunk)) for chunk in chunks
        ]
        columns = {name: [block[name] for block in blocks] for name in blocks[0]}
        block_array = pa.ListArray.from_arrays(
            [0, len(blocks)], pa.record_batch(columns).to_struct_array()
        )
        return pa.table({"bundle": table["bundle"][:1], "blocks": block_array})

    bucketed = indexed.rows.select(
        "vec_id",
        "vector",
        F.pmod(F.xxhash64("row"), F.lit(num_bundles)).alias("bundle"),
    )
    return bucketed.groupBy("bundle").applyInArrow(
        pack_bundle, f"bundle long, blocks array<struct<{schema}>>"
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix


def _serialize_block(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """Serialize a block, downcasting components to the smallest signed integer type that fits them all."""
    dtype = np.min_scalar_type(min(int(vectors.min()), ~int(vectors.max())))
    return {
        "ids": ids.tobytes(),
        "component_type": dtype.str,
        "vectors": vectors.astype(dtype).tobytes(),
    }


def _serialize_va_file(ids: np.ndarray, vectors: np.ndarray) -> dict:
    va_file = ApproximationFile.of(ids, vectors)
    return _serialize_block(ids, vectors) | {
        "marks": va_file.marks.tobytes(),
        "cells": va_file.cells.tobytes(),
    }


def _deserialize_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(block["ids"], np.int64)
    return ids, np.frombuffer(block["vectors"], block["component_type"]).astype(
        np.int64
    ).reshape(len(ids), -1)


def _deserialize_va_file(block: dict) -> ApproximationFile:
    ids, vectors = _deserialize_block(block)
    marks = np.frombuffer(block["marks"], np.int64).reshape(-1, vectors.shape[1])
    return ApproximationFile(
        ids,
        vectors,
        marks,
        np.frombuffer(block["cells"], np.uint8).reshape(vectors.shape),
    )


def _search_tiles(
    k: int, skip_own_id: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_blocks, query_blocks in zip(batch["files"], batch["queries"]):
            va_files = [_deserialize_va_file(block.as_py()) for block in file_blocks]
            for query_ids, queries in (
                _deserialize_block(block.as_py()) for block in query_blocks
            ):
                for start in range(0, len(queries), _QUERY_BATCH_SIZE):
                    query_slice = slice(start, start + _QUERY_BATCH_SIZE)
                    yield _search_va_files(
                        va_files,
                        query_ids[query_slice],
                        queries[query_slice],
                        k,
                        skip_own_id,
                    )


def _search_va_files(
    va_files: list[ApproximationFile],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> pa.RecordBatch:
    results = []
    for va_file in va_files:
        results = list(
            va_file.search(
                queries, k, (query_ids[:, None] == va_file.ids) & skip_own_id, results
            )
        )
    ids, scores, _ = zip(*results)
    return pa.record_batch(
        {
            "query_id": np.repeat(query_ids, [len(result_ids) for result_ids in ids]),
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )

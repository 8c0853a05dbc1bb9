"""Prune isolated documents, which provably have no neighbor within the distance threshold.

If a fraction ``s`` of a document's shingles is unique to it, its Jaccard distance to any other is at least ``s``.
When ``s`` exceeds the threshold, the document forms a singleton region with an empty window. This holds for most
of a corpus, and checking it shuffles about four bytes per shingle, packed into a few wide rows.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.folders import Folder
from kithwork.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    slice_batches,
    text_or_empty,
    unpack_binary,
)
from kithwork.llm.jaccard.space import SimilarityThreshold, compute_shingle_hashes
from kithwork.operators.reshape import union_tables
from kithwork.operators.skew import skew_join
from kithwork.workspace import store

# Target bytes of input text per shingle bucket, which bounds the memory needed to count a bucket.
_BUCKET_BYTES = 12 << 20


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: SimilarityThreshold, scratch: Folder
) -> DataFrame:
    """Return each row's ``doc_id`` and set ``size``, plus ``shingles`` and ``fingerprint`` unless it is isolated."""
    # Counts are aggregated by owner and are not valid per row if rows share one, so such rows are never isolated.
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("owner"),
        text_or_empty().alias("text"),
    )
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(num_partitions, text_bytes // _BUCKET_BYTES)
    counts_df = (
        texts_df.select("owner", "text")
        .mapInArrow(
            partial(_partition_shingles, width, buckets),
            "bucket long, keys binary, owners binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda dealt: _count_unshared_shingles(dealt, buckets),
            "bucket long, owners binary, counts binary",
        )
        .groupBy("bucket")
        .applyInArrow(_sum_unshared_counts, "owner long, unshared long")
    )
    unshared_df = (
        union_tables(counts_df, texts_df.select("owner", F.lit(1).alias("rows")))
        .groupBy("owner")
        .agg(F.when(F.sum("rows") == 1, F.sum("unshared")).alias("unshared"))
    )
    joined_df = skew_join(
        texts_df, store(unshared_df, scratch).rows, "owner", "left"
    ).fillna({"unshared": 0})
    schema = "doc_id long, size long, fingerprint binary, shingles array<long>"
    return joined_df.select("doc_id", "unshared", "text").mapInArrow(
        partial(_build_set_batches, width, threshold.reach), schema
    )


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per non-empty bucket, with that bucket's values from each column packed as binary."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    sorted_buckets = buckets[order].astype(np.int64)
    offsets = np.append(
        np.flatnonzero(np.diff(sorted_buckets, prepend=-1)), len(sorted_buckets)
    )
    packed = {
        name: pack_binary(values[order], offsets).cast(pa.binary())
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": sorted_buckets[offsets[:-1]]} | packed)


def _partition_shingles(
    width: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket shingles by the high 32 bits of their hash and key them by the low 32. Collisions only reduce pruning."""
    for batch in slice_batches(batches, 4 << 20):
        shingles, offsets = compute_shingle_hashes(batch["text"], width)
        owners = np.repeat(batch["owner"].to_numpy(), np.diff(offsets))
        # Two occurrences prove a shingle is shared, so keep at most two per batch to limit skew from hot shingles.
        order = np.argsort(shingles)
        keep_mask = np.ones(len(shingles), bool)
        keep_mask[order[2:]] = shingles[order[2:]] != shingles[order[:-2]]
        shingles = shingles[keep_mask]
        yield _pack_by_bucket(
            (shingles >> 32) % buckets,
            keys=shingles.astype(np.uint32),
            owners=owners[keep_mask],
        )


def _concat_packed_column(dealt: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.concatenate(
        [unpack_binary(chunk, dtype)[0] for chunk in dealt[column].chunks]
    )


def _count_unshared_shingles(dealt: pa.Table, buckets: int) -> pa.Table:
    keys = _concat_packed_column(dealt, "keys", np.uint32)
    order = np.argsort(keys)
    is_boundary = np.concatenate([[True], np.diff(keys[order]) != 0, [True]])
    unshared_indices = order[is_boundary[:-1] & is_boundary[1:]]
    owners, counts = np.unique(
        _concat_packed_column(dealt, "owners", np.int64)[unshared_indices],
        return_counts=True,
    )
    owner_hashes = owners.view(np.uint64) * np.uint64(0xD1342543DE82EF95) >> 32
    return pa.table(
        _pack_by_bucket(
            owner_hashes % buckets, owners=owners, counts=counts.astype(np.int32)
        )
    )


def _sum_unshared_counts(dealt: pa.Table) -> pa.Table:
    owners, owner_indices = np.unique(
        _concat_packed_column(dealt, "owners", np.int64), return_inverse=True
    )
    totals = np.bincount(
        owner_indices, _concat_packed_column(dealt, "counts", np.int32)
    )
    return pa.table({"owner": owners, "unshared": totals.astype(np.int64)})


def _build_set_batches(
    width: int, reach: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, offsets = compute_shingle_hashes(batch["text"], width)
        sizes = np.diff(offsets)
        candidate_mask = (sizes > 0) & (batch["unshared"].to_numpy() <= reach * sizes)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:end]) if is_candidate else None
            for start, end, is_candidate in zip(offsets, offsets[1:], candidate_mask)
        ]
        candidate_shingles = shingles[np.repeat(candidate_mask, sizes)].view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "shingles": pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes * candidate_mask), candidate_shingles
                ),
            }
        )

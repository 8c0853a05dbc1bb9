"""Sharded storage for a tokenized corpus. Each shard is one compressed file containing a wavelet matrix.

Shards are single-row Parquet files with the schema ``SHARD_SCHEMA``, so Spark commits them safely on any file system
and any Parquet reader can open them. Each task writes the shards of one ``part``, a range partition of document ids.
``manifest/`` is written last, next to ``shards/``, and records the global token offset of each partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithwork.folders import Folder
from kithwork.llm.batches import (
    pack_binary,
    cache_per_worker,
    slice_batches,
    text_or_empty,
    unpack_binary,
)
from kithwork.llm.tokens.chunks import ChunkCache
from kithwork.llm.tokens.encoding import ID_TYPE, pack_ids
from kithwork.llm.tokens.library import HuggingFaceEncoder
from kithwork.llm.tokens.tokenizer import read_tokenizer_definition
from kithwork.llm.tokens.wavelet import WaveletMatrix
from kithwork.workspace import releasing_shuffles, create_small_df

# Building or decoding a shard takes about 30 bytes of memory per token.
SHARD_TOKENS = 1 << 21

# ``part_offset`` is the shard's token offset within its partition. ``doc_offsets`` has one more entry than ``doc_ids``.
SHARD_SCHEMA = """
    part int, part_offset long, n_tokens long, alphabet binary, planes array<binary>,
    doc_ids array<long>, doc_offsets array<long>
"""
_MANIFEST_SCHEMA = "part int, part_start long, part_end long"


class Shard(NamedTuple):
    """A deserialized shard. Document ``doc_ids[i]`` occupies the positions ``[offsets[i], offsets[i + 1])``."""

    matrix: WaveletMatrix
    doc_ids: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> Shard:
        """Deserialize a shard from the single row of its Parquet file."""
        alphabet = np.frombuffer(row["alphabet"][0].as_py(), ID_TYPE)
        matrix = WaveletMatrix(
            row["n_tokens"][0].as_py(), alphabet, row["planes"][0].as_py()
        )
        return cls(
            matrix, row["doc_ids"][0].values, row["doc_offsets"][0].values.to_numpy()
        )

    def locate(self, positions: np.ndarray) -> dict:
        """Map each position to the ``doc_id`` that contains it and its ``offset`` within that document."""
        doc_indices = np.searchsorted(self.offsets, positions, side="right") - 1
        return {
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.offsets[doc_indices],
        }


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Encode each full ``text`` with ``tokenizers``, append ``end_id``, and write shards sorted by ``doc_id``.

    ``path`` must not already exist. Documents are never split, so a shard has at most ``shard_tokens`` tokens
    unless a single document is longer. Null or empty text is stored as just ``end_id``. Null ids sort first, and
    rows with duplicate ids are all kept, in deterministic order. Empty input produces a corpus with no shards.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    output_dir = Folder(spark, path).require_new()
    encoder = cache_per_worker(
        spark, _build_cached_encoder, read_tokenizer_definition(tokenizer)
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    build_fn = partial(
        _build_shards,
        encoder,
        end_id,
        shard_tokens,
        to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA)),
    )
    shards_path = (output_dir / "shards").path
    with releasing_shuffles(spark):
        sorted_df.mapInArrow(build_fn, SHARD_SCHEMA).write.options(
            compression="zstd", maxRecordsPerFile=1
        ).parquet(shards_path)
    # There is at most one ``part`` per shuffle partition, so the sizes are safe to collect and later broadcast.
    part_sizes = dict(
        sorted(
            spark.read.schema(SHARD_SCHEMA)
            .parquet(shards_path)
            .groupBy("part")
            .sum("n_tokens")
            .collect()
        )
    )
    manifest_rows = (
        (part, end - part_sizes[part], end)
        for part, end in zip(part_sizes, accumulate(part_sizes.values()))
    )
    create_small_df(spark, manifest_rows, _MANIFEST_SCHEMA).coalesce(1).write.parquet(
        (output_dir / "manifest").path
    )
    return TokenShards(spark, path)


def _build_cached_encoder(definition: str) -> ChunkCache:
    return ChunkCache(HuggingFaceEncoder(definition))


def _build_shards(
    encoder: Callable[[], ChunkCache],
    end_id: int,
    size: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    end_token, separator = (
        pa.scalar(value, pa.large_binary()) for value in (pack_ids([end_id]), b"")
    )
    encoded_batches = (
        pa.table(
            [
                batch["doc_id"],
                pc.binary_join_element_wise(
                    encoder()(batch["text"]), end_token, separator
                ),
            ],
            ["id", "ids"],
        )
        for batch in slice_batches(batches)
    )
    part_offset = 0
    for docs in _group_into_shards(encoded_batches, size):
        tokens, offsets = unpack_binary(docs["ids"].combine_chunks(), ID_TYPE)
        matrix = WaveletMatrix.of(tokens)
        fields = [
            TaskContext.get().partitionId(),
            part_offset,
            matrix.size,
            matrix.alphabet.tobytes(),
            [plane.packed for plane in matrix.planes],
            docs["id"].to_pylist(),
            offsets,
        ]
        yield pa.record_batch([[field] for field in fields], schema=schema)
        part_offset += matrix.size


def _group_into_shards(
    encoded_batches: Iterable[pa.Table], size: int
) -> Iterator[pa.Table]:
    """Greedily pack documents into groups of up to ``size`` tokens. Every group has at least one document."""
    buffer = None
    for docs in encoded_batches:
        buffer = docs if buffer is None else pa.concat_tables([buffer, docs])
        while len(buffer):
            cumulative_tokens = (
                np.cumsum(pc.binary_length(buffer["ids"]).to_numpy())
                // ID_TYPE.itemsize
            )
            if cumulative_tokens[-1] < size:
                break
            num_docs = max(1, np.searchsorted(cumulative_tokens, size, side="right"))
            yield buffer.slice(0, num_docs)
            buffer = buffer.slice(num_docs)
    if buffer:
        yield buffer


class TokenShards:
    """Reader for the output of ``write_token_shards``. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, path: str):
        corpus_dir = Folder(spark, path)
        self._manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            (corpus_dir / "manifest").path
        )
        shards_df = spark.read.schema(SHARD_SCHEMA).parquet(
            (corpus_dir / "shards").path
        )
        shard_start = F.col("part_start") + F.col("part_offset")
        self._files = shards_df.join(F.broadcast(self._manifest), "part").withColumn(
            "start", shard_start
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position and ``ids``, including the trailing end id."""

        def read_documents(shard: Shard, start: int) -> dict:
            ids = pack_binary(shard.matrix.tokens(), shard.offsets)
            return {
                "doc_id": shard.doc_ids,
                "start": start + shard.offsets[:-1],
                "ids": ids,
            }

        return _map_shards(
            self._files, read_documents, "doc_id long, start long, ids binary"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in ``[start, end)``. Only overlapping shards are decoded."""

        def read_range(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, shard.matrix.size)
            )
            return {
                "position": shard_start + positions,
                "token_id": shard.matrix.access(positions),
            } | shard.locate(positions)

        parts_df = self._manifest.where(
            (F.col("part_start") < end) & (F.col("part_end") > start)
        )
        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        shards_df = self._files.where(
            F.col("part").between(*parts_df.agg(F.min("part"), F.max("part")).first())
            & overlaps
        )
        return _map_shards(
            shards_df,
            read_range,
            "position long, token_id long, doc_id long, offset long",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the corpus-wide ``count`` of each ``token_id``, using only rank queries.

        A corpus with no shards returns no rows.
        """
        unique_ids = sorted(set(token_ids))

        def count_in_shard(shard: Shard, _: int) -> dict:
            return {
                "token_id": unique_ids,
                "count": [shard.matrix.count(token_id) for token_id in unique_ids],
            }

        shard_counts_df = _map_shards(
            self._files, count_in_shard, "token_id long, count long"
        )
        return shard_counts_df.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its ``offset`` within that document."""

        def find_occurrences(shard: Shard, start: int) -> dict:
            positions = shard.matrix.occurrences(token_id)
            return {"position": start + positions} | shard.locate(positions)

        return _map_shards(
            self._files, find_occurrences, "position long, doc_id long, offset long"
        )


def _map_shards(
    shards_df: DataFrame, shard_fn: Callable[[Shard, int], dict], schema: str
) -> DataFrame:
    """Call ``shard_fn`` with each deserialized shard and its start position, and return the resulting columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, start in enumerate(batch["start"].to_pylist()):
                yield pa.record_batch(
                    shard_fn(Shard.of(batch.slice(row_index, 1)), start),
                    schema=arrow_schema,
                )

    return shards_df.mapInArrow(map_partition, schema)

"""Chunk-level caching, so that each distinct chunk of text is tokenized once.

Text is split into chunks wherever whitespace or punctuation follows a word. No supported tokenizer merges across
these boundaries, so the result for a text is the concatenation of its chunk results, most of which are cache hits.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithwork.llm.batches import concat_segments, pack_binary, unpack_binary

# These two limits bound the cache memory per worker. A typical word takes about 50 bytes.
MAX_CACHED_CHUNKS = 900_000
MAX_CACHED_CHUNK_LENGTH = 32
_CACHE_SCHEMA = pa.schema([("chunk", pa.large_string()), ("result", pa.large_binary())])
_BYTE_WEIGHTS = np.random.default_rng(0).integers(
    1 << 64, size=4 * MAX_CACHED_CHUNK_LENGTH, dtype=np.uint64
)

# Punctuation that starts a new chunk when it follows an ASCII letter.
PUNCTUATION = "!#$%&*,.:;?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(PUNCTUATION.encode()))

# Leading UTF-8 bytes of the two-byte and three-byte (non-ASCII) whitespace characters.
_TWO_BYTE_LEAD = 0xC2
_THREE_BYTE_LEADS = [0xE19A, 0xE280, 0xE281, 0xE380]


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks. Return the flattened chunks in order and each text's offset into them."""
    data, offsets = unpack_binary(texts)
    is_whitespace = (data == 0x20) | (data == 0x0A) | (data == 0x0D) | (data == 0x09)
    boundaries = np.flatnonzero(is_whitespace[1:] & (data[:-1] > 0x20)) + 1
    second_last, third_last = (
        data.take(boundaries - lag, mode="clip").astype(np.uint16) for lag in (2, 3)
    )
    may_follow_whitespace = (second_last == _TWO_BYTE_LEAD) | np.isin(
        third_last << 8 | second_last, _THREE_BYTE_LEADS
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = _IS_PUNCTUATION.take(data[1:]) & (
        (data[:-1] | 0x20) - ord("a") < 26
    )
    is_start[boundaries[~may_follow_whitespace]] = is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return pack_binary(data, starts).view(pa.large_string()), np.searchsorted(
        starts, offsets
    )


def _hashes(chunks: pa.Array) -> np.ndarray:
    """Hash each chunk as a weighted sum of its bytes. Chunks must be non-empty."""
    data, offsets = unpack_binary(chunks)
    byte_positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.add.reduceat(
        _BYTE_WEIGHTS.take(byte_positions, mode="clip") * data, offsets[:-1]
    )


class ChunkCache:
    """Apply ``compute`` to texts chunk by chunk, caching the results.

    ``compute`` takes a sorted list of chunks and returns the bytes for each. The cache is stored in Arrow columns,
    so only cache misses are converted to Python objects. Chunks are looked up by hash and then compared in full, so
    a hash collision causes a recomputation but never a wrong result.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable[bytes]],
        capacity: int = MAX_CACHED_CHUNKS,
    ):
        self._compute = compute
        self._capacity = capacity
        self._known = _CACHE_SCHEMA.empty_table()
        # Lookup index: the hashes of the cached chunks in ascending order, and the table row of each.
        self._hashes = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks, offsets = split_chunks(texts)
        dict_encoded = pc.dictionary_encode(chunks)
        return concat_segments(
            self._results(dict_encoded.dictionary).take(dict_encoded.indices), offsets
        )

    def _results(self, chunks: pa.Array) -> pa.Array:
        hashes = _hashes(chunks)
        hits, cached_results = self._recall(chunks, hashes)
        misses = np.delete(np.arange(len(chunks)), hits)
        misses = misses[pc.sort_indices(chunks.take(misses)).to_numpy()]
        new_chunks = chunks.take(misses)
        new_results = pa.array(
            self._compute(new_chunks.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        self._remember(
            pa.table([new_chunks, new_results], schema=_CACHE_SCHEMA), hashes[misses]
        )
        order = np.empty(len(chunks), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(chunks))
        return pa.concat_arrays([*cached_results.chunks, new_results]).take(order)

    def _recall(
        self, chunks: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, pa.ChunkedArray]:
        """Look up chunks in the cache. Return the indices of the hits and their cached results."""
        indices = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[indices])
        in_bounds = np.flatnonzero(slots < len(self._hashes))
        hash_matches = in_bounds[
            self._hashes[slots[in_bounds]] == hashes[indices[in_bounds]]
        ]
        indices = indices[hash_matches]
        candidates = self._known.take(self._rows[slots[hash_matches]])
        is_hit = pc.equal(candidates["chunk"], chunks.take(indices))
        return indices[is_hit.to_numpy()], candidates["result"].filter(is_hit)

    def _remember(self, new_entries: pa.Table, hashes: np.ndarray) -> None:
        cacheable = np.flatnonzero(
            pc.utf8_length(new_entries["chunk"]).to_numpy() <= MAX_CACHED_CHUNK_LENGTH
        )
        cacheable = cacheable[np.argsort(hashes[cacheable])]
        slots = np.searchsorted(self._hashes, hashes[cacheable])
        rows = np.insert(
            self._rows, slots, len(self._known) + np.arange(len(cacheable))
        )
        hashes = np.insert(self._hashes, slots, hashes[cacheable])
        cache = pa.concat_tables([self._known, new_entries.take(cacheable)])
        if len(cache) > self._capacity:
            # Evict the newest entries, since frequent chunks tend to appear early.
            cache = cache.slice(0, self._capacity * 7 // 8)
            hashes = hashes[rows < len(cache)]
            rows = rows[rows < len(cache)]
        self._known, self._hashes, self._rows = cache.combine_chunks(), hashes, rows

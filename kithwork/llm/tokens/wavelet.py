"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): access and search tokens without decoding them all.

Plane ``l`` holds the ``l``-th most significant bit of every symbol. Between planes, symbols are stably partitioned
by that bit, so rank (counting bits) maps a position to the next plane and select (finding the n-th bit) maps it back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from kithwork.llm.batches import lengths_to_offsets

_BLOCK_BITS = 512
_QUERY_BATCH_SIZE = 16_384
# Small enough for a batch's positions to fit in the CPU cache; those of a whole shard would not.
_SORT_BATCH_SIZE = 32_768


class BitPlane:
    """Bit vector supporting rank and select. The only overhead is one cumulative count per 512-bit block."""

    def __init__(self, packed: bytes):
        self.packed = packed
        block_bytes = _BLOCK_BITS // 8
        padded = packed.ljust((len(packed) // block_bytes + 1) * block_bytes, b"\0")
        self._blocks = np.frombuffer(padded, "<u8").reshape(-1, _BLOCK_BITS // 64)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1)
        )

    def bits(self, size: int) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=size, bitorder="little"
        ).view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx, bit_offset = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = np.clip(
            bit_offset[:, None] - np.arange(0, _BLOCK_BITS, 64), 0, 64
        ).astype(np.uint64)
        word_popcounts = np.bitwise_count(self._blocks[block_idx] << (64 - prefix_bits))
        return self._ones_before[block_idx] + word_popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * _BLOCK_BITS - self._ones_before
        )
        block_idx = np.searchsorted(block_ranks, ranks, side="right") - 1
        matches = (
            np.unpackbits(
                self._blocks[block_idx].view(np.uint8), axis=1, bitorder="little"
            )
            == bit
        )
        exceeds_rank = (
            np.cumsum(matches, axis=1, dtype=np.int16)
            > (ranks - block_ranks[block_idx])[:, None]
        )
        return block_idx * _BLOCK_BITS + exceeds_rank.argmax(axis=1)


def _stable_partition_steps(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (source slice, positions in it, target slice) per batch and bit value to stably partition by ``bits``."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _SORT_BATCH_SIZE):
        source = slice(start, start + _SORT_BATCH_SIZE)
        for bit, mask in enumerate([~bits[source], bits[source]]):
            (positions,) = mask.nonzero()
            yield source, positions, slice(
                write_offsets[bit], write_offsets[bit] + len(positions)
            )
            write_offsets[bit] += len(positions)


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return np.array_split(values, len(values) // _QUERY_BATCH_SIZE + 1)


class WaveletMatrix:
    """A sequence of ``size`` tokens, each encoded as a symbol: its index in ``alphabet``.

    ``alphabet`` lists the distinct tokens by descending frequency. This needs fewer planes than raw token ids
    and keeps the top planes sparse, so they compress well.
    """

    def __init__(self, size: int, alphabet: np.ndarray, planes: list[bytes]):
        self.size = size
        self.alphabet = alphabet
        self.planes = [BitPlane(packed) for packed in planes]
        self._zeros = [
            size - int(plane.rank(np.array([size]))[0]) for plane in self.planes
        ]

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = token_to_symbol[tokens], []
        buffer = np.empty_like(symbols)
        for shift in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            bits = symbols & (1 << shift) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            for source, positions, target in _stable_partition_steps(bits):
                symbols[source].take(positions, out=buffer[target], mode="clip")
            symbols, buffer = buffer, symbols
        return cls(len(tokens), alphabet.astype(tokens.dtype), planes)

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable partitions from the last plane to the first."""
        symbols = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        buffer = np.empty_like(symbols)
        for shift, (plane, num_zeros) in enumerate(
            zip(reversed(self.planes), reversed(self._zeros))
        ):
            symbols[num_zeros:] |= 1 << shift
            for source, positions, target in _stable_partition_steps(
                plane.bits(self.size)
            ):
                buffer[source][positions] = symbols[target]
            symbols, buffer = buffer, symbols
        return self.alphabet[symbols]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position, using one rank query per plane."""
        return np.concatenate(
            [self._access(batch) for batch in _split_into_batches(positions)]
        )

    def _access(self, positions: np.ndarray) -> np.ndarray:
        symbols = np.zeros(len(positions), np.int64)
        for plane, num_zeros in zip(self.planes, self._zeros):
            bits = plane.bits_at(positions)
            ranks = plane.rank(positions)
            symbols = symbols << 1 | bits
            positions = np.where(bits, num_zeros + ranks, positions - ranks)
        return self.alphabet[symbols]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, end)``, using two rank queries per plane."""
        _, range_start, range_end = self._descend(
            token, start, self.size if end is None else end
        )
        return int(range_end - range_start)

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order, using one select query per plane."""
        symbol_bits, range_start, range_end = self._descend(token, 0, self.size)
        batches = _split_into_batches(np.arange(range_start, range_end))
        for plane, num_zeros, bit in reversed(
            list(zip(self.planes, self._zeros, symbol_bits))
        ):
            batches = [plane.select(bit, batch - num_zeros * bit) for batch in batches]
        return np.concatenate(batches)

    def _descend(self, token: int, start: int, end: int) -> tuple[list[int], int, int]:
        """Return the bits of the token's symbol and the half-open range of its occurrences after the last plane."""
        matches = np.flatnonzero(self.alphabet == token)
        if not len(matches):
            return [], 0, 0
        symbol_bits = [
            int(matches[0]) >> shift & 1 for shift in reversed(range(len(self.planes)))
        ]
        bounds = np.array([start, end])
        for plane, num_zeros, bit in zip(self.planes, self._zeros, symbol_bits):
            bounds = (
                num_zeros + plane.rank(bounds) if bit else bounds - plane.rank(bounds)
            )
        return symbol_bits, *bounds

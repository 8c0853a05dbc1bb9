"""The Jaccard metric space: documents as sets of word shingles, with distance 1 - intersection / union."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kithwork.llm.batches import lengths_to_offsets
from kithwork.llm.words import split_words

# Distances are doubles. Every bound is widened by this tolerance, so rounding can only cause extra comparisons.
DISTANCE_EPSILON = 1e-9

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityThreshold:
    """The minimum Jaccard similarity for two sets to match, stored as a fraction so that ties are decided exactly."""

    similarity: Fraction

    @property
    def reach(self) -> float:
        """Upper bound on the distance between two matching sets."""
        return float(1 - self.similarity) + DISTANCE_EPSILON

    @property
    def sure_reach(self) -> float:
        """Distance within which two sets are guaranteed to match."""
        return float(1 - self.similarity) - DISTANCE_EPSILON

    def links(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.similarity.denominator
            >= union * self.similarity.numerator
        )


def compute_shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in one flat array, plus the per-text offsets.

    A-Z are lower-cased. A text with fewer than ``shingle_size`` words has one shingle; a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_counts = np.diff(words.offsets)

    # Zero-pad each text so that sliding windows never cross into the next one and short texts fill a whole window.
    padding_offsets = np.arange(len(texts) + 1) * (shingle_size - 1)
    padded = np.zeros(len(words.codes) + padding_offsets[-1] + shingle_size, np.uint64)
    padded[
        np.arange(len(words.codes)) + np.repeat(padding_offsets[:-1], word_counts)
    ] = word_hashes[words.codes]
    window_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for position in range(shingle_size):
        window_hashes += padded[position : position - shingle_size]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> 32

    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    offsets = lengths_to_offsets(shingle_counts)
    shingles = window_hashes[
        np.arange(offsets[-1])
        + np.repeat((words.offsets + padding_offsets - offsets)[:-1], shingle_counts)
    ]
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )

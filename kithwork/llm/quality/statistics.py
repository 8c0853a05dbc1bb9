"""Compute exact word, line and character counts for each document."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kithwork.llm.batches import (
    map_column_in_arrow,
    lengths_to_offsets,
    sum_segments,
    text_or_empty,
    unpack_binary,
)
from kithwork.llm.words import split_words

SYMBOLS = b"#*$%&|<>"
# N-gram size. Must be a power of two because n-grams are encoded by repeatedly doubling their length.
WINDOW_WORDS = 8

COUNT_COLUMNS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words inside windows of WINDOW_WORDS that occur twice or more, the first time included",
    "n_lines": "lines that have a word",
    "n_distinct_words": "different words",
    "n_upper_words": "words whose letters are all capitals",
    "n_letterless_words": "words without a letter",
    "n_sentence_ends": "words that end in a full stop, a question mark or an exclamation mark",
}


def compute_text_statistics(docs_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and the ``COUNT_COLUMNS`` of each full ``text``. All counts are 0 for null text."""
    return map_column_in_arrow(
        docs_df,
        passthrough_cols,
        text_or_empty(),
        count_all,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )


def count_all(texts: pa.Array) -> list[np.ndarray]:
    """Return one array of counts for each entry in ``COUNT_COLUMNS``, in the same order."""
    vocabulary, codes, offsets = split_words(texts)
    vocab_bytes, vocab_offsets = unpack_binary(vocabulary)
    word_stats = {
        "word_chars": pc.utf8_length(vocabulary),
        "n_symbols": sum_segments(np.isin(vocab_bytes, list(SYMBOLS)), vocab_offsets),
        "n_upper_words": pc.utf8_is_upper(vocabulary),
        "n_letterless_words": pc.invert(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_sentence_ends": np.isin(vocab_bytes[vocab_offsets[1:] - 1], list(b".?!")),
    }
    counts = {
        name: sum_segments(np.asarray(values)[codes], offsets)
        for name, values in word_stats.items()
    }
    counts["n_words"] = np.diff(offsets)
    local_codes, counts["n_distinct_words"] = _factorize_per_text(codes, offsets)
    counts["n_repeat_words"] = sum_segments(_repeated_window_mask(local_codes), offsets)
    counts["n_lines"], n_distinct_lines = _count_lines(texts)
    counts["n_dup_lines"] = counts["n_lines"] - n_distinct_lines
    return [counts[name] for name in COUNT_COLUMNS]


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a zero-based code in order of first appearance."""
    return pc.dictionary_encode(
        pa.array(first.astype(np.int64) << 32 | second)
    ).indices.to_numpy()


def _factorize_per_text(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Re-encode ``codes`` so that no two texts share a code. Return the new codes and each text's distinct count."""
    local_codes = _factorize_pairs(
        np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), codes
    )
    cumulative_distinct = np.append(0, np.maximum.accumulate(local_codes) + 1)
    return local_codes, np.diff(cumulative_distinct[offsets])


def _repeated_window_mask(local_codes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words that belong to a repeated n-gram.

    An n-gram that crosses a text boundary contains codes from both texts, so it can never repeat.
    """
    ngram_codes, ngram_size = local_codes, 1
    while ngram_size < WINDOW_WORDS:
        ngram_codes = _factorize_pairs(
            ngram_codes[:-ngram_size], ngram_codes[ngram_size:]
        )
        ngram_size = 2 * ngram_size
    is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
    mask = np.zeros(len(local_codes), bool)
    for offset in range(WINDOW_WORDS):
        mask[offset : offset + len(is_repeated)] |= is_repeated
    return mask


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct number of non-blank lines in each text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = np.asarray(pc.not_equal(pc.ascii_ltrim_whitespace(lines), ""))
    counts = sum_segments(has_word, lines_per_text.offsets.to_numpy())
    codes = pc.dictionary_encode(lines).indices.to_numpy()[has_word]
    return counts, _factorize_per_text(codes, lengths_to_offsets(counts))[1]

"""Exact token counts for every prefix of a text, and token budget queries based on them.

Entry ``i`` of a text's prefix count table is the number of tokens in its first ``i`` characters when encoded on
their own. The table follows the recurrence ``count[i] = count[i - length of the last token] + 1``, so building it
costs about as much as encoding the text once. Counts are not monotonic: "hel" may need more tokens than "hello".
"""

import re
from array import array
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.llm.batches import (
    map_column_in_arrow,
    cache_per_worker,
    text_or_empty,
    unpack_binary,
)
from kithwork.llm.tokens.chunks import ChunkCache
from kithwork.llm.tokens.tokenizer import (
    BytePairTokenizer,
    to_byte_string,
    read_tokenizer_definition,
)

# Matches where a prefix is pre-tokenized differently from the full text: a truncated contraction splits into two
# pieces, and a whitespace run keeps its last character when nothing follows it.
_UNSTABLE_SPLIT_PATTERN = re.compile(r"'(?:[rv](?=e)|l(?=l))|[^\S\x1c-\x1f]{2,}")


class PrefixCounter:
    """Build prefix count tables. Each private method maps the counts back through one tokenizer stage."""

    def __init__(self, definition: str):
        self._tokenizer = BytePairTokenizer(definition)
        self._steps = ChunkCache(
            lambda chunks: [self._chunk_steps(chunk) for chunk in chunks]
        )

    def tables(self, texts: pa.Array) -> list[np.ndarray]:
        deltas, offsets = unpack_binary(self._steps(texts), np.int32)
        return [
            np.cumsum(np.append(0, deltas[start:end]), dtype=np.int32)
            for start, end in zip(offsets, offsets[1:])
        ]

    def _chunk_steps(self, chunk: str) -> bytes:
        """Return the token count delta for each character. A truncated added token counts as plain text."""
        *parts, tail = self._tokenizer.split_added(chunk)
        deltas = array("i")
        for plain_text, added_token in zip(parts[::2], parts[1::2]):
            counts = self._ordinary_counts(plain_text + added_token[:-1])
            counts.append(counts[len(plain_text)] + 1)
            deltas.extend(map(sub, counts[1:], counts))
        counts = self._ordinary_counts(tail)
        deltas.extend(map(sub, counts[1:], counts))
        return deltas.tobytes()

    def _ordinary_counts(self, text: str) -> list[int]:
        normalized = self._tokenizer.normalize(text)
        counts = self._normal_counts(normalized)
        if len(normalized) == len(text) and (
            text.isascii() or normalized == text or normalized == text.lower()
        ):
            return counts
        return [counts[end] for end in self._normal_lengths(text, normalized)]

    def _normal_lengths(self, text: str, normalized: str) -> list[int]:
        """Map each prefix of ``text`` to its length in ``normalized`` by normalizing a sliding window."""
        normalize = self._tokenizer.normalize
        lengths = [0]
        window_start = 0
        normalized_start = 0
        for end in range(1, len(text) + 1):
            normalized_window = normalize(text[window_start:end])
            if normalized.startswith(normalized_window, normalized_start):
                window_start = len(lengths) - 1
                lengths += [normalized_start + len(normalized_window)] * (
                    end - window_start
                )
                normalized_start = lengths[-1] - len(normalize(text[window_start:end]))
        return lengths[: len(text)] + [len(normalized)] * max(
            1, len(text) + 1 - len(lengths)
        )

    def _normal_counts(self, normalized: str) -> list[int]:
        counts, base_count_by_start = [0], {}
        for piece, (start, _) in self._tokenizer.pieces(normalized):
            base_count = base_count_by_start[start] = counts[-1]
            counts += [base_count] * (start + 1 - len(counts))
            counts += [base_count + count for count in self._piece_counts(piece)]
        counts += [counts[-1]] * (len(normalized) + 1 - len(counts))
        for match in _UNSTABLE_SPLIT_PATTERN.finditer(normalized):
            if match.start() in base_count_by_start and match.end() < len(normalized):
                counts[match.end()] = (
                    base_count_by_start[match.start()]
                    + self._normal_counts(match[0])[-1]
                )
        return counts

    def _piece_counts(self, piece: str) -> list[int]:
        """Return the token count after each character of a pre-tokenized piece."""
        word = to_byte_string(piece)
        counts = self._tokenizer.vocabulary.prefix_counts(word)[1:]
        if len(word) == len(piece):
            return counts
        return [
            count
            for count, next_byte in zip(counts, word[1:] + " ")
            if not "\x80" <= next_byte < "\xc0"
        ]


def prefix_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id`` and ``prefix_counts``, the token count of every prefix of ``text``, for each row.

    The result can be stored and later queried with ``tokens_in_prefix`` and ``longest_prefix_within``, which need
    neither the text nor the tokenizer. If the tokenizer composes a letter with its combining marks, a prefix that
    ends inside that sequence is counted as if it included all of it, so it is never the longest prefix that fits.
    Null or empty text yields ``[0]``. Each input row produces one output row, and other columns are ignored.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, PrefixCounter, read_tokenizer_definition(tokenizer)
    )
    return map_column_in_arrow(
        docs,
        ["doc_id"],
        text_or_empty(),
        lambda texts: [get_counter().tables(texts)],
        "prefix_counts array<int>",
    )


def tokens_in_prefix(prefix_counts: Column, num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters, or of the whole text if it is shorter."""
    return F.get(
        prefix_counts, F.least(F.lit(num_chars), F.size(prefix_counts) - 1).cast("int")
    )


def longest_prefix_within(prefix_counts: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within ``budget`` tokens, or null if ``budget`` is negative."""
    return F.array_max(
        F.transform(
            prefix_counts, lambda count, length: F.when(count <= budget, length)
        )
    )


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fit_chars`` for each row.

    ``fit_chars`` is the length of the longest prefix with at most ``limit`` tokens. This computes the same tables
    as ``prefix_token_counts`` but keeps them local to the task. Null or empty text has zero tokens. Each input row
    produces one output row, and other columns are ignored.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    get_counter = cache_per_worker(
        docs.sparkSession, PrefixCounter, read_tokenizer_definition(tokenizer)
    )

    def count_batch(texts: pa.Array) -> list:
        tables = get_counter().tables(texts)
        totals = np.array([table[-1] for table in tables])
        fit_chars = [np.flatnonzero(table <= limit)[-1] for table in tables]
        return [pc.binary_length(texts), totals, totals > limit, fit_chars]

    schema = "n_bytes long, n_tokens long, over_limit boolean, fit_chars long"
    return map_column_in_arrow(docs, ["doc_id"], text_or_empty(), count_batch, schema)

"""Find all license notices and SPDX tags in a single Aho-Corasick pass over the words of each document."""

import re
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.llm.batches import map_column_in_arrow, cache_per_worker, text_or_empty
from kithwork.llm.licenses.catalogue import (
    HINT,
    NOTICES,
    TAG,
    SPDX_TAG_PHRASE,
    UNKNOWN,
    USAGE_CATEGORIES,
    LicenseNotice,
    get_usage_category,
)
from kithwork.llm.licenses.expressions import parse_expression

UNREADABLE_TAG = "unreadable-tag"

# Lower-cases A-Z and maps non-alphanumeric ASCII to spaces. Non-ASCII bytes are treated as word characters.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_TAG_SEPARATOR_PATTERN = re.compile(r"""["']?[ \t]*[:=]?[ \t]*["']?""")
_FINDING_SCHEMA = (
    "struct<word: long, phrase: string, label: string, confidence: double>"
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``findings``, ``usage``, ``labels`` and ``score``, without a shuffle.

    A finding has a zero-based start index ``word``, a ``phrase``, a ``label`` and a ``confidence``. All matches are
    reported, including overlapping ones. An SPDX tag yields one finding per license in its expression. ``labels``
    are distinct and sorted, and ``score`` is the highest confidence, or 0 if there are no findings.

    ``usage`` is the most restrictive category among the tags and notices, or null if there are no findings. A notice
    inside a tag's expression is not counted again, and a hint is used only if there is no other evidence.

    A null or empty text has no words and no findings. Each input row yields one output row; other columns are ignored.
    """
    get_scanner = cache_per_worker(
        docs.sparkSession, LicenseScanner, [tuple(notice) for notice in notices]
    )
    schema = f"n_words long, findings array<{_FINDING_SCHEMA}>, usage string"

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return list(
            zip(*map(get_scanner().scan, texts.cast(pa.large_binary()).to_pylist()))
        )

    findings = F.col("findings")
    score = F.coalesce(F.array_max(findings["confidence"]), F.lit(0.0))
    scanned = map_column_in_arrow(docs, ["doc_id"], text_or_empty(), scan_batch, schema)
    return scanned.withColumns({"labels": distinct_labels(findings), "score": score})


def distinct_labels(findings: Column) -> Column:
    return F.sort_array(F.array_distinct(findings["label"]))


class LicenseScanner:
    def __init__(self, notices: Sequence[tuple[str, str, float]]):
        self._automaton = ahocorasick.Automaton()
        for notice in [*notices, (SPDX_TAG_PHRASE, UNREADABLE_TAG, TAG)]:
            self._automaton.add_word(_normalize_words(notice[0].encode())[0], notice)
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple], str | None]:
        """Return the word count, sorted findings and usage category of a UTF-8 text."""
        normalized, word_ends = _normalize_words(text)
        findings = []
        tags = []
        previous_end = 0
        words_seen = 0
        for end, (phrase, label, confidence) in self._automaton.iter(normalized):
            words_seen = words_seen + normalized.count(" ", previous_end, end)
            previous_end = end
            start_word = words_seen - phrase.count(" ") - 1
            if phrase == SPDX_TAG_PHRASE:
                tags.append((start_word, word_ends[words_seen - 1]))
            else:
                findings.append((start_word, phrase, label, confidence))
        if not findings and not tags:
            return len(word_ends), [], None

        tag_findings, usages, in_tag = _parse_spdx_tags(
            text.decode("latin-1"), tags, word_ends
        )
        notice_usages = [
            (confidence, get_usage_category(label))
            for word_index, _, label, confidence in findings
            if not in_tag[word_index]
        ]
        usages += [usage for confidence, usage in notice_usages if confidence > HINT]
        return (
            len(word_ends),
            sorted(findings + tag_findings),
            USAGE_CATEGORIES[min(usages or [usage for _, usage in notice_usages])],
        )


def _normalize_words(text: bytes) -> tuple[str, np.ndarray]:
    """Return the lower-cased words separated and surrounded by single spaces, and their end offsets in ``text``."""
    translated = np.frombuffer(
        b" " + text.translate(_WORD_TRANSLATION_TABLE) + b" ", np.uint8
    )
    in_word = translated != 0x20
    normalized = " " + translated[1:][in_word[1:] | in_word[:-1]].tobytes().decode(
        "latin-1"
    )
    return normalized, np.flatnonzero(in_word[:-1] > in_word[1:])


def _parse_spdx_tags(
    text: str, tags: list[tuple[int, int]], word_ends: np.ndarray
) -> tuple[list, list[int], np.ndarray]:
    """Parse tags given as (start word, end byte offset) into findings, usages and a mask of the words they cover."""
    findings = []
    usages = []
    in_tag = np.zeros(len(word_ends), bool)
    for start_word, end_offset in tags:
        expression = parse_expression(
            text, _TAG_SEPARATOR_PATTERN.match(text, end_offset).end()
        )
        if expression is None:
            findings.append((start_word, SPDX_TAG_PHRASE, UNREADABLE_TAG, HINT))
            usages.append(UNKNOWN)
        else:
            findings += [
                (start_word, SPDX_TAG_PHRASE, label, TAG)
                for label in set(expression.labels)
            ]
            usages.append(expression.usage)
            in_tag[
                start_word : np.searchsorted(word_ends, expression.end, side="right")
            ] = True
    return findings, usages, in_tag

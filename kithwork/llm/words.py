"""Word counting and tokenization, splitting on ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kithwork.llm.batches import lengths_to_offsets

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = pc.dictionary_encode(word_lists.flatten())
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
    )

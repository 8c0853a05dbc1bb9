"""Encode documents to token ids and decode token ids to text."""

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.llm.batches import (
    concat_segments,
    map_column_in_arrow,
    cache_per_worker,
    text_or_empty,
    unpack_binary,
)
from kithwork.llm.tokens.chunks import ChunkCache
from kithwork.llm.tokens.tokenizer import BytePairTokenizer, read_tokenizer_definition

ID_TYPE = np.dtype("<u4")

# Lower than the default, since encoding often runs last in a pipeline whose joins have already filled executor heaps.
_MAX_CACHED_CHUNKS = 500_000


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def token_count(ids: Column) -> Column:
    """Return the number of tokens in each value of a packed id column."""
    return F.floor(F.length(ids) / ID_TYPE.itemsize)


class TokenCodec:
    """Batch encoder and decoder for Arrow columns."""

    def __init__(self, definition: str):
        tokenizer = BytePairTokenizer(definition)
        self.encode = ChunkCache(
            lambda chunks: map(pack_ids, map(tokenizer.encode, chunks)),
            _MAX_CACHED_CHUNKS,
        )
        self._token_bytes = pa.array([*tokenizer.token_bytes(), b""], pa.large_binary())

    def decode(self, packed_ids: pa.Array) -> list[str]:
        ids, offsets = unpack_binary(packed_ids, ID_TYPE)
        text_bytes = concat_segments(
            self._token_bytes.take(np.minimum(ids, len(self._token_bytes) - 1)), offsets
        )
        return [text.decode(errors="replace") for text in text_bytes.to_pylist()]


def encode_documents(
    docs: DataFrame, tokenizer: str, with_decoded: bool = False
) -> DataFrame:
    """Encode each row's full ``text`` and return ``doc_id`` and ``ids``, matching the ``tokenizers`` library exactly.

    ``tokenizer`` is the path of a JSON file; see ``read_tokenizer_definition``. No special tokens are inserted, but
    an added token that appears in the text is encoded as that token. ``with_decoded`` adds a ``decoded`` column
    with the ids decoded back to text, for a round-trip check in the same pass. No shuffle is required.

    Null or empty text yields empty ``ids``. Each input row produces one output row, including duplicates and rows
    with a null ``doc_id``. Other columns are ignored.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, TokenCodec, read_tokenizer_definition(tokenizer)
    )

    def encode_batch(texts: pa.Array) -> list:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)] if with_decoded else [ids]

    schema = "ids binary, decoded string" if with_decoded else "ids binary"
    return map_column_in_arrow(docs, ["doc_id"], text_or_empty(), encode_batch, schema)


def decode_documents(encoded_df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``, keeping added tokens in the text.

    Null ``ids`` decode to an empty string. Out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with
    U+FFFD. Each input row produces one output row, and other columns are ignored.
    """
    get_codec = cache_per_worker(
        encoded_df.sparkSession, TokenCodec, read_tokenizer_definition(tokenizer)
    )
    ids = F.coalesce("ids", F.lit(b""))
    return map_column_in_arrow(
        encoded_df,
        ["doc_id"],
        ids,
        lambda column: [get_codec().decode(column)],
        "text string",
    )

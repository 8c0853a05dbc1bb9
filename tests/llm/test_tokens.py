"""Test token encoding, counting and storage against the tokenizers library and plain arrays."""

import json
import random
import sys
import tracemalloc
import zlib
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from kithwork.llm import queries
from kithwork.llm.tokens import chunks as chunking
from kithwork.llm.tokens.chunks import ChunkCache
from kithwork.llm.tokens.counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
)
from kithwork.llm.tokens.encoding import (
    TokenCodec,
    decode_documents,
    encode_documents,
    pack_ids,
)
from kithwork.llm.tokens.shards import Shard, _build_cached_encoder, write_token_shards
from kithwork.llm.tokens.tokenizer import read_tokenizer_definition
from kithwork.llm.tokens.wavelet import WaveletMatrix
from kithwork.workspace import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_key, documents, generate_text
from tests.support import assert_rows, get_physical_plan, collect_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
LONG_TEXTS = [
    "a" * 60_000,
    " " * 30_000 + "x",
    "漢字" * 8_000,
    generate_text(1, 20_000),
]

FRAGMENTS = [
    *[
        "a",
        "the",
        "hello",
        "ing",
        "aaaa",
        "E",
        "1",
        "22",
        "!",
        "=",
        "</w>",
        "'",
        "'re",
        "'ll",
        "'ve",
        "'s",
        "'R",
    ],
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\xa0",
        "\N{EM SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
        "\x85",
        "\x1c",
        "\x0b",
        "\x00",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|", "é", "İ", "Σ", "ß", "😀", "漢字"],
    # Rare whitespace, a letter recently added to Unicode, and characters that normalisation replaces, decomposes or composes.
    *map(chr, [0x1680, 0x2028, 0x205F, 0x558, 0x212A, 0x958, 0x1100]),
]
COMBINING_CHARS = [
    chr(code_point) for code_point in (0x301, 0x323, 0x338, 0x344, 0x1161, 0x11A8)
]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS + COMBINING_CHARS), max_size=12
).map("".join)


@cache
def library(name):
    return Tokenizer.from_str(read_tokenizer_definition(name))


@cache
def built(kind, name):
    return kind(read_tokenizer_definition(name))


def encode_with_reference_tokenizer(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(edge_case_texts | st.text(), min_size=1, max_size=4))
def test_token_ids_match_reference_tokenizer(name, texts):
    encoded = built(TokenCodec, name).encode(pa.array(texts))
    assert encoded.to_pylist() == [
        pack_ids(encode_with_reference_tokenizer(name, text)) for text in texts
    ]
    if name == BYTES:
        assert built(TokenCodec, name).decode(encoded) == texts


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=300)
@given(text=edge_case_texts)
def test_prefix_counts_match_reference_tokenizer(name, text):
    (prefix_counts,) = built(PrefixCounter, name).tables(pa.array([text]))
    assert len(prefix_counts) == len(text) + 1
    for length in range(len(text) + 1):
        if name == BYTES or text[length : length + 1] not in COMBINING_CHARS:
            assert prefix_counts[length] == len(
                encode_with_reference_tokenizer(name, text[:length])
            )


def test_unreachable_token_is_never_emitted():
    merges = [["b", "c"], ["a", "b"], ["ab", "c"], ["a", "a"], ["aa", "a"]]
    vocab = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    definition = json.loads(read_tokenizer_definition(BYTES)) | {"added_tokens": []}
    definition["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(vocab)},
        "merges": merges,
    }
    texts = ["".join(random.Random(seed).choices("aabc", k=12)) for seed in range(300)]
    expected = Tokenizer.from_str(json.dumps(definition)).encode_batch(texts)
    assert TokenCodec(json.dumps(definition)).encode(pa.array(texts)).to_pylist() == [
        pack_ids(e.ids) for e in expected
    ]


def test_rejects_unsupported_tokenizer(tmp_path):
    definition = json.loads(read_tokenizer_definition(BYTES)) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="normalizer"):
        read_tokenizer_definition("other.json", str(tmp_path))


def test_chunk_cache_eviction_does_not_change_results():
    uppercase_cache = ChunkCache(
        lambda chunks: [chunk.upper().encode() for chunk in chunks], capacity=8
    )
    for seed in range(4):
        texts = [generate_text(seed, 50), "", "x" * 100]
        assert uppercase_cache(pa.array(texts)).to_pylist() == [
            text.upper().encode() for text in texts
        ]


def test_cached_chunks_are_not_recomputed_or_stored_as_python_objects():
    miss_counts = []
    uppercase_cache = ChunkCache(
        lambda chunks: miss_counts.append(len(chunks))
        or [chunk.upper().encode() for chunk in chunks]
    )
    words = [f" word{i}" for i in range(50_000)]
    uppercase_cache(pa.array(["first"]))
    baseline_blocks = sys.getallocatedblocks()
    for text in ("".join(words[::2]), "".join(words), "".join(reversed(words))):
        assert uppercase_cache(pa.array([text])).to_pylist() == [text.upper().encode()]
    assert miss_counts == [1, 25_000, 25_000, 0]
    assert sys.getallocatedblocks() - baseline_blocks < 5_000


def test_chunk_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        chunking, "_hashes", lambda chunks: np.zeros(len(chunks), np.uint64)
    )
    uppercase_cache = ChunkCache(
        lambda chunks: [chunk.upper().encode() for chunk in chunks]
    )
    for texts in ([""], ["a b c"], ["c b a", ""], [""], ["a b d c"]):
        assert uppercase_cache(pa.array(texts)).to_pylist() == [
            text.upper().encode() for text in texts
        ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(edge_case_texts | st.text(), min_size=1, max_size=4))
def test_shard_encoder_matches_reference_tokenizer(name, texts):
    encoded = built(_build_cached_encoder, name)(pa.array(texts))
    assert encoded.to_pylist() == [
        pack_ids(encode_with_reference_tokenizer(name, text)) for text in texts
    ]


def test_plain_words_bypass_tokenizer_preprocessing(monkeypatch):
    preprocessed_texts = []
    original_encode = Tokenizer.encode_batch_fast

    def encode_spy(tokenizer, texts, **kwargs):
        preprocessed_texts.extend(texts)
        return original_encode(tokenizer, texts, **kwargs)

    monkeypatch.setattr(Tokenizer, "encode_batch_fast", encode_spy)
    text = "Plain wörds 漢字 aren't prepared"
    assert _build_cached_encoder(read_tokenizer_definition(BYTES))(pa.array([text]))[
        0
    ].as_py() == pack_ids(encode_with_reference_tokenizer(BYTES, text))
    assert "".join(filter(str.isalpha, "".join(preprocessed_texts))) == "arent"


def test_added_token_is_matched_inside_plain_word():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(BYTES))
    tokenizer.add_tokens(["nderst"])
    ids = tokenizer.encode("we understand", add_special_tokens=False).ids
    assert tokenizer.token_to_id("nderst") in ids
    assert _build_cached_encoder(tokenizer.to_str())(
        pa.array(["we understand"])
    ).to_pylist() == [pack_ids(ids)]


def test_documents_round_trip_through_encode_and_decode(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS + LONG_TEXTS), (3, "one"), (None, "no id")]
    encoded_df = encode_documents(
        documents(spark, rows).withColumn("ids", F.lit(1)), BYTES
    )
    assert_rows(
        encoded_df,
        [
            (doc_id, pack_ids(encode_with_reference_tokenizer(BYTES, text)))
            for doc_id, text in rows
        ],
    )
    assert_rows(
        decode_documents(encoded_df, BYTES),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decoding_invalid_ids_matches_reference_tokenizer(spark):
    id_lists = [
        random.Random(seed).choices([*range(94, 256), 50256, 60000], k=9)
        for seed in range(40)
    ]
    encoded_df = create_small_df(
        spark,
        [*enumerate(map(pack_ids, id_lists)), (-1, None)],
        "doc_id long, ids binary",
    )
    expected = [
        library(BYTES).decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert_rows(decode_documents(encoded_df, BYTES), [*enumerate(expected), (-1, "")])


def test_count_tokens_returns_counts_and_longest_prefix_within_limit(spark):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    counts_by_doc_id = collect_by_key(
        count_tokens(
            documents(spark, texts).withColumn("n_tokens", F.lit("x")), WORDS, limit=7
        )
    )
    for doc_id, text in enumerate(texts):
        row, text = counts_by_doc_id[doc_id], text or ""
        n_tokens = len(encode_with_reference_tokenizer(WORDS, text))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (
            len(text.encode()),
            n_tokens,
            n_tokens > 7,
        )
        assert (
            len(encode_with_reference_tokenizer(WORDS, text[: row["fit_chars"]])) <= 7
        )
        longer_lengths = range(
            row["fit_chars"] + 1, min(len(text), row["fit_chars"] + 40) + 1
        )
        assert all(
            len(encode_with_reference_tokenizer(WORDS, text[:length])) > 7
            for length in longer_lengths
        )


def test_stored_prefix_counts_are_queryable_without_text(spark, output):
    text = "They'll misunderstand  it"
    prefix_token_counts(documents(spark, [text, None]), BYTES).write.parquet(
        str(output)
    )
    prefix_counts = F.col("prefix_counts")
    result_df = spark.read.parquet(str(output)).select(
        "doc_id",
        tokens_in_prefix(prefix_counts, 6),
        tokens_in_prefix(prefix_counts, 999),
        longest_prefix_within(prefix_counts, 3),
    )
    assert_rows(result_df, [(0, 3, 5, len("They'll misunderstand")), (1, 0, 0, 0)])
    assert "Arrow" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("size", "kinds"),
    [(0, 1), (1, 1), (40, 1), (512, 2), (1025, 256), (3000, 257), (90_000, 10**6)],
)
def test_wavelet_matrix_queries_match_plain_array(size, kinds):
    tokens = np.random.default_rng(size).integers(0, kinds, size).astype(np.uint32) * 3
    matrix = WaveletMatrix.of(tokens)
    assert np.array_equal(matrix.tokens(), tokens)
    assert np.array_equal(matrix.access(np.arange(size)), tokens)
    for token in [*tokens[:5].tolist(), 1]:
        assert np.array_equal(
            matrix.occurrences(token), np.flatnonzero(tokens == token)
        )
        assert matrix.count(token) == np.sum(tokens == token)
        assert matrix.count(token, size // 3, size // 2) == np.sum(
            tokens[size // 3 : size // 2] == token
        )


def test_wavelet_matrix_unpacking_does_not_materialise_all_positions():
    tokens = np.random.default_rng(0).integers(0, 3000, 1_000_000).astype(np.uint32)
    matrix = WaveletMatrix.of(tokens)
    tracemalloc.start()
    try:
        unpacked = matrix.tokens()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(unpacked, tokens)
    assert peak_bytes < 3 * tokens.nbytes


def test_shards_store_all_documents_in_order_and_are_searchable(spark, output):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 10 * seed) for seed in range(30))]
    rows = [
        (None, "no id"),
        *((7 * i - 20, text) for i, text in enumerate(texts)),
        *[(999, "twice")] * 2,
    ]
    shards = write_token_shards(
        documents(spark, rows[::-1]), str(output), BYTES, shard_tokens=500
    )

    all_tokens, doc_offsets, expected = [], [], []
    for doc_id, text in rows:
        ids = [*encode_with_reference_tokenizer(BYTES, text), 0]
        expected.append((doc_id, len(all_tokens), pack_ids(ids)))
        doc_offsets += [(doc_id, offset) for offset in range(len(ids))]
        all_tokens += ids
    assert_rows(shards.documents(), expected)
    assert_rows(
        shards.tokens_between(490, 1700),
        [(pos, all_tokens[pos], *doc_offsets[pos]) for pos in range(490, 1700)],
    )
    assert_rows(
        shards.counts([0, 13, 50000]),
        [(token, all_tokens.count(token)) for token in (0, 13, 50000)],
    )
    assert_rows(
        shards.occurrences(13),
        [
            (pos, *doc_offsets[pos])
            for pos, token in enumerate(all_tokens)
            if token == 13
        ],
    )

    shard_tables = [
        pq.read_table(path) for path in sorted((output / "shards").glob("part-*"))
    ]
    assert len(shard_tables) > 10 and all(len(table) == 1 for table in shard_tables)
    loaded_shards = [Shard.of(table) for table in shard_tables]
    assert (
        np.concatenate([shard.matrix.tokens() for shard in loaded_shards]).tolist()
        == all_tokens
    )
    assert all(
        shard.matrix.size <= 500 or len(shard.doc_ids) == 1 for shard in loaded_shards
    )
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, rows), str(output), BYTES)


def test_empty_input_returns_no_rows(spark, output):
    empty_df = documents(spark, [])
    shards = write_token_shards(empty_df, str(output), BYTES)
    result_dfs = [
        encode_documents(empty_df, BYTES),
        count_tokens(empty_df, WORDS, 5),
        shards.documents(),
    ]
    assert not any(
        collect_rows(df)
        for df in [*result_dfs, shards.tokens_between(0, 9), shards.occurrences(0)]
    )


def test_job_digests_and_counts_match_reference_tokenizer(spark, small_data):
    docs = collect_rows(
        pq.read_table(
            f"{small_data}/documents.parquet", columns=["doc_id", "text"]
        ).sort_by("doc_id")
    )
    digests = []
    budgets = []
    shard_index = []
    start = 0
    for doc_id, text in docs:
        ids = encode_with_reference_tokenizer(BYTES, text)
        n_tokens = len(encode_with_reference_tokenizer(WORDS, text))
        digests.append(
            (
                doc_id,
                len(ids),
                sha256(pack_ids(ids)).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
        budgets.append((doc_id, len(text.encode()), n_tokens, n_tokens > 2048))
        shard_index.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(pack_ids([*ids, 0])))
        )
        start += len(ids) + 1
    assert_rows(queries.encoding_digests(spark, small_data), digests)
    assert_rows(queries.context_budgets(spark, small_data).drop("fit_chars"), budgets)
    assert_rows(queries.token_shard_index(spark, small_data), shard_index)

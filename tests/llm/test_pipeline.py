"""End-to-end tests for the corpus pipeline, using a corpus with one test case for each stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kithwork.llm.queries import ENCODING_TOKENIZER
from kithwork.llm.tokens.encoding import decode_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import assert_rows, drop_cached_blocks, collect_rows

FOOTER = "Subscribe to our letter."


@pytest.fixture
def inputs(spark, monkeypatch):
    """Record each stage's input rows and drop all cached blocks before the stage runs."""
    inputs_by_stage = {}

    def wrap_stage(name, stage):
        def run(session, docs_df, directory):
            inputs_by_stage[name] = docs_df.toArrow().to_pylist()
            drop_cached_blocks(spark)
            return stage(session, docs_df, directory)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return inputs_by_stage


def test_pipeline_applies_every_stage(spark, tmp_path, inputs):
    clean_texts = {
        doc_id: generate_text(doc_id, 20_000 if doc_id == 7 else 200)
        for doc_id in range(80)
    }
    rows = [
        (n, f"{text}\n{FOOTER}", "en", "a") if n % 2 else (n, text, None, None)
        for n, text in clean_texts.items()
    ]
    duplicate_rows = [
        (100, clean_texts[4], "en", "b"),
        (101, clean_texts[5] + " again", "en", "b"),
        rows[6],
    ]
    low_quality_rows = [
        (200, generate_text("loud", 200).upper()),
        *enumerate(EDGE_CASE_TEXTS, 300),
    ]
    docs_df = documents(spark, rows + duplicate_rows + low_quality_rows).withColumns(
        {"n_chars": F.lit(None).cast("long"), "kept": F.lit(0)}
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))

    _, filtered, without_boilerplate, deduplicated, mixed = inputs.values()
    for stage_rows in (filtered, without_boilerplate, deduplicated, mixed):
        assert list(stage_rows[0]) == ["doc_id", "text", "lang", "source", "n_chars"]
        assert all(row["n_chars"] == len(row["text"]) for row in stage_rows)
    assert sorted(row["doc_id"] for row in filtered) == sorted(
        row[0] for row in rows + duplicate_rows
    )
    assert len(without_boilerplate) == len(filtered) and not any(
        FOOTER in row["text"] for row in without_boilerplate
    )
    assert sorted((row["doc_id"], row["text"]) for row in deduplicated) == list(
        clean_texts.items()
    )
    word_counts_by_source = Counter()
    for row in mixed:
        word_counts_by_source[row["source"]] += len(split_words(row["text"]))
    assert word_counts_by_source == {"a": 35_800 * 1.5 * 3 / 4, None: 35_800 * 1.5 / 4}
    assert_rows(
        decode_documents(encoded_df, ENCODING_TOKENIZER),
        [(row["doc_id"], row["text"]) for row in mixed],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.columns == ["doc_id", "ids", "n_tokens"] and not collect_rows(
        encoded_df
    )

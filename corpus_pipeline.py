"""Pipeline that turns raw documents into the token IDs of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return only the ``documents`` columns. See each operator for how it handles null, empty and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.folders import Folder
from kithwork.llm.jaccard.join import drop_near_duplicates
from kithwork.llm.line_dedup import drop_boilerplate_lines
from kithwork.llm.mixing import mix_sources
from kithwork.llm.quality.rules import drop_low_quality
from kithwork.llm.queries import ENCODING_TOKENIZER, TRAINING_MIX, read_corpus_table
from kithwork.llm.tokens.encoding import encode_documents, token_count
from kithwork.session import start_session
from kithwork.workspace import releasing_shuffles, store


def _to_documents_schema(df: DataFrame) -> DataFrame:
    """Select the ``documents`` columns, recomputing ``n_chars`` from the current text."""
    return df.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.length("text").cast("long").alias("n_chars"),
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return _to_documents_schema(drop_low_quality(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur across the documents of each source. No documents are dropped."""
    return _to_documents_schema(drop_boilerplate_lines(docs, F.col("source")))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first of each cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return _to_documents_schema(drop_near_duplicates(docs))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each source to its word budget. A document appears once per epoch that includes it."""
    return _to_documents_schema(mix_sources(docs, TRAINING_MIX))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids`` (packed little-endian uint32) and ``n_tokens``."""
    return encode_documents(docs, ENCODING_TOKENIZER).withColumn(
        "n_tokens", token_count(F.col("ids"))
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("mix_sources", mix_to_target_weights),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor only recomputes
    the current stage. Each table is deleted once the next is fully written, and the last on application exit.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_table = None
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            current_table = store(stage(spark, docs, sf_dir))
            if previous_table:
                previous_table.folder.delete()
            docs, previous_table = current_table.rows, current_table
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    options = parser.parse_args()
    session = start_session("kithwork corpus pipeline")
    output = Folder(session, options.output).require_new()
    run(session, options.data).write.parquet(output.path)

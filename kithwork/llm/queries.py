"""Jobs that run the operators with production settings on full tables in the ``data`` directory.

Each job returns one row per document, with hashes in place of large values, so that runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.llm.jaccard.join import link_similar_documents
from kithwork.llm.licenses.catalogue import BASE_NOTICES
from kithwork.llm.licenses.scan import distinct_labels, scan_licenses
from kithwork.llm.line_dedup import drop_boilerplate_lines
from kithwork.llm.mixing import MixConfig, plan_mix
from kithwork.llm.pages.extraction import extract_text
from kithwork.llm.quality.rules import evaluate_quality
from kithwork.llm.tokens.counts import count_tokens
from kithwork.llm.tokens.encoding import encode_documents, token_count
from kithwork.llm.tokens.shards import write_token_shards
from kithwork.llm.vectors.search import to_fixed_point, top_k_by_inner_product
from kithwork.workspace import create_scratch_folder

ENCODING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TRAINING_MIX = MixConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)


def read_corpus_table(spark: SparkSession, data: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data}/{table_name}.parquet")


def documents_without_boilerplate(spark: SparkSession, data: str) -> DataFrame:
    """Remove lines that appear in more than 10% of the documents from the same source."""
    return drop_boilerplate_lines(
        read_corpus_table(spark, data, "documents"), F.col("source")
    )


def near_duplicate_components(spark: SparkSession, data: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.85 on 4-word shingles."""
    return link_similar_documents(
        read_corpus_table(spark, data, "documents"), shingle_words=4, similarity=0.85
    )


def encoding_digests(spark: SparkSession, data: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token IDs and decoded text."""
    encoded_df = encode_documents(
        read_corpus_table(spark, data, "documents"),
        ENCODING_TOKENIZER,
        with_decoded=True,
    )
    return encoded_df.select(
        "doc_id",
        token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_mix_plan(spark: SparkSession, data: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_corpus_table(spark, data, "documents"), TRAINING_MIX)


def quality_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter for its language and source."""
    return evaluate_quality(read_corpus_table(spark, data, "documents"))


def nearest_embeddings(spark: SparkSession, data: str) -> DataFrame:
    """Find the top 5 other embeddings by fixed-point inner product for each embedding whose ID is divisible by 50."""
    embeddings_df = read_corpus_table(spark, data, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", to_fixed_point(F.col("embedding")).alias("vector")
    )
    return top_k_by_inner_product(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


def license_report(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's license labels and permitted usage, with base notice positions reported separately."""
    base_phrases = [notice.phrase for notice in BASE_NOTICES]
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(base_phrases)
    )
    scanned_df = scan_licenses(read_corpus_table(spark, data, "documents")).withColumn(
        "base", base_findings
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(distinct_labels(F.col("base")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "usage",
    )


def context_budgets(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and how many characters fit."""
    return count_tokens(
        read_corpus_table(spark, data, "documents"), COUNTING_TOKENIZER, CONTEXT_TOKENS
    )


def page_texts(spark: SparkSession, data: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    return extract_text(read_corpus_table(spark, data, "pages"))


def token_shard_index(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token shards, read them back, and return each document's offset and checksum.

    If ``output`` is not set, the shards are written to a shared scratch directory that is deleted when the
    application ends.
    """
    scratch_dir = None if output else create_scratch_folder(spark)
    shards = write_token_shards(
        read_corpus_table(spark, data, "documents"),
        output or scratch_dir.path,
        ENCODING_TOKENIZER,
    )
    if scratch_dir:
        scratch_dir.delete_when_application_ends()
    return shards.documents().select(
        "doc_id",
        "start",
        token_count(F.col("ids")).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )

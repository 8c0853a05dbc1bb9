"""Cluster similar documents into connected components and drop near-duplicates."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.folders import Folder
from kithwork.llm.jaccard.isolation import build_shingle_sets
from kithwork.llm.jaccard.leaves import SETS_PER_BLOCK, join_cores, join_tiles
from kithwork.llm.jaccard.regions import build_initial_regions, refine
from kithwork.llm.jaccard.space import SimilarityThreshold
from kithwork.operators.graph.components import label_connected_components
from kithwork.operators.ranking import top_per_group
from kithwork.operators.reshape import union_tables, sum_or_zero
from kithwork.operators.skew import skew_join
from kithwork.workspace import releasing_shuffles, create_scratch_folder, store

DEFAULT_SHINGLE_WORDS = 5
DEFAULT_SIMILARITY = 0.8


def link_similar_documents(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    similarity: float = DEFAULT_SIMILARITY,
    count_links: bool = True,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per row.

    Two rows are linked if the Jaccard similarity of their word shingle sets is at least ``similarity``.
    ``component_id`` is the smallest ``doc_id`` in the row's connected component. The join is exact, with shingles
    compared by their 64-bit hashes. Identical sets are deduplicated into a single node before the join.

    If ``count_links`` is false, ``n_links`` is omitted. Members linked to their pivot then skip pairwise comparison
    with each other, which is much cheaper for large, loose clusters. ``block_sets`` bounds the sets held per task.

    Text that is null or has no words yields an empty set and has no links. Each input row produces one output row,
    and duplicate rows are linked to each other. A row with a null ``doc_id`` can be linked but never supplies the
    ``component_id``. Other columns are ignored.
    """
    if shingle_words < 1 or not 0.01 <= similarity <= 1:
        raise ValueError(
            "shingles need a word at least, and the similarity must be from 0.01 to 1"
        )
    threshold = SimilarityThreshold(Fraction(similarity).limit_denominator(1_000_000))
    in_core = F.col("distance") <= threshold.sure_reach / (2 if count_links else 1)
    spark = docs.sparkSession
    with create_scratch_folder(spark) as scratch, releasing_shuffles(spark):
        shingled_df = store(
            build_shingle_sets(docs, shingle_words, threshold, scratch), scratch
        ).rows
        sets_df = store(_deduplicate_sets(shingled_df), scratch).rows
        members_df = refine(
            build_initial_regions(sets_df, threshold, scratch),
            sets_df,
            threshold,
            in_core,
            block_sets**2,
            scratch,
        )
        tile_edges_df = join_tiles(members_df, sets_df, threshold, in_core, block_sets)
        edges_df = join_cores(members_df.filter(in_core), sets_df).union(tile_edges_df)
        components_df = _assign_components(
            sets_df, store(edges_df, scratch).rows, scratch
        )

        summary_df = shingled_df.select(
            "doc_id", F.col("size").alias("n_shingles"), "fingerprint"
        )
        isolated_df = summary_df.filter("fingerprint is null").selectExpr(
            "*", "doc_id as component_id", "0L as n_links"
        )
        candidates_df = skew_join(summary_df, components_df, "fingerprint")
        result_df = isolated_df.unionByName(candidates_df).drop("fingerprint")
        return store(result_df if count_links else result_df.drop("n_links")).rows


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    similarity: float = DEFAULT_SIMILARITY,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each component, preserving all columns.

    Rows that share a ``doc_id`` count as one document: one of them is kept if any is its component's canonical row.
    Rows with a null ``doc_id`` cannot be identified, so they are always kept.
    """
    linked_df = link_similar_documents(
        docs, shingle_words, similarity, count_links=False
    )
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id"))
    canonical_ids = (
        linked_df.groupBy("doc_id")
        .agg(F.count("*").alias("rows"), is_canonical.alias("leads"))
        .filter("leads")
    )
    canonical_ids = store(canonical_ids, most_rows=F.max("rows"))
    keyed_df = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("digest"),
        F.struct("*").alias("doc"),
    )
    deduped_df = skew_join(
        keyed_df.filter("doc_id is not null"), canonical_ids.rows, "doc_id", "left_semi"
    )
    if canonical_ids.figures["most_rows"] != 1:
        deduped_df = top_per_group(deduped_df, "doc_id", ["digest"], 1)
    return deduped_df.select("doc.*").union(docs.filter("doc_id is null"))


def _deduplicate_sets(shingled_df: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-isolated set. Node IDs are arbitrary and only stable once materialized."""
    return (
        shingled_df.filter("fingerprint is not null")
        .groupBy("fingerprint", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_doc"),
            F.first("shingles").alias("shingles"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _assign_components(
    sets_df: DataFrame, edges_df: DataFrame, scratch: Folder
) -> DataFrame:
    """Return the ``component_id`` and ``n_links`` for each ``fingerprint``."""
    labels_df = label_connected_components(
        edges_df.filter("node <> root").selectExpr("node as source", "root as target"),
        scratch,
    )
    nodes_df = (
        union_tables(
            sets_df.drop("shingles"), edges_df, labels_df.toDF("node", "label")
        )
        .groupBy("node")
        .agg(
            F.coalesce(F.max("label"), F.col("node")).alias("label"),
            F.max("fingerprint").alias("fingerprint"),
            F.max("first_doc").alias("first_doc"),
            (sum_or_zero("links") + F.max("copies") - 1).alias("n_links"),
        )
    )
    nodes_df = store(nodes_df, scratch).rows
    component_ids_df = nodes_df.groupBy("label").agg(
        F.min("first_doc").alias("component_id")
    )
    return skew_join(nodes_df, component_ids_df, "label").select(
        "fingerprint", "component_id", "n_links"
    )

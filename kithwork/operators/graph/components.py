"""Connected components of the friendship graph."""

import itertools
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.folders import Folder
from kithwork.operators.graph.links import symmetrize_edges, raw_edges
from kithwork.operators.graph.stars import to_stars
from kithwork.operators.people import registration_flags
from kithwork.operators.reshape import union_tables
from kithwork.operators.skew import skew_join
from kithwork.workspace import create_scratch_folder, store

# Maximum number of edges a task reduces to star graphs at once, which bounds its memory use.
EDGES_PER_CHUNK = 2_000_000


def friend_components(
    profiles: DataFrame, friends: DataFrame, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each person's ``component_id`` (the lowest id in their connected component) and ``component_size``."""
    with create_scratch_folder(friends.sparkSession) as scratch:
        vertex_labels = label_connected_components(
            raw_edges(friends), scratch, chunk_links
        )
        labels = (
            union_tables(
                vertex_labels.toDF("person_id", "label"), registration_flags(profiles)
            )
            .groupBy("person_id")
            .agg(F.coalesce(F.max("label"), F.col("person_id")).alias("label"))
        )
        return assign_group_ids(store(labels).rows, "component")


def label_connected_components(
    links: DataFrame, scratch: Folder, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``source`` or ``target`` vertex (``member``) to a ``label``: a representative vertex of its component.

    The graph is contracted until no edges remain (randomised contraction; Boegeholz et al., 2020). Each
    iteration ranks vertices by a new hash and relabels each to the lowest-ranked of itself and its neighbours,
    which merges a constant fraction of them regardless of topology. The number of iterations is therefore
    logarithmic in the graph size, even for long chains, and each runs on a smaller graph than the last.
    The returned DataFrame reads from ``scratch``.
    """
    label_mappings = []
    for attempt in itertools.count():
        rank = partial(_random_priority, attempt)
        ranked_edges = links.withColumns(
            {"source_rank": rank("source"), "target_rank": rank("target")}
        )
        star_edges = store(
            ranked_edges.mapInArrow(
                partial(to_stars, chunk_links), "source long, target long"
            ),
            scratch,
        )
        if label_mappings and not star_edges.count:
            return _compose_label_mappings(label_mappings)
        min_neighbours = (
            symmetrize_edges(star_edges.rows)
            .groupBy("source")
            .agg(F.min_by("target", rank("target")).alias("target"))
        )
        label = F.when(rank("target") < rank("source"), F.col("target")).otherwise(
            F.col("source")
        )
        label_mappings.append(
            store(
                min_neighbours.select(
                    F.col("source").alias("member"), label.alias("label")
                ),
                scratch,
            ).rows
        )
        links = (
            _relabel_edges(star_edges.rows, label_mappings[-1])
            .filter("source <> target")
            .distinct()
        )


def _random_priority(attempt: int, person: str) -> Column:
    return F.xxhash64(F.lit(attempt), person)


def _relabel_edges(links: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels. ``label_mapping`` has columns ``member`` and ``label``."""
    for endpoint in ("source", "target"):
        labelled_edges = skew_join(
            links,
            label_mapping.select(F.col("member").alias(endpoint), "label"),
            endpoint,
        )
        links = labelled_edges.withColumn(endpoint, F.col("label")).select(
            links.columns
        )
    return links


def _compose_label_mappings(label_mappings: Sequence[DataFrame]) -> DataFrame:
    """Resolve the final ``label`` of each ``member`` in the first mapping, joining the later, smaller mappings first."""
    composed = label_mappings[-1]
    for mapping in reversed(label_mappings[:-1]):
        joined = skew_join(mapping, composed.toDF("label", "later"), "label", "left")
        composed = joined.select("member", F.coalesce("later", "label").alias("label"))
    return composed


def assign_group_ids(labels: DataFrame, kind: str) -> DataFrame:
    """Replace each arbitrary ``label`` with ``<kind>_id`` (the group's lowest ``person_id``) and ``<kind>_size``."""
    groups = labels.groupBy("label").agg(
        F.min("person_id").alias(f"{kind}_id"), F.count("*").alias(f"{kind}_size")
    )
    return skew_join(labels, groups, "label").drop("label")

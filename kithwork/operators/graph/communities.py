"""Community detection on the friendship graph using modularity-based label propagation."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.folders import Folder
from kithwork.operators.graph.components import assign_group_ids
from kithwork.operators.graph.links import (
    EdgeIndex,
    symmetrize_edges,
    indexed,
    undirected_edges,
)
from kithwork.operators.reshape import explode_rows, union_tables, sum_or_zero
from kithwork.operators.skew import BROADCAST_ROWS, SaltedKey, join_materialized
from kithwork.workspace import StoredTable, create_scratch_folder, store


def friend_communities(friends: DataFrame, min_gain: float = 0.0) -> DataFrame:
    """Return ``community_id`` (the lowest member id) and ``community_size`` for every person with an edge.

    Uses modularity-based label propagation (Barber and Clark, 2009). In each sweep, vertices join the community
    where their neighbour count most exceeds the count expected by chance, which stops a hub's community from
    absorbing the whole graph. Iteration continues while a sweep improves modularity by more than ``min_gain``.

    Labels propagate only along edges, so a community never spans connected components. All decisions are based
    on counts and id hashes, so the result is deterministic regardless of partitioning.

    Once few vertices change label, votes go only to active vertices. The rest are guaranteed to keep their label.
    """
    if min_gain < 0:
        raise ValueError("the least gain cannot be negative")
    with create_scratch_folder(friends.sparkSession) as scratch:
        edges = store(symmetrize_edges(undirected_edges(friends)), scratch)
        with indexed(edges.rows, edges.count) as index:
            degrees = store(
                edges.rows.groupBy("source").agg(F.count("*").alias("degree")), scratch
            ).rows
            voters = SaltedKey(degrees.toDF("person_id", "degree"), edges.count)
            people, best_state, best_modularity = (
                store(_initial_labels(index, degrees), scratch).rows,
                None,
                -math.inf,
            )
            volume_contributions = people.selectExpr("label", "degree as volume")
            for sweep in itertools.count():
                volumes = _community_volumes(volume_contributions, scratch)
                people = join_materialized(people, volumes, "label")
                active_vertices = (
                    _due(index, best_state, people, edges.count, scratch)
                    if best_state
                    else None
                )
                state = store(
                    _propagate_labels(
                        index, voters, people, active_vertices, edges.count, sweep
                    ),
                    **_sweep_metrics(),
                )
                if (
                    modularity := _modularity(
                        state.figures | volumes.figures, edges.count
                    )
                ) <= best_modularity + min_gain:
                    state.folder.delete()
                    break
                if best_state:
                    best_state.folder.delete()
                best_state, best_modularity = state, modularity
                people, volume_contributions = state.rows, union_tables(
                    volumes.rows, _volume_deltas(state.rows)
                )
    return assign_group_ids(
        best_state.rows.selectExpr("person_id", "coalesce(left_label, label) as label"),
        "community",
    )


def _community_volumes(contributions: DataFrame, scratch: Folder) -> StoredTable:
    """Compute and materialise each community's ``volume``, the sum of its members' degrees."""
    volumes = (
        contributions.groupBy("label")
        .agg(F.sum("volume").alias("volume"))
        .filter("volume > 0")
    )
    return store(
        volumes,
        scratch,
        squared_volumes=F.sum(F.expr("cast(volume as decimal(18)) * volume")),
    )


def _volume_deltas(state: DataFrame) -> DataFrame:
    increment = {"label": F.col("label"), "volume": F.col("degree")}
    decrement = {"label": F.col("left_label"), "volume": -F.col("degree")}
    return state.filter(F.isnotnull("left_label")).select(
        explode_rows(increment, decrement)
    )


def _sweep_metrics() -> dict[str, Column]:
    """Return aggregates for the intra-community edge endpoints before a sweep and the total degree of moved vertices."""
    return {
        "inside": F.sum("own_friends"),
        "moved": sum_or_zero(F.when(F.isnotnull("left_label"), F.col("degree"))),
    }


def _modularity(sums: dict, link_ends: int) -> float:
    return (
        (sums["inside"] * link_ends - int(sums["squared_volumes"])) / link_ends**2
        if link_ends
        else 0.0
    )


def _initial_labels(index: EdgeIndex, degrees: DataFrame) -> DataFrame:
    """Label each vertex with the id that has the lowest priority value among itself and its neighbours.

    Vertices with many common neighbours tend to get the same label, which skips the slow initial sweeps. Priority
    values (``ticket``) are hashes scaled by degree, so hubs are rarely chosen.
    """
    priority = F.shiftrightunsigned(F.xxhash64("source"), 11).cast("double") * F.col(
        "degree"
    )
    priorities = degrees.withColumn("ticket", priority)
    neighbour_priorities = index.send(priorities.drop("degree")).withColumnRenamed(
        "target", "person_id"
    )
    return (
        union_tables(
            neighbour_priorities, priorities.withColumn("person_id", F.col("source"))
        )
        .groupBy("person_id")
        .agg(
            F.max("degree").alias("degree"),
            F.min(F.struct("ticket", "source"))["source"].alias("label"),
        )
    )


def _modularity_gain(
    friends: str, volume_excluding_self: Column, link_ends: int
) -> Column:
    return F.col(friends) - F.col("degree") * (
        volume_excluding_self / max(link_ends, 1)
    )


def _due(
    index: EdgeIndex,
    state: StoredTable,
    people: DataFrame,
    link_ends: int,
    scratch: Folder,
) -> StoredTable | None:
    """Return the active vertices whose labels must be re-evaluated, or None if there are too many to filter on.

    If neither a vertex nor any of its neighbours has moved, its neighbour counts are still valid. The gain from a
    community is bounded by the vertex's neighbour count in it, so the vertex keeps its label as long as the gain
    from its current community is at least ``rival_friends``.
    """
    if state.figures["moved"] > min(state.count, 2 * BROADCAST_ROWS):
        return None
    moved = state.rows.filter(F.isnotnull("left_label")).select("person_id")
    unstable = people.filter(
        _modularity_gain("own_friends", F.col("volume") - F.col("degree"), link_ends)
        < F.col("rival_friends")
    )
    neighbours_of_moved = index.send(moved.toDF("source")).select("target")
    active_vertices = store(
        moved.union(unstable.select("person_id")).union(neighbours_of_moved).distinct(),
        scratch,
    )
    return active_vertices if active_vertices.count <= BROADCAST_ROWS else None


def _propagate_labels(
    index: EdgeIndex,
    voters: SaltedKey,
    people: DataFrame,
    active_vertices: StoredTable | None,
    link_ends: int,
    sweep: int,
) -> DataFrame:
    """Return each vertex's next ``label``, its previous one as ``left_label`` if it moved, and pre-sweep neighbour counts."""
    votes = index.send(people.selectExpr("person_id as source", "label", "volume"))
    votes = votes.selectExpr("target as person_id", "label", "volume")
    if active_vertices is None:
        return _choose(voters, votes, people, link_ends, sweep)
    votes, active_people = (
        join_materialized(df, active_vertices, "person_id", "left_semi")
        for df in (votes, people)
    )
    inactive_people = join_materialized(
        people, active_vertices, "person_id", "left_anti"
    ).drop("volume", "left_label")
    return union_tables(
        _choose(voters, votes, active_people, link_ends, sweep), inactive_people
    )


def _choose(
    voters: SaltedKey, votes: DataFrame, people: DataFrame, link_ends: int, sweep: int
) -> DataFrame:
    """Select the best community for each of ``people``. A self-vote ensures the current label is always a candidate."""
    salted_votes = voters.deal(votes.union(people.select(votes.columns)), "label")
    vote_counts = salted_votes.groupBy(*voters.columns, "label", "volume").count()
    current_labels = people.selectExpr(
        "person_id", "degree", "label as own_label", "volume as own_volume"
    )

    is_current = F.col("label") == F.col("own_label")
    volume_excluding_self = F.when(
        is_current, F.col("volume") - F.col("degree")
    ).otherwise(F.col("volume"))
    # Synchronous updates can make two vertices swap labels forever, so only about half may join a smaller community.
    is_not_smaller = F.expr(
        "(volume, label) >= (own_volume as volume, own_label as label)"
    )
    may_join_smaller = F.xxhash64(F.lit(sweep), "person_id") % 2 == 0
    sort_key = F.struct(
        _modularity_gain("friends", volume_excluding_self, link_ends),
        is_current,
        F.xxhash64("label"),
        "label",
    )
    return (
        voters.join(vote_counts, current_labels)
        .withColumn("friends", F.col("count") - is_current.cast("long"))
        .groupBy("person_id", "degree", "own_label")
        .agg(
            F.max(F.when(is_not_smaller | may_join_smaller, sort_key))["label"].alias(
                "label"
            ),
            F.max(F.when(is_current, F.col("friends"))).alias("own_friends"),
            F.max(F.when(~is_current, F.col("friends"))).alias("rival_friends"),
        )
        .withColumn("left_label", F.when(~is_current, F.col("own_label")))
        .drop("own_label")
    )

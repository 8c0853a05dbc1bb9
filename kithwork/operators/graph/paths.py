"""Single-source shortest paths over the friend graph."""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.folders import Folder
from kithwork.operators.graph.components import label_connected_components
from kithwork.operators.graph.links import (
    EdgeIndex,
    symmetrize_edges,
    directed_edges,
    indexed,
    undirected_edges,
)
from kithwork.operators.people import registration_flags
from kithwork.operators.reshape import explode_rows, union_tables
from kithwork.operators.skew import skew_join
from kithwork.workspace import (
    StoredTable,
    create_scratch_folder,
    create_small_df,
    store,
)

# After this many BFS levels, the unvisited graph is assumed to consist of long, narrow components ("tails").
# Level-by-level search is slow on those, so they are searched separately.
SHORTCUTS_AFTER_LEVELS = 8
# Maximum number of edges in a tail that is searched within a single task.
MAX_TAIL_EDGES = 500_000


def most_listed_person(friends: DataFrame) -> int | None:
    """Return the id with the highest in-degree, breaking ties by lowest id, or ``None`` if there are no edges."""
    top_row = (
        directed_edges(friends)
        .groupBy("target")
        .count()
        .orderBy(F.desc("count"), "target")
        .first()
    )
    return top_row.target if top_row else None


def degrees_of_separation(
    profiles: DataFrame,
    friends: DataFrame,
    source: int | None = None,
    shortcuts_after: int = SHORTCUTS_AFTER_LEVELS,
    tail_links: int = MAX_TAIL_EDGES,
) -> DataFrame:
    """Return each person's shortest distance in ``hops`` from ``source``, or null if unreachable.

    ``source`` defaults to the person with the highest in-degree. Edges are undirected and path length is unbounded.
    """
    source = most_listed_person(friends) if source is None else source
    with create_scratch_folder(friends.sparkSession) as scratch:
        edges = _materialize_edges(symmetrize_edges(undirected_edges(friends)), scratch)
        vertices = union_tables(
            registration_flags(profiles),
            edges.rows.select(
                F.col("source").alias("person_id"),
                F.lit(None).cast("int").alias("hops"),
            ),
        )
        if source is not None:
            vertices = union_tables(
                vertices,
                _breadth_first_search(
                    edges, source, shortcuts_after, tail_links, scratch
                ),
            )
        distances = store(
            vertices.groupBy("person_id").agg(F.min("hops").alias("hops"))
        ).rows
    return distances.select(
        "person_id", F.lit(source).cast("long").alias("source_id"), "hops"
    )


def _materialize_edges(links: DataFrame, scratch: Folder) -> StoredTable:
    return store(links, scratch, people=F.approx_count_distinct("target"))


def _breadth_first_search(
    links: StoredTable,
    source: int,
    shortcuts_after: int,
    tail_links: int,
    scratch: Folder,
) -> DataFrame:
    """Return ``person_id`` and ``hops`` for every reachable vertex. A vertex may appear again with more hops.

    A vertex's neighbours are on the previous, same or next level, so each step checks only the last two levels
    and shuffle size scales with the frontier. Whenever half of the remaining vertices have been visited, the
    edges into them are pruned, so scan size scales with the unvisited part of the graph.
    """
    source_df = create_small_df(
        links.rows.sparkSession, [(source, 0)], "person_id long, hops int"
    )
    neighbours = links.rows.filter(F.col("source") == source).selectExpr(
        "target as person_id", "1 as hops"
    )
    levels = [source_df, store(neighbours, scratch).rows]
    while True:
        with indexed(links.rows, links.count) as index:
            visited_count = 0
            while (
                len(levels) <= shortcuts_after
                and 2 * visited_count <= links.figures["people"]
            ):
                min_hops = (
                    union_tables(*levels[-2:], _expand_frontier(index, levels[-1]))
                    .groupBy("person_id")
                    .min("hops")
                )
                level = store(
                    min_hops.toDF("person_id", "hops").filter(
                        F.col("hops") == len(levels)
                    ),
                    scratch,
                )
                if not level.count:
                    return union_tables(*levels)
                levels.append(level.rows)
                visited_count += level.count
        visited = union_tables(*levels).toDF("target", "hops")
        links = _materialize_edges(
            skew_join(links.rows, visited, "target", "left_anti"), scratch
        )
        if len(levels) > shortcuts_after:
            remaining_edges = skew_join(
                links.rows, levels[-1].toDF("source", "hops"), "source", "left"
            )
            return union_tables(
                *levels, _search_tails(remaining_edges, source, tail_links, scratch)
            )


def _search_tails(
    links: DataFrame, source: int, tail_links: int, scratch: Folder
) -> DataFrame:
    """Compute distances over the remaining edges, where ``hops`` is set only on edges leaving the frontier.

    The edges are split into connected components (tails). A tail with at most ``tail_links`` edges is searched in a
    single task, whatever its shape. Larger tails are searched together, with the frontier contracted into one
    vertex with the id ``source``.
    """

    def local_bfs(tail_edges: pa.Table) -> pa.Table:
        adjacency, hops = defaultdict(list), {}
        for src, dst, src_hops in zip(
            *(tail_edges[name].to_pylist() for name in ("source", "target", "hops"))
        ):
            adjacency[src].append(dst)
            if src_hops is not None:
                hops[src] = src_hops
        for vertex in (queue := list(hops)):
            for neighbour in adjacency[vertex]:
                if neighbour not in hops:
                    hops[neighbour] = hops[vertex] + 1
                    queue.append(neighbour)
        return pa.table(
            {
                "person_id": pa.array(queue, pa.int64()),
                "hops": pa.array(hops.values(), pa.int32()),
            }
        )

    tail_labels = label_connected_components(
        links.select("source", "target"), scratch
    ).toDF("source", "tail")
    links = store(skew_join(links, tail_labels, "source"), scratch).rows
    tail_stats = (
        links.groupBy("tail")
        .agg(F.count("*").alias("size"), F.max("hops").alias("entry"))
        .dropna()
    )
    tail_stats = store(
        tail_stats,
        scratch,
        large=F.count_if(F.col("size") > tail_links),
        entry=F.max("entry"),
    )
    links = skew_join(links, tail_stats.rows, "tail")
    small_tail_hops = (
        links.filter(F.col("size") <= tail_links)
        .groupBy("tail")
        .applyInArrow(local_bfs, "person_id long, hops int")
    )
    if not tail_stats.figures["large"]:
        return small_tail_hops

    contracted_source = (
        F.when(F.isnull("hops"), F.col("source")).otherwise(source).alias("source")
    )
    large_tails = store(
        symmetrize_edges(
            links.filter(F.col("size") > tail_links).select(contracted_source, "target")
        ).distinct(),
        scratch,
    )
    frontier = create_small_df(
        links.sparkSession,
        [(source, tail_stats.figures["entry"])],
        "person_id long, hops int",
    )
    with indexed(large_tails.rows, large_tails.count) as index:
        shortcuts = _build_chain_shortcuts(large_tails.rows, source, scratch)
        return union_tables(
            small_tail_hops, _relax_with_shortcuts(index, shortcuts, frontier, scratch)
        )


def _expand_frontier(index: EdgeIndex, people: DataFrame) -> DataFrame:
    """Return the neighbours of ``people``, one row per edge, with ``hops`` incremented by one."""
    return index.send(people.toDF("source", "hops")).selectExpr(
        "target as person_id", "hops + 1 as hops"
    )


def _relax_with_shortcuts(
    index: EdgeIndex, shortcuts: DataFrame, distances: DataFrame, scratch: Folder
) -> DataFrame:
    """Relax edges and shortcuts until the distances converge (Bellman-Ford)."""
    improved, current = distances, None
    while True:
        shortcut_hops = skew_join(
            shortcuts, improved.toDF("source", "hops"), "source"
        ).selectExpr("target", "hops + length")
        merged = (
            union_tables(
                distances.withColumn("known", F.col("hops")),
                _expand_frontier(index, improved).union(shortcut_hops),
            )
            .groupBy("person_id")
            .agg(
                F.min("hops").alias("hops"),
                F.expr("min(hops) is distinct from min(known) as improved"),
            )
        )
        previous = current
        current = store(merged, scratch, improved=F.count_if("improved"))
        if previous:
            previous.folder.delete()
        distances = current.rows.drop("improved")
        improved = current.rows.filter("improved").drop("improved")
        if not current.figures["improved"]:
            return distances


def _build_chain_shortcuts(
    links: DataFrame, source_id: int, scratch: Folder
) -> DataFrame:
    """Return shortcut edges, weighted by ``length``, from both ends of every chain to each interior vertex.

    A chain is a path of degree-2 vertices. Each starts a walk in both directions, and the walks are
    concatenated by pointer jumping, so a chain of n vertices takes log n iterations.
    """
    chain_vertices = (
        links.groupBy("source")
        .agg(
            F.count("*").alias("degree"),
            F.min("target").alias("one"),
            F.max("target").alias("other"),
        )
        .filter((F.col("degree") == 2) & (F.col("source") != source_id))
    )
    min_neighbour = F.col("one")
    max_neighbour = F.col("other")
    initial_walks = chain_vertices.select(
        F.col("source").alias("start"),
        explode_rows(
            {"behind": min_neighbour, "end": max_neighbour},
            {"behind": max_neighbour, "end": min_neighbour},
        ),
        F.col("source").alias("before_end"),
        F.lit(1).alias("length"),
    )
    walks = store(initial_walks, scratch).rows
    previous_extended_count = None
    while True:
        continuations = walks.selectExpr(
            "start as end",
            "behind as before_end",
            "struct(end, before_end, length) as more",
        )
        doubled = walks.join(continuations, ["end", "before_end"], "left").selectExpr(
            "start",
            "behind",
            "coalesce(more.end, end) as end",
            "coalesce(more.before_end, before_end) as before_end",
            "length + coalesce(more.length, 0) as length",
            "more is not null as extended",
        )
        stored = store(doubled, scratch, extended=F.count_if("extended"))
        walks = stored.rows
        # Each iteration completes at least one walk on an open chain, so an unchanged count means only cycles remain.
        if stored.figures["extended"] in (0, previous_extended_count):
            return walks.filter("not extended").selectExpr(
                "end as source", "start as target", "length"
            )
        previous_extended_count = stored.figures["extended"]

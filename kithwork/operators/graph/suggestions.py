"""Friend-of-friend recommendations, ranked by the number of two-hop paths to each candidate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.operators.graph.degrees import vertex_degrees
from kithwork.operators.graph.links import directed_edges
from kithwork.operators.ranking import (
    first_free_positions,
    rank_within_group,
    top_per_group,
)
from kithwork.operators.reshape import union_tables, sum_or_zero
from kithwork.operators.skew import (
    join_many_to_many,
    join_materialized,
    skew_join,
    estimate_task_count,
)
from kithwork.workspace import StoredTable, store

# A vertex with a lower in-degree or out-degree produces few two-hop paths per edge, so it is never treated as a hub.
MIN_HUB_DEGREE = 64

# Maximum length of an adjacency list shuffled as one array. Its square bounds the paths per person in a single task.
_LONGEST_LIST = 1000


def friend_suggestions(
    friends: DataFrame, k: int = 10, min_hub_links: int = MIN_HUB_DEGREE
) -> DataFrame:
    """Return each person's exact top ``k`` candidates as ``position``, ``suggested_id`` and ``via_friends``.

    For most people, their friends' adjacency lists are shuffled as arrays, then counted and ranked in one task. For
    hubs, people with a long adjacency list and anyone who lists either, paths are spread across tasks as single rows.
    Hubs have too many paths even for that, so paths through them are never enumerated: see ``_count_hub_candidates``.
    """
    edges = store(
        directed_edges(friends),
        large_ids=F.count_if(F.col("target").try_cast("int").isNull()),
    )
    is_hub = _is_hub(edges.count, min_hub_links)
    is_high_degree = is_hub | (F.col("out") > _LONGEST_LIST)
    path_count = sum_or_zero(F.when(~is_high_degree, F.col("out") * F.col("in")))
    degrees = store(
        vertex_degrees(edges.rows),
        hubs=F.count_if(is_hub),
        wide=F.count_if(is_high_degree),
        paths=path_count,
    )
    first_hop = edges.rows.toDF("person_id", "friend")
    second_hop = edges.rows.toDF("friend", "suggested_id")
    num_tasks = estimate_task_count(
        friends.sparkSession, edges.count + degrees.figures["paths"]
    )
    ids_fit_int32 = not edges.figures["large_ids"]
    if not degrees.figures["wide"]:
        return _top_candidates(
            _count_via_adjacency_lists(first_hop, second_hop, num_tasks, ids_fit_int32),
            k,
        )

    high_degree_ids = store(
        degrees.rows.filter(is_high_degree).selectExpr("person_id as friend")
    )
    skewed_ids = store(
        join_materialized(first_hop, high_degree_ids, "friend", "left_semi")
        .select("person_id")
        .union(high_degree_ids.rows)
        .distinct()
    )
    hubs = (
        store(degrees.rows.filter(is_hub).selectExpr("person_id as friend")).rows
        if degrees.figures["hubs"]
        else None
    )
    low_degree_hops = (
        join_materialized(first_hop, skewed_ids, "person_id", "left_anti"),
        join_materialized(second_hop, high_degree_ids, "friend", "left_anti"),
    )
    skewed_counts = _count_for_high_degree(first_hop, second_hop, skewed_ids, hubs, k)
    return _top_candidates(
        _count_via_adjacency_lists(*low_degree_hops, num_tasks, ids_fit_int32), k
    ).union(_top_candidates(skewed_counts, k))


def _top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_per_group(
        candidates, "person_id", [F.desc("via_friends"), "suggested_id"], k
    )
    return top_k.select("person_id", "position", "suggested_id", "via_friends")


def _is_hub(edge_count: int, min_degree: int) -> Column:
    """Flag vertices with more two-hop paths through them than the graph has edges. At most sqrt(edge_count) qualify."""
    return (F.least("out", "in") >= min_degree) & (
        F.col("out").cast("double") * F.col("in") > edge_count
    )


def _count_via_adjacency_lists(
    first_hop: DataFrame, second_hop: DataFrame, num_tasks: int, ids_fit_int32: bool
) -> DataFrame:
    """Compute ``via_friends`` by shuffling one row per edge. With ``ids_fit_int32``, ids are downcast for the shuffle."""
    id_type = dict(second_hop.dtypes)["suggested_id"]
    compact_id = F.col("suggested_id").cast(
        "int" if ids_fit_int32 and id_type == "bigint" else id_type
    )
    adjacency_lists = store(
        second_hop.groupBy("friend").agg(F.collect_list(compact_id).alias("ids"))
    ).rows
    candidate_lists = first_hop.join(adjacency_lists, "friend").select(
        "person_id", "ids", F.lit(False).alias("listed")
    )
    return (
        candidate_lists.union(adjacency_lists.withColumn("listed", F.lit(True)))
        .repartition(num_tasks, "person_id")
        .select(
            "person_id",
            "listed",
            F.explode(F.col("ids").cast(f"array<{id_type}>")).alias("suggested_id"),
        )
        .filter("person_id <> suggested_id")
        .groupBy("person_id", "suggested_id")
        .agg(F.count("*").alias("via_friends"), F.max("listed").alias("listed"))
        .filter("not listed")
        .drop("listed")
    )


def _count_for_high_degree(
    first_hop: DataFrame,
    second_hop: DataFrame,
    skewed_ids: StoredTable,
    hubs: DataFrame | None,
    k: int,
) -> DataFrame:
    first_hop = store(
        join_materialized(first_hop, skewed_ids, "person_id", "left_semi")
    ).rows
    second_hop = join_materialized(
        second_hop, store(first_hop.select("friend").distinct()), "friend", "left_semi"
    )
    if hubs is not None:
        return _count_hub_candidates(first_hop, second_hop, hubs, k)
    return _count_paths(join_many_to_many(first_hop, second_hop, "friend"), first_hop)


def _count_paths(paths: DataFrame, first_hop: DataFrame) -> DataFrame:
    """Compute ``via_friends`` for each pair in ``paths``, excluding self-suggestions and existing friends."""
    existing_friends = first_hop.toDF("person_id", "suggested_id").withColumn(
        "listed", F.lit(True)
    )
    return (
        union_tables(paths.filter("person_id <> suggested_id"), existing_friends)
        .groupBy("person_id", "suggested_id")
        .agg(F.count("friend").alias("via_friends"), F.max("listed").alias("listed"))
        .filter(F.isnull("listed"))
        .drop("listed")
    )


def _count_hub_candidates(
    first_hop: DataFrame, second_hop: DataFrame, hubs: DataFrame, k: int
) -> DataFrame:
    """Return exact counts for a candidate set that is guaranteed to contain each person's top ``k``.

    People who list the same hubs form a group and share one ranking: the hubs' friends, ordered by how many of
    those hubs list them. A candidate reachable only through hubs can be in a person's top ``k`` only if it is among
    the first ``k`` entries of that ranking, excluding the person and their existing friends. So only those entries
    and the candidates reached through non-hub friends need to be scored.
    """
    hub_groups = store(
        first_hop.join(hubs, "friend", "left_semi")
        .groupBy("person_id")
        .agg(F.sort_array(F.collect_list("friend")).alias("hubs"))
    ).rows
    hub_path_counts = (
        skew_join(
            second_hop,
            hub_groups.select("hubs")
            .distinct()
            .withColumn("friend", F.explode("hubs")),
            "friend",
        )
        .groupBy("hubs", "suggested_id")
        .agg(F.count("*").alias("via_hubs"))
    )
    rankings = store(
        rank_within_group(hub_path_counts, "hubs", [F.desc("via_hubs"), "suggested_id"])
    ).rows

    excluded_pairs = first_hop.toDF("person_id", "suggested_id").union(
        hub_groups.select("person_id", "person_id")
    )
    excluded_positions = skew_join(
        skew_join(excluded_pairs, hub_groups, "person_id"),
        rankings,
        ["hubs", "suggested_id"],
    )
    eligible_positions = first_free_positions(
        hub_groups, excluded_positions, "person_id", k
    )
    hub_candidates = skew_join(
        skew_join(eligible_positions, hub_groups, "person_id"),
        rankings,
        ["hubs", "position"],
    )

    non_hub_paths = join_many_to_many(
        first_hop.join(hubs, "friend", "left_anti"), second_hop, "friend"
    )
    non_hub_counts = _count_paths(
        union_tables(non_hub_paths, hub_candidates.select("person_id", "suggested_id")),
        first_hop,
    )
    scored = skew_join(
        skew_join(non_hub_counts, hub_groups, "person_id", "left"),
        rankings,
        ["hubs", "suggested_id"],
        "left",
    )
    return scored.selectExpr(
        "person_id",
        "suggested_id",
        "via_friends + coalesce(via_hubs, 0) as via_friends",
    )

"""Tests for graph algorithms on topologies that are hard to scale: hubs, long chains and cycles."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from kithwork.operators.graph import (
    communities,
    components,
    links,
    pagerank,
    paths,
    suggestions,
    triangles,
)
from kithwork.plans import graph, graph_sql
from kithwork.sources.inputs import read_table, read_tables
from kithwork.workspace import cached, create_small_df
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    assert_rows,
    drop_cached_blocks,
    get_final_plan,
    make_friend_rows,
    collect_rows,
    fetch_sql_rows,
)


def make_graph_with_hubs(seed, num_vertices=150):
    """Return the edges of a sparse random graph with four hubs of high in-degree and out-degree."""
    rng = random.Random(seed)
    edges = [
        (rng.randrange(num_vertices), rng.randrange(num_vertices))
        for _ in range(2 * num_vertices)
    ]
    for hub, edge_prob in zip(rng.sample(range(num_vertices), 4), (0.9, 0.6, 0.4, 0.3)):
        edges += [
            (hub, vertex) for vertex in range(num_vertices) if rng.random() < edge_prob
        ]
        edges += [
            (vertex, hub) for vertex in range(num_vertices) if rng.random() < edge_prob
        ]
    return edges


def make_graph_with_chains():
    """Return the edges of a star with a long tail, a cycle and two unequal parallel chains, plus a separate ring."""
    ids = random.Random(3).sample(range(1, 10_000), 900)
    tail = ids[:500]
    cycle = ids[500:601]
    short = ids[601:640]
    long = ids[640:800]
    ring = ids[800:]
    chains = [
        [0, *tail],
        [0, *cycle, 0],
        [tail[250], *short, -1],
        [tail[250], *long, -1],
        [*ring, ring[0]],
        [-1, -2],
    ]
    return [(leaf, 0) for leaf in range(-9, -4)] + [
        edge for chain in chains for edge in pairwise(chain)
    ]


@pytest.fixture
def passes(monkeypatch):
    """Return a function that records a module's ``store`` calls, as a proxy for its passes over the graph."""

    def spy_on_store(module):
        calls, store = [], module.store
        monkeypatch.setattr(
            module,
            "store",
            lambda *args, **kwargs: calls.append(1) or store(*args, **kwargs),
        )
        return calls

    return spy_on_store


@pytest.mark.parametrize("seed", [1, 2])
def test_suggestions_are_exact_without_enumerating_hub_paths(
    spark, make_data, passes, seed
):
    data = make_data(friends=make_friend_rows(make_graph_with_hubs(seed)))
    store_calls = passes(suggestions)
    result = suggestions.friend_suggestions(
        read_table(spark, data, "friends"), min_hub_links=5
    )
    assert len(store_calls) > 2
    assert_matches_sql(result, data, graph_sql.FRIEND_SUGGESTIONS)


def test_suggestions_and_mutual_friends_scale_to_hub_with_billions_of_paths(spark):
    num_leaves = 60_000
    edges_df = spark.range(1, num_leaves + 1).selectExpr("id as source", "0L as target")
    friends = links.symmetrize_edges(edges_df).toDF("person_id", "my_friend")
    result = suggestions.friend_suggestions(friends)
    assert result.selectExpr(
        "count(*)", "max(suggested_id)", "max(via_friends)"
    ).first() == (10 * num_leaves, 11, 1)
    assert triangles.mutual_friends(friends).selectExpr(
        "count(*)", "sum(mutual_count)"
    ).first() == (num_leaves, 0)


@pytest.mark.parametrize("tail_links", [300, paths.MAX_TAIL_EDGES])
def test_bfs_traverses_long_chains_in_few_passes(spark, make_data, passes, tail_links):
    data = make_data(
        friends=make_friend_rows(make_graph_with_chains()), profiles=[(20_000,)]
    )
    store_calls = passes(paths)
    tables = read_tables(spark, data, "profiles", "friends")
    result = paths.degrees_of_separation(
        *tables, shortcuts_after=3, tail_links=tail_links
    )
    assert_matches_sql(result, data, graph_sql.DEGREES_OF_SEPARATION)
    assert result.agg(F.max("hops")).first()[0] == 500
    assert len(store_calls) < 30


def test_bfs_prunes_visited_edges_and_traverses_ladder_graph_in_few_passes(
    spark, make_data, passes, monkeypatch
):
    tree_edges = [(-1 - n % 50, -100 - n) for n in range(5000)] + [
        (0, -1 - n) for n in range(50)
    ]
    ladder_edges = [(n, n + 2) for n in range(398)] + [
        (n, n + 1) for n in range(0, 400, 2)
    ]
    store_calls = passes(paths)
    edge_counts = []
    indexed = paths.indexed
    monkeypatch.setattr(
        paths,
        "indexed",
        lambda df, count: edge_counts.append(count) or indexed(df, count),
    )
    result = graph.degrees_of_separation(
        spark, make_data(friends=make_friend_rows(tree_edges + ladder_edges)), source=0
    )
    assert_rows(
        result.filter("person_id >= 0").drop("source_id"),
        [(n, n // 2 + n % 2) for n in range(400)],
    )
    assert len(store_calls) < 16 and edge_counts[-1] < 2 * len(ladder_edges)


def test_degrees_of_separation_accepts_custom_source(spark, make_data):
    data = make_data(friends=make_friend_rows([(1, 2), (3, 2), (4, 5)]))
    hops_df = graph.degrees_of_separation(spark, data, source=1).select(
        "person_id", "hops"
    )
    assert_rows(hops_df, [(1, 0), (2, 1), (3, 2), (4, None), (5, None)])


def test_connected_components_are_correct_with_small_edge_chunks(
    spark, make_data, configure, passes
):
    edges = make_graph_with_chains()
    random.Random(4).shuffle(edges)
    data = make_data(friends=make_friend_rows(edges), profiles=[(20_000,)])
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    store_calls = passes(components)
    result = components.friend_components(
        *read_tables(spark, data, "profiles", "friends"), chunk_links=4
    )
    assert_matches_sql(result, data, graph_sql.FRIEND_COMPONENTS)
    assert 10 < len(store_calls) < 40


def test_edge_index_splits_hub_across_partitions_and_avoids_reshuffling_edges(
    spark, configure
):
    configure(LARGE_TABLE_CONF)
    edges = [(0, target) for target in range(2000)] + [
        (source, source + 1) for source in range(1, 4001)
    ]
    index = links.EdgeIndex(
        create_small_df(spark, edges, "source long, target long"), len(edges), 500
    )
    with cached(index.links):
        partition_sizes = [
            size
            for _, size in index.links.groupBy(F.spark_partition_id()).count().collect()
        ]
        messages_df = index.send(
            spark.range(4001).selectExpr("id as source", "-id as message")
        )
        assert get_final_plan(messages_df).count("ENSURE_REQUIREMENTS") == 1
        assert_rows(
            messages_df, [(source, target, -source) for source, target in edges]
        )
    assert max(partition_sizes) < 1000


def test_pagerank_is_independent_of_edge_partitioning(
    spark, make_data, configure, monkeypatch
):
    tables = read_tables(
        spark,
        make_data(friends=make_friend_rows(make_graph_with_hubs(5))),
        "profiles",
        "friends",
    )
    expected = collect_rows(pagerank.friend_influence(*tables, iterations=3))
    configure(LARGE_TABLE_CONF)
    monkeypatch.setattr(links, "_LINKS_PER_PARTITION", 70)
    assert_rows(pagerank.friend_influence(*tables, iterations=3), expected)


def test_pagerank_recovers_from_cache_eviction(spark, small_data, monkeypatch):
    expected = collect_rows(graph.friend_influence(spark, small_data, 3))
    store = pagerank.store
    monkeypatch.setattr(
        pagerank,
        "store",
        lambda *args, **kwargs: drop_cached_blocks(spark) or store(*args, **kwargs),
    )
    assert_rows(graph.friend_influence(spark, small_data, 3), expected)


MODULARITY_SQL = """
WITH ties AS (
    SELECT DISTINCT unnest([(person_id, my_friend), (my_friend, person_id)]) AS tie
    FROM friends WHERE person_id <> my_friend
)
SELECT sum(inside / total - (ends / total) ** 2) FROM (
    SELECT count(*) FILTER (a.community_id = b.community_id) AS inside, count(*) AS ends,
           sum(count(*)) OVER () AS total
    FROM ties JOIN result a ON a.person_id = tie[1] JOIN result b ON b.person_id = tie[2]
    GROUP BY a.community_id
)
"""


@pytest.mark.parametrize("tables", ["small_data", "medium_data"])
def test_communities_have_high_modularity_and_do_not_span_components(
    spark, request, tables
):
    data = request.getfixturevalue(tables)
    result = graph.friend_communities(spark, data)
    assert fetch_sql_rows(data, MODULARITY_SQL, result=result)[0][0] >= 0.45
    expected_sql = f"""
        SELECT person_id, min(person_id) OVER circle, count(*) OVER circle
        FROM ({graph_sql.FRIEND_COMPONENTS}) LEFT JOIN result USING (person_id) WHERE component_size > 1
        WINDOW circle AS (PARTITION BY component_id, community_id)
    """
    assert_rows(result, fetch_sql_rows(data, expected_sql, result=result))


def test_communities_are_refined_until_modularity_stops_increasing(
    spark, small_data, monkeypatch
):
    scores, modularity = [], communities._modularity
    monkeypatch.setattr(
        communities,
        "_modularity",
        lambda *args: scores.append(modularity(*args)) or scores[-1],
    )
    result = graph.friend_communities(spark, small_data)
    assert scores[:-1] == sorted(set(scores[:-1])) and scores[-1] <= scores[-2]
    assert fetch_sql_rows(small_data, MODULARITY_SQL, result=result)[0][
        0
    ] == pytest.approx(max(scores))


def test_incremental_sweeps_evaluate_fewer_vertices_and_match_full_sweeps(
    spark, small_data, monkeypatch
):
    active_counts = []
    original_choose = communities._choose

    def choose_spy(voters, votes, vertices_df, *args):
        active_counts.append(vertices_df.count())
        return original_choose(voters, votes, vertices_df, *args)

    monkeypatch.setattr(communities, "_choose", choose_spy)
    result = collect_rows(graph.friend_communities(spark, small_data))
    assert active_counts[0] == len(result) and active_counts[-1] < len(result) / 2
    monkeypatch.setattr(communities, "_due", lambda *_: None)
    monkeypatch.setattr("kithwork.operators.skew.BROADCAST_ROWS", 0)
    assert_rows(graph.friend_communities(spark, small_data), result)


def test_communities_recover_planted_cliques_despite_hub_and_repartitioning(
    spark, make_data
):
    cliques = [range(start, start + 12) for start in range(1, 97, 12)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)] + [
        (n, 1000) for n in range(1, 97)
    ]
    friends = read_table(
        spark,
        make_data(friends=make_friend_rows([*edges, (5, 5), (None, 5), (200, 201)])),
        "friends",
    )
    result = communities.friend_communities(friends)
    expected = [
        (person_id, clique[0])
        for clique in [*cliques, (200, 201)]
        for person_id in clique
    ]
    assert_rows(
        result.filter("person_id <> 1000").select("person_id", "community_id"), expected
    )
    assert_rows(communities.friend_communities(friends.repartition(5)), result)

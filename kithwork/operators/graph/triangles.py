"""Count mutual friends per edge by triangle enumeration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.operators.graph.links import symmetrize_edges, undirected_edges
from kithwork.operators.reshape import explode_rows, union_tables
from kithwork.operators.skew import skew_join
from kithwork.workspace import create_scratch_folder, store


def mutual_friends(friends: DataFrame) -> DataFrame:
    """Return the exact ``mutual_count`` of shared friends and the Jaccard ``overlap`` for every undirected edge.

    Each edge is oriented towards its higher-degree endpoint (Schank and Wagner, 2005). With M edges, this bounds
    out-degree by sqrt(2M) and leaves hubs with very few outgoing edges, so adjacency lists stay short. Intersecting
    the lists of each edge's endpoints finds every triangle once, without enumerating pairs of a hub's neighbours.
    """
    with create_scratch_folder(friends.sparkSession) as scratch:
        oriented_edges = store(
            _orient_by_degree(store(undirected_edges(friends), scratch).rows)
        ).rows
    adjacency_lists = oriented_edges.groupBy("lesser").agg(F.collect_list("greater"))
    edges_with_neighbours = skew_join(
        adjacency_lists.toDF("lesser", "of_lesser")
        .filter("size(of_lesser) > 1")
        .withColumn("greater", F.explode("of_lesser")),
        adjacency_lists.toDF("greater", "of_greater"),
        "greater",
    )
    lesser = F.col("lesser")
    greater = F.col("greater")
    third = F.col("third")
    triangle_edges = edges_with_neighbours.select(
        "lesser",
        "greater",
        F.explode(F.array_intersect("of_lesser", "of_greater")).alias("third"),
    ).select(
        explode_rows(
            {"lesser": lesser, "greater": greater},
            {"lesser": lesser, "greater": third},
            {"lesser": greater, "greater": third},
        )
    )
    union_size = F.col("link_ends") - 2 - F.col("mutual_count")
    return (
        union_tables(oriented_edges, triangle_edges)
        .groupBy("lesser", "greater")
        .agg(
            (F.count("*") - 1).alias("mutual_count"),
            F.max("link_ends").alias("link_ends"),
        )
        .select(
            F.least(lesser, greater).alias("person_a"),
            F.greatest(lesser, greater).alias("person_b"),
            "mutual_count",
            F.when(union_size > 0, F.col("mutual_count") / union_size)
            .otherwise(0.0)
            .alias("overlap"),
        )
    )


def _orient_by_degree(edges: DataFrame) -> DataFrame:
    """Orient each edge from ``lesser`` to ``greater`` by degree, then id. ``link_ends`` is the sum of both degrees."""
    degrees = symmetrize_edges(edges).groupBy("source").count()
    with_degrees = skew_join(
        skew_join(edges, degrees.toDF("source", "source_degree"), "source"),
        degrees.toDF("target", "target_degree"),
        "target",
    )
    return with_degrees.selectExpr(
        "if(source_degree <= target_degree, source, target) as lesser",
        "if(source_degree <= target_degree, target, source) as greater",
        "source_degree + target_degree as link_ends",
    )

"""Analytics jobs on the friendship graph."""

from pyspark.sql import DataFrame, SparkSession

from kithwork.operators.graph import (
    communities,
    components,
    degrees,
    pagerank,
    paths,
    suggestions,
    triangles,
)
from kithwork.sources.inputs import Data, read_table, read_tables


def degree_distribution(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the in-degree and out-degree distributions of the friendship graph."""
    return degrees.degree_distribution(*read_tables(spark, data, "profiles", "friends"))


def friend_reciprocity(spark: SparkSession, data: Data) -> DataFrame:
    """Count each person's reciprocal and one-way friendships."""
    return degrees.friend_reciprocity(read_table(spark, data, "friends"))


def mutual_friends(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the mutual friend count and neighbourhood overlap for each friendship."""
    return triangles.mutual_friends(read_table(spark, data, "friends"))


def friend_suggestions(spark: SparkSession, data: Data, k: int = 10) -> DataFrame:
    """Recommend up to k friends of friends per person, ranked by how many of the person's friends list them."""
    return suggestions.friend_suggestions(read_table(spark, data, "friends"), k)


def friend_components(spark: SparkSession, data: Data) -> DataFrame:
    """Find the connected components of the friendship graph."""
    return components.friend_components(
        *read_tables(spark, data, "profiles", "friends")
    )


def friend_influence(
    spark: SparkSession, data: Data, iterations: int = 20
) -> DataFrame:
    """Score people by PageRank, which gives more weight to incoming edges from highly ranked people."""
    return pagerank.friend_influence(
        *read_tables(spark, data, "profiles", "friends"), iterations
    )


def degrees_of_separation(
    spark: SparkSession, data: Data, source: int | None = None
) -> DataFrame:
    """Compute each person's shortest-path distance from `source` (default: the person with the highest in-degree)."""
    return paths.degrees_of_separation(
        *read_tables(spark, data, "profiles", "friends"), source
    )


def friend_communities(
    spark: SparkSession, data: Data, min_gain: float = 0.0
) -> DataFrame:
    """Detect communities in the friendship graph, iterating until modularity stops improving."""
    return communities.friend_communities(read_table(spark, data, "friends"), min_gain)

"""In-degree, out-degree and reciprocity metrics for the friend graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithwork.operators.graph.links import directed_edges, raw_edges
from kithwork.operators.people import registered_ids
from kithwork.operators.reshape import explode_rows


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return the ``out`` and ``in`` degree of every ``person_id`` with at least one edge."""
    endpoints = explode_rows(
        {"person_id": F.col("source"), "outgoing": F.lit(True)},
        {"person_id": F.col("target"), "outgoing": F.lit(False)},
    )
    return (
        edges.select(endpoints)
        .groupBy("person_id")
        .agg(
            F.count_if("outgoing").alias("out"),
            F.count_if(~F.col("outgoing")).alias("in"),
        )
    )


def degree_distribution(profiles: DataFrame, friends: DataFrame) -> DataFrame:
    """Count the registered people with exactly, and with at least, each ``degree`` per ``direction``.

    A graph with M edges has at most sqrt(2M) + 1 distinct degrees, so the cumulative sum runs over few rows.
    """
    degree_desc_window = Window.partitionBy("direction").orderBy(F.desc("degree"))
    return (
        registered_ids(profiles)
        .join(vertex_degrees(directed_edges(friends)), "person_id", "left")
        .fillna(0)
        .unpivot([], ["out", "in"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("people"))
        .withColumn("people_at_least", F.sum("people").over(degree_desc_window))
    )


def friend_reciprocity(friends: DataFrame) -> DataFrame:
    """Count reciprocal (``two_way``), outgoing-only (``only_listed``) and incoming-only (``only_listed_by``) edges per person."""
    is_low_to_high = F.col("source") < F.col("target")
    pairs = (
        raw_edges(friends)
        .groupBy(
            F.least("source", "target").alias("low"),
            F.greatest("source", "target").alias("high"),
        )
        .agg(
            F.bool_or(is_low_to_high).alias("low_lists"),
            F.bool_or(~is_low_to_high).alias("high_lists"),
        )
    )
    endpoints = explode_rows(
        {
            "person_id": F.col("low"),
            "lists": F.col("low_lists"),
            "listed": F.col("high_lists"),
        },
        {
            "person_id": F.col("high"),
            "lists": F.col("high_lists"),
            "listed": F.col("low_lists"),
        },
    )
    return (
        pairs.select(endpoints)
        .groupBy("person_id")
        .agg(
            F.count_if(F.col("lists") & F.col("listed")).alias("two_way"),
            F.count_if(~F.col("listed")).alias("only_listed"),
            F.count_if(~F.col("lists")).alias("only_listed_by"),
        )
    )

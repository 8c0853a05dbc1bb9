"""PageRank over the directed friend graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.operators.graph.degrees import vertex_degrees
from kithwork.operators.graph.links import directed_edges, indexed
from kithwork.operators.people import registered_ids
from kithwork.operators.reshape import union_tables, sum_or_zero
from kithwork.workspace import create_scratch_folder, store


def friend_influence(
    profiles: DataFrame, friends: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each person's PageRank ``score`` after exactly ``iterations`` updates. Scores start at 1 and always average 1.

    The score of dangling vertices (no outgoing edges) is redistributed evenly across all vertices. Its total is
    collected as an observed metric while the scores are written, so each iteration is a single job.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    dangling_mass = sum_or_zero(F.when(F.col("out") == 0, F.col("score")))
    with create_scratch_folder(friends.sparkSession) as scratch:
        edges = store(directed_edges(friends), scratch)
        vertices = vertex_degrees(edges.rows).join(
            registered_ids(profiles), "person_id", "full"
        )
        scores = store(
            vertices.selectExpr("person_id", "coalesce(out, 0) as out", "1D as score"),
            scratch,
            idle=dangling_mass,
        )
        with indexed(edges.rows, edges.count) as index:
            for remaining in reversed(range(iterations)):
                messages = scores.rows.filter("out > 0").selectExpr(
                    "person_id as source", "score / out as share"
                )
                contributions = index.send(messages).selectExpr(
                    "target as person_id", "share"
                )
                base_score = (
                    1
                    - damping
                    + damping * scores.figures["idle"] / max(scores.count, 1)
                )
                updated = (
                    union_tables(contributions, scores.rows.select("person_id", "out"))
                    .groupBy("person_id")
                    .agg(
                        F.max("out").alias("out"),
                        (base_score + damping * sum_or_zero("share")).alias("score"),
                    )
                )
                previous_scores, scores = scores, store(
                    updated, scratch if remaining else None, idle=dangling_mass
                )
                previous_scores.folder.delete()
    return scores.rows.select("person_id", "score")

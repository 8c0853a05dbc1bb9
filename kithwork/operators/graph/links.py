"""Build graph edges from the friends table. Duplicates, self-loops and rows with a null id add no edge."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.operators.reshape import explode_rows
from kithwork.workspace import cached, create_small_df

_LINKS_PER_PARTITION = 4_000_000
_MAX_PARTITIONS = 100_000


def raw_edges(friends: DataFrame) -> DataFrame:
    """Return directed edges from ``source`` to ``target``, including duplicates."""
    return friends.filter("person_id <> my_friend").selectExpr(
        "person_id as source", "my_friend as target"
    )


def directed_edges(friends: DataFrame) -> DataFrame:
    """Return deduplicated directed edges from ``source`` to ``target``."""
    return raw_edges(friends).distinct()


def undirected_edges(friends: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges, normalized so that ``source`` is less than ``target``."""
    normalized = raw_edges(friends).selectExpr(
        "least(source, target)", "greatest(source, target)"
    )
    return normalized.toDF("source", "target").distinct()


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return every edge and its reverse, copying any other columns to both rows."""
    source, target = F.col("source"), F.col("target")
    other_cols = [name for name in links.columns if name not in ("source", "target")]
    return links.select(
        explode_rows(
            {"source": source, "target": target}, {"source": target, "target": source}
        ),
        *other_cols,
    )


class EdgeIndex:
    """Edges partitioned and sorted by source once, for reuse by iterative algorithms.

    Each iteration then shuffles only one message per vertex, never the edges. To handle skew, the edges of a hub
    (a vertex with more edges than the average partition) are salted, and its message is replicated for each salt.
    """

    def __init__(
        self,
        links: DataFrame,
        link_count: int,
        links_per_partition: int = _LINKS_PER_PARTITION,
    ):
        spark = links.sparkSession
        parallelism = spark.sparkContext.defaultParallelism
        num_partitions = min(
            max(parallelism, link_count // links_per_partition), _MAX_PARTITIONS
        )
        partition_size = max(1, math.ceil(link_count / num_partitions))
        # Safe to collect: there are always fewer hubs than partitions.
        hubs = (
            links.groupBy("source")
            .count()
            .filter(F.col("count") > partition_size)
            .collect()
        )
        self._key = ["source"]
        self._hubs = None
        if hubs:
            salt_counts = [
                (source, math.ceil(4 * count / partition_size))
                for source, count in hubs
            ]
            self._hubs = F.broadcast(
                create_small_df(spark, salt_counts, "source long, slices int")
            )
            self._key.append("slice")
            links = self._with_slice(links, F.pmod(F.hash("target"), F.col("slices")))
        self.links = links.repartition(num_partitions, *self._key).sortWithinPartitions(
            *self._key
        )

    def _with_slice(self, df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(self._hubs, "source", "left").fillna({"slices": 1})
        return with_salt_counts.withColumn("slice", salt).drop("slices")

    def send(self, messages: DataFrame) -> DataFrame:
        """Join ``messages``, which has one row per ``source``, to each source's outgoing edges."""
        if self._hubs is not None:
            messages = self._with_slice(
                messages, F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
            )
        return self.links.join(messages, self._key).drop("slice")


@contextmanager
def indexed(links: DataFrame, link_count: int) -> Iterator[EdgeIndex]:
    """Yield a cached ``EdgeIndex`` over materialized edges, from which lost partitions can be recomputed."""
    index = EdgeIndex(links, link_count, _LINKS_PER_PARTITION)
    with cached(index.links):
        yield index

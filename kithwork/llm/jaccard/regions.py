"""Voronoi partitioning around pivots, with replication windows derived from the triangle inequality.

Each set's home region is that of its nearest pivot. Suppose ``x`` matches a set whose home pivot is ``q``,
and ``p`` is the pivot nearest to ``x``. Then ``d(x, q) <= d(x, p) + 2 reach``, and ``d(x, q) <= radius(q) + reach``.
The sets that satisfy both bounds form the window of ``q`` and are replicated to its region. Each region
therefore contains every match of its home sets (Jacox and Samet, 2008; Silva and Reed, 2012).

``sets`` has one row per distinct set: ``node``, ``size`` and ``shingles``. A membership table has the columns
``pivot``, ``node``, ``distance`` and ``home``. A pivot is itself a node and a home member of its own region.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithwork.folders import Folder
from kithwork.functions.barriers import with_pushdown_barrier
from kithwork.llm.jaccard.space import SimilarityThreshold
from kithwork.operators.ranking import top_per_group
from kithwork.operators.skew import skew_join
from kithwork.workspace import store

MEMBER_COLUMNS = ["pivot", "node", "distance", "home"]

_PIVOTS_PER_SPLIT = 8
# Accept a split only if at most this fraction of the region's comparisons remains, which guarantees termination.
_MAX_SPLIT_COST_RATIO = 0.75


def build_initial_regions(
    sets: DataFrame, threshold: SimilarityThreshold, scratch: Folder
) -> DataFrame:
    """Partition the sets into initial regions and return the membership table.

    Unrelated texts are all at distance 1 from one another, so sampling a few pivots would put every set into
    every window. Instead, one pivot is selected per neighbourhood, and each set finds nearby pivots by prefix
    filtering on its rarest shingles. Sets with no pivot within the radius are partitioned again in the same
    way with a smaller radius. At radius 0, every set that is still unassigned becomes a pivot.
    """
    max_distance = threshold.reach
    max_radius = min(2 * max_distance, (1 - max_distance) / 2)
    summaries = store(
        _build_set_summaries(sets, max_distance, max_radius + max_distance), scratch
    )
    unassigned = summaries.rows
    unassigned_count = summaries.count
    levels = []
    for radius in (max_radius, max_radius / 2, 0.0):
        pivots = (
            _select_pivots(unassigned, radius + max_distance) if radius else unassigned
        )
        candidates = _with_nearest_pivot(
            _with_pivot_distance(
                _find_candidate_pivots(summaries.rows, pivots, radius + max_distance),
                sets,
            ),
            "node",
        )
        candidates = candidates.join(
            unassigned.select("node", F.lit(True).alias("outside")), "node", "left"
        )
        is_home = (
            F.isnotnull("outside") & F.col("is_nearest") & (F.col("distance") <= radius)
        )
        level = store(
            candidates.withColumn("home", is_home), scratch, homes=F.count_if("home")
        )
        levels.append(level.rows)
        unassigned_count -= level.figures["homes"]
        if not unassigned_count:
            break
        unassigned = unassigned.join(level.rows.filter("home"), "node", "left_anti")
    return store(
        _assign_region_members(reduce(DataFrame.union, levels), max_distance).select(
            MEMBER_COLUMNS
        ),
        scratch,
    ).rows


def refine(
    members: DataFrame,
    sets: DataFrame,
    threshold: SimilarityThreshold,
    in_core: Column,
    leaf_pairs: int,
    scratch: Folder,
) -> DataFrame:
    """Recursively split the regions that need more than ``leaf_pairs`` comparisons around new pivots.

    A region is left unsplit if it is so dense that its windows would contain nearly all of its members.
    """
    leaf_regions = []
    while (
        oversized := store(
            _count_comparisons(members, in_core).filter(F.col("pairs") > leaf_pairs),
            scratch,
        )
    ).count:
        parent_members = skew_join(
            members, oversized.rows, "pivot", "left_semi"
        ).withColumnRenamed("pivot", "parent")
        is_parent = F.col("node") == F.col("parent")
        eligible = parent_members.filter(F.col("home") & (is_parent | ~in_core))
        pivots = top_per_group(
            eligible, "parent", [~is_parent, F.xxhash64("node")], _PIVOTS_PER_SPLIT
        )
        pairs = skew_join(
            parent_members.drop("distance"),
            pivots.select("parent", F.col("node").alias("pivot")),
            "parent",
        )
        candidates = _with_nearest_pivot(
            _with_pivot_distance(pairs, sets), "parent", "node"
        )
        candidates = store(
            candidates.withColumn("home", F.col("home") & F.col("is_nearest")), scratch
        ).rows
        subregions = _assign_region_members(candidates, threshold.reach)

        split_costs = (
            _count_comparisons(subregions, in_core, "parent")
            .groupBy("parent")
            .agg(F.sum("pairs").alias("after"))
        )
        improved = split_costs.join(
            oversized.rows.toDF("parent", "before"), "parent"
        ).filter(f"after <= {_MAX_SPLIT_COST_RATIO} * before")
        accepted_splits = store(improved.select("parent"), scratch)
        if not accepted_splits.count:
            break
        leaf_regions.append(
            skew_join(members, accepted_splits.rows.toDF("pivot"), "pivot", "left_anti")
        )
        members = store(
            skew_join(subregions, accepted_splits.rows, "parent", "left_semi").select(
                MEMBER_COLUMNS
            ),
            scratch,
        ).rows
    return reduce(DataFrame.unionByName, leaf_regions, members)


def _count_comparisons(members: DataFrame, in_core: Column, *keys: str) -> DataFrame:
    """Count the (home set, member) ``pairs`` that each region must compare, excluding pairs within its core."""
    is_home = F.col("home")
    total_pairs = F.count_if(is_home).cast("double") * F.count("*")
    core_pairs = F.count_if(is_home & in_core).cast("double") * F.count_if(in_core)
    return members.groupBy(*keys, "pivot").agg(
        (total_pairs - core_pairs).alias("pairs")
    )


def _build_set_summaries(
    sets: DataFrame, max_distance: float, max_search_distance: float
) -> DataFrame:
    """Summarize each set that may have a match: its ``rarest`` shared shingles, ``rank`` and ``own`` count.

    ``own`` counts shingles unique to the set. Rank peaks at the centre of a large cluster, where even the rarest are frequent.
    """
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").count().filter("count > 1")
    shared_shingles = (
        skew_join(postings, shingle_counts, "shingle")
        .repartition("node")
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared"))
        .withColumn("own", F.col("size") - F.size("shared"))
        .filter(F.col("own") <= max_distance * F.col("size"))
    )
    prefix_counts = F.slice(F.col("shared.count"), 1, _prefix_length(max_distance))
    mean_frequency = F.aggregate(
        prefix_counts, F.col("own"), lambda acc, count: acc + count
    ) / (F.size(prefix_counts) + F.col("own"))
    rank = F.shiftleft(
        F.floor(1000 * F.log(mean_frequency)), 40
    ) + F.shiftrightunsigned(F.xxhash64("node"), 24)
    rarest = F.slice(F.col("shared.shingle"), 1, _prefix_length(max_search_distance))
    return shared_shingles.select(
        "node", "size", "own", rank.alias("rank"), rarest.alias("rarest")
    )


def _prefix_length(distance: float) -> Column:
    """Return the length of the ``rarest`` prefix in which any two sets within ``distance`` must share a shingle."""
    return (F.floor(distance * F.col("size")) + 1 - F.col("own")).cast("int")


def _explode_prefix_shingles(summaries: DataFrame, distance: float) -> DataFrame:
    shingle = F.explode(F.slice("rarest", 1, _prefix_length(distance)))
    return summaries.select("node", "size", "rank", shingle.alias("shingle"))


def _select_pivots(unassigned: DataFrame, distance: float) -> DataFrame:
    """Select the sets that have the highest rank for every one of their prefix shingles.

    Each shingle then maps to at most one pivot, so pivot lookup stays linear even in a very large cluster.
    """
    top_ranked = (
        _explode_prefix_shingles(unassigned, distance)
        .groupBy("shingle")
        .agg(F.max_by("node", "rank").alias("node"))
    )
    return unassigned.join(top_ranked.groupBy("node").count(), "node").filter(
        F.col("count") == _prefix_length(distance)
    )


def _find_candidate_pivots(
    summaries: DataFrame, pivots: DataFrame, distance: float
) -> DataFrame:
    """Return candidate (``node``, ``pivot``) pairs, a superset of the pairs within ``distance``."""
    pivot_index = _explode_prefix_shingles(pivots, distance).selectExpr(
        "shingle", "node as pivot", "size as pivot_size"
    )
    return (
        skew_join(_explode_prefix_shingles(summaries, distance), pivot_index, "shingle")
        .filter(
            F.least("size", "pivot_size")
            >= (1 - distance) * F.greatest("size", "pivot_size")
        )
        .select("node", "pivot")
        .distinct()
    )


def _with_pivot_distance(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the exact Jaccard ``distance`` between each ``node`` and its ``pivot``."""
    with_node_shingles = skew_join(pairs, sets.select("node", "shingles"), "node")
    with_both_shingles = skew_join(
        with_node_shingles,
        sets.selectExpr("node as pivot", "shingles as pivot_shingles"),
        "pivot",
    )
    intersection_size = F.size(F.array_intersect("shingles", "pivot_shingles"))
    total_size = F.size("shingles") + F.size("pivot_shingles")
    with_sizes = with_both_shingles.select(
        *pairs.columns,
        with_pushdown_barrier(common=intersection_size, total=total_size),
    )
    return with_sizes.selectExpr(
        *pairs.columns, "1 - common / (total - common) as distance"
    )


def _with_nearest_pivot(distances: DataFrame, *keys: str) -> DataFrame:
    by_distance = Window.partitionBy(*keys).orderBy("distance", "pivot")
    return distances.withColumns(
        {
            "nearest": F.first("distance").over(by_distance),
            "is_nearest": F.row_number().over(by_distance) == 1,
        }
    )


def _assign_region_members(candidates: DataFrame, max_distance: float) -> DataFrame:
    radii = (
        candidates.filter("home")
        .groupBy("pivot")
        .agg(F.max("distance").alias("radius"))
    )
    upper_bound = F.least(
        F.col("nearest") + 2 * max_distance, F.col("radius") + max_distance
    )
    return skew_join(candidates, radii, "pivot").filter(
        F.col("distance") <= upper_bound
    )

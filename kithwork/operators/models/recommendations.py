"""Recommend pages that a visitor has not opened yet."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.functions.times import DEFAULT_CUTOFF, timestamp_ntz_literal
from kithwork.operators.graph.suggestions import friend_suggestions
from kithwork.operators.models.inactivity import HORIZON_DAYS
from kithwork.operators.models.logistic import fit_logistic
from kithwork.operators.ranking import (
    first_free_positions,
    add_global_position,
    pin,
    top_per_group,
)
from kithwork.operators.reshape import union_tables
from kithwork.operators.skew import (
    SaltedKey,
    join_materialized,
    skew_join,
    aggregate_by_key,
)
from kithwork.workspace import store

_VISITOR_PAGE_KEY = ["by_who", "what_page"]

# Timestamps are bucketed into periods: before or within the label window that the model is trained on.
_EARLY, _LATELY, _AT_CUTOFF = range(3)
# This many top-ranked pages contain enough unseen pages for nearly every visitor.
_HEAD_PAGES = 500


def recommend_pages(
    access_logs: DataFrame,
    friends: DataFrame,
    cutoff: datetime = DEFAULT_CUTOFF,
    k: int = 10,
    horizon_days: int = HORIZON_DAYS,
    breadth: int = 3,
) -> DataFrame:
    """Recommend ``k`` unseen pages, ranked by ``position``, to everyone who visited someone else before ``cutoff``.

    A visitor's candidates are the people they list, those who list them, the ``breadth`` times ``k`` people listed
    by most of their friends, and the ``k`` most visited pages they have not seen. Candidates are scored by a
    logistic regression trained on first visits in the last ``horizon_days`` before the cutoff.
    """
    label_start = cutoff - timedelta(days=horizon_days)
    accesses = _pairs_before(
        access_logs.select(*_VISITOR_PAGE_KEY, "access_time"),
        "visited",
        label_start,
        cutoff,
    )
    visits = store(
        aggregate_by_key(
            accesses, "by_who", lambda df: _min_per_key(df, _VISITOR_PAGE_KEY)
        )
    ).rows
    page_ranks = add_global_position(
        pin(visits.groupBy("what_page").count().orderBy(F.desc("count"), "what_page"))
    )
    page_ranks = store(
        page_ranks.selectExpr("what_page", "position as rank", "count as audience")
    ).rows
    visitors = store(
        visits.groupBy("by_who").agg(
            F.min("visited").alias("joined"), F.count("*").alias("seen")
        )
    ).rows
    popular = store(
        _top_unseen_pages(visitors, visits.select(_VISITOR_PAGE_KEY), page_ranks, k)
    )
    friend_events = friends.select(
        "person_id", "my_friend", F.col("friendship_date").cast("timestamp_ntz")
    )
    listings = _pairs_before(friend_events, "listed", label_start, cutoff)
    suggestions = friend_suggestions(
        listings.select(_VISITOR_PAGE_KEY).toDF("person_id", "my_friend"), breadth * k
    )
    suggestions = suggestions.drop("position").toDF(*_VISITOR_PAGE_KEY, "via_friends")

    interactions = union_tables(
        visits, listings, listings.toDF("what_page", "by_who", "listed_back")
    )
    visitor_key = SaltedKey(
        interactions.groupBy("by_who").count(),
        interactions.count() + (breadth + 1) * popular.count,
    )
    candidates = store(
        _generate_candidates(
            visitor_key,
            union_tables(interactions, suggestions),
            popular.rows,
            visitors,
            page_ranks,
        )
    ).rows
    features = _features(F.lit(_LATELY))
    train_df = candidates.filter(F.col("joined") == _EARLY).withColumns(
        {**features, "taken": F.isnotnull("visited")}
    )
    probability = fit_logistic(train_df, list(features), "taken").alias("chance")

    unseen = candidates.filter(F.isnull("visited")).withColumns(
        _features(F.lit(_AT_CUTOFF))
    )
    ranking_order = [F.desc("chance"), F.desc("audience"), "what_page"]
    top_k = top_per_group(
        unseen.select(*_VISITOR_PAGE_KEY, "audience", probability),
        "by_who",
        ranking_order,
        k,
    )
    return top_k.select("by_who", "position", "what_page")


def _pairs_before(
    events: DataFrame, name: str, label_start: datetime, cutoff: datetime
) -> DataFrame:
    """Return the non-self pairs in (id, id, time) events before ``cutoff``, with their period in column ``name``."""
    period = F.when(
        F.col("time") < timestamp_ntz_literal(label_start), _EARLY
    ).otherwise(_LATELY)
    before_cutoff = events.toDF(*_VISITOR_PAGE_KEY, "time").filter(
        F.col("time") < timestamp_ntz_literal(cutoff)
    )
    return before_cutoff.filter("by_who <> what_page").select(
        *_VISITOR_PAGE_KEY, period.alias(name)
    )


def _min_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(keys).agg(
        *(F.min(name).alias(name) for name in df.columns if name not in keys)
    )


def _generate_candidates(
    visitor_key: SaltedKey,
    signals: DataFrame,
    popular: DataFrame,
    visitors: DataFrame,
    page_ranks: DataFrame,
) -> DataFrame:
    """Return each visitor's deduplicated candidate pages, with pair, page and visitor attributes.

    Popular pages are kept down to the rank of the visitor's last unseen one, so that recently visited ones serve
    as training examples. Pages visited before the label window are dropped: they are neither examples nor unseen.
    """
    partitioned = visitor_key.deal(
        union_tables(signals, popular.select(_VISITOR_PAGE_KEY)), "what_page"
    )
    pairs = _min_per_key(partitioned, [*visitor_key.columns, "what_page"]).filter(
        ~F.col("visited").eqNullSafe(_EARLY)
    )
    max_ranks = popular.groupBy("by_who").agg(F.max("rank").alias("depth"))
    enriched = visitor_key.join(pairs, visitors.drop("seen").join(max_ranks, "by_who"))
    is_unconnected = F.isnull(F.coalesce("listed", "listed_back", "via_friends"))
    # No adjacent step is partitioned by page, so Spark can split a skewed page in this plain join.
    ranked = enriched.withColumn("depth", F.when(is_unconnected, F.col("depth"))).join(
        page_ranks, "what_page"
    )
    return ranked.filter("depth is null or rank <= depth").drop("rank", "depth")


def _features(as_of_period: Column) -> dict[str, Column]:
    def occurred_earlier(period_col: str) -> Column:
        return F.coalesce(F.col(period_col) < as_of_period, F.lit(False))

    def quantize_log2(value: Column) -> Column:
        return F.round(4 * F.log2(value)) / 4

    is_friend = occurred_earlier("listed")
    popularity = quantize_log2(F.col("audience"))
    return {
        "lists": is_friend,
        "is_listed": occurred_earlier("listed_back"),
        "in_circle": F.isnotnull("via_friends"),
        "closeness": quantize_log2(F.coalesce("via_friends", F.lit(1))),
        "fame_of_friend": F.when(is_friend, popularity).otherwise(0.0),
        "fame_of_stranger": F.when(is_friend, 0.0).otherwise(popularity),
    }


def _top_unseen_pages(
    visitors: DataFrame, visited: DataFrame, page_ranks: DataFrame, k: int
) -> DataFrame:
    """Return each visitor's ``k`` top-ranked pages, excluding their own page and those in ``visited``.

    These lie within the first ``seen`` + 1 + ``k`` ranks, so the head of the ranking is enough for most visitors.
    """
    excluded = visited.union(visitors.select("by_who", "by_who"))
    heavy_visitors = store(
        visitors.filter(F.col("seen") + 1 + k > _HEAD_PAGES).select("by_who")
    )
    in_head = F.col("rank") <= _HEAD_PAGES
    excluded_head = excluded.join(F.broadcast(page_ranks.filter(in_head)), "what_page")
    excluded_tail = skew_join(
        join_materialized(excluded, heavy_visitors, "by_who", "left_semi"),
        page_ranks.filter(~in_head),
        "what_page",
    )
    excluded_ranks = excluded_head.unionByName(excluded_tail).selectExpr(
        "by_who", "rank as position"
    )
    unseen_ranks = first_free_positions(
        visitors, excluded_ranks, "by_who", k
    ).withColumnRenamed("position", "rank")
    return skew_join(unseen_ranks, page_ranks, "rank")

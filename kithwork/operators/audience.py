"""Page traffic analytics: rankings, audience segments, and visits between friends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithwork.operators.ranking import running_totals, top_per_group
from kithwork.operators.reshape import explode_rows, union_tables, sum_or_zero
from kithwork.operators.skew import join_many_to_many, skew_join
from kithwork.operators.social import (
    FRIEND_PAIR,
    accesses_per_page,
    page_ranking_order,
    accesses_as_friend_pairs,
)
from kithwork.workspace import store

# Replaces null dates so that the day number can be used as a join key. Sorts before every real date.
_NULL_DATE_SENTINEL = -(2**31)


def page_ranking(access_logs: DataFrame) -> DataFrame:
    """Rank pages by access count, returning each page's ``position`` and the cumulative ``running_count``."""
    ranked = running_totals(
        accesses_per_page(access_logs),
        page_ranking_order(),
        position=F.lit(1),
        running_count=F.col("access_count"),
    )
    return ranked.select("position", "what_page", "access_count", "running_count")


def page_audience(access_logs: DataFrame, friends: DataFrame) -> DataFrame:
    """Count each page's accesses, segmented by the visitor's relationship to the owner.

    A friend is on the owner's friend list; a follower lists the owner as a friend without reciprocation.
    """
    person_id = F.col("person_id")
    friend_id = F.col("my_friend")
    edges = friends.select(
        explode_rows(
            {
                "what_page": person_id,
                "by_who": friend_id,
                "listed_by_owner": F.lit(True),
            },
            {
                "what_page": friend_id,
                "by_who": person_id,
                "listed_by_owner": F.lit(False),
            },
        )
    )
    pair_counts = (
        union_tables(
            access_logs.select("what_page", "by_who", F.lit(True).alias("visit")), edges
        )
        .filter(F.isnotnull("what_page"))
        .groupBy("what_page", "by_who")
        .agg(
            F.count("visit").alias("accesses"),
            F.max("listed_by_owner").alias("listed_by_owner"),
        )
        .filter("accesses > 0")
    )
    segment = (
        F.when(F.isnull("by_who"), "anonymous")
        .when(F.col("by_who") == F.col("what_page"), "own")
        .when(F.col("listed_by_owner"), "by_friends")
        .when(~F.col("listed_by_owner"), "by_followers")
        .otherwise("by_strangers")
    )
    segment_names = ["anonymous", "own", "by_friends", "by_followers", "by_strangers"]
    return pair_counts.groupBy("what_page").agg(
        *(
            sum_or_zero(F.when(segment == name, F.col("accesses"))).alias(name)
            for name in segment_names
        )
    )


def _build_nationality_sets(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return two lookup tables: ``person_id`` to ``passports``, and ``passports`` to each ``nationality``.

    ``passports`` is a 128-bit hash of the person's set of nationalities. Joining it to accesses causes no
    fan-out, so rows are aggregated per set first and only the counts are expanded to nationalities.
    """
    valid_df = profiles.filter(
        "person_id is not null and nationality is not null"
    ).select("person_id", "nationality")
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(salt), "nationality")).alias(salt)
        for salt in ("high", "low")
    )
    person_sets = store(
        valid_df.distinct()
        .groupBy("person_id")
        .agg(F.struct(*hashes).alias("passports"))
    ).rows
    return (
        person_sets,
        store(
            skew_join(valid_df, person_sets, "person_id")
            .select("passports", "nationality")
            .distinct()
        ).rows,
    )


def _count_accesses_per_set(
    access_logs: DataFrame, person_sets: DataFrame, end: str, group_col: str
) -> DataFrame:
    """Return ``access_count`` per ``group_col`` and nationality set (``passports``) of the person in column ``end``."""
    valid_df = access_logs.filter(
        "by_who is not null and what_page is not null"
    ).select(end, group_col)
    grouped = skew_join(valid_df, person_sets.toDF(end, "passports"), end).groupBy(
        "passports", group_col
    )
    return store(grouped.agg(F.count("*").alias("access_count"))).rows


def top_pages_per_nationality(
    access_logs: DataFrame, profiles: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most accessed pages for each visitor nationality.

    To limit fan-out, each nationality's largest set (by page count) is never expanded. A page accessed by no other
    set can only qualify if it is in that set's own top ``k``, so its counts are looked up for candidate pages only.
    """
    person_sets, set_members = _build_nationality_sets(profiles)
    per_set = _count_accesses_per_set(access_logs, person_sets, "by_who", "what_page")
    set_sizes = skew_join(
        set_members, per_set.groupBy("passports").count(), "passports"
    )
    largest_sets = store(
        set_sizes.groupBy("nationality").agg(
            F.max_by("passports", "count").alias("passports")
        )
    ).rows
    other_sets = set_members.join(largest_sets, set_members.columns, "left_anti")

    expanded = join_many_to_many(
        skew_join(per_set, other_sets, "passports", "left_semi"),
        other_sets,
        "passports",
    )
    top_k_per_set = top_per_group(per_set, "passports", page_ranking_order(), k).select(
        "passports", "what_page"
    )
    candidates = (
        union_tables(expanded, skew_join(largest_sets, top_k_per_set, "passports"))
        .groupBy("nationality", "what_page")
        .agg(sum_or_zero("access_count").alias("by_others"))
    )
    counts = skew_join(
        skew_join(candidates, largest_sets, "nationality"),
        per_set,
        ["passports", "what_page"],
        "left",
    )
    counts = counts.withColumn(
        "access_count", F.coalesce("access_count", F.lit(0)) + F.col("by_others")
    )
    top_k = top_per_group(counts, "nationality", page_ranking_order(), k)
    return top_k.select("nationality", "position", "what_page", "access_count")


def nationality_traffic(access_logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count accesses and distinct visitors per nationality pair, with its share of the visitor nationality's accesses.

    Pre-aggregating to one row per visitor and owner nationality lets a plain count replace a distinct count.
    """
    person_sets, set_members = _build_nationality_sets(profiles)
    per_visitor = (
        join_many_to_many(
            _count_accesses_per_set(access_logs, person_sets, "what_page", "by_who"),
            set_members,
            "passports",
        )
        .groupBy("by_who", "nationality")
        .agg(F.sum("access_count").alias("accesses"))
    )
    per_set = (
        skew_join(per_visitor, person_sets.toDF("by_who", "passports"), "by_who")
        .groupBy("passports", F.col("nationality").alias("owner_nationality"))
        .agg(F.sum("accesses").alias("accesses"), F.count("*").alias("visitors"))
    )
    total_outgoing = F.sum("accesses").over(Window.partitionBy("visitor_nationality"))
    return (
        join_many_to_many(store(per_set).rows, set_members, "passports")
        .groupBy(F.col("nationality").alias("visitor_nationality"), "owner_nationality")
        .agg(F.sum("accesses").alias("accesses"), F.sum("visitors").alias("visitors"))
        .withColumn("share", F.col("accesses") / total_outgoing)
    )


def friend_visit_counts(friends: DataFrame, access_logs: DataFrame) -> DataFrame:
    """For each friendship row, return total visits to the friend, visits since the friendship date, and the last visit.

    To avoid a many-to-many join, friendships and accesses are aggregated into one timeline with a row per pair
    and day, so its size per pair is bounded by the date range. Each friendship is then joined on its pair and day.
    """

    def to_epoch_day(column: str) -> Column:
        return F.coalesce(
            F.unix_date(F.to_date(column)), F.lit(_NULL_DATE_SENTINEL)
        ).alias("day")

    join_keys = [*FRIEND_PAIR, "day"]
    friendships = friends.select(
        "friend_rel", *FRIEND_PAIR, to_epoch_day("friendship_date")
    )
    visits = access_logs.select(
        F.col("by_who").alias("person_id"),
        F.col("what_page").alias("my_friend"),
        to_epoch_day("access_time"),
        "access_time",
        F.lit(True).alias("visit"),
    )
    timeline = (
        union_tables(
            visits, friendships.select(*join_keys, F.lit(True).alias("listed"))
        )
        .filter("person_id is not null and my_friend is not null")
        .groupBy(join_keys)
        .agg(
            F.count("visit").alias("n"),
            F.max("access_time").alias("last"),
            F.max("listed").alias("listed"),
        )
    )
    latest_first = Window.partitionBy(FRIEND_PAIR).orderBy(F.desc("day"))
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    visit_stats = timeline.withColumns(
        {
            "visits": F.sum("n").over(full_window),
            "visits_since": F.sum("n").over(cumulative_window),
            "last_visit": F.max("last").over(full_window),
        }
    ).filter("listed and visits > 0")
    return skew_join(friendships, visit_stats, join_keys, "left").select(
        "friend_rel",
        *FRIEND_PAIR,
        F.coalesce("visits", F.lit(0)).alias("visits"),
        F.when(
            F.col("day") != _NULL_DATE_SENTINEL, F.coalesce("visits_since", F.lit(0))
        ).alias("visits_since"),
        "last_visit",
    )


def mark_visited(friends: DataFrame, access_logs: DataFrame) -> DataFrame:
    """Add a ``visited`` flag to each friendship row: whether the person has ever accessed the friend's page."""
    visited_pairs = (
        accesses_as_friend_pairs(access_logs)
        .distinct()
        .withColumn("visited", F.lit(True))
    )
    return skew_join(friends, visited_pairs, FRIEND_PAIR, "left").fillna(
        {"visited": False}
    )


def unvisited_by_relation(friends: DataFrame, access_logs: DataFrame) -> DataFrame:
    """Count total and unvisited friendship rows per ``relation`` and ``friendship_year``."""
    return (
        mark_visited(friends, access_logs)
        .groupBy("relation", F.year("friendship_date").alias("friendship_year"))
        .agg(
            F.count("*").alias("listings"),
            F.count_if(~F.col("visited")).alias("unvisited"),
        )
        .withColumn("unvisited_share", F.col("unvisited") / F.col("listings"))
    )

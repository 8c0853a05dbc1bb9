"""The eight standard reports on profiles, friend listings and page accesses.

Each page belongs to a person: ``person_id``, ``my_friend``, ``by_who`` and ``what_page`` share one id space.
No key constraints are enforced, so all reports follow the same rules: duplicate rows are counted, null join
keys never match, a row is counted only if its own id is non-null, and people are never merged by name.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.functions.times import DEFAULT_CUTOFF, timestamp_ntz_literal
from kithwork.operators.reshape import union_tables
from kithwork.operators.skew import join_aggregate, aggregate_by_key

DEFAULT_NATIONALITY = "United States"
FRIEND_PAIR = ["person_id", "my_friend"]


def profiles_by_nationality(
    profiles: DataFrame, nationality: str = DEFAULT_NATIONALITY
) -> DataFrame:
    """Return ``name`` and ``hobby`` of the profiles that match ``nationality`` exactly."""
    return profiles.filter(F.col("nationality") == nationality).select("name", "hobby")


def accesses_per_page(access_logs: DataFrame) -> DataFrame:
    """Return ``access_count`` per ``what_page``. Accesses with a null page form one group."""
    return access_logs.groupBy("what_page").agg(
        F.count("access_id").alias("access_count")
    )


def page_ranking_order() -> list[Column]:
    """Return the sort order for all page rankings: most accesses first, ties broken by lowest page id."""
    return [F.desc("access_count"), F.asc_nulls_first("what_page")]


def busiest_pages(access_logs: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most accessed pages with their ``access_count``."""
    return accesses_per_page(access_logs).orderBy(page_ranking_order()).limit(k)


def top_pages(access_logs: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most accessed pages with their owners.

    The limit is applied before the join, so a page without a profile counts towards ``k`` but produces no row.
    """
    owners = profiles.withColumnRenamed("person_id", "what_page")
    return owners.join(busiest_pages(access_logs, k), "what_page").select(
        "what_page", "name", "nationality", "access_count"
    )


def profiles_per_country(profiles: DataFrame) -> DataFrame:
    """Return ``profile_count`` per ``country_code``, regardless of nationality."""
    return profiles.groupBy("country_code").agg(
        F.count("person_id").alias("profile_count")
    )


def count_listings_by(friends: DataFrame, id_col: str) -> DataFrame:
    """Return ``friend_count`` per person: listings made (``id_col`` is ``person_id``) or received (``my_friend``)."""
    return friends.groupBy(F.col(id_col).alias("person_id")).agg(
        F.count("friend_rel").alias("friend_count")
    )


def connectedness(profiles: DataFrame, friends: DataFrame) -> DataFrame:
    """Return each profile's ``name`` and how often the person is listed as a friend, or 0 if never."""
    with_counts = join_aggregate(
        profiles, count_listings_by(friends, "my_friend"), "person_id", "left"
    )
    return with_counts.select(
        "name", F.coalesce("friend_count", F.lit(0)).alias("friend_count")
    )


def accesses_per_visitor(access_logs: DataFrame) -> DataFrame:
    """Count total accesses, distinct (id, page) pairs and distinct pages for each visiting ``person_id``.

    Aggregating per page first gives both distinct counts without expanding the log's rows.
    """

    def count_accesses(accesses: DataFrame) -> DataFrame:
        per_page = accesses.groupBy("by_who", "what_page").agg(
            F.count("access_id").alias("accesses"),
            F.count_distinct("access_id").alias("ids"),
        )
        return per_page.groupBy(F.col("by_who").alias("person_id")).agg(
            F.sum("accesses").alias("total_accesses"),
            F.sum("ids").alias("distinct_accesses"),
            F.count("what_page").alias("distinct_pages"),
        )

    valid_accesses = access_logs.filter(F.isnotnull("by_who")).select(
        "by_who", "what_page", "access_id"
    )
    return aggregate_by_key(valid_accesses, "by_who", count_accesses)


def access_counts(access_logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``name`` and access counts for every profile whose person made an access."""
    return join_aggregate(
        profiles, accesses_per_visitor(access_logs), "person_id"
    ).select("name", "total_accesses", "distinct_accesses", "distinct_pages")


def accesses_as_friend_pairs(access_logs: DataFrame) -> DataFrame:
    """Return one non-null (visitor, page) pair per access, using the column names of the friends table."""
    valid_accesses = access_logs.filter("by_who is not null and what_page is not null")
    return valid_accesses.selectExpr("by_who as person_id", "what_page as my_friend")


def unvisited_friends(
    friends: DataFrame, access_logs: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return ``person_id`` and ``name`` of the profiles that list at least one friend they never visited.

    One aggregation over both tables replaces two distincts and an anti-join, and needs no sort.
    """

    def find_ids_with_unvisited_friends(interactions: DataFrame) -> DataFrame:
        visit_counts = interactions.groupBy(FRIEND_PAIR).agg(
            F.count("visit").alias("visits")
        )
        return visit_counts.filter("visits = 0").select("person_id").distinct()

    interactions = union_tables(
        friends.select(FRIEND_PAIR),
        accesses_as_friend_pairs(access_logs).withColumn("visit", F.lit(True)),
    )
    person_ids = aggregate_by_key(
        interactions.filter(F.isnotnull("person_id")),
        "person_id",
        find_ids_with_unvisited_friends,
    )
    return join_aggregate(
        profiles.select("person_id", "name"), person_ids, "person_id", "left_semi"
    )


def accesses_since(
    access_logs: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the accesses at or after ``cutoff``."""
    return access_logs.filter(F.col("access_time") >= timestamp_ntz_literal(cutoff))


def inactive_profiles(
    profiles: DataFrame, access_logs: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return ``person_id`` and ``name`` of the profiles with no access at or after ``cutoff``, or none at all."""
    active_ids = (
        accesses_since(access_logs, cutoff)
        .select(F.col("by_who").alias("person_id"))
        .distinct()
    )
    return join_aggregate(
        profiles.select("person_id", "name"), active_ids, "person_id", "left_anti"
    )


def average_friend_count(friends: DataFrame, profiles: DataFrame) -> Column:
    """Return listings per profile, truncated to an integer, as a scalar subquery; null if there are no profiles."""
    listing_count = friends.select(F.count("friend_rel")).scalar()
    profile_count = profiles.select(F.nullif(F.count("person_id"), F.lit(0))).scalar()
    return F.call_function("div", listing_count, profile_count)


def above_average_friends(friends: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each ``person_id`` with more listings than the average of all profiles, including those with none.

    An integer count exceeds the average exactly when it exceeds its floor, so integer division is enough.
    """
    is_above_average = F.col("friend_count") > average_friend_count(friends, profiles)
    return (
        count_listings_by(friends, "person_id")
        .filter(is_above_average)
        .select("person_id")
    )


def standard_reports(
    profiles: DataFrame,
    friends: DataFrame,
    access_logs: DataFrame,
    nationality: str = DEFAULT_NATIONALITY,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> dict[str, DataFrame]:
    """Return all eight reports, keyed by name."""
    return {
        "profiles_by_nationality": profiles_by_nationality(profiles, nationality),
        "top_pages": top_pages(access_logs, profiles),
        "profiles_per_country": profiles_per_country(profiles),
        "connectedness": connectedness(profiles, friends),
        "access_counts": access_counts(access_logs, profiles),
        "unvisited_friends": unvisited_friends(friends, access_logs, profiles),
        "inactive_profiles": inactive_profiles(profiles, access_logs, cutoff),
        "above_average_friends": above_average_friends(friends, profiles),
    }

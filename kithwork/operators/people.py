"""Per-person and per-country metrics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.functions.fields import normalize_label
from kithwork.functions.times import DEFAULT_CUTOFF, timestamp_ntz_literal
from kithwork.operators.ranking import top_per_group
from kithwork.operators.reshape import explode_rows, union_tables, sum_or_zero
from kithwork.operators.skew import skew_join


def registered_ids(profiles: DataFrame) -> DataFrame:
    """Return the distinct non-null ``person_id`` values that have a profile."""
    return profiles.filter(F.isnotnull("person_id")).select("person_id").distinct()


def registration_flags(profiles: DataFrame) -> DataFrame:
    """Return ``person_id`` with ``registered`` set to true, to union with other facts and filter to known people."""
    return profiles.filter(F.isnotnull("person_id")).select(
        "person_id", F.lit(True).alias("registered")
    )


def count_rows_per_person(profiles: DataFrame, **measures: DataFrame) -> DataFrame:
    """Count the occurrences of every registered ``person_id`` in each measure's single-column DataFrame."""
    flagged_dfs = [
        ids.toDF("person_id").withColumn(name, F.lit(True))
        for name, ids in measures.items()
    ]
    return (
        union_tables(registration_flags(profiles), *flagged_dfs)
        .groupBy("person_id")
        .agg(
            F.max("registered").alias("registered"),
            *(F.count(name).alias(name) for name in measures)
        )
        .filter("registered")
        .drop("registered")
    )


def person_summary(
    profiles: DataFrame,
    friends: DataFrame,
    access_logs: DataFrame,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return one row of friend, access and inactivity metrics per registered person.

    Each table is scanned once. Listings and accesses are aggregated per pair of people, and each pair is
    then exploded into one row per endpoint.
    """
    interactions = union_tables(
        friends.selectExpr(
            "person_id as actor",
            "my_friend as other",
            "friend_rel",
            "false as is_visit",
        ),
        access_logs.selectExpr(
            "by_who as actor",
            "what_page as other",
            "access_id",
            "access_time",
            "true as is_visit",
        ),
    )
    pairs = interactions.groupBy("actor", "other").agg(
        F.count("friend_rel").alias("listings"),
        F.count("access_id").alias("accesses"),
        (F.isnotnull("other") & ~F.max("is_visit")).alias("unvisited"),
        F.max("access_time").alias("last_access"),
    )
    endpoints = pairs.select(
        "*",
        explode_rows(
            {"person_id": F.col("actor"), "acts": F.lit(True)},
            {"person_id": F.col("other"), "acts": F.lit(False)},
        ),
    )
    is_actor = F.col("acts")
    return (
        union_tables(endpoints, registration_flags(profiles))
        .groupBy("person_id")
        .agg(
            F.max("registered").alias("registered"),
            sum_or_zero(F.when(is_actor, F.col("listings"))).alias("friends_listed"),
            sum_or_zero(F.when(~is_actor, F.col("listings"))).alias("listed_by"),
            sum_or_zero(F.when(is_actor, F.col("accesses"))).alias("accesses_made"),
            sum_or_zero(F.when(~is_actor, F.col("accesses"))).alias(
                "accesses_received"
            ),
            F.count_if(is_actor & F.col("unvisited")).alias("friends_unvisited"),
            F.max(F.when(is_actor, F.col("last_access"))).alias("last_access"),
        )
        .filter("registered")
        .drop("registered")
        .withColumn(
            "inactive",
            F.coalesce(
                F.col("last_access") < timestamp_ntz_literal(cutoff), F.lit(True)
            ),
        )
    )


def last_accesses(access_logs: DataFrame) -> DataFrame:
    """Return ``last_access`` for every ``person_id`` with a timestamped access. Also supports streaming input."""
    valid_accesses = access_logs.filter(
        "by_who is not null and access_time is not null"
    )
    return valid_accesses.groupBy(F.col("by_who").alias("person_id")).agg(
        F.max("access_time").alias("last_access")
    )


def inactivity_by_country(
    profiles: DataFrame, access_logs: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Count active, lapsed and never-active people per ``country_code``. A person counts under each of their codes."""
    person_countries = (
        profiles.filter(F.isnotnull("person_id"))
        .select("country_code", "person_id")
        .distinct()
    )
    last_access = F.col("last_access")
    inactive_count = F.col("lapsed") + F.col("never_active")
    return (
        skew_join(person_countries, last_accesses(access_logs), "person_id", "left")
        .groupBy("country_code")
        .agg(
            F.count_if(last_access >= timestamp_ntz_literal(cutoff)).alias("active"),
            F.count_if(last_access < timestamp_ntz_literal(cutoff)).alias("lapsed"),
            F.count_if(last_access.isNull()).alias("never_active"),
        )
        .withColumn(
            "inactive_share", inactive_count / (inactive_count + F.col("active"))
        )
    )


def top_hobbies_per_country(profiles: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` hobbies by distinct people per ``country_code``, ignoring case and surrounding spaces."""
    hobby_counts = (
        profiles.withColumn("hobby", normalize_label(F.col("hobby")))
        .filter(F.isnotnull("person_id") & (F.col("hobby") != ""))
        .groupBy("country_code", "hobby")
        .agg(F.count_distinct("person_id").alias("people"))
    )
    top_hobbies = top_per_group(
        hobby_counts, "country_code", [F.desc("people"), "hobby"], k
    )
    return top_hobbies.select("country_code", "position", "hobby", "people")

"""Drill-down extracts for investigating unexpected values in the standard reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.functions.fields import to_delimited_line
from kithwork.functions.geometry import euclidean_distance, round_half_up
from kithwork.functions.times import DEFAULT_CUTOFF
from kithwork.operators import audience, people, social
from kithwork.operators.reshape import union_tables
from kithwork.operators.skew import skew_join
from kithwork.sources.centroid_files import parse_centroid_lines
from kithwork.sources.delimited import parse_points
from kithwork.sources.inputs import Data, read_table, read_tables


def visit_times(spark: SparkSession, data: Data) -> DataFrame:
    """Return the visitor ID and timestamp of each access."""
    return read_table(spark, data, "access_logs").selectExpr(
        "by_who as person_id", "access_time as visited_at"
    )


def accesses_of_type(
    spark: SparkSession, data: Data, access_type: str = "comment"
) -> DataFrame:
    """Return accesses whose type exactly matches `access_type`."""
    return read_table(spark, data, "access_logs").filter(
        F.col("access_type") == access_type
    )


def recent_accesses(
    spark: SparkSession, data: Data, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return accesses at or after the cutoff."""
    return social.accesses_since(
        read_table(spark, data, "access_logs", needed_from=cutoff), cutoff
    )


def anonymous_accesses(spark: SparkSession, data: Data) -> DataFrame:
    """Return accesses with a null visitor ID."""
    return read_table(spark, data, "access_logs").filter(F.isnull("by_who"))


def visitor_ids(spark: SparkSession, data: Data) -> DataFrame:
    """Return the distinct visitor IDs."""
    return read_table(spark, data, "access_logs").select("by_who").distinct()


def distinct_listings(spark: SparkSession, data: Data) -> DataFrame:
    """Return the friend listings with duplicate rows removed."""
    return read_table(spark, data, "friends").distinct()


def table_sizes(spark: SparkSession, data: Data) -> DataFrame:
    """Count the rows and non-null IDs in each social table."""
    table_names = ("profiles", "friends", "access_logs")
    count_dfs = (
        df.select(F.lit(name), F.count("*"), F.count(df.columns[0])).toDF(
            "table_name", "row_count", "id_count"
        )
        for name, df in zip(table_names, read_tables(spark, data, *table_names))
    )
    return union_tables(*count_dfs)


def page_access_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count the accesses to each page."""
    return social.accesses_per_page(read_table(spark, data, "access_logs"))


def pages_by_accesses(spark: SparkSession, data: Data) -> DataFrame:
    """Return all pages sorted by access count in descending order."""
    return page_access_counts(spark, data).orderBy(social.page_ranking_order())


def busiest_pages(spark: SparkSession, data: Data, k: int = 10) -> DataFrame:
    """Return the k most accessed pages, including those with no matching profile."""
    return social.busiest_pages(read_table(spark, data, "access_logs"), k)


def accessed_profiles(spark: SparkSession, data: Data) -> DataFrame:
    """Return the owner details and access count of each accessed page that has a profile."""
    owners = read_table(spark, data, "profiles").selectExpr(
        "person_id as what_page", "name", "nationality"
    )
    return skew_join(owners, page_access_counts(spark, data), "what_page")


def accesses_received(spark: SparkSession, data: Data) -> DataFrame:
    """Return each profile with its page's access count, defaulting to 0."""
    counts = page_access_counts(spark, data).withColumnRenamed("what_page", "person_id")
    profiles = read_table(spark, data, "profiles").select("person_id", "name")
    return skew_join(profiles, counts, "person_id", "left").fillna({"access_count": 0})


def visitor_access_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count total accesses and distinct pages per visitor ID, including visitors with no matching profile."""
    return social.accesses_per_visitor(read_table(spark, data, "access_logs"))


def accesses_per_opened_page(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each visitor's accesses per distinct page using integer division; null if they visited no pages."""
    ratio_expr = "total_accesses div nullif(distinct_pages, 0) as accesses_per_page"
    return visitor_access_counts(spark, data).selectExpr("person_id", ratio_expr)


def profiles_with_last_access(spark: SparkSession, data: Data) -> DataFrame:
    """Return each profile with the person's last access time, or null if there is none."""
    profiles, access_logs = read_tables(spark, data, "profiles", "access_logs")
    return skew_join(
        profiles.select("person_id", "name"),
        people.last_accesses(access_logs),
        "person_id",
        "left",
    )


def active_listers(spark: SparkSession, data: Data) -> DataFrame:
    """Return the friend count and last access time for profiles that have listed a friend and made an access."""
    profiles, friends, access_logs = read_tables(
        spark, data, "profiles", "friends", "access_logs"
    )
    metrics = social.count_listings_by(friends, "person_id").join(
        people.last_accesses(access_logs), "person_id"
    )
    return skew_join(profiles.select("person_id", "name"), metrics, "person_id")


def listed_profiles(spark: SparkSession, data: Data) -> DataFrame:
    """Return the profiles of people listed as a friend at least once."""
    profiles, friends = read_tables(spark, data, "profiles", "friends")
    return skew_join(
        profiles,
        friends.selectExpr("my_friend as person_id").distinct(),
        "person_id",
        "left_semi",
    )


def sought_after_people(spark: SparkSession, data: Data) -> DataFrame:
    """Return people with more incoming than outgoing friend listings."""
    profiles, friends = read_tables(spark, data, "profiles", "friends")
    counts = people.count_rows_per_person(
        profiles,
        friends_listed=friends.select("person_id"),
        listed_by=friends.select("my_friend"),
    )
    return counts.filter("listed_by > friends_listed")


def friend_counts_with_average(spark: SparkSession, data: Data) -> DataFrame:
    """Return each person's outgoing friend listing count with the overall average per profile."""
    friends, profiles = read_tables(spark, data, "friends", "profiles")
    average = social.average_friend_count(friends, profiles)
    return social.count_listings_by(friends, "person_id").withColumn("average", average)


def listings_with_visit_flag(spark: SparkSession, data: Data) -> DataFrame:
    """Add a flag to each friend listing indicating whether the person has visited the friend's page."""
    return audience.mark_visited(*read_tables(spark, data, "friends", "access_logs"))


def unvisited_listings(spark: SparkSession, data: Data) -> DataFrame:
    """Return friend listings where the person has never visited the friend's page."""
    friends, access_logs = read_tables(spark, data, "friends", "access_logs")
    return skew_join(
        friends,
        social.accesses_as_friend_pairs(access_logs).distinct(),
        social.FRIEND_PAIR,
        "left_anti",
    )


def access_text_lines(spark: SparkSession, data: Data) -> DataFrame:
    """Serialize each access as a delimited line in the raw input format."""
    access_logs = read_table(spark, data, "access_logs")
    return access_logs.select(
        to_delimited_line(*map(F.col, access_logs.columns)).alias("line")
    )


def delivered_points(spark: SparkSession, data: Data) -> DataFrame:
    """Parse the raw point files, dropping malformed lines."""
    return (
        parse_points(read_table(spark, data, "point_lines"))
        .filter("not malformed")
        .select("line_id", "x", "y")
    )


def delivered_grid_points(spark: SparkSession, data: Data) -> DataFrame:
    """Round the parsed points to integer coordinates, as in the stored points table."""
    return delivered_points(spark, data).withColumns(
        {axis: round_half_up(F.col(axis)) for axis in "xy"}
    )


def point_file_means(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the mean coordinates of each raw point file, to help detect files with shifted coordinates."""
    points = parse_points(read_table(spark, data, "point_lines")).filter(
        "not malformed"
    )
    return points.groupBy("file_name").agg(
        F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y")
    )


def centroid_shifts(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each centroid's distance from its previous position in the stored iteration and report files."""
    centroid_updates = parse_centroid_lines(
        read_table(spark, data, "centroid_lines")
    ).filter("form <> 'start'")
    return centroid_updates.select(
        "file_name",
        "line_no",
        euclidean_distance("x", "y", "old_x", "old_y").alias("shift"),
    )

"""Engagement reports on people, audiences and activity over time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kithwork.functions.times import DEFAULT_CUTOFF
from kithwork.operators import activity, audience, funnel, people
from kithwork.sources.inputs import Data, read_table, read_tables
from kithwork.sources.tables import ReplaceableOutput
from kithwork.workspace import resolve_output_folder


def person_summary(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Publish a table of friend, access and inactivity metrics per person, replacing the previous version."""
    summary_df = people.person_summary(
        *read_tables(spark, data, "profiles", "friends", "access_logs"), cutoff
    )
    return ReplaceableOutput(
        resolve_output_folder(spark, output, "person_summary")
    ).publish_table(summary_df)


def inactivity_by_country(
    spark: SparkSession, data: Data, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Count active, lapsed and never-active people per country code."""
    return people.inactivity_by_country(
        *read_tables(spark, data, "profiles", "access_logs"), cutoff
    )


def top_hobbies_per_country(spark: SparkSession, data: Data, k: int = 3) -> DataFrame:
    """Return the k most common hobbies per country code."""
    return people.top_hobbies_per_country(read_table(spark, data, "profiles"), k)


def page_ranking(spark: SparkSession, data: Data) -> DataFrame:
    """Rank all pages by access count. The running total shows how concentrated the traffic is."""
    return audience.page_ranking(read_table(spark, data, "access_logs"))


def page_audience(spark: SparkSession, data: Data) -> DataFrame:
    """Count each page's accesses by visitor type: owner, friend, follower, stranger or anonymous."""
    return audience.page_audience(*read_tables(spark, data, "access_logs", "friends"))


def top_pages_per_nationality(
    spark: SparkSession, data: Data, k: int = 10
) -> DataFrame:
    """Return the k most accessed pages per visitor nationality."""
    return audience.top_pages_per_nationality(
        *read_tables(spark, data, "access_logs", "profiles"), k
    )


def nationality_traffic(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate accesses by visitor nationality and page owner nationality."""
    return audience.nationality_traffic(
        *read_tables(spark, data, "access_logs", "profiles")
    )


def friend_visit_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count visits to the friend's page for each friend listing, in total and since the friendship date."""
    return audience.friend_visit_counts(
        *read_tables(spark, data, "friends", "access_logs")
    )


def unvisited_by_relation(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the share of friend listings with no visits, by relation type and friendship year."""
    return audience.unvisited_by_relation(
        *read_tables(spark, data, "friends", "access_logs")
    )


def distinct_accesses(spark: SparkSession, data: Data) -> DataFrame:
    """Deduplicate the access log and count the occurrences of each row."""
    return activity.deduplicate_accesses(read_table(spark, data, "access_logs"))


def monthly_activity(spark: SparkSession, data: Data) -> DataFrame:
    """Count accesses, visitors and visited pages per month, by access type and in total."""
    return activity.monthly_activity(read_table(spark, data, "access_logs"))


def retention_cohorts(spark: SparkSession, data: Data) -> DataFrame:
    """Compute monthly retention for visitor cohorts grouped by month of first access."""
    return activity.retention_cohorts(read_table(spark, data, "access_logs"))


def access_sessions(
    spark: SparkSession, data: Data, gap_seconds: int = activity.SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each visitor's accesses and count the accesses and distinct pages per session."""
    return activity.access_sessions(read_table(spark, data, "access_logs"), gap_seconds)


def recent_access_bags(
    spark: SparkSession, data: Data, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Collect each visitor's accesses since the cutoff into an array sorted by access time."""
    return activity.recent_access_bags(
        read_table(spark, data, "access_logs", needed_from=cutoff), cutoff
    )


def access_bag_parts(
    spark: SparkSession,
    data: Data,
    cutoff: datetime = DEFAULT_CUTOFF,
    part_rows: int = 1000,
) -> DataFrame:
    """Collect each visitor's accesses since the cutoff into numbered chunks of at most `part_rows` rows."""
    return activity.access_bag_parts(
        read_table(spark, data, "access_logs", needed_from=cutoff), cutoff, part_rows
    )


def engagement_funnel(spark: SparkSession, data: Data) -> DataFrame:
    """Count each page's visitors at each funnel stage (view, react, follow), with the median time to react."""
    return funnel.engagement_funnel(read_table(spark, data, "access_logs"))

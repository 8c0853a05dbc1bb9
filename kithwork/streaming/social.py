"""Streaming versions of the social reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kithwork.folders import register_job_settings
from kithwork.functions.times import DEFAULT_CUTOFF, timestamp_ntz_literal
from kithwork.operators.people import last_accesses, registered_ids
from kithwork.operators.ranking import top_per_group
from kithwork.operators.reshape import union_tables
from kithwork.operators.skew import deduplicate_within_batches
from kithwork.operators.social import FRIEND_PAIR, page_ranking_order
from kithwork.sources.inputs import Data, read_table
from kithwork.sources.tables import AppendTable
from kithwork.streaming.runtime import (
    process_available_batches,
    commit_state_only,
    upsert_stream,
    stream_table,
)
from kithwork.workspace import resolve_output_folder


def stream_access_counts(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Maintain total and distinct access counts per visitor. Duplicates are detected however late they arrive."""
    output_dir = resolve_output_folder(spark, output, "stream_access_counts")
    accesses = (
        stream_table(spark, data, "access_logs", output_dir)
        .filter("access_id is not null and by_who is not null")
        .select("by_who", "access_id", "what_page")
    )
    counts = (
        accesses.withColumn("is_first", F.lit(False))
        .union(
            deduplicate_within_batches(accesses)
            .dropDuplicates()
            .withColumn("is_first", F.lit(True))
        )
        .groupBy("by_who")
        .agg(
            F.count_if(~F.col("is_first")).alias("total_accesses"),
            F.count_if("is_first").alias("distinct_accesses"),
        )
    )
    return upsert_stream(counts, output_dir, ["by_who"])


def stream_hourly_traffic(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Maintain access counts per hour and access type. Late rows update their event-time window."""
    output_dir = resolve_output_folder(spark, output, "stream_hourly_traffic")
    counts = (
        stream_table(spark, data, "access_logs", output_dir)
        .groupBy(F.window("access_time", "1 hour"), "access_type")
        .count()
        .selectExpr("window.start as hour_start", "access_type", "count as accesses")
    )
    return upsert_stream(counts, output_dir, ["hour_start", "access_type"])


def stream_connectedness(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Maintain the number of times each registered person was listed as a friend, and the latest listing date.

    Unregistered IDs are aggregated too, so that a profile added later starts with the correct count.
    """
    output_dir = resolve_output_folder(spark, output, "stream_connectedness")
    counts = (
        stream_table(spark, data, "friends", output_dir)
        .filter("friend_rel is not null and my_friend is not null")
        .groupBy(F.col("my_friend").alias("person_id"))
        .agg(
            F.count("*").alias("friend_count"),
            F.max("friendship_date").alias("last_listed"),
        )
    )
    return _join_to_registered_ids(
        spark, data, upsert_stream(counts, output_dir, ["person_id"])
    ).fillna({"friend_count": 0})


def stream_inactive_profiles(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Maintain each person's last access time and return the registered people with no access since ``cutoff``."""
    output_dir = resolve_output_folder(spark, output, "stream_inactive_profiles")
    latest_accesses = upsert_stream(
        last_accesses(stream_table(spark, data, "access_logs", output_dir)),
        output_dir,
        ["person_id"],
    )
    is_inactive = F.isnull("last_access") | (
        F.col("last_access") < timestamp_ntz_literal(cutoff)
    )
    return _join_to_registered_ids(spark, data, latest_accesses).filter(is_inactive)


def _join_to_registered_ids(
    spark: SparkSession, data: Data, figures: DataFrame
) -> DataFrame:
    return registered_ids(read_table(spark, data, "profiles")).join(
        figures, "person_id", "left"
    )


def stream_unvisited_friends(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Maintain the friendships in which the person has not yet visited the friend's page.

    The friendship and access streams are unioned and aggregated into one state row per pair. A stream-stream join
    would have to retain every input row indefinitely.
    """
    output_dir = resolve_output_folder(spark, output, "stream_unvisited_friends")
    friendships, accesses = (
        stream_table(spark, data, table, output_dir)
        for table in ("friends", "access_logs")
    )
    pairs = (
        union_tables(
            friendships.selectExpr(
                *FRIEND_PAIR, "friendship_date", "false as is_visit"
            ),
            accesses.selectExpr(
                "by_who as person_id", "what_page as my_friend", "true as is_visit"
            ),
        )
        .filter("person_id is not null and my_friend is not null")
        .groupBy(FRIEND_PAIR)
        .agg(
            F.min("friendship_date").alias("listed_since"),
            F.bool_or(~F.col("is_visit")).alias("listed"),
            F.bool_or("is_visit").alias("visited"),
        )
    )
    return upsert_stream(
        pairs.filter("listed").drop("listed"),
        output_dir,
        FRIEND_PAIR,
        removed_by="visited",
    )


def stream_top_pages(
    spark: SparkSession, data: Data, output: str | None = None, k: int = 10
) -> DataFrame:
    """Maintain the ``k`` most accessed pages per day. Late rows update the ranking for their event date.

    Counts only increase, so the new top k can be computed from the previous top k and the updated counts.
    """
    output_dir = register_job_settings(
        resolve_output_folder(spark, output, "stream_top_pages"), k=k
    )
    counts = (
        stream_table(spark, data, "access_logs", output_dir)
        .filter(
            "access_id is not null and what_page is not null and access_time is not null"
        )
        .groupBy(F.to_date("access_time").alias("access_day"), "what_page")
        .agg(F.count("*").alias("access_count"))
    )
    schema = StructType.fromDDL(
        "access_day date, position int, what_page long, access_count long"
    )
    rankings = AppendTable(output_dir / "boards", schema)

    def update_rankings(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= rankings.last_batch():
            commit_state_only(batch_df)
            return
        candidates = (
            union_tables(batch_df, rankings.read_last())
            .groupBy("access_day", "what_page")
            .agg(F.max("access_count").alias("access_count"))
        )
        rankings.append(
            batch_id, top_per_group(candidates, "access_day", page_ranking_order(), k)
        )

    process_available_batches(counts, output_dir, update_rankings, "update")
    return rankings.read_last()

"""Access log analytics: deduplication, monthly activity, retention cohorts, sessionization and visitor histories."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithwork.functions.fields import normalize_label
from kithwork.functions.times import DEFAULT_CUTOFF, truncate_to_month
from kithwork.operators.ranking import rank_within_group
from kithwork.operators.reshape import explode_rows
from kithwork.operators.skew import (
    HOT_KEY_ROWS,
    repartition_non_hot_keys,
    skew_join,
    split_hot_keys,
)
from kithwork.operators.social import accesses_since

SESSION_GAP_SECONDS = 1800

_ACCESS_ORDER = ["access_time", "access_id", "what_page", "access_type"]


def deduplicate_accesses(access_logs: DataFrame) -> DataFrame:
    """Deduplicate the access log, recording each row's occurrence count in ``copies``."""
    return access_logs.groupBy(access_logs.columns).agg(F.count("*").alias("copies"))


def monthly_activity(access_logs: DataFrame) -> DataFrame:
    """Return monthly access counts and exact distinct visitor and page counts, by access type and in total.

    The log is shuffled once, pre-aggregated to distinct visitors and pages per month and type. Totals roll up from that.
    """
    per_type = (
        access_logs.filter(F.isnotnull("access_time"))
        .withColumns(
            {
                "month": truncate_to_month("access_time"),
                "access_type": normalize_label(F.col("access_type")),
            }
        )
        .select(
            "month",
            F.nullif("access_type", F.lit("")).alias("access_type"),
            explode_rows(
                {"is_visitor": F.lit(True), "person_id": F.col("by_who")},
                {"is_visitor": F.lit(False), "person_id": F.col("what_page")},
            ),
        )
        .groupBy("month", "access_type", "is_visitor", "person_id")
        .agg(F.count("*").alias("n"))
    )
    totals = per_type.groupBy("month", "is_visitor", "person_id").agg(
        F.sum("n").alias("n")
    )
    is_visitor = F.col("is_visitor")
    person_id = F.col("person_id")
    return (
        per_type.withColumn("is_total", F.lit(False))
        .unionByName(
            totals.withColumn("is_total", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("month", "is_total", "access_type")
        .agg(
            F.sum(F.when(is_visitor, F.col("n"))).alias("accesses"),
            F.count(F.when(is_visitor, person_id)).alias("visitors"),
            F.count(F.when(~is_visitor, person_id)).alias("pages"),
        )
    )


def _filter_valid_visits(access_logs: DataFrame) -> DataFrame:
    return access_logs.filter("by_who is not null and access_time is not null")


def retention_cohorts(access_logs: DataFrame) -> DataFrame:
    """Group visitors into cohorts by first active month and compute retention for that and each later month."""
    active_months = (
        _filter_valid_visits(access_logs)
        .select("by_who", truncate_to_month("access_time").alias("month"))
        .distinct()
    )
    return (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("by_who"))
        )
        .groupBy(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_later"),
        )
        .agg(F.count("*").alias("active_people"))
        # Every member is active in the cohort's first month, so the maximum is the cohort size.
        .withColumn(
            "cohort_size", F.max("active_people").over(Window.partitionBy("cohort"))
        )
        .withColumn("retention", F.col("active_people") / F.col("cohort_size"))
    )


def access_sessions(
    access_logs: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Sessionize each visitor's accesses, starting a new session after more than ``gap_seconds`` of inactivity.

    Non-hot visitors need one shuffle. Hot visitors (more than ``hot_rows`` accesses) are first pre-aggregated
    into tumbling windows of ``gap_seconds``. A window cannot span two sessions, so only the windows need to be
    sorted, and their number is bounded by the time range rather than by traffic volume.
    """
    if gap_seconds < 1:
        raise ValueError("gap_seconds must be at least 1")
    visits = _filter_valid_visits(access_logs).select(
        "by_who", "what_page", "access_time"
    )
    non_hot_df, hot_df = repartition_non_hot_keys(visits, "by_who", hot_rows)
    sessions = _aggregate_sessions(
        _with_session_start(non_hot_df, "access_time", "access_time", gap_seconds)
    )
    if hot_df is None:
        return sessions
    windowed = hot_df.withColumn(
        "slot", F.window("access_time", f"{gap_seconds} seconds")["start"]
    )
    intervals = windowed.groupBy("by_who", "slot").agg(
        F.min("access_time").alias("first"), F.max("access_time").alias("last")
    )
    sessionized = skew_join(
        windowed,
        _with_session_start(intervals, "first", "last", gap_seconds),
        ["by_who", "slot"],
    )
    return sessions.union(_aggregate_sessions(sessionized))


def _with_session_start(
    intervals: DataFrame, start_col: str, end_col: str, gap_seconds: int
) -> DataFrame:
    """Add ``session_start`` to non-overlapping activity intervals bounded by ``start_col`` and ``end_col``."""
    window = Window.partitionBy("by_who").orderBy(start_col)
    session_expiry = F.lag(end_col).over(window) + F.make_dt_interval(
        secs=F.lit(gap_seconds)
    )
    new_session_start = F.when(
        session_expiry.isNull() | (F.col(start_col) > session_expiry), F.col(start_col)
    )
    return intervals.withColumn("opening", new_session_start).withColumn(
        "session_start", F.max("opening").over(window)
    )


def _aggregate_sessions(accesses: DataFrame) -> DataFrame:
    return accesses.groupBy("by_who", "session_start").agg(
        F.max("access_time").alias("session_end"),
        F.count("*").alias("accesses"),
        F.count_distinct("what_page").alias("distinct_pages"),
    )


def recent_access_bags(
    access_logs: DataFrame,
    cutoff: datetime = DEFAULT_CUTOFF,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Collect each visitor's accesses since ``cutoff`` into one array sorted by time.

    Hot visitors (more than ``hot_rows`` accesses) are sorted in parallel in hourly windows, which are
    concatenated at the end. Each array is still a single value and must fit in memory; if it might not, use
    ``access_bag_parts``.
    """
    non_hot_df, hot_df = split_hot_keys(
        accesses_since(access_logs, cutoff), "by_who", hot_rows
    )
    bags = _collect_sorted_accesses(non_hot_df, "by_who")
    if hot_df is None:
        return bags
    hourly_bags = _collect_sorted_accesses(
        hot_df, "by_who", F.window("access_time", "1 hour")
    )
    sorted_windows = F.sort_array(F.collect_list(F.struct("window", "accesses")))
    return bags.union(
        hourly_bags.groupBy("by_who").agg(
            F.sum("access_count"), F.flatten(sorted_windows["accesses"])
        )
    )


def access_bag_parts(
    access_logs: DataFrame, cutoff: datetime = DEFAULT_CUTOFF, part_rows: int = 1000
) -> DataFrame:
    """Return the ``recent_access_bags`` arrays split into chunks of ``part_rows`` accesses, numbered from 0."""
    recent = accesses_since(access_logs, cutoff).withColumn(
        "origin", F.spark_partition_id()
    )
    # Break ties by source partition id so that many identical rows can spread across several range partitions.
    ranked = rank_within_group(recent, "by_who", [*_ACCESS_ORDER, "origin"])
    return _collect_sorted_accesses(
        ranked, "by_who", F.floor((F.col("position") - 1) / part_rows).alias("part")
    )


def _collect_sorted_accesses(accesses: DataFrame, *keys: Column | str) -> DataFrame:
    sorted_accesses = F.sort_array(F.collect_list(F.struct(*_ACCESS_ORDER)))
    return accesses.groupBy(*keys).agg(
        F.count("*").alias("access_count"), sorted_accesses.alias("accesses")
    )

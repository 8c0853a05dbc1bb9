"""Approximate reports that trade a small, bounded error for much smaller shuffles."""

from pyspark.sql import DataFrame, SparkSession

from kithwork.operators import sketches
from kithwork.sources.inputs import Data, read_table, read_tables


def approx_page_reach(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the number of distinct visitors per page."""
    return sketches.page_reach(read_table(spark, data, "access_logs"))


def approx_frequent_pages(
    spark: SparkSession, data: Data, share: float = 0.002
) -> DataFrame:
    """Find pages with at least the given share of all accesses (heavy hitters) and estimate their counts."""
    return sketches.frequent_pages(read_table(spark, data, "access_logs"), share)


def approx_activity_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate percentiles of friend and access counts per person. Percentiles are robust to outlier accounts."""
    return sketches.activity_quantiles(
        *read_tables(spark, data, "profiles", "friends", "access_logs")
    )


def approx_rolling_active_people(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the number of active people for each day over rolling 1-, 7- and 30-day windows."""
    return sketches.rolling_active_people(read_table(spark, data, "access_logs"))


def approx_audience_overlap(spark: SparkSession, data: Data, k: int = 10) -> DataFrame:
    """Estimate the number of shared visitors for each pair of the k most accessed pages."""
    return sketches.audience_overlap(read_table(spark, data, "access_logs"), k)

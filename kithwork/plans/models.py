"""Machine learning jobs that model user behaviour."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kithwork.functions.times import DEFAULT_CUTOFF
from kithwork.operators.models import anomalies, inactivity, recommendations, segments
from kithwork.sources.inputs import Data, read_tables


def person_segments(spark: SparkSession, data: Data, k: int = 3) -> DataFrame:
    """Segment people by their listed friend count and access count."""
    return segments.person_segments(
        *read_tables(spark, data, "profiles", "friends", "access_logs"), k
    )


def predict_inactivity(
    spark: SparkSession, data: Data, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict who will be inactive after the cutoff, based on their behaviour before it."""
    return inactivity.predict_inactivity(
        *read_tables(spark, data, "profiles", "access_logs"), cutoff
    )


def recommend_pages(
    spark: SparkSession, data: Data, cutoff: datetime = DEFAULT_CUTOFF, k: int = 10
) -> DataFrame:
    """Recommend new pages to every visitor, based on accesses and friend listings before the cutoff."""
    return recommendations.recommend_pages(
        *read_tables(spark, data, "access_logs", "friends"), cutoff, k
    )


def flag_unusual_visitors(spark: SparkSession, data: Data) -> DataFrame:
    """Compute an anomaly score for each visitor to detect automated accounts."""
    return anomalies.unusual_visitors(
        *read_tables(spark, data, "access_logs", "friends")
    )

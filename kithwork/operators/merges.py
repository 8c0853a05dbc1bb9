"""Merge incoming records into the stored tables. Incoming rows carry the ``line_id`` of their source line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.operators.people import registered_ids
from kithwork.operators.ranking import top_per_group
from kithwork.operators.skew import skew_join
from kithwork.workspace import store

# Each bucket covers 2 ** 14 consecutive ids.
_ID_BUCKET_BITS = 14


def deduplicate_by_id(
    incoming: DataFrame, columns: Sequence[str], order_by: Column
) -> DataFrame:
    """Keep the first row per id in ``order_by`` order and select ``columns``, the first of which is the id."""
    return top_per_group(incoming, columns[0], [order_by], 1).select(*columns)


def upsert_profiles(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, which has one row per id, into ``profiles`` and label each row with its ``action``."""
    existing_ids = registered_ids(profiles).withColumn("action", F.lit("updated"))
    upserted = updates.join(existing_ids, "person_id", "left").fillna(
        {"action": "inserted"}
    )
    unchanged = skew_join(
        profiles, updates.select("person_id"), "person_id", "left_anti"
    )
    return upserted.unionByName(unchanged.withColumn("action", F.lit("kept")))


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, id_column: str
) -> DataFrame:
    """Return the incoming rows whose id is not in ``existing``.

    Ids increase with arrival time, so a batch touches few id buckets of a large table. The scan skips ids outside
    the incoming range, and only existing ids that share a bucket with an incoming id are shuffled.
    """
    id_bucket = F.shiftright(id_column, _ID_BUCKET_BITS).alias("stretch")
    bucket_ranges = incoming.groupBy(id_bucket).agg(
        F.min(id_column).alias("low"), F.max(id_column).alias("high")
    )
    incoming_buckets = store(bucket_ranges, low=F.min("low"), high=F.max("high"))
    in_range = existing.filter(
        F.col(id_column).between(
            incoming_buckets.figures["low"], incoming_buckets.figures["high"]
        )
    )
    existing_ids = skew_join(
        in_range.select(id_column, id_bucket),
        incoming_buckets.rows,
        "stretch",
        "left_semi",
    )
    return incoming.join(
        existing_ids.select(id_column).distinct(), id_column, "left_anti"
    )

"""Flag rows that reference inactive people for archival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.operators.skew import skew_join

# Person id columns per table, in priority order. A row is archived under the first inactive id.
PERSON_COLUMNS = {
    "profiles": ["person_id"],
    "friends": ["person_id", "my_friend"],
    "access_logs": ["by_who", "what_page"],
}


def mark_archived(
    df: DataFrame, columns: list[str], inactive_ids: DataFrame
) -> DataFrame:
    """Add ``archived_under``: the first id in ``columns`` found in ``inactive_ids`` (must be distinct), or null."""
    joined = df
    for column in columns:
        joined = skew_join(
            joined,
            inactive_ids.toDF(column).withColumn(f"_{column}", F.col(column)),
            column,
            "left",
        )
    return joined.select(
        *df.columns,
        F.coalesce(*(f"_{column}" for column in columns)).alias("archived_under"),
    )

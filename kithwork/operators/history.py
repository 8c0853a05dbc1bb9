"""Profile version history as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.operators.ranking import add_global_position, pin, rank_within_group
from kithwork.operators.reshape import union_tables
from kithwork.operators.skew import skew_join
from kithwork.workspace import store

_TRACKED_COLUMNS = ["name", "nationality", "country_code", "hobby"]


def profile_history(profiles: DataFrame, edits: DataFrame) -> DataFrame:
    """Return every ``version`` of each profile, valid from ``from_line`` until ``to_line``.

    A person's distinct stored rows are all version 0. In ``line_id`` order, each edit creates a new version unless
    it matches a row of the latest version under null-safe equality. Rows with a null ``person_id`` are ignored.

    Consecutive edits are joined by their positions in a global sort, so the work is spread across all tasks even
    when the edits are skewed towards one person.
    """

    def pack_tracked_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.filter("person_id is not null").select(
            "person_id", *extra_cols, F.struct(*_TRACKED_COLUMNS).alias("fields")
        )

    baseline = pack_tracked_columns(profiles).distinct()
    changes = _changes(baseline, store(pack_tracked_columns(edits, "line_id")).rows)
    ranked_changes = rank_within_group(changes, "person_id", ["line_id"])
    new_versions = store(
        ranked_changes.selectExpr(
            "person_id", "position as version", "fields", "line_id as from_line"
        )
    ).rows
    version_ends = new_versions.selectExpr(
        "person_id", "version - 1 as version", "from_line as to_line"
    )
    versions = union_tables(
        baseline.withColumn("version", F.lit(0).cast("long")), new_versions
    )
    return skew_join(versions, version_ends, ["person_id", "version"], "left").select(
        "person_id", "version", "fields.*", "from_line", "to_line"
    )


def _changes(baseline: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each person's first edit that matches no baseline row, and later edits that differ from the previous edit."""
    unmatched_edits = skew_join(edits, baseline, ["person_id", "fields"], "left_anti")
    first_changes = unmatched_edits.groupBy("person_id").agg(
        F.min("line_id").alias("first_change")
    )
    since_first_change = skew_join(edits, first_changes, "person_id").filter(
        "line_id >= first_change"
    )
    numbered_edits = store(
        add_global_position(pin(since_first_change.orderBy("person_id", "line_id")))
    ).rows
    previous_edits = numbered_edits.selectExpr(
        "position + 1 as position", "fields as previous_fields"
    )
    changed = numbered_edits.join(previous_edits, "position", "left").filter(
        "line_id = first_change or fields <> previous_fields"
    )
    return changed.select(edits.columns)

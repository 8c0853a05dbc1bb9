"""Ranks, row numbers and running totals that never send a whole table or group through a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithwork.folders import checkpoint_with_cleanup
from kithwork.operators.skew import skew_join
from kithwork.workspace import get_shared_folder, create_small_df, store

Order = Sequence[Column | str]

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def top_per_group(df: DataFrame, group_col: str, order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    Spark also applies the limit in each task before the shuffle, so only part of a large group is shuffled.
    """
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint a sorted DataFrame to fix its range partitions, which a sort resamples on every evaluation."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession).path)
    return checkpoint_with_cleanup(df)


def add_global_position(checkpointed_df: DataFrame) -> DataFrame:
    """Add a consecutive, 1-based ``position`` to the result of ``pin``, without a shuffle."""
    indexed = checkpointed_df.withColumns(
        {
            "_range": F.spark_partition_id(),
            "_place": F.monotonically_increasing_id().bitwiseAND(
                _PARTITION_OFFSET_MASK
            ),
        }
    )
    offsets = _range_offsets(indexed, {"position": F.lit(1)})
    position = F.col("_before_position") + F.col("_place") + 1
    return indexed.join(offsets, "_range").select(
        position.alias("position"), *checkpointed_df.columns
    )


def rank_within_group(df: DataFrame, group_col: str, order: Order) -> DataFrame:
    """Add each row's 1-based ``position`` in its group. A global sort spreads even the largest group across tasks."""
    # Wrapping the group in a struct makes the join null-safe.
    numbered = add_global_position(pin(df.orderBy(group_col, *order))).withColumn(
        "_group", F.struct(group_col)
    )
    group_starts = numbered.groupBy("_group").agg(F.min("position").alias("_first"))
    position = F.col("position") - F.col("_first") + 1
    return skew_join(numbered, group_starts, "_group").select(
        *df.columns, position.alias("position")
    )


def running_totals(df: DataFrame, order: Order, **measures: Column) -> DataFrame:
    """Add the cumulative sum of each integer measure in ``order``, including the current row.

    The rows are range-partitioned by the sort order. Each partition is summed independently and offset by
    the total of the preceding partitions.
    """
    partitioned = store(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ).rows
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (F.col(f"_before_{name}") + F.sum(measure).over(window)).alias(name)
        for name, measure in measures.items()
    ]
    return partitioned.join(_range_offsets(partitioned, measures), "_range").select(
        *df.columns, *totals
    )


def median_per_group(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact median of ``value_col`` per non-null group from cumulative counts of its distinct values."""
    counts = df.groupBy(group_col, value_col).count()
    cumulative = store(
        running_totals(counts, [group_col, value_col], _so_far=F.col("count"))
    ).rows
    midpoints = cumulative.groupBy(group_col).agg(
        F.expr("min(_so_far - count) + max(_so_far) as _twice_middle")
    )
    middle_values = skew_join(cumulative, midpoints, group_col).filter(
        "_twice_middle between 2 * (_so_far - count) and 2 * _so_far"
    )
    return middle_values.groupBy(group_col).agg(F.avg(value_col).alias(value_col))


def _range_offsets(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Return each measure's total over the preceding partitions. Has one row per partition, so it is broadcast."""
    partition_sums = (
        df.groupBy("_range")
        .agg(*(F.sum(measure) for measure in measures.values()))
        .collect()
    )
    offsets, prefix_sums = [], [0] * len(measures)
    for partition_id, *totals in sorted(partition_sums):
        offsets.append((partition_id, *prefix_sums))
        prefix_sums = [acc + total for acc, total in zip(prefix_sums, totals)]
    schema = ", ".join(["_range int", *(f"_before_{name} long" for name in measures)])
    return F.broadcast(create_small_df(df.sparkSession, offsets, schema))


def number_within_group(
    df: DataFrame,
    group_col: str,
    order_col: str,
    output_col: str,
    block_rows: int = 100_000,
) -> DataFrame:
    """Add ``output_col``, the row's 0-based index in its group, ordered by the unique integer ``order_col``.

    A large group is numbered in blocks of ``order_col`` values, each offset by the size of the preceding blocks.
    """
    with_block = df.withColumn("_block", F.floor(F.col(order_col) / block_rows))
    preceding_blocks = (
        Window.partitionBy(group_col)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        with_block.groupBy(group_col, "_block")
        .count()
        .select(
            group_col, "_block", F.sum("count").over(preceding_blocks).alias("_before")
        )
        .filter(F.isnotnull("_before"))
    )
    index_in_block = (
        F.row_number().over(Window.partitionBy(group_col, "_block").orderBy(order_col))
        - 1
    )
    return with_block.join(offsets, [group_col, "_block"], "left").select(
        *df.columns,
        (F.coalesce("_before", F.lit(0)) + index_in_block).alias(output_col),
    )


def first_free_positions(
    groups: DataFrame, occupied: DataFrame, group_col: str, k: int
) -> DataFrame:
    """Return the ``k`` lowest 1-based positions of each group that are not in ``occupied``.

    Such a position is at most ``k`` past the start or an occupied position, and no greater than ``k`` plus the
    number occupied. The work therefore scales with the number of occupied positions and is done row by row.
    """
    occupied = store(occupied.select(group_col, "position")).rows
    anchors = occupied.union(groups.select(group_col, F.lit(0).cast("long")))
    bounded_anchors = skew_join(
        anchors, anchors.groupBy(group_col).count(), group_col
    ).filter(F.col("position") < F.col("count") + k)
    next_positions = F.explode(F.sequence(F.col("position") + 1, F.col("position") + k))
    free_positions = bounded_anchors.select(
        group_col, next_positions.alias("free")
    ).subtract(occupied)
    return top_per_group(free_positions, group_col, ["free"], k).select(
        group_col, F.col("free").alias("position")
    )

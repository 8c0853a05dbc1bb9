"""Data skew mitigation: keep a hot key from being processed by a single task."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.workspace import StoredTable, estimate_size_bytes, create_small_df, store

# A key with at most this many rows is cheap for one task, whatever its share of the table.
HOT_KEY_ROWS = 10_000
SLICE_PAIRS = 20_000
# This many rows of one or two numeric columns take tens of megabytes as a hash table.
BROADCAST_ROWS = 1_000_000

# Inputs up to this size are cheap for one task, so hot key detection is not worthwhile.
_ONE_TASK_BYTES = 32 << 20
_PAIRS_PER_TASK = 4_000_000
_ROWS_PER_TASK = 2_000_000
# Chained aggregations or windows in one stage hold several copies of each row.
_CHAINED_ROWS_PER_TASK = 500_000
_MAX_TASKS = 100_000


def estimate_task_count(
    spark: SparkSession, rows: int, rows_per_task: int = _ROWS_PER_TASK
) -> int:
    """Return enough tasks to use every core and stay within ``rows_per_task``, capped at ``_MAX_TASKS``."""
    return min(
        max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task)),
        _MAX_TASKS,
    )


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split the hot keys of ``rows``.

    Spark splits a skewed join only if both sides come directly from the join's own shuffle and no later
    step relies on its partitioning. An aggregation on the join key, before or after, silently prevents
    that. Adding a derived join key gives the join its own partitioning. A side that turns out to be
    small is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = (
        side.withColumn("_route", F.hash(*join_keys)) for side in (rows, other)
    )
    return left.join(right, [*join_keys, "_route"], how).drop("_route")


def join_materialized(
    rows: DataFrame, other: StoredTable, key: str, how: str = "inner"
) -> DataFrame:
    """Join with a narrow materialized table, broadcasting it up to ``BROADCAST_ROWS`` to avoid shuffling ``rows``."""
    if other.count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(other.rows), key, how)
    return skew_join(rows, other.rows, key, how)


class SaltedKey:
    """A salted partitioning that lets rows be aggregated and then joined on the same key in a single shuffle.

    ``key_counts`` has each key and its row count, out of ``total``. A key with more than one task's share is
    split into salt buckets. Aggregations between ``deal`` and ``join`` must group by ``columns``.
    """

    def __init__(self, key_counts: DataFrame, total: int):
        spark, (self._key, count_col) = key_counts.sparkSession, key_counts.columns
        self._tasks = estimate_task_count(spark, total)
        rows_per_task = max(1, math.ceil(total / self._tasks))
        hot_keys = [
            (key, math.ceil(4 * count / rows_per_task))
            for key, count in key_counts.filter(
                F.col(count_col) > rows_per_task
            ).collect()
        ]
        self._hot = (
            F.broadcast(
                create_small_df(spark, hot_keys, f"{self._key} long, _slices int")
            )
            if hot_keys
            else None
        )
        self.columns = [self._key, "_slice"] if hot_keys else [self._key]

    def _with_slice(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._hot is None:
            return rows
        with_bucket_counts = rows.join(self._hot, self._key, "left").fillna(
            {"_slices": 1}
        )
        return with_bucket_counts.withColumn("_slice", salt).drop("_slices")

    def deal(self, rows: DataFrame, salt_by: str) -> DataFrame:
        """Salt and repartition ``rows``. Rows with the same key and ``salt_by`` value go to the same bucket."""
        return self._with_slice(
            rows, F.pmod(F.hash(salt_by), F.col("_slices"))
        ).repartition(self._tasks, *self.columns)

    def join(self, salted_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Inner join with ``lookup_df``, which has one row per key and is replicated to every salt bucket."""
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        replicated = self._with_slice(lookup_df, all_salts).repartition(
            self._tasks, *self.columns
        )
        return salted_df.join(replicated.hint("shuffle_hash"), self.columns).drop(
            "_slice"
        )


def aggregate_by_key(
    rows: DataFrame, key: str, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn``, a chain of aggregations that all group by ``key``, with one shuffle for non-hot keys.

    Only rows with hot keys are reshuffled for each aggregation, which spreads them by its other grouping columns.
    """
    if estimate_size_bytes(rows) <= _ONE_TASK_BYTES:
        return agg_fn(rows.repartition(key))
    non_hot_df, hot_df = repartition_non_hot_keys(rows, key)
    aggregated = agg_fn(non_hot_df)
    return aggregated if hot_df is None else aggregated.union(agg_fn(hot_df))


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with an aggregate by ``key``, reshuffling the aggregate only if ``rows`` has a hot key."""
    _, hot_df = _split_hot_keys_if_large(rows, key)
    return (
        rows.join(aggregated, key, how)
        if hot_df is None
        else skew_join(rows, aggregated, key, how)
    )


def _split_hot_keys_if_large(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame | None]:
    return (
        split_hot_keys(rows, key)
        if estimate_size_bytes(rows) > _ONE_TASK_BYTES
        else (rows, None)
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, slice_pairs: int = SLICE_PAIRS
) -> DataFrame:
    """Inner join two deduplicated tables, partitioning by the size of the output.

    AQE sees only a join's input, which may be far smaller than its output. For each key, the larger side is salted
    into buckets that each produce about ``slice_pairs`` rows, and the smaller side is replicated to every bucket.
    An unmatched key produces no output but is still shuffled, so it is salted too. Both sides are read twice.
    """
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    left_count = F.count_if("is_left")
    right_count = F.count_if(~F.col("is_left"))
    pair_count = left_count.cast("double") * right_count
    larger_count = F.greatest(left_count, right_count)
    key_stats = tagged_keys.groupBy(key).agg(
        pair_count.alias("pairs"),
        F.least(
            F.ceil(F.greatest(pair_count, larger_count) / slice_pairs), larger_count
        ).alias("_slices"),
        (left_count > right_count).alias("_cuts_left"),
    )
    key_stats = store(
        key_stats, pairs=F.sum("pairs"), sliced=F.count_if(F.col("_slices") > 1)
    )
    hot_keys = (
        store(key_stats.rows.filter("_slices > 1").drop("pairs")).rows
        if key_stats.figures["sliced"]
        else None
    )
    input_tasks = (
        estimate_size_bytes(left) + estimate_size_bytes(right)
    ) // _ONE_TASK_BYTES
    required_tasks = (
        input_tasks + int(key_stats.figures["pairs"] or 0) // _PAIRS_PER_TASK
    )
    num_tasks = min(
        max(left.sparkSession.sparkContext.defaultParallelism, required_tasks),
        _MAX_TASKS,
    )

    def salt_and_repartition(side: DataFrame, is_salted_side: Column) -> DataFrame:
        if hot_keys is None:
            return side.repartition(num_tasks, key)
        num_buckets = F.coalesce("_slices", F.lit(1))
        hashed_salt = F.when(
            is_salted_side, F.array(F.pmod(F.xxhash64(*side.columns), num_buckets))
        )
        salt = F.explode(
            hashed_salt.otherwise(F.sequence(F.lit(0), num_buckets - 1))
        ).alias("_slice")
        return (
            skew_join(side, hot_keys, key, "left")
            .select(*side.columns, salt)
            .repartition(num_tasks, key, "_slice")
        )

    join_keys = [key] if hot_keys is None else [key, "_slice"]
    return (
        salt_and_repartition(left, F.col("_cuts_left"))
        .join(salt_and_repartition(right, ~F.col("_cuts_left")), join_keys)
        .drop("_slice")
    )


def split_hot_keys(
    rows: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into those with non-hot keys and those with hot keys (``None`` if there are none).

    A key is hot if it has more than ``hot_rows`` rows and would fill more than half of an average shuffle
    partition by itself. This limits the list of hot keys to two entries per partition.
    """
    return _split_by_key_count(
        rows, key, max(hot_rows, rows.count() / (2 * _shuffle_partitions(rows)))
    )


def repartition_non_hot_keys(
    rows: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split like ``split_hot_keys``, then repartition the non-hot rows by ``key`` with bounded rows per partition.

    AQE sizes partitions by compressed bytes, and narrow numeric rows take dozens of times that in memory. The
    partition count is therefore derived from the row count, and the hot key threshold from the partition count.
    """
    total = rows.count()
    num_tasks = estimate_task_count(rows.sparkSession, total, _CHAINED_ROWS_PER_TASK)
    non_hot_df, hot_df = _split_by_key_count(
        rows,
        key,
        max(hot_rows, total / (2 * max(num_tasks, _shuffle_partitions(rows)))),
    )
    return non_hot_df.repartition(num_tasks, key), hot_df


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _split_by_key_count(
    rows: DataFrame, key: str, most_rows: float
) -> tuple[DataFrame, DataFrame | None]:
    hot_keys = [
        row[key]
        for row in rows.groupBy(key)
        .count()
        .filter(F.col("count") > most_rows)
        .collect()
    ]
    if not hot_keys:
        return rows, None
    in_hot_keys = F.col(key).isin([value for value in hot_keys if value is not None])
    is_hot = F.when(F.isnull(key), None in hot_keys).otherwise(in_hot_keys)
    return rows.filter(~is_hot), rows.filter(is_hot)


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side aggregation, so all copies of a row would be shuffled to one task.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)

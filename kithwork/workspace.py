"""Helpers for materializing intermediate tables in the cluster's shared storage.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. A materialized table survives executor
loss and gives the optimizer accurate size statistics, so Spark only broadcasts it when it is actually small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from kithwork.folders import Folder, ManagedDirectory


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = ManagedDirectory(
            Folder(spark, f"file:{tempfile.gettempdir()}"), "kithwork"
        )
        sc.setCheckpointDir(temp_dir.path)
        temp_dir.delete_when_application_ends()
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> Folder:
    """Return the ``output`` directory if given, otherwise a new directory in shared storage named after the job."""
    return (
        Folder(spark, output)
        if output
        else ManagedDirectory(get_shared_folder(spark), job_name)
    )


def create_scratch_folder(spark: SparkSession) -> ManagedDirectory:
    """Create a scratch directory for temporary tables that are only needed inside a ``with`` block."""
    return ManagedDirectory(get_shared_folder(spark), "scratch")


@dataclass(frozen=True)
class StoredTable:
    """A materialized table and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]
    folder: ManagedDirectory


def store(
    rows: DataFrame, within: Folder | None = None, **figures: Column
) -> StoredTable:
    """Materialize ``rows`` as Parquet in the scratch directory ``within``, or else until the application ends.

    ``figures`` are aggregate metrics observed during the write, so they need no second pass over the data.
    """
    spark = rows.sparkSession
    table_dir = ManagedDirectory(within or get_shared_folder(spark), "table")
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in figures.items())
    rows.observe(observation, F.count("*").alias("count"), *metric_exprs).write.parquet(
        table_dir.path
    )
    if within is None:
        table_dir.delete_when_application_ends()
    metrics = observation.get
    return StoredTable(
        spark.read.schema(rows.schema).parquet(table_dir.path),
        metrics["count"],
        metrics,
        table_dir,
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each action's shuffle files as soon as it finishes, for the duration of the ``with`` block.

    Otherwise they remain until garbage collection, and disk usage accumulates across a chain of materialized tables.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a plain scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid the Python tasks that a list would require."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    # Arrow does not implicitly cast large integers to double.
    double_columns = [field.name for field in struct if field.dataType == DoubleType()]
    for record in records:
        record.update(
            (name, float(record[name]))
            for name in double_columns
            if record[name] is not None
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

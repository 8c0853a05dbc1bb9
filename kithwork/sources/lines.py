"""Read raw text files as a table of numbered lines."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithwork.folders import Folder
from kithwork.operators.ranking import running_totals
from kithwork.operators.skew import skew_join
from kithwork.sources.delimited import Reader
from kithwork.workspace import estimate_size_bytes, store

_SCHEME = r"^[^/]*:(?://[^/]*)?+"

_BYTES_PER_TASK = 16 << 20
_FILES_PER_TASK = 2000
_MAX_TASKS = 100_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as one row per line: ``line_id``, ``file_name``, ``line_no`` and ``line``."""
    return number_lines(scan_lines(spark.read, Folder(spark, path)))


def scan_lines(reader: Reader, source: Folder) -> DataFrame:
    """Read every ``line`` under ``source``, with its ``file_name`` and the ``block_start`` offset of its file split."""
    return reader.text(source.path, recursiveFileLookup=True).select(
        _relative_path(source).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def _relative_path(source: Folder) -> Column:
    """Return each file's path relative to ``source`` or, for a file or glob, to its last literal directory."""
    path = re.sub(_SCHEME, "", source.qualified()) + ("" if source.is_file() else "/")
    depth = re.split(r"[*?\[{]", path)[0].count("/")
    name = F.regexp_replace(
        "_metadata.file_path", rf"{_SCHEME}(?:[^/]*/){{{depth}}}", ""
    )
    return F.when(
        name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)


def number_lines(lines: DataFrame) -> DataFrame:
    """Add line numbers to the output of ``scan_lines``. Already numbered input is returned unchanged.

    ``line_no`` starts at 1 in each file, and ``line_id`` increases across files in file name order.
    Large files are read in parallel blocks; only the per-block line counts need an ordered cumulative sum.
    """
    if "line_no" in lines.columns:
        return lines
    block_keys = ["file_name", "block_start"]
    materialized = store(
        _coalesce_small_files(lines).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    ).rows
    block_sizes = materialized.groupBy(block_keys).agg(
        F.count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    block_offsets = store(
        running_totals(block_sizes, block_keys, lines_so_far=F.col("size"))
        .withColumn("block_first_id", F.col("lines_so_far") - F.col("size"))
        .withColumn(
            "file_first_id",
            F.min("block_first_id").over(Window.partitionBy("file_name")),
        )
    ).rows
    line_id = F.col("block_first_id") + (F.col("serial") - F.col("first_serial"))
    return skew_join(materialized, block_offsets, block_keys).select(
        line_id.alias("line_id"),
        "file_name",
        (line_id - F.col("file_first_id") + 1).alias("line_no"),
        "line",
    )


def _coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce the scan, since Spark's per-file open cost would otherwise create a task for every few small files."""
    estimated_tasks = (
        estimate_size_bytes(df) // _BYTES_PER_TASK
        + len(df._jdf.inputFiles()) // _FILES_PER_TASK
    )
    return df.coalesce(
        min(
            df.sparkSession.sparkContext.defaultParallelism + estimated_tasks,
            _MAX_TASKS,
        )
    )

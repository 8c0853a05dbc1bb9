"""Export tables and clustering results as plain text for downstream tools. Each job returns the lines it wrote."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.operators.clustering.lloyd import DEFAULT_MAX_STEPS, PointSet, fit
from kithwork.plans.kmeans import kmeans_history, read_initial_centroids
from kithwork.sources.centroid_files import (
    REPORT_LINE_FORMAT,
    STEP_FOLDER_PREFIX,
    write_centroids,
)
from kithwork.sources.delimited import write_delimited
from kithwork.sources.inputs import Data, read_table
from kithwork.sources.label_files import write_labels
from kithwork.sources.tables import ReplaceableOutput
from kithwork.workspace import resolve_output_folder


def export_table(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    table: str = "profiles",
    strict: bool = False,
) -> DataFrame:
    """Write a table as headerless comma-delimited text. In strict mode, fail if a value contains a comma."""
    output_dir = resolve_output_folder(spark, output, "export_table").require_new()
    write_delimited(read_table(spark, data, table), output_dir.path, strict)
    return spark.read.text(output_dir.path).toDF("line")


def export_labels(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    start: str = "k40",
    start_file: str | None = None,
) -> DataFrame:
    """Write each point prefixed with its nearest centroid, grouped by cluster, without updating the centroids."""
    output_dir = resolve_output_folder(spark, output, "export_labels").require_new()
    points = read_table(spark, data, "points")
    write_labels(
        points,
        PointSet(points).counted(
            read_initial_centroids(spark, data, start, start_file)
        ),
        output_dir.path,
    )
    return spark.read.text(output_dir.path).toDF("line")


def export_steps(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    max_steps: int = DEFAULT_MAX_STEPS,
    start: str = "main",
    start_file: str | None = None,
) -> DataFrame:
    """Run k-means until no centroid moves or `max_steps` is reached, writing each iteration to its own directory."""
    path = resolve_output_folder(spark, output, "export_steps").path
    kmeans_history(
        spark, data, path, max_steps=max_steps, start=start, start_file=start_file
    )
    iteration = F.regexp_extract(
        "_metadata.file_path", rf"/{STEP_FOLDER_PREFIX}(\d+)/[^/]+$", 1
    ).cast("int")
    return (
        spark.read.text(path, recursiveFileLookup=True)
        .select(iteration, "value")
        .toDF("iteration", "line")
    )


def export_centroid_report(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    start: str = "main",
    start_file: str | None = None,
) -> DataFrame:
    """Publish each cluster's truncated mean and original centroid, replacing the previous report."""
    report = ReplaceableOutput(
        resolve_output_folder(spark, output, "export_centroid_report")
    )
    points = PointSet(read_table(spark, data, "points"))
    result = fit(
        points,
        read_initial_centroids(spark, data, start, start_file),
        1,
        rounding=math.trunc,
    )
    output_dir = report.publish(
        lambda target: write_centroids(target, result.centroids, REPORT_LINE_FORMAT)
    )
    return spark.read.text(output_dir.path).toDF("line")

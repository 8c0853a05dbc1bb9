"""Streaming cluster assignment and online k-means."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kithwork.folders import (
    Folder,
    register_job_settings,
    list_completed_versions,
    write_if_absent,
)
from kithwork.functions.geometry import euclidean_distance
from kithwork.operators.clustering.centroids import Centroid, infer_coordinate_type
from kithwork.operators.clustering.diagnostics import (
    merge_partial_sums,
    sum_labelled_points,
)
from kithwork.operators.clustering.lloyd import (
    ClusterStats,
    PointSet,
    update_clusters_online,
)
from kithwork.operators.clustering.nearest import assign_nearest, filter_valid_points
from kithwork.plans.kmeans import read_initial_centroids
from kithwork.sources.centroid_files import START_LINE_FORMAT, write_centroids
from kithwork.sources.delimited import parse_points
from kithwork.sources.inputs import Data
from kithwork.sources.tables import AppendTable
from kithwork.streaming.runtime import process_available_batches, stream_table
from kithwork.workspace import (
    resolve_output_folder,
    create_scratch_folder,
    create_small_df,
    store,
)

_TOTALS_FILE = "_totals.json"


def stream_assign_points(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    start: str = "main",
    start_file: str | None = None,
) -> DataFrame:
    """Assign streaming points to fixed centroids and report the drift of each cluster's mean from its centroid.

    Labelled points are appended to the ``table`` subdirectory. Each micro-batch also writes its partial sums, so
    the report does not need to rescan the points.
    """
    centroids = read_initial_centroids(spark, data, start, start_file)
    output_dir = register_job_settings(
        resolve_output_folder(spark, output, "stream_assign_points"),
        centroids=centroids,
    )
    labelled_df = assign_nearest(
        filter_valid_points(stream_table(spark, data, "points", output_dir)), centroids
    ).drop("distance")
    points_table = AppendTable(output_dir / "table", labelled_df.schema)
    partial_sums_table = AppendTable(
        output_dir / "sums",
        StructType.fromDDL("centroid_id long, sum_x double, sum_y double, n long"),
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_sums_table.append(
            batch_id,
            sum_labelled_points(
                points_table.read_batches(points_table.append(batch_id, batch_df))
            ),
        )

    process_available_batches(labelled_df, output_dir, append_batch)
    centroids_df = create_small_df(
        spark,
        (centroid[:3] for centroid in centroids),
        "centroid_id long, x double, y double",
    )
    return (
        centroids_df.join(
            merge_partial_sums(partial_sums_table.read()), "centroid_id", "left"
        )
        .fillna({"n": 0})
        .select(
            "centroid_id",
            "n",
            "mean_x",
            "mean_y",
            euclidean_distance("mean_x", "mean_y", "x", "y").alias("drift"),
        )
    )


def stream_kmeans_online(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    start: str = "main",
    start_file: str | None = None,
) -> DataFrame:
    """Update centroids incrementally with online k-means, one delivery at a time, without reprocessing any point.

    A delivery is the set of point files that share a file name across all sites. The result depends on update
    order, so each run reads all new data in a single micro-batch and processes deliveries in file name order.
    Late lines for an already processed delivery are picked up by the next run. The centroids and their running
    sums are checkpointed under ``centroids`` after each delivery.
    """
    centroids = read_initial_centroids(spark, data, start, start_file)
    output_dir = register_job_settings(
        resolve_output_folder(spark, output, "stream_kmeans_online"),
        centroids=centroids,
    )
    model = _StoredModel(output_dir / "centroids", centroids)

    def update_model(lines_df: DataFrame, batch_id: int) -> None:
        delivery_col = F.substring_index("file_name", "/", -1).alias("delivery")
        points_df = (
            parse_points(lines_df)
            .filter("not malformed")
            .select(delivery_col, "x", "y")
        )
        with create_scratch_folder(lines_df.sparkSession) as scratch_dir:
            # Sort by delivery so that each filtered scan can skip data from other deliveries.
            points_df = store(
                points_df.sortWithinPartitions("delivery"), scratch_dir
            ).rows
            for (delivery,) in (
                points_df.select("delivery")
                .distinct()
                .orderBy("delivery")
                .toLocalIterator()
            ):
                if [batch_id, delivery] > model.progress:
                    model.advance(
                        [batch_id, delivery],
                        update_clusters_online(
                            model.totals,
                            PointSet(points_df.filter(points_df.delivery == delivery)),
                        ),
                    )

    process_available_batches(
        stream_table(spark, data, "point_lines", output_dir, at_once=True),
        output_dir,
        update_model,
    )
    rows = [(*stats.centroid[:3], stats.n) for stats in model.totals]
    coordinate_type = infer_coordinate_type(
        [value for row in rows for value in row[1:3]]
    )
    return create_small_df(
        spark,
        rows,
        f"centroid_id long, x {coordinate_type}, y {coordinate_type}, n long",
    )


class _StoredModel:
    """Online k-means state, checkpointed after each delivery.

    Each checkpoint contains the centroids in start file format and the running ``totals`` needed to resume training.
    ``progress`` holds the last processed micro-batch ID and delivery name, so a replayed micro-batch can skip
    deliveries that were already applied.
    """

    def __init__(self, folder: Folder, start: Sequence[Centroid]):
        self._folder = folder
        self._last, latest_version_dir = next(
            list_completed_versions(folder, "batch-"), (-1, None)
        )
        self.progress = []
        self.totals = [ClusterStats(centroid, 0, 0.0, 0.0, 0.0) for centroid in start]
        if latest_version_dir:
            self.progress, rows = json.loads(latest_version_dir.read_file(_TOTALS_FILE))
            self.totals = [
                ClusterStats(Centroid(*centroid), *sums) for centroid, *sums in rows
            ]

    def advance(self, progress: list, totals: list[ClusterStats]) -> None:
        def write_checkpoint(target_dir: Folder) -> None:
            write_centroids(
                target_dir, [stats.centroid for stats in totals], START_LINE_FORMAT
            )
            target_dir.write_file(_TOTALS_FILE, json.dumps([progress, totals]))

        write_if_absent(self._folder, f"batch-{self._last + 1:08d}", write_checkpoint)
        self._last, self.progress, self.totals = self._last + 1, progress, totals

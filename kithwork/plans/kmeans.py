"""K-means jobs that checkpoint each step and assign points to clusters.

Initial centroids come from the set ``start`` in the ``start_centroids`` table or, if given, from ``start_file``:
a start, step or report file, or the folder of an earlier step. Points with null coordinates are ignored.
Centroid coordinates are integers after every step, so a saved step can initialize another run without precision loss.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.folders import Folder, register_job_settings
from kithwork.operators.clustering.centroids import (
    Centroid,
    build_history_df,
    validate_and_sort_centroids,
    build_step_df,
)
from kithwork.operators.clustering.lloyd import (
    DEFAULT_MAX_STEPS,
    DEFAULT_THRESHOLD,
    PointSet,
    KMeansRun,
    validate_steps,
    fit,
)
from kithwork.operators.clustering.nearest import assign_nearest, filter_valid_points
from kithwork.operators.clustering.seeding import (
    DEFAULT_SEED,
    learn_clusters,
    random_centroids,
    random_points,
)
from kithwork.plans.ingest import quarantine_malformed
from kithwork.session import run_concurrently
from kithwork.sources import centroid_files
from kithwork.sources.centroid_files import (
    REPORT_LINE_FORMAT,
    START_LINE_FORMAT,
    STEP_LINE_FORMAT,
    StepFolders,
    write_centroids,
)
from kithwork.sources.delimited import parse_points, write_delimited
from kithwork.sources.inputs import (
    Data,
    resolve_input_paths,
    read_materialized,
    read_table,
)
from kithwork.sources.label_files import LABELS_FOLDER, write_labels
from kithwork.sources.tables import ReplaceableOutput
from kithwork.workspace import (
    resolve_output_folder,
    create_scratch_folder,
    create_small_df,
    store,
)


def read_initial_centroids(
    spark: SparkSession, data: Data, start: str, start_file: str | None = None
) -> list[Centroid]:
    """Read the initial centroids for a job. Raises ``ValueError`` if there are none."""
    if start_file:
        return validate_and_sort_centroids(
            centroid_files.read_start_file(spark, start_file)
        )
    centroid_sets = centroid_files.collect_start_sets(
        read_table(spark, data, "start_centroids"), F.col("set_name") == start
    )
    return validate_and_sort_centroids(centroid_sets.get(start, []))


def kmeans_step(
    spark: SparkSession, data: Data, start: str = "main", start_file: str | None = None
) -> DataFrame:
    """Return the updated centroids after one step, without writing any output."""
    run = fit(
        PointSet(read_table(spark, data, "points")),
        read_initial_centroids(spark, data, start, start_file),
        1,
    )
    return build_step_df(spark, run.centroids)


def kmeans_single(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    start: str = "main",
    start_file: str | None = None,
) -> DataFrame:
    """Run one step, save it, and label every point with its nearest updated centroid."""
    folder = resolve_output_folder(spark, output, "kmeans_single").require_new()
    points = read_materialized(spark, data, "points")
    run = fit(
        PointSet(points), read_initial_centroids(spark, data, start, start_file), 1
    )
    write_centroids(folder, run.centroids, STEP_LINE_FORMAT)
    return _write_labelled_points(points, run, folder)


def kmeans_combined_step(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    start: str = "k1000",
    start_file: str | None = None,
) -> DataFrame:
    """Run one step and save it, without labelling the points. Intended for large numbers of centroids."""
    folder = resolve_output_folder(spark, output, "kmeans_combined_step").require_new()
    run = fit(
        PointSet(read_table(spark, data, "points")),
        read_initial_centroids(spark, data, start, start_file),
        1,
    )
    write_centroids(folder, run.centroids, STEP_LINE_FORMAT)
    folder.mark_complete()
    return build_step_df(spark, run.centroids)


def kmeans_fixed(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    steps: int = 3,
    start: str = "main",
    start_file: str | None = None,
) -> DataFrame:
    """Run a fixed number of steps, checkpoint each one, and label every point."""
    folder = resolve_output_folder(spark, output, "kmeans_fixed").require_new()
    points = read_materialized(spark, data, "points")
    run = _fit_and_write_steps(
        points, read_initial_centroids(spark, data, start, start_file), folder, steps
    )
    return _write_labelled_points(points, run, folder)


def kmeans_until_converged(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    max_steps: int = DEFAULT_MAX_STEPS,
    start: str = "main",
    start_file: str | None = None,
) -> DataFrame:
    """Iterate until no centroid moves further than the threshold, checkpoint each step, and label every point."""
    folder = resolve_output_folder(
        spark, output, "kmeans_until_converged"
    ).require_new()
    points = read_materialized(spark, data, "points")
    run = _fit_and_write_steps(
        points,
        read_initial_centroids(spark, data, start, start_file),
        folder,
        max_steps,
        threshold,
    )
    convergence_columns = {
        "steps_run": F.lit(len(run.steps)),
        "converged": F.lit(run.converged),
    }
    return _write_labelled_points(points, run, folder).withColumns(convergence_columns)


def kmeans_history(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    threshold: float = 0.0,
    max_steps: int = DEFAULT_MAX_STEPS,
    start: str = "k40",
    start_file: str | None = None,
) -> DataFrame:
    """Save and return the centroids after every step, to inspect whether and how a run converges."""
    folder = resolve_output_folder(spark, output, "kmeans_history").require_new()
    points = read_table(spark, data, "points")
    run = _fit_and_write_steps(
        points,
        read_initial_centroids(spark, data, start, start_file),
        folder,
        max_steps,
        threshold,
    )
    return build_history_df(spark, run.steps)


def kmeans_from_files(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    steps: int = 3,
    start: str = "current/centroids.txt",
    start_file: str | None = None,
) -> DataFrame:
    """Cluster the points in raw files, quarantining malformed lines, and return the final step.

    For this job, ``start`` is the name of a file in ``centroid_lines``.
    """
    folder = resolve_output_folder(spark, output, "kmeans_from_files").require_new()
    validate_steps(steps)
    if start_file:
        centroid_lines_df = centroid_files.read_centroid_lines(spark, start_file)
    else:
        centroid_lines_df = read_table(spark, data, "centroid_lines").filter(
            F.col("file_name") == start
        )
    centroids = validate_and_sort_centroids(
        centroid_files.parse_initial_centroids(centroid_lines_df)
    )
    parsed_df = parse_points(read_table(spark, data, "point_lines"))
    with create_scratch_folder(spark) as scratch:
        points, _ = run_concurrently(
            spark,
            lambda: store(
                parsed_df.filter("not malformed").select("x", "y"), scratch
            ).rows,
            lambda: quarantine_malformed(parsed_df, folder),
        )
        run = _fit_and_write_steps(points, centroids, folder, steps)
        _write_labelled_points(points, run, folder)
    return build_step_df(spark, run.centroids)


def kmeans_continue(
    spark: SparkSession,
    data: Data,
    output: str,
    steps: int = 6,
    start: str = "main",
    start_file: str | None = None,
) -> DataFrame:
    """Resume the run in the output folder up to the given number of steps, and return its full history.

    Completed steps are loaded rather than recomputed, and a partially written step folder is ignored. The job fails
    if the existing run used different points or initial centroids.
    """
    validate_steps(steps)
    initial_centroids = read_initial_centroids(spark, data, start, start_file)
    folder = register_job_settings(
        Folder(spark, output),
        centroids=initial_centroids,
        **resolve_input_paths(spark, data, "points")
    )
    history = StepFolders(folder).finished()[:steps]
    centroids = history[-1] if history else initial_centroids
    if centroids and len(history) < steps:
        points = read_table(spark, data, "points")
        history += _fit_and_write_steps(
            points, centroids, folder, steps - len(history), first_step=len(history)
        ).steps
    return build_history_df(spark, history).drop("shift")


def kmeans_resume(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    steps: int = 6,
    stop_after: int = 3,
    start: str = "main",
    start_file: str | None = None,
) -> DataFrame:
    """Run k-means, stop after ``stop_after`` steps, then resume using only the checkpoints in the step folders."""
    output_path = resolve_output_folder(spark, output, "kmeans_resume").path
    kmeans_continue(spark, data, output_path, min(stop_after, steps), start, start_file)
    return kmeans_continue(spark, data, output_path, steps, start, start_file)


def kmeans_random_start(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    k: int = 3,
    steps: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster from random initial centroids, truncating means toward zero, and publish the new and old centroids.

    The report replaces the output folder. Its ``start`` subfolder holds the new centroids as a start file,
    generated by reading the written report back.
    """
    report_output = ReplaceableOutput(
        resolve_output_folder(spark, output, "kmeans_random_start")
    )
    run = fit(
        PointSet(read_table(spark, data, "points")),
        random_centroids(k, seed),
        steps,
        rounding=math.trunc,
    )

    def write_report(target: Folder) -> None:
        write_centroids(target, run.centroids, REPORT_LINE_FORMAT)
        write_centroids(
            target / "start",
            centroid_files.read_start_file(spark, target.path),
            START_LINE_FORMAT,
        )

    report_output.publish(write_report)
    return build_step_df(spark, run.centroids)


def kmeans_learned_start(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    k: int = 16,
    threshold: float = DEFAULT_THRESHOLD,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Learn centroids from the points alone, and save them as a start file for later runs."""
    folder = resolve_output_folder(spark, output, "kmeans_learned_start").require_new()
    clusters = learn_clusters(
        PointSet(read_table(spark, data, "points")), k, threshold, seed
    )
    write_centroids(
        folder, [cluster.centroid for cluster in clusters], START_LINE_FORMAT
    )
    folder.mark_complete()
    rows = [(*cluster.centroid[:3], cluster.n, cluster.sse) for cluster in clusters]
    return create_small_df(
        spark, rows, "centroid_id long, x double, y double, n long, sse double"
    )


def generate_points(
    spark: SparkSession,
    data: Data | None = None,
    output: str | None = None,
    n: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write reproducible uniform random points as ``x,y`` lines. ``n`` defaults to the row count of ``points``."""
    folder = resolve_output_folder(spark, output, "generate_points").require_new()
    points = random_points(
        spark, read_table(spark, data or {}, "points").count() if n is None else n, seed
    )
    write_delimited(points, folder.path)
    return points


def _fit_and_write_steps(
    points: DataFrame,
    start: Sequence[Centroid],
    folder: Folder,
    max_steps: int,
    threshold: float | None = None,
    first_step: int = 0,
) -> KMeansRun:
    def checkpoint_step(run: KMeansRun) -> None:
        StepFolders(folder).write(first_step + len(run.steps) - 1, run.centroids)

    return fit(
        PointSet(points), start, max_steps, threshold, after_step=checkpoint_step
    )


def _write_labelled_points(
    points: DataFrame, run: KMeansRun, folder: Folder
) -> DataFrame:
    """Write the labelled points and return them."""
    # A run initialized with converged centroids has no steps, so its cluster sizes still need to be computed.
    centroids_with_counts = (
        run.centroids if run.steps else PointSet(points).counted(run.start)
    )
    write_labels(points, centroids_with_counts, (folder / LABELS_FOLDER).path)
    # Empty input drops every centroid, so fall back to the initial centroids; the result is empty either way.
    return assign_nearest(filter_valid_points(points), run.centroids or run.start).drop(
        "distance"
    )

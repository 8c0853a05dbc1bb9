"""Tests for k-means numerical correctness and the file input and output of its jobs."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithwork.operators.clustering import seeding
from kithwork.operators.clustering.centroids import Centroid
from kithwork.operators.clustering.diagnostics import cluster_quality
from kithwork.operators.clustering.kernels import NearestCentroidIndex
from kithwork.operators.clustering.lloyd import PointSet, fit, half_up
from kithwork.operators.clustering.nearest import MAX_INLINE_CENTROIDS, assign_nearest
from kithwork.plans import clusters, exports, kmeans, kmeans_sql
from kithwork.sources import label_files
from kithwork.sources.centroid_files import read_start_file
from kithwork.sources.inputs import read_table
from kithwork.workspace import create_small_df
from tests.support import (
    assert_matches_sql,
    assert_rows,
    drop_cached_blocks,
    make_line_rows,
    get_physical_plan,
    collect_rows,
    count_rows_per_partition,
    fetch_sql_rows,
    stop_at_publishing,
    read_output_lines,
)

DIAGONAL_POINTS = [(0, 0), (1, 1), (5, 5), (9, 9), (10, 10)]
DIAGONAL_INITIAL_CENTROIDS = [(0, 0), (10, 10), (900, 900)]


def make_centroids(positions):
    return [
        Centroid(centroid_id, *position)
        for centroid_id, position in enumerate(positions)
    ]


def make_main_centroid_rows(positions):
    return [("main", *centroid[:3]) for centroid in make_centroids(positions)]


def make_point_set(spark, positions):
    return PointSet(create_small_df(spark, positions, "x double, y double"))


def brute_force_nearest(point, positions):
    def squared_distance(index):
        dx = point[0] - positions[index][0]
        dy = point[1] - positions[index][1]
        return dx * dx + dy * dy

    return min(range(len(positions)), key=squared_distance)


@pytest.fixture
def diagonal(make_data):
    return make_data(
        points=[*DIAGONAL_POINTS, (None, 3)],
        start_centroids=make_main_centroid_rows(DIAGONAL_INITIAL_CENTROIDS),
    )


@pytest.mark.parametrize(
    ("points", "start", "rounding", "expected"),
    [
        pytest.param(
            DIAGONAL_POINTS,
            DIAGONAL_INITIAL_CENTROIDS,
            half_up,
            [(0, 2, 2, 3), (1, 10, 10, 2)],
            id="tie, half, empty",
        ),
        pytest.param(
            DIAGONAL_POINTS,
            DIAGONAL_INITIAL_CENTROIDS,
            math.trunc,
            [(0, 2, 2, 3), (1, 9, 9, 2)],
            id="truncation",
        ),
        pytest.param(
            [(-2, 0), (-3, 0)], [(0, 0)], half_up, [(0, -2, 0, 2)], id="negative half"
        ),
        pytest.param(
            [(200_000, 0)], [(0, 0)], half_up, [(0, 200_000, 0, 1)], id="far point"
        ),
        pytest.param(
            [(0, 0)] * 3 + [(8, 8)],
            [(0, 0)],
            half_up,
            [(0, 2, 2, 4)],
            id="uneven parts",
        ),
        pytest.param(
            [(4, 4), (math.nan, 0), (0, math.inf)],
            [(1, 1)] * 2,
            half_up,
            [(0, 4, 4, 1)],
            id="not finite",
        ),
    ],
)
def test_single_iteration_updates_centroids(spark, points, start, rounding, expected):
    centroids = fit(
        make_point_set(spark, points), make_centroids(start), 1, rounding=rounding
    ).centroids
    assert [
        (centroid.centroid_id, centroid.x, centroid.y, centroid.n)
        for centroid in centroids
    ] == expected


coordinates = st.one_of(st.integers(-8, 8).map(float), st.floats(-1e6, 1e6))
positions = st.tuples(coordinates, coordinates)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.one_of(
        st.lists(positions, min_size=1, max_size=8),
        st.lists(positions, min_size=17, max_size=90),
    ),
    st.lists(positions, max_size=60),
)
def test_index_finds_nearest_centroid_and_breaks_ties_by_order(centroids, points):
    x, y = np.array(points, dtype=float).reshape(-1, 2).T
    assert NearestCentroidIndex(centroids).nearest(x, y).tolist() == [
        brute_force_nearest(p, centroids) for p in points
    ]


@pytest.mark.parametrize("k", [1, MAX_INLINE_CENTROIDS, MAX_INLINE_CENTROIDS + 1, 300])
def test_labels_and_quality_match_brute_force_for_any_k(spark, k):
    rng = random.Random(k)
    centroids = [(rng.randrange(20), rng.randrange(20)) for _ in range(k)]
    points = [(x, y) for x in range(-5, 25) for y in range(-5, 25)] + [
        (10**9, -(10**6))
    ]
    points_df = create_small_df(spark, [*points, (None, 1)], "x long, y long")
    labels = [brute_force_nearest(point, centroids) for point in points]
    expected = [
        (*point, idx, *centroids[idx], math.dist(point, centroids[idx]))
        for point, idx in zip(points, labels)
    ]
    assert_rows(
        assign_nearest(points_df, make_centroids(centroids)[::-1]),
        [*expected, (None, 1, None, None, None, None)],
    )

    def compute_quality(label):
        distances = [
            sorted(math.dist(point, c) for c in centroids)
            for point, idx in zip(points, labels)
            if idx == label
        ]
        separation = (
            np.mean([1 - d[0] / d[1] if d[1] else 0 for d in distances])
            if k > 1
            else None
        )
        return (
            label,
            len(distances),
            sum(d[0] ** 2 for d in distances),
            max(d[0] for d in distances),
            separation,
        )

    assert_rows(
        cluster_quality(points_df, make_centroids(centroids)),
        [compute_quality(label) for label in set(labels)],
    )


def test_codegen_and_cached_blocks_produce_same_weighted_clusters(spark, awkward_data):
    points = read_table(spark, awkward_data, "points")
    centroids = kmeans.read_initial_centroids(spark, awkward_data, "main")
    weighted_points = PointSet(points.groupBy("x", "y").count(), weight="count")
    expected = PointSet(points).clusters(centroids)
    assert weighted_points.clusters(centroids) == expected
    with weighted_points.kept():
        assert weighted_points.clusters(centroids) == expected


def test_fit_is_independent_of_partitioning(spark, small_data):
    points = read_table(spark, small_data, "points")
    centroids = kmeans.read_initial_centroids(spark, small_data, "k40")
    assert (
        fit(PointSet(points), centroids, 3).steps
        == fit(PointSet(points.repartition(7)), centroids, 3).steps
    )


def test_fit_recovers_from_cache_eviction(spark, small_data):
    points = PointSet(read_table(spark, small_data, "points"))
    centroids = kmeans.read_initial_centroids(spark, small_data, "main")
    assert (
        fit(points, centroids, 3, after_step=lambda _: drop_cached_blocks(spark)).steps
        == fit(points, centroids, 3).steps
    )


@pytest.mark.parametrize(
    ("threshold", "max_steps", "outcome"),
    [(5, 9, (1, True)), (4.9, 9, (2, True)), (4.9, 1, (1, False))],
)
def test_convergence_threshold_is_inclusive_and_max_steps_is_enforced(
    spark, threshold, max_steps, outcome
):
    result = fit(
        make_point_set(spark, [(3, 4)]), make_centroids([(0, 0)]), max_steps, threshold
    )
    assert (len(result.steps), result.converged) == outcome


def test_kmeans_single_writes_centroids_and_labels(spark, diagonal, output):
    kmeans.kmeans_single(spark, diagonal, str(output))
    assert read_output_lines(output) == ["2,2\t0,0", "10,10\t10,10"]
    assert read_output_lines(output / "final_output") == [
        "10,10\t9,9",
        "10,10\t10,10",
        "2,2\t0,0",
        "2,2\t1,1",
        "2,2\t5,5",
    ]


def test_labels_stay_grouped_when_skewed_cluster_is_split_across_files(
    spark, output, monkeypatch
):
    monkeypatch.setattr(label_files, "_LINES_PER_FILE", 3000)
    points = spark.range(30_000, numPartitions=40).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) as x", "0 as y"
    )
    centroids = make_centroids([(990, 0), (9, 0), (1000, 0), (10, 0)])
    label_files.write_labels(points, PointSet(points).counted(centroids), str(output))
    lines = read_output_lines(output)
    expected = [
        line
        for (line,) in collect_rows(label_files.sorted_label_lines(points, centroids))
    ]
    assert sorted(lines) == sorted(expected)
    assert [line.split("\t")[0] for line in lines] == [
        line.split("\t")[0] for line in expected
    ]
    assert max(path.read_text().count("\n") for path in output.glob("part-*")) < 6000


def test_kmeans_fixed_writes_every_iteration_without_early_stopping(
    spark, diagonal, output
):
    kmeans.kmeans_fixed(spark, diagonal, str(output), steps=4)
    assert sorted(path.name for path in output.iterdir()) == [
        "final_output",
        *(f"iteration{n}" for n in range(4)),
    ]
    assert read_output_lines(output / "iteration3") == ["2,2\t2,2", "10,10\t10,10"]


JOBS_WITH_OUTPUT = [
    kmeans.kmeans_single,
    kmeans.kmeans_combined_step,
    kmeans.kmeans_fixed,
    kmeans.kmeans_until_converged,
    kmeans.kmeans_history,
    kmeans.kmeans_from_files,
    clusters.order_by_cluster,
]


@pytest.mark.parametrize("job", JOBS_WITH_OUTPUT)
def test_jobs_reject_existing_output_and_empty_initial_centroids(
    spark, diagonal, tmp_path, output, job
):
    with pytest.raises(FileExistsError):
        job(spark, diagonal, str(tmp_path))
    with pytest.raises(ValueError, match="empty"):
        job(spark, diagonal, str(output), start="no such start")
    assert not output.exists()


def test_kmeans_fixed_requires_at_least_one_iteration(spark, diagonal):
    with pytest.raises(ValueError, match="at least 1"):
        kmeans.kmeans_fixed(spark, diagonal, steps=0)


def test_saved_iteration_can_initialize_next_run(spark, small_data, tmp_path):
    kmeans.kmeans_fixed(spark, small_data, str(tmp_path / "whole"), steps=2)
    kmeans.kmeans_single(
        spark,
        small_data,
        str(tmp_path / "rest"),
        start_file=str(tmp_path / "whole/iteration0"),
    )
    assert read_output_lines(tmp_path / "rest") == read_output_lines(
        tmp_path / "whole/iteration1"
    )
    assert read_output_lines(tmp_path / "rest/final_output") == read_output_lines(
        tmp_path / "whole/final_output"
    )


def test_converged_start_file_runs_no_iterations(spark, diagonal, tmp_path):
    (tmp_path / "step.txt").write_text("3,4\t0,0\n\n9.5,9\t9,9\n")
    result = kmeans.kmeans_until_converged(
        spark, diagonal, threshold=5, start_file=str(tmp_path / "step.txt")
    )
    assert_rows(
        result.select("centroid_x", "steps_run", "converged").distinct(),
        [(3.0, 0, True), (9.5, 0, True)],
    )


def test_kmeans_from_files_quarantines_malformed_lines(spark, make_data, output):
    data = make_data(
        point_lines=make_line_rows({"p.txt": ["1,1", "broken on purpose", "2.5,3e0"]}),
        centroid_lines=make_line_rows({"current/centroids.txt": ["", "0.5,0\t7,7"]}),
    )
    assert_rows(
        kmeans.kmeans_from_files(spark, data, str(output), steps=2),
        [(0, 2, 2, 2, 2, 2)],
    )
    assert read_output_lines(output / "iteration0") == ["2,2\t0.5,0"]
    assert read_output_lines(output / "final_output") == ["2,2\t1,1", "2,2\t2.5,3"]
    assert_rows(
        spark.read.parquet(str(output / "quarantine")),
        [(1, "p.txt", 2, "broken on purpose")],
    )


@pytest.mark.parametrize("stop", [0, 2, 5])
def test_interrupted_run_resumes_without_recomputing_iterations(
    spark, small_data, output, monkeypatch, stop
):
    with stop_at_publishing(f"iteration{stop}"):
        kmeans.kmeans_continue(spark, small_data, str(output))
    (output / f"iteration{stop}").mkdir()
    (output / f"iteration{stop}" / "part-00000").write_text("1,1\t2")

    calls = []
    original_method = PointSet.clusters_of_each
    monkeypatch.setattr(
        PointSet,
        "clusters_of_each",
        lambda *args: calls.append(1) or original_method(*args),
    )
    for _ in range(2):
        history_df = kmeans.kmeans_continue(spark, small_data, str(output))
        assert_matches_sql(history_df, small_data, kmeans_sql.KMEANS_RESUME)
    assert len(calls) == 6 - stop
    with pytest.raises(ValueError, match="other settings"):
        kmeans.kmeans_continue(spark, small_data, str(output), start="k40")


def test_order_by_cluster_preserves_global_order_across_part_files(
    spark, small_data, output, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = clusters.order_by_cluster(spark, small_data, str(output))
    assert len(list(output.glob("part-*"))) > 1
    assert sorted(collect_rows(result)) == list(enumerate(read_output_lines(output), 1))


def test_random_start_reports_truncated_means_and_overwrites_report(
    spark, small_data, output
):
    kmeans.kmeans_random_start(spark, small_data, str(output), k=5, steps=2, seed=1)
    result = kmeans.kmeans_random_start(spark, small_data, str(output))
    assert_rows(kmeans.kmeans_random_start(spark, small_data), result)

    initial_centroids_sql = (
        "SELECT '' AS set_name, centroid_id, old_x AS x, old_y AS y FROM result"
    )
    means_sql = f"""
        SELECT centroid_id, (sum(x) // count(*))::BIGINT, (sum(y) // count(*))::BIGINT, centroid_x, centroid_y, count(*)
        FROM ({kmeans_sql.label_points_sql(kmeans_sql.STORED_POINTS, initial_centroids_sql)}) GROUP BY ALL ORDER BY 1
    """
    expected = fetch_sql_rows(small_data, means_sql, result=result)
    assert_rows(result, expected)
    report_lines = [
        f"{x}, {y}\t, Old centroid: {old_x}, {old_y}"
        for _, x, y, old_x, old_y, _ in expected
    ]
    assert_rows(spark.read.text(str(output)), [(line,) for line in report_lines])
    assert read_output_lines(output / "start") == [
        f"{x},{y}" for _, x, y, *_ in expected
    ]
    next_run_df = kmeans.kmeans_fixed(
        spark, small_data, steps=1, start_file=str(output / "start")
    )
    assert next_run_df.select("centroid_id").distinct().count() == len(expected)


def test_centroid_report_overwrites_previous_report(spark, make_data, output):
    for x in (1, 2):
        data = make_data(
            points=[(x, 0)], start_centroids=make_main_centroid_rows([(5, 5)])
        )
        exports.export_centroid_report(spark, data, str(output))
    assert_rows(
        spark.read.text(str(output), recursiveFileLookup=True),
        [("2, 0\t, Old centroid: 5, 5",)],
    )


def test_kmeans_from_files_reads_raw_directories_and_uses_current_centroid_file(
    spark, tmp_path
):
    files = {
        "points/site/a.txt": "0,0\n2,2\n1e30,1\n",
        "runs/current/centroids.txt": "0,0\n1e29,0\n",
        "runs/old.txt": "5,5",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    data = {
        "point_lines": str(tmp_path / "points"),
        "centroid_lines": str(tmp_path / "runs"),
    }
    assert_rows(
        kmeans.kmeans_from_files(spark, data),
        [(0, 1.0, 1.0, 1.0, 1.0, 2), (1, 1e30, 1.0, 1e30, 1.0, 1)],
    )


def test_text_points_are_parsed_once_and_single_file_is_partitioned_across_cores(
    spark, tmp_path
):
    (tmp_path / "points.txt").write_text("1,2\n" * 100_000)
    (tmp_path / "start.txt").write_text("0,0\n")
    labelled_df = kmeans.kmeans_fixed(
        spark, str(tmp_path), start_file=str(tmp_path / "start.txt")
    )
    assert "FileScan text" not in get_physical_plan(labelled_df)
    with PointSet(read_table(spark, str(tmp_path), "points")).kept() as points:
        assert len(count_rows_per_partition(points._blocks)) == min(
            10, spark.sparkContext.defaultParallelism
        )


def test_resume_rejects_different_input_points(spark, diagonal, make_data, output):
    kmeans.kmeans_continue(spark, diagonal, str(output), steps=1)
    with pytest.raises(ValueError, match="other settings or inputs"):
        kmeans.kmeans_continue(
            spark,
            make_data(
                points=DIAGONAL_POINTS,
                start_centroids=make_main_centroid_rows(DIAGONAL_INITIAL_CENTROIDS),
            ),
            str(output),
        )


def test_random_centroids_span_coordinate_range_and_all_points_are_assigned(
    spark, small_data
):
    values = [
        value
        for centroid in seeding.random_centroids(50_000)
        for value in centroid[1:3]
    ]
    assert (min(values), max(values)) == (0, 4999)
    assert_cluster_metrics(
        clusters.random_start_coverage(spark, small_data), small_data
    )


def test_generated_points_are_uniform_and_independent_of_partitioning(spark, output):
    n = 100_000
    points = collect_rows(kmeans.generate_points(spark, {}, str(output), n))
    assert points == collect_rows(seeding.random_points(spark, n, rows_per_task=3_000))
    assert points[:9] != collect_rows(seeding.random_points(spark, 9, seed=1))
    assert read_output_lines(output) == [f"{x},{y}" for x, y in points]
    assert [(min(axis), max(axis)) for axis in zip(*points)] == [(0, 5000)] * 2
    cell_counts = Counter((min(x // 1000, 4), min(y // 1000, 4)) for x, y in points)
    assert len(cell_counts) == 25 and all(
        abs(count - n / 25) < 4 * math.sqrt(n / 25) for count in cell_counts.values()
    )


def build_cluster_assignment_sql():
    return kmeans_sql.label_points_sql(
        kmeans_sql.STORED_POINTS, "SELECT '' AS set_name, centroid_id, x, y FROM result"
    )


def assert_cluster_metrics(result, data):
    """Assert that each centroid's ``n`` and ``sse`` match the values computed in SQL from its nearest points."""
    metrics_sql = f"SELECT centroid_id, count(*), sum(squared) FROM ({build_cluster_assignment_sql()}) GROUP BY ALL"
    assert_rows(
        result.filter("n > 0").select("centroid_id", "n", "sse"),
        fetch_sql_rows(data, metrics_sql, result=result),
    )


@pytest.mark.parametrize("tables", ["small_data", "medium_data", "awkward_data"])
def test_learned_centroids_converge_and_outperform_grid_baseline(
    spark, request, output, tables
):
    data = request.getfixturevalue(tables)
    result = kmeans.kmeans_learned_start(spark, data, str(output))
    assert_cluster_metrics(result, data)
    assert_rows(
        result.select("centroid_id", "x", "y"),
        [centroid[:3] for centroid in read_start_file(spark, str(output))],
    )

    offsets_sql = f"SELECT avg(x - centroid_x), avg(y - centroid_y) FROM ({build_cluster_assignment_sql()}) GROUP BY centroid_id"
    shifts = [
        math.hypot(*offset)
        for offset in fetch_sql_rows(data, offsets_sql, result=result)
    ]
    assert len(shifts) == 16 and max(shifts) <= 30

    grid_coords = (625, 1875, 3125, 4375)
    grid = [(0, x, y) for x in grid_coords for y in grid_coords]
    learned_mean_distance, grid_mean_distance = (
        fetch_sql_rows(
            data,
            f"SELECT avg(sqrt(squared)) FROM ({build_cluster_assignment_sql()})",
            result=centroids,
        )[0][0]
        for centroids in (
            result,
            create_small_df(spark, grid, "centroid_id long, x long, y long"),
        )
    )
    assert learned_mean_distance <= 0.85 * grid_mean_distance


def test_learned_clusters_are_independent_of_partitioning(spark, small_data):
    points = read_table(spark, small_data, "points")
    expected, actual = (
        seeding.learn_clusters(PointSet(df), 16, 30)
        for df in (points, points.repartition(5))
    )
    assert [cluster[:2] for cluster in expected] == [cluster[:2] for cluster in actual]


def test_centroid_count_is_capped_by_distinct_point_count(spark):
    result = seeding.learn_clusters(
        make_point_set(spark, [(1, 1)] * 9000 + [(2, 2), (3, 3)]), 16, 30
    )
    assert sorted((cluster.centroid.x, cluster.n) for cluster in result) == [
        (1, 9000),
        (2, 1),
        (3, 1),
    ]
    assert seeding.learn_clusters(make_point_set(spark, []), 16, 30) == []


def test_learn_clusters_reinitializes_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        seeding, "_choose_start", lambda *_: make_centroids(DIAGONAL_INITIAL_CENTROIDS)
    )
    result = seeding.learn_clusters(make_point_set(spark, DIAGONAL_POINTS), 3, 0)
    assert sorted((cluster.centroid.x, cluster.n) for cluster in result) == [
        (0.5, 2),
        (5, 1),
        (9.5, 2),
    ]


@pytest.mark.parametrize("sample_size", [2_000, 20_000])
def test_sampled_fit_sse_is_close_to_full_fit(
    spark, medium_data, tmp_path, sample_size
):
    result = clusters.kmeans_sampled(spark, medium_data, sample_size=sample_size)
    assert_cluster_metrics(result, medium_data)
    read_table(spark, medium_data, "points").repartition(4).write.parquet(
        str(tmp_path / "points")
    )
    repartitioned_data = {
        "points": str(tmp_path / "points"),
        "start_centroids": f"{medium_data}/start_centroids.parquet",
    }
    assert_rows(
        clusters.kmeans_sampled(spark, repartitioned_data, sample_size=sample_size),
        result,
    )
    full_sse_sql = f"{kmeans_sql.kmeans_cte(kmeans_sql.start_set_sql('main'), 3)} SELECT sum(squared) FROM labels"
    assert (
        sum(row.sse for row in result.collect())
        <= 1.05 * fetch_sql_rows(medium_data, full_sse_sql)[0][0]
    )

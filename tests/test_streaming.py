"""Check that streaming jobs match the batch result regardless of failures, restarts and how input arrives."""

import os

import pytest

from kithwork.plans import extracts
from kithwork.plans.clusters_sql import MAIN_LABELS
from kithwork.streaming import clusters, ingest, social
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_line_rows,
    fetch_sql_rows,
    stop_at_publishing,
    write_table,
    write_tables,
)
from tests.test_sql_agreement import SQL_BY_JOB

# Maps each job to its source table and the output directory that its micro-batches write to first.
STREAMING_JOBS = {
    social.stream_access_counts: ("access_logs", "table/changes"),
    social.stream_hourly_traffic: ("access_logs", "table/changes"),
    social.stream_connectedness: ("friends", "table/changes"),
    social.stream_inactive_profiles: ("access_logs", "table/changes"),
    social.stream_unvisited_friends: ("access_logs", "table/changes"),
    social.stream_top_pages: ("access_logs", "boards"),
    ingest.stream_load_access_files: ("access_lines", "table"),
    clusters.stream_assign_points: ("points", "table"),
    clusters.stream_kmeans_online: ("point_lines", "centroids"),
}


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_exactly_once_with_crashes_before_and_after_batch_publish(
    spark, awkward_data, output, job
):
    _, sink_dir = STREAMING_JOBS[job]
    with stop_at_publishing(f"{sink_dir}/batch-00000001"):
        job(spark, awkward_data, str(output))
    with stop_at_publishing(f"{sink_dir}/batch-00000001", after=True):
        job(spark, awkward_data, str(output))
    assert_matches_sql(
        job(spark, awkward_data, str(output)), awkward_data, SQL_BY_JOB[job]
    )
    assert len(list((output / sink_dir).glob("batch-*"))) >= 3


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_next_run_processes_newly_arrived_files(spark, tmp_path, output, job):
    table, _ = STREAMING_JOBS[job]
    tables = awkward.tables()
    data = write_tables(tmp_path / "data", tables, leave_out=table)
    for name, rows in [("first", tables[table][:180]), ("later", tables[table][180:])]:
        write_table(
            tmp_path / "data" / f"{table}.parquet" / f"{name}.parquet", table, rows
        )
        assert_matches_sql(job(spark, data, str(output)), data, SQL_BY_JOB[job])


def test_online_kmeans_processes_late_lines_from_earlier_file(spark, make_data, output):
    lines = make_line_rows(
        {"north/day1.txt": ["0,0", "2,2", "3,3"], "south/day1.txt": ["7,7"]}
    )
    for new_lines, expected in [(lines[:2], (0, 1, 1, 2)), (lines[2:], (0, 3, 3, 4))]:
        data = make_data(point_lines=new_lines, start_centroids=[("main", 0, 5, 5)])
        assert_rows(clusters.stream_kmeans_online(spark, data, str(output)), [expected])


def test_online_kmeans_reads_source_in_place_regardless_of_file_layout(
    spark, tmp_path, output
):
    tables = awkward.tables()
    data = write_tables(tmp_path / "data", tables, leave_out="point_lines")
    for part in range(4):
        part_rows = tables["point_lines"][part::4]
        write_table(
            tmp_path / f"data/point_lines.parquet/{part}.parquet",
            "point_lines",
            part_rows,
        )
    result_df = clusters.stream_kmeans_online(spark, data, str(output))
    assert_matches_sql(result_df, data, SQL_BY_JOB[clusters.stream_kmeans_online])
    assert not list(output.rglob("*.parquet"))


def test_online_kmeans_supports_text_files_and_large_coordinates(spark, tmp_path):
    (tmp_path / "points").mkdir()
    (tmp_path / "points/day1.txt").write_text("1e30,1\n")
    (tmp_path / "start.txt").write_text("0,0\n")
    data = {"point_lines": str(tmp_path / "points")}
    assert_rows(
        clusters.stream_kmeans_online(
            spark, data, start_file=str(tmp_path / "start.txt")
        ),
        [(0, 1e30, 1.0, 1)],
    )


def test_single_file_input_is_processed_once_and_rejected_if_modified(
    spark, tmp_path, output
):
    def run_access_counts(name):
        return social.stream_access_counts(
            spark, {"access_logs": str(tmp_path / name)}, str(output)
        )

    (tmp_path / "d1.csv").write_text("id,who,page\n1,2,3\n")
    (tmp_path / "d2.csv").write_text("4,2,3\n")
    for name, total in [("d1.csv", 1), ("d2.csv", 2), ("d1.csv", 2)]:
        assert_rows(run_access_counts(name), [(2, total, total)])
    (tmp_path / "d2.csv").write_text("4,2,3\n5,2,3\n")
    with pytest.raises(ValueError, match="other settings or inputs"):
        run_access_counts("d2.csv")


def test_labelled_points_are_appended_exactly_once(spark, awkward_data, output):
    with stop_at_publishing("sums/batch-00000001"):
        clusters.stream_assign_points(spark, awkward_data, str(output))
    clusters.stream_assign_points(spark, awkward_data, str(output))
    expected = fetch_sql_rows(
        awkward_data,
        f"SELECT x, y, centroid_id, centroid_x, centroid_y FROM ({MAIN_LABELS})",
    )
    assert_rows(spark.read.parquet(str(output / "table/batch-*")), expected)


def test_raw_access_files_are_loaded_incrementally(spark, tmp_path, output):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    data = {"access_lines": str(landing_dir)}
    # Synthetic files: one line is deliberately malformed, and the second file's mtime is far older than the first's.
    for name, text in [
        ("one.csv", "header\n1,2,3,view,\nbroken\n"),
        ("two.csv", "header\n4,5,6,like,\n"),
    ]:
        (landing_dir / name).write_text(text)
        if name == "two.csv":
            os.utime(landing_dir / name, (1e9, 1e9))
        manifest_df = ingest.stream_load_access_files(spark, data, str(output))
    assert_rows(
        manifest_df.select("file_name", "loaded", "malformed"),
        [("one.csv", 2, 1), ("two.csv", 1, 0)],
    )
    assert_rows(
        extracts.visitor_ids(spark, {"access_logs": str(output / "table")}),
        [(2,), (5,), (None,)],
    )
    expected = [(1, 2, 3, "view", None), (None,) * 5, (4, 5, 6, "like", None)]
    assert_rows(spark.read.parquet(str(output / "table/batch-*")), expected)
    assert_rows(
        spark.read.parquet(str(output / "quarantine/batch-*")).select(
            "line_no", "line"
        ),
        [(3, "broken")],
    )


def test_stream_reads_delimited_files_and_preserves_session_conf(spark, tmp_path):
    (tmp_path / "log.csv").write_text("id,who,page\n1,2,3\n1,2,3\n")
    original_conf = spark.conf.getAll
    assert_rows(
        social.stream_access_counts(spark, {"access_logs": str(tmp_path)}), [(2, 2, 1)]
    )
    assert spark.conf.getAll == original_conf

"""Tests for the output, failure recovery and idempotency of load and merge jobs."""

from datetime import datetime

import pytest

from kithwork.plans import engagement, extracts, ingest, social
from kithwork.sources import schemas
from kithwork.sources.inputs import read_table
from tests.support import (
    assert_rows,
    make_line_rows,
    get_physical_plan,
    stop_at_publishing,
)

# All lines are synthetic test data, and some are intentionally malformed.
ACCESS_LINES = make_line_rows(
    {
        "one.csv": [
            "header",
            "1,5,6,view,2024-04-01 10:00:00",
            "2,5,6,like,2024-04-02 10:00:00",
            "3,5,6,view,",
        ],
        "two.csv": ["header", "2,8,8,tag,2024-04-02 11:00:00", "oops"],
    }
)
PROFILE_LINES = make_line_rows(
    {
        "one.csv": [
            "header",
            "1,Old,Peru,51,Go",
            "1,New,,,",
            "3,Cy,Peru,x,Go",
            "1,Too,few",
        ]
    }
)
POINT_LINES = make_line_rows({"one.txt": ["1,2", "NaN,2", "3.5,4,extra"]})


def read_quarantine(spark, path):
    return spark.read.parquet(str(path), recursiveFileLookup=True).select(
        "file_name", "line_no", "line"
    )


def read_latest_snapshot(spark, path):
    return spark.read.parquet(str(path))


@pytest.mark.parametrize(
    ("job", "feed", "table", "faulty"),
    [
        (ingest.load_profiles, "profile_lines", "profiles", [3, 4]),
        (ingest.load_friends, "friend_lines", "friends", [2, 3, 4]),
        (ingest.load_access_logs, "access_lines", "access_logs", [3, 4]),
    ],
)
def test_load_output_matches_declared_schema(
    spark, make_data, output, job, feed, table, faulty
):
    lines = make_line_rows({"one.csv": ["header", "1,2,3,4,", "", "x,,,,"]})
    result = job(spark, make_data(**{feed: lines}), str(output))
    written_df = read_latest_snapshot(spark, output / "table").drop(
        schemas.DAY_PARTITION
    )
    declared_dtypes = [
        (field.name, field.dataType.simpleString()) for field in schemas.TABLES[table]
    ]
    assert written_df.dtypes == [
        ("line_id", "bigint"),
        *declared_dtypes,
        ("malformed", "boolean"),
    ]
    assert_rows(written_df, result)
    assert_rows(
        read_latest_snapshot(spark, output / "quarantine"),
        [line for line in lines if line[2] in faulty],
    )


def test_access_logs_are_partitioned_by_day_and_keep_null_timestamps(
    spark, make_data, output
):
    ingest.load_access_logs(spark, make_data(access_lines=ACCESS_LINES), str(output))
    row_counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in (output / "table").glob("access_day=*")
    }
    assert row_counts == {
        "access_day=2024-04-01": 1,
        "access_day=2024-04-02": 2,
        "access_day=__HIVE_DEFAULT_PARTITION__": 2,
    }
    assert_rows(read_quarantine(spark, output / "quarantine"), [("two.csv", 3, "oops")])


def test_cutoff_prunes_earlier_day_partitions(spark, make_data, output):
    ingest.load_access_logs(spark, make_data(access_lines=ACCESS_LINES), str(output))
    recent_df = extracts.recent_accesses(
        spark, {"access_logs": str(output / "table")}, datetime(2024, 4, 2, 10, 30)
    )
    assert_rows(recent_df, [(2, 8, 8, "tag", datetime(2024, 4, 2, 11))])
    assert "PartitionFilters: [isnotnull(access_day" in get_physical_plan(recent_df)


def test_table_loaded_from_raw_files_is_valid_report_input(spark, tmp_path, output):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "day.csv").write_text(
        "header\n" + "1,5,6,view,2024-04-01 10:00:00\n" * 2
    )
    ingest.load_access_logs(spark, {"access_lines": str(tmp_path / "raw")}, str(output))
    report_df = engagement.distinct_accesses(
        spark, {"access_logs": str(output / "table")}
    )
    assert_rows(report_df, [(1, 5, 6, "view", datetime(2024, 4, 1, 10), 2)])


def test_load_points_quarantines_invalid_points(spark, make_data, output):
    ingest.load_points(spark, make_data(point_lines=POINT_LINES), str(output))
    assert_rows(spark.read.parquet(str(output / "table")), [(1.0, 2.0), (3.5, 4.0)])
    assert_rows(
        read_quarantine(spark, output / "quarantine"), [("one.txt", 2, "NaN,2")]
    )


def test_strict_load_fails_before_writing(spark, make_data, output):
    with pytest.raises(ingest.MalformedLineError, match="one.txt, line 2"):
        ingest.load_points(
            spark, make_data(point_lines=POINT_LINES), str(output), strict=True
        )
    assert not output.exists()
    assert (
        ingest.load_points(
            spark, make_data(point_lines=POINT_LINES[:1]), str(output), strict=True
        ).count()
        == 1
    )


def test_profile_upsert_is_atomic_and_idempotent(spark, make_data, output):
    existing_rows = [
        (1, "Ann", "Peru", 51, "Go"),
        (2, "Bo", None, None, None),
        (None, "Nobody", None, None, None),
    ]
    data = make_data(profiles=existing_rows, profile_lines=PROFILE_LINES)
    ingest.merge_profiles(spark, make_data(profiles=existing_rows), str(output))
    with stop_at_publishing("/table"):
        ingest.merge_profiles(spark, data, str(output))
    assert_rows(read_latest_snapshot(spark, output / "table"), existing_rows)

    expected = [
        (1, "New", None, None, None),
        (3, "Cy", "Peru", None, "Go"),
        *existing_rows[1:],
    ]
    for _ in range(2):
        assert_rows(
            ingest.merge_profiles(spark, data, str(output)).drop("action"), expected
        )
        assert_rows(read_latest_snapshot(spark, output / "table"), expected)
    assert_rows(
        read_latest_snapshot(spark, output / "quarantine").select("line"),
        [("1,Too,few",)],
    )
    assert_rows(
        social.profiles_by_nationality(
            spark, {"profiles": str(output / "table")}, "Peru"
        ),
        [("Cy", "Go")],
    )


def test_profile_history_adds_version_only_when_values_change(spark, make_data, output):
    existing_rows = [
        (1, "A", None, None, None),
        *[(1, "B", None, None, None)] * 2,
        (2, "", None, None, None),
        (None, "X"),
    ]
    updates = [
        "header",
        "1,B,,,",
        "1,A,,x,",
        "1,C,,,",
        "2,,,,",
        "1,C,,,",
        "1,A,,,",
        "3,A,,,",
        "3,short",
        ",X,,,",
    ]
    data = make_data(
        profiles=existing_rows, profile_lines=make_line_rows({"one.csv": updates})
    )
    history_df = ingest.profile_history(spark, data, str(output))
    expected = [
        (1, 0, "A", None, 3),
        (1, 0, "B", None, 3),
        (1, 1, "C", 3, 6),
        (1, 2, "A", 6, None),
    ]
    expected += [(2, 0, "", None, 4), (2, 1, None, 4, None), (3, 1, "A", 7, None)]
    assert_rows(
        history_df.select("person_id", "version", "name", "from_line", "to_line"),
        expected,
    )
    assert_rows(read_latest_snapshot(spark, output / "table"), history_df)


def test_access_merge_appends_each_new_id_once(spark, make_data, output):
    existing_rows = [(1, 9, 9, "view", None)] * 2
    data = make_data(access_logs=existing_rows, access_lines=ACCESS_LINES)
    with stop_at_publishing("table/batch-00000001"):
        ingest.merge_new_accesses(spark, data, str(output))

    new_rows = [(2, 5, 6, "like", datetime(2024, 4, 2, 10)), (3, 5, 6, "view", None)]
    assert_rows(ingest.merge_new_accesses(spark, data, str(output)), new_rows)
    assert_rows(ingest.merge_new_accesses(spark, data, str(output)), [])
    assert_rows(
        read_table(spark, {"access_logs": str(output / "table")}, "access_logs"),
        existing_rows + new_rows,
    )
    assert_rows(
        extracts.page_access_counts(spark, {"access_logs": str(output / "table")}),
        [(9, 2), (6, 2)],
    )
    assert_rows(
        read_latest_snapshot(spark, output / "quarantine").select("line"), [("oops",)]
    )


def test_person_summary_overwrites_existing_table(spark, make_data, output):
    for person_id in (1, 2):
        engagement.person_summary(
            spark, make_data(profiles=[(person_id,)]), str(output)
        )
    assert_rows(read_latest_snapshot(spark, output), [(2, 0, 0, 0, 0, 0, None, True)])

"""Tests for the standard reports, using a small network with hand-computed expected results."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kithwork.plans import social
from kithwork.sources.schemas import SchemaError
from tests.support import assert_rows, make_friend_rows, read_output_lines

# Synthetic test data; all people are fictional.
NETWORK_TABLES = {
    "profiles": [
        (1, "Ann", "United States", 1, "Chess"),
        (2, "Bo", "Peru", 51, "Golf"),
        (3, "Cy", "Peru", 51, "Judo"),
        (4, "Ann", "united states", None, "Polo"),
    ],
    "friends": make_friend_rows(
        [(1, 2), (1, 2), (2, 1), (2, 3), (3, 1), (9, 1), (9, 2), (2, 9)]
    ),
    "access_logs": [
        (0, 1, 2, "view", datetime(2024, 2, 17)),
        (1, 1, 2, "view", datetime(2024, 1, 1)),
        (1, 1, 2, "view", datetime(2024, 1, 1)),
        (2, 2, 1, "view", datetime(2024, 2, 16, 23, 59, 59)),
        (3, 9, 9, "view", datetime(2024, 3, 1)),
        (4, 9, 9, "view", datetime(2024, 3, 2)),
    ],
}

EXPECTED_ROWS_BY_JOB = {
    social.profiles_by_nationality: [("Ann", "Chess")],
    social.top_pages: [(2, "Bo", "Peru", 3), (1, "Ann", "United States", 1)],
    social.profiles_per_country: [(1, 1), (51, 2), (None, 1)],
    social.connectedness: [("Ann", 3), ("Bo", 3), ("Cy", 1), ("Ann", 0)],
    social.access_counts: [("Ann", 3, 2, 1), ("Bo", 1, 1, 1)],
    social.unvisited_friends: [(2, "Bo"), (3, "Cy")],
    social.inactive_profiles: [(2, "Bo"), (3, "Cy"), (4, "Ann")],
    social.above_average_friends: [(2,)],
}
STORED_REPORTS = list(EXPECTED_ROWS_BY_JOB)[3:]


def to_sorted_csv_lines(rows):
    return sorted(
        ",".join("" if value is None else str(value) for value in row) for row in rows
    )


@pytest.fixture
def tables(make_data):
    return make_data(**NETWORK_TABLES)


@pytest.fixture
def text_files(tmp_path):
    for table, rows in NETWORK_TABLES.items():
        (tmp_path / f"{table}.csv").write_text(
            "\n".join(["Any,Header,Will Do", *to_sorted_csv_lines(rows)])
        )
    return str(tmp_path)


@pytest.mark.parametrize("form", ["tables", "text_files"])
@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB)
def test_report_returns_expected_rows(spark, request, job, form):
    assert_rows(job(spark, request.getfixturevalue(form)), EXPECTED_ROWS_BY_JOB[job])


def test_page_without_profile_counts_toward_top_k_limit(spark, tables):
    assert_rows(social.top_pages(spark, tables, k=2), [(2, "Bo", "Peru", 3)])


def test_nationality_and_cutoff_are_configurable(spark, tables):
    assert_rows(
        social.profiles_by_nationality(spark, tables, "Peru"),
        [("Bo", "Golf"), ("Cy", "Judo")],
    )
    assert_rows(
        social.inactive_profiles(spark, tables, cutoff=datetime(2024, 2, 16)),
        [(3, "Cy"), (4, "Ann")],
    )


def test_above_average_friends_is_empty_when_all_profile_ids_are_null(spark, make_data):
    data = make_data(profiles=[(None, "Ann")], friends=NETWORK_TABLES["friends"])
    assert_rows(social.above_average_friends(spark, data), [])


@pytest.mark.parametrize("job", STORED_REPORTS)
def test_report_is_written_as_text_and_never_overwritten(spark, tables, output, job):
    job(spark, tables, str(output))
    with pytest.raises(FileExistsError):
        job(spark, tables, str(output))
    assert sorted(read_output_lines(output)) == to_sorted_csv_lines(
        EXPECTED_ROWS_BY_JOB[job]
    )


def assert_batch_complete(manifest_df, output_dir):
    assert_rows(
        manifest_df,
        [(job.__name__, len(rows)) for job, rows in EXPECTED_ROWS_BY_JOB.items()],
    )
    for job, rows in EXPECTED_ROWS_BY_JOB.items():
        assert sorted(
            read_output_lines(output_dir / job.__name__)
        ) == to_sorted_csv_lines(rows)


def test_batch_raises_on_report_failure_and_reruns_only_failed_report(
    spark, tables, text_files, output, monkeypatch
):
    original_write, written_columns, should_fail = social.write_delimited, [], True

    def write_with_injected_failure(df, path, strict):
        original_write(df, path, strict)
        if should_fail and "friend_count" in df.columns:
            raise OSError("stopped")
        written_columns.append(df.columns)

    monkeypatch.setattr(social, "write_delimited", write_with_injected_failure)
    with pytest.raises(OSError, match="stopped"):
        social.social_report_batch(spark, tables, str(output))
    assert len(written_columns) == 7
    assert not (output / "connectedness").exists()

    should_fail = False
    assert_batch_complete(
        social.social_report_batch(spark, tables, str(output)), output
    )
    assert written_columns[7:] == [["name", "friend_count"]]
    with pytest.raises(ValueError, match="other settings"):
        social.social_report_batch(spark, tables, str(output), nationality="Peru")
    with pytest.raises(ValueError, match="other settings or inputs"):
        social.social_report_batch(spark, text_files, str(output))


def test_strict_report_rejects_name_with_line_break(spark, make_data):
    with pytest.raises(Exception, match="a line break"):
        social.connectedness(
            spark, make_data(profiles=[(1, "two\nlines")]), strict=True
        )


def test_batch_validates_schemas_before_writing(spark, tables, output):
    pq.write_table(
        pa.table({"access_id": ["1"], "by_who": [1]}),
        Path(tables) / "access_logs.parquet",
    )
    with pytest.raises(
        SchemaError, match="access_id is string, not bigint; what_page is missing"
    ):
        social.social_report_batch(spark, tables, str(output))
    assert not output.exists()

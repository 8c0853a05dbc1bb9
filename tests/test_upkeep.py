"""Tests for refreshing, archiving and exporting the social tables. All test data is synthetic."""

from datetime import date, datetime

import pytest

from kithwork.plans import extracts, social, upkeep
from kithwork.sources.inputs import read_table
from tests.support import (
    assert_rows,
    make_line_rows,
    stop_at_publishing,
    read_output_lines,
)

OLD = datetime(2023, 1, 1)
NEW = datetime(2024, 3, 10, 2, 30)
NETWORK_TABLES = {
    "profiles": [
        (1, "Ann", None, None, None),
        *[(2, "Bo", None, None, None)] * 2,
        (3, "Cy", None, None, None),
    ],
    "friends": [
        (1, 1, 2, None, None),
        (2, 3, 2, None, None),
        (None, 1, 9, date(2020, 1, 2), None),
    ],
    "access_logs": [
        (1, 1, 9, "view", NEW),
        (2, 2, 1, "view", OLD),
        (3, None, 3, "view", NEW),
    ],
}


def test_refresh_is_idempotent_when_retried_after_failure(spark, make_data, output):
    data = make_data(
        **NETWORK_TABLES,
        profile_lines=make_line_rows(
            {"p.csv": ["header", "4,Di,,,", "2,Bob,,,", "5,short"]}
        ),
        friend_lines=make_line_rows(
            {"f.csv": ["header", "2,4,1,,", "3,3,1,,", "4,3,4,,"]}
        ),
        access_lines=make_line_rows(
            {
                "a.csv": [
                    "header",
                    "4,1,2,view,",
                    "5,2,1,view,2024-04-01 00:00:00",
                    "x,3,2,view,",
                ]
            }
        ),
    )
    for failure_path in ("access_logs/table/batch-00000001", "/reports"):
        with stop_at_publishing(failure_path):
            upkeep.refresh_social_reports(spark, data, str(output))
    expected_changes = [
        ("inactive_profiles", 2, "left"),
        ("inactive_profiles", 4, "entered"),
    ]
    expected_changes += [
        ("unvisited_friends", 1, "left"),
        ("above_average_friends", 1, "left"),
    ]
    assert_rows(
        upkeep.refresh_social_reports(spark, data, str(output)), expected_changes
    )

    merged_paths = {table: str(output / table / "table") for table in NETWORK_TABLES}
    assert_rows(
        extracts.table_sizes(spark, merged_paths),
        [("profiles", 4, 4), ("friends", 5, 4), ("access_logs", 5, 5)],
    )
    assert sorted(read_output_lines(output / "reports/connectedness")) == [
        "Ann,1",
        "Bob,2",
        "Cy,0",
        "Di,1",
    ]
    assert len([path for path in (output / "reports").iterdir() if path.is_dir()]) == 8


def test_archive_publishes_live_and_archived_tables_atomically(
    spark, make_data, output
):
    data = make_data(**NETWORK_TABLES)
    with stop_at_publishing("/tables"):
        upkeep.archive_inactive_people(spark, data, str(output))
    assert not list(output.iterdir())

    assert_rows(
        upkeep.archive_inactive_people(spark, data, str(output)),
        [(2, 2, 1, 1), (3, 1, 1, 1)],
    )
    for (table, rows), live_index in zip(NETWORK_TABLES.items(), (0, 2, 0)):
        assert_rows(
            read_table(spark, str(output / "tables/live"), table), [rows[live_index]]
        )
        assert_rows(
            read_table(spark, str(output / "tables/archive"), table),
            rows[:live_index] + rows[live_index + 1 :],
        )
    with pytest.raises(FileExistsError):
        upkeep.archive_inactive_people(spark, data, str(output))


def test_multi_file_export_round_trips_valid_rows_and_quarantines_invalid_rows(
    spark, make_data, output
):
    valid_rows = [
        (1, ' "A\\ ', "", 5, "é"),
        (None,) * 5,
        (None,) * 5,
        (None, "name", "nationality", None, "hobby"),
    ]
    invalid_rows = [
        (2, "Li, Jo", None, None, None),
        (3, None, None, None, "two\nlines"),
    ]
    accesses = [(1, 1, 1, None, NEW.replace(microsecond=micros)) for micros in (1, 2)]
    data = make_data(profiles=valid_rows + invalid_rows, access_logs=accesses)
    report_df = upkeep.export_reload_tables(spark, data, str(output))

    metrics = {row[:2]: row[2:] for row in report_df.collect()}
    assert len(metrics) == 15
    assert metrics["profiles", "nationality"] == (6, 2, 4, 3, 1)
    assert metrics["access_logs", "access_time"] == (2, 0, 2, 0, 1)
    assert metrics["friends", "relation"] == (0, 0, 0, 0, 0)
    assert len(list((output / "profiles.csv").glob("part-*"))) > 1
    assert_rows(spark.read.parquet(str(output / "quarantine/profiles")), invalid_rows)
    assert_rows(
        read_table(spark, str(output), "profiles"),
        [(1, ' "A\\ ', None, 5, "é"), *valid_rows[1:]],
    )
    assert_rows(social.access_counts(spark, str(output)), [(' "A\\ ', 2, 1, 1)])
    with pytest.raises(FileExistsError):
        upkeep.export_reload_tables(spark, make_data(), str(output))


def test_export_fails_reconciliation_when_row_is_missing(spark, make_data, monkeypatch):
    original_write = upkeep.write_delimited
    monkeypatch.setattr(
        upkeep,
        "write_delimited",
        lambda df, path, **options: original_write(df.offset(1), path, **options),
    )
    with pytest.raises(
        upkeep.ReconciliationError, match="profiles has 4 rows, but 3 came back"
    ):
        upkeep.export_reload_tables(spark, make_data(**NETWORK_TABLES))

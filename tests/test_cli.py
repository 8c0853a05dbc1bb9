"""Tests for the command-line interface."""

import pytest

from kithwork import cli
from tests.support import assert_rows, read_output_lines
from tests.test_sql_agreement import SQL_BY_JOB


def test_every_job_is_a_command_listed_in_help(capsys):
    assert set(SQL_BY_JOB) <= set(cli.discover_jobs().values())
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_generates_and_clusters_points_using_only_text_files(spark, tmp_path):
    points_dir, seeds_path, run_dir = (
        str(tmp_path / name) for name in ("points", "seeds.txt", "run")
    )
    (tmp_path / "seeds.txt").write_text("1000,1000\n2500,4000\n4000,1000\n")
    cli.main(["generate_points", "--output", points_dir, "--n", "500"])
    cli.main(
        [
            "kmeans_fixed",
            "--input",
            f"points={points_dir}",
            "--start-file",
            seeds_path,
            "--output",
            run_dir,
            "--steps",
            "2",
        ]
    )
    assert len(read_output_lines(tmp_path / "run/iteration1")) == 3
    labelled_points = [
        line.split("\t")[1] for line in read_output_lines(tmp_path / "run/final_output")
    ]
    assert sorted(labelled_points) == sorted(read_output_lines(tmp_path / "points"))


def test_shows_and_saves_result(spark, tmp_path, capsys):
    lines = [
        "header",
        "1,2,3,view,2022-02-16 00:00:00",
        "4,5,6,view,2022-01-01 00:00:00",
    ]
    (tmp_path / "access_logs.csv").write_text("\n".join(lines))
    save_args = [
        "--save-table",
        str(tmp_path / "table"),
        "--save-text",
        str(tmp_path / "text"),
    ]
    cli.main(
        [
            "recent_accesses",
            "--data",
            str(tmp_path),
            "--cutoff",
            "2022-02-16",
            "--show",
            "5",
            *save_args,
        ]
    )
    assert read_output_lines(tmp_path / "text") == ["1,2,3,view,2022-02-16 00:00:00"]
    assert_rows(spark.read.parquet(str(tmp_path / "table")).select("access_id"), [(1,)])
    assert "2022-02-16 00:00:00" in capsys.readouterr().out


def test_header_option_skips_first_line_of_input(spark, tmp_path):
    (tmp_path / "access_logs.csv").write_text("1,2\n3,4\n")
    cli.main(
        [
            "visitor_ids",
            "--data",
            str(tmp_path),
            "--header",
            "access_logs",
            "--save-text",
            str(tmp_path / "text"),
        ]
    )
    assert read_output_lines(tmp_path / "text") == ["4"]


def test_rejects_unknown_table():
    with pytest.raises(SystemExit):
        cli.main(["top_pages", "--input", "visits=somewhere"])

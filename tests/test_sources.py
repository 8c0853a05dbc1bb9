"""Tests for field parsing, text file I/O, and output and scratch directories."""

import os
import subprocess
import sys
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

import kithwork
from kithwork.folders import Folder, list_completed_versions, write_if_absent
from kithwork.functions.fields import parse_field
from kithwork.functions.geometry import round_half_up
from kithwork.plans import exports, extracts
from kithwork.sources import schemas
from kithwork.sources.delimited import read_delimited, read_points, write_delimited
from kithwork.sources.inputs import TextInput, read_table
from kithwork.sources.lines import read_lines
from kithwork.sources.tables import KeyedTable, ReplaceableOutput
from kithwork.workspace import (
    create_scratch_folder,
    get_shared_folder,
    create_small_df,
    store,
)
from tests.support import (
    assert_rows,
    make_line_rows,
    collect_rows,
    stop_at_publishing,
    read_output_lines,
)

PARSE_CASES_BY_TYPE = {
    LongType(): {
        " +007 ": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1.0": None,
    },
    IntegerType(): {
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "４２": None,
        "\t5": None,
        "5\n": None,
    },
    DoubleType(): {
        " -.5e1 ": -5.0,
        "7.": 7.0,
        "1e999": None,
        "NaN": None,
        "1d": None,
        "0x1p3": None,
        ".": None,
    },
    DateType(): {
        " 2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-4-2": None,
        "2024-04-02 x": None,
    },
    TimestampNTZType(): {
        "2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00": None,
        "2024-03-10 24:00:00": None,
        "2024-03-10": None,
    },
    StringType(): {' "a" ': ' "a" ', " ": " ", "": None},
}


@pytest.mark.parametrize("data_type", PARSE_CASES_BY_TYPE, ids=str)
def test_parse_field_accepts_only_source_formats(spark, data_type):
    df = create_small_df(
        spark, ([text] for text in PARSE_CASES_BY_TYPE[data_type]), "text string"
    )
    assert (
        dict(collect_rows(df.select("text", parse_field(F.col("text"), data_type))))
        == PARSE_CASES_BY_TYPE[data_type]
    )


def test_round_half_up_rounds_ties_toward_positive_infinity(spark):
    df = create_small_df(
        spark, [[-2.5], [2.5], [-2.51], [0.49999999999999994]], "value double"
    )
    assert collect_rows(df.select(round_half_up(F.col("value")))) == [
        (-2,),
        (3,),
        (-3,),
        (0,),
    ]


@pytest.mark.parametrize("table", ["profiles", "access_logs"])
def test_table_round_trips_through_delimited_text(spark, small_data, output, table):
    df = read_table(spark, small_data, table)
    write_delimited(df, str(output), strict=True)
    assert_rows(
        read_delimited(spark.read, str(output), df.schema, header=False),
        df.replace("", None),
    )


def test_fields_are_parsed_by_position_with_quotes_as_literals(spark, tmp_path):
    # Synthetic lines, deliberately malformed.
    (tmp_path / "people.csv").write_text(
        'id,name\n1,"Li, Jo",Peru,51,Go\nx,A\\\n\n3\n#4, ,,7,,more\n'
    )
    path = str(tmp_path / "people.csv")
    assert collect_rows(read_delimited(spark.read, path, schemas.PROFILES)) == [
        (1, '"Li', ' Jo"', None, "51"),
        (None, "A\\", None, None, None),
        (None, None, None, None, None),
        (3, None, None, None, None),
        (None, " ", None, 7, None),
    ]
    with_header_df = read_delimited(
        spark.read,
        path,
        schemas.select_leading_fields(schemas.PROFILES, 2),
        header=False,
    )
    assert collect_rows(with_header_df)[:2] == [(None, "name"), (1, '"Li')]


def test_job_reads_all_rows_of_multi_file_export(spark, small_data, tmp_path, output):
    df = read_table(spark, small_data, "access_logs")
    df.repartition(7).write.parquet(str(tmp_path / "access_logs.parquet"))
    exports.export_table(spark, str(tmp_path), str(output), table="access_logs")
    assert len(list(output.glob("part-*"))) > 1
    assert_rows(
        extracts.visit_times(spark, {"access_logs": str(output)}),
        df.select("by_who", "access_time"),
    )


@pytest.mark.parametrize(
    ("header", "firsts"), [(None, [1, None]), (True, []), (False, [1, None, None])]
)
def test_first_line_is_skipped_only_if_header_is_detected_or_declared(
    spark, tmp_path, configure, header, firsts
):
    for name, first_line in [
        ("a.csv", "AccessID,ByWho"),
        ("b.csv", "x,1"),
        ("c.csv", ""),
    ]:
        (tmp_path / name).write_text(
            "\n".join([first_line, *["AccessID,ByWho", "5,6"] * 20])
        )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "250",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    source = str(tmp_path) if header is None else TextInput(str(tmp_path), header)
    visitors_df = extracts.visit_times(spark, {"access_logs": source}).select(
        "person_id"
    )
    assert_rows(visitors_df, [(visitor_id,) for visitor_id in firsts + [None, 6] * 60])
    assert visitors_df.filter("person_id = 6").count() == 60


def test_strict_write_rejects_value_containing_delimiter(spark, tmp_path):
    df = create_small_df(spark, [("a,b", None)], "name string, n long")
    write_delimited(df, str(tmp_path / "lenient"))
    assert read_output_lines(tmp_path / "lenient") == ["a,b,"]
    with pytest.raises(Exception, match="holds a comma"):
        write_delimited(df, str(tmp_path / "strict"), strict=True)


def test_read_points_ignores_extra_fields_and_rejects_malformed_lines(spark, tmp_path):
    (tmp_path / "good.txt").write_text("1,2\n 3.5 , -4,label\n")
    (tmp_path / "bad.txt").write_text("1,2\n3;4\n")
    assert collect_rows(read_points(spark.read, str(tmp_path / "good.txt"))) == [
        (1, 2),
        (3.5, -4),
    ]
    with pytest.raises(PySparkException, match="malformed point line: 3;4"):
        read_points(spark.read, str(tmp_path / "bad.txt")).collect()


def test_lines_are_numbered_in_file_order_across_input_splits(
    spark, tmp_path, configure
):
    files = {
        "a.txt": [f"a{n}" * (n % 4) for n in range(900)],
        "b/1+1 %.txt": ["only"],
        "c.txt": list("xyz") * 300,
    }
    (tmp_path / "b").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert_rows(read_lines(spark, str(tmp_path)), make_line_rows(files))
    for path in ("c.txt", "c*"):
        assert_rows(
            read_lines(spark, str(tmp_path / path)).select("file_name").distinct(),
            [("c.txt",)],
        )


def test_small_files_are_packed_into_few_partitions(
    spark, tmp_path, configure, monkeypatch
):
    files = {f"{i:03d}.txt": [f"{i},0", f"{i},1"] for i in range(300)}
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    stored_dfs = []
    monkeypatch.setattr(
        "kithwork.sources.lines.store", lambda df: stored_dfs.append(df) or store(df)
    )
    assert_rows(read_lines(spark, str(tmp_path)), make_line_rows(files))
    assert stored_dfs[0].rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_inputs_are_resolved_by_name_or_path(spark, small_data, tmp_path):
    read_table(spark, small_data, "hobbies").write.parquet(str(tmp_path / "no_suffix"))
    assert (
        read_table(spark, {"hobbies": str(tmp_path / "no_suffix")}, "hobbies").count()
        == 444
    )
    for data in (str(tmp_path), {}):
        with pytest.raises(FileNotFoundError, match="hobbies"):
            read_table(spark, data, "hobbies")


def test_write_if_absent_writes_once_and_preserves_partial_output(spark, tmp_path):
    parent_dir = Folder(spark, str(tmp_path))
    (tmp_path / "step3").mkdir()
    (tmp_path / "step3" / "note").write_text("half")
    assert dict(list_completed_versions(parent_dir, "step")) == {}
    for text in ("first", "second"):
        written_dir = write_if_absent(
            parent_dir, "step3", lambda target: target.write_file("note", text)
        )
        assert written_dir.read_file("note") == "first"
    assert dict(list_completed_versions(parent_dir, "step"))[3].path == written_dir.path
    assert (tmp_path / "step3" / "note").read_text() == "half"


def test_failed_publish_preserves_previous_version(spark, output):
    def write_then_fail(target):
        target.write_file("note", "broken")
        raise OSError("stopped")

    def publish(text):
        ReplaceableOutput(Folder(spark, str(output))).publish(
            lambda target: target.write_file("note", text)
        )

    publish("old")
    with pytest.raises(OSError):
        ReplaceableOutput(Folder(spark, str(output))).publish(write_then_fail)
    with stop_at_publishing("/output"):
        publish("lost")
    assert (output / "note").read_text() == "old"
    publish("new")
    assert (output / "note").read_text() == "new"
    assert [
        path.read_text() for path in output.parent.glob("_output.earlier/*/note")
    ] == ["old"]


def test_directory_with_unmanaged_files_is_not_replaced(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="not replaced"):
        ReplaceableOutput(Folder(spark, str(tmp_path)))


def test_keyed_table_upserts_and_deletes_across_snapshots(spark, output):
    schema = "id long, value long, gone boolean"
    table = KeyedTable(
        Folder(spark, str(output)),
        StructType.fromDDL(schema),
        ["id"],
        "gone",
        snapshot_every=2,
    )
    expected = {}
    for batch_id in range(6):
        changes = [
            (key, batch_id, (batch_id + i) % 4 == 3)
            for i, key in enumerate([None, batch_id % 3, 10 + batch_id])
        ]
        table.upsert(batch_id, create_small_df(spark, changes, schema))
        expected.update(
            {key: None if is_deleted else value for key, value, is_deleted in changes}
        )
        assert_rows(
            table.read(), [row for row in expected.items() if row[1] is not None]
        )
    assert len(list((output / "snapshots").glob("batch-*"))) == 2


def test_scratch_tables_use_shared_folder_and_are_deleted_on_context_exit(spark):
    names_before = get_shared_folder(spark).names()
    with create_scratch_folder(spark) as scratch_dir:
        stored_table = store(spark.range(5), scratch_dir, top=F.max("id"))
        assert (stored_table.count, stored_table.figures["top"]) == (5, 4)
        assert stored_table.folder.path.startswith(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert get_shared_folder(spark).names() == names_before


def test_checkpoint_dir_is_optional_only_in_local_mode(spark, monkeypatch):
    checkpoint_dirs = []
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(
        spark.sparkContext,
        "getCheckpointDir",
        lambda: next(iter(checkpoint_dirs), None),
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    assert get_shared_folder(spark).path == checkpoint_dirs.pop()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


@pytest.mark.parametrize("setting", ["spark.checkpoint.dir", "unused"])
def test_temp_files_are_deleted_on_application_exit(tmp_path, setting):
    script = f"""
from pyspark.sql import SparkSession
from kithwork.operators.ranking import pin
from kithwork.workspace import store
settings = {{"spark.ui.enabled": "false", "{setting}": "{tmp_path}"}}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
store(pin(spark.range(3)))
"""
    # Capturing output makes subprocess.run also wait for the JVM, which exits shortly after its Python process.
    env = os.environ | {"TMPDIR": str(tmp_path)}
    package_parent = Path(kithwork.__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=package_parent,
        env=env,
        capture_output=True,
        check=True,
    )
    assert not list(tmp_path.rglob("part-*")) and not list(tmp_path.glob("kithwork-*"))

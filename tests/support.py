"""Test helpers for building input tables, running reference SQL and comparing rows."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from kithwork.folders import Folder, ManagedDirectory
from kithwork.sources.schemas import TABLES

INTEGER_POINT_SCHEMA = pa.schema([("x", pa.int64()), ("y", pa.int64())])

# Disable broadcast joins and partition coalescing so that small inputs use the same execution paths as large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_table(path: Path, table_name: str, rows) -> None:
    schema = (
        INTEGER_POINT_SCHEMA
        if table_name == "points"
        else to_arrow_schema(TABLES[table_name])
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(
    directory: Path, rows_by_table: dict, leave_out: str | None = None
) -> str:
    """Write every table except ``leave_out`` as Parquet. Trailing columns omitted from a row are set to null."""
    for table_name in TABLES.keys() - {leave_out}:
        write_table(
            directory / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(directory)


def make_line_rows(lines_by_file: dict[str, list[str]]) -> list[tuple]:
    """Build line table rows (line id, file name, line number, line) for the given files."""
    records = [
        (name, line_number, line)
        for name, lines in lines_by_file.items()
        for line_number, line in enumerate(lines, 1)
    ]
    return [(line_id, *record) for line_id, record in enumerate(records)]


def make_friend_rows(pairs) -> list[tuple]:
    """Build friends table rows from the given pairs of ids."""
    return [(row_id, *pair) for row_id, pair in enumerate(pairs)]


def run_sql(data: str, query: str, **named_dfs) -> pa.Table:
    """Run ``query`` in DuckDB over the tables in ``data`` and the named DataFrames."""
    with duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""}) as conn:
        for table_name in TABLES:
            path = Path(data) / f"{table_name}.parquet"
            conn.sql(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        for name, df in named_dfs.items():
            conn.register(name, df.toArrow())
        return pa.table(conn.sql(query))


def collect_rows(table) -> list[tuple]:
    """Return the rows of a DataFrame or an Arrow table as tuples, preserving their order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def fetch_sql_rows(data: str, query: str, **named_dfs) -> list[tuple]:
    return collect_rows(run_sql(data, query, **named_dfs))


def assert_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a tolerance for differences in floating-point summation order."""

    def sort_rows(rows):
        rows = rows if isinstance(rows, list) else collect_rows(rows)
        return sorted(
            rows,
            key=lambda row: [
                f"{v + 0:.5e}" if isinstance(v, float) else repr(v) for v in row
            ],
        )

    def is_close(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data: str, query: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data, query)
    assert actual.column_names == expected.column_names
    assert_rows(actual, expected)


def read_output_lines(directory: Path) -> list[str]:
    """Return the lines of a directory's part files, read in file name order."""
    return [
        line
        for path in sorted(directory.glob("part-*"))
        for line in path.read_text().split("\n")[:-1]
    ]


def get_physical_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def get_final_plan(df) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return get_physical_plan(df)


@contextmanager
def stop_at_publishing(name: str, after: bool = False):
    """Make the enclosed job fail just before (or, with ``after``, just after) it publishes the directory ending in ``name``."""
    original_move_to = Folder.move_to

    def move_or_fail(source, target):
        should_fail = isinstance(source, ManagedDirectory) and target.path.endswith(
            name
        )
        if after or not should_fail:
            original_move_to(source, target)
        if should_fail:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "move_to", move_or_fail)
        yield


def drop_cached_blocks(spark) -> None:
    """Unpersist all cached RDDs to simulate the loss of every executor."""
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def count_rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]

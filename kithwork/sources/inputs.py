"""Locate and read job inputs stored as Parquet tables or text files."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kithwork.folders import Folder
from kithwork.sources import schemas
from kithwork.sources.delimited import Reader, read_delimited, read_points
from kithwork.sources.lines import number_lines, scan_lines
from kithwork.sources.tables import resolve_table_path
from kithwork.workspace import store

_SUFFIXES = (".parquet", ".csv", ".txt")


class TextInput(NamedTuple):
    """A path to delimited text, with an explicit flag for whether each file starts with a header."""

    path: str
    header: bool


# A directory containing <table>.parquet, <table>.csv or <table>.txt, or a mapping from table name to path.
Data = str | Mapping[str, str | TextInput]


def locate(spark: SparkSession, data: Data, table: str) -> str:
    """Return the path to the data for ``table``, which may be a table maintained by another job."""
    if isinstance(data, Mapping):
        if table not in data:
            raise FileNotFoundError(f"no path was given for {table}")
        return resolve_table_path(
            Folder(
                spark,
                data[table].path if isinstance(data[table], TextInput) else data[table],
            )
        )
    folder = Folder(spark, data)
    for suffix in _SUFFIXES:
        if folder.holds(table + suffix):
            return resolve_table_path(folder / (table + suffix))
    raise FileNotFoundError(f"{folder.path} holds no {table} ({', '.join(_SUFFIXES)})")


def resolve_input_paths(
    spark: SparkSession, data: Data, *tables: str
) -> dict[str, str]:
    """Return the fully qualified path of each input, so that a restartable job can record it."""
    return {
        table: Folder(spark, locate(spark, data, table)).qualified() for table in tables
    }


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is Parquet by its extension, falling back to the extension of its first file."""
    if path.endswith(_SUFFIXES):
        return path.endswith(".parquet")
    files = list_data_files(spark, path)
    return len(files) > 0 and files[0].endswith(".parquet")


def list_data_files(spark: SparkSession, path: str) -> Sequence[str]:
    """List the files under a path or glob. The list stays in the JVM, since there may be millions of files."""
    return spark.read.text(path, recursiveFileLookup=True)._jdf.inputFiles()


def read_table(
    spark: SparkSession, data: Data, table: str, needed_from: datetime | None = None
) -> DataFrame:
    """Read an input with its declared columns. Parquet schemas are validated eagerly.

    If the table is partitioned by day, partitions before ``needed_from`` are pruned.
    """
    schema = schemas.TABLES[table]
    path = locate(spark, data, table)
    if is_parquet(spark, path):
        df = spark.read.parquet(path)
        schemas.check_schema(table, df.schema)
        if needed_from and schemas.DAY_PARTITION in df.columns:
            df = df.filter(df[schemas.DAY_PARTITION] >= needed_from.date())
        return df.select(schema.names)
    df = read_text(spark, spark.read, data, table)
    return number_lines(df) if schema is schemas.LINES else df


def read_materialized(spark: SparkSession, data: Data, table: str) -> DataFrame:
    """Read an input that will be scanned several times. Text is parsed once and materialized."""
    df = read_table(spark, data, table)
    return df if is_parquet(spark, locate(spark, data, table)) else store(df).rows


def read_text(spark: SparkSession, reader: Reader, data: Data, table: str) -> DataFrame:
    """Read a text input with a batch or streaming reader. Raw lines still need ``number_lines``."""
    schema = schemas.TABLES[table]
    path = locate(spark, data, table)
    if schema is schemas.LINES:
        return scan_lines(reader, Folder(spark, path))
    source = data[table] if isinstance(data, Mapping) else path
    header = source.header if isinstance(source, TextInput) else None
    if schema is schemas.POINTS and not header:
        return read_points(reader, path)
    return read_delimited(reader, path, schema, header)


def read_tables(spark: SparkSession, data: Data, *tables: str) -> list[DataFrame]:
    """Read several inputs, in the order given."""
    return [read_table(spark, data, table) for table in tables]

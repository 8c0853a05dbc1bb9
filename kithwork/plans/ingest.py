"""Jobs that ingest raw input files into typed tables.

Each writes ``table`` and ``quarantine`` to its output folder. The quarantine holds the malformed lines
unmodified, with their file name and line number.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kithwork.folders import Folder
from kithwork.operators import history, merges
from kithwork.session import run_concurrently
from kithwork.sources import schemas
from kithwork.sources.centroid_files import build_centroid_table
from kithwork.sources.delimited import parse_points, parse_records
from kithwork.sources.inputs import Data, read_table
from kithwork.sources.tables import AppendTable, ReplaceableOutput
from kithwork.workspace import resolve_output_folder, create_scratch_folder, store

TABLE = "table"
QUARANTINE = "quarantine"

_PROFILE_REJECT_CONDITION = "wrong_width or person_id is null"


class MalformedLineError(ValueError):
    """Raised when a load in strict mode encounters a line that cannot be parsed."""


def load_profiles(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Load raw profile files into a typed table, flagging malformed lines."""
    folder = resolve_output_folder(spark, output, "load_profiles")
    return _load_with_quarantine(
        read_table(spark, data, "profile_lines"),
        schemas.PROFILES,
        folder,
        _write_unpartitioned,
    )


def load_friends(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Load raw friend listings into a typed table, flagging malformed lines."""
    folder = resolve_output_folder(spark, output, "load_friends")
    return _load_with_quarantine(
        read_table(spark, data, "friend_lines"),
        schemas.FRIENDS,
        folder,
        _write_unpartitioned,
    )


def load_access_logs(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Load raw access logs into a typed table partitioned by day, flagging malformed lines."""
    folder = resolve_output_folder(spark, output, "load_access_logs")
    return _load_with_quarantine(
        read_table(spark, data, "access_lines"),
        schemas.ACCESS_LOGS,
        folder,
        _write_partitioned_by_day,
    )


def _load_with_quarantine(
    lines_df: DataFrame,
    schema: StructType,
    folder: Folder,
    write_table: Callable[[DataFrame, str], None],
) -> DataFrame:
    """Parse the lines once into a staging table, then write both the output table and the quarantine from it."""
    table_path = (folder.require_new() / TABLE).path
    raw_col = F.when(F.col("malformed"), F.struct(*schemas.LINES.names)).alias("raw")
    with create_scratch_folder(folder.spark) as scratch:
        parsed_df = store(
            parse_records(lines_df, schema).select(
                "line_id", *schema.names, "malformed", raw_col
            ),
            scratch,
        ).rows
        records_df = parsed_df.drop("raw")
        run_concurrently(
            folder.spark,
            lambda: write_table(records_df, table_path),
            lambda: quarantine_malformed(
                parsed_df.select("malformed", "raw.*"), folder
            ),
        )
    return (
        folder.spark.read.schema(records_df.schema)
        .parquet(table_path)
        .select(records_df.columns)
    )


def _write_unpartitioned(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def _write_partitioned_by_day(rows: DataFrame, path: str) -> None:
    """Write Parquet partitioned by day. Rows with a null timestamp get their own partition.

    The rebalance hint coalesces a small day into one file and splits a skewed day into several.
    """
    with_day_df = rows.withColumn(schemas.DAY_PARTITION, F.to_date("access_time"))
    with_day_df.hint("rebalance", schemas.DAY_PARTITION).write.partitionBy(
        schemas.DAY_PARTITION
    ).parquet(path)


def quarantine_malformed(parsed_df: DataFrame, folder: Folder) -> None:
    parsed_df.filter("malformed").select(schemas.LINES.names).write.parquet(
        (folder / QUARANTINE).path
    )


def load_points(
    spark: SparkSession, data: Data, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the valid lines of raw point files into a table, and return every line with its ``malformed`` flag.

    In strict mode, any malformed line fails the job before anything is written.
    """
    folder = resolve_output_folder(spark, output, "load_points").require_new()
    parsed_df = parse_points(read_table(spark, data, "point_lines"))
    if strict and (malformed_row := parsed_df.filter("malformed").first()):
        raise MalformedLineError(
            f"{malformed_row.file_name}, line {malformed_row.line_no}: {malformed_row.line!r}"
        )
    run_concurrently(
        spark,
        lambda: parsed_df.filter("not malformed")
        .select("x", "y")
        .write.parquet((folder / TABLE).path),
        lambda: quarantine_malformed(parsed_df, folder),
    )
    return parsed_df.select("line_id", "x", "y", "malformed")


def load_centroid_files(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Load the start, step and report files of earlier clustering runs into one table."""
    table_folder = (
        resolve_output_folder(spark, output, "load_centroid_files").require_new()
        / TABLE
    )
    centroids_df = build_centroid_table(read_table(spark, data, "centroid_lines"))
    centroids_df.write.parquet(table_folder.path)
    return spark.read.schema(centroids_df.schema).parquet(table_folder.path)


def merge_profiles(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Upsert incoming profiles into the stored table, keeping the latest record for each person.

    The first merge uses the ``profiles`` input as its base; later merges use the table in the output folder.
    That table is replaced only after the new one is fully written, so an interrupted merge leaves it unchanged.
    """
    folder = resolve_output_folder(spark, output, "merge_profiles")
    target_table = ReplaceableOutput(folder / TABLE)
    parsed_df = parse_records(
        read_table(spark, data, "profile_lines"), schemas.PROFILES
    )
    is_rejected = F.expr(_PROFILE_REJECT_CONDITION)
    latest_df = merges.deduplicate_by_id(
        parsed_df.filter(~is_rejected), schemas.PROFILES.names, F.desc("line_id")
    )
    with create_scratch_folder(spark) as scratch:
        incoming_df, *_ = run_concurrently(
            spark,
            lambda: store(latest_df, scratch).rows,
            lambda: target_table.current()
            or target_table.publish_table(read_table(spark, data, "profiles")),
            lambda: _quarantine_rejected(parsed_df.filter(is_rejected), folder),
        )
        current_df = spark.read.schema(schemas.PROFILES).parquet(
            target_table.folder.path
        )
        merged_df = store(merges.upsert_profiles(current_df, incoming_df)).rows
    target_table.publish_table(merged_df.drop("action"))
    return merged_df


def profile_history(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write every profile version with its validity range (SCD Type 2), from the stored rows and incoming updates."""
    folder = resolve_output_folder(spark, output, "profile_history")
    target_table = ReplaceableOutput(folder / TABLE)
    parsed_df = parse_records(
        read_table(spark, data, "profile_lines"), schemas.PROFILES
    )
    _quarantine_rejected(parsed_df.filter(_PROFILE_REJECT_CONDITION), folder)
    updates_df = parsed_df.filter(f"not ({_PROFILE_REJECT_CONDITION})")
    return target_table.publish_table(
        history.profile_history(read_table(spark, data, "profiles"), updates_df)
    )


def merge_new_accesses(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Append incoming accesses with new IDs to the stored log, and return the appended rows."""
    return _append_new_rows(
        data,
        "access_logs",
        "access_lines",
        resolve_output_folder(spark, output, "merge_new_accesses"),
    )


def merge_new_listings(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Append incoming friend listings with new IDs to the stored table, and return the appended rows."""
    return _append_new_rows(
        data,
        "friends",
        "friend_lines",
        resolve_output_folder(spark, output, "merge_new_listings"),
    )


def _append_new_rows(
    data: Data, table: str, raw_table: str, folder: Folder
) -> DataFrame:
    """Append the first incoming record for each ID that is not already stored. Lines without an ID are rejected.

    The first merge starts from a copy of the input ``table``. Each append is atomic and deduplicated against
    all stored rows, so reruns are idempotent, even after an interruption.
    """
    spark = folder.spark
    schema = schemas.TABLES[table]
    id_column = schema.names[0]
    target_table = AppendTable(folder / TABLE, schema)
    lines_df = read_table(spark, data, raw_table)
    accepted_df = parse_records(lines_df, schema).filter(F.isnotnull(id_column))
    rejected_df = parse_records(
        lines_df, schemas.select_leading_fields(schema, 1)
    ).filter(F.isnull(id_column))
    deduplicated_df = merges.deduplicate_by_id(
        accepted_df, schema.names, F.asc("line_id")
    )
    with create_scratch_folder(spark) as scratch:
        incoming_df, *_ = run_concurrently(
            spark,
            lambda: store(deduplicated_df, scratch).rows,
            lambda: target_table.last_batch() >= 0
            or target_table.append(0, read_table(spark, data, table)),
            lambda: _quarantine_rejected(rejected_df, folder),
        )
        appended_batch = target_table.append(
            target_table.last_batch() + 1,
            merges.filter_new_rows(incoming_df, target_table.read(), id_column),
        )
    return target_table.read_batches(appended_batch)


def _quarantine_rejected(rejected_df: DataFrame, folder: Folder) -> None:
    """Write the rejected lines, replacing the previous quarantine because merges reuse their output folder."""
    ReplaceableOutput(folder / QUARANTINE).publish_table(
        rejected_df.select(schemas.LINES.names)
    )

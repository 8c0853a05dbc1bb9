"""Streaming ingestion of access log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kithwork.plans.ingest import QUARANTINE, TABLE
from kithwork.session import run_concurrently
from kithwork.sources import schemas
from kithwork.sources.delimited import parse_records
from kithwork.sources.inputs import Data
from kithwork.sources.lines import number_lines
from kithwork.sources.tables import AppendTable
from kithwork.streaming.runtime import process_available_batches, stream_table
from kithwork.workspace import cached, resolve_output_folder

_MANIFEST_SCHEMA = "file_name string, loaded long, malformed long, first_time timestamp_ntz, last_time timestamp_ntz"


def stream_load_access_files(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Append incoming access log lines to a typed table exactly once, and return a manifest with one row per file.

    Malformed lines are loaded with nulls for unparseable fields, and are also copied to the quarantine table.
    """
    folder = resolve_output_folder(spark, output, "stream_load_access_files")
    table = AppendTable(folder / TABLE, schemas.ACCESS_LOGS)
    quarantine = AppendTable(folder / QUARANTINE, schemas.LINES)
    manifest = AppendTable(folder / "manifest", StructType.fromDDL(_MANIFEST_SCHEMA))

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(parse_records(number_lines(lines), schemas.ACCESS_LOGS)) as parsed:
            entries = parsed.selectExpr(
                "file_name", "1L", "bigint(malformed)", "access_time", "access_time"
            )
            run_concurrently(
                parsed.sparkSession,
                lambda: table.append(batch_id, parsed),
                lambda: quarantine.append(batch_id, parsed.filter("malformed")),
                lambda: manifest.append(
                    batch_id, _aggregate_by_file(entries.toDF(*manifest.schema.names))
                ),
            )

    process_available_batches(
        stream_table(spark, data, "access_lines", folder), folder, process_batch
    )
    return _aggregate_by_file(manifest.read())


def _aggregate_by_file(entries: DataFrame) -> DataFrame:
    return entries.groupBy("file_name").agg(
        F.sum("loaded").alias("loaded"),
        F.sum("malformed").alias("malformed"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )

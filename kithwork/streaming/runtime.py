"""Helpers for reading tables as streams and writing streams to tables with exactly-once semantics."""

import math
import re
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from kithwork.folders import Folder, register_job_settings, write_if_absent
from kithwork.sources import schemas
from kithwork.sources.inputs import (
    Data,
    list_data_files,
    is_parquet,
    locate,
    read_table,
    read_text,
)
from kithwork.sources.tables import KeyedTable

BatchHandler = Callable[[DataFrame, int], None]

# Target number of micro-batches for processing a backlog. More are used if a batch would exceed the file limit.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 2000
_MAX_ROWS_PER_FILE = 250_000
# By default, Spark ignores files that are more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

# State never expires, so store it in RocksDB rather than on the heap. Explicit session settings take precedence.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def stream_table(
    spark: SparkSession, data: Data, table: str, output: Folder, at_once: bool = False
) -> DataFrame:
    """Read an input table as a stream, splitting its backlog into micro-batches unless ``at_once`` is set.

    A directory is monitored in place, so files added later are picked up by the next run. Alternatively, each run
    can be given a single file, which is skipped if already processed and rejected if modified since then.
    """
    source = Folder(spark, locate(spark, data, table))
    path = source.path
    if source.is_file():
        staging_dir = output / f"inbox-{table}"
        name = f"file-{sha256(source.qualified().encode()).hexdigest()}"
        register_job_settings(
            staging_dir / f"_{name}",
            file=source.qualified(),
            size_and_time=source.size_and_time(),
        )
        if at_once and is_parquet(spark, path):
            # The file stream source treats a plain path as a directory, so use a glob that matches only this file.
            path = re.sub(
                r"[^/]+$", lambda match: "{" + match[0].replace(",", r"\,") + "}", path
            )
        else:
            write_if_absent(
                staging_dir,
                name,
                lambda target_dir: _split_into_files(
                    read_table(spark, data, table), target_dir
                ),
            )
            path = f"{staging_dir.path}/file-*"
    num_files = len(list_data_files(spark, path))
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if not at_once:
        reader.option(
            "maxFilesPerTrigger",
            min(max(1, math.ceil(num_files / BACKLOG_BATCHES)), MAX_FILES_PER_BATCH),
        )
    if not is_parquet(spark, path):
        return read_text(spark, reader, data, table)
    schema = (
        read_table(spark, {table: path}, table).schema
        if num_files
        else schemas.TABLES[table]
    )
    return reader.schema(schema).parquet(path).select(schema.names)


def _split_into_files(df: DataFrame, target_dir: Folder) -> None:
    """Write ``df`` as multiple Parquet files, since a single file cannot span multiple micro-batches."""
    rows_per_file = min(math.ceil(df.count() / BACKLOG_BATCHES), _MAX_ROWS_PER_FILE)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(target_dir.path)


def process_available_batches(
    stream: DataFrame, output: Folder, handler: BatchHandler, mode: str = "append"
) -> None:
    """Pass all new data to ``handler`` in micro-batches, then stop. The last batch is replayed after a crash."""
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", (output / "checkpoint").path
    )
    with _QUERY_START_LOCK, _state_store_config(stream.sparkSession):
        query = writer.foreachBatch(handler).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query copies the config on start, so it is safe to restore afterwards."""
    settings = dict(_STATE_STORE_CONFIG)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition has its own state store, and adaptive query execution does not coalesce them.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def commit_state_only(batch_df: DataFrame) -> None:
    """Send a replayed micro-batch, whose output is already written, to the noop sink.

    Spark only commits a batch's state if the batch is consumed.
    """
    batch_df.write.format("noop").mode("append").save()


def upsert_stream(
    updates: DataFrame,
    output: Folder,
    key: Sequence[str],
    removed_by: str | None = None,
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into ``output/table`` and return that table."""
    table = KeyedTable(output / "table", updates.schema, key, removed_by)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_batch():
            commit_state_only(batch_df)
        else:
            table.upsert(batch_id, batch_df)

    process_available_batches(updates, output, upsert_batch, "update")
    return table.read()

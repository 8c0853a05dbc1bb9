"""Versioned tables stored as plain Parquet directories.

Each change is committed atomically to a new directory, and nothing is overwritten or deleted. An
interrupted job therefore leaves the table unchanged, and writing a numbered batch is idempotent.
A table supports only one writer at a time.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import islice, takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kithwork.folders import (
    Folder,
    ManagedDirectory,
    list_completed_versions,
    write_if_absent,
)

_REPLACEABLE_MARKER = "_REPLACEABLE"


class ReplaceableOutput:
    """An output whose current version is always available to readers at a fixed path.

    Only content published by this class is replaced; a directory with any other content is rejected. Previous
    versions are retained in the sibling directory ``_<name>.earlier`` until the user deletes them.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        parent, _, name = folder.qualified().rpartition("/")
        self._earlier = Folder(folder.spark, f"{parent}/_{name}.earlier")
        if folder.names() and not folder.holds(_REPLACEABLE_MARKER):
            raise FileExistsError(
                f"{folder.path} holds files that no job published, so it is not replaced"
            )

    def current(self) -> Folder | None:
        """Return the published directory, or None if there is none. Rolls back an interrupted swap first."""
        if not self.folder.exists():
            for _, latest_version in islice(
                list_completed_versions(self._earlier, "version-"), 1
            ):
                latest_version.move_to(self.folder)
        return self.folder if self.folder.holds(_REPLACEABLE_MARKER) else None

    def publish(self, write_fn: Callable[[Folder], None]) -> Folder:
        """Call ``write_fn`` on a staging directory, then swap it in as the current version."""
        with ManagedDirectory(self._earlier, "staging") as staging:
            write_fn(staging)
            staging.write_file(_REPLACEABLE_MARKER, "")
            staging.mark_complete()
            try:
                if self.folder.exists():
                    self.folder.move_to(self._earlier / self._next_version())
                staging.move_to(self.folder)
            finally:
                self.current()
        return self.folder

    def publish_table(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as Parquet and return a DataFrame that reads the published files."""
        self.publish(lambda target: df.write.parquet(target.path))
        return self.folder.spark.read.schema(df.schema).parquet(self.folder.path)

    def _next_version(self) -> str:
        matches = (
            re.fullmatch(r"version-(\d+)", name) for name in self._earlier.names()
        )
        return f"version-{max((int(match[1]) + 1 for match in matches if match), default=0):08d}"


def resolve_table_path(folder: Folder) -> str:
    """Return the read path of a stored table. For an ``AppendTable``, this is a glob over its batches."""
    return f"{folder.path}/batch-*" if folder.holds(f"batch-{0:08d}") else folder.path


class AppendTable:
    """An append-only table stored as numbered batches."""

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = schema

    def batches(self, after: int = -1) -> Iterator[Folder]:
        """Return the directories of batches with an ID greater than ``after``, newest first."""
        newer_batches = takewhile(
            lambda batch: batch[0] > after,
            list_completed_versions(self.folder, "batch-"),
        )
        return (folder for _, folder in newer_batches)

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if there are no batches."""
        return next(list_completed_versions(self.folder, "batch-"), (-1, None))[0]

    def append(self, batch_id: int, df: DataFrame) -> Folder:
        output_df = df.select(self.schema.names)
        return write_if_absent(
            self.folder,
            f"batch-{batch_id:08d}",
            lambda target: output_df.write.parquet(target.path),
        )

    def read_batches(self, *folders: Folder) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(
            *(folder.path for folder in folders)
        )

    def read(self) -> DataFrame:
        return self.read_batches(*self.batches())

    def read_last(self) -> DataFrame:
        return self.read_batches(*islice(self.batches(), 1))


class KeyedTable:
    """A merge-on-read table with one row per key, updated by numbered batches of upserts.

    An upsert writes only the changed rows. After ``snapshot_every`` batches they are compacted into a
    snapshot, so a reader never merges more than that many rows per key. A row whose ``removed_by``
    column is true is a tombstone that deletes its key.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        removed_by: str | None = None,
        snapshot_every: int = 16,
    ):
        self._changes = AppendTable(folder / "changes", schema)
        self._snapshots = AppendTable(folder / "snapshots", schema)
        self._key = list(key)
        self._removed_by = removed_by
        self._snapshot_every = snapshot_every

    def last_batch(self) -> int:
        return self._changes.last_batch()

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        self._changes.append(batch_id, df)
        if len(self._layers()) > self._snapshot_every:
            self._snapshots.append(batch_id, self._current_rows())

    def read(self) -> DataFrame:
        df = self._current_rows()
        return df.drop(self._removed_by) if self._removed_by else df

    def _layers(self) -> list[Folder]:
        """Return the change batches since the latest snapshot, newest first, followed by that snapshot."""
        changes = self._changes.batches(after=self._snapshots.last_batch())
        return [*changes, *islice(self._snapshots.batches(), 1)]

    def _current_rows(self) -> DataFrame:
        layers = [
            self._changes.read_batches(folder).withColumn("layer", F.lit(i))
            for i, folder in enumerate(self._layers())
        ]
        if not layers:
            return self._changes.read_batches()
        recency_rank = F.row_number().over(
            Window.partitionBy(self._key).orderBy("layer")
        )
        latest_df = (
            reduce(DataFrame.union, layers)
            .withColumn("age", recency_rank)
            .filter("age = 1")
            .drop("layer", "age")
        )
        return (
            latest_df.filter(~F.col(self._removed_by))
            if self._removed_by
            else latest_df
        )

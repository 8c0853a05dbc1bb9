"""Directory utilities and idempotent writes for any Hadoop-compatible file system."""

from __future__ import annotations

import itertools
import json
import re
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

_SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A directory on HDFS, an object store or local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._to_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._location, name))

    def names(self) -> list[str]:
        """Return the sorted names of the immediate files and subdirectories."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def qualified(self) -> str:
        """Return the fully qualified path with its scheme, which is the same however the path was specified."""
        return self._files.makeQualified(self._location).toString()

    def size_and_time(self) -> tuple[int, int]:
        """Return a file's size in bytes and its modification time."""
        status = self._files.getFileStatus(self._location)
        return status.getLen(), status.getModificationTime()

    def require_new(self) -> Folder:
        """Raise ``FileExistsError`` if the directory exists, so that a job fails before doing any work."""
        if self.exists():
            raise FileExistsError(f"output folder {self.path} already exists")
        return self

    def create(self) -> Folder:
        self._files.mkdirs(self._location)
        return self

    def write_file(self, name: str, text: str) -> None:
        """Write a small file, such as a list of centroids, without starting a Spark job."""
        stream = self._files.create(self._to_path(self._location, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_file(self, name: str) -> str:
        """Read a small file written by ``write_file``."""
        stream = self._files.open(self._to_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def is_complete(self) -> bool:
        return self.holds(_SUCCESS_MARKER)

    def mark_complete(self) -> None:
        if not self.is_complete():
            self.write_file(_SUCCESS_MARKER, "")


class ManagedDirectory(Folder):
    """A new, uniquely named directory. Apart from its own checkpoints, the library only ever deletes these.

    When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def delete(self) -> None:
        self._files.delete(self._location, True)

    def delete_when_application_ends(self) -> None:
        self._files.deleteOnExit(self._location)

    def __enter__(self) -> ManagedDirectory:
        return self

    def __exit__(self, *_) -> None:
        self.delete()


def checkpoint_with_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete the checkpoint directory on application exit; Spark would leave it behind."""
    checkpoint_df = df.checkpoint()
    directory = Folder(
        df.sparkSession,
        checkpoint_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    directory._files.deleteOnExit(directory._location)
    return checkpoint_df


def write_if_absent(
    parent: Folder, name: str, write: Callable[[Folder], None]
) -> Folder:
    """Populate ``parent/name`` by calling ``write``, unless a previous run completed it, and return the directory.

    Output is written to a hidden staging directory and renamed on success, so an interrupted run never
    exposes partial results. If an incomplete directory already exists at the target path, it is left
    untouched and the output goes to ``name.retry1`` instead.
    """
    for attempt in itertools.count():
        attempt_name = f"{name}.retry{attempt}" if attempt else name
        target = parent / attempt_name
        if not parent.holds(attempt_name):
            break
        if target.is_complete():
            return target
    with ManagedDirectory(parent, "_staging") as staging:
        write(staging)
        staging.mark_complete()
        staging.move_to(target)
    return target


def list_completed_versions(
    parent: Folder, prefix: str
) -> Iterator[tuple[int, Folder]]:
    """Yield ``(version, directory)`` for each completed ``<prefix><version>`` directory, highest version first."""
    pattern = re.compile(rf"{re.escape(prefix)}(\d+)(?:\.retry\d+)?")
    matches = filter(None, map(pattern.fullmatch, parent.names()))
    for version, name in sorted(
        ((int(match[1]), match[0]) for match in matches), reverse=True
    ):
        if (directory := parent / name).is_complete():
            yield version, directory


def register_job_settings(output: Folder, **settings: object) -> Folder:
    """Save a restartable job's settings in ``output``; raise ``ValueError`` if they differ from a previous run's."""
    settings_json = json.dumps(settings, default=str, sort_keys=True)
    directory = write_if_absent(
        output,
        "_settings",
        lambda target: target.write_file("settings.json", settings_json),
    )
    if directory.read_file("settings.json") != settings_json:
        raise ValueError(
            f"{output.path} holds the work of a job with other settings or inputs; see {directory.path}"
        )
    return output

"""Read and write centroid files: initial centroids (start), per-iteration results (step) and reports."""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.folders import Folder, list_completed_versions, write_if_absent
from kithwork.functions.barriers import with_pushdown_barrier
from kithwork.functions.fields import parse_coordinate, split_fields
from kithwork.operators.clustering.centroids import (
    MAX_CENTROIDS,
    Centroid,
    collect_bounded,
)
from kithwork.operators.ranking import number_within_group
from kithwork.workspace import estimate_size_bytes

# Supported centroid line formats.
START_LINE_FORMAT = "{x},{y}"
STEP_LINE_FORMAT = "{x},{y}\t{old_x},{old_y}"
REPORT_LINE_FORMAT = "{x}, {y}\t, Old centroid: {old_x}, {old_y}"

# Layout of a run's output directory.
STEP_FOLDER_PREFIX = "iteration"
CENTROID_FILE = "part-00000"
# Step lines omit IDs and counts, so these go in a sidecar file. Spark's readers skip it due to the underscore prefix.
_STEP_DETAILS_FILE = "_centroids.json"

# Limit the size of a start file, since a single task reads it in full.
_MAX_START_BYTES = 200 * MAX_CENTROIDS

_REPORT_SEPARATOR = "\t, Old centroid:"
_COORDINATES = ("x", "y", "old_x", "old_y")


def format_centroid_line(centroid: Centroid, line_format: str) -> str:
    """Format a centroid using ``line_format``. Whole numbers are written without a decimal part."""

    def format_value(value: float | None) -> str:
        return (
            str(int(value))
            if value is not None and value == int(value)
            else repr(value)
        )

    return line_format.format(
        **{name: format_value(getattr(centroid, name)) for name in _COORDINATES}
    )


def write_centroids(
    folder: Folder, centroids: Sequence[Centroid], line_format: str
) -> None:
    """Write one line per centroid, sorted by ID because readers assign IDs by line order."""
    folder.write_file(
        CENTROID_FILE,
        "".join(f"{format_centroid_line(c, line_format)}\n" for c in sorted(centroids)),
    )


class StepFolders:
    """Stores a run's centroids in one directory per iteration: ``iteration0``, ``iteration1`` and so on."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def write(self, iteration: int, centroids: Sequence[Centroid]) -> None:
        def write_files(target: Folder) -> None:
            write_centroids(target, centroids, STEP_LINE_FORMAT)
            target.write_file(
                _STEP_DETAILS_FILE,
                json.dumps([centroid._asdict() for centroid in centroids]),
            )

        write_if_absent(self.folder, f"{STEP_FOLDER_PREFIX}{iteration}", write_files)

    def finished(self) -> list[list[Centroid]]:
        """Return the centroids of each stored iteration, stopping at the first missing or incomplete one."""
        folders = dict(list_completed_versions(self.folder, STEP_FOLDER_PREFIX))
        iterations = []
        while len(iterations) in folders:
            records = json.loads(folders[len(iterations)].read_file(_STEP_DETAILS_FILE))
            iterations.append([Centroid(**record) for record in records])
        return iterations


def parse_centroid_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that match a supported format and add ``form``, ``x``, ``y``, ``old_x`` and ``old_y``."""
    line = F.col("line")
    pair_regex = r"[^,\t]*,[^,\t]*"
    line_type = (
        F.when(line.contains(_REPORT_SEPARATOR), "report")
        .when(line.contains("\t"), "step")
        .otherwise("start")
    )
    coordinates = {
        name: parse_coordinate(F.get("fields", i))
        for i, name in enumerate(_COORDINATES)
    }
    return (
        lines.filter(
            line.rlike(rf"\A{pair_regex}(?:(?:{_REPORT_SEPARATOR}|\t){pair_regex})?\z")
        )
        .withColumn("fields", F.split(line, rf"{_REPORT_SEPARATOR}|[,\t]"))
        .select(*lines.columns, with_pushdown_barrier(form=line_type, **coordinates))
        .filter(
            "x is not null and y is not null and (form = 'start' or (old_x is not null and old_y is not null))"
        )
    )


def build_centroid_table(lines: DataFrame) -> DataFrame:
    """Parse centroids from multiple files, assigning IDs by position among the valid lines of each file."""
    numbered = number_within_group(
        parse_centroid_lines(lines), "file_name", "line_no", "centroid_id"
    )
    return numbered.select("file_name", "centroid_id", "form", *_COORDINATES)


def parse_initial_centroids(lines: DataFrame) -> list[Centroid]:
    """Parse initial centroids from a start, step or report file, taking each position from before the first tab.

    Lines without a valid position are skipped. Previous positions are preserved, so a run initialized from
    an already converged step needs no further iterations.
    """
    parts = F.split("line", rf"{_REPORT_SEPARATOR}|\t", 2)
    coordinates = [
        parse_coordinate(F.get(split_fields(F.get(parts, part), 2), axis))
        for part in (0, 1)
        for axis in (0, 1)
    ]
    parsed = lines.select(
        "file_name",
        "line_no",
        with_pushdown_barrier(**dict(zip(_COORDINATES, coordinates))),
    )
    rows = sorted(
        collect_bounded(parsed.dropna(subset=["x", "y"])),
        key=lambda row: (row.file_name, row.line_no),
    )
    return [
        Centroid(centroid_id, row.x, row.y, row.old_x, row.old_y)
        for centroid_id, row in enumerate(rows)
    ]


def read_centroid_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a small file, or a directory of small files, as numbered lines."""
    files = spark.read.text(path, wholetext=True)
    if estimate_size_bytes(files) > _MAX_START_BYTES:
        raise ValueError(f"{path} is too large to be a list of centroids")
    return files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.posexplode(F.split("value", r"\r\n|\r|\n")).alias("line_no", "line"),
    ).withColumn("line_no", F.col("line_no") + 1)


def read_start_file(spark: SparkSession, path: str) -> list[Centroid]:
    """Read initial centroids from a start, step or report file, or from a directory containing one."""
    return parse_initial_centroids(read_centroid_lines(spark, path))


def collect_start_sets(
    centroids_df: DataFrame, condition: Column
) -> dict[str, list[Centroid]]:
    """Collect the initial centroids that match ``condition``, grouped by set name."""
    sets = defaultdict(list)
    for name, *centroid in collect_bounded(
        centroids_df.filter(condition).select("set_name", "centroid_id", "x", "y")
    ):
        sets[name].append(Centroid(*centroid))
    return {name: sorted(sets[name]) for name in sorted(sets)}

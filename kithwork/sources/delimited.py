"""Parse, read and write unquoted comma-delimited text."""

from collections.abc import Iterator
from functools import reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    BooleanType,
    DateType,
    StringType,
    StructType,
    TimestampNTZType,
)

from kithwork.functions.barriers import with_pushdown_barrier
from kithwork.functions.fields import (
    DELIMITER,
    to_delimited_line,
    normalize_label,
    parse_coordinate,
    parse_field,
    split_fields,
)

Reader = DataFrameReader | DataStreamReader


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Drop header lines, parse the rest by position into the columns of ``schema``, and add a ``malformed`` flag.

    Missing, empty and unparseable fields become null, and extra fields are ignored. A line is malformed
    if it has the wrong number of fields or a non-empty field that cannot be parsed.
    """
    num_fields = len(schema)
    raw_cols = [F.get("fields", position) for position in range(num_fields)]
    parsed_cols = {
        field.name: parse_field(raw, field.dataType)
        for raw, field in zip(raw_cols, schema)
    }
    parse_errors = [
        (raw != "") & F.isnull(name) for raw, name in zip(raw_cols, schema.names)
    ]
    return (
        lines.filter(F.col("line_no") != 1)
        .withColumn("fields", split_fields(F.col("line"), num_fields))
        .select(
            "*",
            with_pushdown_barrier(
                **parsed_cols, wrong_width=F.size("fields") != num_fields
            ),
        )
        .withColumn("malformed", reduce(or_, parse_errors, F.col("wrong_width")))
        .drop("fields")
    )


def parse_points(lines: DataFrame) -> DataFrame:
    """Parse ``x`` and ``y``, flagging lines that do not start with two finite numbers as ``malformed``."""
    x, y = (parse_coordinate(F.get("fields", position)) for position in range(2))
    is_valid = F.isnotnull("x") & F.isnotnull("y")
    return (
        lines.withColumn("fields", split_fields(F.col("line"), 2))
        .select(*lines.columns, with_pushdown_barrier(x=x, y=y))
        .withColumns(
            {
                "x": F.when(is_valid, F.col("x")),
                "y": F.when(is_valid, F.col("y")),
                "malformed": ~is_valid,
            }
        )
    )


def read_delimited(
    reader: Reader, path: str, schema: StructType, header: bool | None = None
) -> DataFrame:
    """Read the leading fields of delimited files into ``schema``, by position.

    Every line produces a row, including blank lines, and unparseable fields become null. ``header`` controls whether
    the first line of each file is skipped. By default the header is inferred: the line is skipped only if its
    non-string fields contain text and none of them parse or, for an all-string schema, it matches the column names.
    """
    raw_cols = [F.get("fields", position) for position in range(len(schema))]
    parsed_cols = [
        parse_field(raw, field.dataType) for raw, field in zip(raw_cols, schema)
    ]
    lines = reader.text(path).select(
        "_metadata", split_fields(F.col("value"), len(schema)).alias("fields")
    )
    if header is not False:
        non_string_indices = [
            i for i, field in enumerate(schema) if field.dataType != StringType()
        ]
        if header:
            is_header = F.lit(True)
        elif non_string_indices:
            raw_text, parsed_text = (
                F.concat_ws("", *(cols[i] for i in non_string_indices))
                for cols in (raw_cols, parsed_cols)
            )
            is_header = (F.trim(raw_text) != "") & (parsed_text == "")
        else:
            is_header = normalize_label(
                F.array_join("fields", DELIMITER)
            ) == DELIMITER.join(schema.names)
        lines = lines.select("fields", _is_first_line().alias("first")).filter(
            ~(F.col("first") & is_header)
        )
    return lines.select(*parsed_cols).toDF(*schema.names)


def _is_first_line() -> Column:
    """Flag the first line of each file in a text scan. Only a hash identifying the file block is sent to Python."""

    @F.arrow_udf(BooleanType())
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = None
        for batch in batches:
            block_hashes = batch.to_numpy()
            yield pa.array(
                np.append(
                    block_hashes[0] != previous, block_hashes[1:] != block_hashes[:-1]
                )
            )
            previous = block_hashes[-1]

    offset = F.col("_metadata.file_block_start")
    # The UDF depends on the previous row, so mark it nondeterministic to prevent filter pushdown.
    return differs_from_previous.asNondeterministic()(
        F.xxhash64("_metadata.file_path", offset)
    ) & (offset == 0)


def read_points(reader: Reader, path: str, strict: bool = True) -> DataFrame:
    """Read headerless ``x,y`` files, ignoring extra fields. Malformed lines raise if ``strict``, else become null."""
    parsed = parse_points(reader.text(path).toDF("line"))
    on_malformed = (
        F.raise_error(F.concat(F.lit("malformed point line: "), F.col("line")))
        if strict
        else F.lit(None)
    )
    return parsed.select(
        *(F.coalesce(axis, on_malformed).alias(axis) for axis in ("x", "y"))
    )


def is_text_serializable(schema: StructType) -> Column:
    """Check that a row can round-trip through text: no commas or line breaks in strings, and years within 1-9999."""
    string_cols = [field.name for field in schema if field.dataType == StringType()]
    datetime_cols = [
        field.name
        for field in schema
        if field.dataType in (DateType(), TimestampNTZType())
    ]
    year_checks = (
        F.coalesce(F.year(name).between(1, 9999), F.lit(True)) for name in datetime_cols
    )
    return reduce(
        and_, year_checks, ~F.concat_ws("", *string_cols).rlike(f"[{DELIMITER}\r\n]")
    )


def write_delimited(
    rows: DataFrame, path: str, strict: bool = False, lines_per_file: int = 0
) -> None:
    """Write headerless, unquoted lines, with nulls as empty fields and timestamps truncated to seconds.

    Fails if ``path`` exists. Rows that do not pass ``is_text_serializable`` are written as is, or fail the job if
    ``strict`` is set. ``lines_per_file`` caps the records per file; by default each task writes one file.
    """
    timestamp_cols = [name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"]
    truncated_cols = {
        name: F.substring_index(F.col(name).cast("string"), ".", 1)
        for name in timestamp_cols
    }
    line = to_delimited_line(
        *(truncated_cols.get(name, F.col(name)) for name in rows.columns)
    )
    if strict:
        error = F.raise_error(
            F.concat(
                F.lit("a value holds a comma, a line break or an outlying year: "), line
            )
        )
        line = F.when(is_text_serializable(rows.schema), line).otherwise(error)
    rows.select(line).write.mode("errorifexists").option(
        "maxRecordsPerFile", lines_per_file
    ).text(path)

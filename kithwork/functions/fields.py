"""Parse delimited text fields into typed values, and serialize values as delimited lines.

Spark's casts are more lenient than the feeds allow (``1.0`` as an integer, ``2024-4-2`` as a date, ``NaN``
as a number), so every parser validates the format first. Values that fail to parse become null.
"""

import json
import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

DELIMITER = ","

# Value formats accepted in the text feeds. Leading and trailing spaces are allowed.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_PATTERNS_BY_TYPE = {
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    DoubleType(): _DECIMAL_PATTERN,
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _TIMESTAMP_PATTERN,
}


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a line into its first ``num_fields`` fields, followed by the unsplit remainder, if any."""
    return F.split(line, DELIMITER, num_fields + 1)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is empty, malformed or out of range."""
    if data_type == StringType():
        return F.when(text != "", text)
    value = F.when(
        text.rlike(rf"\A *{_PATTERNS_BY_TYPE[data_type]} *\z"), text.try_cast(data_type)
    )
    if data_type == DoubleType():
        return F.when(F.abs(text.try_cast(data_type)) <= sys.float_info.max, value)
    return value


def parse_coordinate(text: Column) -> Column:
    """Parse ``text`` as a finite double, returning null if it is invalid."""
    return parse_field(text, DoubleType())


def to_delimited_line(*values: Column) -> Column:
    """Join the values with commas, without quoting. Nulls become empty fields."""
    return F.concat_ws(
        DELIMITER, *(F.coalesce(value.cast("string"), F.lit("")) for value in values)
    )


def format_coordinate(value: Column) -> Column:
    """Format a coordinate as a string, omitting the fractional part of integral values of any numeric type."""
    long_value = value.try_cast("long")
    return F.when(long_value == value, long_value.cast("string")).otherwise(
        value.cast("string")
    )


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal. The values reach the JVM in one call, whereas ``lit`` needs one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def normalize_label(text: Column) -> Column:
    """Trim and lowercase a label for comparison."""
    return F.lower(F.trim(text))

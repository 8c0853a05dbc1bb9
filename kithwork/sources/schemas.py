"""Declared schemas for all inputs. Delimited files have the same columns in the same order."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()

PROFILES = _build_schema(
    person_id=_LONG, name=_TEXT, nationality=_TEXT, country_code=_INT, hobby=_TEXT
)
FRIENDS = _build_schema(
    friend_rel=_LONG,
    person_id=_LONG,
    my_friend=_LONG,
    friendship_date=DateType(),
    relation=_TEXT,
)
ACCESS_LOGS = _build_schema(
    access_id=_LONG,
    by_who=_LONG,
    what_page=_LONG,
    access_type=_TEXT,
    access_time=TimestampNTZType(),
)
POINTS = _build_schema(x=DoubleType(), y=DoubleType())
START_CENTROIDS = _build_schema(set_name=_TEXT, centroid_id=_LONG, x=_LONG, y=_LONG)
NATIONALITIES = _build_schema(country=_TEXT, code=_INT)
HOBBIES = _build_schema(hobby=_TEXT)
LINES = _build_schema(line_id=_LONG, file_name=_TEXT, line_no=_LONG, line=_TEXT)

# Partition column of the loaded access log: the date of access_time.
DAY_PARTITION = "access_day"

SOCIAL_TABLES = ("profiles", "friends", "access_logs")

TABLES = {
    "profiles": PROFILES,
    "friends": FRIENDS,
    "access_logs": ACCESS_LOGS,
    "points": POINTS,
    "start_centroids": START_CENTROIDS,
    "nationalities": NATIONALITIES,
    "hobbies": HOBBIES,
    "profile_lines": LINES,
    "friend_lines": LINES,
    "access_lines": LINES,
    "point_lines": LINES,
    "centroid_lines": LINES,
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def select_leading_fields(schema: StructType, num_fields: int) -> StructType:
    """Return a schema of the first ``num_fields`` fields, for reading only the start of each line."""
    return StructType(schema.fields[:num_fields])


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` if a declared column is missing or mistyped. ``points`` accepts any numeric type."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in TABLES[table]:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType and not (
            table == "points" and isinstance(actual_type, NumericType)
        ):
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")

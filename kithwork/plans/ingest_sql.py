"""DuckDB SQL equivalents of the load and merge jobs."""

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_TYPE_PATTERNS = {
    "BIGINT": "[+-]?[0-9]+",
    "INTEGER": "[+-]?[0-9]+",
    "DOUBLE": _DECIMAL,
    "DATE": _DATE,
    "TIMESTAMP": _DATE + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def _parse_field_sql(position: int, sql_type: str) -> str:
    field_expr = f"fields[{position}]"
    if sql_type == "VARCHAR":
        return f"nullif({field_expr}, '')"
    valid_condition = (
        f"regexp_full_match({field_expr}, ' *{_TYPE_PATTERNS[sql_type]} *')"
    )
    if sql_type in ("DATE", "TIMESTAMP"):
        valid_condition += f" AND trim({field_expr}) NOT LIKE '0000%'"
    return f"CASE WHEN {valid_condition} THEN try_cast(trim({field_expr}) AS {sql_type}) END"


def _parse_table_sql(table: str, **column_types: str) -> str:
    select_exprs = [
        f"{_parse_field_sql(position, column_types[name])} AS {name}"
        for position, name in enumerate(column_types, 1)
    ]
    parse_failure_conditions = [
        f"(fields[{position}] <> '' AND {name} IS NULL)"
        for position, name in enumerate(column_types, 1)
    ]
    return f"""
    SELECT line_id, file_name, line, len(fields) AS width, {", ".join(select_exprs)},
           width <> {len(column_types)} OR {" OR ".join(parse_failure_conditions)} AS malformed
    FROM (SELECT *, string_split(line, ',') AS fields FROM {table} WHERE line_no <> 1)
    """


PARSED_PROFILES = _parse_table_sql(
    "profile_lines",
    person_id="BIGINT",
    name="VARCHAR",
    nationality="VARCHAR",
    country_code="INTEGER",
    hobby="VARCHAR",
)
PARSED_FRIENDS = _parse_table_sql(
    "friend_lines",
    friend_rel="BIGINT",
    person_id="BIGINT",
    my_friend="BIGINT",
    friendship_date="DATE",
    relation="VARCHAR",
)
PARSED_ACCESSES = _parse_table_sql(
    "access_lines",
    access_id="BIGINT",
    by_who="BIGINT",
    what_page="BIGINT",
    access_type="VARCHAR",
    access_time="TIMESTAMP",
)

LOAD_PROFILES = f"SELECT * EXCLUDE (file_name, line, width) FROM ({PARSED_PROFILES})"
LOAD_FRIENDS = f"SELECT * EXCLUDE (file_name, line, width) FROM ({PARSED_FRIENDS})"
LOAD_ACCESS_LOGS = f"SELECT * EXCLUDE (file_name, line, width) FROM ({PARSED_ACCESSES})"


def parse_points_sql(lines_relation: str) -> str:
    """Build a query for the rows of ``lines_relation`` that start with two finite numbers, as ``x`` and ``y``."""
    return f"""
    SELECT * FROM (
        SELECT line_id, file_name, line_no, {_parse_field_sql(1, "DOUBLE")} AS x, {_parse_field_sql(2, "DOUBLE")} AS y
        FROM (SELECT *, string_split(line, ',') AS fields FROM {lines_relation})
    ) WHERE isfinite(x) AND isfinite(y)
    """


PARSED_POINTS = parse_points_sql("point_lines")

LOAD_POINTS = f"""
SELECT line_id, x, y, x IS NULL AS malformed FROM point_lines LEFT JOIN ({PARSED_POINTS}) USING (line_id)
"""

_COORDINATE_PAIR = f" *({_DECIMAL}) *, *({_DECIMAL}) *"

PARSED_CENTROIDS = rf"""
SELECT * FROM (
    SELECT file_name, line_no,
           CASE WHEN parts.label <> '' THEN 'report' WHEN parts.old_x <> '' THEN 'step' ELSE 'start' END AS form,
           try_cast(parts.x AS DOUBLE) AS x, try_cast(parts.y AS DOUBLE) AS y,
           try_cast(parts.old_x AS DOUBLE) AS old_x, try_cast(parts.old_y AS DOUBLE) AS old_y
    FROM (
        SELECT *, regexp_extract(
            line, '^{_COORDINATE_PAIR}(?:\t(, Old centroid:)?{_COORDINATE_PAIR})?$', ['x', 'y', 'label', 'old_x', 'old_y']
        ) AS parts
        FROM centroid_lines
    )
) WHERE isfinite(x) AND isfinite(y) AND (form = 'start' OR isfinite(old_x) AND isfinite(old_y))
"""

LOAD_CENTROID_FILES = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS centroid_id,
       form, x, y, old_x, old_y
FROM ({PARSED_CENTROIDS})
"""

MERGE_PROFILES = f"""
WITH winners AS (
    SELECT person_id, name, nationality, country_code, hobby FROM ({PARSED_PROFILES})
    WHERE width = 5 AND person_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY person_id)
)
SELECT *, CASE WHEN person_id IN (SELECT person_id FROM profiles) THEN 'updated' ELSE 'inserted' END AS action
FROM winners
UNION ALL SELECT *, 'kept' FROM profiles ANTI JOIN winners USING (person_id)
"""

MERGE_NEW_LISTINGS = f"""
SELECT friend_rel, person_id, my_friend, friendship_date, relation
FROM ({PARSED_FRIENDS}) ANTI JOIN friends USING (friend_rel)
WHERE friend_rel IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY friend_rel)
"""

MERGE_NEW_ACCESSES = f"""
SELECT access_id, by_who, what_page, access_type, access_time
FROM ({PARSED_ACCESSES}) ANTI JOIN access_logs USING (access_id)
WHERE access_id IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY access_id)
"""

PROFILE_HISTORY = f"""
WITH RECURSIVE stored AS (
    SELECT DISTINCT person_id, struct_pack(name, nationality, country_code, hobby) AS fields
    FROM profiles WHERE person_id IS NOT NULL
), edits AS MATERIALIZED (
    SELECT person_id, line_id, struct_pack(name, nationality, country_code, hobby) AS fields,
           row_number() OVER (PARTITION BY person_id ORDER BY line_id) AS turn
    FROM ({PARSED_PROFILES}) WHERE width = 5 AND person_id IS NOT NULL
), replay(person_id, turn, is_change, version, latest, line_id) AS (
    SELECT person_id, 0::BIGINT, false, 0::BIGINT,
           coalesce((SELECT list(to_json(s.fields)::VARCHAR) FROM stored s WHERE s.person_id = e.person_id), []),
           line_id
    FROM edits e WHERE turn = 1
    UNION ALL
    SELECT e.person_id, e.turn, NOT list_contains(latest, to_json(fields)::VARCHAR) AS differs, version + differs::INT,
           if(differs, [to_json(fields)::VARCHAR], latest), e.line_id
    FROM replay r JOIN edits e ON e.person_id = r.person_id AND e.turn = r.turn + 1
), versions AS (
    SELECT person_id, version, fields, line_id AS from_line
    FROM replay JOIN edits USING (person_id, line_id) WHERE is_change
    UNION ALL SELECT person_id, 0, fields, NULL FROM stored
)
SELECT v.person_id, v.version, unnest(v.fields), v.from_line, n.from_line AS to_line
FROM versions v LEFT JOIN versions n ON n.person_id = v.person_id AND n.version = v.version + 1
"""

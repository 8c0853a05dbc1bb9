"""Expected results of the maintenance jobs, in DuckDB SQL."""

from kithwork.plans.ingest_sql import (
    MERGE_NEW_ACCESSES,
    MERGE_NEW_LISTINGS,
    MERGE_PROFILES,
)
from kithwork.plans.social_sql import (
    ABOVE_AVERAGE_FRIENDS,
    INACTIVE_PROFILES,
    UNVISITED_FRIENDS,
)

_REPORTED_PEOPLE = f"""
SELECT 'inactive_profiles' AS report, person_id FROM ({INACTIVE_PROFILES})
UNION SELECT 'unvisited_friends', person_id FROM ({UNVISITED_FRIENDS})
UNION SELECT 'above_average_friends', person_id FROM ({ABOVE_AVERAGE_FRIENDS})
"""

REPORT_CHANGES = f"""
WITH earlier AS ({_REPORTED_PEOPLE}),
merged_profiles AS ({MERGE_PROFILES}),
merged_friends AS (FROM friends UNION ALL ({MERGE_NEW_LISTINGS})),
merged_accesses AS (FROM access_logs UNION ALL ({MERGE_NEW_ACCESSES})),
later AS (
    WITH profiles AS (FROM merged_profiles), friends AS (FROM merged_friends), access_logs AS (FROM merged_accesses)
    {_REPORTED_PEOPLE}
)
SELECT * FROM (
    SELECT *, 'left' AS change FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT *, 'entered' FROM (FROM later EXCEPT FROM earlier)
) WHERE person_id IS NOT NULL
"""

ARCHIVED_ROWS = f"""
WITH inactive AS (SELECT DISTINCT person_id AS id FROM ({INACTIVE_PROFILES}) WHERE person_id IS NOT NULL),
listings AS (
    SELECT coalesce(a.id, b.id) AS owner
    FROM friends LEFT JOIN inactive a ON a.id = person_id LEFT JOIN inactive b ON b.id = my_friend
), accesses AS (
    SELECT coalesce(a.id, b.id) AS owner
    FROM access_logs LEFT JOIN inactive a ON a.id = by_who LEFT JOIN inactive b ON b.id = what_page
)
SELECT id AS person_id,
       (SELECT count(*) FROM profiles p WHERE p.person_id = id) AS profile_rows,
       (SELECT count(*) FROM listings WHERE owner = id) AS friend_rows,
       (SELECT count(*) FROM accesses WHERE owner = id) AS access_rows
FROM inactive
"""


def _reconciliation_sql(
    table: str,
    numeric_cols: list[str],
    string_cols: list[str],
    datetime_cols: list[str],
) -> str:
    column_exprs = {name: name for name in numeric_cols} | {
        name: f"nullif({name}, '')" for name in string_cols
    }
    column_exprs |= {name: f"date_trunc('second', {name})" for name in datetime_cols}
    invalid_conditions = [rf"regexp_matches({name}, '[,\r\n]')" for name in string_cols]
    invalid_conditions += [
        f"year({name}) NOT BETWEEN 1 AND 9999" for name in datetime_cols
    ]
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS source_rows,
               count(*) FILTER (NOT fits) AS quarantined_rows, count(*) FILTER (fits) AS reloaded_rows,
               count(*) FILTER (fits AND {expr} IS NULL) AS null_values,
               count(DISTINCT {expr}) FILTER (fits) AS distinct_values
        FROM (SELECT *, ({" OR ".join(invalid_conditions)}) IS NOT TRUE AS fits FROM {table})
        """ for name, expr in column_exprs.items())


EXPORT_RECONCILIATION = f"""
{_reconciliation_sql("profiles", ["person_id", "country_code"], ["name", "nationality", "hobby"], [])}
UNION ALL {_reconciliation_sql("friends", ["friend_rel", "person_id", "my_friend"], ["relation"], ["friendship_date"])}
UNION ALL {_reconciliation_sql("access_logs", ["access_id", "by_who", "what_page"], ["access_type"], ["access_time"])}
"""

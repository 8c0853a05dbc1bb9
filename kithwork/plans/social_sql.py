"""DuckDB SQL equivalents of the standard social reports."""

from kithwork.plans.ingest_sql import PARSED_ACCESSES, PARSED_PROFILES

CUTOFF = "TIMESTAMP '2024-02-17 00:00:00'"

PROFILES_BY_NATIONALITY = (
    "SELECT name, hobby FROM profiles WHERE nationality = 'United States'"
)

TOP_PAGES = """
SELECT what_page, name, nationality, access_count
FROM (
    SELECT what_page, count(access_id) AS access_count FROM access_logs
    GROUP BY what_page ORDER BY access_count DESC, what_page NULLS FIRST LIMIT 10
) JOIN profiles ON person_id = what_page
"""

PROFILES_PER_COUNTRY = (
    "SELECT country_code, count(person_id) AS profile_count FROM profiles GROUP BY ALL"
)

CONNECTEDNESS = """
SELECT name, (SELECT count(friend_rel) FROM friends f WHERE f.my_friend = p.person_id) AS friend_count
FROM profiles p
"""

_VISITOR_COUNTS = """
SELECT by_who AS person_id,
       count(access_id) AS total_accesses,
       count(DISTINCT (access_id, what_page)) FILTER (access_id IS NOT NULL) AS distinct_accesses,
       count(DISTINCT what_page) AS distinct_pages
FROM {} WHERE by_who IS NOT NULL GROUP BY by_who
"""

VISITOR_ACCESS_COUNTS = _VISITOR_COUNTS.format("access_logs")

ACCESS_COUNTS = f"""
SELECT name, total_accesses, distinct_accesses, distinct_pages
FROM profiles JOIN ({VISITOR_ACCESS_COUNTS}) USING (person_id)
"""

ACCESS_COUNTS_FROM_FILES = f"""
WITH accesses AS ({PARSED_ACCESSES})
SELECT name, total_accesses, distinct_accesses
FROM ({PARSED_PROFILES}) JOIN ({_VISITOR_COUNTS.format("accesses")}) USING (person_id)
"""

UNVISITED_FRIENDS = """
SELECT person_id, name FROM profiles
WHERE person_id IN (
    SELECT person_id FROM friends ANTI JOIN access_logs ON by_who = person_id AND what_page = my_friend
)
"""

INACTIVE_PROFILES = f"""
SELECT person_id, name FROM profiles
WHERE NOT EXISTS (SELECT 1 FROM access_logs WHERE by_who = person_id AND access_time >= {CUTOFF})
"""

ABOVE_AVERAGE_FRIENDS = """
SELECT person_id FROM friends GROUP BY person_id
HAVING count(friend_rel) * (SELECT count(person_id) FROM profiles) > (SELECT count(friend_rel) FROM friends)
"""

SOCIAL_REPORT_BATCH = f"""
SELECT 'profiles_by_nationality' AS report, count(*) AS row_count FROM ({PROFILES_BY_NATIONALITY})
UNION ALL SELECT 'top_pages', count(*) FROM ({TOP_PAGES})
UNION ALL SELECT 'profiles_per_country', count(*) FROM ({PROFILES_PER_COUNTRY})
UNION ALL SELECT 'connectedness', count(*) FROM ({CONNECTEDNESS})
UNION ALL SELECT 'access_counts', count(*) FROM ({ACCESS_COUNTS})
UNION ALL SELECT 'unvisited_friends', count(*) FROM ({UNVISITED_FRIENDS})
UNION ALL SELECT 'inactive_profiles', count(*) FROM ({INACTIVE_PROFILES})
UNION ALL SELECT 'above_average_friends', count(*) FROM ({ABOVE_AVERAGE_FRIENDS})
"""

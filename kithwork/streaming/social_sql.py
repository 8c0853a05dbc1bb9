"""DuckDB reference queries for the results of the streaming social reports once all input is processed."""

from kithwork.plans.social_sql import CUTOFF

ACCESS_COUNTS = """
SELECT by_who, count(*) AS total_accesses, count(DISTINCT (access_id, what_page)) AS distinct_accesses
FROM access_logs WHERE access_id IS NOT NULL AND by_who IS NOT NULL GROUP BY by_who
"""

HOURLY_TRAFFIC = """
SELECT date_trunc('hour', access_time) AS hour_start, access_type, count(*) AS accesses
FROM access_logs WHERE access_time IS NOT NULL GROUP BY ALL
"""

_DISTINCT_PERSON_IDS = (
    "(SELECT DISTINCT person_id AS id FROM profiles WHERE person_id IS NOT NULL)"
)

CONNECTEDNESS = f"""
SELECT id AS person_id, count(friend_rel) AS friend_count, max(friendship_date) AS last_listed
FROM {_DISTINCT_PERSON_IDS} LEFT JOIN (SELECT * FROM friends WHERE friend_rel IS NOT NULL) ON my_friend = id GROUP BY id
"""

INACTIVE_PROFILES = f"""
SELECT id AS person_id, max(access_time) AS last_access
FROM {_DISTINCT_PERSON_IDS} LEFT JOIN access_logs ON by_who = id
GROUP BY id HAVING last_access IS NULL OR last_access < {CUTOFF}
"""

UNVISITED_FRIENDS = """
SELECT person_id, my_friend, min(friendship_date) AS listed_since
FROM friends ANTI JOIN access_logs ON by_who = person_id AND what_page = my_friend
WHERE person_id IS NOT NULL AND my_friend IS NOT NULL GROUP BY ALL
"""

DAILY_TOP_PAGES = """
SELECT access_day,
       row_number() OVER (PARTITION BY access_day ORDER BY access_count DESC, what_page)::INTEGER AS position,
       what_page, access_count
FROM (
    SELECT access_time::DATE AS access_day, what_page, count(*) AS access_count FROM access_logs
    WHERE access_id IS NOT NULL AND what_page IS NOT NULL AND access_time IS NOT NULL GROUP BY ALL
) QUALIFY position <= 10
"""

"""DuckDB SQL equivalents of the engagement reports."""

from kithwork.plans.social_sql import CUTOFF

PERSON_SUMMARY = f"""
SELECT *, coalesce(last_access < {CUTOFF}, true) AS inactive FROM (
    SELECT id AS person_id,
           (SELECT count(friend_rel) FROM friends WHERE person_id = id) AS friends_listed,
           (SELECT count(friend_rel) FROM friends WHERE my_friend = id) AS listed_by,
           (SELECT count(access_id) FROM access_logs WHERE by_who = id) AS accesses_made,
           (SELECT count(access_id) FROM access_logs WHERE what_page = id) AS accesses_received,
           (SELECT count(DISTINCT my_friend)
            FROM friends ANTI JOIN access_logs ON by_who = person_id AND what_page = my_friend
            WHERE person_id = id) AS friends_unvisited,
           (SELECT max(access_time) FROM access_logs WHERE by_who = id) AS last_access
    FROM (SELECT DISTINCT person_id AS id FROM profiles WHERE person_id IS NOT NULL)
)
"""

INACTIVITY_BY_COUNTRY = f"""
SELECT country_code,
       count(*) FILTER (last_access >= {CUTOFF}) AS active,
       count(*) FILTER (last_access < {CUTOFF}) AS lapsed,
       count(*) FILTER (last_access IS NULL) AS never_active,
       (lapsed + never_active) / count(*) AS inactive_share
FROM (
    SELECT country_code, person_id, max(access_time) AS last_access
    FROM profiles LEFT JOIN access_logs ON by_who = person_id
    WHERE person_id IS NOT NULL GROUP BY ALL
) GROUP BY country_code
"""

TOP_HOBBIES_PER_COUNTRY = """
SELECT country_code,
       row_number() OVER (PARTITION BY country_code ORDER BY people DESC, hobby)::INTEGER AS position,
       hobby, people
FROM (
    SELECT country_code, lower(trim(hobby, ' ')) AS hobby, count(DISTINCT person_id) AS people
    FROM profiles WHERE person_id IS NOT NULL GROUP BY 1, 2
) WHERE hobby <> '' QUALIFY position <= 3
"""

PAGE_RANKING = """
SELECT row_number() OVER ranking AS position, what_page, access_count,
       (sum(access_count) OVER ranking)::BIGINT AS running_count
FROM (SELECT what_page, count(access_id) AS access_count FROM access_logs GROUP BY ALL)
WINDOW ranking AS (ORDER BY access_count DESC, what_page NULLS FIRST)
"""

PAGE_AUDIENCE = """
SELECT what_page, count(*) FILTER (kind = 1) AS anonymous, count(*) FILTER (kind = 2) AS own,
       count(*) FILTER (kind = 3) AS by_friends, count(*) FILTER (kind = 4) AS by_followers,
       count(*) FILTER (kind = 5) AS by_strangers
FROM (
    SELECT what_page, CASE
        WHEN by_who IS NULL THEN 1
        WHEN by_who = what_page THEN 2
        WHEN EXISTS (SELECT 1 FROM friends WHERE person_id = what_page AND my_friend = by_who) THEN 3
        WHEN EXISTS (SELECT 1 FROM friends WHERE person_id = by_who AND my_friend = what_page) THEN 4
        ELSE 5 END AS kind
    FROM access_logs WHERE what_page IS NOT NULL
) GROUP BY what_page
"""

_NATIONALITIES = "(SELECT DISTINCT person_id, nationality FROM profiles WHERE nationality IS NOT NULL)"

TOP_PAGES_PER_NATIONALITY = f"""
SELECT nationality,
       row_number() OVER (PARTITION BY nationality ORDER BY count(*) DESC, what_page)::INTEGER AS position,
       what_page, count(*) AS access_count
FROM access_logs JOIN {_NATIONALITIES} ON person_id = by_who
WHERE what_page IS NOT NULL GROUP BY nationality, what_page QUALIFY position <= 10
"""

NATIONALITY_TRAFFIC = f"""
SELECT v.nationality AS visitor_nationality, o.nationality AS owner_nationality,
       count(*) AS accesses, count(DISTINCT by_who) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY v.nationality) AS share
FROM access_logs
JOIN {_NATIONALITIES} v ON v.person_id = by_who
JOIN {_NATIONALITIES} o ON o.person_id = what_page
GROUP BY v.nationality, o.nationality
"""

FRIEND_VISIT_COUNTS = """
SELECT friend_rel, person_id, my_friend, count(by_who) AS visits,
       CASE WHEN friendship_date IS NOT NULL
            THEN count(*) FILTER (access_time >= friendship_date) END AS visits_since,
       max(access_time) AS last_visit
FROM (SELECT *, row_number() OVER () AS listing FROM friends)
LEFT JOIN access_logs ON by_who = person_id AND what_page = my_friend
GROUP BY listing, friend_rel, person_id, my_friend, friendship_date
"""

LISTINGS_WITH_VISIT_FLAG = """
SELECT person_id, my_friend, friend_rel, friendship_date, relation,
       EXISTS (SELECT 1 FROM access_logs WHERE by_who = person_id AND what_page = my_friend) AS visited
FROM friends
"""

UNVISITED_BY_RELATION = f"""
SELECT relation, year(friendship_date)::INTEGER AS friendship_year, count(*) AS listings,
       count(*) FILTER (NOT visited) AS unvisited, unvisited / listings AS unvisited_share
FROM ({LISTINGS_WITH_VISIT_FLAG}) GROUP BY 1, 2
"""

DISTINCT_ACCESSES = "SELECT *, count(*) AS copies FROM access_logs GROUP BY ALL"

MONTHLY_ACTIVITY = """
SELECT month, grouping(access_type) = 1 AS is_total, access_type, count(*) AS accesses,
       count(DISTINCT by_who) AS visitors, count(DISTINCT what_page) AS pages
FROM (
    SELECT date_trunc('month', access_time)::DATE AS month,
           nullif(lower(trim(access_type, ' ')), '') AS access_type, by_who, what_page
    FROM access_logs WHERE access_time IS NOT NULL
) GROUP BY GROUPING SETS ((month, access_type), (month))
"""

RETENTION_COHORTS = """
WITH months AS (
    SELECT DISTINCT by_who, date_trunc('month', access_time)::DATE AS month
    FROM access_logs WHERE by_who IS NOT NULL AND access_time IS NOT NULL
), members AS (
    SELECT by_who, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM months GROUP BY by_who
)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_later, count(*) AS active_people,
       cohort_size, count(*) / cohort_size AS retention
FROM months JOIN members USING (by_who) GROUP BY cohort, month, cohort_size
"""

ACCESS_SESSIONS = """
WITH marked AS (
    SELECT *, access_time > lag(access_time) OVER (PARTITION BY by_who ORDER BY access_time)
                            + INTERVAL 1800 SECOND AS opens
    FROM access_logs WHERE by_who IS NOT NULL AND access_time IS NOT NULL
)
SELECT by_who, min(access_time) AS session_start, max(access_time) AS session_end,
       count(*) AS accesses, count(DISTINCT what_page) AS distinct_pages
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY by_who ORDER BY access_time) AS visit FROM marked)
GROUP BY by_who, visit
"""

_ACCESS_SORT_ORDER = (
    "access_time, access_id NULLS FIRST, what_page NULLS FIRST, access_type NULLS FIRST"
)
_ACCESS_LIST = f"list(struct_pack(access_time, access_id, what_page, access_type) ORDER BY {_ACCESS_SORT_ORDER})"

RECENT_ACCESS_BAGS = f"""
SELECT by_who, count(*) AS access_count, {_ACCESS_LIST} AS accesses
FROM access_logs WHERE access_time >= {CUTOFF} GROUP BY by_who
"""

ACCESS_BAG_PARTS = f"""
SELECT by_who, part, count(*) AS access_count, {_ACCESS_LIST} AS accesses
FROM (
    SELECT *, (row_number() OVER (PARTITION BY by_who ORDER BY {_ACCESS_SORT_ORDER}) - 1) // 1000 AS part
    FROM access_logs WHERE access_time >= {CUTOFF}
) GROUP BY by_who, part
"""

ENGAGEMENT_FUNNEL = """
WITH accesses AS (
    SELECT by_who, what_page, access_time, lower(trim(access_type, ' ')) AS kind
    FROM access_logs WHERE by_who <> what_page
), viewing AS (
    SELECT *, min(access_time) FILTER (kind = 'view') OVER (PARTITION BY by_who, what_page) AS view_time FROM accesses
), reacting AS (
    SELECT *, min(access_time) FILTER (kind IN ('like', 'comment', 'share') AND access_time > view_time)
              OVER (PARTITION BY by_who, what_page) AS reaction_time
    FROM viewing WHERE view_time IS NOT NULL
), pairs AS (
    SELECT by_who, what_page, epoch_us(reaction_time) - epoch_us(view_time) AS delay,
           bool_or(kind = 'follow' AND access_time > reaction_time) AS follows
    FROM reacting GROUP BY ALL
)
SELECT what_page, count(*) AS viewed, count(delay) AS reacted, count(*) FILTER (follows) AS followed,
       median(delay / 1e6) AS median_seconds
FROM pairs GROUP BY what_page
"""

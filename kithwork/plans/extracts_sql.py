"""DuckDB SQL equivalents of the extract jobs."""

from kithwork.plans.ingest_sql import PARSED_CENTROIDS, PARSED_POINTS
from kithwork.plans.social_sql import CUTOFF, VISITOR_ACCESS_COUNTS

VISIT_TIMES = "SELECT by_who AS person_id, access_time AS visited_at FROM access_logs"

ACCESSES_OF_TYPE = "SELECT * FROM access_logs WHERE access_type = 'comment'"

RECENT_ACCESSES = f"SELECT * FROM access_logs WHERE access_time >= {CUTOFF}"

ANONYMOUS_ACCESSES = "SELECT * FROM access_logs WHERE by_who IS NULL"

VISITOR_IDS = "SELECT DISTINCT by_who FROM access_logs"

DISTINCT_LISTINGS = "SELECT DISTINCT * FROM friends"

TABLE_SIZES = """
SELECT 'profiles' AS table_name, count(*) AS row_count, count(person_id) AS id_count FROM profiles
UNION ALL SELECT 'friends', count(*), count(friend_rel) FROM friends
UNION ALL SELECT 'access_logs', count(*), count(access_id) FROM access_logs
"""

PAGE_ACCESS_COUNTS = "SELECT what_page, count(access_id) AS access_count FROM access_logs GROUP BY what_page"

PAGES_BY_ACCESSES = (
    f"{PAGE_ACCESS_COUNTS} ORDER BY access_count DESC, what_page NULLS FIRST"
)

BUSIEST_PAGES = f"{PAGES_BY_ACCESSES} LIMIT 10"

ACCESSED_PROFILES = f"""
SELECT what_page, name, nationality, access_count
FROM ({PAGE_ACCESS_COUNTS}) JOIN profiles ON person_id = what_page
"""

ACCESSES_RECEIVED = """
SELECT person_id, name, (SELECT count(access_id) FROM access_logs WHERE what_page = person_id) AS access_count
FROM profiles
"""

ACCESSES_PER_OPENED_PAGE = f"""
SELECT person_id, total_accesses // nullif(distinct_pages, 0) AS accesses_per_page
FROM ({VISITOR_ACCESS_COUNTS})
"""

PROFILES_WITH_LAST_ACCESS = """
SELECT person_id, name, (SELECT max(access_time) FROM access_logs WHERE by_who = person_id) AS last_access
FROM profiles
"""

_FRIEND_COUNTS = "SELECT person_id, count(friend_rel) AS friend_count FROM friends GROUP BY person_id"

ACTIVE_LISTERS = f"""
SELECT person_id, name, friend_count, last_access
FROM ({PROFILES_WITH_LAST_ACCESS}) JOIN ({_FRIEND_COUNTS}) USING (person_id) WHERE last_access IS NOT NULL
"""

LISTED_PROFILES = (
    "SELECT * FROM profiles WHERE person_id IN (SELECT my_friend FROM friends)"
)

SOUGHT_AFTER_PEOPLE = """
SELECT * FROM (
    SELECT id AS person_id,
           (SELECT count(*) FROM friends WHERE person_id = id) AS friends_listed,
           (SELECT count(*) FROM friends WHERE my_friend = id) AS listed_by
    FROM (SELECT DISTINCT person_id AS id FROM profiles)
) WHERE listed_by > friends_listed
"""

FRIEND_COUNTS_WITH_AVERAGE = f"""
SELECT *,
       (SELECT count(friend_rel) FROM friends) // (SELECT nullif(count(person_id), 0) FROM profiles) AS average
FROM ({_FRIEND_COUNTS})
"""

UNVISITED_LISTINGS = """
SELECT person_id, my_friend, friend_rel, friendship_date, relation
FROM friends ANTI JOIN access_logs ON by_who = person_id AND what_page = my_friend
"""

ACCESS_TEXT_LINES = """
SELECT concat(access_id, ',', by_who, ',', what_page, ',', access_type, ',', access_time) AS line
FROM access_logs
"""

DELIVERED_POINTS = f"SELECT line_id, x, y FROM ({PARSED_POINTS})"

DELIVERED_GRID_POINTS = f"""
SELECT line_id, floor(x) + (x - floor(x) >= 0.5)::INT AS x, floor(y) + (y - floor(y) >= 0.5)::INT AS y
FROM ({PARSED_POINTS})
"""

POINT_FILE_MEANS = f"SELECT file_name, avg(x) AS mean_x, avg(y) AS mean_y FROM ({PARSED_POINTS}) GROUP BY ALL"

CENTROID_SHIFTS = f"""
SELECT file_name, line_no, sqrt((x - old_x) ** 2 + (y - old_y) ** 2) AS shift
FROM ({PARSED_CENTROIDS}) WHERE form <> 'start'
"""

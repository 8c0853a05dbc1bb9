"""DuckDB reference queries for the audits."""

IDS_WITHOUT_PROFILE = """
SELECT source, missing_id, count(*) AS row_count
FROM (
    SELECT 'friends.person_id' AS source, person_id AS missing_id FROM friends
    UNION ALL SELECT 'friends.my_friend', my_friend FROM friends
    UNION ALL SELECT 'access_logs.by_who', by_who FROM access_logs
    UNION ALL SELECT 'access_logs.what_page', what_page FROM access_logs
) ANTI JOIN profiles ON person_id = missing_id
GROUP BY ALL
"""

REPEATED_IDS = """
SELECT * FROM (
    SELECT 'profiles' AS table_name, person_id AS repeated_id, count(*) AS row_count,
           count(DISTINCT p) AS versions
    FROM profiles p GROUP BY 2
    UNION ALL SELECT 'friends', friend_rel, count(*), count(DISTINCT f) FROM friends f GROUP BY 2
    UNION ALL SELECT 'access_logs', access_id, count(*), count(DISTINCT a) FROM access_logs a GROUP BY 2
) WHERE repeated_id IS NOT NULL AND row_count > 1
"""

FAILED_LOOKUPS = """
WITH countries AS (SELECT lower(trim(country, ' ')) AS country, code FROM nationalities),
checked AS (
    SELECT *,
           EXISTS (SELECT 1 FROM countries WHERE country = lower(trim(nationality, ' '))) AS has_country,
           EXISTS (SELECT 1 FROM countries
                   WHERE country = lower(trim(nationality, ' ')) AND code = country_code) AS has_code,
           EXISTS (SELECT 1 FROM hobbies h
                   WHERE lower(trim(h.hobby, ' ')) = lower(trim(p.hobby, ' '))) AS has_hobby
    FROM profiles p
)
SELECT person_id,
       nationality IS NOT NULL AND NOT has_country AS unknown_nationality,
       has_country AND country_code IS NOT NULL AND NOT has_code AS wrong_code,
       hobby IS NOT NULL AND NOT has_hobby AS unknown_hobby
FROM checked WHERE unknown_nationality OR wrong_code OR unknown_hobby
"""

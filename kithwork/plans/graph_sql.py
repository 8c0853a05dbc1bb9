"""Naive DuckDB SQL equivalents of the graph jobs, which enumerate all paths and pairs."""

_LINKS = """
links AS MATERIALIZED (SELECT DISTINCT person_id AS a, my_friend AS b FROM friends WHERE a <> b),
ties AS MATERIALIZED (SELECT a, b FROM links UNION SELECT b, a FROM links)
"""
_PEOPLE = "people AS (SELECT person_id AS id FROM profiles WHERE id IS NOT NULL UNION SELECT a FROM ties)"

DEGREE_DISTRIBUTION = f"""
WITH {_LINKS}, registered AS (SELECT DISTINCT person_id AS id FROM profiles WHERE id IS NOT NULL)
SELECT direction, degree, count(*) AS people,
       (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS people_at_least
FROM (
    SELECT 'out' AS direction, (SELECT count(*) FROM links WHERE a = id) AS degree FROM registered
    UNION ALL SELECT 'in', (SELECT count(*) FROM links WHERE b = id) FROM registered
) GROUP BY direction, degree
"""

FRIEND_RECIPROCITY = f"""
WITH {_LINKS}
SELECT t.a AS person_id,
       count(*) FILTER (forth.a IS NOT NULL AND back.a IS NOT NULL) AS two_way,
       count(*) FILTER (back.a IS NULL) AS only_listed,
       count(*) FILTER (forth.a IS NULL) AS only_listed_by
FROM ties t
LEFT JOIN links forth ON forth.a = t.a AND forth.b = t.b
LEFT JOIN links back ON back.a = t.b AND back.b = t.a
GROUP BY t.a
"""

MUTUAL_FRIENDS = f"""
WITH {_LINKS}, degrees AS (SELECT a AS id, count(*) AS degree FROM ties GROUP BY a),
shared AS (
    SELECT t.a, t.b, count(*) AS n
    FROM ties t JOIN ties x ON x.a = t.a JOIN ties y ON y.a = t.b AND y.b = x.b
    WHERE t.a < t.b GROUP BY ALL
)
SELECT a AS person_a, b AS person_b, coalesce(n, 0) AS mutual_count,
       coalesce(n / (x.degree + y.degree - 2 - n), 0) AS overlap
FROM ties LEFT JOIN shared USING (a, b) JOIN degrees x ON x.id = a JOIN degrees y ON y.id = b
WHERE a < b
"""

FRIEND_SUGGESTIONS = f"""
WITH {_LINKS}
SELECT a AS person_id, row_number() OVER (PARTITION BY a ORDER BY via_friends DESC, b)::INTEGER AS position,
       b AS suggested_id, via_friends
FROM (SELECT x.a, y.b, count(*) AS via_friends FROM links x JOIN links y ON x.b = y.a GROUP BY ALL)
ANTI JOIN links USING (a, b)
WHERE a <> b QUALIFY position <= 10
"""

FRIEND_COMPONENTS = f"""
WITH RECURSIVE {_LINKS}, {_PEOPLE},
labels(id, label) USING KEY (id) AS (
    SELECT id, id FROM people
    UNION ALL
    SELECT b, min(changed.label) FROM labels changed
    JOIN ties ON a = changed.id JOIN recurring.labels known ON known.id = b
    WHERE changed.label < known.label GROUP BY b
)
SELECT id AS person_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size FROM labels
"""

FRIEND_INFLUENCE = f"""
WITH RECURSIVE {_LINKS}, {_PEOPLE},
shares AS MATERIALIZED (SELECT a, b, count(*) OVER (PARTITION BY a) AS outgoing FROM links),
scores(iteration, id, score) AS (
    SELECT 0, id, 1::DOUBLE FROM people
    UNION ALL
    SELECT iteration + 1, id, 0.15 + 0.85 * (
        coalesce(received, 0) + avg(CASE WHEN id IN (SELECT a FROM links) THEN 0 ELSE score END) OVER ()
    )
    FROM scores LEFT JOIN (
        SELECT b AS id, sum(score / outgoing) AS received FROM scores JOIN shares ON a = scores.id GROUP BY b
    ) USING (id)
    WHERE iteration < 20
)
SELECT id AS person_id, score FROM scores WHERE iteration = 20
"""

DEGREES_OF_SEPARATION = f"""
WITH RECURSIVE {_LINKS}, {_PEOPLE},
origin AS (SELECT b FROM links GROUP BY b ORDER BY count(*) DESC, b LIMIT 1),
reached(id, hops) USING KEY (id) AS (
    SELECT b, 0 FROM origin
    UNION ALL
    SELECT DISTINCT b, hops + 1 FROM reached JOIN ties ON a = id
    WHERE b NOT IN (SELECT id FROM recurring.reached)
)
SELECT id AS person_id, (SELECT b FROM origin) AS source_id, hops FROM people LEFT JOIN reached USING (id)
"""

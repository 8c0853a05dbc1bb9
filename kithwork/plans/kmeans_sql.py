"""DuckDB SQL equivalents of the k-means jobs, using brute-force comparison of every point with every centroid."""

from kithwork.plans.ingest_sql import PARSED_POINTS, parse_points_sql

STORED_POINTS = "SELECT x, y FROM points WHERE x IS NOT NULL AND y IS NOT NULL"


def start_set_sql(set_name: str) -> str:
    return f"SELECT * FROM start_centroids WHERE set_name = '{set_name}'"


def label_points_sql(points: str, centroids: str) -> str:
    """Build a query that assigns each point to its nearest centroid in each set, with the ``squared`` distance."""
    return f"""
    WITH pairs AS NOT MATERIALIZED (
        SELECT set_name, s.x, s.y, centroid_id, c.x AS centroid_x, c.y AS centroid_y,
               (s.x::DOUBLE - c.x) * (s.x::DOUBLE - c.x) + (s.y::DOUBLE - c.y) * (s.y::DOUBLE - c.y) AS squared
        FROM (SELECT DISTINCT x, y FROM ({points})) s, ({centroids}) c
    ), nearest AS (
        SELECT * FROM pairs
        JOIN (SELECT set_name, x, y, min(squared) AS squared FROM pairs GROUP BY ALL) USING (set_name, x, y, squared)
        QUALIFY centroid_id = min(centroid_id) OVER (PARTITION BY set_name, x, y)
    )
    SELECT p.*, set_name, centroid_id, centroid_x, centroid_y, squared FROM ({points}) p JOIN nearest USING (x, y)
    """


def kmeans_cte(
    initial_centroids: str,
    max_steps: int,
    threshold: float = -1,
    points: str = STORED_POINTS,
) -> str:
    """Build a WITH clause defining ``steps``, ``last_step`` and ``labels``, with one run per initial centroid set."""
    active_centroids = (
        f"SELECT * FROM progress WHERE NOT converged AND iteration + 1 < {max_steps}"
    )
    return f"""
    WITH RECURSIVE used AS MATERIALIZED ({points}),
    progress(set_name, iteration, centroid_id, x, y, old_x, old_y, n, converged) AS (
        SELECT set_name, -1, centroid_id, x::DOUBLE, y::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::BIGINT, false
        FROM ({initial_centroids})
        UNION ALL
        SELECT *, max(sqrt((x - old_x) ** 2 + (y - old_y) ** 2)) OVER (PARTITION BY set_name) <= {threshold}
        FROM (
            SELECT set_name, (SELECT max(iteration) + 1 FROM progress), centroid_id,
                   floor(sum(l.x) / count(*) + 0.5) AS x, floor(sum(l.y) / count(*) + 0.5) AS y,
                   centroid_x AS old_x, centroid_y AS old_y, count(*)
            FROM ({label_points_sql("FROM used", active_centroids)}) l GROUP BY set_name, centroid_id, centroid_x, centroid_y
        )
    ),
    steps AS MATERIALIZED (
        SELECT * REPLACE (x::BIGINT AS x, y::BIGINT AS y, old_x::BIGINT AS old_x, old_y::BIGINT AS old_y)
        FROM progress WHERE iteration >= 0
    ),
    last_step AS (SELECT * FROM steps QUALIFY iteration = max(iteration) OVER (PARTITION BY set_name)),
    labels AS ({label_points_sql("FROM used", "FROM last_step")})
    """


_STEP_COLUMNS = "centroid_id, x, y, old_x, old_y, n"
_LABEL_COLUMNS = "x, y, centroid_id, centroid_x, centroid_y"

KMEANS_STEP = (
    f"{kmeans_cte(start_set_sql('main'), 1)} SELECT {_STEP_COLUMNS} FROM last_step"
)

KMEANS_SINGLE = (
    f"{kmeans_cte(start_set_sql('main'), 1)} SELECT {_LABEL_COLUMNS} FROM labels"
)

KMEANS_COMBINED_STEP = (
    f"{kmeans_cte(start_set_sql('k1000'), 1)} SELECT {_STEP_COLUMNS} FROM last_step"
)

KMEANS_FIXED = (
    f"{kmeans_cte(start_set_sql('main'), 3)} SELECT {_LABEL_COLUMNS} FROM labels"
)

KMEANS_UNTIL_CONVERGED = f"""
{kmeans_cte(start_set_sql("main"), 20, threshold=30)}
SELECT {_LABEL_COLUMNS}, (SELECT max(iteration) + 1 FROM last_step) AS steps_run,
       (SELECT bool_and(converged) FROM last_step) AS converged
FROM labels
"""

KMEANS_HISTORY = f"""
{kmeans_cte(start_set_sql("k40"), 20, threshold=0)}
SELECT iteration, {_STEP_COLUMNS}, sqrt((x - old_x) ** 2 + (y - old_y) ** 2) AS shift FROM steps
"""

KMEANS_RESUME = f"{kmeans_cte(start_set_sql('main'), 6)} SELECT iteration, {_STEP_COLUMNS} FROM steps"

_CURRENT_FILE = """(
    SELECT * REPLACE (split_part(line, chr(9), 1) AS line) FROM centroid_lines
    WHERE file_name = 'current/centroids.txt'
)"""
_CURRENT_CENTROIDS = f"""
SELECT file_name AS set_name, row_number() OVER (ORDER BY line_no) - 1 AS centroid_id, x, y
FROM ({parse_points_sql(_CURRENT_FILE)})
"""

KMEANS_FROM_FILES = f"{kmeans_cte(_CURRENT_CENTROIDS, 3, points=PARSED_POINTS)} SELECT {_STEP_COLUMNS} FROM last_step"

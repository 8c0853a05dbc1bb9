"""DuckDB SQL equivalents of the cluster assignment and evaluation jobs."""

from kithwork.plans.ingest_sql import PARSED_CENTROIDS, PARSED_POINTS
from kithwork.plans.kmeans_sql import (
    STORED_POINTS,
    label_points_sql,
    kmeans_cte,
    start_set_sql,
)

MAIN_LABELS = label_points_sql(STORED_POINTS, start_set_sql("main"))
_THREE_STEPS = kmeans_cte(start_set_sql("main"), 3)

ASSIGN_NEAREST = f"""
SELECT x, y, centroid_id, centroid_x, centroid_y, sqrt(squared) AS distance
FROM ({label_points_sql(STORED_POINTS, start_set_sql("k1000"))})
UNION ALL SELECT x, y, NULL, NULL, NULL, NULL FROM points WHERE x IS NULL OR y IS NULL
"""

ORDER_BY_CLUSTER = f"""
SELECT row_number() OVER (ORDER BY centroid, x, y) AS position, concat(centroid, chr(9), x, ',', y) AS line
FROM (SELECT concat(centroid_x, ',', centroid_y) AS centroid, x, y FROM ({MAIN_LABELS}))
"""

CENTROIDS_CONVERGED = f"""
SELECT file_name, count(*) AS centroids, max(sqrt((x - old_x) ** 2 + (y - old_y) ** 2)) AS max_shift,
       count(old_x) = count(*) AND max_shift <= 30 AS converged
FROM ({PARSED_CENTROIDS}) GROUP BY file_name
"""

CLUSTER_PARTIAL_SUMS = f"""
WITH labels AS ({label_points_sql(PARSED_POINTS, start_set_sql("main"))})
SELECT file_name, centroid_id, sum(x) AS sum_x, sum(y) AS sum_y, count(*) AS n, mean_x, mean_y
FROM labels JOIN (SELECT centroid_id, avg(x) AS mean_x, avg(y) AS mean_y FROM labels GROUP BY ALL)
USING (centroid_id) GROUP BY ALL
"""

CLUSTER_MEANS = f"""
SELECT centroid_id, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y FROM ({MAIN_LABELS}) GROUP BY ALL
"""

CLUSTER_QUALITY = f"""
{_THREE_STEPS}
SELECT centroid_id, count(*) AS n, sum(squared) AS sse, max(a) AS radius,
       avg(CASE WHEN b = 0 THEN 0 ELSE (b - a) / b END) AS separation
FROM (
    SELECT centroid_id, squared, sqrt(squared) AS a,
           (SELECT min(sqrt((l.x - c.x) ** 2 + (l.y - c.y) ** 2))
            FROM last_step c WHERE c.centroid_id <> l.centroid_id) AS b
    FROM labels l
) GROUP BY centroid_id
"""

CLUSTER_OUTLIERS = f"""
{_THREE_STEPS}
SELECT x, y, centroid_id, sqrt(squared) AS distance FROM labels
QUALIFY squared * count(*) OVER (PARTITION BY centroid_id) > 9 * sum(squared) OVER (PARTITION BY centroid_id)
"""

CLUSTER_MIGRATION = f"""
{_THREE_STEPS}, earlier AS (SELECT DISTINCT x, y, centroid_id FROM ({MAIN_LABELS}))
SELECT earlier.centroid_id AS from_centroid, labels.centroid_id AS to_centroid, count(*) AS n
FROM labels JOIN earlier USING (x, y) GROUP BY ALL
"""

_TRIALS = "SELECT * FROM start_centroids WHERE starts_with(set_name, 'trial_')"

KMEANS_CHOOSE_K = f"""
{kmeans_cte(_TRIALS, 20, threshold=30)}
SELECT set_name, k, coalesce(iteration, 0) + 1 AS steps_run, coalesce(converged, true) AS converged,
       coalesce(survivors, 0) AS centroids_left, coalesce(error, 0) AS sse,
       row_number() OVER (PARTITION BY k ORDER BY error, set_name) = 1 AS best
FROM (SELECT set_name, count(*)::INTEGER AS k FROM ({_TRIALS}) GROUP BY ALL)
LEFT JOIN (
    SELECT set_name, iteration, converged, count(*)::INTEGER AS survivors FROM last_step GROUP BY ALL
) USING (set_name)
LEFT JOIN (SELECT set_name, sum(squared) AS error FROM labels GROUP BY ALL) USING (set_name)
"""

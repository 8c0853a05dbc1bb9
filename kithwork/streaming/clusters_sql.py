"""Expected results of the streaming clustering jobs after all points are processed, in DuckDB SQL."""

from kithwork.plans.clusters_sql import CLUSTER_MEANS
from kithwork.plans.ingest_sql import PARSED_POINTS
from kithwork.plans.kmeans_sql import label_points_sql, start_set_sql

CLUSTER_DRIFT = f"""
SELECT centroid_id, coalesce(n, 0) AS n, mean_x, mean_y, sqrt((mean_x - x) ** 2 + (mean_y - y) ** 2) AS drift
FROM ({start_set_sql("main")}) LEFT JOIN ({CLUSTER_MEANS}) USING (centroid_id)
"""

_NEXT_DELIVERY = (
    "SELECT x, y FROM arrivals WHERE delivery = (SELECT max(delivery) + 1 FROM model)"
)

ONLINE_CENTROIDS = f"""
WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT x, y, dense_rank() OVER (ORDER BY string_split(file_name, '/')[-1]) AS delivery
    FROM ({PARSED_POINTS})
),
model(set_name, delivery, centroid_id, n, sum_x, sum_y, x, y) AS (
    SELECT set_name, 0, centroid_id, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, x::DOUBLE, y::DOUBLE
    FROM ({start_set_sql("main")})
    UNION ALL
    SELECT * REPLACE (
        CASE WHEN n = 0 THEN x ELSE floor(sum_x / n + 0.5) END AS x,
        CASE WHEN n = 0 THEN y ELSE floor(sum_y / n + 0.5) END AS y
    )
    FROM (
        SELECT m.set_name, delivery + 1, centroid_id, m.n + count(l.x) AS n,
               m.sum_x + coalesce(sum(l.x), 0) AS sum_x, m.sum_y + coalesce(sum(l.y), 0) AS sum_y, m.x, m.y
        FROM model m LEFT JOIN ({label_points_sql(_NEXT_DELIVERY, "FROM model")}) l USING (centroid_id)
        WHERE delivery < (SELECT max(delivery) FROM arrivals)
        GROUP BY m.set_name, delivery, centroid_id, m.n, m.sum_x, m.sum_y, m.x, m.y
    )
)
SELECT centroid_id, x::BIGINT AS x, y::BIGINT AS y, n FROM model QUALIFY delivery = max(delivery) OVER ()
"""

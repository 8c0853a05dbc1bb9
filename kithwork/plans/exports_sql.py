"""DuckDB SQL queries for the lines written by the export jobs."""

from kithwork.plans.clusters_sql import MAIN_LABELS
from kithwork.plans.kmeans_sql import (
    STORED_POINTS,
    label_points_sql,
    kmeans_cte,
    start_set_sql,
)

PROFILE_LINES = r"""
SELECT unnest(string_split_regex(written, '\r\n|\r|\n')) AS line
FROM (SELECT concat(person_id, ',', name, ',', nationality, ',', country_code, ',', hobby) FROM profiles) p(written)
"""

LABEL_LINES = f"""
SELECT concat(centroid_x, ',', centroid_y, chr(9), x, ',', y) AS line
FROM ({label_points_sql(STORED_POINTS, start_set_sql("k40"))})
"""

STEP_LINES = f"""
{kmeans_cte(start_set_sql("main"), 20, threshold=0)}
SELECT iteration, concat(x, ',', y, chr(9), old_x, ',', old_y) AS line FROM steps
"""

REPORT_LINES = f"""
SELECT concat(sum(x) // count(*), ', ', sum(y) // count(*), chr(9),
              ', Old centroid: ', centroid_x, ', ', centroid_y) AS line
FROM ({MAIN_LABELS}) GROUP BY centroid_id, centroid_x, centroid_y
"""

"""Expected manifest of the streaming ingestion job after all lines are processed, in DuckDB SQL."""

from kithwork.plans.ingest_sql import PARSED_ACCESSES

ACCESS_FILE_MANIFEST = f"""
SELECT file_name, count(*) AS loaded, count(*) FILTER (malformed) AS malformed,
       min(access_time) AS first_time, max(access_time) AS last_time
FROM ({PARSED_ACCESSES}) GROUP BY file_name
"""

"""DuckDB reference SQL for row injection, the only deterministic fault."""

from plumbline.queries.inputs_sql import IS_STAGED

INJECT_ROWS = f"""
SELECT *, false AS injected FROM taxi_trips
UNION ALL
SELECT * REPLACE ((SELECT max(trip_id) + 1 FROM taxi_trips) AS trip_id, 7 AS passenger_count), true
FROM (FROM taxi_trips WHERE {IS_STAGED} ORDER BY trip_id LIMIT 1)
"""

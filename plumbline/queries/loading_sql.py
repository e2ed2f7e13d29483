"""DuckDB reference SQL for the loading queries."""

from plumbline.queries.inputs_sql import (
    AUDIT_FIELDS,
    CLOCK,
    IS_COMPLETE,
    IS_PLAUSIBLE,
    STAGED,
    TYPED_FIELDS,
)

INGEST_RAW = f"SELECT *, 'manual' AS _run_id, {CLOCK} AS _loaded_at FROM taxi_trips"

SOURCE_SELECT = f"""
SELECT source_mode, _run_id, {CLOCK} AS _loaded_at,
       (SELECT count(*) + 2 FROM (DESCRIBE taxi_trips))::INT AS column_count,
       (SELECT count(*) FROM taxi_trips) AS source_rows,
       (SELECT count(*) FROM {STAGED}) AS staged_rows
FROM (VALUES ('table', 'manual'), ('direct', 'dev-direct')) modes(source_mode, _run_id)
"""

CAST_RENAME = f"SELECT {TYPED_FIELDS} FROM taxi_trips"

AUDIT_STAMP = f"SELECT trip_id, {AUDIT_FIELDS} FROM taxi_trips"

FILTER_REQUIRED = f"SELECT * FROM taxi_trips WHERE {IS_COMPLETE}"

FILTER_SANITY = f"SELECT * FROM taxi_trips WHERE {IS_PLAUSIBLE}"

SCAN_PARQUET = "SELECT * FROM taxi_trips"

STAGE_TRIPS = f"SELECT * FROM {STAGED}"

QUARANTINE_TRIPS = """
SELECT *, concat_ws(',',
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup' END,
    CASE WHEN tpep_dropoff_datetime IS NULL THEN 'null_dropoff' END,
    CASE WHEN passenger_count IS NULL THEN 'null_passengers' END,
    CASE WHEN trip_distance IS NULL THEN 'null_distance' END,
    CASE WHEN fare_amount IS NULL THEN 'null_fare' END,
    CASE WHEN fare_amount <= 0 THEN 'fare_not_positive' END,
    CASE WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'not_forward' END) AS reasons
FROM taxi_trips WHERE reasons <> ''
"""

MATERIALIZE = f"""
SELECT 'stg_taxi_trips' AS relation_name, 'view' AS relation_kind, count(*) AS row_count
FROM {STAGED}
UNION ALL
SELECT 'daily_trip_mart', 'table', count(DISTINCT pickup_datetime::DATE) FROM {STAGED}
"""

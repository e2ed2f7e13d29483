"""DuckDB reference SQL that computes the final results of the streaming queries in batch."""

from plumbline.queries.inputs_sql import VALID_LINES, RANGE_CHECK_RESULTS, STAGED
from plumbline.queries.loading_sql import QUARANTINE_TRIPS
from plumbline.queries.mart_sql import MART_METRICS
from plumbline.queries.reports_sql import DAILY_COUNT_FIELDS, KPI_FIELDS
from plumbline.queries.stores_sql import DEDUPLICATED_LOG_ENTRIES

INCIDENT_FEED = f"""
SELECT {DAILY_COUNT_FIELDS} FROM {VALID_LINES} WHERE severity IS NOT NULL GROUP BY ALL
"""

INCIDENT_FEED_KPIS = (
    f"SELECT check_type, {KPI_FIELDS} FROM {VALID_LINES} GROUP BY check_type"
)

INCIDENT_STREAM_STORE = DEDUPLICATED_LOG_ENTRIES

TRIP_STREAM_STAGING = f"""
SELECT trip_id, 'staged' AS destination, NULL AS reasons, pickup_datetime, fare_amount
FROM {STAGED}
UNION ALL
SELECT trip_id, 'quarantine', reasons, tpep_pickup_datetime, fare_amount FROM ({QUARANTINE_TRIPS})
"""

TRIP_STREAM_MART = MART_METRICS

TRIP_STREAM_CHECKS = f"""
SELECT date_trunc('hour', pickup_datetime) AS window_start, column_name, count(*) AS total_rows,
       count(*) FILTER (is_bad) AS bad_rows, bad_rows / total_rows AS failure_rate,
       failure_rate <= 1 - mostly AS success
FROM {RANGE_CHECK_RESULTS} GROUP BY window_start, column_name, mostly
"""

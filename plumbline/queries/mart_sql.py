"""DuckDB reference SQL for the mart queries."""

from plumbline.queries.inputs_sql import CLOCK, IS_STAGED, STAGED, rounded


def _percentile_sql(column: str) -> str:
    """Build p95 SQL that interpolates explicitly over a sorted list, so that NaN sorts last."""
    rank = "(0.95::DOUBLE * (count(*) - 1))"
    lower, upper = (
        f"list_sort(list({column}))[{fn}({rank})::INT + 1]" for fn in ("floor", "ceil")
    )
    return (
        f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({rank} % 1))"
    )


DAILY_METRICS = f"""
SELECT pickup_datetime::DATE AS trip_date, count(*) AS total_trips,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       avg(passenger_count) AS avg_passengers, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_total_amount
FROM {STAGED} GROUP BY ALL
"""

DAILY_P95 = f"""
SELECT pickup_datetime::DATE AS trip_date, {_percentile_sql("fare_amount")} AS p95_fare,
       {_percentile_sql("trip_distance")} AS p95_distance
FROM {STAGED} GROUP BY trip_date
"""

DAILY_TIP_RATE = f"""
SELECT pickup_datetime::DATE AS trip_date, count(*) AS total_trips,
       count(*) FILTER (tip_amount > 0) / count(*) AS tip_rate
FROM {STAGED} GROUP BY ALL
"""

LAYER_RECONCILIATION = f"""
SELECT tpep_pickup_datetime::DATE AS trip_date, count(*) AS raw_rows,
       count(*) FILTER ({IS_STAGED}) AS staged_rows, raw_rows - staged_rows AS rejected_rows,
       count(*) - count(fare_amount) AS null_fares,
       count(*) - count(trip_distance) AS null_distances,
       rejected_rows / raw_rows AS reject_rate, staged_rows > 0 AS in_mart
FROM taxi_trips GROUP BY trip_date
"""

DAILY_NULL_COUNTS = f"""
SELECT trip_date, raw_rows, null_fares, null_distances FROM ({LAYER_RECONCILIATION})
"""

NULL_RATE = f"""
SELECT trip_date, {rounded("null_fares / raw_rows", 4)} AS null_fare_pct,
       {rounded("null_distances / raw_rows", 4)} AS null_distance_pct
FROM ({DAILY_NULL_COUNTS}) WHERE trip_date IS NOT NULL
"""

ROUND_METRICS = f"""
SELECT trip_date, coalesce(metrics.total_trips, 0) AS total_trips,
       {rounded("avg_fare", 2)} AS avg_fare, {rounded("p95_fare", 2)} AS p95_fare,
       {rounded("avg_distance", 2)} AS avg_distance, {rounded("p95_distance", 2)} AS p95_distance,
       {rounded("avg_passengers", 2)} AS avg_passengers,
       {rounded("total_revenue", 2)} AS total_revenue,
       {rounded("avg_total_amount", 2)} AS avg_total_amount,
       {rounded("tip_rate", 4)} AS tip_rate, null_fare_pct, null_distance_pct
FROM ({NULL_RATE})
LEFT JOIN ({DAILY_METRICS}) metrics USING (trip_date)
LEFT JOIN ({DAILY_P95}) USING (trip_date)
LEFT JOIN ({DAILY_TIP_RATE}) USING (trip_date)
"""

MART_METRICS = f"SELECT * FROM ({ROUND_METRICS}) WHERE total_trips > 0"

DAILY_MART = f"SELECT *, {CLOCK} AS updated_at FROM ({MART_METRICS}) ORDER BY trip_date"

DAILY_MART_MERGE = f"""
WITH deliveries AS (
    SELECT tpep_pickup_datetime::DATE AS trip_date, {IS_STAGED} AS is_staged,
           coalesce(tpep_dropoff_datetime >= TIMESTAMP '2024-01-25', false) AS is_second
    FROM taxi_trips
), actions AS (
    SELECT trip_date, CASE WHEN NOT bool_or(is_staged AND NOT is_second) THEN 'inserted'
                           WHEN bool_or(is_second) THEN 'updated' ELSE 'kept' END AS merge_action
    FROM deliveries GROUP BY trip_date
)
SELECT * FROM ({MART_METRICS}) JOIN actions USING (trip_date)
"""

QUARANTINE_REPLAY = f"""
WITH fixed AS (
    SELECT * REPLACE (coalesce(fare_amount, if(ratecodeid = 2, 52, NULL)) AS fare_amount)
    FROM taxi_trips
), renewed AS (WITH taxi_trips AS (FROM fixed) {MART_METRICS})
SELECT renewed.* EXCLUDE (null_fare_pct, null_distance_pct), delivered.* EXCLUDE (trip_date),
       total_trips - staged_rows AS released_trips, raw_rows - total_trips AS quarantined_trips
FROM renewed JOIN ({NULL_RATE}) delivered USING (trip_date)
JOIN ({LAYER_RECONCILIATION}) USING (trip_date)
"""

MART_SIGNAL_ALERTS = f"""
WITH signals AS (
    SELECT trip_date, signal_name, signal_value FROM ({MART_METRICS})
    UNPIVOT (signal_value FOR signal_name
             IN (null_fare_pct, null_distance_pct, p95_fare, p95_distance))
), limits AS (
    SELECT *, if(signal_name LIKE 'null%', 0.01, (
        SELECT if(count(*) >= 3, 2 * median(past.signal_value), NULL) FROM signals past
        WHERE past.signal_name = signals.signal_name
          AND signals.trip_date - past.trip_date BETWEEN 1 AND 7)) AS threshold
    FROM signals
)
SELECT *, coalesce(signal_value > threshold, false) AS alert FROM limits
"""

SIGNAL_FAILURES = f"""
WITH checked AS (
    SELECT alerts.*, trip_id, if(signal_name LIKE '%fare%', fare_amount, trip_distance) AS value,
           if(signal_name LIKE 'null%', value IS NULL, value > threshold + 1e-9) AS is_bad
    FROM ({MART_SIGNAL_ALERTS}) alerts JOIN taxi_trips ON trip_date = tpep_pickup_datetime::DATE
    WHERE alert AND (signal_name LIKE 'null%' OR {IS_STAGED})
)
SELECT trip_date, signal_name AS column_name, signal_value, threshold,
       {rounded("avg(is_bad::INT)", 6)} AS failure_rate,
       coalesce(array_to_string(min(trip_id, 10) FILTER (is_bad), ','), '') AS sample_trip_ids
FROM checked GROUP BY ALL
"""

"""Brute-force DuckDB reference SQL for the context queries."""

from plumbline.queries.inputs_sql import FAILURES, decimal, is_object, rounded, utc

_HISTORY = f"""(
    SELECT check_name, column_name, created_at, {utc("created_at")}::DATE AS trend_date,
           failure_rate AS past_rate
    FROM incidents
    WHERE check_name IS NOT NULL AND column_name IS NOT NULL AND failure_rate IS NOT NULL
)"""
_REPORT_DATE = f"{utc('reported_at')}::DATE"

FAILURE_TREND_7D = f"""
SELECT column_name, check_name, trend_date,
       row_number() OVER (PARTITION BY column_name, check_name ORDER BY trend_date)::INT AS day_no,
       {rounded("avg(past_rate)", 6)} AS avg_failure_rate
FROM {_HISTORY} WHERE trend_date BETWEEN DATE '2024-01-23' AND DATE '2024-01-30'
GROUP BY column_name, check_name, trend_date
"""

FAILURE_HISTORY = f"""
SELECT failure_id,
       count(trend_date) OVER (PARTITION BY failure_id ORDER BY trend_date)::INT AS day_no,
       trend_date, {rounded("avg(past_rate)", 6)} AS avg_failure_rate,
       trend_date IS NOT NULL AS trend_available
FROM {FAILURES} failures LEFT JOIN {_HISTORY} history
  ON failures.check_name = history.check_name AND failures.column_name = history.column_name
 AND trend_date >= {_REPORT_DATE} - 7 AND created_at <= reported_at
GROUP BY failure_id, trend_date
"""

SPIKE_OR_CHRONIC = f"""
SELECT failure_id, failure_rate, count(day_rate)::INT AS history_days,
       avg(day_rate) AS baseline_rate,
       CASE WHEN history_days = 0 THEN 'new'
            WHEN failure_rate > 2 * baseline_rate + 1e-9 THEN 'spike' ELSE 'chronic' END AS verdict
FROM {FAILURES} failures LEFT JOIN (
    SELECT check_name, column_name, trend_date, avg(past_rate) AS day_rate
    FROM {_HISTORY} GROUP BY ALL) days
  ON failures.check_name = days.check_name AND failures.column_name = days.column_name
 AND {_REPORT_DATE} - trend_date BETWEEN 1 AND 7
GROUP BY failure_id, failure_rate
"""

INCIDENT_STREAKS = f"""
WITH dated AS (
    SELECT *, {utc("created_at")}::DATE AS day FROM incidents
    WHERE check_name IS NOT NULL AND column_name IS NOT NULL AND day <= DATE '2024-01-30'
)
SELECT check_name, column_name, min(day) AS first_date, max(day) AS last_date,
       (last_date - first_date + 1)::INT AS streak_days, count(*) AS incident_count,
       count(*) FILTER (severity = 'critical') AS critical_incidents,
       max(failure_rate) AS peak_rate, last_date = DATE '2024-01-30' AS ongoing
FROM (SELECT *, dense_rank() OVER (PARTITION BY check_name, column_name ORDER BY day) AS day_no
      FROM dated)
GROUP BY check_name, column_name, day - day_no::INT
"""

MODEL_ATTRIBUTION = f"""
WITH scores AS (
    SELECT column_name, model_name,
           len(string_split(lower(model_sql), lower(column_name))) - 1 AS mentions
    FROM (SELECT DISTINCT column_name FROM {FAILURES} WHERE column_name <> '')
    JOIN sql_models ON contains(lower(model_sql), lower(column_name))
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY mentions DESC, model_name) = 1
)
SELECT failure_id, column_name, sql_models.model_name, coalesce(mentions, 0)::INT AS mentions,
       coalesce(model_sql, '(model SQL not found)') AS model_sql
FROM {FAILURES} LEFT JOIN scores USING (column_name)
LEFT JOIN sql_models ON sql_models.model_name = coalesce(scores.model_name, 'stg_taxi_trips')
"""

FAILURE_DOWNSTREAM_IMPACT = f"""
WITH RECURSIVE reads AS MATERIALIZED (
    SELECT input.model_name AS input_name, reader.model_name AS reader_name
    FROM sql_models input
    JOIN sql_models reader ON contains(reader.model_sql, 'ref(''' || input.model_name || ''')')
), walks AS (
    SELECT model_name AS source_model, model_name AS affected_model, 0 AS hops,
           count(*) AS failure_count
    FROM ({MODEL_ATTRIBUTION}) WHERE model_name IS NOT NULL GROUP BY model_name
    UNION
    SELECT source_model, reader_name, hops + 1, failure_count
    FROM walks JOIN reads ON input_name = affected_model
    WHERE hops < (SELECT count(*) FROM sql_models)
)
SELECT source_model, affected_model, min(hops) AS hops, failure_count FROM walks GROUP BY ALL
"""

_RETAINED_SAMPLES = f"""(
    SELECT failure_id, sample_no, if({is_object("sample")}, sample, NULL) AS doc
    FROM (SELECT failure_id, unnest(sample_bad_rows) AS sample,
                 generate_subscripts(sample_bad_rows, 1)::INT AS sample_no
          FROM {FAILURES})
    WHERE sample_no <= 10
)"""

SANITIZE_SAMPLES = f"""
SELECT failure_id, sample_no, key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BOOLEAN', 'NULL') THEN lower(type)
            WHEN type IN ('ARRAY', 'OBJECT') THEN 'nested' ELSE 'number' END AS value_kind,
       if(value_kind IN ('string', 'boolean'), left(value ->> '$', 120), NULL) AS text_value,
       if(value_kind = 'number', value ->> '$', NULL)::DOUBLE AS number_value,
       value_kind = 'string' AND length(value ->> '$') > 120 AS was_cut
FROM {_RETAINED_SAMPLES}, json_each(doc)
"""

BUILD_CONTEXT = f"""
WITH trends AS (
    SELECT check_name, column_name,
           string_agg(trend_date || '=' || {decimal("avg_failure_rate", 6)}, ','
                      ORDER BY trend_date) AS trend
    FROM ({FAILURE_TREND_7D}) GROUP BY ALL
), samples AS (
    SELECT failure_id, count(doc) AS kept FROM {_RETAINED_SAMPLES} GROUP BY ALL
)
SELECT failure_id, run_id, '2024-01-30T23:59:59+00:00' AS run_timestamp, check_name, check_type,
       column_name, {rounded("failures.failure_rate", 6)} AS failure_rate,
       {decimal("failures.failure_rate * 100", 2)} || '%' AS failure_rate_pct,
       coalesce(kept, 0)::INT AS sample_bad_rows_count, model_sql,
       coalesce(trend, '') AS recent_trend_7d, trend IS NOT NULL AS trend_available
FROM {FAILURES} failures
JOIN ({MODEL_ATTRIBUTION}) USING (failure_id, column_name)
LEFT JOIN trends USING (check_name, column_name)
LEFT JOIN samples USING (failure_id)
"""

"""DuckDB reference SQL for the report queries."""

from plumbline.queries.inputs_sql import VALID_LINES, rounded, utc

_DAY = f"{utc('created_at')}::DATE"
_MINUTE = f"strftime({utc('created_at')}, '%Y-%m-%d %H:%M')"
_SCORE = "list_position(['low', 'medium', 'high'], confidence)"
_RECENT = f"""{_DAY} BETWEEN DATE '2023-12-31' AND DATE '2024-01-30'
    AND severity IN ('critical', 'warning', 'info')"""

_COUNTS = """count(*) AS total_incidents,
    count(*) FILTER (severity = 'critical') AS critical_incidents"""
_CONFIDENCE_LABEL = f"""CASE WHEN count(*) = 0 THEN 'N/A' WHEN avg({_SCORE}) >= 2.5 THEN 'High'
    WHEN avg({_SCORE}) >= 1.5 THEN 'Medium' ELSE 'Low' END AS avg_confidence"""
_LAST_RUN = f"coalesce(max({_MINUTE}) || ' UTC', 'No runs yet') AS last_run"

KPI_FIELDS = f"{_COUNTS}, {_CONFIDENCE_LABEL}, {_LAST_RUN}"
DAILY_COUNT_FIELDS = f"{_DAY} AS incident_date, severity, count(*) AS incident_count"

INCIDENT_REPORT = f"""
WITH entries AS {VALID_LINES}
SELECT {KPI_FIELDS} FROM entries
WHERE {_RECENT} AND (check_type IS NOT NULL OR (SELECT count(check_type) = 0 FROM entries))
"""

INCIDENT_KPIS = f"SELECT {KPI_FIELDS} FROM incidents"

INCIDENT_KPIS_BY_RUN = f"""
SELECT run_id, {_COUNTS}, count(*) FILTER (needs_human_review) AS review_incidents, {_LAST_RUN}
FROM incidents GROUP BY run_id
"""

INCIDENT_AVG_CONFIDENCE = f"""
SELECT check_name, column_name, count(*) AS total_incidents, count({_SCORE}) AS scored_incidents,
       avg({_SCORE}) AS mean_score, {_CONFIDENCE_LABEL}
FROM incidents GROUP BY check_name, column_name
"""

INCIDENT_DAILY_COUNTS = f"""
SELECT {DAILY_COUNT_FIELDS} FROM incidents WHERE severity IS NOT NULL GROUP BY ALL
"""

INCIDENT_DENSE_GRID = f"""
SELECT incident_date, severity, coalesce(incident_count, 0) AS incident_count
FROM (SELECT DATE '2024-01-01' + range::INT AS incident_date,
             unnest(['critical', 'warning', 'info']) AS severity FROM range(30))
LEFT JOIN ({INCIDENT_DAILY_COUNTS}) USING (incident_date, severity)
"""

INCIDENT_CHECK_TYPES = """
SELECT check_type, row_number() OVER (ORDER BY check_type)::INT AS sort_position
FROM incidents WHERE check_type IS NOT NULL GROUP BY check_type
"""

INCIDENT_FILTER = f"""
SELECT filter_name, incident_id, created_at, severity, check_type, check_name, column_name,
       needs_human_review
FROM (SELECT 'recent' AS filter_name, * FROM incidents WHERE {_RECENT}
      UNION ALL
      SELECT 'review_queue', * FROM incidents
      WHERE {_DAY} BETWEEN DATE '2024-01-10' AND DATE '2024-01-22' AND needs_human_review
        AND severity IN ('critical', 'warning') AND check_type IN ('assertion', 'expectation')
      UNION ALL
      SELECT 'broken_steps', * FROM incidents WHERE check_type = 'step')
"""

INCIDENT_DISPLAY = f"""
SELECT incident_id, {_MINUTE} AS time_text, severity, check_type, check_name, column_name,
       {rounded("failure_rate * 100", 2)} || '%' AS failure_pct, confidence,
       ['No', 'Yes'][needs_human_review::INT + 1] AS needs_review
FROM incidents
"""

INCIDENT_TABLE_REPORT = f"""
WITH kept AS (
    FROM incidents WHERE {_RECENT} AND severity <> 'info'
        AND (check_type IS NOT NULL OR (SELECT count(check_type) = 0 FROM incidents))
), positions AS (
    SELECT incident_id, row_number() OVER (
        ORDER BY if(isnan(failure_rate), NULL, failure_rate) DESC NULLS LAST, incident_id
    ) AS sort_position FROM kept
)
SELECT * FROM positions JOIN ({INCIDENT_DISPLAY}) USING (incident_id),
    (SELECT {KPI_FIELDS} FROM kept)
"""

INCIDENT_DETAIL = f"""
SELECT *, concat({_MINUTE}, '  |  ', upper(severity), '  |  ', check_name, '  |  col: ',
                 column_name) AS label_text,
       strftime({utc("created_at")}, '%Y-%m-%d %H:%M:%S UTC') AS time_text
FROM incidents
"""

INCIDENT_SORT = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS sort_by, incident_id,
        row_number() OVER (ORDER BY {order} NULLS LAST, incident_id) AS sort_position
        FROM incidents"""
    for name, order in {
        "time": "created_at DESC",
        "severity": "list_position(['critical', 'warning', 'info'], severity)",
        "failure_rate": "if(isnan(failure_rate), NULL, failure_rate) DESC",
        "confidence": _SCORE,
    }.items()
)

TIME_ORDER = """
SELECT incident_id, created_at,
       row_number() OVER (ORDER BY created_at, incident_id) AS sort_position
FROM incidents
"""

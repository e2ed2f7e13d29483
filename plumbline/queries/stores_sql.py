"""DuckDB reference SQL for the incident table and log queries."""

from plumbline.queries.inputs_sql import (
    VALID_LINES,
    INCIDENT_FIELDS,
    PARSED_LINES,
    rounded,
)

_PERCENT = f"{rounded('failure_rate * 100', 2)} AS failure_rate_pct"

DEDUPLICATED_LOG_ENTRIES = f"""
SELECT {INCIDENT_FIELDS}, line_no FROM {VALID_LINES}
QUALIFY line_no = min(line_no) OVER (PARTITION BY incident_id)
"""

INCIDENT_TABLE_READ = f"""
SELECT *, {_PERCENT}, row_number() OVER (ORDER BY created_at DESC, incident_id) AS recency
FROM incidents
"""

INCIDENT_APPEND = f"""
SELECT *, false AS added FROM incidents
UNION ALL
SELECT {INCIDENT_FIELDS}, true FROM ({DEDUPLICATED_LOG_ENTRIES}) ANTI JOIN incidents USING (incident_id)
"""

INCIDENT_STORE_COMPACT = """
SELECT *, count(*) OVER finding AS copies FROM incidents
WINDOW finding AS (PARTITION BY run_id, check_type, check_name, column_name)
QUALIFY row_number() OVER (finding ORDER BY created_at, incident_id) = 1
"""

INCIDENT_STORE_RECONCILE = f"""
SELECT incident_id, count(logged) AS log_lines,
       CASE WHEN log_lines = 0 THEN 'table_only' WHEN count(kept) = 0 THEN 'log_only'
            WHEN bool_or(kept IS DISTINCT FROM logged) THEN 'differs' ELSE 'same' END AS agreement
FROM (SELECT incident_id, struct_pack({INCIDENT_FIELDS}) AS kept FROM incidents)
FULL JOIN (SELECT incident_id, struct_pack({INCIDENT_FIELDS}) AS logged FROM {VALID_LINES})
     USING (incident_id)
GROUP BY incident_id
"""

INCIDENT_JSONL_WRITE = f"SELECT *, {_PERCENT}, 13 AS field_count FROM incidents"

INCIDENT_JSONL_READ = f"""
SELECT line_no, {INCIDENT_FIELDS}, failure_rate_pct,
       row_number() OVER (ORDER BY created_at DESC, line_no) AS recency
FROM {VALID_LINES}
"""

INCIDENT_JSONL_REJECTS = f"""
SELECT line_no, CASE WHEN NOT is_object THEN 'not_object' WHEN incident_id IS NULL THEN 'no_id'
                     ELSE 'bad_time' END AS reason, line_text
FROM {PARSED_LINES} WHERE trimmed <> '' AND (incident_id IS NULL OR created_at IS NULL)
"""

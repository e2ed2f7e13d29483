"""DuckDB reference SQL for the diagnosis queries."""

from plumbline.queries.inputs_sql import CLOCK, is_object, stripped

_STRIP_CODE_FENCES = r"""coalesce(array_to_string(
    [line FOR line IN regexp_split_to_array(bare, '\r\n|\r|\n') IF line NOT LIKE '```%'],
    chr(10)), '')"""

_CALLS = f"""(
    SELECT *, if(call_status = 'ok' AND {is_object("cleaned_text")}, cleaned_text, NULL) AS doc
    FROM (SELECT *, if(bare LIKE '```%', {stripped(_STRIP_CODE_FENCES)}, bare) AS cleaned_text
          FROM (SELECT DISTINCT failure_id, attempt, call_status,
                       {stripped("coalesce(reply_text, '')")} AS bare
                FROM model_replies))
)"""

_FALLBACK_FIELDS = """
    CASE call_status WHEN 'ok' THEN 'unparseable' WHEN 'rate_limited' THEN 'rate_limited'
         ELSE 'unavailable' END AS outcome,
    CASE call_status
        WHEN 'ok' THEN 'AI diagnosis returned unparseable response. Raw: ' || cleaned_text[:200]
        WHEN 'rate_limited' THEN 'Model API rate limit exceeded. Retry after cooldown.'
        ELSE 'Model API unavailable. Manual investigation required.' END AS root_cause,
    'low' AS confidence,
    'Check the API key and network connectivity, then re-run.' AS suggested_fix,
    'warning' AS severity, true AS needs_human_review
"""

PARSE_RESPONSE = f"""
SELECT failure_id, attempt, cleaned_text, doc IS NOT NULL AS parsed,
       if(parsed, coalesce(array_to_string(list_sort(list_distinct(json_keys(doc))), ','), ''),
          NULL) AS field_names
FROM {_CALLS} WHERE call_status = 'ok'
"""

VALIDATE_DIAGNOSIS = f"""
SELECT failure_id, attempt,
       coalesce((doc ->> 'root_cause')[:500], 'Unknown root cause.') AS root_cause,
       CASE lower(doc ->> 'confidence') WHEN 'high' THEN 'high' WHEN 'medium' THEN 'medium'
            ELSE 'low' END AS confidence,
       coalesce((doc ->> 'suggested_fix')[:1000], 'No fix suggested.') AS suggested_fix,
       CASE lower(doc ->> 'severity') WHEN 'critical' THEN 'critical' WHEN 'info' THEN 'info'
            ELSE 'warning' END AS severity,
       coalesce(doc ->> 'needs_human_review', 'true') ILIKE 'true' AS needs_human_review
FROM {_CALLS} WHERE doc IS NOT NULL
"""

FALLBACK_DIAGNOSIS = (
    f"SELECT failure_id, attempt, {_FALLBACK_FIELDS} FROM {_CALLS} WHERE doc IS NULL"
)

DIAGNOSE_BATCH = f"""
WITH never_called AS (
    SELECT DISTINCT failure_id, NULL AS call_status, '' AS cleaned_text FROM check_failures
)
SELECT * EXCLUDE (attempt) FROM (
    SELECT failure_id, 0 AS attempt, {_FALLBACK_FIELDS} FROM never_called
    UNION ALL BY NAME {FALLBACK_DIAGNOSIS}
    UNION ALL BY NAME SELECT *, 'diagnosed' AS outcome FROM ({VALIDATE_DIAGNOSIS})
) SEMI JOIN check_failures USING (failure_id)
QUALIFY attempt = max(attempt) OVER (PARTITION BY failure_id)
"""

DIAGNOSIS_RETRY_QUEUE = f"""
SELECT DISTINCT failure_id, outcome, coalesce(attempt + 1, 1) AS next_attempt,
       coalesce(replied_at + to_minutes(least(2 ** (attempt - 1), 60)::INT), reported_at)
           AS retry_at,
       CASE WHEN call_status IN ('no_credentials', 'auth_error') THEN 'blocked'
            WHEN retry_at > {CLOCK} THEN 'waiting' ELSE 'due' END AS state
FROM ({DIAGNOSE_BATCH}) JOIN check_failures USING (failure_id)
LEFT JOIN (FROM model_replies QUALIFY attempt = max(attempt) OVER (PARTITION BY failure_id))
     USING (failure_id)
WHERE outcome <> 'diagnosed'
"""

DIAGNOSES_AFTER_RETRIES = f"""
WITH unanswered AS (
    SELECT DISTINCT failure_id, unnest([1, 2, 3]) AS attempt, NULL AS call_status,
           '' AS cleaned_text
    FROM check_failures
), possible AS (
    FROM (
        SELECT failure_id, attempt, {_FALLBACK_FIELDS}
        FROM unanswered ANTI JOIN model_replies USING (failure_id, attempt)
        UNION ALL BY NAME {FALLBACK_DIAGNOSIS}
        UNION ALL BY NAME SELECT *, 'diagnosed' AS outcome FROM ({VALIDATE_DIAGNOSIS})
    ) SEMI JOIN unanswered USING (failure_id, attempt)
), courses AS (
    SELECT failure_id, min(attempt) FILTER (outcome = 'diagnosed') AS success,
           arg_min(outcome, attempt) AS first_outcome
    FROM possible GROUP BY failure_id
)
SELECT failure_id, coalesce(success, 3) AS calls, first_outcome,
       possible.* EXCLUDE (failure_id, attempt)
FROM courses JOIN possible USING (failure_id) WHERE attempt = coalesce(success, 1)
"""

OUTBOX_DELIVERY = """
WITH answers AS (
    FROM webhook_answers
    QUALIFY row_number() OVER (PARTITION BY incident_id, attempt ORDER BY answer_id) = 1
), possible AS (
    SELECT *, CASE WHEN wait_ms > 10000 THEN 'timeout' WHEN http_status IS NULL THEN 'request_error'
                   WHEN http_status BETWEEN 400 AND 599 THEN 'http_error' ELSE 'delivered'
              END AS result
    FROM (SELECT incident_id, unnest([1, 2, 3]) AS attempt FROM incidents)
    LEFT JOIN answers USING (incident_id, attempt)
), made AS (
    FROM possible
    QUALIFY attempt <= min(if(result = 'delivered', attempt, 3)) OVER (PARTITION BY incident_id)
)
SELECT incident_id, count(*)::INT AS attempts, string_agg(result, ',' ORDER BY attempt) AS results,
       last(result ORDER BY attempt) AS outcome,
       last(if(result = 'timeout', NULL, http_status) ORDER BY attempt) AS http_status,
       max(answered_at) FILTER (result = 'delivered') AS delivered_at
FROM made GROUP BY incident_id
"""

"""DuckDB SQL fragments shared by all reference queries."""

CLOCK = "TIMESTAMPTZ '2024-01-30 23:59:59+00'"

INCIDENT_FIELDS = """
    incident_id, run_id, check_name, check_type, column_name, failure_rate, root_cause,
    confidence, suggested_fix, severity, needs_human_review, created_at
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'
_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
)


def rounded(value: str, scale: int) -> str:
    """Build SQL to round a double to nine, then ``scale`` decimal places, half away from zero."""
    return f"if(isfinite({value}), {decimal(value, scale)}::DOUBLE, {value})"


def decimal(value: str, scale: int) -> str:
    """Build SQL that rounds a finite double like ``rounded`` but returns a decimal."""
    return f"round(try_cast({value} AS DECIMAL(36, 9)), {scale})"


def utc(timestamp: str) -> str:
    """Build SQL to convert a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def stripped(text: str) -> str:
    """Build SQL to trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def is_object(text: str) -> str:
    """Build a predicate for one strict JSON object; DuckDB alone allows trailing commas and NaN."""
    masked_json = f"regexp_replace({text}, '{_JSON_STRING_PATTERN}', '0', 'g')"
    return rf"""coalesce(
        json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
        AND NOT regexp_matches({masked_json}, '(?i),\s*[\]}}]|nan|inf'), false)"""


def _json_field(name: str, json_types: str, sql_type: str) -> str:
    return f"if(json_type(doc, '$.{name}') IN ({json_types}), doc ->> '{name}', NULL)::{sql_type}"


def _json_text_field(name: str) -> str:
    return _json_field(name, "'VARCHAR'", "VARCHAR")


def _json_number_field(name: str) -> str:
    return _json_field(name, "'DOUBLE', 'BIGINT', 'UBIGINT'", "DOUBLE")


IS_COMPLETE = """
    tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND fare_amount IS NOT NULL
"""
IS_PLAUSIBLE = "fare_amount > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime"
IS_STAGED = f"({IS_COMPLETE} AND {IS_PLAUSIBLE})"

TYPED_FIELDS = """
    trip_id, vendorid AS vendor_id, pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id, round_even(ratecodeid, 0)::INT AS rate_code_id,
    payment_type::INT AS payment_type, tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    round_even(passenger_count, 0)::INT AS passenger_count, trip_distance, fare_amount, extra,
    mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
    airport_fee, store_and_fwd_flag
"""
AUDIT_FIELDS = f"'manual' AS _run_id, {CLOCK} AS _loaded_at, {CLOCK} AS dq_loaded_at"

STAGED = f"(SELECT {TYPED_FIELDS}, {AUDIT_FIELDS} FROM taxi_trips WHERE {IS_STAGED})"

# One row for each staged trip and range check.
RANGE_CHECK_RESULTS = f"""(
    SELECT trips.*, ranges.column_name, ranges.mostly::DOUBLE AS mostly,
           coalesce(value NOT BETWEEN low AND high, true) AS is_bad
    FROM {STAGED} trips, LATERAL (VALUES
        ('trip_distance', trip_distance, 0, 500, 0.999),
        ('fare_amount', fare_amount, 0, 1000, 0.999),
        ('passenger_count', passenger_count, 1, 6, 0.99),
        ('total_amount', total_amount, 0, 2000, 0.999),
        ('pickup_location_id', pickup_location_id, 1, 265, 0.999),
        ('dropoff_location_id', dropoff_location_id, 1, 265, 0.999)
    ) ranges(column_name, value, low, high, mostly)
)"""

FAILURES = """(
    SELECT DISTINCT failure_id, coalesce(run_id, 'unknown') AS run_id,
           coalesce(check_name, 'unknown') AS check_name,
           coalesce(check_type, 'unknown') AS check_type,
           coalesce(column_name, 'unknown') AS column_name,
           coalesce(failure_rate, 0) AS failure_rate, sample_bad_rows, reported_at
    FROM check_failures
)"""

PARSED_LINES = f"""(
    SELECT line_no, line_text, trimmed, doc IS NOT NULL AS is_object,
           {_json_text_field("incident_id")} AS incident_id, {_json_text_field("run_id")} AS run_id,
           {_json_text_field("check_name")} AS check_name, {_json_text_field("check_type")} AS check_type,
           {_json_text_field("column_name")} AS column_name, {_json_number_field("failure_rate")} AS failure_rate,
           {_json_text_field("root_cause")} AS root_cause, {_json_text_field("confidence")} AS confidence,
           {_json_text_field("suggested_fix")} AS suggested_fix, {_json_text_field("severity")} AS severity,
           {_json_field("needs_human_review", "'BOOLEAN'", "BOOLEAN")} AS needs_human_review,
           {_json_number_field("failure_rate_pct")} AS failure_rate_pct,
           {_json_text_field("created_at")} AS time_text,
           if(regexp_full_match(time_text, '{_ISO_TIMESTAMP_PATTERN}'),
              try_cast(time_text || if(regexp_matches(time_text, 'T.*[Z+-]'), '', 'Z')
                       AS TIMESTAMPTZ),
              NULL) AS created_at
    FROM (SELECT *, {stripped("line_text")} AS trimmed,
                 if({is_object("trimmed")}, trimmed, NULL) AS doc
          FROM incident_lines)
)"""

VALID_LINES = (
    f"(FROM {PARSED_LINES} WHERE incident_id IS NOT NULL AND created_at IS NOT NULL)"
)

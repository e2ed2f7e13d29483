"""DuckDB reference SQL for the assertion queries."""

from plumbline.queries.expectations_sql import RUN_SUITE
from plumbline.queries.inputs_sql import STAGED, rounded
from plumbline.queries.mart_sql import DAILY_MART

_UNION = "\nUNION ALL\n"

_STAGED_NOT_NULL_COLUMNS = """vendor_id pickup_datetime dropoff_datetime passenger_count trip_distance
    fare_amount payment_type pickup_location_id dropoff_location_id dq_loaded_at"""
_MART_NOT_NULL_COLUMNS = """trip_date total_trips avg_fare p95_fare avg_distance p95_distance
    null_fare_pct null_distance_pct updated_at"""
_RAW_NOT_NULL_COLUMNS = """vendorid tpep_pickup_datetime tpep_dropoff_datetime passenger_count
    trip_distance fare_amount payment_type pulocationid dolocationid"""
_MAX_ACCEPTED_CODE = {
    "vendor_id": 2,
    "passenger_count": 6,
    "rate_code_id": 6,
    "payment_type": 6,
}
_REPEATED_DATES = "SELECT trip_date FROM mart GROUP BY trip_date HAVING count(*) > 1"

_TESTS = [
    *(
        ("staged", "not_null", column, "IS NULL")
        for column in _STAGED_NOT_NULL_COLUMNS.split()
    ),
    *(
        ("mart", "not_null", column, "IS NULL")
        for column in _MART_NOT_NULL_COLUMNS.split()
    ),
    *(
        ("staged", "accepted_values", c, f"NOT BETWEEN 1 AND {n}")
        for c, n in _MAX_ACCEPTED_CODE.items()
    ),
    ("staged", "expression_is_true", "trip_distance", "< 0"),
    ("staged", "positive_fare_amount", "fare_amount", "<= 0"),
    ("mart", "unique", "trip_date", f"IN ({_REPEATED_DATES})"),
    ("mart", "expression_is_true", "total_trips", "<= 0"),
]
_COUNTS = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{check_name}' AS check_name, '{column}' AS column_name,
        count(*) AS total_rows, count(*) FILTER ({column} {violation}) AS bad_rows FROM {table}"""
    for table, check_name, column, violation in _TESTS
)

RUN_ASSERTIONS = f"""
WITH staged AS {STAGED}, mart AS MATERIALIZED ({DAILY_MART})
SELECT *, {rounded("bad_rows / nullif(total_rows, 0)", 6)} AS failure_rate, bad_rows = 0 AS success
FROM ({_COUNTS})
"""

UNION_FAILURES = f"""
SELECT row_number() OVER (ORDER BY check_no, check_name, column_name)::INT AS failure_no,
       * EXCLUDE (check_no)
FROM (SELECT 0 AS check_no, 'assertion' AS check_type, check_name, column_name, failure_rate,
             NULL::DOUBLE AS observed_value, NULL::VARCHAR AS run_id
      FROM ({RUN_ASSERTIONS}) WHERE NOT success
      UNION ALL
      SELECT check_no, 'expectation', check_name, column_name, failure_rate, observed_value,
             'manual'
      FROM ({RUN_SUITE}) WHERE NOT success)
"""

ASSERT_NOT_NULL = _UNION.join(
    f"""SELECT trip_id, '{column}' AS column_name, vendorid, tpep_pickup_datetime
        FROM taxi_trips WHERE {column} IS NULL"""
    for column in _RAW_NOT_NULL_COLUMNS.split()
)

ASSERT_ACCEPTED_VALUES = _UNION.join(
    f"""SELECT '{column}' AS column_name, {column} AS bad_value, count(*) AS n_records
        FROM {STAGED} WHERE {column} NOT BETWEEN 1 AND {max_code} GROUP BY ALL"""
    for column, max_code in _MAX_ACCEPTED_CODE.items()
)

ASSERT_UNIQUE = f"""
SELECT pickup_datetime, count(*) AS n_records FROM {STAGED} GROUP BY ALL HAVING n_records > 1
"""

ASSERT_EXPRESSION = _UNION.join(
    f"""SELECT '{column}' AS column_name, trip_id, {column} AS bad_value, vendor_id,
        pickup_datetime FROM {STAGED} WHERE {column} {violation}"""
    for column, violation in (("trip_distance", "< 0"), ("total_amount", "<= 0"))
)

ASSERT_POSITIVE = """
SELECT trip_id, fare_amount, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, trip_distance, vendorid AS vendor_id
FROM taxi_trips WHERE fare_amount <= 0
"""

ASSERT_RELATIONSHIP = """
SELECT failure_id, count(*) AS n_records FROM model_replies
WHERE failure_id NOT IN (SELECT failure_id FROM check_failures) GROUP BY failure_id
"""

CUSTOM_SQL_CHECK = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
        count(*) FILTER ({column} <= 0) AS bad_rows, bad_rows = 0 AS success FROM {table}"""
    for table, column in (
        ("taxi_trips", "total_amount"),
        ("taxi_trips", "trip_distance"),
        ("lineitem", "l_quantity"),
        ("lineitem", "l_discount"),
        ("customer", "c_acctbal"),
        ("events", "value"),
    )
)

REPEATED_TRIPS = """
SELECT first_trip_id, last_trip_id, n_records, tpep_pickup_datetime, pulocationid, total_amount
FROM (SELECT * EXCLUDE (trip_id), min(trip_id) AS first_trip_id, max(trip_id) AS last_trip_id,
             count(*) AS n_records
      FROM taxi_trips GROUP BY ALL)
WHERE n_records > 1
"""

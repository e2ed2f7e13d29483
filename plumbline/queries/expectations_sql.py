"""DuckDB reference SQL for the expectation queries, with one statement per check."""

from plumbline.queries.inputs_sql import STAGED, rounded

_RAW_REQUIRED = {
    "tpep_pickup_datetime": 1,
    "tpep_dropoff_datetime": 1,
    "fare_amount": 0.99,
    "trip_distance": 0.99,
    "passenger_count": 0.95,
}
_RAW_RANGES = {
    "trip_distance": (0, 500, 0.999),
    "fare_amount": (0, 1000, 0.999),
    "passenger_count": (1, 6, 0.99),
    "total_amount": (0, 2000, 0.999),
    "pulocationid": (1, 265, 0.999),
    "dolocationid": (1, 265, 0.999),
}
_UNION = "\nUNION ALL\n"


def _is_missing_sql(column: str) -> str:
    return f"coalesce({column}::VARCHAR IN ('nan', '-nan'), true)"


def _out_of_range_sql(column: str, low: float, high: float) -> str:
    return f"({_is_missing_sql(column)} OR {column} NOT BETWEEN {low} AND {high})"


def _check_result_sql(is_bad: str, mostly: float) -> str:
    rate = f"avg(({is_bad})::INT)"
    return f"""count(*) AS total_rows, count(*) FILTER ({is_bad}) AS bad_rows,
        {rounded(rate, 6)} AS failure_rate,
        coalesce({rate} <= 1 - {mostly}::DOUBLE, false) AS success"""


def _row_level_check_sql(name: str, column: str, is_bad: str, mostly: float) -> str:
    return f"""'{name}' AS check_name, '{column}' AS column_name, {_check_result_sql(is_bad, mostly)},
        failure_rate AS observed_value"""


def _not_null_sql(column: str, mostly: float) -> str:
    return _row_level_check_sql(
        "expect_column_values_to_not_be_null", column, _is_missing_sql(column), mostly
    )


def _between_sql(column: str, low: float, high: float, mostly: float) -> str:
    name = "expect_column_values_to_be_between"
    return _row_level_check_sql(
        name, column, _out_of_range_sql(column, low, high), mostly
    )


def _row_count_sql(min_rows: int) -> str:
    return f"""'expect_table_row_count_to_be_between' AS check_name, 'table' AS column_name,
        count(*) >= {min_rows} AS success, (NOT success)::INT::DOUBLE AS failure_rate,
        count(*)::DOUBLE AS observed_value"""


def _distinct_ratio_sql(column: str, min_proportion: float) -> str:
    proportion = f"count(DISTINCT {column}) / greatest(count(*), 1)"
    return f"""'expect_column_proportion_of_unique_values_to_be_between' AS check_name,
        '{column}' AS column_name, count(*) AS total_rows,
        count(DISTINCT {column}) AS distinct_values, {proportion} >= {min_proportion} AS success,
        if(success, 0, {rounded(f"1 - {proportion}", 6)}) AS failure_rate,
        {rounded(proportion, 6)} AS observed_value"""


def _suite_sql(source: str, checks: list[str], first: int = 1, by: str = "") -> str:
    key, group_by = (f"{by}, ", f"GROUP BY {by}") if by else ("", "")
    return _UNION.join(
        f"""SELECT {key}{check_no} AS check_no, check_name, column_name, success, failure_rate,
            observed_value FROM (SELECT {key}{check} FROM {source} {group_by})"""
        for check_no, check in enumerate(checks, start=first)
    )


def _bad_row_samples_sql(check_kind: str, column: str, is_bad: str) -> str:
    return f"""(SELECT '{check_kind}' AS check_kind, '{column}' AS column_name,
        row_number() OVER (ORDER BY trip_id)::INT AS sample_no, *
        FROM taxi_trips WHERE {is_bad} ORDER BY trip_id LIMIT 10)"""


_TRIP_CHECKS = [
    _row_count_sql(1000),
    _not_null_sql("pickup_datetime", 1),
    _not_null_sql("dropoff_datetime", 1),
    _not_null_sql("fare_amount", 0.99),
    _not_null_sql("trip_distance", 0.99),
    _not_null_sql("passenger_count", 0.95),
    _between_sql("trip_distance", 0, 500, 0.999),
    _between_sql("fare_amount", 0, 1000, 0.999),
    _between_sql("passenger_count", 1, 6, 0.99),
    _between_sql("total_amount", 0, 2000, 0.999),
    _distinct_ratio_sql("pickup_datetime", 0.01),
    _between_sql("pickup_location_id", 1, 265, 0.999),
    _between_sql("dropoff_location_id", 1, 265, 0.999),
]

RUN_SUITE = f"WITH trips AS {STAGED} {_suite_sql('trips', _TRIP_CHECKS)}"

SUITE_SUMMARY = f"""
SELECT 'manual' AS run_id, 'staging.stg_taxi_trips' AS table_name, bool_and(success) AS success,
       count(*) AS total_expectations, count(*) FILTER (success) AS passed,
       count(*) FILTER (NOT success) AS failed, 0::BIGINT AS not_evaluated,
       coalesce(string_agg(check_no, ',' ORDER BY check_no) FILTER (NOT success), '')
           AS failed_checks
FROM ({RUN_SUITE})
"""

VALIDATE_STANDALONE = SUITE_SUMMARY

VALIDATION_LIMIT = f"""
WITH trips AS (FROM {STAGED} ORDER BY trip_id LIMIT 50000)
SELECT *, (SELECT count(*) FROM trips) AS rows_checked FROM ({_suite_sql("trips", _TRIP_CHECKS)})
"""

SUITE_BACKFILL_BY_DAY = f"""
WITH trips AS (SELECT *, pickup_datetime::DATE AS trip_date FROM {STAGED})
{_suite_sql("trips", _TRIP_CHECKS, by="trip_date")}
"""

_LINEITEM_CHECKS = [
    _row_count_sql(1000),
    _not_null_sql("l_shipdate", 1),
    _between_sql("l_discount", 0, 0.08, 0.99),
    _distinct_ratio_sql("l_orderkey", 0.5),
]
_ORDER_CHECKS = [
    _not_null_sql("o_custkey", 1),
    _between_sql("o_totalprice", 0, 500000, 0.999),
    _distinct_ratio_sql("o_orderkey", 1),
]
_EVENT_CHECKS = [_between_sql("value", 0, 300, 0.99), _distinct_ratio_sql("ts", 0.01)]

SUITE_OTHER_TABLES = f"""
SELECT 'lineitem' AS table_name, * FROM ({_suite_sql("lineitem", _LINEITEM_CHECKS)})
UNION ALL SELECT 'orders', * FROM ({_suite_sql("orders", _ORDER_CHECKS, first=5)})
UNION ALL SELECT 'events', * FROM ({_suite_sql("events", _EVENT_CHECKS, first=8)})
"""

EXPECT_NOT_NULL = _UNION.join(
    f"""SELECT '{column}' AS column_name, {mostly}::DOUBLE AS mostly,
        {_check_result_sql(_is_missing_sql(column), mostly)} FROM taxi_trips"""
    for column, mostly in _RAW_REQUIRED.items()
)

EXPECT_BETWEEN = _UNION.join(
    f"""SELECT '{column}' AS column_name, count(*) FILTER ({_is_missing_sql(column)}) AS missing_rows,
        count(*) FILTER ({column} < {low}) AS below_rows,
        count(*) FILTER ({column} > {high} AND NOT isnan({column})) AS above_rows,
        {_check_result_sql(_out_of_range_sql(column, low, high), mostly)} FROM taxi_trips"""
    for column, (low, high, mostly) in _RAW_RANGES.items()
)

EXPECT_ROW_COUNT = f"""
SELECT trip_date, count(trip_id) AS row_count, row_count >= 1000 AS success,
       (NOT success)::INT::DOUBLE AS failure_rate
FROM (SELECT DATE '2024-01-01' + range::INT AS trip_date FROM range(31))
FULL JOIN (SELECT trip_id, pickup_datetime::DATE AS trip_date FROM {STAGED}) USING (trip_date)
GROUP BY trip_date
"""

EXPECT_UNIQUE_PROPORTION = f"""
SELECT trip_date, vendor_id, total_rows, distinct_values, observed_value, failure_rate, success
FROM (SELECT pickup_datetime::DATE AS trip_date, vendor_id,
             {_distinct_ratio_sql("pickup_datetime", 0.01)}
      FROM {STAGED} GROUP BY trip_date, vendor_id)
"""

BAD_ROW_SAMPLES = _UNION.join(
    [
        _bad_row_samples_sql("not_null", column, _is_missing_sql(column))
        for column in _RAW_REQUIRED
    ]
    + [
        _bad_row_samples_sql("between", column, _out_of_range_sql(column, *spec[:2]))
        for column, spec in _RAW_RANGES.items()
    ]
)

CUSTOM_CHECK = f"""
WITH trips AS (
    SELECT *, coalesce(list_sum([charge FOR charge IN [
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
        congestion_surcharge, airport_fee] IF NOT isnan(charge)]), 0) AS charges
    FROM {STAGED}
)
SELECT 'total_matches_charges' AS check_name,
       {_check_result_sql(f"{_is_missing_sql('total_amount')} OR abs(total_amount - charges) > 0.005", 0.99)}
FROM trips UNION ALL
SELECT 'duration_at_most', {_check_result_sql("dropoff_datetime > pickup_datetime + INTERVAL 6 HOUR", 0.995)}
FROM trips UNION ALL
SELECT 'expect_column_values_to_not_be_null', {_check_result_sql(_is_missing_sql("tip_amount"), 0.99)} FROM trips
"""

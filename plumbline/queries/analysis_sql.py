"""DuckDB reference SQL for the profiling queries."""

from plumbline.queries.inputs_sql import RANGE_CHECK_RESULTS, STAGED
from plumbline.trips.schema import RAW_TRIP, TRIP_KEY


def _profile_sql(column: str, is_numeric: bool) -> str:
    numeric_expr = f"{column}::DOUBLE" if is_numeric else "NULL::DOUBLE"
    is_nan = f"coalesce(isnan({numeric_expr}), false)"
    return f"""SELECT '{column}' AS column_name, count(*) AS total_rows,
        count(*) - count({column}) AS null_rows, count(*) FILTER ({is_nan}) AS nan_rows,
        count(DISTINCT {column}) FILTER (NOT {is_nan}) AS distinct_values,
        min({numeric_expr}) FILTER (NOT {is_nan}) AS min_value,
        max({numeric_expr}) FILTER (NOT {is_nan}) AS max_value
        FROM taxi_trips"""


COLUMN_PROFILE = "\nUNION ALL\n".join(
    _profile_sql(column, data_type in ("int", "bigint", "double"))
    for column, data_type in RAW_TRIP.items()
    if column != TRIP_KEY
)

FAILURE_SEGMENTS = f"""
WITH segments AS (
    SELECT column_name, dimension, coalesce(segment, 'null') AS segment, count(*) AS total_rows,
           count(*) FILTER (is_bad) AS bad_rows
    FROM {RANGE_CHECK_RESULTS}, LATERAL (VALUES
        ('vendor_id', vendor_id::VARCHAR), ('pickup_location_id', pickup_location_id::VARCHAR),
        ('payment_type', payment_type::VARCHAR), ('trip_date', pickup_datetime::DATE::VARCHAR)
    ) dimensions(dimension, segment)
    GROUP BY ALL
)
SELECT *, bad_rows / total_rows AS failure_rate, bad_rows / sum(bad_rows) OVER whole AS bad_share,
       failure_rate / (sum(bad_rows) OVER whole / sum(total_rows) OVER whole) AS lift
FROM segments WINDOW whole AS (PARTITION BY column_name, dimension) QUALIFY bad_rows > 0
"""

NULL_RATE_SHIFT = """
WITH trips AS (
    SELECT pulocationid, tpep_pickup_datetime::DATE AS day, fare_amount IS NULL AS no_fare
    FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL
), splits AS (
    SELECT pulocationid, shift_date, count(*) FILTER (day < shift_date) AS rows_before,
           count(*) FILTER (day < shift_date AND no_fare) AS nulls_before,
           count(*) FILTER (day >= shift_date) AS rows_after,
           count(*) FILTER (day >= shift_date AND no_fare) AS nulls_after,
           nulls_after * rows_before - nulls_before * rows_after AS score
    FROM trips JOIN (SELECT DISTINCT pulocationid, day AS shift_date FROM trips)
         USING (pulocationid)
    GROUP BY pulocationid, shift_date
)
SELECT * EXCLUDE (score), nulls_before / rows_before AS rate_before,
       nulls_after / rows_after AS rate_after
FROM splits WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY score DESC, shift_date) = 1
"""

DISTRIBUTION_DRIFT = f"""
WITH banded AS (
    SELECT pickup_datetime::DATE AS day, column_name,
           (sign(value) * ceil(2 * log2(1 + abs(value))))::INT AS band
    FROM {STAGED} UNPIVOT (value FOR column_name IN (fare_amount, trip_distance, total_amount))
    WHERE isfinite(value)
), bands AS (
    SELECT trip_date, column_name, count(*) FILTER (day = trip_date) AS own,
           count(*) FILTER (day < trip_date) AS earlier,
           sum(own) OVER days::BIGINT AS total_rows, sum(earlier) OVER days::BIGINT AS baseline_rows
    FROM (SELECT DISTINCT day AS trip_date FROM banded)
    JOIN banded ON trip_date - day BETWEEN 0 AND 7
    GROUP BY trip_date, column_name, band WINDOW days AS (PARTITION BY trip_date, column_name)
)
SELECT trip_date, column_name, total_rows, baseline_rows,
       sum(abs(own / total_rows - earlier / nullif(baseline_rows, 0))) / 2 AS moved_share,
       (sum(sqrt((own + earlier) * (total_rows + baseline_rows - own - earlier)))
            / (total_rows + baseline_rows) / 2 + sqrt(ln(100) / 2))
           * sqrt(1 / total_rows + 1 / nullif(baseline_rows, 0)) AS chance_share,
       moved_share > 0.1 AND moved_share > chance_share AS drifted
FROM bands WHERE total_rows > 0 GROUP BY trip_date, column_name, total_rows, baseline_rows
"""

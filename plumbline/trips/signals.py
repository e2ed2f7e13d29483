"""Convert the mart's quality signal alerts into failures, with samples of the offending trips."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions.json_text import to_json
from plumbline.functions.numbers import RATE_PLACES, round_half_up
from plumbline.functions.sql import is_in, named_columns
from plumbline.functions.text import fill_template
from plumbline.operators.frames import with_columns
from plumbline.operators.joins import Lookup
from plumbline.operators.samples import SAMPLE_ROWS
from plumbline.operators.signals import compute_signal_alerts
from plumbline.trips.checks import SIGNAL_THRESHOLDS, SPIKE_SIGNALS
from plumbline.trips.schema import RAW_PICKUP_DATE, STAGING, TRIP_DATE, TRIP_KEY

CHECK_NAME = "mart_signal"

# NaN compares greater than any threshold. The epsilon guards against floating-point error.
_IS_BAD = """
    CASE column_name
        WHEN 'null_fare_pct' THEN trip.fare_amount IS NULL
        WHEN 'null_distance_pct' THEN trip.trip_distance IS NULL
        WHEN 'p95_fare' THEN trip.fare_amount > threshold + 1e-9
        WHEN 'p95_distance' THEN trip.trip_distance > threshold + 1e-9
    END
"""
_NOTE = "On {date}, {signal} was {value}, above its threshold of {threshold}."


def signal_failures(raw: DataFrame, mart: DataFrame) -> DataFrame:
    """Return one failed result per date and signal that exceeds its threshold, with sample trips.

    Null rates are evaluated on the date's raw trips and percentiles on its staged trips. The
    date's epoch day is used as ``check_no``, so each date gets a distinct incident ID.
    """
    alerts_df = compute_signal_alerts(
        mart, TRIP_DATE, SIGNAL_THRESHOLDS, SPIKE_SIGNALS
    ).filter("alert")
    signals_expr = (
        "collect_list(struct(signal_name AS column_name, signal_value, threshold))"
    )
    signal_lookup = Lookup.of(
        alerts_df.groupBy(TRIP_DATE).agg(*named_columns(signals=signals_expr)),
        TRIP_DATE,
    )

    def flag_bad_trips(columns: str) -> DataFrame:
        trips_df = raw.selectExpr(
            TRIP_KEY,
            f"{RAW_PICKUP_DATE} AS {TRIP_DATE}",
            f"{STAGING.keeps} AS is_staged",
            f"struct({columns}) AS trip",
        )
        joined_df = signal_lookup.attach(trips_df, TRIP_KEY).selectExpr(
            "*", "inline(signals)"
        )
        in_scope_df = joined_df.filter(
            f"is_staged OR {is_in('column_name', SIGNAL_THRESHOLDS)}"
        )
        return with_columns(in_scope_df, is_bad=_IS_BAD)

    signal_keys = [TRIP_DATE, "column_name"]
    rates_df = (
        flag_bad_trips("fare_amount, trip_distance")
        .groupBy(*signal_keys, "signal_value", "threshold")
        .agg(
            *named_columns(
                failure_rate=round_half_up("count_if(is_bad) / count(*)", RATE_PLACES)
            )
        )
    )
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(signal_keys)} ORDER BY {TRIP_KEY})"
    )
    sample_expr = f"struct(place, string({TRIP_KEY}) AS key, {to_json('trip')} AS json)"
    samples_df = (
        with_columns(flag_bad_trips("*").filter("is_bad"), place=rank_expr)
        .filter(f"place <= {SAMPLE_ROWS}")
        .groupBy(*signal_keys)
        .agg(*named_columns(samples=f"sort_array(collect_list({sample_expr}))"))
    )
    note_fields = {"date": TRIP_DATE, "signal": "column_name", "value": "signal_value"}
    return with_columns(
        rates_df.join(samples_df, signal_keys, "left"),
        check_no=f"unix_date({TRIP_DATE})",
        check_name=f"'{CHECK_NAME}'",
        success="FALSE",
        note=fill_template(_NOTE, **note_fields, threshold="threshold"),
        sample_keys="coalesce(samples.key, array())",
        sample_bad_rows="coalesce(samples.json, array())",
    ).drop("samples")

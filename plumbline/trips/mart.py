"""Build the daily trip mart from pre-aggregated summaries that can be merged across batches.

``summarize`` aggregates raw trips by (date, fare) and by (date, distance) in a single scan.
Summaries are additive and preserve exact percentiles, so late-arriving rows never require
rescanning a day's trips. The shuffle key includes the value as well as the date, which avoids
skew by spreading a high-volume day across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions.numbers import (
    MEASURE_PLACES,
    RATIO_PLACES,
    round_half_up,
    share,
)
from plumbline.functions.sql import named_columns
from plumbline.operators.frames import with_columns
from plumbline.operators.percentiles import (
    aggregate_with_percentiles,
    approx_percentile_expr,
)
from plumbline.operators.staging import build_cast_exprs
from plumbline.records import Schema
from plumbline.session import cut_lineage
from plumbline.trips.schema import (
    RAW_PICKUP_DATE,
    STAGED_PICKUP_DATE,
    STAGING,
    TRIP_DATE,
)

PERCENTILE = 0.95

RAW_COUNTS = ("raw_rows", "null_fares", "null_distances")

_SUMS: Schema = {
    **dict.fromkeys(RAW_COUNTS, "bigint"),
    "trips": "bigint",
    "passengers": "bigint",
    "tipped_trips": "bigint",
    "billed_trips": "bigint",
    "revenue": "double",
}

SUMMARY: Schema = {
    TRIP_DATE: "date",
    "by_fare": "boolean",
    "fare_amount": "double",
    "trip_distance": "double",
    **_SUMS,
}

MART: Schema = {
    TRIP_DATE: "date",
    "total_trips": "bigint",
    "avg_fare": "double",
    "p95_fare": "double",
    "avg_distance": "double",
    "p95_distance": "double",
    "avg_passengers": "double",
    "total_revenue": "double",
    "avg_total_amount": "double",
    "tip_rate": "double",
    "null_fare_pct": "double",
    "null_distance_pct": "double",
}

_RATIO_COLUMNS = ("tip_rate", "null_fare_pct", "null_distance_pct")


def build_mart(raw: DataFrame, keep_empty_days: bool = False) -> DataFrame:
    """Build one row per pickup date with staged trips, or any raw rows if ``keep_empty_days``."""
    return build_mart_from_summary(cut_lineage(summarize(raw)), keep_empty_days)


def summarize(raw: DataFrame) -> DataFrame:
    """Aggregate raw rows that have a pickup date twice: by fare (``by_fare``) and by distance.

    Rows rejected by staging are grouped under a null fare and a null distance.
    """
    cast_exprs = build_cast_exprs(raw, STAGING.fields)
    measure_cols = (
        "fare_amount",
        "trip_distance",
        "passenger_count",
        "tip_amount",
        "total_amount",
    )
    dated_df = with_columns(
        raw.filter("tpep_pickup_datetime IS NOT NULL"), is_staged=STAGING.keeps
    )
    trips_df = dated_df.selectExpr(
        f"{RAW_PICKUP_DATE} AS {TRIP_DATE}",
        "is_staged",
        "fare_amount IS NULL AS null_fare",
        "trip_distance IS NULL AS null_distance",
        *(
            f"if(is_staged, {cast_exprs[name]}, NULL) AS {name}"
            for name in measure_cols
        ),
    )
    agg_exprs = named_columns(
        by_fare="grouping(fare_amount) = 0",
        raw_rows="count(*)",
        null_fares="count_if(null_fare)",
        null_distances="count_if(null_distance)",
        trips="count_if(is_staged)",
        passengers="sum(passenger_count)",
        tipped_trips="count_if(tip_amount > 0)",
        billed_trips="count(total_amount)",
        revenue="sum(total_amount)",
    )
    grouping_sets = [[TRIP_DATE, "fare_amount"], [TRIP_DATE, "trip_distance"]]
    grouped = trips_df.groupingSets(
        grouping_sets, TRIP_DATE, "fare_amount", "trip_distance"
    )
    return grouped.agg(*agg_exprs).selectExpr(*SUMMARY)


def add_up(summaries_df: DataFrame) -> DataFrame:
    """Merge summaries, sorting each partition by date so that date filters can skip data."""
    sum_exprs = named_columns(**{name: f"sum({name})" for name in _SUMS})
    group_keys = [name for name in SUMMARY if name not in _SUMS]
    return (
        summaries_df.groupBy(*group_keys)
        .agg(*sum_exprs)
        .sortWithinPartitions(TRIP_DATE)
    )


def build_mart_from_summary(
    summary_df: DataFrame, keep_empty_days: bool = False
) -> DataFrame:
    """Build the mart from a materialized summary, or from a union of several."""
    metrics_df = round_figures(compute_daily_metrics(summary_df))
    return metrics_df if keep_empty_days else metrics_df.filter("total_trips > 0")


def compute_daily_metrics(summary_df: DataFrame) -> DataFrame:
    """Compute the unrounded mart metrics for each date in a materialized summary."""
    sum_exprs = {name: f"sum(if(by_fare, {name}, NULL))" for name in _SUMS}
    daily_df = aggregate_with_percentiles(
        summary_df,
        by=TRIP_DATE,
        weight="trips",
        fraction=PERCENTILE,
        percentiles={"p95_fare": "fare_amount", "p95_distance": "trip_distance"},
        aggregates={
            "fares": "sum(fare_amount * trips)",
            "distances": "sum(trip_distance * trips)",
            **sum_exprs,
        },
    )
    return daily_df.selectExpr(
        TRIP_DATE,
        "trips AS total_trips",
        "try_divide(fares, trips) AS avg_fare",
        "p95_fare",
        "try_divide(distances, trips) AS avg_distance",
        "p95_distance",
        "try_divide(passengers, trips) AS avg_passengers",
        "revenue AS total_revenue",
        "try_divide(revenue, billed_trips) AS avg_total_amount",
        f"{share('tipped_trips', 'trips')} AS tip_rate",
        f"{share('null_fares', 'raw_rows')} AS null_fare_pct",
        f"{share('null_distances', 'raw_rows')} AS null_distance_pct",
    )


def compute_daily_means(staged_df: DataFrame) -> DataFrame:
    """Compute the unrounded metrics that need no percentiles or raw rows, in one aggregation."""
    return staged_df.groupBy(*named_columns(trip_date=STAGED_PICKUP_DATE)).agg(
        *named_columns(
            total_trips="count(*)",
            avg_fare="avg(fare_amount)",
            avg_distance="avg(trip_distance)",
            avg_passengers="avg(passenger_count)",
            total_revenue="sum(total_amount)",
            avg_total_amount="avg(total_amount)",
            tip_rate="count_if(tip_amount > 0) / count(*)",
        )
    )


def estimate_daily_percentiles(staged_df: DataFrame) -> DataFrame:
    """Estimate daily 95th percentiles with sketches whose size is independent of cardinality."""
    return staged_df.groupBy(*named_columns(trip_date=STAGED_PICKUP_DATE)).agg(
        *named_columns(
            total_trips="count(*)",
            p95_fare=approx_percentile_expr("fare_amount", PERCENTILE),
            p95_distance=approx_percentile_expr("trip_distance", PERCENTILE),
        )
    )


def round_figures(metrics_df: DataFrame) -> DataFrame:
    """Round daily metrics to mart precision: four decimal places for ratios, two for measures."""

    def build_round_expr(name: str, dtype: str) -> str:
        places = RATIO_PLACES if name in _RATIO_COLUMNS else MEASURE_PLACES
        return f"{round_half_up(name, places)} AS {name}" if dtype == "double" else name

    return metrics_df.selectExpr(
        *(build_round_expr(name, dtype) for name, dtype in metrics_df.dtypes)
    )


def reconcile_layers(raw: DataFrame) -> DataFrame:
    """Reconcile raw and staged row counts by pickup date, including dates absent from the mart."""
    count_exprs = named_columns(
        raw_rows="count(*)",
        staged_rows=f"count_if({STAGING.keeps})",
        null_fares="count_if(fare_amount IS NULL)",
        null_distances="count_if(trip_distance IS NULL)",
    )
    daily_df = raw.groupBy(*named_columns(trip_date=RAW_PICKUP_DATE)).agg(*count_exprs)
    return daily_df.selectExpr(
        TRIP_DATE,
        "raw_rows",
        "staged_rows",
        "raw_rows - staged_rows AS rejected_rows",
        "null_fares",
        "null_distances",
        "rejected_rows / raw_rows AS reject_rate",
        "staged_rows > 0 AS in_mart",
    )

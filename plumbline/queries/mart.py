"""Queries for the daily trip mart, its metrics and its data quality signals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.numbers import share
from plumbline.functions.sql import literal, named_columns
from plumbline.operators.signals import compute_signal_alerts
from plumbline.plans.incremental_mart import IncrementalMart
from plumbline.plans.layers import publish_layers
from plumbline.plans.quarantine import TripStore
from plumbline.queries.inputs import RUN, load_source_trips, raw_trips, staged_trips
from plumbline.session import cut_lineage, new_shared_path
from plumbline.trips import TRIPS
from plumbline.trips.checks import SIGNAL_THRESHOLDS, SPIKE_SIGNALS
from plumbline.trips.mart import (
    build_mart,
    compute_daily_metrics,
    compute_daily_means,
    estimate_daily_percentiles,
    reconcile_layers,
    round_figures,
    summarize,
)
from plumbline.trips.schema import TRIP_DATE

SECOND_BATCH_START = datetime(2024, 1, 25)
FLAT_FARE_FIX = "if(fare_amount IS NULL AND ratecodeid = 2, 52D, fare_amount)"


def daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart; return volume, fares, percentiles, tips and raw null rates in date order."""
    layers = publish_layers(
        raw_trips(spark, data_dir), TRIPS, RUN, new_shared_path(spark, "mart")
    )
    return layers.mart.orderBy(TRIP_DATE)


def daily_mart_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge trips into the mart in two batches, the second with dropoffs from 25 January onward."""
    trips = load_source_trips(spark, data_dir)
    is_second_batch = f"tpep_dropoff_datetime >= {literal(SECOND_BATCH_START)}"
    mart = IncrementalMart(spark, new_shared_path(spark, "merged-mart"))
    for batch_id, predicate in (
        (1, f"({is_second_batch}) IS NOT TRUE"),
        (2, is_second_batch),
    ):
        mart.merge(mart.land(trips.filter(predicate), batch_id), batch_id)
    return mart.read().join(mart.merge_actions(2), TRIP_DATE)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null fares on quarantined flat-fare trips, replay them and return the updated mart."""
    store = TripStore(spark, new_shared_path(spark, "trip-store"))
    store.load(load_source_trips(spark, data_dir), RUN)
    store.replay("fare_amount", FLAT_FARE_FIX, RUN)
    return store.mart.read().join(store.daily_movements(), TRIP_DATE)


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged trip count, unrounded means and revenue per pickup date."""
    return compute_daily_means(staged_trips(spark, data_dir)).drop("tip_rate")


def daily_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact, unrounded 95th percentiles of fare and distance per pickup date."""
    metrics_df = _compute_daily_metrics(spark, data_dir).filter("total_trips > 0")
    return metrics_df.select(TRIP_DATE, "p95_fare", "p95_distance")


def daily_p95_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 95th percentiles per pickup date in a single pass with bounded memory."""
    return estimate_daily_percentiles(staged_trips(spark, data_dir))


def daily_tip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded fraction of staged trips with a tip per pickup date."""
    return compute_daily_means(staged_trips(spark, data_dir)).select(
        TRIP_DATE, "total_trips", "tip_rate"
    )


def daily_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, null fares and null distances per pickup date."""
    reconciliation_df = layer_reconciliation(spark, data_dir)
    return reconciliation_df.select(
        TRIP_DATE, "raw_rows", "null_fares", "null_distances"
    )


def null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily raw null rates for fare and distance, including dates absent from the mart."""
    null_counts_df = daily_null_counts(spark, data_dir).filter(
        f"{TRIP_DATE} IS NOT NULL"
    )
    rates = named_columns(
        null_fare_pct=share("null_fares", "raw_rows"),
        null_distance_pct=share("null_distances", "raw_rows"),
    )
    return round_figures(null_counts_df.select(TRIP_DATE, *rates))


def round_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each pickup date's metrics as published: means to two decimals and rates to four."""
    return round_figures(_compute_daily_metrics(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw, staged and rejected row counts per pickup date."""
    return reconcile_layers(load_source_trips(spark, data_dir))


def mart_signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates where a raw null rate exceeds its threshold or a percentile spikes."""
    mart = build_mart(load_source_trips(spark, data_dir))
    return compute_signal_alerts(mart, TRIP_DATE, SIGNAL_THRESHOLDS, SPIKE_SIGNALS)


def _compute_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_metrics(
        cut_lineage(summarize(load_source_trips(spark, data_dir)))
    )

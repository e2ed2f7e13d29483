"""Build, publish and run assertions on a feed's staging and mart layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plumbline.feed import Feed
from plumbline.operators.assertions import evaluate_assertions
from plumbline.operators.frames import union_all
from plumbline.operators.staging import stage, stamp
from plumbline.records import Run
from plumbline.sources.tables import publish_table, publish_view

RAW = "raw"
STAGED = "staged"
MART = "mart"


@dataclass(frozen=True)
class Layers:
    """The staged and mart DataFrames of a feed."""

    staged: DataFrame
    mart: DataFrame


def build_layers(raw_df: DataFrame, feed: Feed, run: Run) -> Layers:
    """Build both layers from raw rows with load metadata, adding the run timestamp to each."""
    staged_df = stage(raw_df, feed.staging, run.clock)
    return Layers(staged_df, stamp(feed.build_mart(raw_df), "updated_at", run.clock))


def publish_layers(raw_df: DataFrame, feed: Feed, run: Run, mart_path: str) -> Layers:
    """Rebuild and register the mart table and the staged view. On error, neither is registered."""
    layers = build_layers(raw_df, feed, run)
    mart_df = publish_table(layers.mart, feed.mart_table, mart_path)
    return Layers(publish_view(layers.staged, feed.staged_view), mart_df)


def unpublish_layers(spark: SparkSession, feed: Feed) -> None:
    """Drop both temp views so that readers cannot query stale data from an earlier run."""
    for view_name in (feed.staged_view, feed.mart_table):
        spark.catalog.dropTempView(view_name)


def assert_layers(layers: Layers, feed: Feed) -> DataFrame:
    """Evaluate the feed's assertions on both layers and label the results with ``table_name``."""
    results = {
        STAGED: evaluate_assertions(layers.staged, feed.staged_assertions),
        MART: evaluate_assertions(layers.mart, feed.mart_assertions),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in results.items()
    )

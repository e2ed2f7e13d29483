"""Tests for physical plans: file scans, predicate pushdown, shuffles and Python UDFs."""

from datetime import date

import pytest

from plumbline.operators import joins
from plumbline.queries import (
    assertions,
    context,
    diagnosis,
    expectations,
    loading,
    mart,
    reports,
    stores,
)
from plumbline.queries.inputs import (
    load_source_trips,
    load_model_catalogue,
    load_reported_failures,
)
from plumbline.sources.stores import IncidentTable
from plumbline.trips.mart import summarize
from tests.support import at, incidents, plan_of, rows


@pytest.fixture(autouse=True)
def _unabridged_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "2000")


def test_staging_pushes_down_filters_without_shuffle(spark, small_tables):
    plan = plan_of(loading.stage_trips(spark, small_tables))
    assert (
        "GreaterThan(fare_amount,0.0)" in plan and "IsNotNull(passenger_count)" in plan
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        expectations.run_suite,
        expectations.run_stored_suites,
        expectations.expect_between,
        assertions.run_assertions,
        assertions.assert_not_null,
        mart.daily_metrics,
        lambda spark, data_dir: summarize(load_source_trips(spark, data_dir)),
    ],
)
def test_trips_are_scanned_once_with_column_pruning(spark, small_tables, query):
    plan = plan_of(query(spark, small_tables))
    assert plan.count("FileScan") == 1
    assert "improvement_surcharge" not in plan


@pytest.mark.parametrize(
    "query",
    [
        context.render_prompt,
        context.sanitize_samples,
        context.failure_history,
        diagnosis.validate_diagnosis,
        reports.incident_dense_grid,
        reports.incident_sort,
        stores.incident_store_reconcile,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, small_tables, query
):
    plan = plan_of(query(spark, small_tables))
    for operator in (
        "EvalPython",
        "InPandas",
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
    ):
        assert operator not in plan


def test_incident_date_range_read_uses_partition_pruning(spark, tmp_path):
    table = IncidentTable(spark, f"{tmp_path}/table")
    timestamps = (
        "2023-11-30T12:00",
        "2023-12-29T23:59",
        "2023-12-30T00:00",
        "2024-01-02T23:59",
    )
    table.append(incidents(spark, *({"created_at": at(ts)} for ts in timestamps)))
    recent_df = table.read_dates(date(2023, 12, 30), date(2024, 1, 2))
    assert "PartitionFilters: [isnotnull(created_month" in plan_of(recent_df)
    assert rows(recent_df, "incident_id") == [("i3",), ("i4",)]


@pytest.mark.parametrize(
    "query", [mart.daily_metrics, mart.daily_tip_rate, mart.null_rate]
)
def test_simple_daily_metrics_use_single_aggregation(spark, small_tables, query):
    plan = plan_of(query(spark, small_tables))
    assert (
        plan.count("Exchange") == 1
        and "Expand" not in plan
        and "ExistingRDD" not in plan
    )


def test_custom_sql_checks_count_each_table_once(spark, small_tables):
    columns_by_table = assertions.POSITIVE_COLUMNS
    scan_count = plan_of(assertions.custom_sql_check(spark, small_tables)).count(
        "FileScan"
    )
    assert scan_count == len(columns_by_table) + sum(
        map(len, columns_by_table.values())
    )


def test_owner_lookup_does_not_shuffle_on_ngram_or_model(
    spark, small_tables, like_a_cluster, monkeypatch
):
    plans = []
    original_cut_lineage = joins.cut_lineage
    monkeypatch.setattr(
        joins,
        "cut_lineage",
        lambda df: plans.append(plan_of(df)) or original_cut_lineage(df),
    )
    load_model_catalogue(spark, small_tables).owners(
        load_reported_failures(spark, small_tables)
    )
    assert "hashpartitioning(column_name" in plans[-1]
    assert not any(
        f"hashpartitioning({key}" in plans[-1] for key in ("gram", "model_name", "_key")
    )

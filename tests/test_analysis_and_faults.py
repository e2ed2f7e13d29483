"""Tests for estimates, trained models and fault injection, using exact results and holdout data."""

import math
import statistics

import pandas as pd
import pytest

from plumbline.operators import percentiles
from plumbline.operators.bounds import propose_bounds
from plumbline.operators.imputation import fit_linear_models, with_estimates
from plumbline.operators.profiling import estimate_distinct_ratios, profile_columns
from plumbline.operators.severity import train_severity_model
from plumbline.operators.signals import compute_daily_drift
from plumbline.plans.fault_drill import add_crowded_trip
from plumbline.queries import analysis, analysis_sql, faults, inputs_sql
from plumbline.records import SEVERITIES
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    collect_by_key,
    connect,
    create_df,
    incidents,
    rows,
    trips,
)


def trim_outliers_iteratively(values):
    remaining, iterations = [v for v in values if v is not None and math.isfinite(v)], 0
    total = len(remaining)
    while True:
        mean, margin = statistics.fmean(remaining), 3 * statistics.pstdev(remaining)
        inliers = [
            value for value in remaining if abs(value - mean) <= margin + 0.000001
        ]
        if len(inliers) == len(remaining):
            return total, len(remaining), iterations, mean - margin, mean + margin
        remaining, iterations = inliers, iterations + 1


def test_profile_distinguishes_null_nan_and_empty_strings(spark):
    values = [(NAN, ""), (None, " "), (0.0, None), (-0.0, "")]
    df = create_df(spark, "`a.b` double, t string", values)
    assert rows(profile_columns(df, df.columns)) == [
        ("a.b", 4, 1, 1, 1, 0.0, 0.0),
        ("t", 4, 1, 0, 2, None, None),
    ]
    estimates_df = estimate_distinct_ratios(df, df.columns, 0.3)
    assert rows(estimates_df) == [("a.b", 4, 1, 0.25, False), ("t", 4, 2, 0.5, True)]
    assert rows(profile_columns(df.limit(0), ["t"])) == [("t", 0, 0, 0, 0, None, None)]


def test_distinct_estimates_are_accurate_and_independent_of_partitioning(
    spark, large_tables
):
    profile = connect(large_tables).execute(analysis_sql.COLUMN_PROFILE).fetchall()
    ratios_df = analysis.unique_proportion_approx(spark, large_tables)
    estimates = collect_by_key(ratios_df, "column_name", "distinct_estimate")
    assert estimates == {
        row[0]: pytest.approx(row[4], rel=0.05, abs=2) for row in profile
    }
    column_name = "tpep_pickup_datetime"
    repartitioned_df = spark.read.parquet(
        f"{large_tables}/taxi_trips.parquet"
    ).repartition(5)
    recomputed_df = estimate_distinct_ratios(repartitioned_df, [column_name], 0)
    assert rows(recomputed_df, "distinct_estimate") == [(estimates[column_name],)]


@pytest.mark.parametrize("values_per_task", [percentiles.VALUES_PER_TASK, 5])
def test_bounds_converge_within_and_across_tasks(spark, monkeypatch, values_per_task):
    monkeypatch.setattr(percentiles, "VALUES_PER_TASK", values_per_task)
    groups = {
        "wild": [*[9.0, 10.0, 11.0, 12.5] * 10, 80.0, 1e12, NAN, INF, None],
        "calm": list(map(float, range(9))),
        "lone": [4.0],
    }
    df = create_df(
        spark, "g string, v double", [(g, v) for g in groups for v in groups[g]]
    )
    expected = [
        (group, *trim_outliers_iteratively(values)) for group, values in groups.items()
    ]
    assert_same_rows(rows(propose_bounds(df, "g", "v")), expected)


def test_fare_bounds_match_per_zone_outlier_trimming(spark, medium_tables):
    fares_sql = f"""SELECT pickup_location_id, list(fare_amount) FROM {inputs_sql.STAGED}
        WHERE pickup_location_id IS NOT NULL GROUP BY 1"""
    expected = []
    for zone, values in connect(medium_tables).execute(fares_sql).fetchall():
        *counts, lower, upper = trim_outliers_iteratively(values)
        expected.append((zone, *counts, max(lower, 0.0), upper))
    assert_same_rows(rows(analysis.fare_bounds_by_zone(spark, medium_tables)), expected)


def test_linear_models_are_robust_to_outliers_and_handle_unseen_categories(spark):
    schema = "code double, miles double, fare double"
    metered = [(None, miles / 2, 3 + miles) for miles in range(1, 60)]
    flat_rate = [(2.0, 17.0, 70.0)] * 20
    outliers = [(None, 2.0, 700.0), (None, 450.0, 9.0), (2.0, 17.0, 0.01)]
    unlabeled_rows = [(1, None, 10), (2, 2, 5), (3, 8, 1)]
    features_df = create_df(spark, "id int, code double, miles double", unlabeled_rows)

    def fit_and_predict(training_rows):
        models = fit_linear_models(
            create_df(spark, schema, training_rows), "code", "miles", "fare"
        )
        return collect_by_key(
            with_estimates(features_df, models, "code", "miles", "id"), "id", "estimate"
        )

    estimates = fit_and_predict(metered + flat_rate + outliers)
    assert [estimates[1], estimates[2]] == pytest.approx([23, 70], abs=0.05)
    assert 0 < estimates[3] < INF
    assert fit_and_predict(flat_rate[:1]) == pytest.approx({1: 70, 2: 70, 3: 70})
    assert fit_and_predict([]) == {1: None, 2: None, 3: None}


def test_shrinkage_toward_pooled_model_decreases_smoothly_with_category_size(spark):
    training_rows = [(0, 2.0, 10.0)] * 500 + [
        (n, 2.0, 70.0) for n in range(1, 13) for _ in range(n)
    ]
    df = create_df(spark, "code int, miles double, fare double", training_rows)
    features_df = df.drop("fare").distinct()
    estimates_df = with_estimates(
        features_df, fit_linear_models(df, *df.columns), "code", "miles", "code"
    )
    increments = (
        pd.Series(collect_by_key(estimates_df, "code", "estimate")).diff().dropna()
    )
    assert (
        increments.is_monotonic_decreasing
        and increments.min() > 0
        and increments.sum() > 58
    )


def test_drift_on_low_volume_day_must_exceed_sampling_noise(spark):
    def get_drift_flags(*values):
        input_rows = [*[(1, 5.0), (1, 20.0)] * 200, *((2, value) for value in values)]
        df = create_df(spark, "n int, v double", input_rows).selectExpr(
            "date_from_unix_date(n) AS d", "v"
        )
        return list(
            collect_by_key(compute_daily_drift(df, "d", ["v"]), "d", "drifted").values()
        )

    assert get_drift_flags(*[900.0] * 12) == [None, True]
    assert get_drift_flags(5.0, 5.0, 5.0, 20.0) == [None, False]
    assert get_drift_flags(*[5.0, 5.0, 5.0, 20.0] * 100) == [None, True]


def test_estimated_fares_beat_median_baseline_on_holdout(spark, medium_tables):
    estimates_pdf = analysis.estimate_missing_fares(spark, medium_tables).toPandas()
    holdout_pdf = estimates_pdf[estimates_pdf.row_role == "holdout"]
    median_abs_error = (
        (holdout_pdf.fare_amount - holdout_pdf.estimated_fare).abs().median()
    )
    training_median_sql = """SELECT median(fare_amount) FROM taxi_trips
        WHERE trip_distance > 0 AND trip_distance <= 500 AND fare_amount > 0 AND fare_amount <= 1000
          AND tpep_pickup_datetime < '2024-01-25'"""
    (baseline,) = connect(medium_tables).execute(training_median_sql).fetchone()
    assert median_abs_error <= (holdout_pdf.fare_amount - baseline).abs().median() / 2
    assert estimates_pdf.estimated_fare.between(0, INF, inclusive="neither").all()
    assert (
        estimates_pdf.fare_amount.isna() == (estimates_pdf.row_role == "missing")
    ).all()


def test_predicted_severities_beat_majority_class_baseline_on_holdout(
    spark, medium_tables
):
    predictions_pdf = analysis.predict_severity(spark, medium_tables).toPandas()
    labeled_pdf = predictions_pdf[predictions_pdf.severity.isin(SEVERITIES)]
    training_mode_sql = f"""SELECT mode(severity) FROM incidents
        WHERE severity IN {SEVERITIES} AND created_at < '2024-01-16 00:00:00+00'"""
    (baseline,) = connect(medium_tables).execute(training_mode_sql).fetchone()
    baseline_accuracy = (labeled_pdf.severity == baseline).mean()
    assert (
        labeled_pdf.severity == labeled_pdf.predicted_severity
    ).mean() >= baseline_accuracy + 0.10
    assert predictions_pdf.predicted_severity.isin(SEVERITIES).all()


def test_severity_model_handles_minimal_training_data_and_edge_case_inputs(spark):
    null_features = dict.fromkeys(["check_name", "check_type", "column_name"])
    edge_cases_df = incidents(
        spark,
        *({**null_features, "failure_rate": rate} for rate in (None, NAN, -1.0, INF)),
    )

    def fit_and_predict(*training_overrides):
        model = train_severity_model(incidents(spark, *training_overrides))
        return {
            label
            for (label,) in rows(model.predict(edge_cases_df), "predicted_severity")
        }

    assert fit_and_predict({"severity": "unheard of"}) == {"warning"}
    assert fit_and_predict({"severity": "info"}) == {"info"}
    info_incident = {"severity": "info", "failure_rate": 0.0}
    critical_incident = {"severity": "critical"}
    assert fit_and_predict(info_incident, critical_incident) == {"info", "critical"}


@pytest.mark.parametrize(
    ("inject", "share", "fare"),
    [(faults.inject_nulls, 0.15, NAN), (faults.inject_outliers, 0.05, 9999)],
)
def test_fault_injection_changes_only_fares_in_expected_fraction_of_rows(
    spark, medium_tables, inject, share, fare
):
    source_pdf = pd.read_parquet(f"{medium_tables}/taxi_trips.parquet").set_index(
        "trip_id"
    )
    corrupted_pdf = (
        inject(spark, medium_tables)
        .toArrow()
        .to_pandas()
        .set_index("trip_id")
        .sort_index()
    )
    injected_mask = corrupted_pdf.pop("injected")
    source_pdf.loc[injected_mask, "fare_amount"] = fare
    pd.testing.assert_frame_equal(corrupted_pdf, source_pdf.sort_index())
    for _, daily_mask in injected_mask.groupby(source_pdf.tpep_pickup_datetime.dt.date):
        stddev = math.sqrt(share * (1 - share) * len(daily_mask))
        assert abs(daily_mask.sum() - share * len(daily_mask)) <= 5 * stddev + 3


def test_no_trip_is_injected_when_staging_rejects_all_rows(spark):
    assert rows(add_crowded_trip(trips(spark, {"fare_amount": 0})), "injected") == [
        (False,)
    ]


def test_every_fault_drill_triggers_its_check(spark, medium_tables):
    drills = {
        name: metrics
        for name, *metrics in rows(faults.fault_drill(spark, medium_tables))
    }
    assert all(triggered for *_, triggered in drills.values())
    total_before, bad_before, total_after, bad_after, _ = drills["rows"]
    assert (total_after, bad_after) == (total_before + 1, bad_before + 1)
    for name, fraction in (("nulls", 0.15), ("outliers", 0.05)):
        total_before, bad_before, _, bad_after, _ = drills[name]
        assert abs(
            bad_after - bad_before - fraction * (total_before - bad_before)
        ) <= 5 * math.sqrt(fraction * total_before)

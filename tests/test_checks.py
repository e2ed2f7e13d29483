"""Tests for expectations and assertions: boundary values, invalid suites, samples and reports."""

import json
import math

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.operators import assertions
from plumbline.operators.expectations import (
    evaluate_suites,
    range_breakdown,
    summarize_results,
)
from plumbline.operators.samples import get_first_bad_rows
from plumbline.operators.suites import (
    BETWEEN,
    BUILT_IN_TYPES,
    DISTINCT_SHARE,
    NOT_NULL,
    ROW_COUNT,
    Metric,
    Rule,
    Suite,
    SuiteError,
    merge_expectation_types,
)
from plumbline.plans.validation import backfill_suite, validate_table
from plumbline.queries import expectations, expectations_sql, inputs_sql
from plumbline.sources.suites import read_stored_suites
from plumbline.trips.checks import STAGED_SUITE_FILE
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    connect,
    create_df,
    collect_records,
    rows,
)


def column(spark, *values):
    return create_df(spark, "id int, v double", enumerate(values))


def get_check_results(df, *entries, **options):
    results_df = evaluate_suites(df, Suite.of("suite", *entries), **options)
    result_rows = rows(
        results_df, "check_no", "outcome", "failure_rate", "observed_value"
    )
    return [row[1:] for row in result_rows]


def evaluate_with_pandas(pdf, expectation_type, arguments):
    """Evaluate a single expectation with a naive pandas reference implementation."""
    if expectation_type not in BUILT_IN_TYPES:
        return "skipped", None, None
    lower, upper, mostly = (
        arguments.get(name) for name in ("min_value", "max_value", "mostly")
    )
    values = pdf.get(arguments.get("column"))
    if any(isinstance(threshold, str) for threshold in (lower, upper, mostly)):
        return "error", None, None
    if expectation_type != ROW_COUNT and (
        values is None or expectation_type == BETWEEN and values.dtype.kind not in "if"
    ):
        return "error", None, None
    lower, upper = -math.inf if lower is None else lower, (
        math.inf if upper is None else upper
    )
    if expectation_type in (NOT_NULL, BETWEEN):
        failure_rate = observed = (
            values.isna()
            if expectation_type == NOT_NULL
            else ~values.between(lower, upper)
        ).mean()
        passed = failure_rate <= 1 - (1 if mostly is None else mostly)
    else:
        observed = (
            len(pdf) if expectation_type == ROW_COUNT else values.nunique() / len(pdf)
        )
        passed = lower <= observed <= upper
        failure_rate = (
            0 if passed else 1 if expectation_type == ROW_COUNT else 1 - observed
        )
    rounded_metrics = (
        math.floor(metric * 1e6 + 0.5005) / 1e6 for metric in (failure_rate, observed)
    )
    return "passed" if passed else "failed", *rounded_metrics


@pytest.fixture
def five(spark):
    return column(spark, 1, 1, 6, 7, None)


def test_built_in_expectation_types_at_boundary_values(five):
    cases = [
        (NOT_NULL, {"column": "v", "mostly": 0.75}, ("passed", 0.2, 0.2)),
        (
            BETWEEN,
            {"column": "v", "min_value": 1, "max_value": 6},
            ("failed", 0.4, 0.4),
        ),
        (BETWEEN, {"column": "v", "max_value": None}, ("failed", 0.2, 0.2)),
        (
            BETWEEN,
            {"column": "v", "min_value": 9, "max_value": 2, "mostly": 0},
            ("passed", 1, 1),
        ),
        (ROW_COUNT, {"min_value": 5, "max_value": 5}, ("passed", 0, 5)),
        (ROW_COUNT, {"min_value": 6}, ("failed", 1, 5)),
        (ROW_COUNT, {"max_value": 4}, ("failed", 1, 5)),
        (ROW_COUNT, {"max_value": 10**400}, ("passed", 0, 5)),
        (DISTINCT_SHARE, {"column": "v", "min_value": 0.6}, ("passed", 0, 0.6)),
        (DISTINCT_SHARE, {"column": "v", "min_value": 0.7}, ("failed", 0.4, 0.6)),
    ]
    assert get_check_results(five, *(case[:2] for case in cases)) == [
        case[2] for case in cases
    ]


def test_tolerances_are_compared_in_double_precision(spark):
    one_in_twenty_df = column(spark, *[1] * 19, NAN)
    assert (
        get_check_results(
            one_in_twenty_df, (NOT_NULL, {"column": "v", "mostly": 0.95})
        )[0][0]
        == "passed"
    )
    one_in_ten_df = column(spark, *[1] * 9, NAN)
    assert (
        get_check_results(one_in_ten_df, (NOT_NULL, {"column": "v", "mostly": 0.9}))[0][
            0
        ]
        == "failed"
    )


def test_empty_table_fails_row_level_checks_with_null_failure_rate(spark):
    entries = [
        (expectation_type, {"column": "v"})
        for expectation_type in (NOT_NULL, BETWEEN, ROW_COUNT, DISTINCT_SHARE)
    ]
    expected = [("failed", None, None)] * 2 + [("passed", 0, 0)] * 2
    assert get_check_results(column(spark), *entries) == expected


def test_empty_suite_has_no_results(five):
    assert get_check_results(five) == []


def test_invalid_expectations_are_reported_and_fail_the_suite(five):
    entries = [
        ("expect_a_miracle", {}),
        (NOT_NULL, {"column": "V"}),
        (NOT_NULL, {"column": "v; --"}),
        (NOT_NULL, {"column": ["v"]}),
        (NOT_NULL, {}),
        (NOT_NULL, {"column": "v", "mostly": True}),
        (BETWEEN, {"column": "v", "min_value": "1"}),
        (BETWEEN, {"column": "text"}),
        (ROW_COUNT, {}),
    ]
    df = five.selectExpr("*", "'a' AS text")
    expected = [("skipped", None, None), *[("error", None, None)] * 7, ("passed", 0, 5)]
    assert get_check_results(df, *entries) == expected
    summary_df = summarize_results(
        evaluate_suites(df, Suite.of("s", *entries)), "run", "t"
    )
    assert rows(summary_df) == [("run", "t", False, 1, 1, 0, 8, "")]


@given(
    st.lists(
        st.sampled_from([None, NAN, -1.0, 0.0, 2.5, 3.0, 9.0]), min_size=5, max_size=40
    )
)
def test_shared_scan_matches_pandas_reference(spark, values):
    arguments = {"column": "v", "min_value": 0.2, "max_value": 3, "mostly": 0.5}
    entries = [(expectation_type, arguments) for expectation_type in BUILT_IN_TYPES]
    pdf = pd.DataFrame({"v": values}, dtype=float)
    expected = [evaluate_with_pandas(pdf, *entry) for entry in entries]
    assert (
        get_check_results(column(spark, *values).repartition(3), *entries) == expected
    )


def test_stored_suites_match_pandas_reference(spark, medium_tables):
    trips_pdf = pd.read_parquet(f"{medium_tables}/taxi_trips.parquet")
    stored = read_stored_suites(
        spark.read.parquet(f"{medium_tables}/expectation_suites.parquet")
    )
    expected = [
        (suite.name, entry.number, entry.type, entry.column_name)
        + evaluate_with_pandas(trips_pdf, entry.type, entry.arguments)
        for suite in stored.suites
        for entry in suite.expectations
    ]
    assert_same_rows(
        rows(expectations.run_stored_suites(spark, medium_tables)), expected
    )


def test_unparseable_suites_are_reported_and_malformed_entries_preserved(spark):
    # Synthetic documents that are truncated, have the wrong structure, or are not strict JSON.
    documents = {
        "cut": '{"expectations": [',
        "list": "[]",
        "nan": '{"expectations": [NaN]}',
        "odd": '{"expectations": [7, {"expectation_type": "x", "kwargs": {"column": 5}}]}',
    }
    suites_df = create_df(
        spark, "suite_name string, suite_json string", documents.items()
    )
    (suite,), unparseable = read_stored_suites(suites_df)
    assert sorted(unparseable) == ["cut", "list", "nan"]
    assert [(e.type, e.column_name) for e in suite.expectations] == [
        (None, "table"),
        ("x", "5"),
    ]
    with pytest.raises(SuiteError):
        Suite.from_json("cut", documents["cut"])


def test_unpaired_surrogate_in_suite_produces_one_error_row(five):
    entries = [
        {"expectation_type": NOT_NULL, "kwargs": {"column": c}}
        for c in ("\ud800", "id")
    ]
    results_df = evaluate_suites(
        five, Suite.from_json("s", json.dumps({"expectations": entries}))
    )
    assert rows(results_df, "column_name", "outcome") == [
        ("?", "error"),
        ("id", "passed"),
    ]


def test_custom_expectation_types_run_alongside_built_in_types(five):
    types = merge_expectation_types(
        is_odd=lambda args: Rule(
            Metric.BAD_ROWS, f"{args.column} % 2 = 0", args.mostly
        ),
        typo=lambda args: Rule(Metric.BAD_ROWS, "no_such_column > 0", args.mostly),
    )
    entries = [("is_odd", {"column": "v"}), ("typo", {}), (ROW_COUNT, {})]
    expected = [("failed", 0.2, 0.2), ("error", None, None), ("passed", 0, 5)]
    assert get_check_results(five, *entries, types=types) == expected
    assert "is_odd" not in BUILT_IN_TYPES
    with pytest.raises(ValueError, match=NOT_NULL):
        merge_expectation_types(**{NOT_NULL: types["is_odd"]})


def test_range_breakdown_counts_nan_as_missing_not_above_max(spark):
    suite = Suite.of("s", (BETWEEN, {"column": "v", "min_value": 1, "max_value": 6}))
    breakdown_df = range_breakdown(column(spark, NAN, None, 0, 7, 1), suite)
    assert rows(breakdown_df) == [("v", 2, 1, 1, 5, 4, 0.8, False)]


def test_assertions_handle_nulls_nan_and_empty_input(spark):
    checks = [
        assertions.not_null("v"),
        assertions.accepted_values("v", range(1, 7)),
        assertions.unique("v"),
        assertions.expression_is_true("v", "> 1"),
        assertions.positive("v"),
        assertions.sql_test("small", "SELECT * FROM {table} WHERE {column} = 7")("v"),
        assertions.refers_to("v", spark.range(2, 8), "id"),
    ]
    results_df = assertions.evaluate_assertions(
        column(spark, 1, 1, 6, 7, None, None, NAN), checks
    )
    assert rows(
        results_df, "check_no", "check_name", "bad_rows", "failure_rate", "success"
    ) == [
        (1, "not_null", 2, 0.285714, False),
        (2, "accepted_values", 2, 0.285714, False),
        (3, "unique", 2, 0.285714, False),
        (4, "expression_is_true", 2, 0.285714, False),
        (5, "positive_v", 0, 0.0, True),
        (6, "small", 1, 0.142857, False),
        (7, "refers_to", 3, 0.428571, False),
    ]
    empty_input_results_df = assertions.evaluate_assertions(column(spark), checks)
    assert (
        rows(empty_input_results_df, "total_rows", "failure_rate", "success")
        == [(0, None, True)] * 7
    )


def test_violations_are_listed(five):
    checks = [assertions.accepted_values("v", range(1, 7))]
    assert rows(assertions.offending_value_counts(five, checks)) == [("v", 7.0, 1)]
    assert rows(assertions.repeated_values(five, "v")) == [(1.0, 2)]


def test_duplicate_records_match_on_nulls_and_nan(spark):
    duplicates_df = assertions.find_duplicate_records(
        column(spark, None, NAN, 1, -1, NAN, None, None), "id"
    )
    assert_same_rows(rows(duplicates_df), [(None, 0, 6, 3), (NAN, 1, 4, 2)])


def test_samples_contain_bad_rows_with_lowest_keys(spark):
    df = spark.range(100).selectExpr("nullif(id, 99) AS key", "id AS v").repartition(5)
    samples_df = get_first_bad_rows(
        df, {1: "v % 2 = 1", 2: "v > 97", 3: "v < 0"}, "key"
    )
    odd_value_rows = [(1, i + 1, 2 * i + 1) for i in range(10)]
    assert rows(samples_df, "check_no", "sample_no", "v") == [
        *odd_value_rows,
        (2, 1, 98),
        (2, 2, 99),
    ]


def test_suite_failures_include_first_bad_rows_as_samples(spark, small_tables):
    connection = connect(small_tables)
    expected_failures = connection.execute(
        f"FROM ({expectations_sql.RUN_SUITE}) WHERE NOT success"
    ).fetchall()
    sample_ids_sql = f"""SELECT column_name, list_sort(list(trip_id))[:10]
        FROM {inputs_sql.RANGE_CHECK_RESULTS} WHERE is_bad GROUP BY 1"""
    bad_ids_by_column = dict(connection.execute(sample_ids_sql).fetchall())
    actual_failures = collect_records(expectations.suite_failures(spark, small_tables))
    assert {f["check_no"]: f["failure_rate"] for f in actual_failures} == {
        row[0]: row[4] for row in expected_failures
    }
    for failure in actual_failures:
        trip_ids = bad_ids_by_column.get(failure["column_name"], [])
        samples = json.loads(failure["sample_bad_rows"])
        assert [(trip["trip_id"], len(trip)) for trip in samples] == [
            (trip_id, 23) for trip_id in trip_ids
        ]
        assert failure["sample_trip_ids"] == ",".join(map(str, trip_ids))
        assert failure["sample_count"] == len(trip_ids)


def test_quick_validation_respects_row_limit(spark, large_tables):
    results_df = expectations.validation_limit(spark, large_tables)
    assert_matches_sql(results_df, expectations_sql.VALIDATION_LIMIT, large_tables)


@pytest.mark.parametrize("tables", ["small_tables", "large_tables"])
def test_sampled_failure_rates_approximate_exact_rates(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rates_sql = f"""SELECT column_name, count(*), avg(is_bad::INT)
        FROM {inputs_sql.RANGE_CHECK_RESULTS} GROUP BY 1 ORDER BY 1"""
    exact = connect(data_dir).execute(rates_sql).fetchall()
    estimated = rows(expectations.suite_on_sample(spark, data_dir))
    for (name, row_count, rate), (*name_and_count, sample_size, estimate, _) in zip(
        exact, estimated, strict=True
    ):
        assert name_and_count == [name, row_count]
        if row_count <= 50_000:
            assert (sample_size, estimate) == (row_count, pytest.approx(rate))
        else:
            assert abs(sample_size - 50_000) <= 1200
            assert (
                abs(estimate - rate)
                <= 5 * math.sqrt(rate * (1 - rate) / sample_size) + 5 / sample_size
            )


def test_validation_writes_report_with_failures_and_samples(spark, five, tmp_path):
    suite_path = tmp_path / "suite.json"
    expectation_types = (ROW_COUNT, BETWEEN)
    entries = [
        {"expectation_type": t, "kwargs": {"column": "v", "max_value": 6}}
        for t in expectation_types
    ]
    suite_path.write_text(json.dumps({"expectations": entries}))
    five.createOrReplaceTempView("five")
    summary_df = validate_table(spark, "five", "id", suite_path, str(tmp_path))
    report = json.loads(spark.read.text(f"{tmp_path}/report").first()[0])
    (failure,) = report.pop("failures")
    assert collect_records(summary_df) == [report] and report["failed_checks"] == "2"
    assert failure["sample_bad_rows"] == [{"id": 3, "v": 7}, {"id": 4, "v": None}]


def test_validation_raises_for_missing_table_or_suite_file(spark, tmp_path):
    with pytest.raises(LookupError, match="no_such_view"):
        validate_table(spark, "no_such_view", "id", STAGED_SUITE_FILE, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        validate_table(
            spark, "no_such_view", "id", tmp_path / "none.json", str(tmp_path)
        )


def test_backfill_overwrites_only_days_present_in_input(spark, tmp_path):
    suite = Suite.of("s", (ROW_COUNT, {}))
    backfill_suite(
        create_df(spark, "day int", [(1,), (2,)]), suite, "day", str(tmp_path)
    )
    stored_df = backfill_suite(
        create_df(spark, "day int", [(2,), (2,)]), suite, "day", str(tmp_path)
    )
    assert rows(stored_df, "day", "observed_value") == [(1, 1.0), (2, 2.0)]


def test_validation_accepts_custom_types_and_reports_runtime_errors(
    spark, five, tmp_path
):
    suite_path = tmp_path / "suite.json"
    entries = [
        {"expectation_type": expectation_type}
        for expectation_type in (ROW_COUNT, "ratio")
    ]
    suite_path.write_text(json.dumps({"expectations": entries}))
    types = merge_expectation_types(
        ratio=lambda _args: Rule(Metric.BAD_ROWS, "v / id > 5")
    )
    five.createOrReplaceTempView("five")
    summary_df = validate_table(
        spark, "five", "id", suite_path, str(tmp_path), types=types
    )
    assert rows(summary_df, "success", "passed", "not_evaluated") == [(False, 1, 1)]
    (failure,) = json.loads(spark.read.text(f"{tmp_path}/report").first()[0])[
        "failures"
    ]
    assert "DIVIDE_BY_ZERO" in failure["error_output"]


def test_oversized_suite_table_is_rejected_before_collect(spark, monkeypatch):
    monkeypatch.setattr("plumbline.sources.suites.MAX_SUITE_BYTES", 10)
    with pytest.raises(SuiteError, match="too large"):
        read_stored_suites(
            create_df(spark, "suite_name string, suite_json string", [("s", "{}")])
        )

"""Tests for the incident table, the JSON Lines log and the report built from them."""

import json
from datetime import date

import pytest

from plumbline.operators.incidents import deduplicate_incidents, reconcile
from plumbline.operators.log_lines import (
    filter_valid_entries,
    parse_lines,
    filter_rejected_lines,
)
from plumbline.operators.reports import (
    IncidentFilter,
    build_daily_severity_grid,
    build_display_table,
    headline_figures,
    get_labelled_details,
    build_sort_order,
)
from plumbline.plans.report import write_report
from plumbline.queries.stores import incident_jsonl_read, incident_table_read
from plumbline.records import INCIDENT, LOG_ENTRY, LOG_LINE
from plumbline.sources.stores import IncidentLog, IncidentTable
from tests.support import INF, NAN, RUN, at, collect_by_key, create_df, incidents, rows

EDGE_CASE_FIELDS = {
    "root_cause": 'a "quote", a \\, a\r\nbreak, \u2028 and 🧾',
    "suggested_fix": "",
    "check_name": "12",
    "confidence": None,
    "failure_rate": 1e-7,
    "created_at": at("2024-01-31T23:59:59.999999"),
}


@pytest.mark.parametrize("store_type", [IncidentTable, IncidentLog])
def test_store_writes_are_lossless_and_idempotent(
    spark, tmp_path, configure, store_type
):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    store = store_type(spark, f"{tmp_path}/store")
    assert rows(store.read(), *INCIDENT) == []
    store.add_missing(incidents(spark, EDGE_CASE_FIELDS))
    for _ in range(2):
        store.add_missing(
            incidents(spark, {"severity": "changed"}, {"failure_rate": None})
        )
    assert rows(store.read(), *INCIDENT) == rows(
        incidents(spark, EDGE_CASE_FIELDS, {"failure_rate": None})
    )


@pytest.mark.parametrize("store_type", [IncidentTable, IncidentLog])
def test_orphaned_files_from_aborted_append_are_not_committed(
    spark, tmp_path, store_type
):
    orphaned_task_dir = f"{tmp_path}/store/_temporary/0/task_202401300600_0001_m_000000"
    store_type(spark, orphaned_task_dir).append(incidents(spark, {}))
    store = store_type(spark, f"{tmp_path}/store")
    store.add_missing(incidents(spark, {}))
    assert rows(store.read(), "incident_id") == [("i1",)]


def test_log_line_contains_all_fields(spark, tmp_path):
    log = IncidentLog(spark, f"{tmp_path}/log")
    log.append(incidents(spark, EDGE_CASE_FIELDS))
    entry = json.loads(log.lines().first()[0])
    assert list(entry) == list(LOG_ENTRY)
    assert (entry["confidence"], entry["created_at"]) == (
        None,
        "2024-01-31T23:59:59.999999+00:00",
    )


def test_missing_stores_read_as_empty(spark, tmp_path, small_tables):
    for query in (incident_table_read, incident_jsonl_read):
        empty_df = query(spark, str(tmp_path))
        assert (
            rows(empty_df) == []
            and empty_df.dtypes == query(spark, small_tables).dtypes
        )


def test_log_lines_are_classified_as_valid_blank_or_rejected(spark):
    # Synthetic log lines, deliberately malformed.
    valid_prefix = '{"incident_id": "a", "created_at": "2024-01-30T06:05:09"'
    lines = [
        f'\xa0 {valid_prefix}, "failure_rate": "1", "severity": 3, "run_id": "7", "x": {{"run_id": 1}}}}\t',
        " \u2003",
        valid_prefix,
        f"{valid_prefix}}}{valid_prefix}}}",
        f"[{valid_prefix}}}]",
        '{"incident_id": 5, "created_at": "soon"}',
        '{"incident_id": "a", "created_at": "2024-02-30T00:00:00"}',
    ]
    parsed_df = parse_lines(create_df(spark, LOG_LINE, enumerate(lines)))
    assert rows(
        filter_valid_entries(parsed_df), "line_no", "failure_rate", "severity", "run_id"
    ) == [(0, None, None, "7")]
    reasons = {
        2: "not_object",
        3: "not_object",
        4: "not_object",
        5: "no_id",
        6: "bad_time",
    }
    assert (
        collect_by_key(filter_rejected_lines(parsed_df), "line_no", "reason") == reasons
    )


def test_duplicate_json_key_in_mistyped_field_nulls_only_that_field(spark):
    line = '{"incident_id":"a","created_at":"2024-01-30T06:05:09","root_cause":{"k":1,"k":2}}'
    parsed_df = parse_lines(create_df(spark, LOG_LINE, [(1, line)]))
    assert rows(filter_valid_entries(parsed_df), "incident_id", "root_cause") == [
        ("a", None)
    ]
    assert filter_rejected_lines(parsed_df).isEmpty()


def test_log_preserves_infinite_rates_and_converts_nan_to_null(spark, tmp_path):
    log = IncidentLog(spark, f"{tmp_path}/log")
    cause = '"failure_rate":"Infinity"'
    overrides = [
        {"failure_rate": rate, "root_cause": cause} for rate in (INF, -INF, NAN)
    ]
    log.append(incidents(spark, *overrides))
    assert rows(
        log.read(), "incident_id", "failure_rate", "failure_rate_pct", "root_cause"
    ) == [
        ("i1", INF, INF, cause),
        ("i2", -INF, -INF, cause),
        ("i3", None, None, cause),
    ]


def test_deduplication_keeps_earliest_incident_and_is_idempotent(spark):
    earlier = {"created_at": at("2024-01-01T00:00")}
    df = incidents(
        spark, {}, earlier, earlier, {"check_name": None}, {"check_name": None}
    )
    deduped_df = deduplicate_incidents(df)
    assert collect_by_key(deduped_df, "incident_id", "copies") == {"i2": 3, "i4": 2}
    assert rows(deduplicate_incidents(deduped_df.drop("copies")), *INCIDENT) == rows(
        deduped_df, *INCIDENT
    )


def test_reconcile_reports_mismatch_if_any_log_entry_differs(spark):
    table_df = incidents(spark, {"failure_rate": 0.0}, {"root_cause": ""}, {})
    log_df = incidents(
        spark,
        {"failure_rate": -0.0},
        {"root_cause": ""},
        {"incident_id": "i2", "root_cause": None},
        {},
    )
    assert rows(reconcile(table_df, log_df)) == [
        ("i1", 1, "same"),
        ("i2", 2, "differs"),
        ("i3", 0, "table_only"),
        ("i4", 1, "log_only"),
    ]


def test_filters_cover_full_days_and_ignore_empty_conditions(spark):
    df = incidents(
        spark,
        {"created_at": at("2024-01-10T23:59:59.999999"), "needs_human_review": True},
        {
            "created_at": at("2024-01-11T00:00"),
            "severity": None,
            "needs_human_review": None,
        },
    )
    filter_date = date(2024, 1, 10)
    expected = {
        IncidentFilter(filter_date, filter_date): 1,
        IncidentFilter(last_date=filter_date): 2,
        IncidentFilter(severities=("warning",)): 1,
        IncidentFilter(check_types=("step",)): 0,
        IncidentFilter(review_only=True): 1,
    }
    assert {
        row_filter: df.filter(row_filter.condition).count() for row_filter in expected
    } == expected


def test_average_confidence_at_label_boundaries(spark):
    groups = {
        "a": ("high", "medium"),
        "b": ("medium", "low", "HIGH"),
        "c": ("unsure", None),
    }
    overrides = [
        {"run_id": run, "confidence": c}
        for run, labels in groups.items()
        for c in labels
    ]
    metrics_df = headline_figures(incidents(spark, *overrides), ["run_id"])
    assert collect_by_key(metrics_df, "run_id", "avg_confidence") == {
        "a": "High",
        "b": "Medium",
        "c": "Low",
    }


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize(
    ("sort_by", "values"),
    [
        ("severity", ["fatal", None, "critical", "info"]),
        ("confidence", [None, "High", "high", "low"]),
        ("failure_rate", [NAN, None, 0.1, 0.2]),
    ],
)
def test_unknown_values_sort_last_in_either_direction(
    spark, sort_by, values, descending
):
    df = incidents(spark, *({sort_by: value} for value in values))
    sorted_ids = [
        row.incident_id
        for row in df.orderBy(*build_sort_order(sort_by, descending)).collect()
    ]
    assert sorted_ids == [*sorted(["i3", "i4"], reverse=descending), "i1", "i2"]


def test_percentage_format_trims_zero_only_in_second_decimal_place(spark):
    rates = (0.1523, 0.125, 1.0, 0.0, None)
    display_df = build_display_table(
        incidents(spark, *({"failure_rate": rate} for rate in rates))
    )
    expected = ["15.23%", "12.5%", "100.0%", "0.0%", None]
    assert (
        list(collect_by_key(display_df, "incident_id", "failure_pct").values())
        == expected
    )


def test_get_labelled_details_filters_by_incident_id(spark):
    details_df = get_labelled_details(incidents(spark, {}, {"check_name": None}), "i2")
    assert rows(details_df, "label_text", "time_text") == [
        ("2024-01-29 06:00  |  WARNING  |    |  col: fare", "2024-01-29 06:00:00 UTC")
    ]


def test_report_panels_show_same_incidents(spark, tmp_path):
    df = incidents(
        spark,
        {},
        {"severity": "critical", "created_at": at("2024-01-30T06:05:59")},
        {"check_type": None},
        {"check_type": "step", "created_at": at("2023-12-30T23:59:59")},
    )
    report = write_report(df, str(tmp_path), RUN.today)
    assert rows(report.headline) == [(2, 1, "High", "2024-01-30 06:05 UTC")]
    assert rows(report.check_types) == [("assertion", 1), ("step", 2)]
    assert rows(report.grid, "count(*)", "sum(incident_count)") == [(90, 2)]
    assert [row.incident_id for row in report.table.collect()] == ["i2", "i1"]
    assert rows(report.details, "incident_id") == [("i1",), ("i2",)]


def test_report_includes_incidents_when_all_check_types_are_null(spark, tmp_path):
    report = write_report(
        incidents(spark, {"check_type": None}), str(tmp_path), RUN.today
    )
    assert rows(report.headline, "total_incidents") == [(1,)]


def test_missing_log_produces_empty_report(spark, tmp_path):
    empty_df = IncidentLog(spark, f"{tmp_path}/none").read()
    report = write_report(empty_df, f"{tmp_path}/report", RUN.today)
    assert rows(report.headline) == [(0, 0, "N/A", "No runs yet")]
    assert (
        rows(build_daily_severity_grid(empty_df, RUN.today), "incident_count")
        == [(0,)] * 90
    )

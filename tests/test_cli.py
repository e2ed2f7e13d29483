"""End-to-end CLI tests, from ingestion to reporting."""

import json
from functools import partial

import pytest

from plumbline.cli import main
from plumbline.plans.workspace import Workspace
from plumbline.records import LOG_LINE
from plumbline.sources.stores import IncidentLog, IncidentTable
from plumbline.sources.webhooks import Webhook
from plumbline.streaming.incidents import LogLoader
from tests.support import at, failures, create_df, incidents, rows, trips


@pytest.fixture
def command(spark, tmp_path):
    def run_command(subcommand, source, output, *options):
        path_args = [
            "--source",
            f"{tmp_path}/{source}",
            "--output",
            f"{tmp_path}/{output}",
        ]
        return main([subcommand, *path_args, "--clock", "2024-01-30T06:00", *options])

    trips(spark, {}, {"fare_amount": None}).write.parquet(f"{tmp_path}/trips")
    return run_command


def test_low_row_count_failure_appears_in_report(spark, command, tmp_path, capsys):
    (tmp_path / "fares.sql").write_text("select 1")
    assert (
        command("run", "trips", "out", "--run-id", "r1", "--sql-models", str(tmp_path))
        == 1
    )
    assert "handle_failures: ok (1 rows)" in capsys.readouterr().out
    assert command("report", "out/incident_log", "report") == 0
    assert "2024-01-30 06:00 UTC" in capsys.readouterr().out
    assert (
        command("report", "out/incident_log", "report", "--severities", "critical") == 0
    )
    assert "No runs yet" in capsys.readouterr().out
    assert command("stream", "out/incident_log", "loaded", "load", "--once") == 0
    assert rows(LogLoader(spark, f"{tmp_path}/loaded").read(), "run_id") == [("r1",)]


@pytest.mark.parametrize(
    ("store", "store_type"), [("log", IncidentLog), ("table", IncidentTable)]
)
def test_report_reads_either_store_and_uses_defaults_for_unset_options(
    spark, command, tmp_path, store, store_type
):
    excluded_incidents = [
        {"created_at": at("2023-01-01")},
        {"severity": "info"},
        {"check_type": None},
    ]
    incidents_df = incidents(
        spark, {"failure_rate": 0.5}, {"failure_rate": 0.2}, *excluded_incidents
    )
    store_type(spark, f"{tmp_path}/store").append(incidents_df)
    options = ["--severities", "warning", "--sort-by", "failure_rate", "--ascending"]
    assert command("report", "store", "report", "--store", store, *options) == 0
    report_df = spark.read.parquet(f"{tmp_path}/report/table")
    assert rows(report_df, "sort_position", "incident_id") == [(1, "i2"), (2, "i1")]


def test_validation_sets_exit_code_and_prints_report(command, tmp_path, capsys):
    assert command("validate", "trips", "out") == 1
    assert json.loads(capsys.readouterr().out)["failed_checks"] == "1"
    entry = {
        "expectation_type": "expect_table_row_count_to_be_between",
        "kwargs": {"min_value": 2},
    }
    (tmp_path / "own.json").write_text(json.dumps({"expectations": [entry]}))
    assert (
        command(
            "validate", "trips", "out", "--as-is", "--suite", f"{tmp_path}/own.json"
        )
        == 0
    )


def test_backlog_writes_alerts_to_outbox(spark, command, tmp_path):
    failures(spark, {}, {}).write.parquet(f"{tmp_path}/failures")
    assert command("backlog", "failures", "out") == 0
    assert Workspace(spark, f"{tmp_path}/out").outbox.read().count() == 2


def test_stream_once_writes_staged_and_quarantined_rows(spark, command, tmp_path):
    assert command("stream", "trips", "out", "staging", "--once") == 0
    assert rows(spark.read.parquet(f"{tmp_path}/out/quarantine"), "reasons") == [
        ("null_fare",)
    ]
    staged_df = spark.read.parquet(f"{tmp_path}/out/staged")
    assert rows(staged_df, "dq_loaded_at") == [(at("2024-01-30T06:00"),)]


def test_streamed_alerts_remain_in_outbox_when_webhook_is_unconfigured(
    spark, command, tmp_path, capsys
):
    failures(spark, {}).write.parquet(f"{tmp_path}/failures")
    assert command("stream", "failures", "out", "alerts", "--once") == 0
    unconfigured_webhook = partial(Webhook, url_variable="NO_SUCH_VARIABLE")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("plumbline.cli.Webhook", unconfigured_webhook)
        assert main(["send", "--output", f"{tmp_path}/out"]) == 1
    assert "0 sent, 1 failed" in capsys.readouterr().out


def test_loading_numbered_lines_quarantines_invalid_records(spark, command, tmp_path):
    create_df(spark, LOG_LINE, [(1, "no object")]).write.parquet(f"{tmp_path}/lines")
    assert command("stream", "lines", "out", "load", "--numbered-lines", "--once") == 0
    assert rows(spark.read.parquet(f"{tmp_path}/out/quarantine"), "reason") == [
        ("not_object",)
    ]


def test_direct_run_does_not_write_raw_table(command, tmp_path, capsys):
    assert command("run", "trips", "out", "--run-id", "r1", "--direct") == 1
    assert "handle_failures: ok (1 rows)" in capsys.readouterr().out
    assert not (tmp_path / "out" / "raw").exists()


def test_raw_checks_and_signals_report_null_fare_filtered_out_by_staging(
    spark, command, tmp_path
):
    assert (
        command(
            "run", "trips", "out", "--run-id", "r1", "--raw-checks", "--mart-signals"
        )
        == 1
    )
    incidents_df = (
        Workspace(spark, f"{tmp_path}/out")
        .incidents.read()
        .filter("failure_rate = 0.5")
    )
    assert rows(incidents_df, "column_name") == [
        ("fare_amount",),
        ("fare_amount",),
        ("null_fare_pct",),
    ]


def test_blocked_incidents_are_retried_only_on_request(
    spark, command, tmp_path, capsys
):
    failures(spark, {}).write.parquet(f"{tmp_path}/failures")
    command("backlog", "failures", "out")
    retry_args = [
        "retry",
        "--output",
        f"{tmp_path}/out",
        "--model-url",
        "https://example.com/chat",
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("plumbline.cli.HostedClient", lambda *_: lambda _request: "{}")
        assert main(retry_args) == main([*retry_args, "--states", "blocked"]) == 0
    assert capsys.readouterr().out.splitlines() == ["0 asked", "1 asked"]

"""Tests for trends, model attribution, lineage, samples and prompts."""

import json
import random
from datetime import date, timedelta
from statistics import fmean

import pytest

from plumbline.operators import joins
from plumbline.operators.attribution import MISSING_MODEL_SQL, ModelCatalogue
from plumbline.operators.context import with_context, with_prompt
from plumbline.operators.failures import deduplicate_failures
from plumbline.operators.lineage import (
    compute_downstream_impact,
    find_downstream_models,
)
from plumbline.operators.samples import explode_sample_fields, truncate_samples
from plumbline.operators.trends import (
    compute_recent_trend,
    find_streaks,
    explode_trend,
    classify_failures,
    with_point_in_time_trend,
)
from plumbline.queries import context_sql
from plumbline.queries.context import render_prompt
from plumbline.sources.models import read_model_files
from tests.support import (
    RUN,
    at,
    collect_by_key,
    connect,
    failures,
    create_df,
    incidents,
    collect_records,
    rows,
)


def models(spark, **texts):
    return create_df(spark, "model_name string, model_sql string", texts.items())


def owners(spark, catalogue, *columns):
    failures_df = failures(spark, *({"column_name": column} for column in columns))
    attributed_df = catalogue.owners(failures_df).attach(failures_df, "failure_id")
    result_df = catalogue.with_text(attributed_df, "failure_id")
    return [
        row[1:]
        for row in rows(result_df, "failure_id", "model_name", "mentions", "model_sql")
    ]


def test_recent_trend_covers_previous_seven_days_and_today(spark):
    timestamps = [
        "2024-01-22T23:59:59",
        "2024-01-23T00:00",
        "2024-01-30T23:59:59.9",
        "2024-01-31T00:00",
    ]
    history_df = incidents(
        spark,
        *({"created_at": at(timestamp)} for timestamp in timestamps),
        {"created_at": at(timestamps[1]), "failure_rate": 0.200001},
        {"failure_rate": None},
        {"column_name": None},
    )
    assert rows(
        compute_recent_trend(history_df, RUN.today),
        "day_no",
        "trend_date",
        "avg_failure_rate",
    ) == [
        (1, date(2024, 1, 23), 0.150001),
        (2, date(2024, 1, 30), 0.1),
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_point_in_time_trend_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    rng = random.Random(5)

    def random_event():
        offset = timedelta(
            rng.randrange(12), rng.choice([0, 1, 86399]), rng.randrange(3)
        )
        return rng.choice("aab"), at("2024-01-10T00:00") + offset

    past_incidents = [(*random_event(), rng.randrange(100) / 100) for _ in range(150)]
    failure_events = [
        *(random_event() for _ in range(80)),
        ("unheard", at("2024-01-15T00:00")),
    ]
    failure_events += [("a", at("0001-01-02T00:00")), ("a", at("9999-12-31T00:00"))]
    expected = []
    for failure_id, (column, reported_at) in enumerate(failure_events, start=1):
        prior_rates = [
            (t.date(), rate)
            for c, t, rate in past_incidents
            if c == column and t <= reported_at
        ]
        days = sorted(
            {day for day, _ in prior_rates if (reported_at.date() - day).days <= 7}
        )
        for day_no, day in enumerate(days, start=1):
            avg_rate = fmean(
                rate for incident_date, rate in prior_rates if incident_date == day
            )
            expected.append(
                (failure_id, day_no, day, pytest.approx(avg_rate, abs=6e-7), True)
            )
        expected += [] if days else [(failure_id, 0, None, None, False)]
    fields = ("column_name", "created_at", "failure_rate")
    history_df = incidents(
        spark, *(dict(zip(fields, incident)) for incident in past_incidents)
    )
    failures_df = failures(
        spark, *({"column_name": c, "reported_at": t} for c, t in failure_events)
    )
    trends_df = with_point_in_time_trend(failures_df, history_df, "failure_id")
    assert rows(explode_trend(trends_df, "failure_id")) == expected


def test_classification_weights_days_equally_and_excludes_current_day(spark):
    history_df = incidents(
        spark,
        {},
        {},
        {"created_at": at("2024-01-23T00:00"), "failure_rate": 0.2},
        {"created_at": at("2024-01-30T00:00"), "failure_rate": 0.9},
    )
    failures_df = failures(
        spark, {"failure_rate": 0.3}, {"failure_rate": 0.31}, {"column_name": "x"}
    )
    classified_df = classify_failures(failures_df, history_df, "failure_id")
    assert rows(classified_df, "failure_id", "history_days", "verdict") == [
        (1, 2, "chronic"),
        (2, 2, "spike"),
        (3, 0, "new"),
    ]


def test_missing_day_ends_streak(spark):
    days = (26, 27, 27, 29, 30, 31)
    history_df = incidents(
        spark, *({"created_at": at(f"2024-01-{day}T12:00")} for day in days)
    )
    streaks = rows(
        find_streaks(history_df, RUN.today),
        "day(first_date)",
        "incident_count",
        "ongoing",
    )
    assert streaks == [(26, 3, False), (29, 2, True)]


def test_column_is_attributed_to_model_with_most_mentions(spark):
    sql_by_model = {
        "b": "fare_x GEBÜHR aaaaa",
        "a": "fare FARE gebühr",
        "odd": "50% (a.b)",
        "base": None,
    }
    catalogue = ModelCatalogue.of(models(spark, **sql_by_model), "base")
    assert owners(spark, catalogue, "Fare", "gebÜhr", "aa", "% (a.", "f.re", "") == [
        ("a", 2, sql_by_model["a"]),
        ("a", 1, sql_by_model["a"]),
        ("b", 2, sql_by_model["b"]),
        ("odd", 1, sql_by_model["odd"]),
        ("base", 0, MISSING_MODEL_SQL),
        ("base", 0, MISSING_MODEL_SQL),
    ]
    empty_catalogue = ModelCatalogue.of(models(spark), "base")
    assert owners(spark, empty_catalogue, "x") == [(None, 0, MISSING_MODEL_SQL)]


def test_indexed_attribution_matches_brute_force(spark):
    rng = random.Random(2)

    def random_string(max_length):
        return "".join(
            rng.choices("aB\n🧾", [6, 6, 1, 1], k=rng.randint(1, max_length))
        )

    sql_by_model = {f"m{i}": random_string(300) for i in range(12)}
    columns = [random_string(13) for _ in range(200)]
    expected = []
    for column in columns:
        negated_count, name = min(
            (-sql.lower().count(column.lower()), n) for n, sql in sql_by_model.items()
        )
        expected.append((name, -negated_count, sql_by_model[name]))
    assert (
        owners(spark, ModelCatalogue.of(models(spark, **sql_by_model), "m0"), *columns)
        == expected
    )


def test_lineage_handles_long_chains_and_cycles(spark):
    cyclic_models = {
        f"m{n}": f"select * from {{{{ ref('m{(n - 1) % 11}') }}}}" for n in range(11)
    }
    expected = [(f"m{a}", f"m{b}", (b - a) % 11) for a in range(11) for b in range(11)]
    assert rows(find_downstream_models(models(spark, **cyclic_models))) == sorted(
        expected
    )


def test_downstream_impact_uses_shortest_path(spark):
    sql_by_model = {
        "a": "fare ref('a') ref('gone')",
        "b": "ref('a')",
        "c": "ref('b') -- ref('a')",
    }
    catalogue = ModelCatalogue.of(
        models(spark, **sql_by_model, d="ref('c') ref('A')", e=None), None
    )
    impact_df = compute_downstream_impact(
        failures(spark, {}, {}, {"column_name": "unowned"}), catalogue
    )
    assert rows(impact_df) == [
        ("a", "a", 0, 2),
        ("a", "b", 1, 2),
        ("a", "c", 1, 2),
        ("a", "d", 2, 2),
    ]


def test_reads_models_from_project_directory(spark, tmp_path):
    (tmp_path / "marts").mkdir()
    (tmp_path / "marts" / "daily.sql").write_text("select\n1")
    (tmp_path / "notes.md").write_text("no model")
    assert rows(read_model_files(spark, str(tmp_path))) == [("daily", "select\n1")]


def test_samples_preserve_types_and_truncate_only_long_strings(spark):
    # Synthetic data: one sample with every JSON type, plus null, truncated and non-object entries.
    sample = {
        "long": "🧾" * 200,
        "digits": "12",
        "n": 1.5,
        "b": False,
        "z": None,
        "in": ["x" * 200],
    }
    entries = [
        None,
        '{"cut": "',
        "[1]",
        json.dumps(sample),
        *["{}"] * 6,
        '{"eleventh": 1}',
    ]
    failures_df = failures(spark, {"sample_bad_rows": entries}, {})
    truncated = collect_by_key(
        failures_df, "failure_id", truncate_samples("sample_bad_rows")
    )
    assert list(map(json.loads, truncated[1])) == [
        {**sample, "long": "🧾" * 120},
        *[{}] * 6,
    ]
    assert truncated[2] == []
    assert rows(explode_sample_fields(failures_df, "failure_id")) == [
        (1, 4, "b", "boolean", "false", None, False),
        (1, 4, "digits", "string", "12", None, False),
        (1, 4, "in", "nested", None, None, False),
        (1, 4, "long", "string", "🧾" * 120, None, True),
        (1, 4, "n", "number", None, 1.5, False),
        (1, 4, "z", "null", None, None, False),
    ]


def test_prompt_contains_sections_in_order(spark):
    complete_failure = {
        "run_id": "{run} 5%s",
        "failure_rate": 0.1523,
        "sample_bad_rows": ['{"fare":-1}'],
    }
    sparse_failure = dict.fromkeys(["run_id", "column_name", "failure_rate"]) | {
        "error_output": "boom"
    }
    failures_df = deduplicate_failures(
        failures(spark, complete_failure, sparse_failure)
    )
    history_df = incidents(spark, {"failure_rate": 0.01505})
    models_df = models(spark, m="select fare")
    context_df = with_context(
        failures_df,
        history_df,
        ModelCatalogue.of(models_df, ""),
        RUN.clock,
        "failure_id",
    )
    complete, sparse = sorted(
        collect_records(with_prompt(context_df)),
        key=lambda record: record["failure_id"],
    )
    assert complete["header_text"].splitlines() == [
        "Run ID:        {run} 5%s",
        "Timestamp:     2024-01-30T23:59:59+00:00",
        "Check name:    not_null",
        "Check type:    assertion",
        "Column:        fare",
        "Failure rate:  15.23% (0.152300)",
    ]
    assert complete["trend_text"] == "  2024-01-29: 0.0151"
    sections = [
        complete["header_text"],
        complete["trend_text"],
        '{"fare":-1}',
        "select fare",
        "root_cause",
    ]
    positions = [
        complete["prompt"].index(section) for section in [*sections, "- critical:"]
    ]
    assert positions == sorted(positions)
    assert (sparse["run_id"], sparse["failure_rate_pct"]) == ("unknown", "0.00%")
    assert sparse["trend_text"] == ""
    for section in ("no history", "no sample rows", "boom", MISSING_MODEL_SQL):
        assert section in sparse["prompt"]


def test_renders_prompt_for_every_backlog_failure(spark, small_tables):
    fields = "failure_id, failure_rate_pct, sample_bad_rows_count, model_sql, trend_available"
    query = f"SELECT {fields} FROM ({context_sql.BUILD_CONTEXT}) ORDER BY failure_id"
    contexts = connect(small_tables).execute(query).fetchall()
    for context, prompt in zip(
        contexts, rows(render_prompt(spark, small_tables)), strict=True
    ):
        failure_id, failure_rate_pct, sample_count, model_sql, has_trend = context
        assert (prompt[0], bool(prompt[2]), prompt[3]) == (
            failure_id,
            has_trend,
            sample_count,
        )
        assert failure_rate_pct in prompt[1] and model_sql in prompt[4]


def test_truncate_and_explode_retain_same_edge_case_samples(spark):
    # Synthetic data: valid JSON objects that Spark's parser rejects.
    values = ['{"k":1,"k":2}', "1" * 1200, "[" * 1100 + "]" * 1100]
    samples = [*(f'{{"n":{value}}}' for value in values), f'{{"{"n" * 60_000}":"a"}}']
    failures_df = failures(spark, {"sample_bad_rows": samples})
    assert rows(failures_df, truncate_samples("sample_bad_rows")) == [(samples,)]
    fields_df = explode_sample_fields(failures_df, "failure_id")
    assert rows(fields_df, "sample_no", "length(field_name)", "value_kind") == [
        (1, 1, "nested"),
        (2, 1, "number"),
        (3, 1, "nested"),
        (4, 60_000, "string"),
    ]

"""Enrich failures with diagnostic context and render it as a prompt."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from plumbline.functions.numbers import (
    RATE_PLACES,
    RATIO_PLACES,
    format_fixed,
    format_percent,
    round_half_up,
)
from plumbline.functions.sql import literal
from plumbline.functions.text import fill_template
from plumbline.operators.attribution import MISSING_MODEL_SQL, ModelCatalogue
from plumbline.operators.failures import with_defaults
from plumbline.operators.frames import ensure_parallelism, with_columns
from plumbline.operators.samples import truncate_samples
from plumbline.operators.trends import EMPTY_TREND, trend_lists
from plumbline.session import run_in_parallel

# The six labelled lines at the top of a prompt.
_HEADER_TEMPLATE = """\
Run ID:        {run_id}
Timestamp:     {run_timestamp}
Check name:    {check_name}
Check type:    {check_type}
Column:        {column_name}
Failure rate:  {failure_rate_pct} ({exact_rate})"""

_PROMPT_TEMPLATE = """\
# A data check failed

{header}

## Mean failure rate of this check on this column, by day

{trend}

## Rows that broke the check

{samples}
{error}
## The transformation that mentions the column most

{model_sql}

## Your answer

Reply with one JSON object that has these five fields, and with nothing else:

- "root_cause": the likeliest reason for the failure, in one or two sentences
- "confidence": "high", "medium" or "low"
- "suggested_fix": a concrete change to the SQL, the job's settings or the source
- "severity": "critical", "warning" or "info"
- "needs_human_review": true or false

Choose the severity like this:

- critical: figures that people rely on are wrong or late
- warning: the data has got worse, but the results are still usable
- info: a small deviation that needs no action
"""


def with_context(
    reports: DataFrame,
    history: DataFrame,
    catalogue: ModelCatalogue | None,
    run_timestamp: datetime,
    row_key: str,
) -> DataFrame:
    """Enrich each failure with truncated samples, its ``trend`` and its owning model's SQL.

    Reports are deduplicated on ``row_key``. The lookups only need check and column names, so they
    are built without waiting for deduplication. ``history`` contains the stored incidents.
    """
    normalized_df = with_defaults(reports)
    failures_df = ensure_parallelism(normalized_df, row_key).dropDuplicates([row_key])
    enriched_df = with_trend_and_owner(
        failures_df, normalized_df, history, catalogue, run_timestamp, row_key
    )
    return with_context_text(enriched_df, catalogue, run_timestamp, row_key)


def with_trend_and_owner(
    failures: DataFrame,
    lookup_keys: DataFrame,
    history: DataFrame,
    catalogue: ModelCatalogue | None,
    run_timestamp: datetime,
    row_key: str,
) -> DataFrame:
    """Add the small context columns, ``trend`` and ``model_name``.

    They are looked up for the check and column names in ``lookup_keys``, which must include all
    those in ``failures``.
    """
    lookup_builders = [
        partial(trend_lists, lookup_keys, history, run_timestamp.astimezone(UTC).date())
    ]
    if catalogue:
        lookup_builders.append(partial(catalogue.owners, lookup_keys))
    for lookup in run_in_parallel(failures.sparkSession, *lookup_builders):
        failures = lookup.attach(failures, row_key)
    return failures if catalogue else with_columns(failures, model_name="string(NULL)")


def with_context_text(
    context: DataFrame,
    catalogue: ModelCatalogue | None,
    run_timestamp: datetime,
    row_key: str,
) -> DataFrame:
    """Add the model SQL and formatted fields. They are large, so do this after the last shuffle."""
    if catalogue:
        context = catalogue.with_text(context, row_key)
    else:
        context = with_columns(context, model_sql=literal(MISSING_MODEL_SQL))
    formatted_df = with_columns(
        context,
        trend=f"coalesce(trend, {EMPTY_TREND})",
        run_timestamp=literal(run_timestamp.astimezone(UTC).isoformat()),
        failure_rate=round_half_up("failure_rate", RATE_PLACES),
        failure_rate_pct=format_percent("failure_rate"),
        sample_bad_rows=truncate_samples("sample_bad_rows"),
    )
    return with_columns(
        formatted_df,
        sample_bad_rows_count="size(sample_bad_rows)",
        trend_available="size(trend) > 0",
    )


def trend_text(template: str, decimal_places: int, separator: str) -> str:
    """Return a SQL expression that renders the ``trend`` array as text.

    Each point is formatted with ``template``, which takes ``date`` and ``rate`` placeholders.
    """
    rate = format_fixed("point.avg_failure_rate", decimal_places)
    line = fill_template(template, date="string(point.trend_date)", rate=rate)
    return f"array_join(transform(trend, point -> {line}), {literal(separator)})"


def with_prompt(context: DataFrame) -> DataFrame:
    """Add the rendered ``prompt`` and its ``header_text`` and ``trend_text`` sections."""
    template_args = {name: name for name in context.columns}
    sections_df = with_columns(
        context,
        header_text=fill_template(
            _HEADER_TEMPLATE,
            **template_args,
            exact_rate=format_fixed("failure_rate", RATE_PLACES),
        ),
        trend_text=trend_text("  {date}: {rate}", RATIO_PLACES, "\n"),
    )
    row_separator = literal(",\n")
    samples_section = fill_template(
        "[\n{rows}\n]", rows=f"array_join(sample_bad_rows, {row_separator})"
    )
    error_section = fill_template(
        "\n## What went wrong\n\n{error}\n", error="error_output"
    )
    prompt = fill_template(
        _PROMPT_TEMPLATE,
        header="header_text",
        trend="if(trend_available, trend_text, 'There is no history for the past week.')",
        samples=f"if(sample_bad_rows_count > 0, {samples_section}, 'There are no sample rows.')",
        error=f"coalesce({error_section}, '')",
        model_sql="model_sql",
    )
    return with_columns(sections_df, prompt=prompt)

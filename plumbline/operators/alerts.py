"""Build incident alert messages for a chat webhook that accepts block layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions.numbers import format_percent
from plumbline.functions.sql import array, literal, named_columns, recode, struct
from plumbline.functions.text import fill_template
from plumbline.operators.frames import with_columns
from plumbline.records import UNKNOWN, Schema

REPORT_URL = "https://example.com/incidents"

# Severity and confidence icons, and default values for null fields.
_SEVERITY_ICONS = {
    "critical": ":red_circle:",
    "warning": ":large_yellow_circle:",
    "info": ":large_blue_circle:",
}
_CONFIDENCE_ICONS = {
    "high": ":white_check_mark:",
    "medium": ":question:",
    "low": ":warning:",
}
_DEFAULTS = {
    "run_id": "",
    "check_name": UNKNOWN,
    "column_name": UNKNOWN,
    "root_cause": "",
    "confidence": "low",
    "suggested_fix": "",
    "severity": "warning",
    "needs_human_review": False,
}

# Message templates.
_REVIEW_LINE = ":rotating_light: *Human review required*\n"
_TEXT_TEMPLATES = {
    "header_text": "{severity_icon} Data Quality Incident — {loud_severity}",
    "check_text": "*Check:*\n`{check_name}`",
    "column_text": "*Column:*\n`{column_name}`",
    "rate_text": "*Failure rate:*\n{rate}",
    "confidence_text": "*Confidence:*\n{confidence_icon} {confidence}",
    "cause_text": "*Root Cause:*\n{root_cause}",
    "fix_text": "*Suggested Fix:*\n```{suggested_fix}```",
    "ids_text": "{review_line}*Run ID:* `{run_id}`  |  *Incident ID:* `{incident_id}`",
}

ALERT_SCHEMA: Schema = dict.fromkeys(
    ["incident_id", *_TEXT_TEMPLATES, "button_style", "payload"], "string"
)


def build_alert_messages(
    incidents: DataFrame, report_url: str = REPORT_URL
) -> DataFrame:
    """Return one ``ALERT_SCHEMA`` row per incident, with its text fields and JSON payload."""
    defaults = {
        name: f"coalesce({name}, {literal(value)})" for name, value in _DEFAULTS.items()
    }
    template_args = {
        **{name: name for name in ("incident_id", *_DEFAULTS)},
        "severity_icon": recode("severity", _SEVERITY_ICONS, ":white_circle:"),
        "loud_severity": "upper(severity)",
        "confidence_icon": recode("confidence", _CONFIDENCE_ICONS, ":question:"),
        "rate": f"coalesce({format_percent('failure_rate')}, 'N/A')",
        "review_line": f"if(needs_human_review, {literal(_REVIEW_LINE)}, '')",
    }
    text_exprs = {
        name: fill_template(template, **template_args)
        for name, template in _TEXT_TEMPLATES.items()
    }
    messages_df = with_columns(incidents, **defaults).select(
        "incident_id",
        *named_columns(
            **text_exprs, button_style="if(severity = 'critical', 'primary', 'default')"
        ),
    )
    return with_columns(messages_df, payload=_build_payload(report_url))


def _build_payload(report_url: str) -> str:
    """Return a SQL expression for the JSON payload.

    Blocks have different schemas and cannot share an array type, so each is serialized separately.
    """

    def build_element(element_type: str, **fields: str) -> str:
        return struct(type=literal(element_type), **fields)

    def build_plain_text(text: str) -> str:
        return build_element("plain_text", text=text, emoji="TRUE")

    def build_markdown(text: str) -> str:
        return build_element("mrkdwn", text=text)

    summary_columns = ("check_text", "column_text", "rate_text", "confidence_text")
    label = build_plain_text(literal("Open the report"))
    button = build_element(
        "button", text=label, url=literal(report_url), style="button_style"
    )
    blocks = [
        build_element("header", text=build_plain_text("header_text")),
        build_element("divider"),
        build_element("section", fields=array(map(build_markdown, summary_columns))),
        build_element("divider"),
        *(
            build_element("section", text=build_markdown(text))
            for text in ("cause_text", "fix_text", "ids_text")
        ),
        build_element("actions", elements=array([button])),
    ]
    json_blocks = ", ".join(f"to_json({block})" for block in blocks)
    return fill_template(
        '{{"blocks":[{blocks}]}}', blocks=f"concat_ws(',', {json_blocks})"
    )

"""Directory layout and schemas for the outputs of the monitoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.alerts import ALERT_SCHEMA
from plumbline.operators.trends import TREND_TYPE
from plumbline.records import DIAGNOSIS_FIELDS, INCIDENT, Schema
from plumbline.sources.stores import (
    AppendOnlyTable,
    IncidentLog,
    IncidentTable,
    BatchJournal,
    ProcessingStatusStore,
)

CALL_SCHEMA: Schema = {
    "incident_id": "string",
    "failure_id": "bigint",
    "attempt": "int",
    "call_status": "string",
    "replied_at": "timestamp",
    "outcome": "string",
    **{name: INCIDENT[name] for name in DIAGNOSIS_FIELDS},
}

DIAGNOSIS_SCHEMA: Schema = {
    **INCIDENT,
    **CALL_SCHEMA,
    "model_name": "string",
    "trend": TREND_TYPE,
    "sample_bad_rows": "array<string>",
    "error_output": "string",
}

SEND_RESULT_SCHEMA: Schema = {
    "result": "string",
    "http_status": "int",
    "answered_at": "timestamp",
    "error": "string",
}

DELIVERY_SCHEMA: Schema = {
    "incident_id": "string",
    "attempt": "int",
    **SEND_RESULT_SCHEMA,
}


class Workspace:
    """Output paths and stores. Each run overwrites data and check results; stores are append-only.

    ``diagnoses`` holds every incident with its first model call and diagnostic context, and is the
    source for the incident table, the log and the outbox. ``retries`` holds subsequent calls.
    ``receipts`` tracks which incidents were started and which were written to all three outputs.
    ``deliveries`` records each attempt to send an outbox message.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.raw_path = f"{folder}/raw"
        self.mart_path = f"{folder}/mart"
        self.diagnoses = BatchJournal(spark, f"{folder}/diagnoses", DIAGNOSIS_SCHEMA)
        self.retries = BatchJournal(spark, f"{folder}/retries", CALL_SCHEMA)
        self.incidents = IncidentTable(spark, f"{folder}/incidents")
        self.log = IncidentLog(spark, f"{folder}/incident_log")
        self.outbox = AppendOnlyTable(spark, f"{folder}/outbox", ALERT_SCHEMA)
        self.receipts = ProcessingStatusStore(spark, f"{folder}/receipts")
        self.deliveries = BatchJournal(spark, f"{folder}/deliveries", DELIVERY_SCHEMA)

    def results_path(self, name: str) -> str:
        """Return the output path for the named type of check results."""
        return f"{self.folder}/{name}_results"

    def calls(self) -> DataFrame:
        """Return all recorded model calls, including retries."""
        return (
            self.diagnoses.read().select(*CALL_SCHEMA).unionByName(self.retries.read())
        )

"""Read and write WARC 1.1 archives, deduplicating payloads with revisit records.

Each record is a separate gzip member, so it can be fetched by offset and length.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.functions.sql import named_columns
from plumbline.llm.batches import text_slices
from plumbline.llm.documents import sanitize_text
from plumbline.llm.file_sets import (
    BUFFER_BYTES,
    commit_manifest,
    create_file,
    new_file_name,
    open_file,
    read_manifest,
    count_read_tasks,
)
from plumbline.llm.narrow_tables import build_lookup
from plumbline.sources.files import get_qualified_uri

# Constants defined by the WARC standard.
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
BLANK_LINE = b"\r\n\r\n"

NO_URL = "about:blank"
FILE_BYTES = 1_000_000_000
GZIP_WBITS = 31
READ_BYTES = 1 << 14
RECORDS_PER_BATCH = 256
PAYLOAD_BYTES_PER_BATCH = 4 << 20

RECORD_SCHEMA = (
    "page_id long, url string, captured_at timestamp, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, file string, offset long, length long"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a record for each row (``page_id``, ``url``, ``html``) and return the manifest.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the lowest id is written as a
    response and the rest as revisits. Grouping uses digests only, so pages are not shuffled as
    long as few payloads are duplicated. Files roll over once they reach ``file_bytes``.

    Null html becomes an empty payload, and long html is not truncated. A null or empty URL becomes
    ``about:blank``, and spaces, control and non-ASCII characters are percent-encoded. A null
    timestamp defaults to the epoch. A null id is never chosen as the lowest, and rows tied for the
    lowest id are all responses. Empty input produces no files, and other columns are ignored.
    """
    uri = get_qualified_uri(pages.sparkSession, folder)
    captures = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        F.coalesce(captured_at.cast("timestamp"), F.timestamp_seconds(F.lit(0))).alias(
            "time"
        ),
        sanitize_text("html").cast("binary").alias("payload"),
    ).selectExpr("*", "sha2(payload, 256) AS content")
    originals = (
        captures.filter(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(
            *named_columns(
                original="min(struct(page_id, url, time)) FILTER (WHERE page_id IS NOT NULL)",
                copies="count(*)",
            )
        )
        .filter("copies > 1")
        .drop("copies")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch[chunk].to_pylist()
            for batch in batches
            for chunk in text_slices(batch["payload"])
        )
        for first in rows:
            name, n_records = new_file_name(".warc.gz"), 0
            with create_file(f"{uri}/{name}") as stream:
                stream.write(_build_info_record(name, first["time"]))
                for row in chain([first], rows):
                    stream.write(_build_page_record(row))
                    n_records += 1
                    if (size := stream.tell()) >= file_bytes:
                        break
            yield pa.RecordBatch.from_pylist(
                [{"name": name, "n_records": n_records, "size": size}]
            )

    joined_df = (
        build_lookup(originals, "content").attach(captures, "page_id").drop("content")
    )
    file_stats = joined_df.mapInArrow(
        write_partition, "name string, n_records long, size long"
    )
    return commit_manifest(file_stats, folder)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Return one row per response or revisit record, with its file, offset and length.

    Size and digest (base32 SHA-1) describe the full payload, even for revisits. A revisit has a
    null ``payload``, and its ``refers_to`` is the response's page id. A truncated file or a digest
    mismatch fails the job. Each task buffers a few megabytes of payloads at a time, plus its
    largest payload.
    """
    uri = get_qualified_uri(spark, folder)
    schema = StructType.fromDDL(RECORD_SCHEMA + ", payload binary" * payloads)
    arrow_schema = to_arrow_schema(schema)

    def read_records(name: str) -> Iterator[dict[str, Any]]:
        with pa.BufferedInputStream(open_file(f"{uri}/{name}"), BUFFER_BYTES) as stream:
            for offset, length, member in _gzip_members(stream):
                if capture := parse_record(member):
                    yield capture | {"file": name, "offset": offset, "length": length}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = chain.from_iterable(batch["name"].to_pylist() for batch in batches)
        for captures in _batch_captures(chain.from_iterable(map(read_records, names))):
            yield pa.RecordBatch.from_pylist(captures, arrow_schema)

    manifest = read_manifest(spark, folder)
    return (
        manifest.select("name")
        .repartition(count_read_tasks(manifest))
        .mapInArrow(read_partition, schema)
    )


def parse_record(record: bytes) -> dict[str, Any] | None:
    """Parse a decompressed record, returning None unless it is a response or revisit."""
    headers, body = _split_message(record)
    record_type = headers["warc-type"]
    if record_type not in ("response", "revisit"):
        return None
    http_headers, payload = _split_message(body[: int(headers["content-length"])])
    digest = headers["warc-payload-digest"]
    if record_type == "response" and digest != _digest(payload):
        raise ValueError(
            f"The payload of {headers['warc-record-id']} does not match its digest."
        )
    page_id, refers_to = (
        headers.get(name) for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["warc-target-uri"],
        "captured_at": datetime.fromisoformat(headers["warc-date"]),
        "record_type": record_type,
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload)
            if record_type == "response"
            else int(http_headers["content-length"])
        ),
        "payload_digest": digest.removeprefix("sha1:"),
        "payload": payload if record_type == "response" else None,
    }


def _batch_captures(
    captures: Iterable[dict[str, Any]],
) -> Iterator[list[dict[str, Any]]]:
    """Batch captures by count and payload size. A batch's last item may exceed the byte limit."""
    batch, batch_bytes = [], 0
    for capture in captures:
        batch.append(capture)
        batch_bytes += len(capture["payload"] or b"")
        if len(batch) == RECORDS_PER_BATCH or batch_bytes >= PAYLOAD_BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _build_info_record(file_name: str, timestamp: datetime) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": _format_date(timestamp),
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: plumbline\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: Mapping[str, Any]) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = _digest(payload)
    record_id, url, date = _record_reference(page, digest)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": HTTP_RESPONSE,
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header_bytes = _serialize_headers("HTTP/1.1 200 OK", http_headers)
    if original is None or original["page_id"] == page["page_id"]:
        return _serialize_record(headers, http_header_bytes + payload)
    record_id, url, date = _record_reference(original, digest)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id,
        "WARC-Refers-To-Target-URI": url,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(headers | revisit_headers, http_header_bytes)


def _record_reference(page: Mapping[str, Any], digest: str) -> tuple[str, str, str]:
    """Return a deterministic record id, URL and date that revisits in any task can reference."""
    url = quote(page["url"], safe=string.punctuation) or NO_URL
    date = _format_date(page["time"])
    return _record_id(f"{page['page_id']} {url} {date} {digest}"), url, date


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_date(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).isoformat().replace("+00:00", "Z")


def _digest(data: bytes) -> str:
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
    )


def _serialize_record(headers: dict[str, Any], block: bytes) -> bytes:
    header_bytes = _serialize_headers(VERSION, headers | {"Content-Length": len(block)})
    return zlib.compress(header_bytes + block + BLANK_LINE, level=3, wbits=GZIP_WBITS)


def _serialize_headers(start_line: str, headers: Mapping[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(BLANK_LINE)
    headers = (line.partition(":") for line in header_bytes.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in headers}, body


def _gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = [decompressor.decompress(buffer)]
        length = len(buffer)
        while not decompressor.eof:
            if not (buffer := stream.read(READ_BYTES)):
                raise EOFError(f"The archive ends inside the record at byte {offset}.")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer)
        buffer = decompressor.unused_data
        length -= len(buffer)
        yield offset, length, b"".join(chunks)
        offset += length

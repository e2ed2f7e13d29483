"""Tests for WARC files and the capture index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import random
import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from plumbline.llm import warc
from plumbline.llm.capture_index import build_capture_index, merge_runs, url_key
from plumbline.llm.queries import archived_pages
from plumbline.llm.queries_sql import RECORD_TYPES
from plumbline.llm.warc import parse_record, read_warc, write_warc
from tests.llm.corpus import random_text, read_sample_table, with_clashing_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_by_key,
    create_df,
    collect_records,
    rows,
)

NOON = at("2024-01-30T12:00:00.000007")
EMBEDDED_WARC_HEADER = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def round_trip_warc(spark, output_dir, input_rows, **options):
    pages_df = create_df(
        spark, "page_id long, url string, html string, fetched timestamp", input_rows
    )
    write_warc(
        with_clashing_columns(pages_df).coalesce(2),
        str(output_dir),
        F.col("fetched"),
        **options,
    )
    return read_warc(spark, str(output_dir))


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    long_text = random_text(100_000)
    input_rows = [
        (7, "http://a.example/x", EMBEDDED_WARC_HEADER, NOON),
        (3, "http://a.example/ü b\r\nWARC-Type: revisit", EMBEDDED_WARC_HEADER, NOON),
        (None, None, EMBEDDED_WARC_HEADER, None),
        (0, "", None, NOON),
        (5, "u", "", NOON),
        (9, "u", long_text, NOON),
        (9, "u", long_text, NOON),
    ]
    captures_df = round_trip_warc(spark, tmp_path, input_rows)
    size = len(EMBEDDED_WARC_HEADER.encode())
    encoded_url = "http://a.example/%C3%BC%20b%0D%0AWARC-Type:%20revisit"
    assert_same_rows(
        rows(captures_df.drop("file", "offset", "length")),
        [
            (
                7,
                "http://a.example/x",
                NOON,
                "revisit",
                3,
                size,
                digest(EMBEDDED_WARC_HEADER),
                None,
            ),
            (
                3,
                encoded_url,
                NOON,
                "response",
                None,
                size,
                digest(EMBEDDED_WARC_HEADER),
                EMBEDDED_WARC_HEADER.encode(),
            ),
            (
                None,
                "about:blank",
                at("1970-01-01"),
                "revisit",
                3,
                size,
                digest(EMBEDDED_WARC_HEADER),
                None,
            ),
            (0, "about:blank", NOON, "response", None, 0, digest(""), b""),
            (5, "u", NOON, "revisit", 0, 0, digest(""), None),
            *[
                (
                    9,
                    "u",
                    NOON,
                    "response",
                    None,
                    len(long_text),
                    digest(long_text),
                    long_text.encode(),
                )
            ]
            * 2,
        ],
    )


def test_files_roll_over_and_records_are_readable_by_offset(spark, tmp_path):
    input_rows = [
        (n, f"http://a.example/{n}", "tiny" if n % 2 else "larger", NOON)
        for n in range(20)
    ]
    records = collect_records(
        round_trip_warc(
            spark, tmp_path, input_rows, min_revisit_bytes=5, file_bytes=1500
        )
    )
    assert Counter(record["refers_to"] for record in records) == {None: 11, 0: 9}
    assert len({record["file"] for record in records}) > 4
    raw_records = {}
    for record in records:
        data = (tmp_path / record["file"]).read_bytes()
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        raw_records[record["page_id"]] = gzip.decompress(
            data[record["offset"] :][: record["length"]]
        )
    assert all(
        parse_record(raw)["page_id"] == page_id for page_id, raw in raw_records.items()
    )
    response_id = raw_records[0].split(b"WARC-Record-ID: ")[1].split()[0]
    assert b"WARC-Refers-To: " + response_id in raw_records[18]
    with pytest.raises(ValueError, match="digest"):
        parse_record(raw_records[0].replace(b"larger", b"forged"))


def test_revisit_target_is_unique_when_responses_share_id_url_and_timestamp(
    spark, tmp_path
):
    round_trip_warc(
        spark,
        tmp_path,
        [(1, "u", "old", NOON), (1, "u", "new", NOON), (2, "v", "new", NOON)],
    )
    data = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    (target_id,) = re.findall(rb"WARC-Refers-To: (\S+)", data)
    (target_record,) = (
        record
        for record in data.split(b"WARC/1.1")
        if b"Record-ID: " + target_id in record
    )
    assert parse_record(target_record)["payload"] == b"new"


def test_batches_are_limited_by_payload_bytes_and_record_count():
    large_response = {"payload": bytes(warc.PAYLOAD_BYTES_PER_BATCH // 2)}
    revisit = {"payload": None}
    batches = warc._batch_captures(
        [large_response] * 4 + [revisit] * (warc.RECORDS_PER_BATCH + 1)
    )
    assert list(map(len, batches)) == [2, 2, warc.RECORDS_PER_BATCH, 1]


def test_truncated_archive_raises_instead_of_dropping_records(spark, tmp_path):
    captures_df = round_trip_warc(spark, tmp_path, [(1, "u", "page", NOON)])
    (file,) = tmp_path.glob("*.warc.gz")
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(PythonException, match="ends inside"):
        captures_df.collect()


def test_empty_input_produces_no_archives_and_an_empty_index(spark, tmp_path):
    assert (
        rows(build_capture_index(round_trip_warc(spark, tmp_path, []).drop("payload")))
        == []
    )
    assert not list(tmp_path.glob("*.gz"))


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merges_any_number_of_sorted_runs(count):
    rng = random.Random(count)
    runs = [
        sorted(rng.choices(["", *"abcdef"], k=rng.randint(0, 9))) for _ in range(count)
    ]
    assert list(merge_runs(runs)) == sorted(entry for run in runs for entry in run)


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "HTTPS://user:pw@WWW.Shop.Example.com:443/A/b?y=2&x=1#top": "com,example,shop)/a/b?x=1&y=2",
        "http://example.com": "com,example)/",
        "example.com:8080/a b?": "com,example:8080)/a%20b",
        None: ")/",
    }
    urls_df = create_df(spark, "url string", [(url,) for url in expected])
    assert collect_by_key(urls_df, "url", url_key("url")) == expected


def test_captures_are_sorted_and_numbered_across_partitions_with_url_skew(
    spark, configure
):
    configure("spark.sql.session.timeZone", "America/New_York")
    rng = random.Random(0)
    paths = ["hot"] * 10 + ["", "hot/1", "hot!", "é", "😀", "\uffff", *"abcxyz"]
    input_rows = [
        (
            rng.randrange(-9, 9),
            rng.choice(paths),
            NOON - timedelta(rng.randrange(30_000)),
        )
        for _ in range(900)
    ]
    input_rows += [(None, "a", None), (1, "a", NOON), (1, "a", NOON), (-2, "a", NOON)]
    captures_df = create_df(
        spark,
        "page_id long, url string, captured_at timestamp",
        [
            (page_id, f"http://a.example/{path}", timestamp)
            for page_id, path, timestamp in input_rows
        ],
    )
    index_df = build_capture_index(captures_df, run_captures=50, range_captures=40)
    capture_counts, expected = Counter(), []
    for page_id, path, timestamp in sorted(
        input_rows, key=lambda r: (r[1], r[2] is not None, r[2], r[0])
    ):
        capture_counts[path] += 1
        capture = {
            "page_id": page_id,
            "url": f"http://a.example/{path}",
            "captured_at": timestamp,
        }
        expected.append(
            (
                capture_counts.total(),
                f"example,a)/{path}",
                capture_counts[path],
                capture,
            )
        )
    assert [tuple(record.values()) for record in collect_records(index_df)] == expected
    assert max(Counter(rows(index_df, "spark_partition_id()")).values()) < 50


def test_archived_pages_matches_reference_sql_and_page_digests(spark, small_tables):
    archived_df = archived_pages(spark, small_tables)
    record_types_df = archived_df.select(
        "page_id", "payload_bytes", "record_type", "refers_to"
    )
    assert_matches_sql(record_types_df, RECORD_TYPES, small_tables)
    pages = read_sample_table(small_tables, "pages", "page_id", "html")
    assert collect_by_key(archived_df, "page_id", "payload_digest") == {
        page_id: digest(html) for page_id, html in pages
    }

"""Build a web archive index, ordered by URL key and capture time, with an external merge sort.

Each task sorts its captures into runs of bounded size, which are materialized. Boundaries sampled
from the runs split every run into the same ranges, and one task per range merges the segments
with a loser tree. Boundaries are full entries rather than URL keys, so even a heavily skewed URL
can be split across partitions.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from plumbline.functions.sql import literal, named_columns
from plumbline.operators.ranking import number_rows
from plumbline.session import cut_lineage

CAPTURES_PER_RUN = 100_000
CAPTURES_PER_RANGE = 200_000
MAX_RANGES = 200_000
SAMPLES_PER_RANGE = 64
CAPTURES_PER_BATCH = 10_000

# Extracts a URL's host, port, path and query, skipping the scheme, user info, "www" and fragment.
URL_PARTS = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"([^/?#:]*)(?::(?:80|443)(?!\d))?([^/?#]*)/?([^?#]*)\??([^#]*)"
)
JSON_OPTIONS = literal({"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"})


def url_key(url: str) -> str:
    """SQL for a sort key such as ``com,example)/a?x=1&y=2``, which keeps each site together.

    Case, scheme, ``www``, default ports, fragments and the order of arguments play no part.
    """
    normalized = (
        f"regexp_replace(lower(coalesce({url}, '')), {literal(r'[\x00-\x20]')}, '%20')"
    )
    host, port, path, query = (
        f"regexp_extract({normalized}, {literal(URL_PARTS)}, {group})"
        for group in range(1, 5)
    )
    sorted_query = f"array_join(sort_array(split(nullif({query}, ''), '&')), '&')"
    site = f"array_join(reverse(split({host}, '[.]')), ',') || {port}"
    return f"concat_ws('?', {site} || ')/' || {path}, {sorted_query})"


def build_capture_index(
    captures: DataFrame,
    run_captures: int = CAPTURES_PER_RUN,
    range_captures: int = CAPTURES_PER_RANGE,
) -> DataFrame:
    """Sort and number the captures returned by ``read_warc`` (without payloads).

    Rows are ordered by ``url_key``, ``captured_at`` and ``page_id``, nulls first, with the other
    columns as tie-breakers. ``position`` is the 1-based global row number, ``capture_no`` is the
    row number within a URL key, and ``capture`` holds the original row. The order holds across
    partitions. Duplicates are preserved, and empty input yields no rows.
    """
    sc = captures.sparkSession.sparkContext
    runs = cut_lineage(_build_sorted_runs(captures, run_captures))
    total = runs.selectExpr("coalesce(sum(size(entries)), 0)").first()[0]
    range_size = min(range_captures, total // sc.defaultParallelism)
    boundaries_bc = sc.broadcast(
        _compute_range_boundaries(runs, max(range_size, total // MAX_RANGES) + 1)
    )
    segments = _partition_runs(runs, boundaries_bc)
    offsets_bc = sc.broadcast(_compute_range_offsets(segments, boundaries_bc.value))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position, key, capture_no = offsets_bc.value[TaskContext.get().partitionId()]
        sorted_segments = [
            segment for batch in batches for segment in batch["entries"].to_pylist()
        ]
        for entries in batched(merge_runs(sorted_segments), CAPTURES_PER_BATCH):
            rows = []
            for entry in entries:
                entry_key, _, capture = entry.split(" ", 2)
                position, key, capture_no = (
                    position + 1,
                    entry_key,
                    capture_no + 1 if entry_key == key else 1,
                )
                rows.append((position, key, capture_no, capture))
            column_names = ["position", "url_key", "capture_no", "capture"]
            yield pa.record_batch(
                [pa.array(column) for column in zip(*rows)], column_names
            )

    merged_df = segments.repartitionById(
        len(boundaries_bc.value) + 1, "range"
    ).mapInArrow(
        merge_partition,
        "position long, url_key string, capture_no long, capture string",
    )
    capture_expr = f"from_json(capture, {literal(captures.schema.toDDL())}, {JSON_OPTIONS}) AS capture"
    return merged_df.selectExpr("position", "url_key", "capture_no", capture_expr)


def merge_runs(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """K-way merge sorted runs with a loser tree, using one comparison per level for each entry.

    Each internal node stores the run that lost its comparison. After the winning run emits an
    entry, only the comparisons on the path from its leaf to the root are repeated.
    """
    if not runs:
        return
    iterators = list(map(iter, runs))
    num_runs = len(runs)
    heads = [next(iterator, None) for iterator in iterators]

    def precedes(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _build_sorted_runs(captures: DataFrame, run_size: int) -> DataFrame:
    """Return one row per sorted run. Entries are sortable strings: URL key, time and id, JSON."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch["entry"].to_pylist() for batch in batches)
        for run in batched(entries, run_size):
            yield pa.record_batch({"entries": [sorted(run)]})

    secondary_key = f"{_to_sortable_hex('unix_micros(captured_at)')} || {_to_sortable_hex('page_id')}"
    entry = f"concat_ws(' ', {url_key('url')}, {secondary_key}, to_json(struct(*), {JSON_OPTIONS}))"
    return captures.selectExpr(f"{entry} AS entry").mapInArrow(
        sort_partition, "entries array<string>"
    )


def _to_sortable_hex(expr: str) -> str:
    return f"coalesce(lpad(hex({expr} ^ shiftleft(1L, 63)), 16, '0'), '-')"


def _key(entry: str) -> str:
    return entry[: entry.index(" ")]


def _compute_range_boundaries(runs: DataFrame, range_size: int) -> list[str]:
    """Sample the runs and return the lower bound of every range except the first."""
    stride = max(range_size // SAMPLES_PER_RANGE, 1)
    entries = runs.selectExpr("posexplode(entries) AS (place, entry)")
    sample_df = entries.filter(f"pmod(xxhash64(entry, place), {stride}) = 0")
    numbered_df = number_rows(sample_df, ["entry", "place"], "number", keep=["entry"])
    boundary_rows = numbered_df.filter(f"number % {range_size // stride} = 0").collect()
    return sorted({row.entry for row in boundary_rows})


def _partition_runs(runs: DataFrame, boundaries_bc: Broadcast) -> DataFrame:
    """Split each run by range. ``tail`` counts the entries with the next range's first URL key."""

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boundaries = boundaries_bc.value
        next_keys = [*map(_key, boundaries), None]
        for run in chain.from_iterable(batch["entries"] for batch in batches):
            grouped = groupby(
                run.as_py(), lambda entry: bisect_right(boundaries, entry)
            )
            segments = {range_id: list(entries) for range_id, entries in grouped}
            tail_counts = [
                list(map(_key, segments[range_id])).count(next_keys[range_id])
                for range_id in segments
            ]
            columns = [
                pa.array(list(segments), pa.int32()),
                list(segments.values()),
                tail_counts,
            ]
            yield pa.record_batch(columns, ["range", "entries", "tail"])

    return runs.mapInArrow(split_runs, "range int, entries array<string>, tail long")


def _compute_range_offsets(
    segments: DataFrame, boundaries: Sequence[str]
) -> list[tuple[int, str | None, int]]:
    """Return each range's global row offset, first URL key, and row offset within that key."""
    totals = segments.groupBy("range").agg(
        *named_columns(size="sum(size(entries))", tail="sum(tail)")
    )
    counts_by_range = {
        range_id: (size, tail) for range_id, size, tail in totals.collect()
    }
    offsets = [(0, None, 0)]
    for range_id, next_key in enumerate(map(_key, boundaries)):
        (position, key, key_offset), (size, tail) = offsets[-1], counts_by_range.get(
            range_id, (0, 0)
        )
        offsets.append(
            (position + size, next_key, tail + key_offset * (key == next_key))
        )
    return offsets

"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor-points algorithm.

Anchors are the codewords of a Hamming code: words whose set-bit positions XOR to zero. The
covering radius is 1, since flipping the bit indexed by this XOR (the syndrome) maps any other
word to its nearest anchor. Each fingerprint is replicated to every anchor within the covering
radius plus the threshold. That includes the nearest anchor of each of its neighbours, where the
pair is compared.

At most 64 fingerprints share a nearest anchor, so the work is linear in the fingerprint count.
At threshold 2, each fingerprint has about 680 anchors. To reduce shuffle volume, anchors are
bucketed by bit prefix (the ``district`` column): a fingerprint is shuffled once per bucket and
expanded to that bucket's anchors locally. Buckets skewed by near duplicates are split using a
longer prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.llm.batches import is_run_start, concat_ranges, slices_by_size
from plumbline.llm.narrow_tables import build_lookup
from plumbline.operators.frames import union_all

COVERING_RADIUS = 1
MAX_THRESHOLD = 3

HOMES_PER_DISTRICT = 512
MAX_DISTRICT_ROWS = 1_000_000
FINGERPRINTS_PER_TASK = 50_000
COPIES_AT_ONCE = 250_000

# With a 58-bit prefix, a bucket contains at most eight anchors.
LEAST_BITS, FURTHER_BITS, MOST_BITS = 10, 12, 58


def find_hamming_pairs(fingerprints_df: DataFrame, threshold: int) -> DataFrame:
    """Find all fingerprint pairs (``left``, ``right``) within Hamming distance ``threshold``.

    The ``fingerprint`` column must contain distinct longs. The input is scanned several times,
    so materialize it first.
    """
    if not 0 <= threshold <= MAX_THRESHOLD:
        raise ValueError(f"The threshold must lie between 0 and {MAX_THRESHOLD} bits.")
    row_count = fingerprints_df.count()
    parallelism = fingerprints_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, row_count // FINGERPRINTS_PER_TASK)
    pending_df = fingerprints_df.selectExpr(
        "0L AS district", "fingerprint"
    ).repartition(num_partitions)
    parent_bits = 0
    bits = max(LEAST_BITS, (row_count // HOMES_PER_DISTRICT).bit_length())
    pair_dfs = []
    while True:
        bucketed_df = _replicate_to_buckets(
            pending_df, _BucketExpander(threshold, parent_bits, bits)
        )
        bucket_sizes_df = bucketed_df.groupBy("district").count()
        skewed_buckets = build_lookup(
            bucket_sizes_df.filter(f"count > {MAX_DISTRICT_ROWS}"), "district"
        )
        if not skewed_buckets.size_in_bytes or bits == MOST_BITS:
            return union_all(
                [
                    *pair_dfs,
                    _compare_within_buckets(
                        bucketed_df, threshold, bits, num_partitions
                    ),
                ]
            )
        flagged_df = skewed_buckets.attach(bucketed_df, "fingerprint")
        pair_dfs.append(
            _compare_within_buckets(
                flagged_df.filter("count IS NULL").drop("count"),
                threshold,
                bits,
                num_partitions,
            )
        )
        pending_df = flagged_df.filter("count IS NOT NULL").drop("count")
        parent_bits = bits
        bits = min(bits + FURTHER_BITS, MOST_BITS)


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome, the XOR of its set-bit positions."""
    syndromes = np.zeros_like(words)
    for bit in range(6):
        parity_mask = sum(
            1 << position for position in range(64) if position >> bit & 1
        )
        syndromes |= (np.bitwise_count(words & np.uint64(parity_mask)) & 1) << bit
    return syndromes


def nearest_anchors(words: np.ndarray) -> np.ndarray:
    """Return the nearest anchor for each word."""
    position = compute_syndromes(words)
    return words ^ (position > 0).astype(np.uint64) << position


class _BucketExpander:
    """Replicates fingerprints from ``known``-bit prefix buckets to ``wanted``-bit sub-buckets.

    XORing a fingerprint with a mask yields an anchor if and only if both have the same syndrome.
    All low-weight masks are therefore precomputed and indexed by syndrome and ``known``-bit prefix.
    """

    def __init__(self, threshold: int, known: int, wanted: int) -> None:
        self._known = _prefix_mask(known)
        self._wanted = _prefix_mask(wanted)
        masks = np.zeros(1, np.uint64)
        for _ in range(COVERING_RADIUS + threshold):
            masks = np.union1d(
                masks, masks[:, None] | 1 << np.arange(64, dtype=np.uint64)
            )
        keys = self._key(masks, masks)
        masks = masks & self._wanted
        order = np.argsort(keys, kind="stable")
        unique_indices = order[is_run_start(keys[order]) | is_run_start(masks[order])]
        self._keys = keys[unique_indices]
        self._flips = masks[unique_indices]

    def replicate(
        self, buckets: np.ndarray, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sub-bucket ids and their replicated fingerprints in chunks of bounded size."""
        starts, counts = _search_sorted(
            self._keys, self._key(fingerprints, buckets ^ fingerprints)
        )
        for chunk in slices_by_size(counts, COPIES_AT_ONCE):
            replicas = np.repeat(fingerprints[chunk], counts[chunk])
            yield replicas & self._wanted ^ self._flips[
                concat_ranges(starts[chunk], counts[chunk])
            ], replicas

    def _key(self, words: np.ndarray, masks: np.ndarray) -> np.ndarray:
        return (
            compute_syndromes(words) << MOST_BITS
            | (masks & self._known) >> 64 - MOST_BITS
        )


def _replicate_to_buckets(df: DataFrame, expander: _BucketExpander) -> DataFrame:
    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buckets, replicas in expander.replicate(*_to_unsigned_arrays(batch)):
                yield _to_signed_batch(district=buckets, fingerprint=replicas)

    return df.mapInArrow(replicate, "district long, fingerprint long")


def _compare_within_buckets(
    df: DataFrame, threshold: int, bits: int, num_partitions: int
) -> DataFrame:
    anchor_expander = _BucketExpander(threshold, bits, 64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, fingerprints in map(
            _to_unsigned_arrays, _rebatch_by_bucket(batches)
        ):
            nearest = nearest_anchors(fingerprints)
            local_indices = np.flatnonzero(nearest & _prefix_mask(bits) == buckets)
            local_indices = local_indices[np.argsort(nearest[local_indices])]
            local_fingerprints = fingerprints[local_indices]
            nearest = nearest[local_indices]
            for anchors, replicas in anchor_expander.replicate(buckets, fingerprints):
                starts, counts = _search_sorted(nearest, anchors)
                matches = np.flatnonzero(counts)
                left = local_fingerprints[
                    concat_ranges(starts[matches], counts[matches])
                ]
                right = np.repeat(replicas[matches], counts[matches])
                is_near_pair = (left < right) & (
                    np.bitwise_count(left ^ right) <= threshold
                )
                yield _to_signed_batch(
                    left=left[is_near_pair], right=right[is_near_pair]
                )

    sorted_df = df.repartition(num_partitions, "district").sortWithinPartitions(
        "district"
    )
    return sorted_df.mapInArrow(compare, "left long, right long")


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no bucket spans a batch boundary."""
    buffered = []
    for batch in batches:
        buckets = batch["district"].to_numpy()
        if last_bucket_start := int(np.searchsorted(buckets, buckets[-1])):
            buffered.append(batch[:last_bucket_start])
        if buffered and buffered[-1]["district"][-1].as_py() != buckets[-1]:
            yield pa.concat_batches(buffered)
            buffered = []
        buffered.append(batch[last_bucket_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and occurrence count of each value in a sorted array."""
    starts = np.searchsorted(sorted_array, values)
    return starts, np.searchsorted(sorted_array, values, side="right") - starts


def _prefix_mask(bits: int) -> np.uint64:
    return np.uint64((1 << 64) - (1 << 64 - bits))


def _to_unsigned_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        batch[name].to_numpy().view(np.uint64) for name in ("district", "fingerprint")
    ]


def _to_signed_batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: values.view(np.int64) for name, values in columns.items()}
    )

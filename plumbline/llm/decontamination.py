"""Detect benchmark passages in training data, allowing for word substitutions.

Fixed masks slide over the training and benchmark tokens. The tokens at a mask's 1 positions are
hashed into a spaced seed, which is unaffected by substitutions at its 0 positions. The two sides
are joined on seed, and each candidate is verified by comparing the surrounding tokens. The masks
guarantee that every overlap within the tolerance has an intact seed: there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.sql import named_columns
from plumbline.llm.batches import to_list_array, owners, text_slices
from plumbline.llm.documents import text_hash, sanitize_text, join_doc_attributes
from plumbline.llm.narrow_tables import build_lookup, materialize
from plumbline.llm.words import hash_tokens, masked_hashes
from plumbline.operators.frames import compute_once, with_columns
from plumbline.operators.ranking import get_first_per_group

# Each seed has a fixed size of about 200 bytes, including its context tokens.
BROADCAST_SEEDS = 100_000
SALTS = 32

SIEVE_BITS_PER_SEED = 256
MAX_SIEVE_BITS = 1 << 28

DOCUMENT = ("doc_id", "text_hash")


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap thresholds and the spaced seed masks used to find candidates.

    Two texts overlap if they match over ``window`` consecutive tokens with at most
    ``substitutions`` mismatches. A benchmark item too short for that must match exactly and in
    full. Items shorter than ``min_item_tokens`` are not evidence of leakage and are ignored.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "11001110011")
    min_item_tokens: int = 8

    def __post_init__(self) -> None:
        if self.window > 32 or not all(
            mask[0] == mask[-1] == "1" for mask in self.masks
        ):
            raise ValueError(
                "Masks begin and end with 1, and the window is 32 tokens at most."
            )
        if not any(
            "0" not in mask and len(mask) <= self.min_item_tokens for mask in self.masks
        ):
            raise ValueError(
                "One mask must be unbroken and fit into the shortest item."
            )
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if all(
                any(seed >> pos & 1 for pos in mismatches) for seed in shifted_masks
            ):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatches}."
                )

    @property
    def surroundings(self) -> range:
        """Token offsets, relative to a seed's start, covering every window that can contain it."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per alignment of a document with a benchmark item (``item_id``, ``text``).

    ``first_token`` and ``end_token`` bound the verified seeds within the document, and
    ``equal_tokens`` counts the matching positions in the best window. Tokens are case-insensitive
    runs of letters and digits. A passage shared by several items is reported once, for the lowest
    ``item_id``, so templated items do not cause join fan-out.

    Texts are never shuffled, and a bounded-size Bloom filter drops nearly all seeds of clean text
    before the join.
    """
    benchmark_seeds = materialize(_benchmark_seeds(benchmark, seeds))
    num_seeds = benchmark_seeds.count()
    texts = docs.select(
        "doc_id", text_hash().alias("text_hash"), sanitize_text().alias("text")
    )
    doc_seeds = _explode_seeds(
        texts, seeds, _build_bloom_filter(benchmark_seeds, num_seeds)
    ).drop("n_tokens", "span")
    if num_seeds <= BROADCAST_SEEDS:
        candidates = doc_seeds.join(F.broadcast(benchmark_seeds), "seed")
    else:
        salted_df = with_columns(
            doc_seeds, salt=f"int(pmod(xxhash64(doc_id, position), {SALTS}))"
        )
        replicated_df = with_columns(
            benchmark_seeds, salt=f"explode(sequence(0, {SALTS - 1}))"
        )
        candidates = salted_df.join(replicated_df.hint("merge"), ["seed", "salt"])
    compared_df = compute_once(candidates, "equal_bits", _match_bitmask(seeds))
    scored_df = with_columns(compared_df, equal_tokens=_max_window_matches(seeds))
    verified_df = scored_df.filter("equal_tokens >= needed")
    return (
        verified_df.groupBy(
            *DOCUMENT, "item_id", *named_columns(shift="position - item_position")
        )
        .agg(
            *named_columns(
                first_token="min(position)",
                end_token="max(position + span)",
                equal_tokens="max(equal_tokens)",
            )
        )
        .drop("shift")
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlaps`` and the longest overlap for each row.

    ``item_id`` and ``overlap_tokens`` describe the longest overlap; ties go to the lowest item id.
    Null or empty text is never flagged, and an empty benchmark flags nothing. Long texts are
    searched in full. Each row is evaluated on its own text, even if its id is null or duplicated.
    Empty input yields no rows, and other columns are ignored.
    """
    longest_expr = "min(struct(first_token - end_token AS shortness, item_id))"
    overlap_stats = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy(*DOCUMENT)
        .agg(*named_columns(n_overlaps="count(*)", longest=longest_expr))
    )
    doc_keys = docs.select("doc_id", text_hash().alias("text_hash"))
    return (
        build_lookup(overlap_stats, *DOCUMENT)
        .attach(doc_keys, "doc_id")
        .selectExpr(
            "doc_id",
            "n_overlaps IS NOT NULL AS contaminated",
            "coalesce(n_overlaps, 0) AS n_overlaps",
            "coalesce(-longest.shortness, 0) AS overlap_tokens",
            "longest.item_id",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``mark_contaminated`` would flag, preserving all columns."""
    overlap_counts = find_overlaps(docs, benchmark, seeds).groupBy(*DOCUMENT).count()
    lookup = build_lookup(overlap_counts, *DOCUMENT)
    joined_df = join_doc_attributes(
        docs, lookup, doc_id=F.col("doc_id"), text_hash=text_hash()
    )
    return joined_df.filter("count IS NULL").select("row.*")


def _benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    items = benchmark.select("item_id", sanitize_text().alias("text"))
    item_seeds = (
        _explode_seeds(items, seeds, lambda hashes: np.arange(len(hashes)))
        .filter(f"n_tokens >= {seeds.min_item_tokens}")
        .selectExpr(
            "seed",
            "span",
            "around AS item_around",
            f"least(n_tokens, {seeds.window - seeds.substitutions}) AS needed",
            "item_id",
            "position AS item_position",
        )
    )
    dedup_keys = ["seed", "span", "item_around", "needed"]
    return get_first_per_group(
        item_seeds, dedup_keys, ["item_id", "item_position"]
    ).drop("copies")


def _explode_seeds(
    texts: DataFrame,
    seeds: SpacedSeeds,
    seed_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Explode ``text`` into one row per selected seed, with zero-padded context token hashes."""
    keys_df = texts.drop("text")
    column_names = [*keys_df.columns, "seed", "position", "span", "n_tokens", "around"]

    def extract_seeds(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens, offsets = hash_tokens(batch["text"])
        token_to_row = owners(offsets)
        for mask in seeds.masks:
            hashes, positions = masked_hashes(tokens, token_to_row, mask)
            selected = seed_filter(hashes)
            hashes = hashes[selected]
            positions = positions[selected]
            rows = token_to_row[positions]
            starts, ends = offsets[rows], offsets[rows + 1]
            context_indices = positions[:, None] + np.array(seeds.surroundings)
            in_bounds = (context_indices >= starts[:, None]) & (
                context_indices < ends[:, None]
            )
            context = (
                tokens.view(np.int64).take(context_indices, mode="clip") * in_bounds
            ).ravel()
            columns = [
                *batch.drop_columns("text").take(rows).columns,
                hashes.view(np.int64),
                positions - starts,
                np.full(len(rows), len(mask)),
                ends - starts,
                to_list_array(
                    context, np.arange(len(rows) + 1) * len(seeds.surroundings)
                ),
            ]
            yield pa.record_batch(columns, column_names)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                yield from extract_seeds(batch[rows])

    seed_schema = (
        "seed long, position long, span long, n_tokens long, around array<long>"
    )
    return texts.mapInArrow(
        hash_batches, ", ".join([*map(" ".join, keys_df.dtypes), seed_schema])
    )


def _build_bloom_filter(
    benchmark_seeds: DataFrame, count: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a two-probe Bloom filter as a function that returns the indices of possible matches."""
    index_mask = (
        min(1 << (SIEVE_BITS_PER_SEED * (count + 1)).bit_length(), MAX_SIEVE_BITS) - 1
    )
    nonzero_words = (
        benchmark_seeds.selectExpr(
            "explode(array(seed, shiftright(seed, 32))) AS probe"
        )
        .groupBy(*named_columns(word=f"shiftright(probe & {index_mask}, 6)"))
        .agg(*named_columns(bits="bit_or(shiftleft(1L, int(probe & 63)))"))
        .toArrow()
    )
    bitset = np.zeros(index_mask // 64 + 1, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitset_bc = benchmark_seeds.sparkSession.sparkContext.broadcast(
        bitset.view(np.uint64)
    )

    def is_set(probes: np.ndarray) -> np.ndarray:
        word_indices = (probes.view(np.int64) & index_mask) >> 6
        return (bitset_bc.value.take(word_indices) >> (probes & 63) & 1) == 1

    def find_candidates(hashes: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(is_set(hashes))
        return candidates[is_set(hashes[candidates] >> 32)]

    return find_candidates


def _match_bitmask(seeds: SpacedSeeds) -> str:
    """Return SQL for a bitmask of the context positions where both sides have the same token."""
    return " | ".join(
        f"if(around[{pos}] = nullif(item_around[{pos}], 0), {1 << pos}L, 0L)"
        for pos in range(len(seeds.surroundings))
    )


def _max_window_matches(seeds: SpacedSeeds) -> str:
    shifts = range(len(seeds.surroundings) - seeds.window + 1)
    window_masks = (((1 << seeds.window) - 1) << shift for shift in shifts)
    return f"greatest(0, {', '.join(f'bit_count(equal_bits & {mask}L)' for mask in window_masks)})"

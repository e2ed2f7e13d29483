"""Byte-level BPE that applies merges across a whole corpus rather than word by word.

The distinct words of the corpus are partitioned across tasks, which store their bytes as linked
lists. An inverted index maps each mergeable token pair to its positions in those words. Merges
are applied in rank order, each vectorized over all of its positions, and only the two pairs
adjacent to a merged position are recomputed. The resulting ids match tiktoken.

Texts are never shuffled. The encodings of the most frequent words are broadcast, up to
``COMMON_WORD_BYTES``, and each task encodes the remaining words locally.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.sql import named_columns
from plumbline.llm.batches import (
    apply_to_text,
    to_list_array,
    to_struct_array,
    to_byte_buffer,
    is_run_start,
    from_byte_buffer,
    sizes_to_offsets,
    concat_ranges,
    slices_by_size,
    text_slices,
)
from plumbline.llm.documents import sanitize_text
from plumbline.llm.words import (
    MemoizedFunction,
    expand_distinct,
    split_at_word_boundaries,
)

# Default pre-tokenization pattern: contractions, letters, digits, other characters, whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

COMMON_WORD_BYTES = 32 << 20
REPLAY_BYTES = 4 << 20
WORD_BYTES = 1 << 20
MATCH_BYTES = 1 << 16
DECODE_TOKENS = 1 << 20
NONE = -1


class Ranks:
    """A BPE vocabulary in which each token's id is also its merge rank."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self.pattern = pattern
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (1 << 62, NONE)], np.int64
        ).T.copy()

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Ranks:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        entries = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``NONE`` if the pair is not mergeable."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], NONE)

    def spell(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("An id is null or not in the vocabulary.")
        data, offsets = to_byte_buffer(tokens)
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        return from_byte_buffer(data, offsets[sizes_to_offsets(sizes)], pa.binary())


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids`` without special tokens.

    Null or empty text yields no ids. Texts and words are never truncated. When identical pairs
    overlap, the leftmost is merged. All rows are preserved, including duplicates and rows with
    a null id. Empty input yields no rows, and other columns are ignored.
    """
    ids = apply_to_text(_build_encoder(docs, ranks), "array<int>", REPLAY_BYTES)
    return docs.select("doc_id", ids.alias("ids"))


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    The output is binary because a list may end mid-character. A null or empty list yields empty
    bytes. An out-of-vocabulary id fails the job, since it has no valid decoding.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for rows in slices_by_size(
                pc.list_value_length(ids).fill_null(0).to_numpy(), DECODE_TOKENS
            ):
                yield ranks.spell(ids[rows])

    return encoded_df.select(
        "doc_id", F.arrow_udf(decode_batches, "binary")("ids").alias("decoded")
    )


def round_trip(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode and decode in a single pass, returning ``doc_id``, ``ids`` and ``decoded``."""
    encode_texts = _build_encoder(docs, ranks)

    def encode_and_decode(texts: pa.StringArray) -> pa.StructArray:
        ids = encode_texts(texts)
        return to_struct_array(ids=ids, decoded=ranks.spell(ids))

    result = apply_to_text(
        encode_and_decode, "ids array<int>, decoded binary", REPLAY_BYTES
    )
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def count_words(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``word``. Tokens never cross word boundaries."""
    pattern = ranks.pattern

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], REPLAY_BYTES):
                words = _pretokenize(
                    batch["text"][rows].cast(pa.string()), pattern
                ).flatten()
                yield pa.record_batch(
                    words.value_counts().flatten(), ["word", "occurrences"]
                )

    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(count_batches, "word string, occurrences long")
    return partial_counts.groupBy("word").agg(
        *named_columns(occurrences="sum(occurrences)")
    )


def encode_words(words: DataFrame, ranks: Ranks) -> DataFrame:
    """Return each ``word`` from ``count_words`` with its token ``ids``."""
    num_partitions = words.sparkSession.sparkContext.defaultParallelism
    ids = apply_to_text(partial(_encode_words, ranks=ranks), "array<int>", WORD_BYTES)
    partitioned_df = words.selectExpr("word AS text").repartition(
        num_partitions, "text"
    )
    return partitioned_df.select(F.col("text").alias("word"), ids.alias("ids"))


def replay_merges(words: pa.Array, ranks: Ranks) -> pa.ListArray:
    """Apply BPE merges in rank order and return each word's ids. Words must be non-empty."""
    corpus = _LinkedWords(words, ranks)
    index = _PairIndex()
    index.add(*corpus.relink(np.flatnonzero(corpus.tokens != NONE)))
    while index:
        rank, positions = index.pop_lowest()
        positions = positions[corpus.pair_ranks[positions] == rank]
        if len(positions):
            selected = corpus.in_turn(positions, rank)
            affected = corpus.merge(selected, rank)
            deferred = positions[positions > selected[-1]]
            index.add(*corpus.relink(np.concatenate((affected, deferred))))
    return corpus.lists()


class _LinkedWords:
    """Array-backed linked lists of tokens, each token stored at the position of its first byte.

    Every word is delimited on both sides by a ``NONE`` sentinel, which never merges.
    """

    def __init__(self, words: pa.Array, ranks: Ranks) -> None:
        data, offsets = to_byte_buffer(words)
        sizes = np.diff(offsets)
        self._ranks = ranks
        self._starts = offsets + np.arange(1, len(offsets) + 1)
        self.tokens = np.full(self._starts[-1] + 1, NONE, np.int32)
        self.tokens[concat_ranges(self._starts[:-1], sizes)] = ranks.byte_ids[data]
        # A word in the vocabulary maps directly to its token, even if no merges would produce it.
        vocab_ids = (
            pc.index_in(words.cast(pa.binary()), ranks.tokens)
            .fill_null(NONE)
            .to_numpy()
        )
        in_vocab = np.flatnonzero(vocab_ids != NONE)
        self.tokens[concat_ranges(self._starts[in_vocab], sizes[in_vocab])] = NONE
        self.tokens[self._starts[in_vocab]] = vocab_ids[in_vocab]
        self._before = np.arange(-1, len(self.tokens) - 1, dtype=np.int32)
        self._after = self._before + 2
        self.pair_ranks = np.full(len(self.tokens), NONE, np.int32)

    def relink(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Recompute pair ranks at ``positions`` and return the mergeable positions and ranks."""
        ranks = self._ranks.merged(
            self.tokens[positions], self.tokens[self._after[positions]]
        )
        self.pair_ranks[positions] = ranks
        return positions[ranks != NONE], ranks[ranks != NONE]

    def in_turn(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return the subset of the sorted ``positions`` that can be merged in one step.

        In an overlapping run such as ``aaaa``, every other position is selected. If a merge
        creates a lower-ranked pair, that pair takes priority and later positions are deferred.
        """
        overlaps = self._after[positions[:-1]] == positions[1:]
        if overlaps.any():
            indices = np.arange(len(positions))
            run_starts = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, indices)
            )
            positions = positions[(indices - run_starts) % 2 == 0]
        successors = self._after[self._after[positions]]
        left = self.tokens[self._before[positions]]
        merged = np.full(len(positions), rank)
        left[1:][successors[:-1] == positions[1:]] = rank
        new_ranks = self._ranks.merged(
            np.concatenate((left, merged)),
            np.concatenate((merged, self.tokens[successors])),
        )
        preempting = np.flatnonzero((new_ranks != NONE) & (new_ranks <= rank)) % len(
            positions
        )
        return positions[: preempting.min() + 1] if len(preempting) else positions

    def merge(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Merge each token with its successor and return the positions whose pair changed."""
        right_positions = self._after[positions]
        self.tokens[positions] = rank
        self.tokens[right_positions] = self.pair_ranks[right_positions] = NONE
        self._after[positions] = successors = self._after[right_positions]
        self._before[successors] = positions
        return np.concatenate((self._before[positions], positions))

    def lists(self) -> pa.ListArray:
        """Return the token ids of each word."""
        positions = np.flatnonzero(self.tokens != NONE)
        return to_list_array(
            self.tokens[positions], positions.searchsorted(self._starts)
        )


class _PairIndex:
    """Inverted index from merge rank to pair positions. Entries may be stale."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index each position by its rank."""
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(is_run_start(ranks))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), None])
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._ranks, rank)
            self._positions[rank].append(positions[start:end])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        """Pop the lowest rank and return it with its sorted, deduplicated positions."""
        rank = heapq.heappop(self._ranks)
        positions = np.sort(np.concatenate(self._positions.pop(rank)))
        return rank, positions[is_run_start(positions)]


def _find_matches(texts: pa.StringArray, pattern: str) -> pa.ListArray:
    find = regex.compile(pattern).finditer
    chunks = [pa.array([], pa.list_(pa.string()))]
    for rows in text_slices(texts, MATCH_BYTES):
        matches = [
            [match[0] for match in find(text) if match[0]]
            for text in texts[rows].to_pylist()
        ]
        chunks.append(pa.array(matches, chunks[0].type))
    return pa.concat_arrays(chunks)


def _pretokenize(texts: pa.StringArray, pattern: str) -> pa.ListArray:
    """Split texts into words. For speed, the default regex runs later on distinct words only."""
    return (
        split_at_word_boundaries(texts)
        if pattern == SPLIT_PATTERN
        else _find_matches(texts, pattern)
    )


def _encode_words(words: pa.StringArray, ranks: Ranks) -> pa.ListArray:
    apply_merges = partial(replay_merges, ranks=ranks)
    if ranks.pattern == SPLIT_PATTERN:
        return expand_distinct(_find_matches(words, SPLIT_PATTERN), apply_merges)
    return apply_merges(words)


def _most_frequent_words(word_counts: DataFrame) -> DataFrame:
    """Return the most frequent words that fit the broadcast limit, assuming one id per byte."""
    bucket_expr = "int(8 * log2(occurrences))"
    sizes = word_counts.groupBy(*named_columns(level=bucket_expr)).agg(
        *named_columns(size="sum(5 * octet_length(word) + 8)")
    )
    remaining_bytes = COMMON_WORD_BYTES
    for bucket, size in sorted(sizes.collect(), reverse=True):
        if (remaining_bytes := remaining_bytes - size) < 0:
            return word_counts.filter(f"{bucket_expr} > {bucket}")
    return word_counts


def _build_encoder(
    docs: DataFrame, ranks: Ranks
) -> Callable[[pa.StringArray], pa.ListArray]:
    word_counts = count_words(docs, ranks).persist(StorageLevel.DISK_ONLY)
    try:
        table = encode_words(_most_frequent_words(word_counts), ranks).toArrow()
    finally:
        word_counts.unpersist()
    columns = (table["word"].cast(pa.string()), table["ids"].cast(pa.list_(pa.int32())))
    encodings_bc = docs.sparkSession.sparkContext.broadcast(
        [column.combine_chunks() for column in columns]
    )
    lookup = MemoizedFunction(
        partial(_encode_words, ranks=ranks), known=lambda: encodings_bc.value
    )
    return lambda texts: expand_distinct(_pretokenize(texts, ranks.pattern), lookup)

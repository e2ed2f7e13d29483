"""Near-duplicate detection with SimHash: texts that share most shingles get similar fingerprints.

Only fingerprints are shuffled, and each distinct one only once, however many documents share it.
``anchors`` finds pairs by Hamming distance, and ``components`` finds their connected components.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.sql import named_columns
from plumbline.llm.anchors import find_hamming_pairs
from plumbline.llm.batches import (
    apply_to_text,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from plumbline.llm.components import connected_components
from plumbline.llm.documents import text_hash, join_doc_attributes
from plumbline.llm.narrow_tables import build_lookup, materialize
from plumbline.llm.words import split_words

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text``.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` words
    joined by spaces; a shorter text is a single shingle. A bit is set if it is set in the XXH64
    of over half of the shingles, including duplicates. A text without words hashes to zero.
    """

    def compute_simhash(texts: pa.StringArray) -> pa.Array:
        hashes, shingle_counts = _shingle_hashes(pc.ascii_lower(texts), shingle_words)
        return pa.array(_majority_vote(hashes, shingle_counts))

    return apply_to_text(compute_simhash, "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum ID) per row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is a group. Null and empty texts have fingerprint zero and are linked like any other; long
    texts are not truncated. Every row is returned, including duplicates. ``component_id`` is null
    only if every ID in the group is null. Empty input returns no rows; other columns are ignored.
    """
    grouped_df = _with_representatives(docs, shingle_words, max_distance)
    component_expr = "if(leader IS NULL, doc_id, leader.doc_id) AS component_id"
    return grouped_df.selectExpr("doc_id", "fingerprint", component_expr)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with all its columns.

    The row with the minimum ID is kept. Ties are broken by the lowest text hash, then arbitrarily
    if the texts are identical too.
    """
    is_representative = "doc_id <=> leader.doc_id AND text_hash = leader.text_hash"
    dedup_lookup = build_lookup(
        _with_representatives(docs, shingle_words, max_distance)
        .filter("leader IS NOT NULL")
        .groupBy("doc_id", "text_hash")
        .agg(*named_columns(leads=f"bool_or({is_representative})", rows="count(*)"))
        .filter("NOT leads OR rows > 1"),
        "doc_id",
        "text_hash",
    )
    joined_df = join_doc_attributes(
        docs, dedup_lookup, doc_id=F.col("doc_id"), text_hash=text_hash()
    )
    deduped_df = joined_df.filter("leads IS NULL")
    if not dedup_lookup.facts.filter("leads").isEmpty():
        deduped_df = deduped_df.unionByName(
            joined_df.filter("leads").dropDuplicates(["doc_id", "text_hash"])
        )
    return deduped_df.select("row.*")


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ID, text hash, fingerprint and group representative (``leader``).

    ``leader`` is null for singleton groups.
    """
    hashed_df = materialize(
        docs.select(
            "doc_id",
            text_hash().alias("text_hash"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    min_doc = "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash))"
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            *named_columns(first=min_doc, rows="count(*)")
        )
    )
    components = connected_components(find_hamming_pairs(distinct_df, max_distance))
    members = distinct_df.join(
        components, F.expr("fingerprint = node"), "left"
    ).selectExpr("fingerprint", "coalesce(root, fingerprint) AS root", "first", "rows")
    groups = members.groupBy("root").agg(
        *named_columns(leader="min(first)", size="sum(rows)")
    )
    joined_df = build_lookup(groups.filter("size > 1"), "root").attach(
        members, "fingerprint"
    )
    representatives = joined_df.filter("leader IS NOT NULL").select(
        "fingerprint", "leader"
    )
    return build_lookup(representatives, "fingerprint").attach(hashed_df, "doc_id")


def _shingle_hashes(
    texts: pa.StringArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count of each text."""
    words, offsets = split_words(texts)
    joined = (
        pc.binary_join(to_list_array(words, [0, len(words)]), " ")
        .cast(pa.binary())[0]
        .as_py()
    )
    word_starts = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, np.repeat(offsets[1:], shingle_counts))
    spans = map(slice, word_starts[starts].tolist(), (word_starts[ends] - 1).tolist())
    hashes = map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED))
    return np.fromiter(hashes, "<u8", len(starts)), shingle_counts


def _majority_vote(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using a histogram per byte position."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.int64)
    bin_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    result = np.empty((len(counts), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            bin_offsets + values, minlength=256 * len(counts)
        ).reshape(-1, 256)
        result[:, byte_index] = np.packbits(
            2 * (histogram @ byte_to_bits) > counts[:, None]
        )
    return result.view("<i8").ravel()

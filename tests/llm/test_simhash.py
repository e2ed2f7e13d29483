"""Tests for SimHash fingerprints, anchor-based pair search and near-duplicate grouping."""

import random
import re

import numpy as np
import pytest
import xxhash

from plumbline.llm import anchors, components
from plumbline.llm.queries import simhash_groups
from plumbline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from plumbline.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_sample_table,
    generate_edge_case_texts,
)
from tests.support import assert_same_rows, create_df, rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(initial_labels, edges):
    labels = dict(initial_labels)
    while pending := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def expected_groups(doc_rows):
    fingerprints = [simhash(text) for _, text in doc_rows]
    pairs = [(a, b) for a in range(len(doc_rows)) for b in range(a)]
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    initial_labels = enumerate((doc_id is None, doc_id) for doc_id, _ in doc_rows)
    labels = find_connected_components(initial_labels, edges)
    return [
        (doc_id, fingerprints[n], labels[n][1])
        for n, (doc_id, _) in enumerate(doc_rows)
    ]


def clustered_fingerprints():
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(25))]
    return sorted(
        {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
            for centre in centres
            for _ in range(20)
        }
    )


def expected_pairs(values, threshold):
    close_pairs = [
        (a, b)
        for a in values
        for b in values
        if a < b and (a ^ b).bit_count() <= threshold
    ]
    return sorted((to_signed_int64(a), to_signed_int64(b)) for a, b in close_pairs)


def test_every_fingerprint_is_within_one_bit_of_its_anchor():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    nearest = anchors.nearest_anchors(fingerprints)
    assert (
        not anchors.compute_syndromes(nearest).any()
        and np.bitwise_count(fingerprints ^ nearest).max() == 1
    )


@pytest.mark.parametrize("threshold", [0, 1, 2, 3])
def test_anchors_find_each_close_pair_exactly_once(spark, configure, threshold):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    values = clustered_fingerprints()
    fingerprints = create_df(
        spark, "fingerprint long", [(to_signed_int64(value),) for value in values]
    )
    assert rows(anchors.find_hamming_pairs(fingerprints, threshold)) == expected_pairs(
        values, threshold
    )


def test_splitting_oversized_buckets_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(anchors, "MAX_DISTRICT_ROWS", 9)
    values = clustered_fingerprints()
    fingerprints = create_df(
        spark, "fingerprint long", [(to_signed_int64(value),) for value in values]
    )
    assert rows(anchors.find_hamming_pairs(fingerprints, 2)) == expected_pairs(
        values, 2
    )


def test_components_of_chain_star_and_random_graphs_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    rng = random.Random(1)
    chain = rng.sample(range(-60, 60), 120)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(450, 550))]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)]
    labels = find_connected_components(
        ((node, node) for edge in edges for node in edge), edges
    )
    actual = components.connected_components(create_df(spark, "a long, b long", edges))
    assert rows(actual) == sorted(
        (node, root) for node, root in labels.items() if node != root
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_deduplicates_edge_cases_and_near_duplicates_to_one_row_per_group(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    suffixes = [" ".join(random_text(1500, 20).split()[n:]) for n in range(0, 120, 3)]
    duplicates = [
        random_text(30, 21),
        random_text(30, 21).upper(),
        random_text(30, 21).replace(" ", "\n "),
    ] * 20
    doc_rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*suffixes, *duplicates, *generate_edge_case_texts(40)], 100),
    ]
    docs = documents(spark, doc_rows)
    expected = expected_groups(doc_rows)
    assert_same_rows(
        rows(near_duplicate_groups(docs)),
        [(n, to_signed_int64(f), c) for n, f, c in expected],
    )
    assert len({f for _, f, component in expected if component == 100}) > 2

    deduplicated = drop_near_duplicates(docs)
    representatives = {(n, f) for n, f, component in expected if n == component}
    assert deduplicated.dtypes == docs.dtypes and set(rows(deduplicated)) <= set(
        rows(docs)
    )
    assert_same_rows(
        [(n, simhash(text)) for n, text in rows(deduplicated, "doc_id", "text")],
        representatives,
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []


def test_query_matches_brute_force(spark, small_tables):
    expected = expected_groups(
        read_sample_table(small_tables, "documents", "doc_id", "text")
    )
    actual = rows(simhash_groups(spark, small_tables))
    assert actual == [
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    ]

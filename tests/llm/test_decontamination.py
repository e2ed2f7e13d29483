"""Tests for benchmark decontamination using spaced seeds."""

import random
import re
from itertools import combinations

import pytest

from plumbline.llm import decontamination
from plumbline.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    mark_contaminated,
)
from plumbline.llm.queries import benchmark_contamination
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, read_sample_table
from tests.support import assert_same_rows, collect_by_key, create_df, rows


def benchmark(spark, *texts):
    return create_df(spark, "item_id long, text string", enumerate(texts))


def substitute_words(text, *positions):
    return " ".join(
        "zzz" if n in positions else word for n, word in enumerate(text.split())
    )


def brute_force_overlaps(text, item):
    """Return whether the text overlaps the benchmark item, checking every alignment and window."""
    doc_words, item_words = text.split(), item.split()
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= n + shift < len(doc_words) and doc_words[n + shift] == w
            for n, w in enumerate(item_words)
        ]
        if any(
            sum(matches[n : n + 13]) >= min(11, len(item_words))
            for n in range(len(item_words))
        ):
            return len(item_words) >= 8
    return False


def test_tolerates_two_substitutions_per_window_but_not_three(spark):
    item = random_text(13)
    changes = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        f"{random_text(5, 1)} {substitute_words(item, *positions)} {random_text(5, 2)}"
        for positions in changes
    ]
    marked = mark_contaminated(
        documents(spark, enumerate(texts)), benchmark(spark, item)
    )
    assert collect_by_key(marked, "doc_id", "contaminated") == {
        n: len(positions) == 2 for n, positions in enumerate(changes)
    }


@pytest.mark.parametrize("broadcast_seeds", [decontamination.BROADCAST_SEEDS, 0])
def test_both_join_strategies_match_brute_force_on_small_vocabulary(
    spark, monkeypatch, broadcast_seeds
):
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", broadcast_seeds)
    rng = random.Random(3)
    items = [" ".join(rng.choices("abc", k=size)) for size in (7, 8, 10, 12, 30, 40)]
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 70))) for _ in range(600)]
    expected = {
        n: any(brute_force_overlaps(text, item) for item in items)
        for n, text in enumerate(texts)
    }
    marked = mark_contaminated(
        documents(spark, enumerate(texts)), benchmark(spark, *items)
    )
    assert collect_by_key(marked, "doc_id", "contaminated") == expected
    assert 30 < sum(expected.values()) < 270


def test_overlap_reports_token_span_and_lowest_duplicate_item_id(spark):
    item = random_text(20)
    docs = documents(
        spark, [(1, f"{random_text(4, 1)}\n{item.upper().replace(' ', ', ')}! More.")]
    )
    overlaps = find_overlaps(docs, benchmark(spark, None, "", item, item))
    assert rows(overlaps, "item_id", "first_token", "end_token", "equal_tokens") == [
        (2, 4, 24, 13)
    ]


def test_no_overlap_spans_two_documents(spark):
    words = random_text(14).split()
    docs = documents(
        spark, [(1, " ".join(words[:7])), (2, " ".join(words[7:]))]
    ).coalesce(1)
    assert find_overlaps(docs, benchmark(spark, " ".join(words))).isEmpty()


def test_edge_case_rows_are_checked_independently_on_full_text(spark):
    leaked = [
        (6, random_text(30_000, seed=6)),
        (9, random_text(50, seed=9)),
        (None, random_text(45, seed=11)),
    ]
    items = benchmark(spark, *(" ".join(text.split()[-15:]) for _, text in leaked))
    docs = documents(spark, EDGE_CASE_ROWS)
    marked = rows(
        mark_contaminated(docs, items), "doc_id", "contaminated", "overlap_tokens"
    )
    assert_same_rows(
        marked,
        [(row[0], row in leaked, 15 * (row in leaked)) for row in EDGE_CASE_ROWS],
    )
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.dtypes == docs.dtypes
    assert_same_rows(
        rows(clean_docs), [row for row in rows(docs) if row[:2] not in leaked]
    )


def test_empty_tables(spark):
    assert (
        rows(mark_contaminated(documents(spark, []), benchmark(spark, random_text(20))))
        == []
    )
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark)
    ).count() == len(EDGE_CASE_ROWS)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("1111111", "1110010111"))


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_tables
):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [
        normalize(text)
        for (text,) in read_sample_table(medium_tables, "benchmark", "text")
    ]
    texts = [
        (n, normalize(text))
        for n, text in read_sample_table(medium_tables, "documents", "doc_id", "text")
    ]
    expected = {doc_id: any(item in text for item in items) for doc_id, text in texts}
    actual = collect_by_key(
        benchmark_contamination(spark, medium_tables), "doc_id", "contaminated"
    )
    assert actual == expected and any(expected.values())

"""Tests for text measures, quality rules and the rule cascade."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plumbline.llm.quality import Step, drop_low_quality, evaluate_quality, plan_cascade
from plumbline.llm.quality_rules import RULES
from plumbline.llm.queries import quality_verdicts
from plumbline.llm.queries_sql import BASE_QUALITY_MEASURES
from plumbline.llm.text_measures import MEASURES, measure
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_sample_table,
    generate_edge_case_texts,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_by_key, rows

# One synthetic text per rule, rejected by that rule only.
LOW_QUALITY_TEXTS = {
    "symbol_heavy": random_text(40).replace(" ", "# "),
    "odd_word_length": " ".join(word * 5 for word in random_text(40).split()),
    "duplicate_lines": "".join(
        f"click here now\n{random_text(4, seed)}\n" for seed in range(9)
    ),
    "shouting": random_text(40).upper(),
    "stuttering": " ".join(f"{word} {word}" for word in random_text(20).split()),
    "few_letters": random_text(40).replace(" ", " 12 "),
    "bullet_list": "".join(f"- {random_text(9, seed)}\n" for seed in range(5)),
    "teaser_lines": "".join(f"{random_text(9, seed)}...\n" for seed in range(5)),
    "broken_encoding": random_text(40).replace("e", "e\ufffd"),
    "placeholder_text": f"Lorem ipsum {random_text(40)}",
}


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_measures_match_brute_force():
    rng = random.Random(0)
    texts = generate_edge_case_texts(500) + [
        "".join(rng.choices(["a ", "b ", "a\n", "\n"], k=size)) for size in range(150)
    ]
    actual = measure(pa.array(texts)).select(MEASURES[:5]).to_pylist()
    assert [tuple(row.values()) for row in actual] == list(map(counted, texts))


@pytest.mark.parametrize("name", RULES)
def test_rule_rejects_only_its_target_text(name):
    texts = {"clean": random_text(40), **LOW_QUALITY_TEXTS}
    rejected = RULES[name](measure(pa.array(texts.values())))
    assert [kind for kind, is_rejected in zip(texts, rejected) if is_rejected] == [name]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def make_length_rule(max_words, cost):
        def rule(measures):
            sum(range(cost))
            return np.asarray(measures["n_words"]) > max_words

        return rule

    rules = {
        "redundant": make_length_rule(80, 2_000_000),
        "thorough": make_length_rule(30, 8_000_000),
        "cheap": make_length_rule(70, 50_000),
    }
    docs = documents(spark, [(n, random_text(n, seed=n)) for n in range(1, 120)])
    cascade = plan_cascade(docs, rules)
    assert [step.name for step in cascade] == ["cheap", "thorough", "redundant"]
    assert [step.rejection_rate for step in cascade] == [0.49, 40 / 51, 0]


def test_cascade_short_circuits_on_rejected_texts(spark):
    def fail_on_rejected_text(measures):
        if measures["n_symbols"].to_pylist() != [0] or measures[
            "n_words"
        ].to_pylist() != [40]:
            raise RuntimeError("A rejected text came through.")
        return np.array([False])

    cascade = [
        Step("symbols", RULES["symbol_heavy"], 0, 0),
        Step("strict", fail_on_rejected_text, 0, 0),
    ]
    docs = documents(
        spark, enumerate(["short", LOW_QUALITY_TEXTS["symbol_heavy"], random_text(40)])
    ).coalesce(1)
    assert rows(
        evaluate_quality(docs, cascade), "doc_id", "base_failed", "kept", "rejected_by"
    ) == [
        (0, True, False, None),
        (1, False, False, "symbols"),
        (2, False, True, None),
    ]


def test_edge_case_results_do_not_depend_on_rule_order(spark):
    doc_rows = [*EDGE_CASE_ROWS, *enumerate(LOW_QUALITY_TEXTS.values(), 100)]
    docs = documents(spark, doc_rows)
    cascade = plan_cascade(docs, sample_rows=10)
    expected = [
        (n, *counted(text or ""), bool(text) and n in (6, 8, 9, None))
        for n, text in doc_rows
    ]
    for steps in (cascade, cascade[::-1]):
        evaluated = evaluate_quality(docs, steps)
        assert_same_rows(rows(evaluated, "doc_id", *MEASURES[:5], "kept"), expected)
    filtered = drop_low_quality(docs, cascade)
    assert filtered.columns == docs.columns and filtered.count() == 6


def test_empty_input_preserves_rule_order_and_returns_no_rows(spark):
    cascade = plan_cascade(documents(spark, []))
    assert [step.name for step in cascade] == list(RULES)
    assert rows(evaluate_quality(documents(spark, []), cascade)) == []


def test_query_matches_sql(spark, small_tables):
    measures = quality_verdicts(spark, small_tables).drop("kept")
    assert_matches_sql(measures, BASE_QUALITY_MEASURES, small_tables)


def test_rules_agree_with_quality_labels(spark, medium_tables):
    evaluated = quality_verdicts(spark, medium_tables).filter("NOT base_failed")
    kept_by_id = collect_by_key(evaluated, "doc_id", "kept")
    labels = [
        row
        for row in read_sample_table(medium_tables, "labels", "doc_id", "quality")
        if row[0] in kept_by_id
    ]
    assert (
        np.mean(
            [
                kept_by_id[doc_id]
                for doc_id, is_high_quality in labels
                if is_high_quality
            ]
        )
        > 0.97
    )
    assert (
        np.mean(
            [
                kept_by_id[doc_id]
                for doc_id, is_high_quality in labels
                if not is_high_quality
            ]
        )
        < 0.1
    )

"""Tests for word splitting, token hashing, batching and memoization."""

import numpy as np
import pyarrow as pa
import regex

from plumbline.llm import words
from plumbline.llm.batches import slices_by_size
from plumbline.llm.bpe import SPLIT_PATTERN
from tests.llm.corpus import generate_edge_case_texts


def get_token_hashes(*texts):
    hashes, offsets = words.hash_tokens(pa.array(texts))
    return [text_hashes.tolist() for text_hashes in np.split(hashes, offsets[1:-1])]


def test_splitting_at_word_boundaries_preserves_split_pattern_matches():
    texts = generate_edge_case_texts(20_000)
    for text, chunks in zip(
        texts[5:], words.split_at_word_boundaries(pa.array(texts)[5:]).to_pylist()
    ):
        chunk_matches = [
            match for chunk in chunks for match in regex.findall(SPLIT_PATTERN, chunk)
        ]
        assert chunk_matches == regex.findall(SPLIT_PATTERN, text)


def test_words_are_split_only_on_ascii_whitespace():
    texts = generate_edge_case_texts(2000)
    actual, offsets = words.split_words(pa.array(texts))
    expected = [regex.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert actual.to_pylist() == [
        word for text_words in expected for word in text_words
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))


def test_token_hashes_ignore_case_and_punctuation_but_not_character_order():
    plain, punctuated, empty, swapped = get_token_hashes(
        "été ab 7", "«ÉTÉ»,\u00a0Ab-7!", "…", "été ba 7"
    )
    assert plain == punctuated != swapped and len(plain) == 3 and empty == []
    assert get_token_hashes("中文x") == get_token_hashes("中 文 x")
    assert get_token_hashes("", "") == [[], []]


def test_slices_cover_all_items_and_respect_size_budget():
    sizes = np.random.default_rng(0).choice([0, 1, 7, 500], 300)
    batches = slices_by_size(sizes, 100)
    assert [i for batch in batches for i in range(batch.start, batch.stop)] == list(
        range(300)
    )
    assert all(sizes[batch][:-1].sum() <= 100 for batch in batches)
    assert slices_by_size(np.array([], int), 100) == []


def test_memoized_results_are_reused_until_cache_is_full(monkeypatch):
    cache_misses = []

    @words.MemoizedFunction
    def compute_lengths(keys):
        cache_misses.extend(keys.to_pylist())
        return pa.array(map(len, keys.to_pylist()), pa.int32())

    compute_lengths(pa.array(["a", "bb"]))
    assert compute_lengths(pa.array(["ccc", "a"])).to_pylist() == [3, 1]
    assert compute_lengths(pa.array(["bb"])).to_pylist() == [2] and cache_misses == [
        "a",
        "bb",
        "ccc",
    ]
    monkeypatch.setattr(words, "MEMORY_BYTES", 1)
    assert compute_lengths(pa.array(["bb"])).to_pylist() == [2] and cache_misses[
        3:
    ] == ["bb"]

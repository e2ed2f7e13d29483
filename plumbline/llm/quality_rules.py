"""Language-agnostic heuristic rules for detecting low-quality text.

A rule takes a batch of texts and their metrics from ``text_measures.measure`` and returns a boolean
mask of the texts to reject. Most thresholds follow the Gopher paper (Rae et al., 2021).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.llm.batches import is_run_start, owners, segment_sums
from plumbline.llm.words import split_words

Rule = Callable[[pa.RecordBatch], np.ndarray]


def symbol_heavy(texts: pa.RecordBatch) -> np.ndarray:
    """Flag texts with a symbol-to-word ratio above 0.1."""
    return _exceeds_ratio(texts["n_symbols"], 0.1, texts["n_words"])


def odd_word_length(texts: pa.RecordBatch) -> np.ndarray:
    """Flag texts with a mean word length below 2 or above 12 characters."""
    num_words = texts["n_words"]
    num_chars = texts["word_chars"]
    return _exceeds_ratio(num_words, 0.5, num_chars) | _exceeds_ratio(
        num_chars, 12, num_words
    )


def duplicate_lines(texts: pa.RecordBatch) -> np.ndarray:
    """Flag texts where over 20% of characters are in lines that duplicate an earlier line."""
    return _exceeds_ratio(texts["dup_line_chars"], 0.2, pc.utf8_length(texts["text"]))


def shouting(texts: pa.RecordBatch) -> np.ndarray:
    """Flag texts where over 50% of words are uppercase."""
    return _exceeds_ratio(_count_words(texts, pc.utf8_is_upper), 0.5, texts["n_words"])


def few_letters(texts: pa.RecordBatch) -> np.ndarray:
    """Flag texts where over 20% of words contain no letters."""
    num_non_alpha = _count_words(
        texts, lambda words: pc.match_substring_regex(words, r"^\PL+$")
    )
    return _exceeds_ratio(num_non_alpha, 0.2, texts["n_words"])


def stuttering(texts: pa.RecordBatch) -> np.ndarray:
    """Flag texts where over 30% of words repeat the previous word."""
    words, offsets = split_words(texts["text"])
    starts_run = is_run_start(words.dictionary_encode().indices.to_numpy())
    num_repeats = segment_sums(~starts_run & ~is_run_start(owners(offsets)), offsets)
    return _exceeds_ratio(num_repeats, 0.3, texts["n_words"])


def bullet_list(texts: pa.RecordBatch) -> np.ndarray:
    """Flag texts where over 90% of lines start with a bullet."""
    num_bullets = pc.count_substring_regex(texts["text"], r"(?m)^[ \t]*[-*•‣◦] .*")
    return _exceeds_ratio(num_bullets, 0.9, texts["n_lines"])


def teaser_lines(texts: pa.RecordBatch) -> np.ndarray:
    """Flag texts where over 30% of lines end with an ellipsis."""
    num_ellipses = pc.count_substring_regex(texts["text"], r"(?m)(\.\.\.|…)[ \t\r]*$")
    return _exceeds_ratio(num_ellipses, 0.3, texts["n_lines"])


def broken_encoding(texts: pa.RecordBatch) -> np.ndarray:
    """Flag texts where over 1% of non-whitespace characters are U+FFFD (decoding errors)."""
    return _exceeds_ratio(
        pc.count_substring_regex(texts["text"], "\ufffd"), 0.01, texts["word_chars"]
    )


def placeholder_text(texts: pa.RecordBatch) -> np.ndarray:
    """Flag texts that contain "lorem ipsum", ignoring case."""
    return np.asarray(pc.match_substring_regex(texts["text"], "(?i)lorem ipsum"))


RULES: dict[str, Rule] = {
    rule.__name__: rule
    for rule in (
        broken_encoding,
        bullet_list,
        duplicate_lines,
        few_letters,
        odd_word_length,
        placeholder_text,
        shouting,
        stuttering,
        symbol_heavy,
        teaser_lines,
    )
}


def _exceeds_ratio(
    count: pa.Array | np.ndarray, threshold: float, total: pa.Array
) -> np.ndarray:
    return np.asarray(count) > threshold * np.asarray(total)


def _count_words(
    texts: pa.RecordBatch, predicate: Callable[[pa.Array], pa.Array]
) -> np.ndarray:
    words, offsets = split_words(texts["text"])
    return segment_sums(np.asarray(predicate(words)), offsets)

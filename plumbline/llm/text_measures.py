"""Text metrics used by the quality rules. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.llm.batches import (
    to_byte_buffer,
    list_offsets,
    owners,
    concat_ranges,
    segment_sums,
)
from plumbline.llm.words import split_words

# Characters typical of markup, tables and spam.
SYMBOLS = b"#*$%&|<>"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
REPEAT_WINDOW = 8

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "dup_line_chars",
)


def measure(texts: pa.StringArray) -> pa.RecordBatch:
    """Return a record batch with each ``text`` and the metrics listed in ``MEASURES``.

    Characters are code points. Lines are split on line feeds, and blank lines are ignored; a line
    is a duplicate if it equals an earlier one. A word is repeated if it is part of an 8-gram that
    occurs at least twice in its text, including the first occurrence.
    """
    words, word_offsets = split_words(texts)
    data, byte_offsets = to_byte_buffer(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_offsets = list_offsets(line_lists)
    is_nonblank = pc.match_substring_regex(lines, WORD_CHARACTER).to_numpy(
        zero_copy_only=False
    )
    is_dup_line = is_nonblank & _is_duplicate(_factorize_per_text(lines, line_offsets))
    counts = (
        np.diff(word_offsets),
        segment_sums(pc.utf8_length(words).to_numpy(), word_offsets),
        np.diff(np.searchsorted(np.flatnonzero(is_symbol.take(data)), byte_offsets)),
        segment_sums(is_dup_line, line_offsets),
        segment_sums(_in_repeated_window(words, word_offsets), word_offsets),
        segment_sums(is_nonblank, line_offsets),
        segment_sums(is_dup_line * pc.utf8_length(lines).to_numpy(), line_offsets),
    )
    return pa.record_batch([texts, *counts], ["text", *MEASURES])


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes, numbered from 0 in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy()


def _factorize_per_text(values: pa.StringArray, offsets: np.ndarray) -> np.ndarray:
    """Like ``_factorize``, but values from different texts never share a code."""
    return _factorize(pa.array(owners(offsets) << 32 | _factorize(values)))


def _is_duplicate(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _in_repeated_window(words: pa.StringArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words that are part of an n-gram repeated within their text.

    N-grams are compared by their word codes, so hash collisions cannot cause false matches.
    """
    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - REPEAT_WINDOW + 1, 0)
    )
    ngrams = _factorize_per_text(words, offsets)[
        starts[:, None] + np.arange(REPEAT_WINDOW)
    ]
    ngram_type = pa.binary(ngrams.itemsize * REPEAT_WINDOW)
    buffers = [None, pa.py_buffer(ngrams.ravel())]
    ngram_codes = _factorize(pa.Array.from_buffers(ngram_type, len(starts), buffers))
    repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated

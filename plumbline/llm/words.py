"""Three vectorized word-splitting methods that avoid allocating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.llm.batches import (
    to_list_array,
    to_byte_buffer,
    from_byte_buffer,
    list_offsets,
    sizes_to_offsets,
    concat_ranges,
    slices_by_size,
)

MEMORY_BYTES = 32 << 20
LETTERS_AT_ONCE = 1 << 15

# UTF-8 lead bytes of all non-ASCII whitespace characters.
WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)

# Unicode name prefixes of scripts written without spaces between words.
UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA")


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    words = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(words.flatten()).to_numpy() > 0
    return (
        words.flatten().filter(non_empty),
        sizes_to_offsets(non_empty)[list_offsets(words)],
    )


def split_at_word_boundaries(texts: pa.StringArray) -> pa.ListArray:
    """Split each text losslessly into parts that can be tokenized independently.

    The standard byte-level split regex never matches or looks across these boundaries: before a
    space that precedes a word, on either side of a newline that precedes a word, and between an
    ASCII letter and a following ASCII non-letter.
    """
    data, offsets = to_byte_buffer(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    precedes_word = _is_non_whitespace(data[1:]) & ~is_boundary[1:-1]
    newline_before_word = (data[:-1] == ord("\n")) & precedes_word
    is_boundary[:-2] |= newline_before_word | (data[:-1] == ord(" ")) & precedes_word
    is_boundary[1:-1] |= newline_before_word | is_letter[:-1] & ~is_letter[1:] & (
        data[1:] < 0x80
    )
    splits = np.flatnonzero(is_boundary)
    return to_list_array(
        from_byte_buffer(data, splits, pa.string()), np.searchsorted(splits, offsets)
    )


def starts_at_word_boundary(parts: pa.StringArray) -> np.ndarray:
    """Flag parts that start with a space and then a word, and so can safely follow any text."""
    data, offsets = to_byte_buffer(parts)
    at_boundary = np.diff(offsets) > 1
    starts = offsets[:-1][at_boundary]
    at_boundary[at_boundary] = (data[starts] == ord(" ")) & _is_non_whitespace(
        data[starts + 1]
    )
    return at_boundary


def expand_distinct(
    parts: pa.ListArray, expand: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map ``expand`` over each list of parts, expanding each distinct part only once."""
    encoded = parts.flatten().dictionary_encode()
    expanded = expand(encoded.dictionary).take(encoded.indices)
    return to_list_array(
        expanded.flatten(), list_offsets(expanded)[list_offsets(parts)]
    )


class MemoizedFunction:
    """Per-task cache for an expensive function over arrays of distinct strings.

    The cache is seeded with the keys and results returned by ``known``, and is reset once it has
    grown by more than ``MEMORY_BYTES``.
    """

    def __init__(
        self,
        compute: Callable[[pa.StringArray], pa.Array],
        known: Callable[[], Sequence[pa.Array]] | None = None,
    ) -> None:
        self._compute, self._known = compute, known
        self._keys = self._results = None
        self._first_size = 0

    @property
    def _size(self) -> int:
        return self._keys.nbytes + self._results.nbytes

    def __call__(self, keys: pa.StringArray) -> pa.Array:
        if self._keys is None or self._size - self._first_size > MEMORY_BYTES:
            initial_entries = (
                self._known() if self._known else (keys[:0], self._compute(keys[:0]))
            )
            self._keys, self._results = initial_entries
            self._first_size = self._size
        # Build the hash table from the few requested keys, so the large cache is only scanned.
        request_indices = (
            pc.index_in(self._keys, value_set=keys).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(keys), -1)
        cache_indices[request_indices[hits]] = hits
        missing_keys = keys.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(
            len(missing_keys)
        )
        self._keys = pa.concat_arrays([self._keys, missing_keys])
        self._results = pa.concat_arrays([self._results, self._compute(missing_keys)])
        return self._results.take(cache_indices)


def hash_tokens(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened 64-bit token hashes and per-text offsets.

    A token is a run of letters, digits and combining marks, or a single character of a script
    written without spaces. Case and punctuation are ignored.
    """
    strings = texts.to_pylist()
    code_points = np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), np.uint32)
    lowercase, is_unspaced = _character_classes(code_points)
    in_token = lowercase != 0
    continues_token = (
        in_token[1:] & in_token[:-1] & ~is_unspaced[1:] & ~is_unspaced[:-1]
    )
    starts = np.flatnonzero(in_token[1:] & ~continues_token)
    sizes = np.flatnonzero(in_token[:-1] & ~continues_token) - starts
    chars = lowercase[in_token]
    offsets = sizes_to_offsets(sizes)
    hashes = np.empty(len(sizes), np.uint64)
    for chunk in slices_by_size(sizes, LETTERS_AT_ONCE):
        start = offsets[chunk.start]
        end = offsets[chunk.stop]
        positions = concat_ranges(np.zeros_like(sizes[chunk]), sizes[chunk]).view(
            np.uint64
        )
        char_hashes = mix64(positions << 32 | chars[start:end])
        hashes[chunk] = np.add.reduceat(char_hashes, offsets[chunk] - start)
    return hashes, np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in strings])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def masked_hashes(
    tokens: np.ndarray, text_indices: np.ndarray, mask: str
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams or skip-grams selected by the ones in a sliding mask such as ``1101``.

    Returns the hashes and start positions of all windows that do not cross a text boundary.
    """
    n_windows = max(len(tokens) - len(mask) + 1, 0)
    hashes = np.full(n_windows, int(mask, 2), np.uint64)
    for shift, bit in enumerate(mask):
        if bit == "1":
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += tokens[shift : shift + n_windows]
    positions = np.flatnonzero(
        text_indices[:n_windows] == text_indices[len(mask) - 1 :]
    )
    return mix64(hashes[positions]), positions


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Flag bytes that cannot start a whitespace character."""
    return (data > ord(" ")) & ~np.isin(data, WIDE_SPACE_LEADS, kind="sort")


def _character_classes(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points (0 for separators) and a mask of single-character tokens."""
    counts = np.bincount(code_points)
    lowercase = np.zeros(len(counts), np.uint32)
    is_unspaced = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts).tolist():
        character = chr(code_point)
        if unicodedata.category(character)[0] in "LNM":
            lowercase[code_point] = ord(character.lower()[0])
            is_unspaced[code_point] = unicodedata.name(character, "").startswith(
                UNSPACED_SCRIPTS
            )
    return lowercase.take(code_points), is_unspaced.take(code_points)

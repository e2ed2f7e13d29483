"""Vectorized patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

A block of 256 values is encoded as a sequence of little-endian 32-bit words:

    minimum | width, exceptions, patch bytes, 0 | 256 x width low bits | exception list

Values are stored relative to the block minimum. The bit width is the smallest that fits the chosen
percentile of them. Each wider value has an entry in the exception list: one byte for its position,
then its high bits in ``patch bytes`` bytes. The list is padded to a word boundary.
"""

from __future__ import annotations

import numpy as np

from plumbline.llm.batches import sizes_to_offsets, concat_ranges

BLOCK = 256
WORD = np.dtype("<u4")
HEADER_WORDS = 2
WORDS_PER_BIT = BLOCK // 32


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded words and the size of each block in words.

    The final block is padded by repeating the last value.
    """
    padding = np.repeat(values[-1:], -len(values) % BLOCK)
    blocks = np.concatenate((values, padding)).astype(WORD).reshape(-1, BLOCK)
    minima = blocks.min(axis=1)
    blocks -= minima[:, None]
    rank = max(int(np.ceil(BLOCK * percentile / 100)) - 1, 0)
    widths = _bit_length(np.partition(blocks, rank, axis=1)[:, rank])
    shifts = widths.astype(WORD)[:, None]
    high_bits = blocks >> shifts
    blocks ^= high_bits << shifts
    block_indices, positions = np.nonzero(high_bits)
    counts = np.bincount(block_indices, minlength=len(blocks))
    patch_bytes = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    sizes = (
        HEADER_WORDS + WORDS_PER_BIT * widths + (counts * (1 + patch_bytes) + 3) // 4
    )
    starts = sizes_to_offsets(sizes)[:-1]
    words = np.zeros(sizes.sum(), WORD)
    words[starts] = minima
    words[starts + 1] = widths | counts << 8 | patch_bytes << 16
    for width in np.unique(widths[widths > 0]).tolist():
        mask = widths == width
        words[_packed_word_indices(starts[mask], width)] = _pack(blocks[mask], width)

    byte_view = words.view(np.uint8)
    patches = high_bits[block_indices, positions]
    entry_offsets = _exception_offsets(starts, widths, counts, patch_bytes)
    byte_view[entry_offsets] = positions
    for byte in range(patch_bytes.max(initial=0)):
        has_byte = patch_bytes[block_indices] > byte
        byte_view[entry_offsets[has_byte] + 1 + byte] = (
            patches[has_byte] >> 8 * byte & 0xFF
        )
    return words, sizes


def decode_blocks(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given word offsets and concatenate their values."""
    header = words[starts + 1].astype(np.int64)
    widths = header & 0xFF
    counts = header >> 8 & 0xFF
    patch_bytes = header >> 16
    blocks = np.zeros((len(starts), BLOCK), WORD)
    for width in np.unique(widths[widths > 0]).tolist():
        mask = widths == width
        blocks[mask] = _unpack(words[_packed_word_indices(starts[mask], width)], width)

    byte_view = words.view(np.uint8)
    block_indices = np.repeat(np.arange(len(starts)), counts)
    entry_offsets = _exception_offsets(starts, widths, counts, patch_bytes)
    patches = np.zeros(len(entry_offsets), WORD)
    for byte in range(patch_bytes.max(initial=0)):
        has_byte = patch_bytes[block_indices] > byte
        patches[has_byte] |= (
            byte_view[entry_offsets[has_byte] + 1 + byte].astype(WORD) << 8 * byte
        )
    blocks[block_indices, byte_view[entry_offsets]] |= patches << widths[
        block_indices
    ].astype(WORD)
    blocks += words[starts][:, None]
    return blocks.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _packed_word_indices(starts: np.ndarray, width: int) -> np.ndarray:
    return starts[:, None] + HEADER_WORDS + np.arange(WORDS_PER_BIT * width)


def _exception_offsets(
    starts: np.ndarray, widths: np.ndarray, counts: np.ndarray, patch_bytes: np.ndarray
) -> np.ndarray:
    """Return the byte offset of every exception entry in every block."""
    list_starts = WORD.itemsize * (starts + HEADER_WORDS + WORDS_PER_BIT * widths)
    entry_indices = concat_ranges(np.zeros_like(counts), counts)
    return np.repeat(list_starts, counts) + entry_indices * np.repeat(
        1 + patch_bytes, counts
    )


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 32 values into ``width`` words, least significant bits first."""
    values = np.ascontiguousarray(blocks.reshape(-1, 32).T)
    words = np.zeros((width, values.shape[1]), WORD)
    for i in range(32):
        word, shift = divmod(i * width, 32)
        words[word] |= values[i] << shift
        if shift + width > 32:
            words[word + 1] |= values[i] >> 32 - shift
    return words.T.reshape(len(blocks), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, width).T)
    values = np.empty((32, words.shape[1]), WORD)
    for i in range(32):
        word, shift = divmod(i * width, 32)
        values[i] = words[word] >> shift
        if shift + width > 32:
            values[i] |= words[word + 1] << 32 - shift
    values &= (1 << width) - 1
    return values.T.reshape(len(packed), BLOCK)

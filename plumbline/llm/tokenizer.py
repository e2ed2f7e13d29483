"""Pretrained tokenizers that are loaded once on the driver and serialized with each task."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plumbline.llm.batches import (
    to_list_array,
    to_byte_buffer,
    sizes_to_offsets,
    slices_by_size,
    text_slices,
)
from plumbline.llm.words import (
    MemoizedFunction,
    expand_distinct,
    starts_at_word_boundary,
    split_at_word_boundaries,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# The tokenizers library uses about 100 bytes of memory per input byte in a single call.
CALL_BYTES = 1 << 16
JOINED_BYTES = 1 << 11

# Bytes that map to the same code point in a byte-level vocabulary. The rest map to U+0100 and up.
PRINTABLE_BYTES = (range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100))


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Batch encoder for a tokenizer defined in the Hugging Face tokenizers JSON format.

    It does not add special tokens, truncate or pad. Special token strings in the input are
    encoded as ordinary text.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition

    @classmethod
    def from_file(cls, path: str | Path) -> TextEncoder:
        """Load an encoder from a ``tokenizer.json`` file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_spelling": self._spelling}

    @property
    def first_free_id(self) -> int:
        """The highest token id in the vocabulary plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    @property
    def special_strings(self) -> list[str]:
        """The special token strings defined by the vocabulary."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return [token.content for token in added_tokens if token.special]

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return each text's token ids, caching per word when that cannot change the result."""
        if self._spelling is None:
            return self._encode_each(texts)
        return expand_distinct(split_at_word_boundaries(texts), self._remembered_words)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode flattened token id sequences, delimited by ``offsets``, into strings."""
        if self._spelling is None:
            sequences = [ids[start:end].tolist() for start, end in pairwise(offsets)]
            return self._tokenizer.decode_batch(sequences, skip_special_tokens=False)
        data, token_starts = to_byte_buffer(self._spelling.take(ids))
        byte_ranges = pairwise(token_starts[offsets].tolist())
        return [str(data[start:end], "utf-8", "replace") for start, end in byte_ranges]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, but by default the library starts a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spelling(self) -> pa.BinaryArray | None:
        """Token bytes by id for a plain byte-level tokenizer that covers all bytes, else None."""
        config = {"added_tokens": [], **json.loads(self._definition)}
        if not _is_plain_byte_level(config):
            return None
        vocabulary = config["model"]["vocab"]
        byte_map = _byte_alphabet()
        alphabet = set(map(chr, byte_map))
        if not alphabet <= vocabulary.keys():
            return None
        tokens = {token_id: token for token, token_id in vocabulary.items()}
        tokens |= {added["id"]: added["content"] for added in config["added_tokens"]}

        def to_bytes(token: str) -> bytes:
            is_byte_level = alphabet.issuperset(token)
            return (
                token.translate(byte_map).encode("latin-1")
                if is_byte_level
                else token.encode()
            )

        return pa.array(
            [to_bytes(tokens.get(i, "")) for i in range(max(tokens) + 1)], pa.binary()
        )

    @cached_property
    def _remembered_words(self) -> MemoizedFunction:
        return MemoizedFunction(self._encode_words)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        joinable = starts_at_word_boundary(words)
        separate = self._encode_each(words.filter(~joinable))
        joined = self._encode_joined(words.filter(joinable))
        indices = (
            np.where(joinable, len(separate) + joinable.cumsum(), (~joinable).cumsum())
            - 1
        )
        return pa.concat_arrays([separate, joined]).take(indices)

    def _encode_joined(self, words: pa.StringArray) -> pa.ListArray:
        """Encode concatenated words, then split the ids per word using token byte lengths.

        This avoids the overhead that takes half of the library's time on a single word.
        """
        data, offsets = to_byte_buffer(words)
        ids = [np.empty(0, np.int32)]
        for chunk in slices_by_size(np.diff(offsets), JOINED_BYTES):
            text = str(data[offsets[chunk.start] : offsets[chunk.stop]], "utf-8")
            (result,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids.append(np.array(result.ids, np.int32))
        ids = np.concatenate(ids)
        token_starts = sizes_to_offsets(
            pc.binary_length(self._spelling).to_numpy()[ids]
        )
        return to_list_array(ids, token_starts.searchsorted(offsets))

    def _encode_each(self, texts: pa.StringArray) -> pa.ListArray:
        encoded = [pa.array([], TOKEN_IDS_TYPE)]
        for rows in text_slices(texts, CALL_BYTES):
            strings = texts[rows].to_pylist()
            results = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded.append(pa.array([result.ids for result in results], TOKEN_IDS_TYPE))
        return pa.concat_arrays(encoded)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for lossless byte-level BPE whose only preprocessing is the standard split regex."""
    expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    affixes = ("continuing_subword_prefix", "end_of_word_suffix")
    return (
        not config.get("normalizer")
        and expected.items() <= (config.get("pre_tokenizer") or {}).items()
        and (config.get("decoder") or {}).get("type") == "ByteLevel"
        and config["model"].get("type") == "BPE"
        and not any(map(config["model"].get, affixes))
        and all(token["special"] for token in config["added_tokens"])
    )


def _byte_alphabet() -> dict[int, int]:
    """Map the code points in a byte-level vocabulary to the bytes they represent."""
    printable = {byte: byte for byte in chain(*PRINTABLE_BYTES)}
    non_printable = (byte for byte in range(256) if byte not in printable)
    return printable | dict(enumerate(non_printable, 0x100))

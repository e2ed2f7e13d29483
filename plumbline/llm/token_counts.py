"""Count WordPiece tokens in linear time without materializing the tokens.

Greedy longest-match tokenization backtracks after every token. The automaton from "Fast WordPiece
Tokenization" (Song et al., 2021) avoids this: each node in the vocabulary trie stores a failure
link to follow when no edge matches, and the number of tokens emitted by following it.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from plumbline.llm.batches import apply_to_text, to_struct_array, segment_sums
from plumbline.llm.words import MemoizedFunction, split_words

WORD_START, INSIDE_WORD = 0, 1
DEAD_STATE = -1
SLICE_BYTES = 4 << 20


class WordPieceAutomaton:
    """WordPiece matcher with two UTF-8 byte tries: word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuations: Iterable[str]
    ) -> None:
        self._edges: list[dict[int, int]] = [{}, {}]
        terminals = {
            self._insert(WORD_START, piece) for piece in initial_pieces if piece
        }
        terminals |= {
            self._insert(INSIDE_WORD, piece) for piece in continuations if piece
        }
        self._links = [DEAD_STATE] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque((WORD_START, INSIDE_WORD))
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                failure = (
                    (INSIDE_WORD, 1)
                    if node in terminals
                    else self._fail_over(parent, byte)
                )
                self._links[node], self._popped[node] = failure
                queue.append(node)

    @classmethod
    def from_pieces(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> WordPieceAutomaton:
        """Build an automaton from a vocabulary whose continuation pieces start with ``prefix``."""
        pieces = list(pieces)
        return cls(
            (piece for piece in pieces if not piece.startswith(prefix)),
            (
                piece.removeprefix(prefix)
                for piece in pieces
                if piece.startswith(prefix)
            ),
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> WordPieceAutomaton:
        """Build an automaton from the regular pieces of a SentencePiece model.

        U+2581 marks the start of a word. The model can start a word with any known character, so
        single-character pieces are treated as both word-initial and continuation pieces.
        """
        model = SentencePieceProcessor(model_file=str(path))
        pieces = [
            model.id_to_piece(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        continuations = [piece for piece in pieces if not piece.startswith("▁")]
        initial_pieces = [piece[1:] for piece in pieces if piece.startswith("▁")]
        return cls(
            [*initial_pieces, *(p for p in continuations if len(p) == 1)], continuations
        )

    def count(self, word: bytes) -> int:
        """Return the greedy longest-match token count, or 0 if the word cannot be tokenized."""
        edges = self._edges
        failure_links = self._links
        pop_counts = self._popped
        node, n_tokens = WORD_START, 0
        for byte in word:
            while byte not in edges[node]:
                n_tokens += pop_counts[node]
                if (node := failure_links[node]) == DEAD_STATE:
                    return 0
            node = edges[node][byte]
        while node != INSIDE_WORD:
            n_tokens += pop_counts[node]
            if (node := failure_links[node]) == DEAD_STATE:
                return 0
        return n_tokens

    def _insert(self, node: int, piece: str) -> int:
        for byte in piece.encode():
            node = self._edges[node].setdefault(byte, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fail_over(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` matches; return the target node and pop count."""
        pop_count = 0
        while self._links[node] != DEAD_STATE:
            pop_count += self._popped[node]
            node = self._links[node]
            if byte in self._edges[node]:
                return self._edges[node][byte], pop_count
        return DEAD_STATE, 0


def count_tokens(docs: DataFrame, automaton: WordPieceAutomaton) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. Null or empty text yields zero counts. Rows are counted
    independently, including duplicates and rows with null ids. Empty input returns no rows, and
    other columns are ignored.
    """

    @MemoizedFunction
    def count_per_word(words: pa.StringArray) -> pa.Array:
        return pa.array(
            map(automaton.count, words.cast(pa.binary()).to_pylist()), pa.int32()
        )

    def count_batch(texts: pa.StringArray) -> pa.StructArray:
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        token_counts = (
            count_per_word(encoded.dictionary).take(encoded.indices).to_numpy()
        )
        return to_struct_array(
            n_words=np.diff(offsets),
            n_tokens=segment_sums(np.maximum(token_counts, 1), offsets),
            n_unknown=segment_sums(token_counts == 0, offsets),
        )

    counts = apply_to_text(
        count_batch, "n_words long, n_tokens long, n_unknown long", SLICE_BYTES
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")

"""Tests for WordPiece token counting with the linear-time automaton."""

import random
import re

from sentencepiece import SentencePieceProcessor
from tokenizers.models import WordPiece

from plumbline.llm.queries import word_piece_counts
from plumbline.llm.token_counts import WordPieceAutomaton, count_tokens
from plumbline.llm.tokenizer import tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_table
from tests.support import assert_same_rows, plan_of, rows


def count_greedy_tokens(word, pieces, max_piece_length=16):
    """Count tokens using greedy longest match, or return 0 if the word cannot be tokenized."""
    start = count = 0
    while start < len(word):
        ends = range(min(len(word), start + max_piece_length), start, -1)
        start = next(
            (end for end in ends if "##" * (start > 0) + word[start:end] in pieces),
            None,
        )
        if start is None:
            return 0
        count += 1
    return count


def expected_row(doc_id, text, pieces):
    counts = [
        count_greedy_tokens(word, pieces)
        for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ]
    return doc_id, len(counts), sum(max(count, 1) for count in counts), counts.count(0)


def test_counts_match_reference_tokenizer_on_random_vocabularies():
    rng = random.Random(0)

    def random_word(max_length):
        return "".join(
            rng.choices("abéè", weights=[5, 5, 1, 1], k=rng.randint(1, max_length))
        )

    for _ in range(300):
        pieces = {
            rng.choice(["", "##"]) + random_word(5) for _ in range(rng.randint(1, 60))
        }
        automaton = WordPieceAutomaton.from_pieces(pieces)
        model = WordPiece(
            {piece: n for n, piece in enumerate(["?", *pieces])}, unk_token="?"
        )
        for text in (random_word(14) for _ in range(40)):
            ids = [token.id for token in model.tokenize(text)]
            assert automaton.count(text.encode()) == (0 if ids == [0] else len(ids))


def test_long_partial_match_does_not_backtrack():
    automaton = WordPieceAutomaton.from_pieces(["a", "##a", "##" + "a" * 20_000 + "b"])
    assert automaton.count(b"a" * 300_000) == 300_000


def test_counts_tokens_for_edge_case_rows_and_empty_input(spark):
    pieces = {
        "line",
        "on",
        "mmm",
        "##mm",
        *"aeioulmnrs",
        *(f"##{x}" for x in "aeioulmnrst"),
    }
    automaton = WordPieceAutomaton.from_pieces(pieces)
    counts = count_tokens(documents(spark, EDGE_CASE_ROWS), automaton)
    assert_same_rows(
        rows(counts), [expected_row(*row, pieces) for row in EDGE_CASE_ROWS]
    )
    assert "Exchange" not in plan_of(counts)
    assert rows(count_tokens(documents(spark, []), automaton)) == []


def test_query_matches_greedy_tokenization(spark, small_tables):
    model = SentencePieceProcessor(
        model_file=str(tokenizer_file("piece_bpe_32k.model"))
    )
    model_pieces = [
        model.id_to_piece(n) for n in range(3, len(model)) if not model.is_byte(n)
    ]
    pieces = {piece[1:] if piece[0] == "▁" else f"##{piece}" for piece in model_pieces}
    pieces |= {piece for piece in model_pieces if len(piece) == 1}
    doc_rows = read_sample_table(small_tables, "documents", "doc_id", "text")
    actual = rows(word_piece_counts(spark, small_tables))
    assert {expected_row(*row, pieces) for row in doc_rows if "#" not in row[1]} <= set(
        actual
    )
    assert len(actual) == len(read_sample_table(small_tables, "documents", "doc_id"))

"""Tests for byte-level BPE tokenization using merge replay."""

import base64
import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import PythonException

from plumbline.llm import bpe
from plumbline.llm.queries import bpe_round_trip, byte_ranks
from plumbline.llm.tokenizer import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_sample_table,
    generate_edge_case_texts,
)
from tests.support import assert_same_rows, create_df, plan_of, rows


def build_reference_encoding(name="byte_bpe_50k.tiktoken", pattern=bpe.SPLIT_PATTERN):
    entries = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("name", "common_word_bytes"),
    [
        ("byte_bpe_50k.tiktoken", bpe.COMMON_WORD_BYTES),
        ("byte_bpe_50k.tiktoken", 0),
        ("byte_bpe_multi_50k.tiktoken", 20_000),
    ],
)
def test_edge_cases_match_tiktoken_and_round_trip(
    spark, monkeypatch, name, common_word_bytes
):
    monkeypatch.setattr(bpe, "COMMON_WORD_BYTES", common_word_bytes)
    long_words = [
        random_text(3000).replace(" ", ""),
        " " * 5001,
        "=" * 4097,
        "ab" * 3000,
    ]
    input_rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*generate_edge_case_texts(3000), *long_words], 100),
    ]
    ranks = bpe.Ranks.from_file(tokenizer_file(name))
    reference = build_reference_encoding(name)
    encoded_df = bpe.encode(documents(spark, input_rows), ranks)
    assert_same_rows(
        rows(encoded_df),
        [(n, reference.encode_ordinary(t or "")) for n, t in input_rows],
    )
    assert_same_rows(
        rows(bpe.decode(encoded_df, ranks)),
        [(n, (t or "").encode()) for n, t in input_rows],
    )
    assert "Exchange" not in plan_of(encoded_df)


def test_replay_merges_matches_tiktoken_when_ranks_are_not_in_training_order():
    rng = random.Random(0)

    def generate_word(min_length, max_length):
        return "".join(rng.choices("aab", k=rng.randint(min_length, max_length)))

    for _ in range(150):
        tokens = dict.fromkeys(
            generate_word(2, 5).encode() for _ in range(rng.randint(1, 25))
        )
        ranks = {
            token: n
            for n, token in enumerate([*(bytes([b]) for b in range(256)), *tokens])
        }
        reference = tiktoken.Encoding(
            "own", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
        )
        words = [generate_word(1, 25) for _ in range(25)]
        actual = bpe.replay_merges(pa.array(words), bpe.Ranks(ranks)).to_pylist()
        assert actual == list(map(reference.encode_ordinary, words))


def test_custom_split_pattern_is_applied_to_whole_texts(spark):
    pattern = r"\p{L}+ ?|\P{L}"
    texts = generate_edge_case_texts(200)
    ranks = bpe.Ranks.from_file(tokenizer_file("byte_bpe_50k.tiktoken"), pattern)
    expected = map(build_reference_encoding(pattern=pattern).encode_ordinary, texts)
    assert rows(bpe.encode(documents(spark, enumerate(texts)), ranks)) == list(
        enumerate(expected)
    )


def test_handles_empty_and_null_inputs(spark):
    ranks = byte_ranks()
    assert rows(bpe.round_trip(documents(spark, []), ranks)) == []
    assert rows(bpe.round_trip(documents(spark, [(1, None)]), ranks)) == [(1, [], b"")]
    token_ids_df = create_df(
        spark, "doc_id long, ids array<int>", [(1, None), (2, []), (3, [127])]
    )
    assert rows(bpe.decode(token_ids_df, ranks)) == [(1, b""), (2, b""), (3, b"\xc3")]


def test_decode_raises_on_unknown_token_id(spark):
    with pytest.raises(PythonException):
        token_ids_df = create_df(spark, "doc_id long, ids array<int>", [(1, [60_000])])
        bpe.decode(token_ids_df, byte_ranks()).collect()


def test_round_trip_query_matches_tiktoken(spark, small_tables):
    reference = build_reference_encoding()
    expected = []
    for doc_id, text in read_sample_table(small_tables, "documents", "doc_id", "text"):
        ids = reference.encode_ordinary(text)
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(bpe_round_trip(spark, small_tables)) == expected

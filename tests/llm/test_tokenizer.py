"""Tests that the encoder's fast paths match the tokenizers library."""

import json
import pickle

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plumbline.llm.batches import list_offsets, sizes_to_offsets
from plumbline.llm.queries import byte_encoder
from plumbline.llm.tokenizer import TextEncoder, tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, generate_edge_case_texts


def build_reference_tokenizer(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(definition, texts):
    return [
        enc.ids
        for enc in build_reference_tokenizer(definition).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [""],
        [" "],
        ["alone"],
        [" joinable"],
        [" 1  ", " 2\n\n", " '", " s", " \u00a0x", " \u3000", " ! ", " é"],
        [text or "" for _, text in EDGE_CASE_ROWS],
        [f" {text}" for text in generate_edge_case_texts(20_000, seed=1)],
    ],
)
def test_batched_word_encoding_matches_individual_encoding(texts):
    definition = tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    encoder = TextEncoder(definition)
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference_token_ids(definition, texts)
    assert encoder.decode(ids.flatten().to_numpy(), list_offsets(ids)) == texts


def test_skips_fast_path_when_vocabulary_is_missing_a_byte():
    config = json.loads(tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8"))
    del config["model"]["vocab"]["\u0100"]
    definition = json.dumps(config)
    texts = [" !\x00\x00 a b c", *generate_edge_case_texts(500)]
    actual = TextEncoder(definition).encode(pa.array(texts))
    assert actual.to_pylist() == reference_token_ids(definition, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_decode_matches_reference_tokenizer_for_all_ids_and_invalid_utf8(name):
    definition = tokenizer_file(name).read_text(encoding="utf-8")
    rng = np.random.default_rng(0)
    encoder = TextEncoder(definition)
    sequences = [[token_id] for token_id in range(encoder.first_free_id)]
    sequences += [
        rng.integers(0, 300, size).tolist() for size in rng.integers(0, 9, 3000)
    ]
    ids = np.array(
        [token_id for sequence in sequences for token_id in sequence], np.int32
    )
    actual = encoder.decode(ids, sizes_to_offsets(list(map(len, sequences))))
    assert actual == build_reference_tokenizer(definition).decode_batch(
        sequences, skip_special_tokens=False
    )


def test_decode_only_task_does_not_load_tokenizer(monkeypatch):
    encoder, text = byte_encoder(), random_text(20)
    ids = encoder.encode(pa.array([text]))
    deserialized = pickle.loads(pickle.dumps(encoder))
    monkeypatch.setattr("plumbline.llm.tokenizer.Tokenizer", None)
    assert deserialized.decode(ids.flatten().to_numpy(), list_offsets(ids)) == [text]

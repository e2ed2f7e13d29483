"""Tests for packed token files."""

import json
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from plumbline.llm.batches import sizes_to_offsets
from plumbline.llm.pfor import BLOCK, decode_blocks, encode_blocks
from plumbline.llm.queries import byte_encoder, packed_token_ids
from plumbline.llm.token_files import TokenFile, read_token_files, write_token_files
from plumbline.llm.tokenizer import TextEncoder, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_sample_table,
    generate_edge_case_texts,
)
from tests.support import assert_same_rows, rows


def reference_token_ids(texts, name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
@pytest.mark.parametrize("count", [0, 1, BLOCK, 33 * BLOCK + 5])
def test_blocks_round_trip_at_every_bit_width(count, percentile):
    rng = np.random.default_rng(count)
    values = (
        rng.integers(0, 1 << np.arange(count) // BLOCK % 33)
        if count
        else np.empty(0, int)
    )
    values[rng.random(count) < 0.03] = 2**32 - 1
    words, sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(words, sizes_to_offsets(sizes)[:-1])[:count].tolist()
        == values.tolist()
    )


def test_outlier_is_stored_as_pfor_exception_without_increasing_bit_width():
    values = 1_000_000 + np.arange(BLOCK) % 8
    values[17] += 1 << 18
    words, sizes = encode_blocks(values, 90)
    assert words[0] == 1_000_000 and list(words[1:2].tobytes()) == [3, 1, 2, 0]
    assert sizes.tolist() == [2 + 3 * BLOCK // 32 + 1]
    assert list(words[-1:].tobytes()) == [17, 0x00, 0x80, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    texts = generate_edge_case_texts(3000)
    encoder = TextEncoder.from_file(tokenizer_file(name))
    for batch in (texts[:1500], [""], texts[1500:]):
        assert encoder.encode(pa.array(batch)).to_pylist() == reference_token_ids(
            batch, name
        )


def test_encoder_ignores_truncation_setting_in_tokenizer_file():
    definition = json.loads(tokenizer_file("word_bpe_49k.json").read_text())
    definition["truncation"] = {
        "max_length": 4,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    assert (
        len(TextEncoder(json.dumps(definition)).encode(pa.array([random_text(50)]))[0])
        >= 50
    )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    write_token_files(
        documents(spark, EDGE_CASE_ROWS),
        str(tmp_path / "a b"),
        byte_encoder(),
        2**32 - 1,
    )
    actual = rows(
        read_token_files(spark, str(tmp_path / "a b")), "start", "doc_id", "ids"
    )
    sequences = reference_token_ids(text for _, text in EDGE_CASE_ROWS)
    expected = [
        (doc_id, [*ids, 2**32 - 1])
        for (doc_id, _), ids in zip(EDGE_CASE_ROWS, sequences)
    ]
    assert_same_rows([row[1:] for row in actual], expected)
    assert [row[1] for row in actual] == [
        None,
        None,
        -5,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        9,
        9,
    ]
    assert [row[0] for row in actual] == sizes_to_offsets(
        [len(row[2]) for row in actual]
    )[:-1].tolist()


def test_empty_input_writes_no_token_files_and_returns_no_rows(spark, tmp_path):
    assert write_token_files(
        documents(spark, []), str(tmp_path), byte_encoder(), 2
    ).isEmpty()
    assert (
        rows(read_token_files(spark, str(tmp_path)))
        == []
        == list(tmp_path.glob("*.pfor"))
    )


def test_supports_range_reads_and_ignores_uncommitted_files(spark, tmp_path):
    docs = documents(spark, [(1, random_text(2000))])
    write_token_files(docs, str(tmp_path), byte_encoder(), 2)
    (path,), ids = tmp_path.glob("*.pfor"), [
        *reference_token_ids([random_text(2000)])[0],
        2,
    ]
    token_file = TokenFile(pa.BufferReader(path.read_bytes()))
    for start, stop in [(0, 0), (255, 257), (256, 512), (700, len(ids))]:
        assert token_file.read(start, stop).tolist() == ids[start:stop]
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(path.read_bytes()[:-1]))

    shutil.copy(path, tmp_path / "part-00000000-lost-attempt.pfor")
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, str(tmp_path), byte_encoder(), 2)
    assert rows(read_token_files(spark, str(tmp_path))) == [(1, 0, len(ids), ids)]


def test_query_matches_reference_tokenizer_on_sample_corpus(spark, small_tables):
    doc_rows = sorted(read_sample_table(small_tables, "documents", "doc_id", "text"))
    expected = []
    start = 0
    for (doc_id, _), ids in zip(
        doc_rows, reference_token_ids(text for _, text in doc_rows)
    ):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert rows(packed_token_ids(spark, small_tables)) == expected

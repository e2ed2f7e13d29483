"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Names that operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    "row _key _salt count score ids fingerprint component_id text_hash verdict counts result "
    "findings blob_id cuts place leads rows seed position item_id spread_by content part a.b"
).split()

EDGE_CASE_FRAGMENTS = [
    *"ab'stdmlrevAZ019.,!#<é中😀\u0301\x00\x1c\x7f\x85\xa0\u1680\u2003\u2028\u3000\t\r",
    *[" "] * 6,
    *["\n"] * 3,
    *["the", " and", "'ll", "ing", "<|endoftext|>"],
]


def random_text(num_words: int, seed: int = 0) -> str:
    """Generate random words. Texts from different seeds have no overlapping passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def generate_edge_case_texts(count: int, seed: int = 0) -> list[str]:
    """Generate short tokenizer edge cases: unusual whitespace, apostrophes and multibyte text."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 30)))
        for _ in range(count)
    ]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "Zwei  Wörter\u00a0hier 😀 中文 \x00"),
    (6, random_text(30_000, seed=6)),
    (7, "m" * 50_001),
    (8, random_text(40, seed=8)),
    (8, random_text(40, seed=8)),
    (9, random_text(50, seed=9)),
    (9, random_text(60, seed=10)),
    (None, random_text(45, seed=11)),
    (None, None),
    (-5, "line one\nline one\n\n\nline two\r\nline one"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of IDs, texts and ``CLASHING_COLUMNS``, coalesced to three partitions."""
    return with_clashing_columns(
        create_df(spark, "doc_id long, text string", rows).coalesce(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names that operators must not read or modify."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def read_sample_table(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of row tuples."""
    data = pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
    return list(zip(*(data[name].to_pylist() for name in columns)))

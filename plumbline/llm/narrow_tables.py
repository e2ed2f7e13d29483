"""Materialize narrow tables of corpus metadata, coalesced by row count to avoid small files.

IDs, hashes and flags are at most a thousandth the size of the texts. Keeping the corpus's
partitioning would produce thousands of nearly empty files, and as many tasks for each reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.operators.joins import SIZE_IN_BYTES, Lookup
from plumbline.session import cut_lineage

ROWS_PER_FILE = 500_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and write it to shared storage."""
    return _store(df, "0")[0]


def build_lookup(df: DataFrame, *keys: str) -> Lookup:
    """Materialize ``df``, which has one row per key, as a lookup table of known size."""
    materialized_df, size_bytes = _store(df, SIZE_IN_BYTES)
    return Lookup(materialized_df, keys, size_bytes)


def _store(df: DataFrame, size_expr: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the value of ``size_expr``.

    The cache is only needed between the count and the write; a lost block is simply recomputed.
    """
    cached_df = df.persist()
    try:
        num_rows, size_bytes = cached_df.selectExpr("count(*)", size_expr).first()
        return (
            cut_lineage(cached_df.coalesce(num_rows // ROWS_PER_FILE + 1)),
            size_bytes,
        )
    finally:
        cached_df.unpersist()

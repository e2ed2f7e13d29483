"""Shared schema conventions and helpers for document tables.

A document table has ``doc_id`` and ``text`` columns. Other columns are never read, regardless of
their names; operators that filter or rewrite documents pass them through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.operators.joins import Lookup


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def text_hash() -> Column:
    """Hash the sanitized text to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(sanitize_text())


def join_doc_attributes(
    docs: DataFrame, attributes: Lookup, **join_keys: Column
) -> DataFrame:
    """Left join ``attributes`` on ``join_keys``, nesting each document in a ``row`` struct.

    The struct prevents column name collisions. Texts are not shuffled if the lookup is small.
    """
    key_cols = [column.alias(name) for name, column in join_keys.items()]
    salt_col = F.xxhash64("doc_id", "text").alias("spread_by")
    nested_df = docs.select(F.struct("*").alias("row"), salt_col, *key_cols)
    return attributes.attach(nested_df, "spread_by").drop("spread_by")

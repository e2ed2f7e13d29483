"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.sql import literal, named_columns, quote
from plumbline.operators.frames import with_columns
from plumbline.session import cut_lineage

BROADCAST_BYTES = 32 * 1024 * 1024
BROADCAST_KEYS = 1_000_000
ROWS_PER_SALT = 100_000
SALTED_KEYS = 10_000

SIZE_IN_BYTES = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known size, usually with one row per join key."""

    facts: DataFrame
    keys: Sequence[str]
    size_in_bytes: int

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> Lookup:
        """Materialize ``df`` as a lookup table and measure its size."""
        checkpointed_df = cut_lineage(df)
        return cls(
            checkpointed_df, keys, checkpointed_df.selectExpr(SIZE_IN_BYTES).first()[0]
        )

    def attach(self, rows: DataFrame, row_key: str) -> DataFrame:
        """Left-join the lookup table onto ``rows`` using null-safe key equality.

        A lookup table of up to ``BROADCAST_BYTES`` is broadcast, so ``rows`` is not shuffled.
        Otherwise both sides are shuffled, and each hot key is salted with the hash of ``row_key``
        to distribute it over as many tasks as needed.
        """
        key = f"struct({', '.join(map(quote, self.keys))}) AS _key"
        left = rows.selectExpr("*", key)
        right = self.facts.selectExpr("*", key).drop(*self.keys)
        if self.size_in_bytes <= BROADCAST_BYTES:
            return left.join(F.broadcast(right), "_key", "left").drop("_key")
        return _salted_join(left, right, row_key).drop("_key")


def filter_new_rows(rows: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``existing_df``.

    A plain anti join would shuffle every existing key, even for a few new rows. A semi join
    first lets Spark broadcast the incoming keys whenever they are small enough.
    """
    matched_keys = existing_df.select(key).join(rows.select(key), key, "left_semi")
    return rows.join(matched_keys, key, "left_anti")


def prefilter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Prune a large table before a join, dropping most rows whose ``key`` is not in ``rows``.

    The key must be numeric. Its range is pushed down to the scan, and a small set of keys is also
    applied as a broadcast semi join.
    """
    row_count, min_key, max_key = rows.selectExpr(
        "count(*)", f"min({key})", f"max({key})"
    ).first()
    in_range_df = table.filter(
        f"{key} BETWEEN {literal(min_key)} AND {literal(max_key)}"
    )
    if row_count > BROADCAST_KEYS:
        return in_range_df
    return in_range_df.join(F.broadcast(rows.select(key)), key, "left_semi")


def _salted_join(left: DataFrame, right: DataFrame, row_key: str) -> DataFrame:
    """Left-join on ``_key``, salting hot keys and replicating their right rows once per salt.

    The list of hot keys is broadcast, so its size is capped. A hot key beyond the cap is joined
    unsalted, and accounts for at most ``1 / SALTED_KEYS`` of the rows.
    """
    hot_keys = cut_lineage(
        left.groupBy("_key")
        .agg(*named_columns(_ways=f"ceil(count(*) / {ROWS_PER_SALT})"))
        .filter("_ways > 1")
        .orderBy(F.desc("_ways"))
        .limit(SALTED_KEYS)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(F.broadcast(hot_keys), "_key", "left")
        return with_columns(joined_df, _salt=salt_expr).drop("_ways")

    salted_left = add_salt(
        left, f"pmod(xxhash64({quote(row_key)}), coalesce(_ways, 1))"
    )
    salted_right = add_salt(right, "explode(sequence(0, coalesce(_ways, 1) - 1))")
    return salted_left.join(salted_right.hint("merge"), ["_key", "_salt"], "left").drop(
        "_salt"
    )

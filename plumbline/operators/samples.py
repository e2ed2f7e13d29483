"""Sample the rows that fail a check and truncate them for use in a prompt."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import DataFrame

from plumbline.functions.json_text import (
    parse_all_fields,
    json_type_of,
    to_json,
    truncate_string_fields,
)
from plumbline.functions.sql import any_of, is_in, named_columns, quote
from plumbline.operators.frames import ensure_parallelism, tag_matches, with_columns

SAMPLE_ROWS = 10
SAMPLE_TEXT_LENGTH = 120

# Longer IN lists are pushed down to Parquet as one wide range, which defeats file skipping.
_KEYS_PER_LIST = 10


def get_first_bad_rows(
    df: DataFrame, conditions: Mapping[int, str], row_key: str, limit: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the lowest-key rows matching each condition (``check_no``), ranked as ``sample_no``.

    The first scan reads only the key and the checked columns, and each task emits at most
    ``limit`` rows per condition. The selected keys, at most ``limit`` per condition, are then
    pushed down to a second scan that reads full rows from the few files that contain them.
    """
    key_col = quote(row_key)
    row_number_expr = (
        f"row_number() OVER (PARTITION BY check_no ORDER BY {key_col} NULLS LAST)"
    )

    def select_top_n(input_df: DataFrame) -> DataFrame:
        tagged_df = tag_matches(input_df, conditions, "check_no")
        return with_columns(tagged_df, sample_no=row_number_expr).filter(
            f"sample_no <= {limit}"
        )

    keys = {row[0] for row in select_top_n(df).selectExpr(key_col).collect()}
    key_filter = any_of(
        is_in(key_col, batch)
        for batch in batched(sorted(keys - {None}), _KEYS_PER_LIST)
    )
    return select_top_n(
        df.filter(f"{key_filter} OR {key_col} IS NULL" if None in keys else key_filter)
    )


def sample_lists(
    df: DataFrame, conditions: Mapping[int, str], row_key: str
) -> DataFrame:
    """Aggregate ``get_first_bad_rows`` to one row per condition, with a table-independent schema.

    ``sample_keys`` holds the row keys as strings and ``sample_bad_rows`` holds the rows as JSON.
    """
    row_json = to_json(f"struct({', '.join(map(quote, df.columns))})")
    sample_struct = (
        f"struct(sample_no, string({quote(row_key)}) AS key, {row_json} AS json)"
    )
    return (
        get_first_bad_rows(df, conditions, row_key)
        .groupBy("check_no")
        .agg(*named_columns(samples=f"sort_array(collect_list({sample_struct}))"))
        .selectExpr(
            "check_no", "samples.key AS sample_keys", "samples.json AS sample_bad_rows"
        )
    )


def truncate_samples(samples: str) -> str:
    """Keep the JSON objects among the first ten samples and truncate long top-level strings."""
    truncated_sample = truncate_string_fields("sample", SAMPLE_TEXT_LENGTH)
    first_samples = f"slice(coalesce({samples}, array()), 1, {SAMPLE_ROWS})"
    return f"array_compact(transform({first_samples}, sample -> {truncated_sample}))"


def explode_sample_fields(failures: DataFrame, row_key: str) -> DataFrame:
    """Return one typed row per field retained by ``truncate_samples``, with a truncation flag."""
    samples_df = ensure_parallelism(failures).selectExpr(
        row_key,
        f"posexplode(slice(sample_bad_rows, 1, {SAMPLE_ROWS})) AS (place, sample)",
    )
    fields_df = samples_df.selectExpr(
        row_key,
        "place + 1 AS sample_no",
        f"explode({parse_all_fields('sample', 'variant')})",
    )
    typed_df = fields_df.selectExpr(
        "*",
        f"{json_type_of('value')} AS value_kind",
        "if(value_kind IN ('string', 'boolean'), string(value), NULL) AS text",
    )
    return typed_df.selectExpr(
        row_key,
        "sample_no",
        "key AS field_name",
        "value_kind",
        f"left(text, {SAMPLE_TEXT_LENGTH}) AS text_value",
        "if(value_kind = 'number', double(value), NULL) AS number_value",
        f"coalesce(length(text) > {SAMPLE_TEXT_LENGTH}, FALSE) AS was_cut",
    )

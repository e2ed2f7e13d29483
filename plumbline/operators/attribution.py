"""Attribute each column to the SQL model that owns it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from plumbline.functions.sql import literal, named_columns
from plumbline.operators.frames import ensure_parallelism, with_columns
from plumbline.operators.joins import SIZE_IN_BYTES, Lookup

MISSING_MODEL_SQL = "(model SQL not found)"

_NGRAM_LENGTHS = (8, 3, 1)

# Upper bound on the index size: assume every byte of SQL starts a distinct n-gram of each length.
_INDEX_BYTES = f"""coalesce(sum(bigint(octet_length(model_sql))
    * ({len(_NGRAM_LENGTHS)} * octet_length(model_name) + {sum(_NGRAM_LENGTHS)})), 0)"""


@dataclass(frozen=True)
class ModelCatalogue:
    """The ``model_name`` and ``model_sql`` of every transformation. SQL is searched, never run.

    A column is attributed to the model whose SQL contains its name most often, ignoring case.
    Ties are broken by ascending model name. Unmatched columns fall back to ``default_model``.
    """

    models: DataFrame
    default_model: str | None
    size_in_bytes: int
    index_bytes: int

    @classmethod
    def of(cls, models: DataFrame, default_model: str | None) -> ModelCatalogue:
        """Build a catalogue and estimate its size. Ignore a ``default_model`` not in ``models``."""
        model_sql_df = models.select("model_name", "model_sql")
        default_expr = (
            f"max(model_name) FILTER (WHERE model_name = {literal(default_model)})"
        )
        return cls(
            model_sql_df,
            *model_sql_df.selectExpr(default_expr, SIZE_IN_BYTES, _INDEX_BYTES).first(),
        )

    def owners(self, failures: DataFrame) -> Lookup:
        """Return a lookup of ``model_name`` and ``mentions`` for each distinct ``column_name``.

        A model's SQL can only contain a name if it contains the name's prefix n-gram, so an
        equi-join with an n-gram index finds every candidate without a cross join. Candidates are
        then scored on the full name and full SQL text, within the column name's partition.
        """
        column_names_df = failures.select("column_name").distinct()
        lowercase_sql_df = self.models.selectExpr(
            "model_name", "lower(model_sql) AS text"
        )
        prefix_cases = " ".join(
            f"WHEN length(term) >= {n} THEN left(term, {n})" for n in _NGRAM_LENGTHS
        )
        terms_df = column_names_df.selectExpr(
            "*", "lower(column_name) AS term", f"CASE {prefix_cases} END AS gram"
        )
        candidates_df = self._gram_index().attach(terms_df, "column_name")
        matched_bytes = "octet_length(text) - octet_length(replace(text, term))"
        scored_df = (
            Lookup(lowercase_sql_df, ["model_name"], self.size_in_bytes)
            .attach(candidates_df, "column_name")
            .selectExpr(
                "*",
                f"coalesce(int(({matched_bytes}) DIV octet_length(term)), 0) AS score",
            )
        )
        best_model = (
            "min_by(model_name, struct(-score, model_name)) FILTER (WHERE score > 0)"
        )
        owner_aggs = named_columns(
            model_name=f"coalesce({best_model}, {literal(self.default_model)})",
            mentions="max(score)",
        )
        return Lookup.of(
            scored_df.groupBy("column_name").agg(*owner_aggs), "column_name"
        )

    def with_text(self, df: DataFrame, row_key: str) -> DataFrame:
        """Join ``model_sql`` on ``model_name``. Call this last, as SQL text is slow to shuffle."""
        joined_df = Lookup(self.models, ["model_name"], self.size_in_bytes).attach(
            df, row_key
        )
        return with_columns(
            joined_df, model_sql=f"coalesce(model_sql, {literal(MISSING_MODEL_SQL)})"
        )

    def _gram_index(self) -> Lookup:
        patterns = [f"(?s)(?=(.{{{length}}}))" for length in _NGRAM_LENGTHS]
        patterns_df = ensure_parallelism(self.models).selectExpr(
            "*", f"explode({literal(patterns)}) AS pattern"
        )
        ngrams = "array_distinct(regexp_extract_all(lower(model_sql), pattern, 1))"
        index_df = patterns_df.selectExpr("model_name", f"explode({ngrams}) AS gram")
        return Lookup(index_df, ["gram"], self.index_bytes)

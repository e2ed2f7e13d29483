"""Trace failures from the model that owns the failing column to its downstream models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions.sql import literal, named_columns
from plumbline.operators.attribution import ModelCatalogue
from plumbline.session import cut_lineage

_MODEL_REF_PATTERN = r"(?s)(?=ref\('(.*?)'\))"


def compute_downstream_impact(
    failures: DataFrame, catalogue: ModelCatalogue
) -> DataFrame:
    """Return the ``failure_count`` and all affected models for each model that owns failures."""
    column_counts = cut_lineage(failures.groupBy("column_name").count())
    attributed_df = catalogue.owners(column_counts).attach(column_counts, "column_name")
    by_owner = attributed_df.groupBy(*named_columns(source_model="model_name"))
    model_counts = by_owner.agg(*named_columns(failure_count="sum(count)"))
    return find_downstream_models(catalogue.models, model_counts).join(
        model_counts, "source_model"
    )


def find_downstream_models(
    models: DataFrame, sources: DataFrame | None = None
) -> DataFrame:
    """Pair each ``source_model`` with itself and its transitive dependents, counting ``hops``.

    Runs a breadth-first search from ``sources`` (all models by default), so only the returned
    pairs are computed. The search terminates even if the graph has cycles.
    """
    names = models.selectExpr("model_name AS source_model")
    roots = (
        names if sources is None else names.join(sources, "source_model", "left_semi")
    )
    refs = f"array_distinct(regexp_extract_all(model_sql, {literal(_MODEL_REF_PATTERN)}, 1))"
    edges = cut_lineage(
        models.selectExpr(f"explode({refs}) AS affected_model", "model_name")
    )
    paths = cut_lineage(
        roots.selectExpr("*", "source_model AS affected_model", "0 AS hops")
    )
    hops = 0
    while not (frontier := paths.filter(f"hops = {hops}")).isEmpty():
        hops += 1
        next_paths = frontier.join(edges, "affected_model").selectExpr(
            "source_model", "model_name AS affected_model", f"{hops} AS hops"
        )
        pairs = paths.unionByName(next_paths).groupBy("source_model", "affected_model")
        paths = cut_lineage(pairs.agg(*named_columns(hops="min(hops)")))
    return paths

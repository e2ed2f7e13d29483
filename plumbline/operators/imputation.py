"""Impute a positive target from a positive feature using per-category linear regression."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from plumbline.functions.sql import literal, named_columns, quote
from plumbline.operators.frames import with_columns
from plumbline.operators.joins import Lookup
from plumbline.session import cut_lineage

SHRINKAGE_PRIOR_ROWS = 2
BINS_PER_DOUBLING = 24
RESOLUTION = 0.001
IRLS_ITERATIONS = 40

_MODEL_PARAMS = ("intercept", "slope", "lowest")


def fit_linear_models(
    df: DataFrame, category: str, feature: str, target: str
) -> DataFrame:
    """Regress ``target`` on ``feature`` for each category and across all rows (``pooled``).

    The models minimise absolute error and downweight large feature values, making them robust to
    outliers in both the target and the feature. A single scan aggregates the rows into log-scale
    bins, whose number depends on the value range rather than the row count. Values are summed as
    integer thousandths, so the fit does not depend on row order.
    """

    def quantize(column: str) -> str:
        return f"greatest(bigint(rint({quote(column)} / {literal(RESOLUTION)})), 1)"

    def fit_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        x, y, counts = pdf.sort_values(["x", "y"])[["x", "y", "rows"]].to_numpy(float).T
        base_weights = counts / (1 + x)
        weights = base_weights
        for _ in range(IRLS_ITERATIONS):
            x_mean = np.average(x, weights=weights)
            y_mean = np.average(y, weights=weights)
            variance = np.average((x - x_mean) ** 2, weights=weights)
            covariance = np.average((x - x_mean) * (y - y_mean), weights=weights)
            slope = covariance / variance if variance > RESOLUTION**2 else 0.0
            intercept = y_mean - slope * x_mean
            weights = base_weights / np.maximum(
                np.abs(y - intercept - slope * x), RESOLUTION
            )
        return pd.DataFrame([(*key, int(counts.sum()), intercept, slope, y.min())])

    bins = (
        df.select(
            *named_columns(
                category=quote(category), x=quantize(feature), y=quantize(target)
            )
        )
        .groupBy(
            "category",
            *named_columns(
                x_cell=f"floor({BINS_PER_DOUBLING} * log2(x))",
                y_cell=f"floor({BINS_PER_DOUBLING} * log2(y))",
            ),
        )
        .agg(*named_columns(x="sum(x)", y="sum(y)", rows="count(*)"))
        .groupingSets(
            [["category", "x_cell", "y_cell"], ["x_cell", "y_cell"]],
            "category",
            "x_cell",
            "y_cell",
        )
        .agg(
            *named_columns(
                pooled="grouping(category) = 1",
                x=f"sum(x) / sum(rows) * {literal(RESOLUTION)}",
                y=f"sum(y) / sum(rows) * {literal(RESOLUTION)}",
                rows="sum(rows)",
            )
        )
        .selectExpr("pooled", "string(category) AS category", "x", "y", "rows")
    )
    params_ddl = ", ".join(f"{name} double" for name in _MODEL_PARAMS)
    models = bins.groupBy("pooled", "category").applyInPandas(
        fit_group, f"pooled boolean, category string, rows bigint, {params_ddl}"
    )
    return cut_lineage(models)


def with_estimates(
    df: DataFrame, models: DataFrame, category: str, feature: str, row_key: str
) -> DataFrame:
    """Add ``estimate``, never below the minimum observed target and null only if untrained.

    Null is treated as its own category. Each model is shrunk towards the pooled model, which is
    also the fallback for unseen categories. A least absolute deviations fit breaks down only if
    about half its rows are outliers, so the pooled weight decays exponentially with the row count.
    """
    pooled = models.filter("pooled").select(*_MODEL_PARAMS).first() or (None,) * len(
        _MODEL_PARAMS
    )
    shrinkage = f"pow(0.5, _line.rows / {SHRINKAGE_PRIOR_ROWS})"
    intercept, slope, lower_bound = (
        f"coalesce((1 - {shrinkage}) * _line.{name} + {shrinkage} * {value}, {value})"
        for name, value in zip(_MODEL_PARAMS, map(literal, pooled))
    )
    category_models = models.filter("NOT pooled").selectExpr(
        "category AS _category", f"struct(rows, {', '.join(_MODEL_PARAMS)}) AS _line"
    )
    keyed_df = with_columns(df, _category=f"string({quote(category)})")
    joined_df = Lookup.of(category_models, "_category").attach(keyed_df, row_key)
    estimate = f"greatest({intercept} + {slope} * {quote(feature)}, {lower_bound})"
    return with_columns(joined_df, estimate=estimate).drop("_category", "_line")

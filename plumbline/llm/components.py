"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.functions.sql import named_columns
from plumbline.llm.narrow_tables import build_lookup, materialize
from plumbline.operators.joins import Lookup

LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two long columns. Roots get no output row of their own. Each iteration reduces
    bounded-size partitions of edges to stars, then merges stars across partitions with the
    large-star and small-star steps of Kiveris et al. (2014). The edge count never grows, and even
    a long chain converges in a logarithmic number of iterations.
    """
    edges = materialize(edges.toDF("node", "root"))
    while True:
        num_partitions = edges.count() // LINKS_PER_TASK + 1
        stars = materialize(
            edges.repartition(num_partitions).mapInArrow(
                _union_find, "node long, root long"
            )
        )
        if num_partitions == 1 or _has_converged(stars):
            return stars
        edges = materialize(_small_star(_large_star(stars)))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find with path compression, attaching larger roots to smaller ones."""
    if not (batches := list(batches)):
        return
    endpoints = [column.to_numpy() for column in pa.concat_batches(batches).columns]
    nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    leaves = np.flatnonzero(nodes[roots] != nodes)
    yield pa.record_batch({"node": nodes[leaves], "root": nodes[roots[leaves]]})


def _has_converged(stars: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a leaf and a root."""
    roles = stars.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, as_leaf, as_root)"
    )
    star_counts = roles.groupBy("node").agg(
        *named_columns(stars="sum(as_leaf) + max(as_root)")
    )
    return star_counts.filter("stars > 1").isEmpty()


def _min_root_lookup(edges: DataFrame, key: str) -> Lookup:
    return build_lookup(
        edges.groupBy(*named_columns(**{key: "node"})).agg(
            *named_columns(least="min(root)")
        ),
        key,
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined_df = _min_root_lookup(edges, "root").attach(edges, "node")
    return joined_df.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = _min_root_lookup(edges, "node").attach(edges, "root")
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()

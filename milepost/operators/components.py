"""Connected components of a graph of any size, shape and skew.

Two steps alternate until every node points directly to the smallest node in its component: edges
are contracted within buckets of bounded size, then redirected to their target's parent. This is
the small-star and large-star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), contracting a whole bucket at a time instead of a single star.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from milepost.functions.numbers import hash_bucket
from milepost.sources.scratch import materialize

EDGES_SCHEMA = "node bigint, other bigint"
EDGES_PER_TASK = 250_000


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce edges (``node``, ``other``) to one from each node to its component's smallest node.

    The smallest node itself has no row. Edge direction, duplicates and self-loops are ignored.
    """
    links = materialize(links.select("node", "other"), "links")
    while n_buckets := ceil(links.count() / edges_per_task):
        if n_buckets > 1:
            links = links.mapInArrow(_contract_batches, EDGES_SCHEMA)
        bucketed = links.withColumn("bucket", hash_bucket(n_buckets, "node")).groupBy(
            "bucket"
        )
        links = materialize(
            bucketed.applyInArrow(_contract_edges, EDGES_SCHEMA), "links"
        )
        if n_buckets == 1 or _is_star_forest(links):
            break
        parents = links.groupBy(col("node").alias("child")).agg(
            F.min("other").alias("parent")
        )
        joined = links.join(
            materialize(parents, "parents"), expr("other = child"), "left"
        )
        redirected = joined.select("node", coalesce("parent", "other").alias("other"))
        links = materialize(redirected, "links")
    return links


def with_component(
    df: DataFrame, key: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add each key's component id as ``output_col``. A key with no edges is its own component."""
    mapping = components.select(col("node").alias(key), col("other").alias(output_col))
    return df.join(mapping, key, "left").withColumn(
        output_col, coalesce(output_col, key)
    )


def build_root_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Build an edge from each non-root node to its root. ``roots`` holds indices into ``nodes``."""
    is_child = nodes != nodes[roots]
    return pa.table({"node": nodes[is_child], "other": nodes[roots[is_child]]})


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the (``left``, ``right``) pairs and return the smallest index in each element's set."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["other"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return build_root_edges(
        nodes, union_roots(np.arange(len(nodes)), *np.split(indices, 2))
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch to one edge per node, so high-degree nodes do not skew their buckets."""
    for batch in batches:
        yield from _contract_edges(pa.table(batch)).to_batches()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    with_self_loops = links.union(links.select("other", "other"))
    nodes = with_self_loops.groupBy("node").agg(
        (F.min("other") < F.max("other")).alias("torn")
    )
    return nodes.filter("torn").isEmpty()

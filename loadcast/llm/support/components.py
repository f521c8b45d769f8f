"""Connected components of a graph represented as an edge DataFrame.

Each task first contracts its local edges. The remaining edges are merged with the large-star and
small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which
converge in about log n iterations even on a chain. Every iteration is materialized, so recovering
from a lost executor is cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from loadcast.llm.support.groups import with_salt, with_group_totals
from loadcast.storage.workspace import materialize

EDGES_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce (`node`, `parent`) edges to one edge from each node to its component's root.

    The root is the smallest node in the component and has no row of its own. Self-loops, duplicate
    edges and edge direction are ignored.
    """
    while True:
        edges = materialize(edges.select("node", "parent").filter("node != parent"))
        coalesced = edges.coalesce(edges.count() // edges_per_task + 1)
        edges = materialize(
            coalesced.mapInArrow(partial(_contract_edges, edges_per_task), EDGES_SCHEMA)
        )
        if _is_forest_of_stars(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to `n_nodes` - 1."""
    roots = np.arange(n_nodes)
    while left.size:
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _contract_edges(
    edges_per_task: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= 2 * edges_per_task:
            yield _local_stars(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _local_stars(pa.concat_batches(buffer))


def _local_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parents = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
    is_child = parents != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": parents[is_child]})


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbour)")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(
        F.min("neighbour").alias("lowest"), count("*").alias("degree")
    )
    return degrees.filter("lowest < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = with_salt(_symmetrize_edges(edges), "neighbour")
    with_min = with_group_totals(
        neighbours, ["node"], F.min("neighbour").alias("lowest")
    )
    larger_neighbours = with_min.filter("neighbour > node")
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(node, lowest) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_totals(
        with_salt(edges, "parent"), ["node"], F.min("parent").alias("lowest")
    )
    relinked = with_min.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return relinked.distinct()

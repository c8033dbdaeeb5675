"""Distributed connected components over an edge list, without collecting the graph.

Each task contracts a bounded number of edges. Between contractions, large-star and small-star
steps (Kiveris et al., 2014) shorten paths that span partitions, in a logarithmic number of iterations.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeray.operators.joins import balanced_join
from galeray.sources.workspace import stage_as_parquet

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1 << 20


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes in `range(num_nodes)`."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _to_star_edges(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(edge_batches)
    nodes, endpoints = np.unique(
        [table["node"].to_numpy(), table["root"].to_numpy()], return_inverse=True
    )
    roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _contract_partition(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    root_parents = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return balanced_join(edges, root_parents, ["root"], "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    with_min_root = balanced_join(edges, _min_root_per_node(edges), ["node"])
    return with_min_root.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the graph is a star forest, i.e. every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(has_root) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `root`, the smallest node in its component.

    Edges are undirected and may be duplicated. Self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = edges.toDF("a", "b").filter("a != b")
    edges = stage_as_parquet(
        valid_edges.selectExpr(
            "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS root"
        ),
        "links",
    )
    while num_tasks := ceil(edges.count() / edges_per_task):
        edges = stage_as_parquet(
            edges.coalesce(num_tasks).mapInArrow(
                partial(_contract_partition, edges_per_task), EDGE_SCHEMA
            ),
            "links",
        )
        if num_tasks == 1 or _has_converged(edges):
            break
        edges = stage_as_parquet(_small_star(_large_star(edges)), "links")
    return edges

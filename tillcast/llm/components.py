"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillcast.llm.frames import checkpoint_and_clean_shuffles

EDGE_SCHEMA = "node bigint, root bigint"
MAX_EDGES_IN_MEMORY = 1_000_000


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each zero-indexed node, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while left.size:
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a star forest, with one edge from each non-root node to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        find_component_roots(len(nodes), indices[: len(left)], indices[len(left) :])
    ]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def contract_edges(
    edges: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edges into stars, buffering a bounded number of edges at a time."""
    buffer, n_buffered = [], 0
    for endpoints in edges:
        buffer.append(endpoints)
        n_buffered += len(endpoints[0])
        if n_buffered >= MAX_EDGES_IN_MEMORY:
            yield to_star_edges(*np.concatenate(buffer, axis=1))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield to_star_edges(*np.concatenate(buffer, axis=1))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, outgoing)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("outgoing").alias("outgoing"), count("*").alias("degree")
    )
    return not degrees.filter("outgoing > 0 AND degree > 1").count()


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (``node``, ``root``) edges to one row per node, with the smallest node in its component as ``root``.

    Root nodes are omitted. Two steps alternate, as in the star algorithm of Kiveris et al.: each partition contracts
    its edges locally, and each edge is redirected to its root's root. Edges are partitioned by their larger endpoint
    only, so a very large component is never collected in a single task.
    """
    while True:
        edges = checkpoint_and_clean_shuffles(
            edges.repartition("node").mapInArrow(_contract_partition, EDGE_SCHEMA),
            "links",
        )
        if _is_star_forest(edges):
            return edges
        next_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "onward")
        edges = edges.join(next_roots, "root", "left").selectExpr(
            "node", "coalesce(onward, root) AS root"
        )

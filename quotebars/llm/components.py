"""Compute connected components from an edge list.

Each iteration first contracts edges locally within each task, then runs one large-star and one small-star step
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). No step increases the edge count, and the number
of iterations is logarithmic. A node's edges are only aggregated or joined, so a high-degree node never has to fit in
one task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebars.llm.tables import materialize
from quotebars.llm.text import batch_by_size
from quotebars.operators.skew import join_lookup

LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each `node` in `links(a, b)` to its `component`, the smallest reachable node. Component roots are omitted."""
    edges = links.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    )
    while True:
        edges = materialize(edges.filter(F.col("node") != F.col("component")), "links")
        n_tasks = math.ceil(edges.count() / links_per_task)
        if n_tasks == 0 or (n_tasks > 1 and _is_star_forest(edges)):
            return edges
        edges = materialize(
            _contract_locally(edges.coalesce(n_tasks), links_per_task),
            "contracted-links",
        )
        if n_tasks == 1:
            return edges
        edges = _small_star(_large_star(edges))


def _contract_locally(edges: DataFrame, batch_size: int) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batch_by_size(batches, len, batch_size):
            endpoints = np.concatenate(
                [batch.column(side).to_numpy() for side in (0, 1) for batch in group]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            roots = nodes[_min_reachable_nodes(*np.split(node_indices, 2), len(nodes))]
            yield pa.record_batch(
                {"node": nodes[roots != nodes], "component": roots[roots != nodes]}
            )

    return edges.mapInArrow(contract, "node bigint, component bigint")


def _min_reachable_nodes(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    parents = np.arange(n_nodes)
    while not np.array_equal(left, right):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        left, right = parents[left], parents[right]
    return parents


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "component")
    joined = join_lookup(edges, min_neighbours, ["component"], "left")
    return joined.select(
        "node", F.coalesce("least", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source_node = F.when(F.col("component") == F.col("least"), F.col("node")).otherwise(
        F.col("component")
    )
    joined = join_lookup(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), F.col("least").alias("component")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = edges.select(
        F.posexplode(F.array("component", "node")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter("points = 1 AND links > 1").isEmpty()

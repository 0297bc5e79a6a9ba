"""Connected components of an undirected graph.

Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), which rewires edges until each component is a star rooted at its smallest node. It
converges in few iterations even on a long chain, and uses only aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomtide.operators.joins import checkpoint_and_measure
from bloomtide.session import checkpoint_reliably, materialize

EDGES_PER_TASK = 1_000_000


def compute_star_forest(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a two-column edge array to a minimal edge set with the same components, returned as (nodes, roots)."""
    nodes, node_indices = np.unique(edges.T, return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _contract_edges(
    batches: Iterator[pd.DataFrame], chunk_size: int
) -> Iterator[pd.DataFrame]:
    """Contract each chunk of edges into a star forest with the same components to shorten paths."""
    for first_batch in batches:
        buffered = [first_batch]
        edge_count = len(first_batch)
        while (
            edge_count < chunk_size and (next_batch := next(batches, None)) is not None
        ):
            buffered.append(next_batch)
            edge_count += len(next_batch)
        nodes, roots = compute_star_forest(pd.concat(buffered).to_numpy())
        yield pd.DataFrame({"node": nodes, "root": roots})


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    neighbour_ranges = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"))
    )
    return neighbour_ranges.where(
        (F.col("low") < F.col("node")) & (F.col("low") < F.col("high"))
    ).isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.least(F.min("root"), "node").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    neighbours = _symmetrise_edges(edges)
    larger_neighbours = neighbours.where(F.col("root") > F.col("node")).join(
        _find_min_neighbours(neighbours), "node"
    )
    return larger_neighbours.select(
        F.col("root").alias("node"), F.col("smallest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _find_min_neighbours(edges)
    rewired = min_neighbours.union(
        edges.join(min_neighbours, "node").select("root", "smallest")
    ).toDF("node", "root")
    return rewired.where(F.col("node") != F.col("root")).distinct()


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the (``source``, ``target``) edges to ``root``, the smallest node in its component.

    Root nodes have no row of their own. Each task first contracts about ``edges_per_task`` edges in memory.
    """
    node_type = edges.schema["source"].dataType.simpleString()
    measured_edges = checkpoint_and_measure(edges.select("source", "target"))
    coalesced_edges = measured_edges.rows.coalesce(
        measured_edges.count // edges_per_task + 1
    )
    schema = f"node {node_type}, root {node_type}"
    stars = checkpoint_reliably(
        coalesced_edges.mapInPandas(
            lambda batches: _contract_edges(batches, edges_per_task), schema
        )
    )
    while not _is_star_forest(stars):
        stars = materialize(_small_star(materialize(_large_star(stars))))
    return stars.distinct()

"""Compute connected components by iterative graph contraction.

Each iteration first contracts every batch of edges into star graphs, one around the root of each
of the batch's local components. Each node then picks one of its roots at random as its leader, and
nodes with the same leader are merged. This removes a constant fraction of the nodes regardless of
topology, so even a long chain converges in O(log n) iterations over progressively smaller tables.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from roadlake.operators.joins import join_lookup
from roadlake.workspace import Store, materialize, scratch_tables


def connected_components(
    edges: DataFrame, batch_size: int = 500_000, keep: Store = materialize
) -> DataFrame:
    """Find the connected components of undirected integer edges `src`, `dst`, ignoring self-loops.

    Returns each `node` that has an edge, its `component` (the component's smallest node) and the
    component's `size` in nodes. Each task holds about `batch_size` edges in memory at a time.
    `keep` materializes the single table that backs the result.
    """
    with scratch_tables() as store:
        levels = []
        num_batches = math.inf
        while num_batches > 1:
            edges = store(_distinct_edges(edges), "edges")
            num_batches = max(1, math.ceil(edges.count() / batch_size))
            stars = store(
                _contract_to_stars(edges.coalesce(num_batches), batch_size), "stars"
            )
            leader = min_by("src", xxhash64("src", lit(len(levels))))
            leaders = stars.groupBy(col("dst").alias("node")).agg(
                leader.alias("leader")
            )
            levels.append(leaders)
            edges = _relabel(_relabel(stars, leaders, "src"), leaders, "dst")

        labels = levels.pop()
        for leaders in reversed(levels):
            labels = _relabel(leaders, labels, "leader")
        labels = keep(labels, "components")
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_lookup(labels, components, ["leader"]).drop("leader")


def merge_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union `roots` along a (2, n) array of `edges`; return each node's smallest connected node."""
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        roots = roots.copy()
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _distinct_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("src") != col("dst"))
    canonical_edges = non_loop_edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return canonical_edges.distinct().sortWithinPartitions("src")


def _contract_to_stars(edges: DataFrame, batch_size: int) -> DataFrame:
    """Link each root `src` to its nodes `dst`, including itself, preserving the components."""

    def contract_batch(buffer: list[np.ndarray]) -> pa.RecordBatch:
        nodes, endpoints = np.unique(np.hstack(buffer), return_inverse=True)
        roots = merge_roots(np.arange(len(nodes)), endpoints.reshape(2, -1))
        return pa.record_batch({"src": nodes[roots], "dst": nodes})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(np.stack(batch.columns))
            edge_count += len(batch)
            if edge_count >= batch_size:
                yield contract_batch(buffer)
                buffer, edge_count = [], 0
        if buffer:
            yield contract_batch(buffer)

    return edges.mapInArrow(contract_partition, edges.schema.toNullable())


def _relabel(df: DataFrame, leaders: DataFrame, column: str) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmatched nodes unchanged."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_leader"))
    joined = join_lookup(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")

"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with
the logarithm of a component's size rather than with its diameter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.skew import attach_facts, aggregate_groups
from feedwarden.sources.workspace import StagingArea, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component, size)` for every node connected to another node.

    `edges` must have two bigint columns. Each component is identified by its minimum node ID.
    """
    with StagingArea(edges.sparkSession, "edges") as staging:
        edges = stage(contract_to_stars(edges, staging), "components")
    sizes = aggregate_groups(
        edges, ["low"], [(F.count("*") + 1).alias("size")], identity=["high"]
    )
    members = attach_facts(edges, sizes, ["low"], "inner", identity=["high"]).select(
        "high", "low", "size"
    )
    roots = edges.groupBy("low").agg(F.col("low"), F.count("*") + 1)
    return members.union(roots).toDF("node", "component", "size")


def contract_to_stars(edges: DataFrame, staging: StagingArea) -> DataFrame:
    """Return a `(high, low)` edge from each non-root node to its root, the minimum node of its component."""
    # Batch contraction depends on row order, so stage it before a shuffle can mix output from different task attempts.
    staged_edges = staging.stage(_contract_within_batches(edges))
    while not _is_star_forest(edges := staged_edges.distinct()):
        staged_edges = staging.replace(staged_edges, _large_star(edges))
        staged_edges = staging.replace(staged_edges, _small_star(staged_edges))
    return edges


def _contract_within_batches(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum node reachable within its Arrow batch, to reduce iterations over the full graph."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique(
                np.concatenate([col.to_numpy() for col in batch.columns]),
                return_inverse=True,
            )
            left, right = np.split(endpoints, 2)
            parent = np.arange(len(nodes))
            while (parent[left] != parent[right]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[left], parent[right]),
                    np.minimum(parent[left], parent[right]),
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            non_root = nodes != nodes[parent]
            yield pa.record_batch(
                {"high": nodes[non_root], "low": nodes[parent][non_root]}
            )

    return edges.toDF("high", "low").mapInArrow(
        contract_batches, "high bigint, low bigint"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select("high", "low")
        .union(edges.select("low", "high"))
        .toDF("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one neighbour."""
    has_lower = F.bool_or(F.col("neighbour") < F.col("node"))
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_lower & (F.count("*") > 1)).alias("odd"))
        .filter("odd")
        .isEmpty()
    )


def _add_min_neighbour(edges: DataFrame, all_edges: DataFrame) -> DataFrame:
    min_neighbours = aggregate_groups(
        all_edges,
        ["node"],
        [F.min("neighbour").alias("lowest")],
        identity=["neighbour"],
    )
    return attach_facts(
        edges, min_neighbours, ["node"], "inner", identity=["neighbour"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    upward_edges = _add_min_neighbour(
        edges.select("low", "high").toDF("node", "neighbour"), _symmetrize_edges(edges)
    )
    return (
        upward_edges.select("neighbour", F.least("node", "lowest"))
        .toDF("high", "low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    downward_edges = edges.select("high", "low").toDF("node", "neighbour")
    source_node = F.when(
        F.col("neighbour") == F.col("lowest"), F.col("node")
    ).otherwise(F.col("neighbour"))
    return (
        _add_min_neighbour(downward_edges, downward_edges)
        .select(source_node, "lowest")
        .toDF("high", "low")
    )

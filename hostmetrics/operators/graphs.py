"""Iterative graph algorithms. Each iteration is materialized to the shared directory to truncate the lineage."""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.session import get_slice_rows
from hostmetrics.sources.scratch import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the edges ``(a, b)``. A component id is one of its nodes.

    Each iteration splits the edges into partitions of bounded size and finds the local components of each in its own
    task. Nodes that appear in several partitions link their local components, and these links form the much smaller
    graph of the next iteration. The edges of a high-degree node are spread across partitions like any others.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    edges_per_task = get_slice_rows(edges.sparkSession)
    label_history = []
    for seed in itertools.count():
        edges = materialize(edges)
        num_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
        # Reseed the node ranks on each iteration so long chains don't contract by only one node at a time.
        partitioned = (
            edges.repartitionByRange(num_tasks, "a", "b")
            if num_tasks > 1
            else edges.coalesce(1)
        ).selectExpr(
            "a", "b", f"xxhash64(a, {seed}) AS a_rank", f"xxhash64(b, {seed}) AS b_rank"
        )
        local_labels = materialize(
            partitioned.mapInArrow(
                _label_local_components, f"node {node_type}, component {node_type}"
            )
        )
        if num_tasks == 1:
            break
        min_labels = materialize(
            local_labels.groupBy("node").agg(F.min("component").alias("component"))
        )
        label_history.append(min_labels)
        component_edges = local_labels.toDF("node", "b").join(
            min_labels.toDF("node", "a"), "node"
        )
        edges = component_edges.where("a != b").select("a", "b").distinct()
    labels = local_labels
    for min_labels in reversed(label_history):
        merged = min_labels.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = materialize(
            merged.selectExpr("node", "coalesce(merged_into, component) AS component")
        )
    return labels


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node of its connected component within this partition."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[column] for column in ("a", "b") for batch in batches]
    )
    ranks = np.concatenate(
        [batch[column] for column in ("a_rank", "b_rank") for batch in batches]
    )
    nodes = endpoints.take(ranks.argsort()).unique()
    a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes.take(root)})


def follow_chains(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and ``position`` of every row reachable from position 1 by following ``next_position``.

    Chains end at a null. Pointer jumping doubles the jump length on each iteration, so a chain of n rows takes log2(n)
    iterations. Each iteration also prunes the rows that no jump points to.
    """
    join_keys = [*keys, "position"]
    visited = checkpoint(edges.where("position = 1").select(join_keys))
    jumps = materialize(
        edges.where("next_position IS NOT NULL").select(*join_keys, "next_position")
    )
    while True:
        frontier = checkpoint(
            jumps.join(visited, join_keys, "left_semi")
            .select(*keys, "next_position")
            .toDF(*join_keys)
        )
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
        candidates = visited.union(jumps.select(*keys, "next_position").distinct())
        first_hops = jumps.join(candidates, join_keys, "left_semi").withColumnRenamed(
            "next_position", "via"
        )
        jumps = materialize(
            first_hops.join(
                jumps.withColumnRenamed("position", "via"), [*keys, "via"]
            ).drop("via")
        )

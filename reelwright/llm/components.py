"""Group duplicates into connected components, given the edges between them."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from reelwright.operators.graph import connected_components
from reelwright.operators.skew import salted_join
from reelwright.runtime import Scratch, write_and_count

LINKS_PER_TASK = 1_000_000


def label_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node in its component."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def find_connected_components(
    edges: DataFrame, scratch: Scratch, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``id, component`` for the nodes of the ``id, other`` edges.

    The smallest node of each component is omitted. Most nodes are leaves whose only neighbour is a
    smaller node, and they inherit its component. The remaining edges are split into partitions of
    bounded size, and each task contracts its partition to star graphs. If there is more than one
    partition, iterative joins then merge the stars across partitions.
    """
    ordered = edges.select(greatest("id", "other"), least("id", "other")).toDF(
        "id", "other"
    )
    edges = scratch.table(ordered.filter(col("id") != col("other")))
    leaves = scratch.table(
        edges.union(edges.select("other", "id"))
        .groupBy("id")
        .agg(F.min("other").alias("node"), F.max("other").alias("last"))
        .filter((col("node") == col("last")) & (col("node") < col("id")))
    )
    core_edges, num_edges = write_and_count(
        scratch.table, edges.join(leaves, "id", "left_anti")
    )
    num_partitions = max(1, math.ceil(num_edges / links_per_task))
    stars = scratch.table(
        core_edges.repartition(num_partitions).mapInArrow(
            _contract_edges, "node long, lower long"
        )
    )
    core_labels = connected_components(stars) if num_partitions > 1 else stars
    for table in (edges, core_edges):
        scratch.release(table)
    joined_leaves = salted_join(leaves, core_labels, "node", "left")
    leaf_labels = joined_leaves.select("id", coalesce("lower", "node"))
    return scratch.table(leaf_labels.union(core_labels).toDF("id", "component"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["id"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.hstack(endpoints).ravel(), return_inverse=True
        )
        roots = nodes[label_local_components(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "lower": roots}).filter(nodes != roots)

"""Graph algorithms built on iterative joins, materializing each iteration to truncate lineage."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from reelwright.operators.frames import union_all
from reelwright.operators.joins import lookup_join, anti_join
from reelwright.runtime import Scratch, scratch_table, write_and_count

_PRUNE_INTERVAL = 5

# A link key occurs at most once per frontier node. Up to this many duplicates, deduplicating is
# not worth a shuffle.
_HARMLESS_REPEATS = 10_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node id in its connected component.

    Input and output are ``node, lower`` edges that point to a lower id, so a component's minimum
    node gets no row. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). A path graph converges in a logarithmic
    number of iterations, and no iteration has more edges than the input.
    """
    scratch, changed_count = Scratch(), 1
    while changed_count:
        previous_edges = edges
        edges, changed_count = write_and_count(
            scratch.table, _small_star(_large_star(previous_edges)), where=col("moved")
        )
        scratch.release(previous_edges)
    return scratch.keep(edges).select("node", "lower")


def hop_distances(
    links: DataFrame, node: str, link_key: str, start: DataFrame
) -> DataFrame:
    """Return ``node, distance`` for every node reachable from the nodes in ``start``.

    Nodes are adjacent if they share a ``link_key`` value in ``links``. The breadth-first search
    alternates between nodes and link keys, so it never enumerates node pairs. Visited nodes are
    pruned from ``links`` every few levels, which keeps the long tail of small frontiers cheap.
    """
    links = links.select(node, link_key)
    with Scratch() as scratch:
        frontier, frontier_size = write_and_count(scratch.table, start.select(node))
        pruned_levels, recent_levels = [], []
        for distance in itertools.count():
            recent_levels.append(frontier.withColumn("distance", lit(distance)))
            if frontier_size == 0:
                return scratch_table(union_all([*pruned_levels, *recent_levels]))
            visited = union_all(recent_levels)
            frontier_keys = links.join(frontier, node, "left_semi").select(link_key)
            if frontier_size <= _HARMLESS_REPEATS:
                neighbours = links.join(frontier_keys, link_key, "left_semi")
            else:
                neighbours = lookup_join(
                    links, frontier_keys.distinct(), link_key, "left_semi"
                )
            unvisited = anti_join(neighbours.select(node).distinct(), visited, node)
            frontier, frontier_size = write_and_count(scratch.table, unvisited)
            if frontier_size and len(recent_levels) == _PRUNE_INTERVAL:
                previous_links, links = links, scratch.table(
                    anti_join(links, visited, node)
                )
                scratch.release(previous_links)
                pruned_levels, recent_levels = [*pruned_levels, visited], []


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its lower endpoint to that endpoint's minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    return lookup_join(edges, min_neighbours, "lower", "left").select(
        "node",
        coalesce("lowest", "lower").alias("lower"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours directly to its minimum neighbour."""
    needs_relink = col("lower") != col("lowest")
    return (
        lookup_join(edges, _min_neighbours(edges), "node")
        .groupBy(
            when(needs_relink, col("lower")).otherwise(col("node")).alias("node"),
            col("lowest").alias("lower"),
        )
        .agg(bool_or(col("moved") | needs_relink).alias("moved"))
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))

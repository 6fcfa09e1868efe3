"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). For
long chains, the number of iterations is logarithmic in the chain length, and the edge count never
increases.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, struct, when

from sheetmart.execution import materialize


def connected_components(
    links: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Label each ``node`` of a ``source``-``target`` edge list with its ``component``.

    A component is identified by its minimum node, which is omitted from the result.
    ``checkpoint`` truncates the lineage after each iteration.
    """
    edges = links.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("other"),
    )
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum of each edge's node and all of that node's neighbours."""
    # The struct key forces a separate shuffle on this side, so Spark can split the skewed
    # partitions of high-degree nodes.
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("other"), "node").alias("lowest")
    )
    keyed = min_neighbours.select(struct("node").alias("key"), "lowest")
    return edges.join(keyed, struct("node") == col("key"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("other") > col("node")
    )
    return larger_neighbours.select(
        col("other").alias("node"), col("lowest").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    node = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    return (
        _with_min_neighbour(edges)
        .select(node.alias("node"), col("lowest").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    not_converged = (F.min("other") < col("node")) & (count("*") > 1)
    return by_node.agg(not_converged.alias("unsettled")).filter("unsettled").isEmpty()

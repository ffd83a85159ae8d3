"""Connected components of a graph held as an edge table.

Alternating star contraction: every round first links each node's larger neighbours to the smallest
node around it, then does the same for its smaller neighbours. Long chains halve each round, so the
number of rounds grows with the logarithm of the longest path. A round is a partial aggregate and an
equi-join per step; a node with very many neighbours is one row on the small side of that join, which
adaptive execution splits. Lineage is cut with ``checkpoint()`` in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest_around(edges: DataFrame) -> DataFrame:
    """``u -> root``: the smaller of ``u`` and its smallest neighbour ``v``."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        both.join(_smallest_around(both), "u")
        .where((F.col("v") > F.col("u")) & (F.col("v") != F.col("root")))
        .select(F.col("v").alias("u"), F.col("root").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Every edge leads from its larger to its smaller end here, so v is always below u.
    roots = _smallest_around(edges)
    moved = edges.join(roots, "u").select(F.col("v").alias("u"), F.col("root").alias("v"))
    return moved.union(roots.select("u", F.col("root").alias("v"))).where("u != v").distinct()


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an edge; ``component`` is its smallest reachable node.

    Rows with a null end are ignored, and an edge from a node to itself makes it a component.
    """
    ends = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    pairs = ends.select(
        F.greatest(left, right).alias("u"), F.least(left, right).alias("v")
    ).distinct().checkpoint()
    current, before = pairs.where("u != v"), None
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        now = _signature(current)
        if now == before or not now[0]:
            break
        before = now
    nodes = pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct()
    return nodes.join(current.select(F.col("u").alias("node"), "v"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )

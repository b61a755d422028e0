"""Connected components of an undirected graph as alternating star contractions.

The large-star / small-star algorithm (Kiveris et al., "Connected Components
in MapReduce and Beyond", SoCC 2014) repeatedly points every node to the
smallest node it can see. Each step is one aggregation and one join on the
edge list, so the work per round is linear in the edges and the number of
rounds grows only logarithmically with the graph. Edge lists are checkpointed
every round to cut lineage; the driver sees only each list's count and hash
sum, which tell when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges)
    low = sym.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        sym.join(low, "src")
        .filter(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    low = down.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    joined = down.join(low, "src")
    out = joined.select(F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(
        joined.select(F.col("src"), F.col("m").alias("dst"))
    )
    return out.filter(F.col("src") != F.col("dst")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Equal for equal edge lists, whatever their order."""
    hashed = F.xxhash64("src", "dst")
    return tuple(edges.agg(F.count("*"), F.sum(hashed.cast("decimal(38,0)")), F.bit_xor(hashed)).first())


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str = "node") -> DataFrame:
    """Label every node with the smallest node of its component: (node, component).

    ``nodes`` has one column ``node_col``; ``edges`` has ``src`` and ``dst`` of
    the same type (direction ignored, self-loops allowed). Nodes without edges
    are their own component.
    """
    current = (
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
        .checkpoint()
    )
    before, now = None, _state(current)
    while now != before:
        current = _small_star(_large_star(current)).checkpoint()
        before, now = now, _state(current)
    # After convergence every component is a star around its smallest node.
    pointers = _both_ways(current).groupBy(F.col("src").alias(node_col)).agg(
        F.least(F.min("dst"), F.col("src")).alias("component")
    )
    return (
        nodes.select(node_col)
        .distinct()
        .join(pointers, node_col, "left")
        .select(node_col, F.coalesce(F.col("component"), F.col(node_col)).alias("component"))
    )

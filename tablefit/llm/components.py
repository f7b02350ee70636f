"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.stored import stored
from tablefit.session import checkpointed


def _with_least(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """``rows`` with the smallest ``hub`` that ``edges`` has for their ``node``.

    The minimum is taken before the shuffle and joined from a table of its own, so
    that a node with very many neighbours is spread over tasks.
    """
    return rows.join(stored(edges.groupBy("node").agg(F.min("hub").alias("least"))), "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of an undirected graph.

    ``edges`` has long columns ``a`` and ``b``.  Every node first hands its larger
    neighbours to its smallest neighbour, then its smaller ones, until the graph
    is a star around each smallest node; the number of rounds grows with the
    logarithm of the nodes.  Returns ``node, component`` for every node that has
    an edge to another one.
    """
    stars = checkpointed(edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS hub").where("node > hub").distinct())
    state = None
    while True:
        larger = stars.selectExpr("hub AS node", "node AS hub")
        handed = _with_least(larger, stars.unionByName(larger)).selectExpr("hub AS node", "least(node, least) AS hub")
        large = checkpointed(handed.distinct())
        small = _with_least(large, large).select(F.explode(F.array("node", "hub")).alias("node"), F.col("least").alias("hub"))
        stars = checkpointed(small.where("node > hub").distinct())
        found = stars.agg(F.count(F.lit(1)), F.expr("sum(CAST(xxhash64(node, hub) AS decimal(38, 0)))")).first()
        if found == state:
            return stars.selectExpr("node", "hub AS component").unionByName(stars.selectExpr("hub AS node", "hub AS component").distinct())
        state = found

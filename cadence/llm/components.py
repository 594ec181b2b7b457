"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import stored


def _smallest(neighbours: DataFrame) -> DataFrame:
    """Each node ``a`` with the least of itself and its neighbours ``b``.

    Stored, so that the join after it shuffles both sides and can split a node with many edges.
    """
    return stored(neighbours.groupBy("a").agg(F.min("b").alias("least"))
                  .select(F.col("a").alias("node"), F.least("a", "least").alias("least")), "component-least")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); a component is named by its least node.

    Each round links the larger neighbours of every node to its least one, then
    the smaller ones, which turns every component into a star around its least
    node in a number of rounds that grows with the logarithm of its size.
    """
    now = stored(edges.where("a != b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct(), "component-edges")
    before = None
    while True:
        # A sum of hashes tells whether a round has changed anything.
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return now.selectExpr("a as node", "b as component").union(now.selectExpr("b", "b").distinct())
        before = state
        both = now.union(now.selectExpr("b", "a"))
        far = (both.where("b > a").join(_smallest(both), F.col("a") == F.col("node"))
               .selectExpr("b as a", "least as b").distinct())
        far = stored(far, "component-far")
        near = _smallest(far)
        now = stored(far.join(near, F.col("a") == F.col("node")).selectExpr("b as a", "least as b")
                     .union(near.selectExpr("node", "least")).where("a != b").distinct(), "component-edges")

"""Connected components with alternating large-star / small-star rounds.

Each round is two joins and two grouped minimums over the edge list, and the
number of rounds grows with the logarithm of the graph size (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014). A hub node with
a large share of all edges only meets map-side partial minimums and a join
whose skewed partition adaptive execution splits. The edge list is
checkpointed every round so lineage stays short and a lost executor only
recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.relational import splittable_join
from cadence.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    m = e.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    out = splittable_join(e, m, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _both_ways(out.where(F.col("a") != F.col("b")))


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = e.where(F.col("b") < F.col("a"))
    m = low.groupBy("a").agg(F.min("b").alias("m"))
    joined = splittable_join(low, m, "a")
    out = (joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
           .unionByName(joined.select("a", F.col("m").alias("b")).distinct()))
    return _both_ways(out.where(F.col("a") != F.col("b")))


def _summary(e: DataFrame) -> tuple:
    """Row count and sum of hashes, which tell whether a round has changed any edge."""
    return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component): the smallest node reachable from each node.

    ``nodes`` has column ``node``; ``edges`` has ``a`` and ``b`` (undirected).
    Ends when a round leaves the edge set unchanged; nodes without edges are
    their own component.
    """
    e = cut_lineage(_both_ways(edges.select("a", "b").where(F.col("a") != F.col("b"))))
    before = _summary(e)
    for _ in range(max_rounds):
        e = cut_lineage(_small_star(_large_star(e)))
        now = _summary(e)
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Converged edges form stars around each component's smallest node.
    centre = e.groupBy("a").agg(F.min("b").alias("m"))
    return (nodes.select("node").distinct().join(centre, nodes["node"] == centre["a"], "left")
            .select("node", F.least(F.col("node"), F.coalesce("m", F.col("node"))).alias("component")))

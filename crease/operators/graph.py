"""Iterative graph algorithms expressed as DataFrame joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected components of an undirected graph given as edges.

    Every round points each node at the smallest neighbour of its neighbours
    (a large-star and a small-star step), which at least halves long chains,
    and the loop runs until the edges no longer change. A step is a
    min-aggregate with map-side combining and a join, so a node with very many
    neighbours is reduced before the shuffle. Edges are checkpointed each
    round. Returns (node, component) for every node that has an edge to
    another node, the component named by its smallest node.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where(F.col(src) != F.col(dst))
             .select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(links.select("b", "b")).distinct())
        seen = state
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        large = (links.join(lowest.withColumnRenamed("a", "b"), "b", "left")
                 .select("a", F.coalesce("low", "b").alias("b")).distinct())
        small = large.join(large.groupBy("a").agg(F.min("b").alias("low")), "a")
        links = (small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                              .alias("e"))
                 .select("e.a", "e.b").where("a != b").distinct().checkpoint())


def bipartite_components(memberships: DataFrame, nodes: DataFrame, node: str, group: str) -> DataFrame:
    """Connected components of nodes linked through shared groups.

    Two nodes are linked when they belong to the same group. Instead of every
    pair of members, each member is linked to the smallest member of its
    group. Returns (node, component) for every row of ``nodes``, the component
    named by its smallest node; a node in no group is its own component.
    """
    smallest = memberships.groupBy(group).agg(F.min(node).alias("_first"))
    edges = memberships.select(node, group).join(smallest, group).select(node, "_first")
    found = connected_components(edges, node, "_first").withColumnRenamed("node", node)
    return (nodes.select(node).distinct().join(found, node, "left")
            .select(node, F.coalesce("component", node).alias("component")))


def pagerank(nodes: DataFrame, edges: DataFrame, node: str = "id", damping: float = 0.85,
             tolerance: float = 1e-13, max_rounds: int = 500, rounds_per_check: int = 5) -> DataFrame:
    """PageRank scores of a weighted directed graph (src, dst, weight).

    Mass of nodes without out-edges is spread evenly over all nodes, so the
    scores sum to 1. The score vector has one row per node and is carried
    between rounds as a small DataFrame; its total is taken with a window
    over those node rows only. Several rounds are chained per job and the
    vector is checkpointed before the convergence check.
    """
    checkpoint_root(nodes.sparkSession)
    ids = nodes.select(F.col(node).alias("v")).distinct().checkpoint()
    n = ids.count()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    trans = (edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
             .join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
             .checkpoint())
    ranks = ids.select("v", F.lit(1.0 / n).alias("score"))
    everything = Window.partitionBy()
    done = 0
    while done < max_rounds:
        prev = ranks
        for _ in range(rounds_per_check):
            contrib = (trans.join(ranks.withColumnRenamed("v", "src"), "src")
                       .groupBy("dst").agg(F.sum(F.col("score") * F.col("p")).alias("c")))
            spread = ids.join(contrib.withColumnRenamed("dst", "v"), "v", "left").select(
                "v", F.coalesce("c", F.lit(0.0)).alias("c"))
            # Mass not passed along edges belongs to nodes without out-edges.
            leftover = F.lit(1.0) - F.sum("c").over(everything)
            ranks = spread.select("v", (F.lit((1 - damping) / n)
                                        + damping * (F.col("c") + leftover / n)).alias("score"))
        ranks = ranks.checkpoint()
        done += rounds_per_check
        delta = (ranks.join(prev.withColumnRenamed("score", "old"), "v")
                 .agg(F.max(F.abs(F.col("score") - F.col("old"))).alias("d")).first()["d"])
        if delta is not None and delta < tolerance:
            return ranks.withColumnRenamed("v", node)
    raise RuntimeError(f"PageRank has not converged to {tolerance} after {done} rounds")

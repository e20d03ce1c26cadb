"""Iterative graph algorithms on edge DataFrames.

Both algorithms work on an edge list ``(src, dst[, weight])`` and a node list ``id``.  A
step joins the node values with the edges and combines them per node: one shuffle of
edge-sized data.  ``STEPS`` steps run as one job, after which a reliable checkpoint cuts
the lineage and the values are held against those of the checkpoint before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalstar.session import checkpoint_root

STEPS = 5


def weighted_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iterations: int = 300,
) -> DataFrame:
    """PageRank with edge weights; returns ``(id, pagerank)`` with ranks summing to 1.

    ``r(v) = (1 - d)/N + d * (sum_u r(u) w(u,v) / W(u) + sum_dangling r(x) / N)``, where
    ``W(u)`` is u's outgoing weight and dangling nodes have none.  What dangling nodes pass
    on adds the same to every node, so it only scales the ranks: the steps leave it out,
    and the ranks are brought to a sum of 1 at the end.  Iterates until ``STEPS`` steps
    change the ranks by less than a ``tolerance`` share of their sum.
    """
    checkpoint_root(nodes.sparkSession)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    passed_on = edges.join(out_weight, "src").select("src", "dst", (F.lit(damping) * F.col("weight") / F.col("out_weight")).alias("p")).checkpoint()
    ids = nodes.select("id").distinct()
    ranks = ids.select("id", F.lit(1.0).alias("rank")).checkpoint()
    for _ in range(0, max_iterations, STEPS):
        known = ranks.withColumnRenamed("rank", "old")
        for _ in range(STEPS):
            incoming = ranks.join(passed_on, F.col("id") == F.col("src")).groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("incoming"))
            rank = F.lit(1.0 - damping) + F.coalesce("incoming", F.lit(0.0))
            ranks = known.join(incoming, F.col("id") == F.col("dst"), "left").select("id", rank.alias("rank"), "old")
        stepped = ranks.checkpoint()
        ranks = stepped.select("id", "rank")
        sums = stepped.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("change"), F.sum("rank").alias("total")).first()
        if not sums["total"] or sums["change"] < tolerance * sums["total"]:
            return ranks.select("id", (F.col("rank") / F.lit(sums["total"])).alias("pagerank"))
    raise RuntimeError(f"ranks still change after {max_iterations} iterations")


def connected_components(nodes: DataFrame, edges: DataFrame, max_iterations: int = 1_000) -> DataFrame:
    """Label each node with the smallest id in its undirected component: ``(id, component)``.

    Minimum-label propagation: in each step every node takes the smallest label among
    itself and its neighbours; it stops when no label changes (at most the diameter).
    """
    checkpoint_root(nodes.sparkSession)
    ids = nodes.select("id").distinct().checkpoint()
    links = edges.select("src", "dst").union(edges.select("dst", "src")).union(ids.select("id", "id")).distinct().checkpoint()
    labels = ids.select("id", F.col("id").alias("component"))
    for _ in range(0, max_iterations, STEPS):
        known = labels.withColumnRenamed("component", "old")
        for _ in range(STEPS):
            offered = labels.join(links, F.col("id") == F.col("src")).groupBy("dst").agg(F.min("component").alias("component"))
            labels = offered.withColumnRenamed("dst", "id")
        stepped = known.join(labels, "id").checkpoint()
        labels = stepped.select("id", "component")
        if stepped.where("component <> old").isEmpty():
            return labels
    raise RuntimeError(f"components still change after {max_iterations} iterations")

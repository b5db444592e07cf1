"""Iterative graph algorithms over edge DataFrames.

Each iteration is a join of the current vertex values with the edges and an
aggregation per vertex; the driver only loops and checks convergence on one
aggregated number. Every few iterations the vertex table is checkpointed to
the shared checkpoint folder (``spark.checkpoint.dir``), which cuts the
lineage and lets a lost executor's work be recomputed from the last
checkpoint instead of from the first iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.session import checkpoint_root

DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-11
PAGERANK_MAX_ITERATIONS = 500
CHECK_EVERY = 10


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def weighted_pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING,
                      tolerance: float = PAGERANK_TOLERANCE,
                      max_iterations: int = PAGERANK_MAX_ITERATIONS) -> DataFrame:
    """PageRank with edge weights; dangling rank is spread evenly over all nodes.

    ``nodes(node)``, ``edges(src, dst, weight)`` with ``src != dst``. Returns
    ``node, rank``; ranks are positive and sum to 1. Iterates until the
    largest change of a rank falls below ``tolerance``; raises an error if that
    takes more than ``max_iterations``.
    """
    nodes = _checkpointed(nodes)
    edges = _checkpointed(edges)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank")).limit(0)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    share = (edges.join(out_weight, "src")
             .select("src", "dst", (F.col("weight") / F.col("out")).alias("p")))
    share = _checkpointed(share)
    dangling = _checkpointed(nodes.join(out_weight.select(F.col("src").alias("node")), "node",
                                        "left_anti"))
    ranks = _checkpointed(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    for i in range(1, max_iterations + 1):
        # The ranks are a checkpointed leaf, so each iteration's plan stays
        # small however many iterations ran before.
        d_mass = dangling.join(ranks, "node").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        incoming = (share.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                    .groupBy(F.col("dst").alias("node"))
                    .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        new = _checkpointed(
            ranks.select("node", F.col("rank").alias("prev"))
            .join(incoming, "node", "left")
            .select("node", "prev",
                    (F.lit((1 - damping) / n)
                     + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + d_mass / F.lit(n)))
                    .alias("rank")))
        ranks = new.select("node", "rank")
        if i % CHECK_EVERY == 0 or i == max_iterations:
            change = new.agg(F.max(F.abs(F.col("rank") - F.col("prev")))).first()[0]
            if change is None or change < tolerance:
                return ranks
    raise RuntimeError(f"ranks still change by {change} after {max_iterations} iterations")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's undirected component: ``node, component``.

    Min-label propagation: every round a node takes the smallest label among
    itself and its neighbours; it stops when no label changes.
    """
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .distinct())
    both = _checkpointed(both)
    labels = _checkpointed(nodes.select("node", F.col("node").alias("component")))
    while True:
        offers = (both.join(labels.select(F.col("node").alias("src"), F.col("component").alias("c")),
                            "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.min("c").alias("offer")))
        new = (labels.join(offers, "node", "left")
               .select("node", F.col("component").alias("old"),
                       F.least("component", F.coalesce("offer", "component")).alias("component")))
        new = _checkpointed(new)
        changed = new.where(F.col("component") != F.col("old")).limit(1).count()
        labels = new.select("node", "component")
        if changed == 0:
            return labels


def bfs_hops(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Least number of directed edges from the source (one row ``node``) to each reachable node."""
    edges = _checkpointed(edges.select("src", "dst"))
    visited = _checkpointed(source.select("node", F.lit(0).alias("hops")))
    frontier = visited
    step = 0
    while True:
        step += 1
        reached = (frontier.select(F.col("node").alias("src"))
                   .join(edges.select("src", "dst"), "src")
                   .select(F.col("dst").alias("node")).distinct()
                   .join(visited.select("node"), "node", "left_anti"))
        frontier = _checkpointed(reached.select("node", F.lit(step).alias("hops")))
        if frontier.isEmpty():
            return visited
        visited = _checkpointed(visited.unionByName(frontier))

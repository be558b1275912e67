"""Graph operators on edge DataFrames, iterated as Spark joins and aggregations.

Each iteration's result is checkpointed (reliably, in the shared checkpoint folder), so the
plan never grows with the iteration count and a lost executor costs one iteration at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 500,
) -> DataFrame:
    """PageRank of a weighted directed graph given as ``(src, dst, weight)`` rows.

    Nodes are the ends of the edges. The rank is the fixed point of
    ``r(v) = (1 - d)/N + d * (sum over u->v of r(u) w(u,v) / W(u) + D/N)`` where ``W(u)`` is
    u's total outgoing weight and ``D`` the total rank of nodes without outgoing edges;
    ranks sum to 1. Iterates until the L1 change is below ``tol``. Returns ``(node, rank)``.
    """
    weights = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = (
        weights.join(out, "src", "left")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .checkpoint(eager=True)
    )
    # Taken from the checkpointed links, so that the edges aren't computed again.
    sources = links.select(F.col("src").alias("node")).distinct()
    nodes = (
        sources.union(links.select(F.col("dst").alias("node")))
        .distinct()
        .join(sources.withColumn("_has_out", F.lit(False)), "node", "left")
        .select("node", F.col("_has_out").isNull().alias("dangling"))
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank"))
    dangling_mass = ranks.filter("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        contrib = (
            links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (
            ranks.join(contrib, "node", "left")
            .select(
                "node",
                "dangling",
                (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("new_rank"),
                F.col("rank").alias("old_rank"),
            )
            .checkpoint(eager=True)
        )
        stats = new.agg(
            F.sum(F.abs(F.col("new_rank") - F.col("old_rank"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("new_rank"))).alias("dangling_mass"),
        ).first()
        ranks = new.select("node", "dangling", F.col("new_rank").alias("rank"))
        dangling_mass = stats["dangling_mass"] or 0.0
        if stats["delta"] < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {stats['delta']} after {max_iter} iterations")

"""PageRank over a weighted directed graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 2000,
    steps_per_round: int = 25,
) -> DataFrame:
    """Fixed point of weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) * w(u,v) / W(u) + Z/N),
    where W(u) is u's outgoing weight and Z the rank held by nodes without
    outgoing edges.  That vector is proportional to the fixed point of
    x = d * P'x + (1-d)/N, in which dangling mass is simply dropped, so each
    iteration is one join and one aggregation with no global term; the result
    is normalised once at the end.  Iterations are chained ``steps_per_round``
    at a time into one plan, then checkpointed (cutting lineage) and the L1
    change of the last step is measured.  Returns ``node, rank``.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("w_out"))
    norm = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")).checkpoint()
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    base = (1.0 - damping) / n
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))

    def step(r: DataFrame) -> DataFrame:
        flow = r.join(norm, r["node"] == norm["src"]).groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        nxt = nodes.join(flow, nodes["node"] == flow["dst"], "left")
        return nxt.select("node", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"))

    done = 0
    while done < max_iter:
        prev = ranks
        for _ in range(steps_per_round - 1):
            prev = step(prev)
        prev = prev.checkpoint()
        nxt = step(prev).checkpoint()
        done += steps_per_round
        delta = nxt.join(prev.withColumnRenamed("rank", "old"), "node").agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = nxt
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {done} steps: ranks still change by {delta:g}")
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))

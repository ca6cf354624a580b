"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrefinery.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (two long columns); root is the component's smallest node.

    Alternates two star steps: every node hands its larger, then its smaller
    neighbours to the smallest node it knows, until each node hangs directly
    below its root.  The number of rounds grows with the logarithm of the
    longest chain.  Minima are aggregated before the shuffle, and the joins
    have one row per node on one side, so a node with very many links splits.
    A table without links gives no rows; self-links are ignored.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi != lo").distinct()
    edges = stored(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if tuple(state) == before or state[0] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
                edges.select("lo", "lo").distinct()
            )
        before = tuple(state)
        both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo"))
        large = large.where("hi != lo").distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(least, "hi").where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        edges = stored(small.union(least.select("hi", "least")).distinct(), "links")

"""Counts, quantiles and frequent keys per group, with stated error bounds where they are estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Exact number of distinct non-null values per group; NULL is a group.

    Pairs are made distinct first, in every task before the shuffle, so that a
    busy group is counted by many tasks.
    """
    pairs = rows.select(group, value).distinct()
    return pairs.groupBy(group).agg(F.count(value).alias(f"{value}_est"))


def quantiles_per_group(
    rows: DataFrame, group: str, value: str, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Group size and approximate quantiles (rank error at most size / ``accuracy``) per group."""
    q = F.percentile_approx(value, list(probs), accuracy)
    out = rows.groupBy(group).agg(F.count(F.lit(1)).alias("views"), q.alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return out.select(group, "views", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(rows: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with their counts and shares.

    Counts per key are exact (partial aggregation per task) and computed once:
    they are checkpointed, the total is summed from them (one scalar), and
    only keys above the threshold are returned.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("lines_est")).checkpoint()
    total = counts.agg(F.coalesce(F.sum("lines_est"), F.lit(0))).first()[0]
    if total == 0:
        return counts.limit(0).withColumn("share_est", F.lit(0.0))
    return counts.where(F.col("lines_est") >= F.lit(share * total)).withColumn(
        "share_est", F.col("lines_est") / F.lit(float(total))
    )

"""Customers grouped by how they split screen time across screens (k-means on time shares)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrefinery import config


def screen_time_shares(structured: DataFrame) -> DataFrame:
    """``customerid, screen, share, screen_time``: how each customer's viewStop time splits over all screens."""
    views = structured.where(
        (F.col("eventdisplayname") == config.VIEW_STOP) & F.col("customerid").isNotNull() & (F.col("duration") > 0)
    ).select("customerid", F.coalesce(F.col("atr_viewid"), F.lit("(none)")).alias("screen"), "duration")
    times = views.groupBy("customerid", "screen").agg(F.sum("duration").alias("time"))
    totals = times.groupBy("customerid").agg(F.sum("time").alias("screen_time"))
    return times.join(totals, "customerid").select(
        "customerid", "screen", (F.col("time") / F.col("screen_time")).alias("share"), "screen_time"
    )


def screen_dwell_clusters(structured: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """``customerid, cluster, screen_time, top_screen, top_share`` from k-means over screen-time shares.

    Every screen is an axis of its own.  No customer with screen time gives no rows.
    """
    shares = screen_time_shares(structured).checkpoint()
    customers = shares.select("customerid").distinct().count()
    if customers == 0:
        return shares.select("customerid", F.lit(0).alias("cluster"), "screen_time", F.col("screen").alias("top_screen"), F.col("share").alias("top_share"))
    indexed = StringIndexer(inputCol="screen", outputCol="axis", stringOrderType="alphabetAsc").fit(shares)
    axes = len(indexed.labels)
    by_axis = F.map_from_entries(F.collect_list(F.struct(F.col("axis").cast("int"), "share")))
    best = F.max(F.struct(F.col("share").alias("s"), F.col("screen").alias("n")))
    people = indexed.transform(shares).groupBy("customerid").agg(
        F.first("screen_time").alias("screen_time"), best.alias("best"), by_axis.alias("shares")
    )
    dense = F.transform(F.sequence(F.lit(0), F.lit(axes - 1)), lambda i: F.coalesce(F.element_at("shares", i), F.lit(0.0)))
    vectors = people.select("customerid", "screen_time", "best", array_to_vector(dense).alias("features"))
    model = KMeans(k=max(1, min(k, customers)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select(
        "customerid",
        F.col("cluster").cast("int").alias("cluster"),
        "screen_time",
        F.col("best.n").alias("top_screen"),
        F.col("best.s").alias("top_share"),
    )

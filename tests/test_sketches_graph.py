"""Approximate reports against exact answers, PageRank against a brute-force power iteration."""

import math

import numpy as np

from logrefinery.operators import sketches
from logrefinery.plans import catalog
from pyspark.sql import functions as F


def test_distinct_estimate_bounds(spark, sf001):
    from logrefinery.operators import refine as R

    rows = R.dedup_first_received(catalog.tracked_top(spark, sf001)).select("tarih", "customerid")
    exact = {r.tarih: r.n for r in rows.groupBy("tarih").agg(F.countDistinct("customerid").alias("n")).collect()}
    got = {r.tarih: r.customers_est for r in catalog.approx_distinct_customers_daily(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_distinct_estimate_large_groups(spark):
    # Made-up ids: one large group that the sketch estimates, one small exact group.
    df = spark.range(0, 50_000).select(F.lit("big").alias("g"), (F.col("id") % 20_000).cast("string").alias("v"))
    df = df.union(spark.createDataFrame([("small", str(i)) for i in range(37)], "g string, v string"))
    got = {r.g: r.v_est for r in sketches.distinct_per_group(df, "g", "v").collect()}
    assert got["small"] == 37 and abs(got["big"] - 20_000) <= 0.05 * 20_000


def test_quantile_ranks_within_bound(spark, sf001):
    views = catalog.screen_events_structured(spark, sf001).where(F.col("eventdisplayname") == "viewStop")
    exact = {}
    for r in views.groupBy("atr_viewid").agg(F.sort_array(F.collect_list("duration")).alias("d")).collect():
        exact[r.atr_viewid] = r.d
    for r in catalog.approx_screen_duration_quantiles(spark, sf001).collect():
        d = exact[r.atr_viewid]
        assert r.views == len(d)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(d))
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(d))


def test_heavy_customers_exact(spark, sf001):
    v = catalog.valid_lines(spark, sf001).select(F.col("obj").getItem("customerId").alias("c")).where("c is not null")
    n = v.count()
    counts = {r.c: r["count"] for r in v.groupBy("c").count().collect()}
    got = {r.customerid: r for r in catalog.approx_heavy_customers(spark, sf001).collect()}
    assert set(got) == {c for c, k in counts.items() if k >= 0.01 * n}
    for c, r in got.items():
        assert abs(r.lines_est - counts[c]) <= 0.001 * n
        assert abs(r.share_est - r.lines_est / n) < 1e-12


def test_pagerank_matches_power_iteration(spark, sf001):
    edges = catalog.screen_transitions(spark, sf001).collect()
    nodes = sorted({e.from_view for e in edges} | {e.to_view for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for e in edges:
        w[idx[e.from_view], idx[e.to_view]] += e.moves
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        z = r[out == 0].sum()
        flow = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                flow += r[u] * w[u] / out[u]
        nxt = 0.15 / n + 0.85 * (flow + z / n)
        if np.abs(nxt - r).sum() < 1e-13:
            r = nxt
            break
        r = nxt
    got = {row.view_id: row.rank for row in catalog.screen_flow_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) <= 1e-6 * r[idx[v]]


def test_dwell_clusters_cover_customers(spark, sf001):
    got = catalog.screen_dwell_clusters(spark, sf001)
    rows = got.collect()
    assert len({r.customerid for r in rows}) == len(rows)
    assert all(0.0 <= r.top_share <= 1.0 for r in rows)
    assert len({r.cluster for r in rows}) >= 2

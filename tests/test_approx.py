"""Approximate counts stay within their stated error bounds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from trendlake.operators import approx
from trendlake.plans import runs


def test_unique_counts_within_five_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    est = runs.approx_unique_counts(spark, tables).first().asDict()
    r, m, p = runs._silver(spark, tables)
    hq = F.col("is_high_quality")
    exact = {
        "unique_repos": r.where(hq).select("repo_id").distinct().count(),
        "unique_owners": r.where(hq).select("owner_login").dropna().distinct().count(),
        "unique_models": m.where(hq).select("model_id").distinct().count(),
        "unique_paper_authors": p.where(hq).select(F.explode("authors").alias("a")).dropna().distinct().count(),
    }
    for key, value in exact.items():
        assert abs(est[key] - value) <= 0.05 * value, (key, est[key], value)


def test_topic_counts_bounds_with_few_counters(spark):
    # A skewed made-up topic stream; 20 counters per task make the summaries lossy.
    rows = [(f"t{i % 7}" if i % 3 else f"rare{i}",) for i in range(20000)]
    occ = spark.createDataFrame(rows, "topic string").repartition(4)
    share, rel = 0.05, 1.0
    est = {r.topic: r.repo_count_est for r in approx.approx_topic_counts(occ, share, rel).collect()}
    exact = {r.topic: r["count"] for r in occ.groupBy("topic").count().collect()}
    total = sum(exact.values())
    k = approx.counters_for(share, rel)
    for topic, n in exact.items():
        if n >= share * total:
            assert topic in est and n - total / (k + 1) <= est[topic] <= n
    assert all(t in exact and est[t] <= exact[t] for t in est)

"""Approximate counts for inputs too large to count exactly.

``approx_unique_counts`` uses HyperLogLog++ (``approx_count_distinct``), whose sketches are
merged across tasks, so each distinct count costs a few kilobytes per task instead of a
shuffle of every distinct value.

``approx_topic_counts`` finds the frequent topics with Misra-Gries summaries: every task keeps
at most ``k`` counters (its local counts minus the (k+1)-th largest), and the summaries are
added up with a ``groupBy``. Each estimate is below the exact count by at most ``T / (k + 1)``
where ``T`` is the number of occurrences, so choosing ``k`` from the error bound makes every
topic above the share threshold appear with a bounded relative error.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_unique_counts(repos: DataFrame, models: DataFrame, papers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct counts behind the headline KPIs over high-quality rows."""
    hq = F.col("is_high_quality")
    r = repos.where(hq).agg(
        F.approx_count_distinct("repo_id", rsd).alias("unique_repos"),
        F.approx_count_distinct("language", rsd).alias("unique_languages"),
        F.approx_count_distinct("owner_login", rsd).alias("unique_owners"),
    )
    m = models.where(hq).agg(
        F.approx_count_distinct("model_id", rsd).alias("unique_models"),
        F.approx_count_distinct("author", rsd).alias("unique_authors"),
        F.approx_count_distinct("pipeline_tag", rsd).alias("unique_pipeline_types"),
    )
    p = papers.where(hq).agg(F.approx_count_distinct("primary_category", rsd).alias("unique_categories"))
    pa = papers.where(hq).select(F.explode("authors").alias("a")).agg(
        F.approx_count_distinct("a", rsd).alias("unique_paper_authors")
    )
    out = r.crossJoin(m).crossJoin(p).crossJoin(pa)
    return out.select(*[F.col(c).cast("double").alias(c) for c in out.columns])


def counters_for(share: float, relative_error: float) -> int:
    """Counters per task so that the undercount ``T/(k+1)`` is within ``relative_error`` of any
    count of at least ``share * T``."""
    return int(math.ceil(1.0 / (share * relative_error)))


def _misra_gries(k: int):
    def summarize(batches):
        counts: dict[str, int] = {}
        for pdf in batches:
            for topic, n in pdf["topic"].value_counts().items():
                counts[topic] = counts.get(topic, 0) + int(n)
        if len(counts) > k:
            cut = sorted(counts.values(), reverse=True)[k]
            counts = {t: n - cut for t, n in counts.items() if n > cut}
        yield pd.DataFrame({"topic": list(counts.keys()), "n": list(counts.values())}, columns=["topic", "n"])

    return summarize


def approx_topic_counts(topic_occurrences: DataFrame, share: float = 0.001, relative_error: float = 0.02) -> DataFrame:
    """Estimated occurrences of the frequent topics from per-task Misra-Gries summaries.

    ``topic_occurrences`` has one row per counted occurrence (column ``topic``).
    """
    k = counters_for(share, relative_error)
    summaries = topic_occurrences.select("topic").mapInPandas(_misra_gries(k), "topic string, n bigint")
    return summaries.groupBy("topic").agg(F.sum("n").cast("double").alias("repo_count_est"))

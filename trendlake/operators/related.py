"""Repositories with similar topics, as lists of the most similar ones for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Length of each list.
RELATED = 10

#: Parts of a sorted topic set through which repositories meet: up to three topics, all, and all but one.
KEYS = (
    "transform(topics, x -> xxhash64(x))",
    "flatten(transform(topics, (x, i) -> transform(slice(topics, i + 2, size(topics)), y -> xxhash64(x, y))))",
    "flatten(flatten(transform(topics, (x, i) -> transform(slice(topics, i + 2, size(topics)), "
    "(y, j) -> transform(slice(topics, i + j + 3, size(topics)), z -> xxhash64(x, y, z))))))",
    "array(xxhash64(topics))",
    "transform(slice(topics, 1, if(size(topics) > 1, size(topics), 0)), x -> xxhash64(array_remove(topics, x)))",
)


def _topic_sets(records: DataFrame) -> DataFrame:
    """``repo_id`` and the sorted ``topics`` (over two characters) of any of its records."""
    named = records.where(F.col("repo_id").isNotNull()).select("repo_id", F.explode("topics").alias("topic"))
    return named.where(F.char_length("topic") > 2).groupBy("repo_id").agg(F.sort_array(F.collect_set("topic")).alias("topics"))


def related_repos(records: DataFrame, k: int = RELATED) -> DataFrame:
    """For every repository the ``k`` others with the highest share of common topics.

    The similarity is the Jaccard similarity of the topic sets. Two repositories meet through topics that both
    have, but each such key offers only the ``k + 1`` repositories with the fewest topics: among those that
    share just this key, no others can be more similar. So a topic that half of all repositories have makes a
    few comparisons for each of them, not one for each pair. A better match can be missed only where
    repositories share four or more topics that are all common, and both have others besides.
    """
    keyed = _topic_sets(records).select("repo_id", "topics", F.explode(F.array_distinct(F.concat(*map(F.expr, KEYS)))).alias("key"))

    fewest = Window.partitionBy("key").orderBy(F.size("topics"), "repo_id")
    offered = keyed.withColumn("place", F.row_number().over(fewest)).where(F.col("place") <= k + 1)
    offered = offered.select("key", F.col("repo_id").alias("related_repo_id"), F.col("topics").alias("related_topics"))

    shared = F.size(F.array_intersect("topics", "related_topics"))
    similarity = shared / (F.size("topics") + F.size("related_topics") - shared)
    met = keyed.join(offered, "key").where(F.col("repo_id") != F.col("related_repo_id"))
    # Best first; a repository met through several keys is one element.
    found = met.groupBy("repo_id").agg(
        F.sort_array(F.collect_set(F.struct((-similarity).alias("order"), "related_repo_id", shared.alias("shared_topics")))).alias("found")
    )
    listed = found.select("repo_id", F.posexplode(F.slice("found", 1, k)).alias("place", "best"))
    return listed.select(
        "repo_id", "best.related_repo_id", (F.col("place") + 1).alias("position"), "best.shared_topics", (-F.col("best.order")).alias("similarity")
    )

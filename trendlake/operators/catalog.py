"""Search over repositories, models and papers through a written index of their terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.operators.research_terms import terms
from trendlake.sources.storage import settled

PHRASES = ("machine learning", "deep learning", "large language model", "computer vision", "natural language processing")
HITS = 20


def _texts(source: str) -> tuple[str, Column]:
    """The id column of a source's records, and all texts of a record in one."""
    plain, lists = {
        "github": (["name", "description"], ["topics"]),
        "huggingface": (["model_name", "pipeline_tag"], ["tags"]),
        "arxiv": (["title", "summary"], []),
    }[source]
    return {"github": "repo_id", "huggingface": "model_id", "arxiv": "paper_id"}[source], F.concat_ws(" ", *plain, *lists)


def term_index(records: dict[str, DataFrame]) -> DataFrame:
    """``source``, ``term``, ``entity_id``, the term's ``weight`` and the ``length`` of the entity's vector of weights.

    A term weighs the logarithm of the number of entities of its source per entity that has it, and counts once per
    entity, from whichever of its records it comes.
    """
    entities = None
    for source, rows in records.items():
        key, text = _texts(source)
        # Most records of an entity repeat its texts, so these are split into terms only once.
        own = rows.where(F.col(key).isNotNull()).groupBy(F.lit(source).alias("source"), F.col(key).cast("string").alias("entity_id")).agg(F.collect_set(text).alias("texts"))
        entities = own if entities is None else entities.unionAll(own)
    entities = settled(entities.select("source", "entity_id", terms(F.array_join("texts", " "), 1).alias("terms")))
    # One number per source; entities without terms count too.
    sizes = F.broadcast(entities.groupBy("source").agg(F.count("*").alias("entities")))
    used = entities.select("source", "entity_id", F.explode("terms").alias("term"))
    having = used.groupBy("source", "term").agg(F.count("*").alias("having"))
    weights = having.join(sizes, "source").select("source", "term", F.log(F.col("entities") / F.col("having")).alias("weight"))
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("source", "entity_id")))
    return used.join(weights, ["source", "term"]).select("source", "term", "entity_id", "weight", length.alias("length"))


def catalog_search(spark: SparkSession, index: DataFrame, phrases: Sequence[str] = PHRASES, n: int = HITS) -> DataFrame:
    """The ``n`` entities of each source closest to each phrase, by the cosine of their term weights.

    Only the index is read, and of it only the terms of the phrases. Terms that no entity of a source has don't
    count for the phrase there.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").select("phrase", F.explode(terms(F.col("phrase"), 1)).alias("term"))
    wanted = [r["term"] for r in asked.select("term").distinct().collect()]  # those of the given phrases
    met = index.where(F.col("term").isin(wanted)).join(F.broadcast(asked), "term")
    lengths = met.select("phrase", "source", "term", "weight").distinct().groupBy("phrase", "source").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("phrase_length"))
    shared = met.groupBy("phrase", "source", "entity_id", "length").agg(F.sum(F.col("weight") ** 2).alias("shared"))
    cosine = F.round(F.col("shared") / (F.col("length") * F.col("phrase_length")), 6)
    scored = shared.where("shared > 0").join(lengths, ["phrase", "source"]).select("phrase", "source", "entity_id", cosine.alias("score")).where("score > 0")
    best = Window.partitionBy("phrase", "source").orderBy(F.desc("score"), "entity_id")
    return scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n).select("phrase", "source", "position", "entity_id", "score")

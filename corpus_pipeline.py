"""From raw documents to token shards: filter, deduplicate, decontaminate, mix, tokenise.

Each stage takes the documents that the one before it kept and is written before the next begins, so
a lost executor or a failed stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.decontamination import benchmark_leaks
from trendlake.llm.mixing import mixed
from trendlake.llm.near_duplicates import near_duplicates
from trendlake.llm.quality_classifier import quality_scores
from trendlake.llm.scratch import written
from trendlake.llm.token_shards import tokenized


def _key() -> Column:
    """Tells documents apart that have no id or share one: the id, null last, and the text's hash."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))


def _of(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Documents whose key is (``left_semi``) or isn't (``left_anti``) among the ``doc_id`` of ``keys``."""
    keys = keys.select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.text_hash").alias("_text_hash"))
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["_id"]) & (F.xxhash64(docs["text"]) == keys["_text_hash"]), how)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_key().alias("doc_id"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = quality_scores(docs.select("doc_id", "text", _key().alias("key")), spark.read.parquet(f"{tables_dir}/labels.parquet"), "key")
    return _of(docs, scores.where("predicted = 1").select(F.col("key").alias("doc_id")), "left_semi")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the lowest id."""
    kept = _of(docs, near_duplicates(_keyed(docs)).where("kept"), "left_semi")
    return kept.withColumn("_text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return _of(docs, benchmark_leaks(_keyed(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet")), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token shards of all documents, and what they hold for each."""
    return tokenized(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table and returns the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""The operators of this package applied to whole tables: each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.llm import decontamination, language_model, lexical_search, licenses, mixing, near_duplicates, quality_classifier, sharding, token_shards, toxicity
from trendlake.llm import token_counts as counts
from trendlake.llm import quality_rules as rules


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the base checks and the learned rules keep."""
    return rules.quality_rules(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence of every web page, its own or its site's."""
    return licenses.license_scan(licenses.site_paths(_table(spark, tables_dir, "pages")), ["page_id"])


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal size."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, word by word or with other values."""
    return decontamination.benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good."""
    return quality_classifier.quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def toxic_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic, with its toxic passages."""
    return toxicity.toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def token_shards_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token shards and returns what they hold for each document."""
    return token_shards.tokenized(_table(spark, tables_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document under a model of the corpus."""
    return language_model.model_scores(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mix_plan(_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens every document has under a word vocabulary."""
    return counts.token_counts(_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share most words with each benchmark item."""
    return lexical_search.ranked_search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))

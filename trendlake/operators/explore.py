"""Exploration reports over raw records and Silver rows.

These answer quick questions an analyst asks of a new batch: how many forks, which languages
and tags are common, who has the most downloads. Raw reports keep every row as landed
(repeats and copies included) and take text exactly as written; only numbers and flags are
parsed, with the same parsers Silver uses. Top-N reports break ties at the cut by the grouping
value so that they are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions import engagement, parse_bool, parse_instant, parse_long, truncated_mean
from trendlake.operators.ranking import top_k
from trendlake.operators.silver import utc_date


def fork_split(repo_records: DataFrame) -> DataFrame:
    """Raw repo rows, originals (flag false) and forks (the rest, unknown flags included)."""
    return repo_records.agg(
        F.count(F.lit(1)).alias("total_repos"),
        F.count_if(parse_bool("is_fork") == F.lit(False)).alias("original_repos"),
    ).select(
        "total_repos",
        "original_repos",
        (F.col("total_repos") - F.col("original_repos")).alias("fork_repos"),
    )


def raw_language_profile(repo_records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common raw languages as written, with truncated mean and max stars."""
    stars = parse_long("stars")
    per_language = (
        repo_records.where(F.col("language").isNotNull())
        .groupBy("language")
        .agg(
            F.count(F.lit(1)).alias("repo_count"),
            F.sum(stars).alias("_sum"),
            F.count(stars).alias("_n"),
            F.max(stars).alias("max_stars"),
        )
    )
    return top_k(per_language, k, [F.col("repo_count").desc(), F.col("language").asc()]).select(
        "language",
        "repo_count",
        truncated_mean(F.col("_sum"), F.col("_n")).alias("avg_stars"),
        "max_stars",
    )


def repo_engagement_tiers(repo_records: DataFrame) -> DataFrame:
    """Every raw repo row with ``stars + 2 * forks`` and a size tier by stars."""
    stars = parse_long("stars")
    forks = parse_long("forks")
    return repo_records.select(
        "file_name",
        "seq",
        "repo_id",
        "full_name",
        stars.alias("stars"),
        forks.alias("forks"),
    ).select(
        "*",
        engagement(F.col("stars"), F.col("forks")).alias("engagement_score"),
        F.when(F.col("stars") >= 10000, "large").when(F.col("stars") >= 1000, "medium").otherwise("small").alias(
            "size_category"
        ),
    )


def top_repos_by_stars(silver_repos: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` Silver repo rows with the most stars, quality flag ignored."""
    return top_k(
        silver_repos.select("repo_id", "full_name", "language", "stars", "batch_date"),
        k,
        [F.col("stars").desc(), F.col("repo_id").asc(), F.col("batch_date").desc()],
    )


def top_models_by_downloads(silver_models: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` Silver model rows with the most downloads, quality flag ignored."""
    return top_k(
        silver_models.select("model_id", "author", "pipeline_tag", "downloads", "batch_date"),
        k,
        [F.col("downloads").desc(), F.col("model_id").asc(), F.col("batch_date").desc()],
    )


def distinct_models(model_records: DataFrame) -> DataFrame:
    """Raw model rows and distinct model ids, NULL counting as one id of its own."""
    return model_records.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("model_id").alias("_ids"),
        F.max(F.col("model_id").isNull().cast("int")).alias("_has_null"),
    ).select(
        "total_rows",
        (F.col("_ids") + F.coalesce(F.col("_has_null"), F.lit(0))).cast("bigint").alias("distinct_models"),
    )


def tag_frequency(model_records: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most frequent raw model tags, uncleaned."""
    counts = (
        model_records.select(F.explode("tags").alias("tag"))
        .where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return top_k(counts, k, [F.col("occurrences").desc(), F.col("tag").asc()])


def raw_author_downloads(model_records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` raw authors, as written, with the most downloads."""
    per_author = model_records.groupBy("author").agg(
        F.count(F.lit(1)).alias("model_count"),
        F.sum(parse_long("downloads")).alias("total_downloads"),
        F.sum(parse_long("likes")).alias("total_likes"),
    )
    return top_k(per_author, k, [F.col("total_downloads").desc_nulls_last(), F.col("author").asc_nulls_first()])


def raw_top_models_per_task(model_records: DataFrame, k: int = 3) -> DataFrame:
    """Raw model rows ranked in the top ``k`` by downloads within their task, gaps after ties.

    ``rank() <= k`` lets Spark plan a map-side ``WindowGroupLimit``, so a task holding most of
    the rows is cut down in every task before the shuffle.
    """
    w = Window.partitionBy("pipeline_tag").orderBy(F.col("downloads").desc_nulls_last())
    return (
        model_records.select("pipeline_tag", "model_id", parse_long("downloads").alias("downloads"))
        .withColumn("task_rank", F.rank().over(w))
        .where(F.col("task_rank") <= k)
        .select("pipeline_tag", "model_id", "downloads", F.col("task_rank").cast("int"))
    )


def papers_per_category(paper_records: DataFrame) -> DataFrame:
    """Raw paper rows per primary category as written, with the mean author count."""
    return paper_records.groupBy("primary_category").agg(
        F.count(F.lit(1)).alias("paper_count"),
        F.avg(F.when(F.col("authors").isNotNull(), F.size("authors"))).alias("avg_authors"),
    ).orderBy(F.col("paper_count").desc(), F.col("primary_category").asc_nulls_first())


def author_paper_counts(paper_records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names appearing on the most raw paper rows."""
    counts = (
        paper_records.select(F.explode("authors").alias("author"))
        .where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(F.count(F.lit(1)).alias("paper_count"))
    )
    return top_k(counts, k, [F.col("paper_count").desc(), F.col("author").asc()])


def monthly_publications(paper_records: DataFrame) -> DataFrame:
    """Raw paper rows per UTC publication year, month and primary category as written."""
    day = utc_date(parse_instant("published"))
    return (
        paper_records.select(day.alias("_d"), "primary_category")
        .where(F.col("_d").isNotNull())
        .groupBy(F.year("_d").alias("pub_year"), F.month("_d").alias("pub_month"), "primary_category")
        .agg(F.count(F.lit(1)).alias("paper_count"))
        .orderBy("pub_year", "pub_month", F.col("paper_count").desc(), F.col("primary_category").asc_nulls_first())
    )

"""Serving layer: fact and dimension tables with declared schemas, and the dashboard queries.

Facts are Gold tables conformed to a declared column list: names lower-cased and trimmed,
``batch_date`` a date (filled from a parameter where Gold has none), time zones dropped,
arrays kept, the audit column dropped, and missing columns given their declared default.
Dashboard queries read facts and return a sorted, limited slice; each sort ends with the
table's key so a limit never cuts ties arbitrarily.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.ranking import best_per_key, top_k
from trendlake.operators.silver import run_ts_col

# Declared columns of each serving table, in order.
FACT_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "fact_github_trends": [
        ("batch_date", "date"), ("full_name", "string"), ("owner", "string"), ("language", "string"),
        ("stars", "bigint"), ("forks", "bigint"), ("engagement_score", "bigint"),
        ("engagement_rank", "int"), ("engagement_percentile", "double"), ("topics_count", "int"),
        ("license", "string"), ("is_high_quality", "boolean"), ("inserted_at", "timestamp_ntz"),
    ],
    "fact_topic_trends": [
        ("batch_date", "date"), ("topic", "string"), ("repo_count", "bigint"), ("total_stars", "bigint"),
        ("avg_stars_per_repo", "bigint"), ("topic_rank", "int"), ("inserted_at", "timestamp_ntz"),
    ],
    "fact_org_leaderboard": [
        ("batch_date", "date"), ("organization", "string"), ("repo_count", "bigint"),
        ("total_stars", "bigint"), ("total_forks", "bigint"), ("top_repo_stars", "bigint"),
        ("avg_stars", "double"), ("org_rank", "int"), ("inserted_at", "timestamp_ntz"),
    ],
    "fact_model_metrics": [
        ("batch_date", "date"), ("model_id", "string"), ("author", "string"), ("pipeline_tag", "string"),
        ("downloads", "bigint"), ("likes", "bigint"), ("library_name", "string"),
        ("rank_in_category", "int"), ("global_rank", "int"), ("download_quartile", "int"),
        ("tags_count", "int"), ("inserted_at", "timestamp_ntz"),
    ],
    "fact_author_leaderboard": [
        ("batch_date", "date"), ("author", "string"), ("model_count", "bigint"),
        ("total_downloads", "bigint"), ("total_likes", "bigint"), ("top_model_downloads", "bigint"),
        ("avg_downloads", "double"), ("influence_score", "double"), ("download_rank", "int"),
        ("inserted_at", "timestamp_ntz"),
    ],
    "fact_pipeline_summary": [
        ("batch_date", "date"), ("pipeline_tag", "string"), ("model_count", "bigint"),
        ("total_downloads", "bigint"), ("total_likes", "bigint"), ("avg_downloads", "bigint"),
        ("max_downloads", "bigint"), ("category_rank", "int"), ("prev_category_downloads", "bigint"),
        ("download_share_pct", "double"), ("inserted_at", "timestamp_ntz"),
    ],
    "fact_research_trends": [
        ("batch_date", "date"), ("primary_category", "string"), ("category_label", "string"),
        ("paper_count", "bigint"), ("avg_authors_per_paper", "double"), ("max_authors", "int"),
        ("cross_disciplinary_count", "bigint"), ("cross_disciplinary_pct", "double"),
        ("activity_rank", "int"), ("inserted_at", "timestamp_ntz"),
    ],
    "fact_author_metrics": [
        ("batch_date", "date"), ("author", "string"), ("paper_count", "bigint"),
        ("category_breadth", "bigint"), ("categories_published_in", "array<string>"),
        ("categories_str", "string"), ("author_rank", "int"), ("inserted_at", "timestamp_ntz"),
    ],
    "fact_cross_disciplinary": [
        ("batch_date", "date"), ("category_combo", "string"), ("paper_count", "bigint"),
        ("avg_authors", "bigint"), ("combo_rank", "int"), ("inserted_at", "timestamp_ntz"),
    ],
    "fact_executive_kpis": [
        ("batch_date", "date"), ("total_repos", "bigint"), ("total_stars", "bigint"),
        ("total_forks", "bigint"), ("max_repo_stars", "bigint"), ("unique_languages", "bigint"),
        ("unique_owners", "bigint"), ("top_repo_name", "string"), ("top_repo_stars", "bigint"),
        ("total_models", "bigint"), ("total_downloads", "bigint"), ("total_likes", "bigint"),
        ("max_model_downloads", "bigint"), ("unique_authors", "bigint"),
        ("unique_pipeline_types", "bigint"), ("top_model_id", "string"),
        ("top_model_downloads_val", "bigint"), ("total_papers", "bigint"),
        ("avg_authors_per_paper", "double"), ("unique_categories", "bigint"),
        ("cross_disciplinary_papers", "bigint"), ("top_research_category", "string"),
        ("inserted_at", "timestamp_ntz"),
    ],
    "dim_repositories": [
        ("repo_id", "bigint"), ("full_name", "string"), ("owner", "string"), ("language", "string"),
        ("license", "string"), ("created_at", "timestamp"), ("topics_count", "int"),
        ("is_fork", "boolean"), ("inserted_at", "timestamp"),
    ],
    "dim_models": [
        ("model_id", "string"), ("author", "string"), ("model_name", "string"),
        ("pipeline_tag", "string"), ("library_name", "string"), ("tags_count", "int"),
        ("created_at", "timestamp"), ("inserted_at", "timestamp"),
    ],
}

# Which Gold table each fact is loaded from. The language statistics are not served.
FACT_SOURCES = {
    "fact_github_trends": "github_trends/top_repos",
    "fact_topic_trends": "github_trends/topic_trends",
    "fact_org_leaderboard": "github_trends/org_leaderboard",
    "fact_model_metrics": "ai_models/top_models",
    "fact_author_leaderboard": "ai_models/author_leaderboard",
    "fact_pipeline_summary": "ai_models/pipeline_summary",
    "fact_research_trends": "research_trends/category_trends",
    "fact_author_metrics": "research_trends/prolific_authors",
    "fact_cross_disciplinary": "research_trends/cross_disciplinary",
    "fact_executive_kpis": "executive_metrics/kpis",
}


def conform(gold: DataFrame, table: str, batch_date=None, run_ts=None) -> DataFrame:
    """A Gold table shaped as the serving table ``table``.

    Column names are lower-cased and trimmed; declared columns Gold lacks take their default
    (``batch_date`` from the parameter, ``inserted_at`` the run time, others NULL); timestamps
    lose their zone; columns not declared (such as ``gold_created_at``) are dropped.
    """
    renamed = gold.toDF(*[c.strip().lower() for c in gold.columns])
    present = set(renamed.columns)
    cols = []
    for name, typ in FACT_COLUMNS[table]:
        if name in present:
            value = F.col(name)
            if name == "batch_date" and batch_date is not None:
                value = F.coalesce(value.cast("date"), F.lit(str(batch_date)).cast("date"))
        elif name == "batch_date" and batch_date is not None:
            value = F.lit(str(batch_date))
        elif name == "inserted_at":
            value = run_ts_col(run_ts)
        else:
            value = F.lit(None)
        if typ == "timestamp_ntz":
            # Drop the zone: the wall-clock time in the session time zone, which the jobs pin
            # to UTC.
            value = value.cast("timestamp_ntz")
        cols.append(value.cast(typ).alias(name))
    return renamed.select(*cols)


# ---------------------------------------------------------------------------------------------
# Dimensions


def dim_repositories(silver_repos: DataFrame, run_ts=None) -> DataFrame:
    """One row per repository from its newest Silver row."""
    newest = best_per_key(silver_repos, ["repo_id"], [F.col("batch_date").desc()])
    return conform(
        newest.select(
            "repo_id", "full_name", F.col("owner_login").alias("owner"), "language", "license",
            "created_at", "topics_count", "is_fork",
        ),
        "dim_repositories",
        run_ts=run_ts,
    )


def dim_models(silver_models: DataFrame, run_ts=None) -> DataFrame:
    """One row per model from its newest Silver row."""
    newest = best_per_key(silver_models, ["model_id"], [F.col("batch_date").desc()])
    return conform(
        newest.select("model_id", "author", "model_name", "pipeline_tag", "library_name", "tags_count", "created_at"),
        "dim_models",
        run_ts=run_ts,
    )


# ---------------------------------------------------------------------------------------------
# Dashboard queries


def served_language_distribution(fact_github_trends: DataFrame) -> DataFrame:
    """Rows and star total per known language among the loaded top repositories."""
    return (
        fact_github_trends.where(F.col("language").isNotNull() & (F.col("language") != F.lit("unknown")))
        .groupBy("language")
        .agg(F.count(F.lit(1)).alias("repo_count"), F.sum("stars").alias("total_stars"))
        .orderBy(F.col("repo_count").desc(), F.col("language").asc())
    )


def serve_latest_kpis(fact_executive_kpis: DataFrame) -> DataFrame:
    """The KPI row with the newest batch date (no row when the table is empty)."""
    from trendlake.operators.gold import KPI_COLUMNS

    return top_k(fact_executive_kpis, 1, [F.col("batch_date").desc()]).select(*KPI_COLUMNS, "batch_date")


def serve_top_repos(fact: DataFrame, limit: int = 20) -> DataFrame:
    return top_k(
        fact,
        limit,
        [F.col("engagement_rank").asc(), F.col("full_name").asc(), F.col("batch_date").desc()],
    ).select(
        "full_name", "owner", "language", "stars", "forks", "engagement_score", "engagement_rank", "topics_count"
    )


def serve_top_topics(fact: DataFrame, limit: int = 20) -> DataFrame:
    return top_k(fact, limit, [F.col("topic_rank").asc(), F.col("topic").asc()]).select(
        "topic", "repo_count", "total_stars", "avg_stars_per_repo", "topic_rank"
    )


def serve_org_leaderboard(fact: DataFrame, limit: int = 15) -> DataFrame:
    return top_k(fact, limit, [F.col("org_rank").asc(), F.col("organization").asc()]).select(
        "organization", "repo_count", "total_stars", "total_forks", "org_rank"
    )


def serve_top_models(fact: DataFrame, task: str | None = None, limit: int = 10) -> DataFrame:
    """Best models for one task by category rank, or overall by global rank."""
    if task is not None:
        rows = fact.where(F.col("pipeline_tag") == F.lit(task))
        order = [F.col("rank_in_category").asc(), F.col("model_id").asc(), F.col("batch_date").desc()]
    else:
        rows = fact
        order = [F.col("global_rank").asc(), F.col("model_id").asc(), F.col("batch_date").desc()]
    return top_k(rows, limit, order).select(
        "model_id", "author", "pipeline_tag", "downloads", "likes", "rank_in_category", "global_rank"
    )


def serve_task_summary(fact: DataFrame) -> DataFrame:
    return fact.select(
        "pipeline_tag", "model_count", "total_downloads", "download_share_pct", "category_rank"
    ).orderBy(F.col("category_rank").asc(), F.col("pipeline_tag").asc())


def serve_author_leaderboard(fact: DataFrame, limit: int = 15) -> DataFrame:
    return top_k(fact, limit, [F.col("download_rank").asc(), F.col("author").asc()]).select(
        "author", "model_count", "total_downloads", "total_likes", "influence_score", "download_rank"
    )


def serve_research_trends(fact: DataFrame) -> DataFrame:
    return fact.select(
        "primary_category", "category_label", "paper_count", "avg_authors_per_paper",
        "cross_disciplinary_pct", "activity_rank", "batch_date",
    ).orderBy(
        F.col("activity_rank").asc(), F.col("primary_category").asc(), F.col("batch_date").desc()
    ).drop("batch_date")


def serve_prolific_authors(fact: DataFrame, limit: int = 15) -> DataFrame:
    return top_k(fact, limit, [F.col("author_rank").asc(), F.col("author").asc()]).select(
        "author", "paper_count", "category_breadth", "categories_str", "author_rank"
    )


def serve_cross_disciplinary(fact: DataFrame, limit: int = 15) -> DataFrame:
    return top_k(fact, limit, [F.col("combo_rank").asc(), F.col("category_combo").asc()]).select(
        "category_combo", "paper_count", "avg_authors", "combo_rank"
    )


# ---------------------------------------------------------------------------------------------
# Contract of the serving tables

# Rules the serving tables must meet: NOT NULL columns, maximum lengths in characters and
# unique columns.
NOT_NULL = {
    "dim_repositories": ["repo_id", "full_name"],
    "dim_models": ["model_id"],
    "fact_github_trends": ["batch_date", "full_name"],
    "fact_topic_trends": ["topic"],
    "fact_org_leaderboard": ["organization"],
    "fact_model_metrics": ["model_id"],
    "fact_author_leaderboard": ["author"],
    "fact_pipeline_summary": ["pipeline_tag"],
    "fact_research_trends": ["primary_category"],
    "fact_author_metrics": ["author"],
    "fact_cross_disciplinary": ["category_combo"],
    "fact_executive_kpis": ["batch_date"],
}
MAX_LENGTH = {
    "dim_repositories": {"full_name": 255, "owner": 100, "language": 50, "license": 50},
    "dim_models": {"model_id": 255, "model_name": 255, "author": 100, "pipeline_tag": 100, "library_name": 100},
    "fact_github_trends": {"full_name": 255, "owner": 100, "language": 50, "license": 50},
    "fact_topic_trends": {"topic": 100},
    "fact_org_leaderboard": {"organization": 100},
    "fact_model_metrics": {"model_id": 255, "author": 100, "pipeline_tag": 100, "library_name": 100},
    "fact_author_leaderboard": {"author": 100},
    "fact_pipeline_summary": {"pipeline_tag": 100},
    "fact_research_trends": {"primary_category": 20, "category_label": 100},
    "fact_author_metrics": {"author": 255},
    "fact_cross_disciplinary": {"category_combo": 255},
    "fact_executive_kpis": {"top_repo_name": 255, "top_model_id": 255, "top_research_category": 20},
}
UNIQUE = {
    "dim_repositories": ["repo_id"],
    "dim_models": ["model_id"],
    "fact_executive_kpis": ["batch_date"],
}
SERVING_TABLES = ["dim_repositories", "dim_models", *FACT_SOURCES]


def broken_rules(table: str) -> Column:
    """The not-null and length rules of a serving table that a row breaks, as ``rule:column``."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
    rules += [(f"max_length:{c}", F.char_length(c) > n) for c, n in MAX_LENGTH.get(table, {}).items()]
    return F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules]))


def check_serving_contract(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """One row per (table, rule) with the number of violating rows."""
    parts = []
    for name in SERVING_TABLES:
        df = tables.get(name)
        if df is None:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"), F.lit("exists").alias("rule"), F.lit(1).cast("bigint").alias("violations")))
            continue
        parts.append(spark.range(1).select(F.lit(name).alias("table_name"), F.lit("exists").alias("rule"), F.lit(0).cast("bigint").alias("violations")))
        counts = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in NOT_NULL.get(name, [])]
        counts += [F.count_if(F.char_length(c) > n).alias(f"max_length:{c}") for c, n in MAX_LENGTH.get(name, {}).items()]
        if counts:
            agg = df.agg(*counts)
            parts.append(
                agg.select(
                    F.lit(name).alias("table_name"),
                    F.inline(F.array(*[F.struct(F.lit(c).alias("rule"), F.col(f"`{c}`").cast("bigint").alias("violations")) for c in agg.columns])),
                )
            )
        for c in UNIQUE.get(name, []):
            dupes = df.groupBy(c).agg(F.count(F.lit(1)).alias("_n")).agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations"))
            parts.append(dupes.select(F.lit(name).alias("table_name"), F.lit(f"unique:{c}").alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)

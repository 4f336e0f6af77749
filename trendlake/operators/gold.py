"""Gold metric tables built from the Silver tables.

Every builder takes Silver DataFrames (all rows; it applies the high-quality filter itself) and
returns the metric table without the audit column; the refresh job adds ``gold_created_at``.
No builder reads another Gold table.

Scale notes:

* every aggregate is a ``groupBy`` with partial (map-side) aggregation, so a hot group such as a
  very common topic or one prolific author is pre-combined in each task before the shuffle;
* leaderboards take the top ``k`` first and rank those ``k`` rows, which is exact for dense
  ranks because every larger value is in the list;
* unlimited rankings (topics, category combinations) rank the distinct counts with the
  range-partitioned helper in ``ranking``; no window ever spans all rows in one task;
* plain windows are used only on tables whose size is fixed by a small vocabulary that does not
  grow with the data: languages, model tasks and paper categories (per date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions import engagement, round_ratio_half_up, round_whole_half_up, truncated_mean
from trendlake.operators.ranking import dense_rank_by, dense_rank_small, join_null_safe, ordered_positions, top_k


def _hq(df: DataFrame) -> DataFrame:
    return df.where(F.col("is_high_quality"))


# ---------------------------------------------------------------------------------------------
# Repositories


def top_repos(silver_repos: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` high-quality repo rows with the highest ``stars + 2 * forks``.

    ``engagement_rank`` is the dense rank over all high-quality rows; ``engagement_percentile``
    is the share of the other rows with a strictly lower score. Ties at the cut go to the lower
    repo_id, then the later batch_date.
    """
    hq = _hq(silver_repos).withColumn("engagement_score", engagement(F.col("stars"), F.col("forks")))
    top = top_k(
        hq,
        k,
        [F.col("engagement_score").desc(), F.col("repo_id").asc(), F.col("batch_date").desc()],
    )
    # Rows per score (one partially aggregated shuffle); the total and the rows scoring at least
    # each listed score both come from it. Scores at or above the cut-off number at most k, so
    # the running count over them is a bounded window.
    per_score = hq.groupBy("engagement_score").agg(F.count(F.lit(1)).alias("_cnt"))
    cut = top.agg(F.min("engagement_score").alias("_cut"))
    at_least = (
        per_score.join(F.broadcast(cut), F.col("engagement_score") >= F.col("_cut"))
        .withColumn(
            "_ge",
            F.sum("_cnt").over(Window.orderBy(F.col("engagement_score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    )
    total = per_score.agg(F.sum("_cnt").alias("_n"))
    ranked = dense_rank_small(top, "engagement_score", "engagement_rank")
    return (
        ranked.join(at_least.select("engagement_score", "_ge"), "engagement_score", "left")
        .crossJoin(F.broadcast(total))
        .select(
            "full_name",
            F.col("owner_login").alias("owner"),
            "language",
            "stars",
            "forks",
            F.col("engagement_score").cast("bigint").alias("engagement_score"),
            "topics_count",
            "license",
            "batch_date",
            F.col("engagement_rank").cast("int").alias("engagement_rank"),
            F.when(F.col("_n") > 1, (F.col("_n") - F.col("_ge")) / (F.col("_n") - F.lit(1)))
            .otherwise(F.lit(0.0))
            .alias("engagement_percentile"),
        )
    )


def _language_stats(hq_known: DataFrame, by: list[str]) -> DataFrame:
    agg = hq_known.groupBy(*by, "language").agg(
        F.count(F.lit(1)).alias("repo_count"),
        F.avg("stars").alias("avg_stars"),
        F.max("stars").alias("max_stars"),
        F.sum("forks").alias("total_forks"),
        F.sum("stars").alias("total_stars"),
    )
    part = Window.partitionBy(*by)
    running = part.orderBy(F.col("repo_count").desc(), F.col("language").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.sum("repo_count").over(part)
    return agg.select(
        *by,
        "language",
        "repo_count",
        "avg_stars",
        "max_stars",
        "total_forks",
        "total_stars",
        F.dense_rank().over(part.orderBy(F.col("repo_count").desc())).cast("int").alias("language_rank"),
        (F.col("repo_count") / total).alias("share_pct"),
        round_ratio_half_up(F.sum("repo_count").over(running), total, 4).alias("cumulative_share"),
    )


def language_stats(silver_repos: DataFrame) -> DataFrame:
    """Per language of high-quality repos: counts, star statistics, rank, share, running share.

    Languages form a small vocabulary, so the rank and running share use plain windows over the
    aggregated rows.
    """
    hq = _hq(silver_repos).where(F.col("language") != F.lit("unknown"))
    return _language_stats(hq, [])


def language_stats_by_day(silver_repos: DataFrame) -> DataFrame:
    """``language_stats`` computed separately for each batch date."""
    hq = _hq(silver_repos).where(F.col("language") != F.lit("unknown"))
    return _language_stats(hq, ["batch_date"])


def _topic_counts(silver_repos: DataFrame, by: list[str]) -> DataFrame:
    occurrences = _hq(silver_repos).select(*by, "stars", F.explode("topics").alias("topic")).where(
        F.col("topic").isNotNull() & (F.char_length("topic") > 2)
    )
    return occurrences.groupBy(*by, "topic").agg(
        F.count(F.lit(1)).alias("repo_count"), F.sum("stars").alias("total_stars")
    ).withColumn("avg_stars_per_repo", truncated_mean(F.col("total_stars"), F.col("repo_count")))


def topic_trends(silver_repos: DataFrame) -> DataFrame:
    """Occurrences and star totals of every topic of high-quality repos, densely ranked."""
    counts = _topic_counts(silver_repos, [])
    return dense_rank_by(counts, "repo_count", "topic_rank").select(
        "topic", "repo_count", "total_stars", "avg_stars_per_repo", "topic_rank"
    )


def topic_trends_by_day(silver_repos: DataFrame) -> DataFrame:
    """``topic_trends`` computed separately for each batch date."""
    counts = _topic_counts(silver_repos, ["batch_date"])
    return dense_rank_by(counts, "repo_count", "topic_rank", ["batch_date"]).select(
        "batch_date", "topic", "repo_count", "total_stars", "avg_stars_per_repo", "topic_rank"
    )


def org_leaderboard(silver_repos: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` organisations whose high-quality repos have the most stars in total."""
    orgs = (
        _hq(silver_repos)
        .where(F.col("owner_type") == F.lit("Organization"))
        .groupBy(F.col("owner_login").alias("organization"))
        .agg(
            F.count(F.lit(1)).alias("repo_count"),
            F.sum("stars").alias("total_stars"),
            F.sum("forks").alias("total_forks"),
            F.max("stars").alias("top_repo_stars"),
        )
    )
    top = top_k(orgs, k, [F.col("total_stars").desc(), F.col("organization").asc_nulls_first()])
    return dense_rank_small(top, "total_stars", "org_rank").select(
        "organization",
        "repo_count",
        "total_stars",
        "total_forks",
        "top_repo_stars",
        round_whole_half_up(F.col("total_stars"), F.col("repo_count")).alias("avg_stars"),
        F.col("org_rank").cast("int"),
    )


# ---------------------------------------------------------------------------------------------
# Models


def top_models(silver_models: DataFrame, per_task: int = 5) -> DataFrame:
    """High-quality models with dense rank <= ``per_task`` by downloads within their task.

    ``global_rank`` (dense, by downloads) and ``download_quartile`` (ntile(4) over downloads
    ascending, ties by model_id then later batch_date) are taken over all high-quality rows
    before the filter. Both are computed for the selected rows only: the global rank from the
    ranked distinct download values, the quartile from the number of rows ordered before each
    selected row.
    """
    hq = _hq(silver_models)
    in_task = Window.partitionBy("pipeline_tag").orderBy(F.col("downloads").desc())
    winners = hq.withColumn("rank_in_category", F.dense_rank().over(in_task)).where(
        F.col("rank_in_category") <= per_task
    )

    # Global dense rank: the position of the row's value among the distinct download values.
    per_value = hq.groupBy("downloads").agg(F.count(F.lit(1)).alias("_cnt"))
    value_rank = ordered_positions(per_value.select("downloads"), [F.col("downloads").desc()], pos_col="global_rank")
    n = per_value.agg(F.sum("_cnt").alias("_n"))

    # Quartile order: the 1-based position of every high-quality row in (downloads asc,
    # model_id asc, batch_date desc), a total order because Silver has one row per
    # (model_id, batch_date). Range partitioning splits a heavily tied value across tasks, and
    # no pairs of tied rows are ever formed.
    positions = ordered_positions(
        hq.select("model_id", "batch_date", "downloads"),
        [F.col("downloads").asc(), F.col("model_id").asc(), F.col("batch_date").desc()],
        pos_col="_pos",
    ).select("model_id", "batch_date", "_pos")

    joined = join_null_safe(winners.join(value_rank, "downloads"), positions, ["model_id", "batch_date"]).crossJoin(
        F.broadcast(n)
    )
    pos = F.col("_pos")
    q = F.floor(F.col("_n") / 4)
    r = F.col("_n") % 4
    big = r * (q + 1)
    quartile = F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((pos - 1 - big) / q) + 1
    )
    return joined.select(
        "model_id",
        "author",
        "pipeline_tag",
        "downloads",
        "likes",
        "library_name",
        "tags_count",
        "batch_date",
        F.col("rank_in_category").cast("int"),
        F.col("global_rank").cast("int"),
        quartile.cast("int").alias("download_quartile"),
    )


def author_leaderboard(silver_models: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` model authors with the most downloads of high-quality models."""
    authors = _hq(silver_models).groupBy("author").agg(
        F.count(F.lit(1)).alias("model_count"),
        F.sum("downloads").alias("total_downloads"),
        F.sum("likes").alias("total_likes"),
        F.max("downloads").alias("top_model_downloads"),
    )
    top = top_k(authors, k, [F.col("total_downloads").desc(), F.col("author").asc_nulls_first()])
    return dense_rank_small(top, "total_downloads", "download_rank").select(
        "author",
        "model_count",
        "total_downloads",
        "total_likes",
        "top_model_downloads",
        round_whole_half_up(F.col("total_downloads"), F.col("model_count")).alias("avg_downloads"),
        F.round(F.log10(F.col("total_downloads") + F.lit(1)) * F.col("total_likes"), 0)
        .cast("double")
        .alias("influence_score"),
        F.col("download_rank").cast("int"),
    )


def task_summary(silver_models: DataFrame) -> DataFrame:
    """Per model task: counts, download totals, rank, the next-higher task's total and share.

    Tasks are a small vocabulary, so the rank, lag and total use windows over the aggregate.
    """
    agg = _hq(silver_models).groupBy("pipeline_tag").agg(
        F.count(F.lit(1)).alias("model_count"),
        F.sum("downloads").alias("total_downloads"),
        F.sum("likes").alias("total_likes"),
        F.max("downloads").alias("max_downloads"),
    )
    ordered = Window.orderBy(F.col("total_downloads").desc(), F.col("pipeline_tag").asc())
    return agg.select(
        "pipeline_tag",
        "model_count",
        "total_downloads",
        "total_likes",
        truncated_mean(F.col("total_downloads"), F.col("model_count")).alias("avg_downloads"),
        "max_downloads",
        F.dense_rank().over(Window.orderBy(F.col("total_downloads").desc())).cast("int").alias("category_rank"),
        F.lag("total_downloads").over(ordered).alias("prev_category_downloads"),
        round_ratio_half_up(F.col("total_downloads"), F.sum("total_downloads").over(Window.partitionBy()), 2, scale=100).alias(
            "download_share_pct"
        ),
    )


def task_growth_by_day(silver_models: DataFrame) -> DataFrame:
    """Per task and batch date: downloads of high-quality models and growth over the task's
    previous date with rows. A task has one row per date, so the window is bounded by dates."""
    agg = _hq(silver_models).groupBy("pipeline_tag", "batch_date").agg(
        F.count(F.lit(1)).alias("model_count"), F.sum("downloads").alias("total_downloads")
    )
    prev = F.lag("total_downloads").over(Window.partitionBy("pipeline_tag").orderBy("batch_date"))
    return agg.withColumn("prev_total_downloads", prev).withColumn(
        "growth_rate",
        F.when(
            F.col("prev_total_downloads") != 0,
            (F.col("total_downloads") - F.col("prev_total_downloads")) / F.col("prev_total_downloads"),
        ),
    ).select("pipeline_tag", "batch_date", "model_count", "total_downloads", "prev_total_downloads", "growth_rate")


# ---------------------------------------------------------------------------------------------
# Papers

# Readable names of the four research categories the pipeline tracks; any other code is its
# own label.
CATEGORY_LABELS = {
    "CS.AI": "Artificial Intelligence",
    "CS.LG": "Machine Learning",
    "CS.CL": "Computation & Language (NLP)",
    "CS.CV": "Computer Vision",
}


def category_label(code: Column) -> Column:
    pairs = [x for k, v in CATEGORY_LABELS.items() for x in (F.lit(k), F.lit(v))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code), code)


def category_trends(silver_papers: DataFrame) -> DataFrame:
    """Per (primary_category, batch_date) of high-quality papers: counts, author statistics and
    cross-disciplinary share, with one dense rank by count across all rows and a label.

    The rows are categories times dates, both small, so the rank is a plain window.
    """
    agg = _hq(silver_papers).groupBy("primary_category", "batch_date").agg(
        F.count(F.lit(1)).alias("paper_count"),
        F.sum("author_count").alias("_authors"),
        F.max("author_count").alias("max_authors"),
        F.count_if(F.col("is_cross_disciplinary")).alias("cross_disciplinary_count"),
    )
    return agg.select(
        "primary_category",
        "paper_count",
        round_ratio_half_up(F.col("_authors"), F.col("paper_count"), 2).alias("avg_authors_per_paper"),
        F.col("max_authors").cast("int"),
        "cross_disciplinary_count",
        round_ratio_half_up(F.col("cross_disciplinary_count"), F.col("paper_count"), 1, scale=100).alias(
            "cross_disciplinary_pct"
        ),
        F.dense_rank().over(Window.orderBy(F.col("paper_count").desc())).cast("int").alias("activity_rank"),
        "batch_date",
        category_label(F.col("primary_category")).alias("category_label"),
    )


def prolific_authors(silver_papers: DataFrame, k: int = 50, min_papers: int = 2) -> DataFrame:
    """The ``k`` paper authors with the most high-quality papers (at least ``min_papers``).

    The categories of an author are collected inside the aggregate as a set, which is bounded
    by the number of categories and pre-combined per task, so no join is needed.
    """
    per_author = (
        _hq(silver_papers)
        .select("primary_category", F.explode("authors").alias("author"))
        .where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("paper_count"),
            F.collect_set("primary_category").alias("_cats"),
        )
        .where(F.col("paper_count") >= min_papers)
    )
    top = top_k(per_author, k, [F.col("paper_count").desc(), F.col("author").asc()])
    cats = F.array_sort(F.col("_cats"))
    return dense_rank_small(top, "paper_count", "author_rank").select(
        "author",
        "paper_count",
        F.size(cats).cast("bigint").alias("category_breadth"),
        F.col("author_rank").cast("int"),
        cats.alias("categories_published_in"),
        F.array_join(cats, ", ").alias("categories_str"),
    )


def cross_disciplinary(silver_papers: DataFrame) -> DataFrame:
    """High-quality multi-category papers per combination of categories, densely ranked."""
    combos = (
        _hq(silver_papers)
        .where(F.col("is_cross_disciplinary"))
        .groupBy(F.array_join(F.array_sort("categories"), " + ").alias("category_combo"))
        .agg(F.count(F.lit(1)).alias("paper_count"), F.sum("author_count").alias("_authors"))
        .withColumn("avg_authors", truncated_mean(F.col("_authors"), F.col("paper_count")))
    )
    return dense_rank_by(combos, "paper_count", "combo_rank").select(
        "category_combo", "paper_count", "avg_authors", "combo_rank"
    )


# ---------------------------------------------------------------------------------------------
# Headline KPIs

KPI_COLUMNS = [
    "total_repos", "total_stars", "total_forks", "max_repo_stars", "unique_languages",
    "unique_owners", "total_models", "total_downloads", "total_likes", "max_model_downloads",
    "unique_authors", "unique_pipeline_types", "total_papers", "avg_authors_per_paper",
    "unique_categories", "cross_disciplinary_papers", "top_repo_name", "top_repo_stars",
    "top_model_id", "top_model_downloads_val", "top_research_category",
]


def _repo_kpis(hq_repos: DataFrame, by: list[str]) -> DataFrame:
    best = F.max_by(
        F.struct(F.col("full_name").alias("n"), F.col("stars").alias("s")),
        F.struct(F.col("stars"), -F.col("repo_id"), F.col("batch_date")),
    )
    return hq_repos.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_repos"),
        F.sum("stars").alias("total_stars"),
        F.sum("forks").alias("total_forks"),
        F.max("stars").alias("max_repo_stars"),
        F.count_distinct("language").alias("unique_languages"),
        F.count_distinct("owner_login").alias("unique_owners"),
        best.alias("_top_repo"),
    )


def _model_kpis(hq_models: DataFrame, by: list[str]) -> DataFrame:
    # Most downloads, ties to the smaller model_id then later batch_date: the minimum of
    # (-downloads, model_id, -days) is that row.
    best = F.min_by(
        F.struct(F.col("model_id").alias("id"), F.col("downloads").alias("d")),
        F.struct(-F.col("downloads"), F.col("model_id"), -F.unix_date("batch_date")),
    )
    return hq_models.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_models"),
        F.sum("downloads").alias("total_downloads"),
        F.sum("likes").alias("total_likes"),
        F.max("downloads").alias("max_model_downloads"),
        F.count_distinct("author").alias("unique_authors"),
        F.count_distinct("pipeline_tag").alias("unique_pipeline_types"),
        best.alias("_top_model"),
    )


def _paper_kpis(hq_papers: DataFrame) -> DataFrame:
    per_category = hq_papers.groupBy("primary_category").agg(F.count(F.lit(1)).alias("_c"))
    top_category = per_category.agg(
        F.min_by("primary_category", F.struct(-F.col("_c"), F.col("primary_category").isNull(), F.col("primary_category"))).alias(
            "top_research_category"
        )
    )
    totals = hq_papers.agg(
        F.count(F.lit(1)).alias("total_papers"),
        F.avg("author_count").alias("avg_authors_per_paper"),
        F.count_distinct("primary_category").alias("unique_categories"),
        F.count_if(F.col("is_cross_disciplinary")).alias("cross_disciplinary_papers"),
    )
    return totals.crossJoin(top_category)


def executive_kpis(silver_repos: DataFrame, silver_models: DataFrame, silver_papers: DataFrame, batch_date=None) -> DataFrame:
    """One headline row over high-quality repos, models and papers.

    Each source is one global aggregate (a single row), so combining them is a cross join of
    one-row frames. A source without high-quality rows gives counts of 0 and NULL sums, maxima
    and spotlights. ``batch_date`` defaults to the newest batch date of all Silver repos.
    """
    repos = _repo_kpis(_hq(silver_repos), [])
    models = _model_kpis(_hq(silver_models), [])
    papers = _paper_kpis(_hq(silver_papers))
    if batch_date is None:
        day = silver_repos.agg(F.max("batch_date").alias("batch_date"))
    else:
        day = silver_repos.sparkSession.range(1).select(F.lit(str(batch_date)).cast("date").alias("batch_date"))
    return (
        repos.crossJoin(models)
        .crossJoin(papers)
        .crossJoin(day)
        .select(*_kpi_select(), "batch_date")
    )


def _kpi_select() -> list[Column]:
    return [
        "total_repos", "total_stars", "total_forks", "max_repo_stars", "unique_languages",
        "unique_owners", "total_models", "total_downloads", "total_likes", "max_model_downloads",
        "unique_authors", "unique_pipeline_types", "total_papers", "avg_authors_per_paper",
        "unique_categories", "cross_disciplinary_papers",
        F.col("_top_repo.n").alias("top_repo_name"),
        F.col("_top_repo.s").alias("top_repo_stars"),
        F.col("_top_model.id").alias("top_model_id"),
        F.col("_top_model.d").alias("top_model_downloads_val"),
        "top_research_category",
    ]


# ---------------------------------------------------------------------------------------------
# Trends over batch dates


def repo_star_growth_by_day(silver_repos: DataFrame) -> DataFrame:
    """Per repository and batch date: stars and forks gained since the repository's previous
    batch date, and the days between the two sightings (NULL at its first sighting).

    Silver holds one row per repository and date, so each window holds one repository's dates.
    """
    history = Window.partitionBy("repo_id").orderBy("batch_date")
    prev_stars = F.lag("stars").over(history)
    prev_forks = F.lag("forks").over(history)
    prev_day = F.lag("batch_date").over(history)
    return silver_repos.select(
        "repo_id",
        "full_name",
        "batch_date",
        "stars",
        "forks",
        (F.col("stars") - prev_stars).alias("star_gain"),
        (F.col("forks") - prev_forks).alias("fork_gain"),
        F.datediff(F.col("batch_date"), prev_day).alias("days_since_previous"),
    )


def model_tag_trends(silver_models: DataFrame) -> DataFrame:
    """Occurrences of cleaned tags among high-quality models per task and batch date, with a
    dense rank by occurrences within the (task, date)."""
    counts = (
        _hq(silver_models)
        .select("pipeline_tag", "batch_date", F.explode("clean_tags").alias("tag"))
        .groupBy("pipeline_tag", "batch_date", "tag")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return dense_rank_by(counts, "occurrences", "tag_rank", ["pipeline_tag", "batch_date"]).select(
        "pipeline_tag", "batch_date", "tag", "occurrences", "tag_rank"
    )

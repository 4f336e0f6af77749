"""Headline KPIs for every batch date, each as that day's pipeline would have computed it.

Repos and models are unique per (id, date), so a day's KPIs are a ``groupBy(batch_date)``.
Papers are versioned across days: on day ``d`` each paper counts in its newest version among
the records dated ``d`` or earlier. Rebuilding Silver papers once per day would cost
days x papers; instead each paper's version history is reduced to the days its current
version changed, every change emits +/- deltas of the additive paper KPIs, and running sums of
the deltas over the (few) dates give every day's values. Distinct categories and the top
category come from the same running sums kept per category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.gold import _model_kpis, _repo_kpis
from trendlake.operators.ranking import best_per_key, join_null_safe
from trendlake.operators.silver import paper_version_order, prepare_papers

_ZERO_COUNTS = [
    "total_repos", "unique_languages", "unique_owners", "total_models", "unique_authors",
    "unique_pipeline_types", "total_papers", "unique_categories", "cross_disciplinary_papers",
]


def _version_key() -> Column:
    """Larger is newer: updated_ts (NULL oldest), then batch date, then landing position."""
    return F.struct(
        F.col("updated_ts").isNotNull().alias("k0"),
        F.col("updated_ts").alias("k1"),
        F.col("batch_date").alias("k2"),
        F.col("ingested_at").alias("k3"),
        F.col("file_name").alias("k4"),
        F.col("seq").alias("k5"),
    )


def _hq_paper() -> Column:
    return (F.length("title") > 10) & F.col("pub_year").isNotNull() & (F.col("author_count") > 0)


def paper_version_changes(paper_records: DataFrame) -> DataFrame:
    """Per paper and record date: the paper's current version from that date on.

    Columns: paper_id, batch_date, and for the current and the previous current version:
    hq, authors, cross, category (prefix ``prev_`` for the previous one, NULL at the first).
    """
    prepared = prepare_papers(paper_records)
    per_day = best_per_key(prepared, ["paper_id", "batch_date"], paper_version_order())
    state = F.struct(
        _version_key().alias("key"),
        _hq_paper().alias("hq"),
        F.col("author_count").alias("authors"),
        F.col("is_cross_disciplinary").alias("cross"),
        F.col("primary_category").alias("category"),
    )
    history = Window.partitionBy("paper_id").orderBy("batch_date")
    current = per_day.select(
        "paper_id", "batch_date",
        F.max(state).over(history.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cur"),
    )
    return current.withColumn("prev", F.lag("cur").over(history))


def _paper_deltas(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-date deltas of the additive paper KPIs, and per (category, date) paper deltas."""
    def contrib(s: str) -> list[Column]:
        hq = F.coalesce(F.col(f"{s}.hq"), F.lit(False)).cast("bigint")
        return [hq, hq * F.col(f"{s}.authors").cast("bigint"), hq * F.col(f"{s}.cross").cast("bigint")]

    cur = contrib("cur")
    prev = [F.coalesce(c, F.lit(0)) for c in contrib("prev")]
    totals = changes.groupBy("batch_date").agg(
        F.sum(cur[0] - prev[0]).alias("d_papers"),
        F.sum(cur[1] - prev[1]).alias("d_authors"),
        F.sum(cur[2] - prev[2]).alias("d_cross"),
    )
    plus = changes.where(F.col("cur.hq")).select("batch_date", F.col("cur.category").alias("category"), F.lit(1).alias("d"))
    minus = changes.where(F.col("prev.hq")).select("batch_date", F.col("prev.category").alias("category"), F.lit(-1).alias("d"))
    per_category = plus.unionByName(minus).groupBy("category", "batch_date").agg(F.sum("d").alias("d"))
    return totals, per_category


def paper_kpis_by_day(paper_records: DataFrame, days: DataFrame) -> DataFrame:
    """Paper KPIs for each date in ``days`` (column batch_date) from papers as of that date."""
    changes = paper_version_changes(paper_records)
    totals, per_category = _paper_deltas(changes)
    upto = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Dates are few (one per batch), so a running sum over them is a bounded window.
    grid = days.select("batch_date").unionByName(totals.select("batch_date")).distinct()
    running = (
        grid.join(totals, "batch_date", "left")
        .select(
            "batch_date",
            F.sum(F.coalesce("d_papers", F.lit(0))).over(upto).alias("total_papers"),
            F.sum(F.coalesce("d_authors", F.lit(0))).over(upto).alias("_authors"),
            F.sum(F.coalesce("d_cross", F.lit(0))).over(upto).alias("cross_disciplinary_papers"),
        )
    )
    categories = per_category.select("category").distinct()
    cat_grid = join_null_safe(categories.crossJoin(grid), per_category, ["category", "batch_date"], "left")
    by_cat = Window.partitionBy("category").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cat_running = cat_grid.select("category", "batch_date", F.sum(F.coalesce("d", F.lit(0))).over(by_cat).alias("n")).where(
        F.col("n") > 0
    )
    cat_stats = cat_running.groupBy("batch_date").agg(
        F.count_distinct("category").alias("unique_categories"),
        F.min_by("category", F.struct(-F.col("n"), F.col("category").isNull(), F.col("category"))).alias("top_research_category"),
    )
    return (
        days.select("batch_date")
        .join(running, "batch_date", "left")
        .join(cat_stats, "batch_date", "left")
        .select(
            "batch_date",
            F.coalesce("total_papers", F.lit(0)).cast("bigint").alias("total_papers"),
            F.when(F.col("total_papers") > 0, F.col("_authors") / F.col("total_papers")).alias("avg_authors_per_paper"),
            F.coalesce("unique_categories", F.lit(0)).cast("bigint").alias("unique_categories"),
            F.coalesce("cross_disciplinary_papers", F.lit(0)).cast("bigint").alias("cross_disciplinary_papers"),
            "top_research_category",
        )
    )


def kpis_by_day(silver_repos: DataFrame, silver_models: DataFrame, paper_records: DataFrame) -> DataFrame:
    """The executive KPI row of every batch date that has Silver repos rows."""
    days = silver_repos.select("batch_date").distinct()
    repos = _repo_kpis(silver_repos.where(F.col("is_high_quality")), ["batch_date"])
    models = _model_kpis(silver_models.where(F.col("is_high_quality")), ["batch_date"])
    papers = paper_kpis_by_day(paper_records, days)
    joined = days.join(repos, "batch_date", "left").join(models, "batch_date", "left").join(papers, "batch_date", "left")
    out = joined.select(
        "batch_date",
        "total_repos", "total_stars", "total_forks", "max_repo_stars", "unique_languages", "unique_owners",
        "total_models", "total_downloads", "total_likes", "max_model_downloads", "unique_authors",
        "unique_pipeline_types", "total_papers", "avg_authors_per_paper", "unique_categories",
        "cross_disciplinary_papers",
        F.col("_top_repo.n").alias("top_repo_name"),
        F.col("_top_repo.s").alias("top_repo_stars"),
        F.col("_top_model.id").alias("top_model_id"),
        F.col("_top_model.d").alias("top_model_downloads_val"),
        "top_research_category",
    )
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in _ZERO_COUNTS})

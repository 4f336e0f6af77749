"""Runnable jobs, one per report or pipeline, each taking ``(spark, tables_dir)``.

``tables_dir`` is the folder holding the landed tables (``repo_records``, ``model_records``,
``paper_records``, ``api_pages`` and ``raw_files`` as Parquet). Jobs that only report build
Silver and Gold lazily from the records and return the result without writing; jobs that
refresh tables write under a warehouse root (``root``, by default a new folder per run under the
session's ``spark.checkpoint.dir``) and return what they report or read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators import approx, catalog, explore, forecast, gold, history, networks, phases, quality, quarantine, related, research_terms, schema_drift, serving, silver, versions
from trendlake.plans import pipeline
from trendlake.sources import api_pages as pages_src
from trendlake.sources import raw_files as rawf
from trendlake.sources import records as rec
from trendlake.sources import storage


def _root(spark: SparkSession, job: str, root: str | None) -> str:
    """The given folder, or a new one: a later run must not replace what an earlier one returned."""
    return root if root else storage.layer_path(storage.warehouse_root(spark), job, uuid.uuid4().hex[:12])


def _silver(spark: SparkSession, tables_dir: str, run_ts=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    pipeline.use_utc(spark)
    return (
        silver.silver_repos(rec.read_repo_records(spark, tables_dir), run_ts),
        silver.silver_models(rec.read_model_records(spark, tables_dir), run_ts),
        silver.silver_papers(rec.read_paper_records(spark, tables_dir), run_ts),
    )


def _silver_repos(spark, tables_dir, run_ts=None) -> DataFrame:
    pipeline.use_utc(spark)
    return silver.silver_repos(rec.read_repo_records(spark, tables_dir), run_ts)


def _silver_models(spark, tables_dir, run_ts=None) -> DataFrame:
    pipeline.use_utc(spark)
    return silver.silver_models(rec.read_model_records(spark, tables_dir), run_ts)


def _silver_papers(spark, tables_dir, run_ts=None) -> DataFrame:
    pipeline.use_utc(spark)
    return silver.silver_papers(rec.read_paper_records(spark, tables_dir), run_ts)


def _newest_batch_date(records: DataFrame):
    """The newest batch date of a record table (one small aggregate)."""
    return records.agg(F.max(F.col("batch_date").try_cast("date")).alias("d")).first()["d"]


# ---------------------------------------------------------------------------------------------
# Silver refreshes


def _refresh_one(spark, tables_dir, source: str, run_ts, root) -> DataFrame:
    table = rec.TABLE_OF_SOURCE[source]
    records = rec.read_records(spark, tables_dir, table)
    root = _root(spark, f"silver_refresh_{source}", root)
    run_ts = silver.run_timestamp(run_ts)
    # Reports written beside the table: the NULL profile of the records as read and the
    # retention from raw rows to Silver rows.
    build, cols = pipeline.SILVER_BUILDERS[source]
    storage.write_table(quality.null_profile({table: records}), storage.layer_path(root, "reports", f"{source}_null_profile"))
    pipeline.silver_refresh(spark, {source: records}, root, run_ts)
    written = pipeline.read_silver_table(spark, root, source)
    storage.write_table(
        quality.retention_summary([(source, records, written)]), storage.layer_path(root, "reports", f"{source}_retention")
    )
    return written


def silver_refresh_repos(spark: SparkSession, tables_dir: str, run_ts=None, root: str | None = None) -> DataFrame:
    """Silver repos written as date-partitioned Parquet, read back."""
    return _refresh_one(spark, tables_dir, "github", run_ts, root)


def silver_refresh_models(spark: SparkSession, tables_dir: str, run_ts=None, root: str | None = None) -> DataFrame:
    """Silver models written as date-partitioned Parquet, read back."""
    return _refresh_one(spark, tables_dir, "huggingface", run_ts, root)


def silver_refresh_papers(spark: SparkSession, tables_dir: str, run_ts=None, root: str | None = None) -> DataFrame:
    """Silver papers written as date-partitioned Parquet, read back."""
    return _refresh_one(spark, tables_dir, "arxiv", run_ts, root)


def silver_refresh_all(spark: SparkSession, tables_dir: str, run_ts=None, root: str | None = None) -> DataFrame:
    """All three Silver refreshes; report of raw and Silver rows and status per source."""
    pipeline.use_utc(spark)
    records = {src: rec.read_records(spark, tables_dir, t) for t, src in rec.SOURCE_OF_TABLE.items()}
    return pipeline.silver_refresh(spark, records, _root(spark, "silver_refresh_all", root), run_ts)


def silver_day_replace(spark: SparkSession, tables_dir: str, batch_date=None, run_ts=None, root: str | None = None) -> DataFrame:
    """Full Silver repos and models, then one date recomputed and only its partition replaced.

    ``batch_date`` defaults to the newest date of the repo records. Returns the row count of
    every (source, date) of the two tables after the replacement.
    """
    pipeline.use_utc(spark)
    root = _root(spark, "silver_day_replace", root)
    run_ts = silver.run_timestamp(run_ts)
    repos = rec.read_repo_records(spark, tables_dir)
    models = rec.read_model_records(spark, tables_dir)
    day = str(batch_date) if batch_date is not None else str(_newest_batch_date(repos))
    pipeline.silver_refresh(spark, {"github": repos, "huggingface": models}, root, run_ts)
    for source, records in (("github", repos), ("huggingface", models)):
        build, _ = pipeline.SILVER_BUILDERS[source]
        one_day = records.where(F.col("batch_date") == F.lit(day))
        storage.write_silver(build(one_day, run_ts), storage.silver_path(root, source), only_dates=True)
    parts = []
    for source in ("github", "huggingface"):
        table = pipeline.read_silver_table(spark, root, source)
        parts.append(table.groupBy("batch_date").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(source).alias("source"), "batch_date", "rows"))
    return parts[0].unionByName(parts[1])


def papers_as_of(spark: SparkSession, tables_dir: str, as_of=None, run_ts=None) -> DataFrame:
    """Silver papers as they stood at ``as_of`` (default: the newest paper batch date)."""
    pipeline.use_utc(spark)
    records = rec.read_paper_records(spark, tables_dir)
    day = as_of if as_of is not None else _newest_batch_date(records)
    return silver.papers_as_of(records, day, run_ts)


def retention_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows, Silver rows and drop rates per source."""
    pipeline.use_utc(spark)
    pairs = []
    for table, source in rec.SOURCE_OF_TABLE.items():
        records = rec.read_records(spark, tables_dir, table)
        build, _ = pipeline.SILVER_BUILDERS[source]
        pairs.append((source, records, build(records)))
    return quality.retention_summary(pairs)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every column of the three record tables."""
    return quality.null_profile({t: rec.read_records(spark, tables_dir, t) for t in rec.SOURCE_OF_TABLE})


# ---------------------------------------------------------------------------------------------
# Gold reports


def _publish_gold(spark: SparkSession, table: str, df: DataFrame, publish: bool, root: str | None, run_ts) -> DataFrame:
    """Writes a Gold table with ``gold_created_at`` (replacing it) and returns it read back.

    Without ``publish`` the lazily computed table is returned and nothing is written. On a cluster
    where neither ``root`` nor ``spark.checkpoint.dir`` names a shared folder, this raises.
    """
    if not publish:
        return df
    root = _root(spark, "gold_reports", root)
    report = pipeline.write_gold_tables(spark, {table: df}, root, run_ts)
    report.collect()
    return storage.read_table(spark, storage.gold_path(root, table)).drop("gold_created_at")


def top_repos(spark: SparkSession, tables_dir: str, publish: bool = True, root: str | None = None, run_ts=None) -> DataFrame:
    """The 100 most engaging high-quality repo rows; Gold ``github_trends/top_repos``."""
    df = gold.top_repos(_silver_repos(spark, tables_dir))
    return _publish_gold(spark, "github_trends/top_repos", df, publish, root, run_ts)


def language_stats(spark: SparkSession, tables_dir: str, publish: bool = True, root: str | None = None, run_ts=None) -> DataFrame:
    """Per-language statistics; Gold ``github_trends/language_stats``."""
    df = gold.language_stats(_silver_repos(spark, tables_dir))
    return _publish_gold(spark, "github_trends/language_stats", df, publish, root, run_ts)


def topic_trends(spark: SparkSession, tables_dir: str, publish: bool = True, root: str | None = None, run_ts=None) -> DataFrame:
    """Topic occurrences and ranks; Gold ``github_trends/topic_trends``."""
    df = gold.topic_trends(_silver_repos(spark, tables_dir))
    return _publish_gold(spark, "github_trends/topic_trends", df, publish, root, run_ts)


def org_leaderboard(spark: SparkSession, tables_dir: str, publish: bool = True, root: str | None = None, run_ts=None) -> DataFrame:
    """The 20 organisations with the most stars; Gold ``github_trends/org_leaderboard``."""
    df = gold.org_leaderboard(_silver_repos(spark, tables_dir))
    return _publish_gold(spark, "github_trends/org_leaderboard", df, publish, root, run_ts)


def top_models(spark: SparkSession, tables_dir: str, publish: bool = True, root: str | None = None, run_ts=None) -> DataFrame:
    """The top models of each task; Gold ``ai_models/top_models``."""
    df = gold.top_models(_silver_models(spark, tables_dir))
    return _publish_gold(spark, "ai_models/top_models", df, publish, root, run_ts)


def author_leaderboard(spark: SparkSession, tables_dir: str, publish: bool = True, root: str | None = None, run_ts=None) -> DataFrame:
    """The 25 model authors with the most downloads; Gold ``ai_models/author_leaderboard``."""
    df = gold.author_leaderboard(_silver_models(spark, tables_dir))
    return _publish_gold(spark, "ai_models/author_leaderboard", df, publish, root, run_ts)


def task_summary(spark: SparkSession, tables_dir: str, publish: bool = True, root: str | None = None, run_ts=None) -> DataFrame:
    """Per-task download statistics; Gold ``ai_models/pipeline_summary``."""
    df = gold.task_summary(_silver_models(spark, tables_dir))
    return _publish_gold(spark, "ai_models/pipeline_summary", df, publish, root, run_ts)


def category_trends(spark: SparkSession, tables_dir: str, publish: bool = True, root: str | None = None, run_ts=None) -> DataFrame:
    """Per category and date paper statistics; Gold ``research_trends/category_trends``."""
    df = gold.category_trends(_silver_papers(spark, tables_dir))
    return _publish_gold(spark, "research_trends/category_trends", df, publish, root, run_ts)


def prolific_authors(spark: SparkSession, tables_dir: str, publish: bool = True, root: str | None = None, run_ts=None) -> DataFrame:
    """The 50 most prolific paper authors; Gold ``research_trends/prolific_authors``."""
    df = gold.prolific_authors(_silver_papers(spark, tables_dir))
    return _publish_gold(spark, "research_trends/prolific_authors", df, publish, root, run_ts)


def cross_disciplinary(spark: SparkSession, tables_dir: str, publish: bool = True, root: str | None = None, run_ts=None) -> DataFrame:
    """Category combinations of multi-category papers; Gold ``research_trends/cross_disciplinary``."""
    df = gold.cross_disciplinary(_silver_papers(spark, tables_dir))
    return _publish_gold(spark, "research_trends/cross_disciplinary", df, publish, root, run_ts)


def executive_kpis(spark: SparkSession, tables_dir: str, publish: bool = True, root: str | None = None, run_ts=None) -> DataFrame:
    """The headline KPI row; Gold ``executive_metrics/kpis``."""
    r, m, p = _silver(spark, tables_dir)
    return _publish_gold(spark, "executive_metrics/kpis", gold.executive_kpis(r, m, p), publish, root, run_ts)


def topic_trends_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.topic_trends_by_day(_silver_repos(spark, tables_dir))


def language_stats_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.language_stats_by_day(_silver_repos(spark, tables_dir))


def task_growth_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.task_growth_by_day(_silver_models(spark, tables_dir))


def kpis_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipeline.use_utc(spark)
    return history.kpis_by_day(
        _silver_repos(spark, tables_dir), _silver_models(spark, tables_dir), rec.read_paper_records(spark, tables_dir)
    )


def approx_unique_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    r, m, p = _silver(spark, tables_dir)
    return approx.approx_unique_counts(r, m, p)


def approx_topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    occurrences = (
        _silver_repos(spark, tables_dir)
        .where(F.col("is_high_quality"))
        .select(F.explode("topics").alias("topic"))
        .where(F.col("topic").isNotNull() & (F.char_length("topic") > 2))
    )
    return approx.approx_topic_counts(occurrences)


def gold_refresh(spark: SparkSession, tables_dir: str, run_ts=None, root: str | None = None) -> DataFrame:
    """Silver refreshed from the records, then all eleven Gold tables rebuilt."""
    root = _root(spark, "gold_refresh", root)
    run_ts = silver.run_timestamp(run_ts)
    silver_refresh_all(spark, tables_dir, run_ts, root)
    return pipeline.gold_refresh(spark, root, run_ts)


def gold_refresh_for_date(spark: SparkSession, tables_dir: str, batch_date=None, run_ts=None, root: str | None = None) -> DataFrame:
    """The eleven Gold tables as of one date (default: the newest repo batch date)."""
    root = _root(spark, "gold_refresh_for_date", root)
    run_ts = silver.run_timestamp(run_ts)
    silver_refresh_all(spark, tables_dir, run_ts, root)
    day = batch_date if batch_date is not None else _newest_batch_date(rec.read_repo_records(spark, tables_dir))
    papers = silver.papers_as_of(rec.read_paper_records(spark, tables_dir), day, run_ts)
    return pipeline.gold_refresh(spark, root, run_ts, batch_date=day, papers=papers)


# ---------------------------------------------------------------------------------------------
# Exploration


def fork_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.fork_split(rec.read_repo_records(spark, tables_dir))


def raw_language_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.raw_language_profile(rec.read_repo_records(spark, tables_dir))


def repo_engagement_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.repo_engagement_tiers(rec.read_repo_records(spark, tables_dir))


def top_repos_by_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.top_repos_by_stars(_silver_repos(spark, tables_dir))


def top_models_by_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.top_models_by_downloads(_silver_models(spark, tables_dir))


def distinct_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.distinct_models(rec.read_model_records(spark, tables_dir))


def tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.tag_frequency(rec.read_model_records(spark, tables_dir))


def raw_author_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.raw_author_downloads(rec.read_model_records(spark, tables_dir))


def raw_top_models_per_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.raw_top_models_per_task(rec.read_model_records(spark, tables_dir))


def papers_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.papers_per_category(rec.read_paper_records(spark, tables_dir))


def author_paper_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.author_paper_counts(rec.read_paper_records(spark, tables_dir))


def monthly_publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipeline.use_utc(spark)
    return explore.monthly_publications(rec.read_paper_records(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Serving


def _facts(spark: SparkSession, tables_dir: str, batch_date=None, run_ts=None) -> dict[str, DataFrame]:
    """The ten facts as the serving load gives them, computed lazily from the records."""
    r, m, p = _silver(spark, tables_dir, run_ts)
    tables = pipeline.gold_tables(r, m, p)
    return {fact: serving.conform(tables[src], fact, batch_date, run_ts) for fact, src in serving.FACT_SOURCES.items()}


def serving_load(spark: SparkSession, tables_dir: str, batch_date=None, run_ts=None, root: str | None = None) -> DataFrame:
    """Silver and Gold refreshed from the records, then the ten facts loaded."""
    root = _root(spark, "serving_load", root)
    run_ts = silver.run_timestamp(run_ts)
    gold_refresh(spark, tables_dir, run_ts, root)
    return pipeline.serving_load(spark, root, batch_date, run_ts)


def star_schema_load(spark: SparkSession, tables_dir: str, batch_date=None, run_ts=None, root: str | None = None) -> DataFrame:
    """Silver and Gold refreshed from the records, then both dimensions and the ten facts loaded by their rules."""
    root = _root(spark, "star_schema_load", root)
    run_ts = silver.run_timestamp(run_ts)
    gold_refresh(spark, tables_dir, run_ts, root)
    return pipeline.star_schema_load(spark, root, batch_date, run_ts)


def _publish_serving(spark: SparkSession, table: str, df: DataFrame, publish: bool, root: str | None) -> DataFrame:
    """Replaces a serving table as a whole and returns it read back (``df`` without ``publish``)."""
    if not publish:
        return df
    path = storage.serving_path(_root(spark, "serving_reports", root), table)
    storage.write_table(df, path)
    return storage.read_table(spark, path)


def dim_repositories(spark: SparkSession, tables_dir: str, run_ts=None, publish: bool = True, root: str | None = None) -> DataFrame:
    """One row per repository from its newest Silver row; serving table ``dim_repositories``."""
    df = serving.dim_repositories(_silver_repos(spark, tables_dir), run_ts)
    return _publish_serving(spark, "dim_repositories", df, publish, root)


def dim_models(spark: SparkSession, tables_dir: str, run_ts=None, publish: bool = True, root: str | None = None) -> DataFrame:
    """One row per model from its newest Silver row; serving table ``dim_models``."""
    df = serving.dim_models(_silver_models(spark, tables_dir), run_ts)
    return _publish_serving(spark, "dim_models", df, publish, root)


def served_language_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.served_language_distribution(serving.conform(top_repos(spark, tables_dir, publish=False), "fact_github_trends"))


def serve_latest_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.serve_latest_kpis(serving.conform(executive_kpis(spark, tables_dir, publish=False), "fact_executive_kpis"))


def serve_top_repos(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    return serving.serve_top_repos(serving.conform(top_repos(spark, tables_dir, publish=False), "fact_github_trends"), limit)


def serve_top_topics(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    return serving.serve_top_topics(serving.conform(topic_trends(spark, tables_dir, publish=False), "fact_topic_trends"), limit)


def serve_org_leaderboard(spark: SparkSession, tables_dir: str, limit: int = 15) -> DataFrame:
    return serving.serve_org_leaderboard(serving.conform(org_leaderboard(spark, tables_dir, publish=False), "fact_org_leaderboard"), limit)


def serve_top_models(spark: SparkSession, tables_dir: str, task: str | None = None, limit: int = 10) -> DataFrame:
    return serving.serve_top_models(serving.conform(top_models(spark, tables_dir, publish=False), "fact_model_metrics"), task, limit)


def serve_task_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.serve_task_summary(serving.conform(task_summary(spark, tables_dir, publish=False), "fact_pipeline_summary"))


def serve_author_leaderboard(spark: SparkSession, tables_dir: str, limit: int = 15) -> DataFrame:
    return serving.serve_author_leaderboard(
        serving.conform(author_leaderboard(spark, tables_dir, publish=False), "fact_author_leaderboard"), limit
    )


def serve_research_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.serve_research_trends(serving.conform(category_trends(spark, tables_dir, publish=False), "fact_research_trends"))


def serve_prolific_authors(spark: SparkSession, tables_dir: str, limit: int = 15) -> DataFrame:
    return serving.serve_prolific_authors(serving.conform(prolific_authors(spark, tables_dir, publish=False), "fact_author_metrics"), limit)


def serve_cross_disciplinary(spark: SparkSession, tables_dir: str, limit: int = 15) -> DataFrame:
    return serving.serve_cross_disciplinary(
        serving.conform(cross_disciplinary(spark, tables_dir, publish=False), "fact_cross_disciplinary"), limit
    )


def _checked(report: DataFrame, fail: bool, what: str) -> DataFrame:
    """The report; with ``fail`` a failed check raises ``CheckFailed`` after every row is known."""
    return quality.raise_if_failed(report, what=what) if fail else report


def check_freshness(spark: SparkSession, tables_dir: str, as_of=None, fail: bool = False) -> DataFrame:
    """KPI freshness report; a scheduled run passes ``fail=True`` to stop on a stale table."""
    report = quality.check_freshness(_facts(spark, tables_dir)["fact_executive_kpis"], as_of)
    return _checked(report, fail, "KPI freshness")


def check_row_floors(spark: SparkSession, tables_dir: str, fail: bool = False) -> DataFrame:
    """Row counts of the key facts against their floors; every breach is reported."""
    return _checked(quality.check_row_floors(spark, _facts(spark, tables_dir)), fail, "row floors")


def health_check(spark: SparkSession, tables_dir: str, as_of=None, fail: bool = False) -> DataFrame:
    """Freshness and row floors in one report; with ``fail`` any failed check fails the job."""
    return _checked(quality.health_check(spark, _facts(spark, tables_dir), as_of), fail, "health check")


def check_serving_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables: dict[str, DataFrame | None] = dict(_facts(spark, tables_dir))
    tables["dim_repositories"] = dim_repositories(spark, tables_dir, publish=False)
    tables["dim_models"] = dim_models(spark, tables_dir, publish=False)
    return serving.check_serving_contract(spark, tables)


# ---------------------------------------------------------------------------------------------
# Raw envelopes and landed pages


def raw_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rawf.raw_scan(rec.read_raw_files(spark, tables_dir))


def check_raw_readable(spark: SparkSession, tables_dir: str, from_date=quality.DEFAULT_FROM, to_date=quality.DEFAULT_TO) -> DataFrame:
    return quality.check_raw_readable(spark, rec.read_raw_files(spark, tables_dir), from_date, to_date)


def check_min_records(spark: SparkSession, tables_dir: str, from_date=quality.DEFAULT_FROM, to_date=quality.DEFAULT_TO) -> DataFrame:
    return quality.check_min_records(spark, rec.read_raw_files(spark, tables_dir), from_date, to_date)


def check_required_keys(spark: SparkSession, tables_dir: str, from_date=quality.DEFAULT_FROM, to_date=quality.DEFAULT_TO) -> DataFrame:
    return quality.check_required_keys(spark, rec.read_raw_files(spark, tables_dir), from_date, to_date)


def check_empty_records(spark: SparkSession, tables_dir: str, from_date=quality.DEFAULT_FROM, to_date=quality.DEFAULT_TO) -> DataFrame:
    return quality.check_empty_records(spark, rec.read_raw_files(spark, tables_dir), from_date, to_date)


def raw_gate(spark: SparkSession, tables_dir: str, batch_date=None, fail: bool = False) -> DataFrame:
    """Gate report for one date (default today, UTC); with ``fail`` a failed gate stops the run."""
    report = quality.raw_gate(spark, rec.read_raw_files(spark, tables_dir), batch_date)
    return _checked(report, fail, f"raw gate for {batch_date or quality.today_utc()}")


def rebuild_from_raw(spark: SparkSession, tables_dir: str, run_ts=None, gate_date=None, root: str | None = None) -> DataFrame:
    """Silver, Gold and serving rebuilt from the landed envelope files."""
    root = _root(spark, "rebuild_from_raw", root)
    return pipeline.rebuild_from_raw(spark, rec.read_raw_files(spark, tables_dir), root, run_ts, gate_date)


def normalize_repo_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages_src.normalize_repo_pages(rec.read_api_pages(spark, tables_dir))


def normalize_model_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages_src.normalize_model_pages(rec.read_api_pages(spark, tables_dir))


def normalize_paper_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages_src.normalize_paper_pages(rec.read_api_pages(spark, tables_dir))


def first_seen_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages_src.first_seen_dedup(rec.read_api_pages(spark, tables_dir))


def land_payloads(spark: SparkSession, tables_dir: str, run_ts=None, root: str | None = None) -> DataFrame:
    """Every day of landed pages written as envelope files; report per (source, date)."""
    root = _root(spark, "land_payloads", root)
    return pipeline.land_payloads(spark, rec.read_api_pages(spark, tables_dir), storage.raw_root(root), run_ts)


def daily_refresh(spark: SparkSession, tables_dir: str, batch_date=None, run_ts=None, root: str | None = None) -> DataFrame:
    """The daily run for one date (default: the newest of the daily pages) over the given envelopes.

    The date's pages are those of both page tables, taken as one; at the same place in the order of requests
    those of ``api_pages`` come first.
    """
    root = _root(spark, "daily_refresh", root)
    daily = rec.read_daily_pages(spark, tables_dir)
    pages = [rec.read_api_pages(spark, tables_dir), daily]
    day = batch_date if batch_date is not None else daily.agg(F.max("batch_date")).first()[0]
    return pipeline.daily_refresh(spark, pages, root, day, run_ts, existing_files=rec.read_raw_files(spark, tables_dir))


def backfill_missing_days(
    spark: SparkSession, tables_dir: str, from_date=quality.DEFAULT_FROM, to_date=quality.DEFAULT_TO, run_ts=None, root: str | None = None
) -> DataFrame:
    """Days on which a source was never landed, filled from the stored pages; all tables rebuilt after."""
    root = _root(spark, "backfill_missing_days", root)
    pages = [rec.read_api_pages(spark, tables_dir), rec.read_daily_pages(spark, tables_dir)]
    return pipeline.backfill_missing_days(spark, rec.read_raw_files(spark, tables_dir), pages, root, from_date, to_date, run_ts)


# ---------------------------------------------------------------------------------------------
# Streams


def stream_silver_repos(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Silver repos kept current by a stream over the repo record files, run until caught up."""
    from trendlake.streaming import silver_stream

    root = _root(spark, "stream_silver_repos", root)
    return silver_stream.run_to_end(spark, "github", rec.table_path(tables_dir, "repo_records"), root)


def stream_silver_models(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Silver models kept current by a stream over the model record files, run until caught up."""
    from trendlake.streaming import silver_stream

    root = _root(spark, "stream_silver_models", root)
    return silver_stream.run_to_end(spark, "huggingface", rec.table_path(tables_dir, "model_records"), root)


def stream_paper_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Silver papers upserted by paper id from a stream over the paper record files."""
    from trendlake.streaming import silver_stream

    root = _root(spark, "stream_paper_upsert", root)
    return silver_stream.run_to_end(spark, "arxiv", rec.table_path(tables_dir, "paper_records"), root)


def stream_land_payloads(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Envelopes landed by a stream over the page files; records per (source, date)."""
    from trendlake.streaming import land_stream

    root = _root(spark, "stream_land_payloads", root)
    return land_stream.run_to_end(spark, rec.table_path(tables_dir, "api_pages"), root)


# ---------------------------------------------------------------------------------------------
# Trends over batch dates


def repo_star_growth_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stars and forks each repository gained between consecutive batch dates."""
    return gold.repo_star_growth_by_day(_silver_repos(spark, tables_dir))


def model_tag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tag occurrences of high-quality models per task and batch date, ranked."""
    return gold.model_tag_trends(_silver_models(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Relations and changes


def related_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every repository the ten others most like it by topics."""
    return related.related_repos(rec.read_repo_records(spark, tables_dir))


def author_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each paper author is among co-authors."""
    return networks.author_centrality(rec.read_paper_records(spark, tables_dir))


def model_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every base model, all models derived from it."""
    pipeline.use_utc(spark)
    return networks.model_lineage(rec.read_model_records(spark, tables_dir))


def research_term_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each month's papers that use a term."""
    pipeline.use_utc(spark)
    return research_terms.research_term_trends(rec.read_paper_records(spark, tables_dir))


def _all_repo_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.read_repo_records(spark, tables_dir).unionByName(rec.read_watched_repos(spark, tables_dir))


def _all_silver_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver repos of both tables of repository records."""
    pipeline.use_utc(spark)
    return silver.silver_repos(_all_repo_records(spark, tables_dir))


def star_growth_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star history of every repository in phases of steady growth."""
    return phases.star_growth_phases(_all_repo_records(spark, tables_dir))


def repo_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Dated versions of every repository's name, owner, language and license, written and read back."""
    path = storage.layer_path(_root(spark, "repo_history", root), "history", "repositories")
    storage.write_table(versions.repo_history(_all_silver_repos(spark, tables_dir)), path)
    return storage.read_table(spark, path)


def repo_language_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories whose language changed from one batch date to the next."""
    return versions.repo_language_migration(_all_silver_repos(spark, tables_dir))


def record_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every value that Silver loses; the records it drops are kept whole in a table per source."""
    pipeline.use_utc(spark)
    root = _root(spark, "record_quarantine", root)
    lost = []
    for table, source in rec.SOURCE_OF_TABLE.items():
        records = rec.read_records(spark, tables_dir, table)
        storage.write_table(quarantine.dropped_records(records, source), storage.layer_path(root, "quarantine", source))
        lost.append(quarantine.lost_values(records, source))
    return lost[0].unionByName(lost[1]).unionByName(lost[2])


def raw_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields of the landed records appear, vanish or change type from one batch date to the next."""
    return schema_drift.raw_schema_drift(rec.read_raw_files(spark, tables_dir))


def catalog_search(spark: SparkSession, tables_dir: str, phrases=catalog.PHRASES, n: int = catalog.HITS, root: str | None = None) -> DataFrame:
    """The best hits of each source for some phrases, from a term index written for further searches."""
    path = storage.layer_path(_root(spark, "catalog_search", root), "index", "terms")
    index = catalog.term_index({source: rec.read_records(spark, tables_dir, table) for table, source in rec.SOURCE_OF_TABLE.items()})
    index.repartitionByRange("source", "term").sortWithinPartitions("source", "term").write.mode("overwrite").parquet(path)
    return catalog.catalog_search(spark, storage.read_table(spark, path), phrases, n)


def download_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every model's downloads on each of the next 30 days."""
    return forecast.download_forecast(rec.read_model_records(spark, tables_dir), as_of)

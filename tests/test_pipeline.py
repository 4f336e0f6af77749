"""Refresh jobs write their tables, replace them on rerun, and report what they wrote."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from trendlake.plans import pipeline, runs
from trendlake.sources import raw_files as rawf
from trendlake.sources import records as rec
from trendlake.sources import storage
from trendlake.sources.api_pages import first_seen_dedup

RUN_TS = "2027-01-01T00:00:00"


def test_gold_refresh_and_serving_load(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    report = {r.table_name: r for r in runs.gold_refresh(spark, tables, RUN_TS, scratch_dir).collect()}
    assert len(report) == 11 and all(r.status == "ok" for r in report.values())
    top = spark.read.parquet(storage.gold_path(scratch_dir, "github_trends/top_repos"))
    assert top.count() == report["github_trends/top_repos"].row_count
    assert top.where(F.col("gold_created_at") != F.lit(RUN_TS).cast("timestamp")).count() == 0
    loaded = {r.table_name: r for r in pipeline.serving_load(spark, scratch_dir, run_ts=RUN_TS).collect()}
    assert len(loaded) == 10 and all(r.status == "ok" for r in loaded.values())
    fact = spark.read.parquet(storage.serving_path(scratch_dir, "fact_github_trends"))
    assert "gold_created_at" not in fact.columns and fact.count() == loaded["fact_github_trends"].rows
    # A second run gives the same tables.
    again = {r.table_name: r.row_count for r in runs.gold_refresh(spark, tables, RUN_TS, scratch_dir).collect()}
    assert again == {k: v.row_count for k, v in report.items()}


def test_silver_day_replace_is_idempotent(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.01")
    first = runs.silver_day_replace(spark, tables, "2026-10-01", RUN_TS, scratch_dir)
    counts = {(r.source, str(r.batch_date)): r.rows for r in first.collect()}
    full = runs._silver_repos(spark, tables).groupBy("batch_date").count().collect()
    assert {str(r.batch_date): r["count"] for r in full} == {d: n for (s, d), n in counts.items() if s == "github"}
    second = {(r.source, str(r.batch_date)): r.rows for r in runs.silver_day_replace(spark, tables, "2026-10-01", RUN_TS, scratch_dir).collect()}
    assert second == counts


def test_landing_round_trip(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.01")
    pages = rec.read_api_pages(spark, tables)
    raw_root = storage.raw_root(scratch_dir)
    report = pipeline.land_payloads(spark, pages, raw_root, RUN_TS, max_records=30).collect()
    files = rawf.read_raw_folder(spark, raw_root)
    scanned = rawf.raw_scan(files)
    assert scanned.count() == sum(r.record_count for r in report) == first_seen_dedup(pages).count()
    paths = [r.path for r in files.select("path").collect()]
    assert all(p.startswith(f"{p.split('/')[0]}/{p.split('/')[0]}_") and p.endswith(".json") for p in paths)
    assert any(".part-" in p for p in paths)
    # Landing again replaces the same days instead of adding files.
    pipeline.land_payloads(spark, pages, raw_root, RUN_TS, max_records=30).collect()
    assert rawf.read_raw_folder(spark, raw_root).count() == len(paths)


def test_rebuild_from_raw(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.01")
    report = {r.table_name: r for r in runs.rebuild_from_raw(spark, tables, RUN_TS, root=scratch_dir).collect()}
    assert len(report) == 10 and all(r.status == "ok" for r in report.values())
    repos = pipeline.read_silver_table(spark, scratch_dir, "github")
    scanned = rawf.raw_scan(rec.read_raw_files(spark, tables)).where("source = 'github'")
    assert 0 < repos.count() <= scanned.count()

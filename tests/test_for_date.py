"""Gold as of one date uses that day's repos and models and the papers known by then."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from trendlake.plans import pipeline, runs
from trendlake.sources import storage

RUN_TS = "2027-01-01T00:00:00"


def test_gold_refresh_for_date(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.01")
    day = "2026-10-01"
    report = {r.table_name: r for r in runs.gold_refresh_for_date(spark, tables, day, RUN_TS, scratch_dir).collect()}
    assert len(report) == 11 and all(r.status == "ok" for r in report.values())
    kpis = spark.read.parquet(storage.gold_path(scratch_dir, "executive_metrics/kpis")).first()
    assert str(kpis.batch_date) == day
    repos = pipeline.read_silver_table(spark, scratch_dir, "github", day)
    hq = repos.where(F.col("is_high_quality"))
    assert kpis.total_repos == hq.count()
    by_day = {str(r.batch_date): r for r in runs.kpis_by_day(spark, tables).collect()}
    assert kpis.total_papers == by_day[day].total_papers
    assert kpis.total_models == by_day[day].total_models

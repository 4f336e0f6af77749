"""Serving conformance, dashboard slices and serving checks on hand-made tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trendlake.operators import quality, serving


def test_conform_names_dates_zones_and_defaults(spark):
    gold = spark.createDataFrame(
        [("t1", 3, 10, 5, 1, dt.datetime(2027, 1, 1, 12, 0))],
        "` Topic ` string, REPO_COUNT bigint, total_stars bigint, avg_stars_per_repo bigint, topic_rank int, gold_created_at timestamp",
    )
    fact = serving.conform(gold, "fact_topic_trends", batch_date="2026-12-31", run_ts="2027-01-02T00:00:00")
    assert fact.columns == ["batch_date", "topic", "repo_count", "total_stars", "avg_stars_per_repo", "topic_rank", "inserted_at"]
    row = fact.first()
    assert row.batch_date == dt.date(2026, 12, 31) and row.topic == "t1" and row.repo_count == 3
    assert row.inserted_at == dt.datetime(2027, 1, 2)
    assert dict(fact.dtypes)["inserted_at"] == "timestamp_ntz"


def test_conform_keeps_arrays_and_empty_strings(spark):
    gold = spark.createDataFrame(
        [("Ann", 2, 1, 1, ["CS.AI"], "")],
        "author string, paper_count bigint, category_breadth bigint, author_rank int, categories_published_in array<string>, categories_str string",
    )
    row = serving.conform(gold, "fact_author_metrics").first()
    assert row.categories_published_in == ["CS.AI"] and row.categories_str == "" and row.batch_date is None


def test_serve_top_models_with_and_without_task(spark):
    fact = spark.createDataFrame(
        [("a/x", "a", "t1", 10, 1, 1, 1), ("a/y", "a", "t2", 8, 1, 1, 3), ("a/z", "a", "t1", 9, 1, 2, 2)],
        "model_id string, author string, pipeline_tag string, downloads bigint, likes bigint, rank_in_category int, global_rank int",
    ).withColumn("batch_date", F.lit("2026-07-01").cast("date"))
    overall = [r.model_id for r in serving.serve_top_models(fact, limit=2).collect()]
    per_task = [r.model_id for r in serving.serve_top_models(fact, task="t1").collect()]
    assert overall == ["a/x", "a/z"] and per_task == ["a/x", "a/z"]


def test_freshness_two_days_passes_three_fails(spark):
    kpis = spark.createDataFrame([(dt.date(2026, 12, 29),)], "batch_date date")
    assert quality.check_freshness(kpis, "2026-12-31").first().passed
    late = quality.check_freshness(kpis, "2027-01-01").first()
    assert not late.passed and late.days_old == 3
    empty = quality.check_freshness(spark.createDataFrame([], "batch_date date"), "2026-12-31").first()
    assert empty.latest is None and not empty.passed


def test_row_floors_report_every_breach(spark):
    facts = {
        "fact_github_trends": spark.range(49),
        "fact_model_metrics": spark.range(10),
        "fact_research_trends": None,
        "fact_executive_kpis": spark.range(1),
    }
    rows = {r.table_name: (r.row_count, r.passed) for r in quality.check_row_floors(spark, facts).collect()}
    assert rows == {"fact_github_trends": (49, False), "fact_model_metrics": (10, True),
                    "fact_research_trends": (0, False), "fact_executive_kpis": (1, True)}


def test_serving_contract_rules(spark):
    dims = spark.createDataFrame([(1, "o/r"), (1, "o/r"), (2, None)], "repo_id bigint, full_name string")
    dims = serving.conform(dims, "dim_repositories")
    report = serving.check_serving_contract(spark, {"dim_repositories": dims})
    rows = {(r.table_name, r.rule): r.violations for r in report.collect()}
    assert rows[("dim_repositories", "exists")] == 0
    assert rows[("dim_repositories", "unique:repo_id")] == 1
    assert rows[("dim_repositories", "not_null:full_name")] == 1
    assert rows[("dim_models", "exists")] == 1

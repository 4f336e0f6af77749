"""The star schema load: rules, rejected rows and failed tables. All rows are made up."""

from __future__ import annotations

import json
import os

import pytest

from tests.records import model_records, paper_records, repo_records
from trendlake.operators import serving
from trendlake.plans import pipeline, runs
from trendlake.sources import storage

RUN_TS = "2027-01-01T00:00:00"


def _warehouse(spark, root):
    """Silver and Gold of a few records; one name is too long and two repositories differ."""
    records = {
        "github": repo_records(spark, [{"repo_id": 1}, {"repo_id": 2, "full_name": "o/" + "x" * 300, "license": "L" * 60}, {"repo_id": 3, "owner_login": None}]),
        "huggingface": model_records(spark, [{"model_id": f"org/m{i}"} for i in range(4)]),
        "arxiv": paper_records(spark, [{"paper_id": f"p{i}"} for i in range(3)]),
    }
    pipeline.silver_refresh(spark, records, root, RUN_TS)
    pipeline.gold_refresh(spark, root, RUN_TS)


def _served(spark, root, table):
    return sorted(map(str, spark.read.parquet(storage.serving_path(root, table)).collect()))


def test_rows_that_break_rules_are_set_aside(spark, scratch_dir):
    _warehouse(spark, scratch_dir)
    report = {r.table_name: (r.status, r.rows, r.rejected) for r in pipeline.star_schema_load(spark, scratch_dir, "2026-07-01", RUN_TS).collect()}
    assert list(report) == serving.SERVING_TABLES
    assert report["dim_repositories"] == ("ok", 2, 1) and report["dim_models"] == ("ok", 4, 0) and report["fact_github_trends"] == ("ok", 2, 1)
    (rejected,) = spark.read.parquet(storage.layer_path(scratch_dir, "rejects", "dim_repositories")).collect()
    assert rejected.repo_id == 2 and sorted(rejected.broken_rules) == ["max_length:full_name", "max_length:license"]
    assert serving.check_serving_contract(spark, pipeline.read_serving(spark, scratch_dir)).where("not passed").where("table_name <> 'fact_executive_kpis'").count() == 0
    before = {t: _served(spark, scratch_dir, t) for t in serving.SERVING_TABLES}
    pipeline.star_schema_load(spark, scratch_dir, "2026-07-01", RUN_TS)
    assert before == {t: _served(spark, scratch_dir, t) for t in serving.SERVING_TABLES}


def test_a_repeated_key_leaves_the_old_table(spark, scratch_dir, monkeypatch):
    _warehouse(spark, scratch_dir)
    pipeline.star_schema_load(spark, scratch_dir, "2026-07-01", RUN_TS)
    before = _served(spark, scratch_dir, "dim_models")
    whole = serving.dim_models
    monkeypatch.setattr(serving, "dim_models", lambda *a: whole(*a).unionAll(whole(*a)))
    monkeypatch.setitem(serving.FACT_SOURCES, "fact_topic_trends", "github_trends/not_there")
    with pytest.raises(pipeline.JobFailed, match="dim_models"):
        pipeline.star_schema_load(spark, scratch_dir, "2026-07-01", RUN_TS)
    report = spark.read.parquet(storage.layer_path(scratch_dir, "reports", "star_schema_load")).collect()
    status = {r.table_name: (r.status, r.rows) for r in report}
    assert status["dim_models"] == ("failed", None) and status["fact_topic_trends"] == ("skipped", None) and status["fact_model_metrics"] == ("ok", 4)
    assert _served(spark, scratch_dir, "dim_models") == before


def _landed(root):
    found = {}
    for folder, _, names in os.walk(storage.raw_root(root)):
        for name in names:
            if name.endswith(".json") and "_superseded" not in folder:
                with open(os.path.join(folder, name), encoding="utf-8") as f:
                    found[name] = json.load(f)
    return found


def test_daily_run_prefers_the_first_page_table_and_repeats_itself(spark, scratch_dir):
    def page(source, seq, items):
        return (source, seq, "x", 1, json.dumps({"items": items} if source == "github" else items))

    schema = "source string, request_seq {}, request_label string, page int, body string"
    models = [{"id": f"a/m{i}", "downloads": 200 + i} for i in range(60)]
    papers = [{"entry_id": f"p{i}", "title": "A title of a paper", "authors": [{"name": "Ann"}], "published": "2026-07-01T00:00:00Z"} for i in range(60)]
    repos = [{"id": i, "name": "first", "full_name": f"o/r{i}", "stargazers_count": 5, "language": "C"} for i in range(60)]
    first = spark.createDataFrame([page("github", 1, repos), page("huggingface", 1, models), page("arxiv", 1, papers)], schema.format("int"))
    second = spark.createDataFrame([page("github", 1, [{**r, "name": "second"} for r in repos] + [{"id": 99, "name": "second", "full_name": "o/r99"}])], schema.format("bigint"))
    day = "to_date('2026-07-02') as batch_date"
    tables = [t.selectExpr("*", day, "timestamp'2026-07-02 06:00:00' as fetched_at").repartition(3) for t in (first, second)]
    pipeline.daily_refresh(spark, tables, scratch_dir, "2026-07-02", RUN_TS)
    landed = _landed(scratch_dir)
    names = {r["repo_id"]: r["name"] for r in landed["github_2026-07-02.json"]["records"]}
    assert names == {**dict.fromkeys(range(60), "first"), 99: "second"}
    pipeline.daily_refresh(spark, tables, scratch_dir, "2026-07-02", RUN_TS)
    assert _landed(scratch_dir) == landed


def test_an_earlier_result_stays_readable(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    first = runs.language_stats(spark, tables)
    runs.language_stats(spark, tables)
    assert first.count() > 0


def test_huge_counters(spark):
    from trendlake.operators.explore import repo_engagement_tiers

    rows = [{"repo_id": 1, "forks": str(2**63 - 1)}, {"repo_id": 2, "stars": "4", "forks": "3"}, {"repo_id": 3, "stars": "7\n"}]
    found = {r.repo_id: r.engagement_score for r in repo_engagement_tiers(repo_records(spark, rows)).collect()}
    assert found == {1: 2**63 - 1, 2: 10, 3: None}

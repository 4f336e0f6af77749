"""Gold metrics on hand-made Silver rows: ties, limits, quartiles and empty sources."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.records import model_records, paper_records, repo_records
from trendlake.operators import gold, silver


def test_top_repos_ranks_and_percentiles_with_ties(spark):
    stars = [1, 2, 2, 5, 5, 5]
    recs = repo_records(spark, [{"repo_id": i, "full_name": f"o/r{i}", "stars": str(s), "forks": "0"} for i, s in enumerate(stars)])
    rows = sorted((r.engagement_score, r.engagement_rank, round(r.engagement_percentile, 6))
                  for r in gold.top_repos(silver.silver_repos(recs)).collect())
    assert rows == [(1, 3, 0.0), (2, 2, 0.2), (2, 2, 0.2), (5, 1, 0.6), (5, 1, 0.6), (5, 1, 0.6)]


def test_top_repos_limit_breaks_ties_by_repo_id(spark):
    recs = repo_records(spark, [{"repo_id": i, "full_name": f"o/r{i}", "stars": "10", "forks": "0"} for i in range(5)])
    top = gold.top_repos(silver.silver_repos(recs), k=2).collect()
    assert sorted(r.full_name for r in top) == ["o/r0", "o/r1"]
    assert {r.engagement_rank for r in top} == {1}


def test_top_models_quartiles(spark):
    downloads = [101, 102, 102, 105, 105, 105]
    recs = model_records(spark, [{"model_id": f"o/m{i}", "downloads": str(d), "pipeline_tag": f"t{i}"} for i, d in enumerate(downloads)])
    rows = sorted((r.model_id, r.global_rank, r.download_quartile) for r in gold.top_models(silver.silver_models(recs)).collect())
    assert rows == [("o/m0", 3, 1), ("o/m1", 2, 1), ("o/m2", 2, 2), ("o/m3", 1, 2), ("o/m4", 1, 3), ("o/m5", 1, 4)]


def test_topic_and_org_rules(spark):
    recs = repo_records(spark, [
        {"repo_id": 1, "stars": "1", "topics": ["ai", "nlp", "nlp"], "owner_login": "Org", "owner_type": "Organization"},
        {"repo_id": 2, "stars": "2", "topics": ["NLP"], "owner_login": "org", "owner_type": "Organization"},
        {"repo_id": 3, "stars": "4", "topics": None, "owner_login": "solo", "owner_type": "organization"},
    ])
    s = silver.silver_repos(recs)
    topics = {r.topic: (r.repo_count, r.total_stars, r.avg_stars_per_repo, r.topic_rank) for r in gold.topic_trends(s).collect()}
    assert topics == {"nlp": (2, 2, 1, 1), "NLP": (1, 2, 2, 2)}
    orgs = gold.org_leaderboard(s).collect()
    assert [(o.organization, o.repo_count, o.total_stars, o.avg_stars) for o in orgs] == [("org", 2, 3, 2.0)]


def test_author_influence(spark):
    recs = model_records(spark, [{"model_id": "a/m", "author": "a", "downloads": "999", "likes": "10"}])
    row = gold.author_leaderboard(silver.silver_models(recs)).first()
    assert row.influence_score == 30.0 and row.avg_downloads == 999.0


def test_prolific_authors_minimum(spark):
    recs = paper_records(spark, [
        {"paper_id": "p1", "authors": ["Ann", "Bob"], "primary_category": "cs.AI"},
        {"paper_id": "p2", "authors": ["Bob"], "primary_category": "cs.LG"},
    ])
    rows = gold.prolific_authors(silver.silver_papers(recs)).collect()
    assert [(r.author, r.paper_count, r.category_breadth, r.categories_str) for r in rows] == [("Bob", 2, 2, "CS.AI, CS.LG")]


def test_kpis_without_quality_models(spark):
    repos = silver.silver_repos(repo_records(spark, [{"repo_id": 1}]))
    models = silver.silver_models(model_records(spark, [{"model_id": "a/m", "downloads": "5"}]))
    papers = silver.silver_papers(paper_records(spark, [{"paper_id": "p1"}]))
    rows = gold.executive_kpis(repos, models, papers).collect()
    assert len(rows) == 1
    k = rows[0]
    assert k.total_models == 0 and k.total_downloads is None and k.top_model_id is None
    assert k.total_repos == 1 and k.top_repo_name == "org/r" and k.total_papers == 1
    assert str(k.batch_date) == "2026-07-01"


def test_kpis_with_empty_tables(spark):
    repos = silver.silver_repos(repo_records(spark, []))
    models = silver.silver_models(model_records(spark, []))
    papers = silver.silver_papers(paper_records(spark, []))
    k = gold.executive_kpis(repos, models, papers).collect()
    assert len(k) == 1 and k[0].total_repos == 0 and k[0].top_research_category is None


def test_category_label(spark):
    df = spark.createDataFrame([("CS.AI",), ("CS.RO",), (None,)], "c string")
    got = [r[0] for r in df.select(gold.category_label(F.col("c"))).collect()]
    assert got == ["Artificial Intelligence", "CS.RO", None]

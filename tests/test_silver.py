"""Silver cleaning rules on hand-made records, including odd values."""

from __future__ import annotations

import datetime as dt

from tests.records import model_records, paper_records, repo_records
from trendlake.operators import silver

RUN_TS = "2027-01-01T00:00:00"


def test_repo_casts_cleaning_and_flags(spark):
    recs = repo_records(spark, [
        {"repo_id": 1, "stars": "x", "language": None, "license": None, "created_at": "junk"},
        {"repo_id": 2, "stars": " 7 ", "language": " Python ", "owner_login": " Org ",
         "created_at": "2024-01-15T23:30:00-02:00", "topics": ["ai", "ai", None]},
        {"repo_id": None},
        {"repo_id": 3, "full_name": None},
    ])
    rows = {r.repo_id: r for r in silver.silver_repos(recs, RUN_TS).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].stars == 0 and rows[1].language == "unknown" and rows[1].license == "Unknown"
    assert rows[1].created_at is None and rows[1].is_high_quality is False
    assert rows[2].stars == 7 and rows[2].language == "python" and rows[2].owner_login == "org"
    assert rows[2].created_at == dt.datetime(2024, 1, 16, 1, 30)
    assert rows[2].topics_count == 3 and rows[2].is_high_quality is True
    assert rows[2].silver_ingested_at == dt.datetime(2027, 1, 1)


def test_repo_dedup_keeps_most_stars_per_day(spark):
    recs = repo_records(spark, [
        {"repo_id": 1, "stars": "5", "batch_date": "2026-07-01"},
        {"repo_id": 1, "stars": "9", "batch_date": "2026-07-01"},
        {"repo_id": 1, "stars": "9", "batch_date": "2026-07-01"},  # an exact copy
        {"repo_id": 1, "stars": "3", "batch_date": "2026-07-02"},
    ])
    rows = sorted((r.batch_date, r.stars) for r in silver.silver_repos(recs).collect())
    assert rows == [(dt.date(2026, 7, 1), 9), (dt.date(2026, 7, 2), 3)]


def test_model_tags_and_quality(spark):
    recs = model_records(spark, [
        {"model_id": "a/m1", "tags": ["a", "a", "region:us", None, "Region:eu"], "downloads": "100"},
        {"model_id": "a/m2", "tags": None, "downloads": "101", "author": " ORG ", "pipeline_tag": " Text-Generation "},
        {"model_id": "a/m3", "pipeline_tag": None, "downloads": "5000"},
    ])
    rows = {r.model_id: r for r in silver.silver_models(recs).collect()}
    assert rows["a/m1"].tags == ["a", "region:us", None, "Region:eu"]
    assert rows["a/m1"].clean_tags == ["a", "Region:eu"] and rows["a/m1"].tags_count == 2
    assert rows["a/m1"].is_high_quality is False
    assert rows["a/m2"].tags == [] and rows["a/m2"].author == "org" and rows["a/m2"].pipeline_tag == "text-generation"
    assert rows["a/m2"].is_high_quality is True
    assert rows["a/m3"].is_high_quality is False


def test_paper_features_and_versions(spark):
    recs = paper_records(spark, [
        {"paper_id": "p1", "title": "\\textbf{Fast} $O(n)$ sorting", "authors": None, "categories": ["cs.AI", "cs.AI"],
         "primary_category": " cs.lg ", "batch_date": "2026-07-01"},
        {"paper_id": "p2", "title": "Exactly 10", "batch_date": "2026-07-01"},
        {"paper_id": "p3", "title": "Eleven char", "updated": "2024-02-01T00:00:00+00:00", "batch_date": "2026-07-01"},
        {"paper_id": "p3", "title": "Eleven char", "updated": None, "batch_date": "2026-07-05"},
        {"paper_id": "p4", "title": "Good title here", "categories": ["cs.LG", None, "cs.AI"]},
    ])
    rows = {r.paper_id: r for r in silver.silver_papers(recs).collect()}
    p1 = rows["p1"]
    assert p1.title == "Fast  sorting" and p1.author_count == 0 and p1.authors_str == ""
    assert p1.categories == ["cs.AI"] and p1.is_cross_disciplinary is False and p1.primary_category == "CS.LG"
    assert p1.is_high_quality is False
    assert rows["p2"].is_high_quality is False
    # The version with an update time wins over a later batch without one.
    assert rows["p3"].batch_date == dt.date(2026, 7, 1) and rows["p3"].is_high_quality is True
    assert rows["p4"].is_cross_disciplinary is True
    assert (p1.pub_year, p1.pub_month, p1.pub_quarter, p1.published_date) == (2024, 1, 1, dt.date(2024, 1, 15))


def test_papers_as_of_ignores_later_records(spark):
    recs = paper_records(spark, [
        {"paper_id": "p1", "title": "Old title, long", "updated": "2024-01-01T00:00:00+00:00", "batch_date": "2026-07-01"},
        {"paper_id": "p1", "title": "New title, long", "updated": "2024-03-01T00:00:00+00:00", "batch_date": "2026-07-03"},
        {"paper_id": "p2", "batch_date": "2026-07-04"},
    ])
    assert [r.title for r in silver.papers_as_of(recs, "2026-07-02").collect()] == ["Old title, long"]
    assert silver.papers_as_of(recs, "2026-06-30").count() == 0
    assert silver.papers_as_of(recs, "2026-12-31").count() == 2

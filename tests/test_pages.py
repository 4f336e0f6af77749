"""Normalisation of landed API pages and first sightings (pages made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from trendlake.sources.api_pages import (
    first_seen_dedup,
    normalize_model_pages,
    normalize_paper_pages,
    normalize_repo_pages,
)

DAY = dt.date(2024, 1, 15)
FETCHED = dt.datetime(2024, 1, 15, 6, 0)


def _pages(spark, rows):
    return spark.createDataFrame(
        [(s, DAY, seq, label, page, FETCHED, body) for s, seq, label, page, body in rows],
        "source string, batch_date date, request_seq int, request_label string, page int, fetched_at timestamp, body string",
    )


def test_repo_pages_defaults(spark):
    items = [
        {"id": 1, "name": "a", "full_name": "o/a", "stargazers_count": 5, "owner": {"login": "o", "type": "User"},
         "license": {"spdx_id": "MIT"}, "topics": ["x"], "fork": True, "size": 3},
        {"id": 2, "stargazers_count": None, "owner": None, "license": None},
    ]
    pages = _pages(spark, [("github", 0, "llm", 1, json.dumps({"items": items})), ("github", 1, "llm", 1, '{"items": [')])
    rows = {r.repo_id: r for r in normalize_repo_pages(pages).collect()}
    assert rows[1].stars == 5 and rows[1].forks == 0 and rows[1].owner_login == "o" and rows[1].license == "MIT"
    assert rows[1].is_fork is True and rows[1].size_kb == 3 and rows[1].pos == 0
    assert rows[2].stars is None and rows[2].forks == 0 and rows[2].topics == [] and rows[2].is_fork is False
    assert rows[2].owner_login is None and rows[2].license is None and rows[2].pos == 1


def test_model_pages_ids(spark):
    items = [{"modelId": "a/b/c", "downloads": 3}, {"modelId": "", "id": "solo"}, {"gated": "manual"}, {"id": "x/y", "gated": True, "likes": None}]
    pages = _pages(spark, [("huggingface", 0, "text-generation", 1, json.dumps(items))])
    rows = normalize_model_pages(pages).orderBy("pos").collect()
    assert [(r.model_id, r.author, r.model_name) for r in rows] == [("a/b/c", "a", "c"), ("solo", "solo", "solo"), ("", "", ""), ("x/y", "x", "y")]
    assert [r.gated for r in rows] == ["false", "false", "manual", "true"]
    assert rows[0].downloads == 3 and rows[1].downloads == 0 and rows[3].likes is None
    assert {r.pipeline_tag for r in rows} == {"text-generation"} and rows[1].tags == [] and rows[1].private is False


def test_paper_pages(spark):
    items = [{"entry_id": "u1", "title": "T", "summary": "é" * 600, "authors": [{"name": "Ann"}, {"name": "Bob"}],
              "categories": ["cs.LG", "cs.AI"]}, {"entry_id": "u2", "summary": ""}]
    pages = _pages(spark, [("arxiv", 0, "cs.AI", 1, json.dumps(items))])
    rows = normalize_paper_pages(pages).orderBy("pos").collect()
    assert len(rows[0].summary) == 500 and rows[0].authors == ["Ann", "Bob"] and rows[0].primary_category == "cs.AI"
    assert rows[1].summary is None and rows[1].authors is None and rows[1].title is None


def test_first_sighting_decides(spark):
    a = [{"modelId": "o/m", "downloads": 1}]
    pages = _pages(spark, [
        ("huggingface", 2, "summarization", 1, json.dumps(a)),
        ("huggingface", 1, "translation", 2, json.dumps(a)),
        ("huggingface", 1, "translation", 2, json.dumps(a)),  # a retried request stored twice
    ])
    rows = first_seen_dedup(pages).collect()
    assert [(r.source, r.id, r.request_seq, r.page, r.request_label) for r in rows] == [("huggingface", "o/m", 1, 2, "translation")]

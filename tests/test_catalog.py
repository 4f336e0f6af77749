"""Catalogue search and schema drift, with results worked out by hand or in plain Python. All rows are made up."""

from __future__ import annotations

import json
import math
import re

import pytest

from tests.records import model_records, paper_records, repo_records
from trendlake.operators.catalog import catalog_search, term_index
from trendlake.operators.schema_drift import raw_schema_drift


def test_search_ranks_by_cosine(spark):
    texts = {1: "Deep learning for vision", 2: "learning", 3: "deep, DEEP learning learning!", 4: "a tool", 5: "Deep sea", 10: "learning"}
    repos = [{"repo_id": i, "name": t, "topics": None} for i, t in texts.items()] + [{"repo_id": 4, "name": None, "topics": ["deep"]}, {"repo_id": 6, "name": None, "topics": []}]
    sources = {"github": repo_records(spark, repos), "huggingface": model_records(spark, [{"model_id": "a/b", "model_name": "x"}]), "arxiv": paper_records(spark, [])}
    bags = {i: set(re.findall(r"\w+", t.lower())) for i, t in texts.items()} | {6: set()}
    bags[4].add("deep")
    weight = {t: math.log(len(bags) / sum(t in b for b in bags.values())) for t in set().union(*bags.values())}
    asked = {"deep", "learning"}
    norm = lambda b: math.sqrt(sum(weight[t] ** 2 for t in b))
    scores = {str(i): round(sum(weight[t] ** 2 for t in b & asked) / norm(b) / norm(asked), 6) for i, b in bags.items() if b & asked}
    want = [(p, i, s) for p, (i, s) in enumerate(sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:4], 1)]
    found = catalog_search(spark, term_index(sources), ["Learning, deep unknownword", "nothing"], 4).orderBy("position").collect()
    assert [(r.position, r.entity_id, r.score) for r in found] == [(p, i, pytest.approx(s, abs=2e-6)) for p, i, s in want]
    assert {(r.phrase, r.source) for r in found} == {("Learning, deep unknownword", "github")}


def test_fields_that_appear_vanish_and_change(spark):
    def file(day, *records):
        body = {"source": "github", "batch_date": day, "record_count": len(records), "ingested_at": "t", "records": records}
        return (f"github/github_{day}.json", "github", json.dumps(body))

    files = [
        file("2026-07-01", {"id": 1, "stars": 5, "gone": None}, {"id": 2, "stars": "many"}),
        file("2026-07-04", {"id": 1, "stars": 5, "new": [1]}, {"id": None, "stars": 2.5}, 7),
        file("2026-07-05", {"id": {"a": 1}, "stars": None, "new": True}),
        ("github/github_2026-07-06.json", "github", "{broken"),
    ]
    found = {(str(r.batch_date)[8:], r.field): (r.types, r.record_count, r.null_count, r.change) for r in raw_schema_drift(spark.createDataFrame(files, "path string, source string, body string")).collect()}
    assert found == {
        ("01", "id"): (["number"], 2, 0, None), ("01", "stars"): (["number", "string"], 2, 0, None), ("01", "gone"): ([], 1, 1, None),
        ("04", "id"): (["number"], 2, 1, "none"), ("04", "stars"): (["number"], 2, 0, "retyped"), ("04", "gone"): ([], 0, 0, "removed"), ("04", "new"): (["array"], 1, 0, "added"),
        ("05", "id"): (["object"], 1, 0, "retyped"), ("05", "stars"): ([], 1, 1, "none"), ("05", "new"): (["boolean"], 1, 0, "retyped"),
    }


def test_texts_are_split_into_terms_before_the_index_is_weighed(spark, capsys):
    sources = {"github": repo_records(spark, [{"repo_id": 1}]), "huggingface": model_records(spark, [{}]), "arxiv": paper_records(spark, [{}])}
    term_index(sources).explain()
    assert "regexp_extract_all" not in capsys.readouterr().out

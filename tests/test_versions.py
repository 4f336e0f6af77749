"""Dated versions, language moves, lost values and terms, with results written by hand. All rows are made up."""

from __future__ import annotations

import datetime

import pytest

from tests.records import model_records, paper_records, repo_records
from trendlake.operators.quarantine import dropped_records, lost_values
from trendlake.operators.research_terms import research_term_trends
from trendlake.operators.silver import silver_repos
from trendlake.operators.versions import repo_history, repo_language_migration


def _day(text):
    return datetime.date.fromisoformat(text)


def _seen(spark):
    days = [("07-01", "Python", "MIT"), ("07-02", " python ", "MIT"), ("07-05", "Rust", "MIT"), ("07-06", None, "MIT"), ("07-09", "Python", "MIT"), ("07-10", "Python", None)]
    rows = [{"repo_id": 7, "batch_date": f"2026-{d}", "language": lang, "license": lic, "stars": str(i)} for i, (d, lang, lic) in enumerate(days)]
    # A second record of a day with fewer stars, and a repository seen once.
    rows += [{"repo_id": 7, "batch_date": "2026-07-05", "language": "Go", "stars": "1"}, {"repo_id": 8, "batch_date": "2026-07-03"}]
    return silver_repos(repo_records(spark, rows))


def test_a_return_to_old_values_is_a_new_version(spark):
    found = sorted(tuple(r) for r in repo_history(_seen(spark)).collect())
    spans = [("07-01", "07-05", "python", "MIT"), ("07-05", "07-06", "rust", "MIT"), ("07-06", "07-09", "unknown", "MIT"), ("07-09", "07-10", "python", "MIT"), ("07-10", None, "python", "Unknown")]
    want = [(7, i, "org/r", "org", lang, lic, _day(f"2026-{a}"), b and _day(f"2026-{b}"), b is None) for i, (a, b, lang, lic) in enumerate(spans, 1)]
    assert found == [*want, (8, 1, "org/r", "org", "python", "MIT", _day("2026-07-03"), None, True)]


def test_each_move_starts_from_the_language_before(spark):
    found = sorted((str(r.previous_date), str(r.batch_date), r.old_language, r.new_language) for r in repo_language_migration(_seen(spark)).collect())
    assert found == [
        ("2026-07-02", "2026-07-05", "python", "rust"),
        ("2026-07-05", "2026-07-06", "rust", "unknown"),
        ("2026-07-06", "2026-07-09", "unknown", "python"),
    ]


def test_every_lost_value_is_listed_once(spark):
    bad = {"repo_id": None, "stars": "1.2k", "forks": "", "watchers": None, "is_fork": "maybe", "created_at": "2026-13-40", "seq": 4}
    records = repo_records(spark, [bad, bad, {"seq": 5}, {"seq": 6, "stars": " 12 "}])
    found = {(r.column_name, r.problem, r.raw_value, r.record_dropped) for r in lost_values(records, "github").collect()}
    assert lost_values(records, "github").count() == len(found) == 5
    assert found == {
        ("repo_id", "missing_key", None, True), ("stars", "bad_value", "1.2k", True), ("forks", "bad_value", "", True),
        ("is_fork", "bad_value", "maybe", True), ("created_at", "bad_value", "2026-13-40", True),
    }
    (dropped,) = dropped_records(records, "github").collect()
    assert dropped.stars == "1.2k" and dropped.full_name == "org/r"
    models = model_records(spark, [{"model_id": None, "private": "no", "downloads": "x"}])
    assert {(r.column_name, r.record_dropped) for r in lost_values(models, "huggingface").collect()} == {("model_id", True), ("downloads", True)}


def test_terms_against_the_month_before(spark):
    def paper(paper_id, month, title, summary=None):
        return {"paper_id": paper_id, "published": month and f"2024-{month}-15T10:00:00Z", "title": title, "summary": summary}

    rows = [
        paper("a", "01", "Graph nets"), paper("b", "01", "Deep GRAPH", "graph graph x̃yz"), paper("b", "03", "Deep ones"),
        paper("c", "02", "Deep \\textbf{graphs}"), paper("d", "04", "Graph"), paper("e", "04", None), paper("f", None, "Lost graph"), paper("f", "n/a", "Lost"),
    ]
    found = {(str(r.pub_month)[:7], r.term): (r.paper_count, r.share, r.previous_share, r.share_change) for r in research_term_trends(paper_records(spark, [*rows, rows[0]])).collect()}
    assert found == {
        ("2024-01", "graph"): (2, 1.0, None, None), ("2024-01", "nets"): (1, 0.5, None, None), ("2024-01", "deep"): (1, 0.5, None, None),
        ("2024-01", "x̃yz"): (1, 0.5, None, None), ("2024-01", "ones"): (1, 0.5, None, None),
        ("2024-02", "deep"): (1, 1.0, 0.5, 0.5), ("2024-02", "graphs"): (1, 1.0, 0.0, 1.0),
        ("2024-04", "graph"): (1, 0.5, None, None),
    }


@pytest.mark.parametrize("build", [repo_history, repo_language_migration])
def test_without_records(spark, build):
    assert build(silver_repos(repo_records(spark, []))).count() == 0

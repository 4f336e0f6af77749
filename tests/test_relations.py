"""Related repositories, author centrality and model lineage against plain-Python versions. All rows are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.records import model_records, paper_records, repo_records
from trendlake.operators import networks
from trendlake.operators.networks import author_centrality, model_lineage
from trendlake.operators.related import related_repos


def _exact_related(topics):
    out = {}
    for a in topics:
        scored = [(-len(topics[a] & topics[b]) / len(topics[a] | topics[b]), b) for b in topics if b != a and topics[a] & topics[b]]
        for place, (order, b) in enumerate(sorted(scored)[:10], 1):
            out[a, b] = (place, len(topics[a] & topics[b]), -order)
    return out


@pytest.mark.parametrize("most", [3, 9])
def test_related_repos(spark, most):
    draw, common, rare = random.Random(most), [f"common{i}" for i in range(6)], [f"rare{i}" for i in range(200)]
    topics = {i: {"everywhere"} if i % 2 else set() for i in range(400)}
    for own in topics.values():
        own |= set(draw.sample(common, draw.randint(0, most // 2)) + draw.sample(rare, draw.randint(0, most // 3)))
    rows = [{"repo_id": i, "topics": [*sorted(own), *sorted(own)[:1], None, "ai"]} for i, own in topics.items()]
    rows += [{"repo_id": 5, "topics": None}, {"repo_id": None, "topics": ["everywhere"]}, rows[3]]
    found = {(r[0], r[1]): tuple(r)[2:] for r in related_repos(repo_records(spark, rows)).collect()}
    want = _exact_related({i: own for i, own in topics.items() if own})
    if most == 3:  # at most three topics are shared, so nothing can be missed
        assert found == want
    assert sum(f[2] for f in found.values()) >= 0.95 * sum(w[2] for w in want.values())
    for (a, b), (_, shared, similarity) in found.items():
        assert shared == len(topics[a] & topics[b]) and similarity == shared / len(topics[a] | topics[b])


def test_topics_of_different_days_count_together(spark):
    rows = [{"repo_id": 1, "topics": ["nlp"]}, {"repo_id": 1, "topics": ["vision"]}, {"repo_id": 2, "topics": ["nlp", "vision", "audio"]}, {"repo_id": 3, "topics": ["ai"]}]
    assert sorted(map(tuple, related_repos(repo_records(spark, rows)).collect())) == [(1, 2, 1, 2, 2 / 3), (2, 1, 1, 2, 2 / 3)]


def _exact_scores(papers):
    weight = defaultdict(float)
    for team in papers:
        for a, b in combinations(team, 2):
            weight[a, b] += 1
            weight[b, a] += 1
    people = sorted(set().union(*papers))
    given = {a: sum(w for (x, _), w in weight.items() if x == a) for a in people}
    score = dict.fromkeys(people, 1 / len(people))
    for _ in range(300):
        idle = sum(score[a] for a in people if not given[a])
        new = {a: 0.15 / len(people) + 0.85 * idle / len(people) for a in people}
        for (a, b), w in weight.items():
            new[b] += 0.85 * score[a] * w / given[a]
        score = new
    return score, {a: sum(1 for x, _ in weight if x == a) for a in people}


def test_author_centrality(spark):
    draw, people = random.Random(2), [f"Author {i}" for i in range(60)]
    papers = [set(draw.sample(people[:50], draw.choice([1, 2, 2, 3, 30]))) | ({"Hub"} if i % 3 else set()) for i in range(40)] + [{"Alone"}]
    rows = [{"paper_id": f"p{i}", "authors": sorted(team) + [None]} for i, team in enumerate(papers)]
    rows += [rows[0], {**rows[1], "authors": rows[1]["authors"][::-1]}, {"paper_id": "none", "authors": None}, {"paper_id": None, "authors": ["Nobody"]}]
    score, coauthors = _exact_scores(papers)
    found = {r["author"]: r for r in author_centrality(paper_records(spark, rows)).collect()}
    assert set(found) == set(score) and sum(r["score"] for r in found.values()) == pytest.approx(1)
    for author, r in found.items():
        assert r["score"] == pytest.approx(score[author], rel=0.01)
        assert (r["paper_count"], r["coauthor_count"]) == (sum(author in team for team in papers), coauthors[author])


def test_centrality_without_papers(spark):
    assert author_centrality(paper_records(spark, [{"authors": []}])).count() == 0


def _exact_lineage(bases, downloads):
    children = defaultdict(set)
    for model, own in bases.items():
        for base in own - {model, ""}:
            children[base].add(model)
    out = []
    for base in list(children):
        steps, frontier = {base: 0}, [base]
        while frontier:
            frontier = [m for b in frontier for m in children.get(b, ()) if m not in steps and not steps.update({m: steps[b] + 1})]
        del steps[base]
        out.append((base, downloads.get(base), len(children[base]), len(steps), sum(downloads[m] for m in steps), max(steps.values())))
    return sorted(out)


def test_model_lineage(spark):
    bases = {f"chain{i}": {f"chain{i - 1}"} for i in range(1, 40)}
    bases |= {"top/left": {"top"}, "top/right": {"top"}, "bottom": {"top/left", "top/right"}}
    bases |= {"round1": {"round3"}, "round2": {"round1"}, "round3": {"round2"}, "beside": {"round2", "beside", ""}, "plain": set()}
    draw = random.Random(3)
    bases |= {f"n{i}": {f"n{draw.randrange(30)}" for _ in range(draw.randint(0, 2))} for i in range(30)}
    downloads = {m: 10 * i for i, m in enumerate(bases)}
    rows = [{"model_id": m, "downloads": str(downloads[m]), "tags": [*(f"base_model:{b}" for b in sorted(own)), "Base_Model:other", None]} for m, own in bases.items()]
    # An older day with other downloads and no tags changes nothing.
    rows += [{"model_id": "chain5", "downloads": "999999", "tags": None, "batch_date": "2026-06-01"}, {"model_id": None, "tags": ["base_model:top"]}, rows[0]]
    assert sorted(map(tuple, model_lineage(model_records(spark, rows)).collect())) == _exact_lineage(bases, downloads)


def test_centrality_steps_carry_numbers_instead_of_names(spark, monkeypatch):
    kept, settled = [], networks.settled
    monkeypatch.setattr(networks, "settled", lambda df: kept.append(dict(df.dtypes)) or settled(df))
    assert author_centrality(paper_records(spark, [{"authors": ["Ann", "Bo"]}])).count() == 2
    steps = [types for types in kept if "score" in types]
    assert steps and all("string" not in types.values() for types in steps)

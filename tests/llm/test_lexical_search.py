"""Ranked search against a plain-Python scorer of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import odd_documents, prose, table, vocabulary
from trendlake.llm import lexical_search
from trendlake.llm.lexical_search import best_documents, ranked_search

ITEMS = "item_id int, text string"


def _terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def _plain(docs, items, k=20):
    """Every document scored for every item."""
    bags = [(i, Counter(_terms(t))) for i, t in docs]
    filled = [(i, b, sum(b.values())) for i, b in bags if b]
    n_all, length = len(filled), sum(n for _, _, n in filled)
    df = Counter(t for _, b, _ in filled for t in b)
    out = []
    for item, text in items:
        scores = []
        for doc, bag, n in filled:
            m = 100 - 25 + (25 * n * n_all) // length
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1))) * ((1000000000 * bag[t]) // (1000 * bag[t] + 12 * m)) for t in _terms(text) if t in bag)
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, r, None if null else doc, -score) for r, (score, null, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_bytes", [4000, 1 << 25])
def test_equals_scoring_all_documents(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(lexical_search, "FIRST_BLOCK", 4)
    draw, words = random.Random(8), vocabulary(150)
    copies = prose(draw, words, 30)
    docs = [(i, copies if i % 9 == 0 else prose(draw, draw.choices(words, k=40), draw.randint(1, 200))) for i in range(600)]
    items = [(j, prose(draw, words, draw.randint(1, 40))) for j in range(25)] + [(25, copies), (26, "Ünï 7 " + copies.upper())]
    found = ranked_search(table(spark, docs).repartition(3), table(spark, items, ITEMS))
    assert sorted(map(tuple, found.collect()), key=str) == _plain(docs, items)


def test_reading_stops_early():
    class Watched(np.ndarray):
        furthest = 0

        def __getitem__(self, key):
            if isinstance(key, slice):
                Watched.furthest = max(Watched.furthest, key.stop)
            return super().__getitem__(key)

    docs = np.arange(100_000)
    impacts = np.sort(np.random.default_rng(1).zipf(1.5, 100_000).clip(1, 10**6))[::-1]
    best, score = best_documents([(docs.view(Watched), impacts)], len(docs), 5)
    assert set(best) >= set(range(5)) and score.min() == impacts[4]
    assert Watched.furthest < 2000


def test_odd_rows(spark):
    docs = odd_documents(spark)
    items = [(1, "odd text bytes"), (1, "odd text bytes"), (1, "one"), (None, "WORD here"), (3, None), (4, ""), (5, "zzzzzzzzzz"), (6, "a text without an id")]
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    found = ranked_search(docs, table(spark, items, ITEMS).selectExpr("*", "item_id as rank", "text as doc_id"))
    assert sorted(map(tuple, found.collect()), key=str) == _plain(rows, dict.fromkeys(items))
    assert ranked_search(docs.limit(0), table(spark, items, ITEMS)).count() == 0
    assert ranked_search(docs, table(spark, [], ITEMS)).count() == 0


def test_more_items_than_one_pass_takes(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 2)
    docs, items = [(i, f"w{i} shared") for i in range(9)], [(j, f"w{j} shared") for j in range(5)]
    assert sorted(map(tuple, ranked_search(table(spark, docs), table(spark, items, ITEMS)).collect()), key=str) == _plain(docs, items)

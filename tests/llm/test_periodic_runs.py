"""Runs against a search that compares every word with the words a period before it."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tests.llm.corpus import odd_documents, prose, table, vocabulary
from trendlake.llm.periodic_runs import find_runs, periodic_runs, run_summary


def _plain(text, shortest=24, periods=3):
    """Every stretch with equal elements ``q`` apart, unless it has a smaller period."""
    found = {}
    for q in range(1, len(text) // periods + 1):
        start = 0
        for i in range(q, len(text) + 1):
            if i == len(text) or text[i] != text[i - q]:
                if i - start >= max(shortest, periods * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    # A stretch of period q also has the periods 2q, 3q, ...; the smallest comes first.
    return sorted((s, n, q) for (s, n), q in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_small_alphabets(letters):
    draw = random.Random(letters)
    for shortest, periods in ((2, 2), (6, 3), (24, 3)):
        for _ in range(400):
            text = draw.choices(range(letters), k=draw.randint(0, 60))
            for _ in range(draw.randint(0, 3)):
                at = draw.randrange(len(text) + 1)
                text[at:at] = text[at : at + draw.randint(1, 12)] * draw.randint(1, 9)
            assert find_runs(text, shortest, periods) == _plain(text, shortest, periods), text


def _texts():
    draw, words = random.Random(4), vocabulary(60)
    for _ in range(150):
        text = prose(draw, words, draw.randint(0, 300)).split(" ")
        for _ in range(draw.randint(0, 4)):
            at = draw.randrange(len(text) + 1)
            text[at:at] = text[at : at + draw.randint(1, 40)] * draw.randint(1, 12)
        yield " \n".join(text)
    line = prose(draw, words, 30)
    yield f"{line} {prose(draw, words, 50)} {line} {prose(draw, words, 50)} {line}"
    yield "word " * 20_000


def _summary(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = _plain(words) if len(words) < 5000 else [(0, len(words), 1)] if len(set(words)) == 1 else []
    best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
    drop = {i for s, n, q in runs for i in range(s + q, s + n)}
    digests = ["".join(f"{s},{n},{q}\n" for s, n, q in runs), " ".join(w for i, w in enumerate(words) if i not in drop)]
    return (len(runs), *best, best[1] and 1000 * best[1] // best[2], *(hashlib.sha256(d.encode()).hexdigest() for d in digests))


def test_whole_texts(spark):
    texts = list(_texts())
    found = {r[0]: tuple(r)[1:] for r in run_summary(table(spark, list(enumerate(texts)))).collect()}
    assert [found[i] for i in range(len(texts))] == [_summary(t) for t in texts]
    assert sum(f[0] for f in found.values()) > 100


def test_odd_rows(spark):
    docs = odd_documents(spark)
    want = sorted((r["doc_id"] or -1, *_summary(r["text"])) for r in docs.collect())
    found = [tuple(r) for r in run_summary(docs).collect()]
    assert sorted(((r[0] or -1, *r[1:]) for r in found), key=str) == sorted(want, key=str)
    assert periodic_runs(docs.limit(0)).count() == 0

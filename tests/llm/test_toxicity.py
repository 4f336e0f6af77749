"""Toxic passages; the insults are made-up words."""

from __future__ import annotations

import random

from tests.llm.corpus import prose, table, vocabulary
from trendlake.llm.toxicity import fit_toxicity, maximal_segments, toxicity

INSULTS = ["zorgle", "quibnat", "frumpox"]


def _plain_segments(scores: list[float]) -> list[tuple[int, int]]:
    """The best segment, then the same to its left and right."""

    def split(low: int, high: int) -> list[tuple[int, int]]:
        best = max(((sum(scores[b:e]), b - e, b, e) for b in range(low, high) for e in range(b + 1, high + 1)), default=(0,))
        return [] if best[0] <= 1e-9 else [*split(low, best[2]), (best[2], best[3]), *split(best[3], high)]

    return split(0, len(scores))


def test_segments_equal_repeated_search_for_the_best():
    draw = random.Random(8)
    for _ in range(200):
        scores = [draw.uniform(0.1, 3) if draw.random() < 0.35 else -0.7 for _ in range(draw.randint(1, 24))]
        at = [i for i, s in enumerate(scores) if s > 0]
        found = maximal_segments(at, [scores[i] for i in at], 0.7)
        assert [(b, e) for b, e, _ in found] == _plain_segments(scores)
        assert all(abs(total - sum(scores[b:e])) < 1e-9 for b, e, total in found)


def _corpus(spark):
    draw, words = random.Random(6), vocabulary(1500)
    rows, labels = [], []
    copied = prose(draw, words, 80)
    for i in range(1200):
        text = copied if i % 10 == 3 else prose(draw, words, draw.randint(40, 200))
        toxic = i % 10 == 0 or i % 10 == 3 and i % 100 < 60
        if i % 10 == 0:
            parts = text.split(" ")
            for k in range(5, 25, 4):
                parts[k] = draw.choice(INSULTS) + draw.choice(["", "", "ed", "ing"])
            text = " ".join(parts)
        if i % 10 != 3 or i < 300:
            rows.append((i, text))
            labels.append((i, int(toxic)))
    return table(spark, rows), table(spark, labels, "doc_id long, toxic int")


def test_held_out_documents_and_copies(spark):
    docs, labels = _corpus(spark)
    found = toxicity(docs, labels).where("doc_id % 10 <> 3").join(labels, "doc_id").toPandas()
    held = found[found.held_out]
    assert held.toxic.sum() > 15 and (held.predicted == held.toxic).all()
    passages = held[held.toxic == 1].passages
    assert passages.map(len).ge(1).all() and passages.map(lambda p: p[0]["first_word"]).between(3, 8).all()


def test_chance_of_evidence_comes_from_the_words_of_harmless_texts(spark):
    draw, words = random.Random(9), vocabulary(1500)
    harmless = [" ".join(draw.choices(words, k=400)) for _ in range(200)]
    toxic = [" ".join([*draw.choices(words, k=40), *INSULTS]) for _ in range(40)]
    harmless[0] += " zorgle zorgle zorgle"
    model = fit_toxicity(table(spark, [*((t, 0) for t in harmless), *((t, 1) for t in toxic)], "text string, label int"))
    insults = len(INSULTS) + sum(len(range(4, min(len(w), 9))) for w in INSULTS)
    zorgles = 3 * (1 + len(range(4, len("zorgle"))))
    assert len(model.words) == insults and abs(model.rate - (0.5 * insults + zorgles) / (200 * 400 + 3)) < 1e-9

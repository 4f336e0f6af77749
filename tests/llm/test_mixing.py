"""Targets of a source mix, and the documents that it takes."""

from __future__ import annotations

import random

from tests.llm.corpus import prose, table, vocabulary
from trendlake.llm.mixing import MOST_COPIES, SHARE, WEIGHTS, mix_plan, mixed


def _targets(sizes: list[float]) -> list[float]:
    """The excess of full sources is dealt to the others, again and again."""
    weights = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))]
    full: set[int] = set()
    while True:
        left = SHARE * sum(sizes) - sum(MOST_COPIES * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        out = [MOST_COPIES * s if i in full else left * weights[i] / weight for i, s in enumerate(sizes)]
        above = {i for i, s in enumerate(sizes) if out[i] > MOST_COPIES * s + 1e-9} - full
        if not above:
            return out
        full |= above


def _corpus(spark):
    draw, words = random.Random(4), vocabulary(300)
    names = ["b", "a", "Z", "é", None, "c"]
    rows = [(i, prose(draw, words, draw.randint(1, 90)), draw.choices(names, [9, 1, 4, 2, 3, 6])[0]) for i in range(2500)]
    return rows, table(spark, rows, "doc_id long, text string, source string")


def test_targets_and_taken_words(spark):
    rows, docs = _corpus(spark)
    plan = mix_plan(docs).toPandas()
    names = [*sorted({s for _, _, s in rows if s is not None}), None]
    sizes = [float(sum(len(t.split()) for _, t, s in rows if s == name)) for name in names]
    for name, size, target in zip(names, sizes, _targets(sizes)):
        own = plan[plan.source.isna() if name is None else plan.source == name]
        assert own.source_size.eq(size).all() and (own.target - target).abs().max() < 1e-6 * target
        assert abs(own.taken.sum() - target) <= own["size"].max()
    assert (plan.taken <= 2 * plan["size"]).all() and len(plan) == len(rows)


def test_reruns_agree_whatever_the_partitions(spark):
    _, docs = _corpus(spark)
    assert mix_plan(docs).exceptAll(mix_plan(docs.repartition(13))).isEmpty()


def test_documents_appear_as_often_as_planned(spark):
    _, docs = _corpus(spark)
    out = mixed(docs)
    assert out.columns == docs.columns
    assert out.count() == mix_plan(docs).groupBy().sum("copies").first()[0]

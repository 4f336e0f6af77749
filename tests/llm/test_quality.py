"""Learned quality: rules and scores on documents that were not learned from."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.corpus import prose, table, vocabulary
from trendlake.llm.quality_classifier import isotonic, quality_scores
from trendlake.llm.quality_rules import learn_rules, quality_rules
from trendlake.llm.training import held_out


def _corpus(spark):
    """Good prose, and bad texts full of symbols or with few different words."""
    draw, words = random.Random(2), vocabulary(2000)
    rows, labels = [], []
    for i in range(900):
        bad = i % 4 == 0
        text = prose(draw, words if not bad or i % 8 else words[:12], draw.randint(30, 200))
        rows.append((i, text.replace(" ", " #$ ") if bad and i % 8 else text))
        labels.append((i, int(not bad)))
    return table(spark, rows), table(spark, labels, "doc_id long, quality int")


def test_scores_of_held_out_documents(spark):
    docs, labels = _corpus(spark)
    held = quality_scores(docs, labels).where("held_out").join(labels, "doc_id").toPandas()
    assert len(held) > 100 and ((held.score >= 0) & (held.score <= 1)).all()
    assert (held.predicted == held.quality).mean() > 0.97


def test_rules_on_held_out_documents(spark):
    docs, labels = _corpus(spark)
    held = quality_rules(docs, labels).where(held_out()).join(labels, "doc_id").toPandas()
    assert (held.kept == (held.quality == 1)).mean() > 0.95
    assert held[~held.kept & ~held.base_failed].rule_text.str.contains("symbols_per_word|distinct_word_share|mean_word_chars|marks_per_word").all()


def test_no_label_of_a_held_out_document_is_used(spark):
    docs, labels = _corpus(spark)
    turned = labels.selectExpr("doc_id", "case when crc32(cast(doc_id as string)) % 5 = 0 then 1 - quality else quality end as quality")
    for operator in (quality_scores, quality_rules):
        assert operator(docs, labels).exceptAll(operator(docs, turned)).isEmpty()


def test_rule_list_covers_one_kind_after_the_other():
    draw = np.random.default_rng(1)
    table = {"a": draw.random(3000), "b": draw.random(3000)}
    bad = (table["a"] > 0.8) | (table["b"] <= 0.1)
    rules = learn_rules(table, bad)
    assert {(r[0].feature, r[0].above) for r in rules[:2]} == {("a", True), ("b", False)}
    assert learn_rules(table, np.zeros(3000, bool)) == []


def test_isotonic_steps():
    draw = np.random.default_rng(4)
    x = draw.integers(0, 40, 500).astype(float)
    y = (draw.random(500) < x / 40).astype(float)
    values, heights = isotonic(x, y)
    assert (np.diff(values) >= 0).all() and (np.diff(heights) >= 0).all()
    # The plain formula: the height at x is the largest, over starts, of the least mean up to any end.
    levels = np.unique(x)
    sums, rows = (np.array([f(y[x == v]) for v in levels]) for f in (np.sum, len))
    for i, v in enumerate(levels):
        best = max(min(sums[a : b + 1].sum() / rows[a : b + 1].sum() for b in range(i, len(levels))) for a in range(i + 1))
        assert abs(np.interp(v, values, heights) - best) < 0.15

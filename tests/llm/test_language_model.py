"""Scores of the bigram model against plain counts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np

from tests.llm.corpus import table, vocabulary
from trendlake.llm.language_model import PRIOR, FrequencyFilter, model_scores


def test_counts_come_back_within_a_level():
    draw = np.random.default_rng(1)
    keys, counts = draw.integers(1, 2**62, 20_000).astype(np.uint64), np.ceil(draw.pareto(0.8, 20_000) * 3 + 2)
    held = FrequencyFilter.of(keys, counts, 2.0)
    found = held.counts(keys)
    assert (found * held.base >= counts * 0.999).all() and (found <= counts * 1.001).mean() > 0.99
    absent = draw.integers(1, 2**62, 20_000).astype(np.uint64)
    assert (held.counts(absent) > 0).mean() < 0.01


def test_base_scores_are_exact_and_pairs_help(spark):
    draw, words = random.Random(2), vocabulary(400)
    follows = {w: draw.choices(words, k=3) for w in words}
    texts = [""]
    for _ in range(800):
        out = [draw.choice(words)]
        for _ in range(draw.randint(5, 120)):
            out.append(draw.choice(follows[out[-1]]))
        texts.append(" ".join(w.upper() if draw.random() < 0.1 else w for w in out))
    found = {r["doc_id"]: r for r in model_scores(table(spark, list(enumerate(texts)))).collect()}
    tokens = [[*t.lower().split(), "\n"] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(w for t, out in zip(tokens, held) if not out for w in t)
    total, kinds = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert abs(found[i]["base_score"] - base) < 1e-6 * max(1, -base)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"], found[i]["held_out"]) == (len(own), sum(counts[w] > 0 for w in own), total, held[i])
    pairs = Counter(p for t, out in zip(tokens, held) if not out for p in zip(["\n", *t], t))
    excess = []
    for i, own in enumerate(tokens):
        score = 0
        for a, b in zip(["\n", *own], own):
            level = math.floor(math.log(pairs[a, b], 1.5) + 1e-9) if pairs[a, b] else None
            known = 0 if level is None else math.ceil(1.5**level)
            score += math.log10((known + PRIOR * (counts[b] + 0.1) / (total + 0.1 * (kinds + 1))) / (counts[a] + PRIOR))
        excess.append(found[i]["score"] - score)
    # The filter never loses a count, and few pairs come back a level too high.
    assert min(excess) > -1e-6 and sum(excess) < 0.01 * -sum(r["score"] for r in found.values())
    assert sum(e < 1e-6 for e in excess) > 0.5 * len(excess)
    out = [found[i] for i in range(len(texts)) if held[i]]
    assert sum(r["score"] for r in out) > 0.6 * sum(r["base_score"] for r in out)

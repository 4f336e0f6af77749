"""Counts over whole texts against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.corpus import prose, table, vocabulary
from trendlake.llm.text_stats import text_stats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text: str) -> dict[str, int]:
    words, seen, repeated_lines = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered.update(range(i, i + 8))
    return {
        "n_chars": len(text), "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_dup_lines": repeated_lines, "n_repeat_words": len(covered), "n_distinct_words": len(set(words)),
    }


def test_counts_equal_plain_python(spark):
    draw, words = random.Random(5), [*vocabulary(60), "é", "日本", "#$%", "a b", " "]
    texts = ["", "\n\n", " a ", "a\nb\na\n\na", "x" * 9000, "a b c d e f g h " * 3, *[prose(draw, words, draw.randint(1, 400)) for _ in range(60)]]
    texts += [t + "\n" + t for t in texts[:20]] + [prose(draw, words, 250_000)]
    found = {r["doc_id"]: r for r in text_stats(table(spark, list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        want = plain(text)
        assert {k: found[i][k] for k in want} == want, i

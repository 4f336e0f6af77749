"""Small made-up corpora for the tests. All texts are invented."""

from __future__ import annotations

import random

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def vocabulary(n: int, seed: int = 1) -> list[str]:
    draw = random.Random(seed)
    return sorted({"".join(draw.choices(LETTERS, k=draw.randint(3, 8))) for _ in range(n)})


def prose(draw: random.Random, words: list[str], n: int) -> str:
    """Sentences of random words, some of them on lines of their own."""
    out = draw.choices(words, k=n)
    for i in range(7, n, 9):
        out[i] += draw.choice([".", ",", ".\n"])
    return " ".join(out)


def table(spark, rows, columns="doc_id long, text string"):
    return spark.createDataFrame(rows, columns)


#: Columns that operators might use under the same names themselves.
CLASHING = ("label", "score", "class", "node", "band", "size", "part", "_id", "_order", "window", "held_out", "copies", "tokens")


def odd_documents(spark):
    """Nulls in every column, empty, blank, short and very long texts, and repeated rows."""
    draw, words = random.Random(3), vocabulary(500)
    texts = [None, "", " \n\t ", "one", "one", "Ünïcode ✓ text here", prose(draw, words, 60_000), "word " * 3000, "\x00\x01 odd bytes", *[prose(draw, words, 40) for _ in range(12)]]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, i) for i, t in enumerate(texts)]
    rows += [(None, "a text without an id", None, None, None), (None, None, None, None, None), rows[10], rows[10]]
    docs = table(spark, rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.selectExpr("*", *[f"n_chars as `{c}`" for c in CLASHING])

"""Classes of near duplicates against the comparison of all pairs."""

from __future__ import annotations

import random

from tests.llm.corpus import prose, table, vocabulary
from trendlake.llm import near_duplicates as near_duplicates_module
from trendlake.llm.components import components
from trendlake.llm.near_duplicates import near_duplicates


def _roots(nodes, links) -> dict:
    above = {n: n for n in nodes}

    def root(x):
        while above[x] != x:
            x = above[x]
        return x

    for a, b in links:
        above[root(a)] = root(b)
    return {n: root(n) for n in nodes}


def _same_parts(a: dict, b: dict) -> bool:
    return len(set(a.values())) == len(set(b.values())) == len({(a[k], b[k]) for k in a})


def test_components_of_chains_stars_and_random_links(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 180)] + [(draw.randint(200, 400), draw.randint(200, 400)) for _ in range(150)]
    links = [(a, b) for a, b in links if a != b]
    found = {r["node"]: r["component"] for r in components(table(spark, links, "a long, b long")).collect()}
    assert _same_parts(found, _roots({n for pair in links for n in pair}, links))


def test_components_of_links_in_many_partitions(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(0, 200)] + [(1000, i) for i in range(1001, 1200)] + [(draw.randint(2000, 2400), draw.randint(2000, 2400)) for _ in range(300)]
    links += [(5000, 5000), (3, 3)]
    held = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")  # a partition per file
    try:
        found = {r["node"]: r["component"] for r in components(table(spark, links, "a long, b long").repartition(40)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", held)
    links = [(a, b) for a, b in links if a != b]
    assert _same_parts(found, _roots({n for pair in links for n in pair}, links))


def _shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_all_similar_pairs_share_a_class(spark):
    draw, words = random.Random(9), vocabulary(3000)
    texts = []
    for _ in range(60):
        text = prose(draw, words, draw.randint(30, 300))
        texts.append(text)
        for _ in range(draw.choice([0, 1, 1, 3, 12])):
            parts = text.split(" ")
            for _ in range(draw.choice([0, 1, 2, 5, len(parts) // 8])):
                parts[draw.randrange(len(parts))] = draw.choice(words)
            texts.append(" ".join(parts))
    docs = table(spark, list(enumerate(texts)))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(docs).collect()}
    sets = [_shingles(t) for t in texts]
    likeness = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in range(len(texts)) for b in range(a)}
    sure = [p for p, s in likeness.items() if s >= 0.82]
    assert len(sure) > 100 and all(found[a] == found[b] for a, b in sure)
    # Weights shift the similarity a little, so a class is held together by pairs of 0.78 or more.
    loose = _roots(range(len(texts)), [p for p, s in likeness.items() if s >= 0.78])
    assert all(loose[i] == loose[c] for i, c in found.items())
    kept = near_duplicates(docs).where("kept").count()
    assert kept == len(set(found.values()))


def test_pairs_among_many_texts_with_a_common_passage(spark):
    draw, words = random.Random(12), vocabulary(4000)
    passage = prose(draw, words, 100)
    texts = [f"{passage} {prose(draw, words, 60)}" for _ in range(1500)]
    planted = draw.sample(range(1500), 200)
    for i in planted:
        parts = texts[i].split(" ")
        parts[draw.randrange(105, 155)] = draw.choice(words)
        parts[draw.randrange(105, 155)] = draw.choice(words)
        texts.append(" ".join(parts))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(table(spark, list(enumerate(texts)))).collect()}
    sets = [_shingles(t) for t in texts]
    pairs = [(i, 1500 + k) for k, i in enumerate(planted)]
    alike = [len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs]
    # A few pairs lie near the limit, where weights decide; and one in 1,600 may agree in no band.
    sure = [p for p, s in zip(pairs, alike, strict=True) if s >= 0.83]
    assert len(sure) > 150 and sum(found[a] != found[b] for a, b in sure) <= 1
    assert len(set(found.values())) >= 1500


def test_documents_without_ids(spark):
    text = "these ten words make up one small text for testing"
    rows = [(None, text), (None, text + " "), (None, "something else that is not like the other text"), (4, text + "\n"), (4, "a third text with the same id")]
    found = sorted((r["class_id"] or 0, r["kept"]) for r in near_duplicates(table(spark, rows)).collect())
    assert found == [(0, True), (4, False), (4, False), (4, True), (4, True)]


def test_near_copies_below_the_limit_are_not_all_compared(spark, monkeypatch):
    draw, words = random.Random(5), vocabulary(5000)
    base, texts = prose(draw, words, 60).split(" "), []
    for i in range(400):
        texts.append(" ".join(base[: 5 + i % 50] + [f"changed{i}"] + base[6 + i % 50 :]))
    texts += [f"{text} end" for text in texts[::10]]
    compared, similar = [], near_duplicates_module._similar

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    monkeypatch.setattr(near_duplicates_module, "_similar", counted)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(table(spark, list(enumerate(texts)))).collect()}
    assert all(found[400 + k] == found[10 * k] for k in range(40)) and len(set(found.values())) == 400
    assert sum(compared) < 40 * len(texts)  # all pairs are 220 for each text

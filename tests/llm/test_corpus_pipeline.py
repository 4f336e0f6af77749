"""The whole pipeline over small made-up tables."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tests.llm.corpus import prose, table, vocabulary


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_each_stage_takes_effect(spark, scratch_dir):
    draw, words = random.Random(5), vocabulary(2000)
    texts = [prose(draw, words, draw.randint(40, 150)) for _ in range(400)]
    item = prose(draw, words, 25)
    texts[31], texts[21] = texts[11], f"{texts[21]} {item}"
    bad = {i for i in range(0, 400, 5)}
    rows = [(i, t.replace(" ", " #$ ") if i in bad else t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    table(spark, rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    table(spark, [(i, int(i not in bad), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    table(spark, [("q", item)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = set(range(400))
    for (_, stage), gone in zip(corpus_pipeline.STAGES[:3], (bad, {31}, {21})):
        docs = stage(spark, docs, scratch_dir).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept -= gone
        assert {r[0] for r in docs.select("doc_id").collect()} == kept
    shards = corpus_pipeline.run(spark, scratch_dir)
    assert {r[0] for r in shards.select("doc_id").collect()} <= kept and shards.count() > len(kept)


def test_documents_without_an_id_or_with_the_same_one(spark, scratch_dir):
    draw, words = random.Random(6), vocabulary(2000)
    item = prose(draw, words, 25)
    texts = [prose(draw, words, draw.randint(40, 150)) for _ in range(120)]
    bad, leaks, repeats = {5, 65}, {7, 67}, {9: 8, 69: 68}
    for i in bad:
        texts[i] = texts[i].replace(" ", " #$ ")
    for i in leaks:
        texts[i] += f" {item}"
    for i, of in repeats.items():
        texts[i] = texts[of]
    # The first 60 have no id, the next 10 share one, and the others teach what is bad.
    ids = [None if i < 60 else 1000 if i < 70 else i for i in range(120)]
    taught = [(i, prose(draw, words, 80).replace(" ", " #$ ")) for i in range(200, 250)]
    docs = table(spark, [*zip(ids, texts), *taught])
    table(spark, [(i, int(i < 200), 0) for i in [*range(70, 120), *range(200, 250)]], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    table(spark, [("q", item)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    left = [t for i, t in enumerate(texts) if i not in bad]
    for stage, gone in ((corpus_pipeline.keep_good, []), (corpus_pipeline.keep_one_of_each, [texts[i] for i in repeats]), (corpus_pipeline.drop_leaks, [texts[i] for i in leaks])):
        docs = stage(spark, docs, scratch_dir).cache()
        for text in gone:
            left.remove(text)
        assert sorted(r["text"] for r in docs.collect()) == sorted(left)

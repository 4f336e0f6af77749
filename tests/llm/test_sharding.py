"""Balanced shards that keep equal texts together."""

from __future__ import annotations

import random
import zlib

from tests.llm.corpus import prose, table, vocabulary
from trendlake.llm.sharding import shard_documents


def test_shards_are_balanced_gapless_and_keep_groups(spark):
    draw, words = random.Random(7), vocabulary(300)
    texts = [prose(draw, words, draw.randint(5, 120)) for _ in range(3000)] + [prose(draw, words, 60)] * 60
    found = shard_documents(table(spark, list(enumerate(texts)))).toPandas().sort_values("doc_id")
    assert found["size"].tolist() == [len(t.encode()) + 1 for t in texts]
    assert found.text_crc32.tolist() == [zlib.crc32(t.encode()) for t in texts]
    assert found.assign(text=texts).groupby("text").shard.nunique().max() == 1
    for _, own in found.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() <= 1.03 * sizes.min()


def test_a_group_larger_than_a_shard_is_cut(spark):
    rows = [(i, "the same text again" if i % 3 == 0 else f"text number {i} of many") for i in range(3000)]
    sizes = shard_documents(table(spark, rows)).groupBy("shard").count().toPandas()["count"]
    assert len(sizes) == 16 and sizes.max() <= 1.3 * sizes.min()

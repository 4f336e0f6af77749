"""Shards of near equal bytes, tokens and rows that keep equal texts together.

Vector bin packing: each group of texts has three sizes, and it goes to the shard where the dot
product of these sizes with the room left is highest, large groups first. Small groups are packed
in bundles, whose number depends on the shards and not on the data, so the packing itself is a short
computation however large the corpus is. Only a group too large for a whole shard is cut in slices.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.mixing import WORD
from trendlake.llm.scratch import written

SHARDS = 16
BUNDLES_PER_SHARD = 256
#: Importance of equal bytes, tokens and rows.
IMPORTANCE = (4.0, 1.0, 1.0)
#: Rows that are numbered in one task, on average.
ROWS_PER_CHUNK = 20_000


def pack(sizes: np.ndarray, shards: int, importance=IMPORTANCE) -> np.ndarray:
    """Shard of each item; ``sizes`` has a row per item and a column per dimension."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1e-12) * shards * np.sqrt(importance)
    room = np.tile(np.sqrt(importance), (shards, 1))
    out = np.zeros(len(sizes), int)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        out[i] = int(np.argmax(room @ share[i]))
        room[out[i]] -= share[i]
    return out


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Puts every document into a shard and numbers the documents of each shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and one separator), ``tokens`` (words and one end),
    ``text_crc32``, ``law`` (``bytes``: shards have near equal sizes), ``shard``, ``slot`` (from 0,
    without gaps) and ``grown_shard`` (null: adding a shard deals all documents anew). Equal texts
    share a shard unless they make up more than a shard's share of the corpus. A null text counts
    as empty. Reruns agree.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(
        docs.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), (F.regexp_count(text, F.lit(WORD)) + 1).cast("long").alias("tokens"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_text"), F.xxhash64("doc_id", text).alias("_order"),
        ),
        "shard-rows",
    )
    bundles = shards * BUNDLES_PER_SHARD
    total = rows.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    share = F.greatest(*[F.sum(c) / float(max(t or 0, 1)) for c, t in zip(("size", "tokens"), total)], F.count("*") / float(max(total[2], 1)))
    # Shares sum up to at most 3, so there are at most 3 * bundles large groups.
    groups = rows.groupBy("_text").agg(share.alias("_share")).where(F.col("_share") * bundles > 1)
    large = groups.select("_text", F.ceil(F.col("_share") * shards).alias("_slices"))
    dealt = rows.join(F.broadcast(large), "_text", "left").withColumn(
        "_bundle",
        F.when(F.col("_slices").isNull(), F.pmod("_text", F.lit(bundles))).otherwise(
            bundles + F.pmod(F.xxhash64("_text", F.pmod("_order", "_slices")), F.lit(1 << 40))
        ),
    ).drop("_slices")
    sums = dealt.groupBy("_bundle").agg(F.sum("size"), F.sum("tokens"), F.count("*").cast("long")).orderBy("_bundle").toPandas()
    placed = sums[["_bundle"]].assign(shard=pack(sums.iloc[:, 1:].to_numpy(float), shards).astype("int32"))
    spark = docs.sparkSession
    plan = spark.createDataFrame(list(placed.itertuples(index=False, name=None)), "_bundle long, shard int")
    chunks = max(1, math.ceil(total[2] / shards / ROWS_PER_CHUNK))
    sharded = dealt.join(F.broadcast(plan), "_bundle").withColumn("_chunk", F.pmod("_order", F.lit(chunks)))
    before = Window.partitionBy("shard").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sharded.groupBy("shard", "_chunk").agg(F.count("*").alias("_n")).select("shard", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_chunk").orderBy("_order", "doc_id")
    return (
        sharded.withColumn("_place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "_chunk"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("_start") + F.col("_place")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "tokens",
        )
    )

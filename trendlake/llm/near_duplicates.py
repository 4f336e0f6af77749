"""Near duplicates by weighted Jaccard similarity of five-word shingles.

A shingle weighs the logarithm of its count in the text, plus one, times an inverse document frequency,
so that passages shared by much of the corpus say less. Improved consistent weighted sampling draws shingles so that two
texts draw the same one with a probability equal to their similarity; texts that agree in a whole
band of draws are compared in full. Within a band's group all texts are compared with one of them,
never all with each other. Where that leaves a group unconnected, it is often because its texts
share a common passage and little else. The texts of such groups meet again through their rarest differences
from that one text: so many that similar texts always share one, and that what all of the group have in
common is not among them. Equal texts are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.components import components
from trendlake.llm.scratch import written
from trendlake.llm.words import Texts, mix, row_of, running, slices, windows

SHINGLE = 5
SIMILAR = 0.8
#: Draws that must all agree, and how many such sets there are: 0.8 is missed in 1 of 1,600 cases.
BAND_SIZE, BANDS = 4, 14

#: Texts with a rare difference with which the others that have it are compared first; then this many times more.
CENTERS = 8

#: Counters of the document frequency sketch, and the parts in which they are summed.
COUNTERS, COUNTER_PARTS = 1 << 18, 16
#: Shingles in up to this share of the documents have full weight; it falls to LEAST_WEIGHT at all.
RARE, LEAST_WEIGHT = 0.01, 0.75

_TABLE = 1 << 16
_draw = np.random.Generator(np.random.PCG64(5))
_LOG_C = np.log(_draw.gamma(2.0, 1.0, _TABLE)).astype(np.float32)
_R = _draw.gamma(2.0, 1.0, _TABLE).astype(np.float32)
_BETA = _draw.uniform(0.0, 1.0, _TABLE).astype(np.float32)
_UNIT = _R * (1 - _BETA)  # the whole term for weight 1
_SEEDS = np.random.PCG64(6).random_raw(BAND_SIZE * BANDS) | np.uint64(1)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of each text: hash, count, and the number before each row.

    A text of one to four words is a single shingle; an empty text has none.
    """
    hashes, before = texts.words()
    found, at = windows(hashes, before, SHINGLE)
    row = row_of(before)[at]
    short = np.flatnonzero((np.diff(before) > 0) & (np.diff(before) < SHINGLE))
    if len(short):
        sums = running(mix(hashes + np.arange(len(hashes), dtype=np.uint64) - np.repeat(before[:-1], np.diff(before)).astype(np.uint64)), np.uint64)
        found = np.concatenate([found, mix(sums[before[short + 1]] - sums[before[short]])])
        row = np.concatenate([row, short])
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    return found[first], np.diff(np.append(first, len(found))), np.searchsorted(row[first], np.arange(len(texts) + 1))


def _document_frequency(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Hashed counts of documents per shingle over the whole corpus, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(COUNTERS, np.uint32), 0
        for batch in batches:
            rows += batch.num_rows
            for part in slices(batch.column(0)):
                total += np.bincount(shingles(part)[0] % np.uint64(COUNTERS), minlength=COUNTERS).astype(np.uint32)
        if rows:
            yield _packed_counts(range(COUNTER_PARTS), total.reshape(COUNTER_PARTS, -1), rows)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        rows: dict[int, int] = {}
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            for part, counts, n in zip(*(c.to_pylist() for c in batch.columns)):
                total[part] = total.get(part, 0) + np.frombuffer(press.decompress(counts), np.int64)
                rows[part] = rows.get(part, 0) + n
        for part, counts in total.items():
            yield _packed_counts([part], [counts], rows[part])

    schema = "part int, counts binary, n_docs long"
    sums = docs.select("text").mapInArrow(count, schema).repartition(COUNTER_PARTS, "part").mapInArrow(add, schema).collect()
    total, press = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS)), zstandard.ZstdDecompressor()
    for s in sums:  # fixed size, whatever the corpus
        total[s["part"]] = np.frombuffer(press.decompress(s["counts"]), np.int64)
    return total.ravel(), max([1, *(s["n_docs"] for s in sums)])


def _packed_counts(parts, counts, rows: int) -> pa.RecordBatch:
    press = zstandard.ZstdCompressor(level=1)
    images = [press.compress(np.asarray(c, np.int64).tobytes()) for c in counts]
    return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array(images, pa.binary()), pa.array([rows] * len(images))], ["part", "counts", "n_docs"])


def inverse_frequency(counts: np.ndarray, n_docs: int) -> np.ndarray:
    """Weight of each counter: 1 for rare shingles, falling with the logarithm of the frequency.

    The mean counter is what other shingles add to each, so it is taken off first.
    """
    share = np.clip((counts - counts.mean()) / n_docs, RARE, 1.0)
    return (LEAST_WEIGHT + (1 - LEAST_WEIGHT) * np.log(share) / np.log(RARE)).astype(np.float32)


def above_noise(counts: np.ndarray) -> np.ndarray:
    """By how much each counter exceeds what rare shingles add to all of them."""
    return np.maximum(counts - 2 * counts.mean(), 0)


def weighted(texts: Texts, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found, count, before = shingles(texts)
    return found, (1 + np.log(count)) * idf[found % np.uint64(COUNTERS)], before


def draws(found: np.ndarray, weights: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Consistent weighted samples: a row per text, zeros for texts without shingles.

    A sample is the lowest ``a`` over the shingles of a text, with ``ln a = ln c - r * (t - b + 1)``
    and ``t = floor(ln w / r + b)``; c, r and b are random numbers that a shingle always gets again.
    """
    out = np.zeros((len(before) - 1, len(_SEEDS)), np.float32)
    filled = np.flatnonzero(np.diff(before))
    if not len(filled):
        return out
    special = np.flatnonzero(weights != 1)
    log_w = np.log(weights[special])
    for k, seed in enumerate(_SEEDS):
        x = (found ^ (seed >> np.uint64(1))) * seed
        low, high = (x >> np.uint64(48)).astype(np.int64), (x >> np.uint64(32) & np.uint64(0xFFFF)).astype(np.int64)
        a = _LOG_C[low] - _UNIT[high]
        r, b = _R[high[special]], _BETA[high[special]]
        a[special] = _LOG_C[low[special]] - r * (np.floor(log_w / r + b) - b + 1)
        out[filled, k] = np.minimum.reduceat(a, before[filled])
    return out


def _signatures(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc_id``, ``node`` (hash of the text) and the bands of every document; none for empty texts."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(2)):
                found, weights, before = weighted(part, idf)
                own = draws(found, weights, before).view(np.uint32).astype(np.uint64).reshape(len(part), BANDS, BAND_SIZE)
                key = np.full((len(part), BANDS), np.arange(BANDS), np.uint64)
                for k in range(BAND_SIZE):
                    key = mix(key + own[:, :, k])
                empty = np.diff(before) == 0
                offsets = running(np.where(empty, 0, BANDS)).astype(np.int32)
                bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(key[~empty].ravel().view(np.int64)))
                ids = batch.slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays([ids.column(0), ids.column(1), bands], ["doc_id", "node", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", node().alias("node"), "text").mapInArrow(sign, f"doc_id {kind}, node long, bands array<long>")


def node() -> F.Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _similar(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts have at least this weighted Jaccard similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 128):
                own = batch.slice(k, 128)
                keys, weights, rows = [], [], []
                for column in (2, 3):
                    for part in slices(own.column(column)):
                        found, w, before = weighted(part, idf)
                        row = row_of(before) + part.first
                        keys.append(mix(found + row.astype(np.uint64)))
                        weights.append(w)
                        rows.append(row)
                keys, weights, rows = map(np.concatenate, (keys, weights, rows))
                order = np.argsort(keys, kind="stable")
                keys, weights, rows = keys[order], weights[order], rows[order]
                shared = np.flatnonzero(keys[1:] == keys[:-1])
                common = np.bincount(rows[shared], np.minimum(weights[shared], weights[shared + 1]), own.num_rows)
                union = np.bincount(rows, weights, own.num_rows) - common
                keep = pa.array(common >= (least - 1e-9) * np.maximum(union, 1e-9))
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1)], ["a", "b"]).filter(keep)

    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _differences(stars: DataFrame, texts: DataFrame, idf: np.ndarray, counts: np.ndarray, least: float) -> DataFrame:
    """How each ``node`` differs from its ``center``: a row per shingle that has more or less weight than there.

    Two texts that are similar to each other, but not both to the center, differ from it in the same way somewhere:
    otherwise their own difference would be the sum of both. Shingles are taken from the rarest on, until those
    ``passed`` weigh more than similar texts can differ by; the first one that two such texts share is always taken.
    ``leads`` marks those passed by at most half of that, as one of the two texts must have it.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 128):
                own = batch.slice(k, 128)
                found, weights, rows = [], [], []
                for column, sign in ((2, -1), (3, 1)):
                    for part in slices(own.column(column)):
                        hashes, w, before = weighted(part, idf)
                        found.append(hashes)
                        weights.append(sign * w)
                        rows.append(row_of(before) + part.first)
                found, weights, rows = map(np.concatenate, (found, weights, rows))
                size = np.bincount(rows, np.maximum(weights, 0), own.num_rows)
                of_center = weights < 0
                ends = np.searchsorted(rows[of_center], np.arange(own.num_rows + 1))
                around = np.array([np.median(counts[part % np.uint64(COUNTERS)]) for part in np.split(found[of_center], ends[1:-1])])
                order = np.lexsort((found, rows))
                found, weights, rows = found[order], weights[order], rows[order]
                first = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (rows[1:] != rows[:-1]))[: len(found)])
                more = np.add.reduceat(weights, first) if len(first) else weights
                first, more = first[np.abs(more) > 1e-9], more[np.abs(more) > 1e-9]
                found, rows = found[first], rows[first]
                # Of the texts around a center about as many have it as have its usual shingles; what it alone has, all others lack.
                others = counts[found % np.uint64(COUNTERS)]
                having = np.where(more > 0, others, np.maximum(around[rows] - others, 1))
                order = np.lexsort((found, having, rows))
                found, rows, more = found[order], rows[order], more[order]
                sums = running(np.abs(more), np.float64)
                passed = (sums[:-1] - sums[np.searchsorted(rows, rows)]) / size[rows]
                most = 1 / least - 1 + 1e-6
                taken = np.flatnonzero(passed <= most)
                row = pa.array(rows[taken])
                center = own.column(0).to_numpy().view(np.uint64)[rows[taken]]
                key = mix(found[taken] + mix(center + (more[taken] > 0).astype(np.uint64)))
                columns = [pa.array(key.view(np.int64)), own.column(1).take(row), pa.array(passed[taken] * size[rows[taken]]), pa.array(size[rows[taken]]), pa.array(passed[taken] <= most / 2)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "node", "passed", "size", "leads"])

    first = texts.select(F.col("node").alias("center"), F.col("text").alias("center_text"))
    both = stars.join(texts, "node").join(first, "center").select("center", "node", "center_text", "text")
    return both.mapInArrow(choose, "key long, node long, passed double, size double, leads boolean")


def _in_parts(members: DataFrame, classes: DataFrame | None) -> DataFrame:
    """The ``members`` (``key``, ``node``) of groups whose texts aren't all in one ``part`` of the graph yet."""
    placed = members.withColumn("part", F.col("node"))
    if classes is not None:
        placed = members.join(classes, "node", "left").select(*members.columns, F.coalesce("component", "node").alias("part"))
    mixed = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return placed.join(mixed.select("key"), "key")


def _pairs(groups: DataFrame, centers: DataFrame, near: F.Column | None = None) -> DataFrame:
    """The texts of each group, paired with those of its ``centers`` that lie in other parts and, if given, are ``near``."""
    chosen = centers.select(*[F.col(c).alias(c if c == "key" else f"center_{c}") for c in centers.columns])
    apart = F.col("part") != F.col("center_part")
    pairs = groups.join(chosen, "key").where(apart if near is None else apart & near)
    return pairs.select(F.least("center_node", "node").alias("a"), F.greatest("center_node", "node").alias("b")).distinct()


def _classes(members: DataFrame, texts: DataFrame, idf: np.ndarray, counts: np.ndarray, least: float) -> DataFrame | None:
    """``node`` and ``component`` of all texts that are linked to others; None without any link."""
    classes: DataFrame | None = None

    def link(pairs: DataFrame) -> None:
        nonlocal classes
        new = written(_similar(pairs, texts, idf, least), "similar-pairs")
        if not new.isEmpty():
            known = [] if classes is None else [classes.select(F.col("node").alias("a"), F.col("component").alias("b"))]
            classes = components(reduce(DataFrame.unionByName, known, new))

    groups = _in_parts(members, None)
    link(_pairs(groups, groups.groupBy("key").agg(F.min("node").alias("node")).withColumn("part", F.col("node"))))

    unsettled = _in_parts(members, classes)
    middle = unsettled.groupBy("key").agg(F.min("node").alias("center"))
    stars = unsettled.join(middle, "key").where("node <> center").select("center", "node").distinct()
    rest, n = written(_differences(stars, texts, idf, counts, least), "differences"), CENTERS
    # Both texts together have passed no more than similar texts of their sizes differ by.
    near = F.col("passed") + F.col("center_passed") <= ((1 - least) / (1 + least) + 1e-6) * (F.col("size") + F.col("center_size"))
    while True:
        groups = written(_in_parts(rest, classes), "difference-groups")
        first = Window.partitionBy("key").orderBy("node")
        centers = groups.where("leads").withColumn("place", F.row_number().over(first)).where(F.col("place") <= n)
        if centers.isEmpty():
            return classes
        link(_pairs(groups, centers, near))
        # Groups with up to n leading texts are done; in the others the centres are.
        last = centers.where(F.col("place") == n).select("key", F.col("node").alias("last"))
        rest, n = groups.join(last, "key").where("node > last OR NOT leads").select(rest.columns), n * CENTERS


def near_duplicates(docs: DataFrame, least: float = SIMILAR) -> DataFrame:
    """The class of near duplicates of every row of ``docs``.

    Returns ``doc_id``, ``class_id`` (the lowest id of the class, null if it has none) and ``kept``, which is true for
    one text of the class only, that of the lowest id; rows equal to it in id and text are kept too.
    Texts of equal words in equal order are similar, whatever the white space; null and empty texts
    are one class. A class is connected by links of at least ``least``; its ends may be less alike.
    """
    counts, n_docs = _document_frequency(docs)
    idf = inverse_frequency(counts, n_docs)
    signed = written(_signatures(docs, idf), "signatures")
    nodes = signed.groupBy("node").agg(F.any_value("bands").alias("bands"), F.min("doc_id").alias("doc_id"))
    banded = written(nodes.select("node", F.explode("bands").alias("key")), "bands")
    groups = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = written(banded.join(groups, "key"), "band-members")
    wanted = nodes.select("doc_id", "node").join(members.select("node").distinct(), "node")
    known = docs.select(F.col("doc_id").alias("_id"), node().alias("_node"), "text")
    texts = written(
        known.join(wanted, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_node") == F.col("node"))).select("node", "text").dropDuplicates(["node"]),
        "candidate-texts",
    )
    classes = _classes(members, texts, idf, above_noise(counts), least)
    placed = signed.select("doc_id", "node")
    if classes is None:
        placed = placed.withColumn("class", F.col("node"))
    else:
        placed = placed.join(classes, "node", "left").select("doc_id", "node", F.coalesce("component", "node").alias("class"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node")).alias("first")
    lowest = placed.groupBy("class").agg(first).select("class", F.col("first.doc_id").alias("class_id"), F.col("first.node").alias("first_node"))
    kept = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("node") == F.col("first_node"))
    return placed.join(lowest, "class").select("doc_id", "class_id", kept.alias("kept"))

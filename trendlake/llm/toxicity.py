"""Toxic passages of whole texts, found as maximum-scoring segments of token log-odds.

Words get the log-odds of toxic against other documents under an informative Dirichlet prior (their
frequency in all training documents), so that rare words stay near zero. Every other word costs a
little, which makes the expected score of a harmless text negative; then the chance of a segment as
good as the one found follows an extreme-value distribution, whose two constants are estimated from
the training documents. A linear-time scan lists all maximal segments of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.quality_classifier import isotonic
from trendlake.llm.scratch import written
from trendlake.llm.training import held_out, training_rows
from trendlake.llm.words import LETTERS, Texts, mix, row_of, slices, windows

#: Bytes of a word's beginnings that count as tokens beside the word, for inflected and compound forms.
STEMS = (4, 5, 6, 7, 8)
#: Training documents that share the lowest hash of their passages of COPIED words, for one of so many
#: hash functions, count as copies: only one of them is learned from.
COPIED, COPY_HASHES = 4, 4
#: Stands for all words together among the word counts.
ALL_WORDS = 0
#: Weight of the prior, in documents.
PRIOR = 20.0
#: Log-odds count only if the signed root of their likelihood ratio statistic is this high.
LEAST_ROOT = 5.0
#: Cost of a word without evidence.
DRIFT = 0.1
#: Chance, within one text of harmless words, below which a segment is significant.
SIGNIFICANT = 0.05
ACCEPT = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    words: np.ndarray  # sorted hashes of words with evidence
    log_odds: np.ndarray
    scale: float  # of the extreme-value distribution
    rate: float  # segments expected per word at score 0


def maximal_segments(at: list[int], gain: list[float], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (begin, end, score) of a sequence.

    ``at`` holds the positions with a positive ``gain``, in order; every other position costs
    ``drift``. Each segment's score can't be raised by growing or shrinking it, and segments don't
    overlap. Linear in the number of positive positions.
    """
    found: list[tuple[int, int, float, float]] = []  # begin, end, total before, total after
    total, last = 0.0, -1
    for position, value in zip(at, gain):
        before = total - drift * (position - last - 1)
        total = before + value
        begin, low, high = position, before, total
        last = position
        while True:
            k = len(found) - 1
            skipped = []
            while k >= 0 and found[k][2] >= low:
                skipped.append(k)
                k -= 1
            if k < 0 or found[k][3] >= high:
                found.append((begin, position + 1, low, high))
                break
            begin, low = found[k][0], found[k][2]
            del found[k:]
    return [(b, e, high - low) for b, e, low, high in found]


def _tokens(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and their beginnings, the word that each belongs to, and the words before each row."""
    begin, end, before = part.spans(LETTERS)
    hashes, words = [part.hashes(begin, end, fold_case=True)], [np.arange(len(begin))]
    for size in STEMS:
        longer = np.flatnonzero(end - begin > size)
        hashes.append(part.hashes(begin[longer], begin[longer] + size, fold_case=True))
        words.append(longer)
    return np.concatenate(hashes), np.concatenate(words), before


def _word_counts(rows: DataFrame) -> DataFrame:
    """For each word or beginning of words the toxic and other training documents with it, and how often
    the others use it (``uses``); in the row ``ALL_WORDS`` that is the number of their words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(0)):
                hashes, words, before = _tokens(part)
                row = row_of(before)[words]
                order = np.lexsort((row, hashes))
                h, r = hashes[order], row[order]
                new = np.ones(len(h), bool)
                new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
                word, index = np.unique(h[new], return_inverse=True)
                toxic = np.bincount(index, label[part.first + r[new]], len(word)).astype(np.int64)
                other = np.bincount(index, minlength=len(word)) - toxic
                uses = np.bincount(np.searchsorted(word, h), label[part.first + r] == 0, len(word)).astype(np.int64)
                n_words = np.diff(before)[label[part.first : part.last] == 0].sum()
                columns = (np.append(word.view(np.int64), ALL_WORDS), np.append(toxic, 0), np.append(other, 0), np.append(uses, n_words))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "toxic", "other", "uses"])

    return rows.select("text", "label").mapInArrow(count, "word long, toxic long, other long, uses long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.sum("uses").alias("uses")
    )


def without_copies(rows: DataFrame) -> DataFrame:
    """``doc_id`` and ``label`` of one document of each group of copies with the same label.

    Otherwise the words of a text that was copied often would look like evidence.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(2)):
                hashes, before = part.words(LETTERS, fold_case=True)
                found, at = windows(hashes, before, COPIED)
                first = np.searchsorted(row_of(before)[at], np.arange(len(part) + 1))
                filled = np.flatnonzero(np.diff(first))
                lowest = [np.minimum.reduceat(mix(found + np.uint64(k)), first[filled]) if len(filled) else found for k in range(COPY_HASHES)]
                place = pa.array(np.repeat(part.first + filled, COPY_HASHES))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(place), batch.column(1).take(place), pa.array(np.column_stack(lowest).ravel().view(np.int64))], ["doc_id", "label", "passage"]
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    signed = rows.select("doc_id", "label", "text").mapInArrow(sign, f"doc_id {kind}, label int, passage long")
    lowest = signed.groupBy("label", "passage").agg(F.min("doc_id").alias("first"), F.collect_set("doc_id").alias("all"))
    copies = lowest.where(F.size("all") > 1).select(F.explode(F.array_remove("all", F.col("first"))).alias("doc_id")).distinct()
    return rows.select("doc_id", "label").join(copies, "doc_id", "left_anti")


def fit_toxicity(rows: DataFrame) -> ToxicityModel | None:
    """Learns word evidence from ``text`` and ``label`` (1: toxic); None without both labels."""
    sizes = rows.agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("other")).first()
    if not sizes["toxic"] or not sizes["other"]:
        return None
    n1, n0 = float(sizes["toxic"]), float(sizes["other"])
    prior = PRIOR * (F.col("toxic") + F.col("other")) / (n1 + n0)
    a, b = F.col("toxic") + prior, F.col("other") + prior
    odds = F.log(a / (n1 + PRIOR - a)) - F.log(b / (n0 + PRIOR - b))
    every = (F.col("toxic") + F.col("other")) / (n1 + n0)

    def surprise(seen: str, expected: F.Column) -> F.Column:
        return F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / expected)).otherwise(0.0)

    root = F.sqrt(2 * (surprise("toxic", every * n1) + surprise("other", every * n0)))
    evidence = (
        _word_counts(rows)
        .where((F.col("word") == ALL_WORDS) | (F.col("toxic") > 1) & (a < n1 + PRIOR) & (b < n0 + PRIOR))
        .select("word", "uses", odds.alias("odds"), root.alias("root"))
        .where((F.col("word") == ALL_WORDS) | (F.col("odds") > 0) & (F.col("root") >= LEAST_ROOT))
        .toPandas()  # at most a few words for each toxic training document
    )
    everything = evidence["word"] == ALL_WORDS
    n_words = max(1.0, float(evidence.loc[everything, "uses"].sum()))
    evidence = evidence[~everything]
    words = evidence["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    log_odds = evidence["odds"].to_numpy(float)[order]
    # How often a word of a harmless text is each of these, to solve sum(p * exp(scale * score)) = 1.
    p = (evidence["uses"].to_numpy(float)[order] + 0.5) / n_words
    low, high = 0.0, 5.0
    for _ in range(60):
        scale = (low + high) / 2
        above = (p * np.exp(scale * log_odds)).sum() + (1 - p.sum()) * np.exp(-scale * DRIFT) > 1
        low, high = (low, scale) if above else (scale, high)
    return ToxicityModel(words[order], log_odds, max(low, 0.05), float(max(p.sum(), 1e-9)))


def _segments(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """For each document its words and its maximal segments with their log chance."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, passages = [], []
            for part in slices(batch.column(1)):
                hashes, words, before = _tokens(part)
                lists: list[list[dict]] = [[] for _ in range(len(part))]
                if len(model.words):
                    place = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
                    known = np.flatnonzero(model.words[place] == hashes)
                    best = np.zeros(before[-1])  # of a word and its beginnings
                    np.maximum.at(best, words[known], model.log_odds[place[known]])
                    hit = np.flatnonzero(best)
                    odds, row = best[hit], row_of(before)[hit]
                    for r in np.unique(row):
                        own = slice(*np.searchsorted(row, [r, r + 1]))
                        size = before[r + 1] - before[r]
                        for b, e, score in maximal_segments((hit[own] - before[r]).tolist(), odds[own].tolist()):
                            chance = np.log(model.rate * size) - model.scale * score
                            lists[r].append({"first_word": int(b), "end_word": int(e), "score": float(score), "log_expected": float(chance)})
                n_words.append(np.diff(before))
                passages += lists
            if passages:
                kind = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("score", pa.float64()), ("log_expected", pa.float64())]))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(n_words)), pa.array(passages, kind)], ["doc_id", "n_words", "segments"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    segment = "struct<first_word: bigint, end_word: bigint, score: double, log_expected: double>"
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_words long, segments array<{segment}>")


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that a document is toxic, and its significant passages.

    Returns ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 if the score is 0.5 or more),
    ``n_words`` and ``passages`` (first word, end, score, log of the number of such segments
    expected by chance; words are runs of letters). Null and empty texts have no passages; repeated
    rows get equal scores. Without labels of both kinds every score is 0.
    """
    known = F.broadcast(training_rows(labels, "toxic"))
    single = written(without_copies(docs.select("doc_id", "text").join(known, "doc_id")), "toxicity-training")
    model = fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(single), "doc_id"))
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 1.0, 1.0)
    found = written(_segments(docs, model or nothing), "toxic-segments")
    # Evidence of a text: how far its segments together are beyond chance.
    evidence = F.aggregate("segments", F.lit(0.0), lambda t, s: t + F.greatest(-s["log_expected"], F.lit(0.0)))
    found = found.withColumn("evidence", evidence)
    values, scores = np.zeros(1), np.zeros(1)
    if model:
        seen = found.join(known, "doc_id").select("evidence", "label").toPandas()
        values, scores = isotonic(seen["evidence"].to_numpy(), seen["label"].to_numpy(float))

    @F.pandas_udf("double")
    def calibrated(evidence: pd.Series) -> pd.Series:
        return pd.Series(np.interp(evidence, values, scores))

    return found.withColumn("score", calibrated("evidence")).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
        "n_words",
        F.filter("segments", lambda s: s["log_expected"] < float(np.log(SIGNIFICANT))).alias("passages"),
    )

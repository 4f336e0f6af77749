"""Log probabilities of whole texts under a smoothed bigram model of the corpus.

The corpus is cut in blocks. Each block keeps its own vocabulary and sends every different word and pair
of words once, packed, to the slice that its hash belongs to. A slice adds up exact counts of its words, and
holds those of its pairs in a log-frequency Bloom filter: a pair of count c is entered once for each level up
to the logarithm of c, and probing level after level until one is missing gives its count back. Every
pair of the corpus is entered. Slices have about the same size whatever the size of the corpus, which only sets
their number, and each is probed with the pairs that fall into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.scratch import written
from trendlake.llm.training import held_out
from trendlake.llm.words import mix, row_of, slices

BLOCK_BYTES = 16 << 20
#: Words or pairs, counted once per block, that one slice takes on average.
SLICE_KEYS = 1 << 20
#: Added to every count, and the number of unseen words that share what is left.
ADDED = 0.1
#: Single words weigh as much in a prediction as this many observations of the word before.
PRIOR = 100.0

END = mix(np.array([1], np.uint64))[0]


@dataclass(frozen=True)
class FrequencyFilter:
    """Approximate counts, never too low by more than one level and rarely too high."""

    bits: np.ndarray
    least: float = 1.0  # count of level 1
    base: float = 1.5
    probes: int = 8

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, least: float = 1.0) -> FrequencyFilter:
        empty = cls(np.zeros(0, np.uint8), least)
        levels = 1 + np.floor(np.log(np.maximum(counts / least, 1.0)) / np.log(empty.base) + 1e-9).astype(np.int64)
        size = max(64, int(levels.sum() * empty.probes / np.log(2)))
        bits = np.zeros(-(-size // 8) * 8, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for at in empty._places(keys[levels >= level], level, len(bits)):
                bits[at] = True
        return cls(np.packbits(bits, bitorder="little"), least)

    def _places(self, keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
        first = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
        step = mix(first) | np.uint64(1)
        for k in range(self.probes):
            yield (first + np.uint64(k) * step) % np.uint64(size)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Highest level up to which each key is present; 0 if it isn't."""
        out = np.zeros(len(keys), np.int64)
        left, level = np.arange(len(keys)), 1
        while len(left):
            present = np.ones(len(left), bool)
            for at in self._places(keys[left], level, 8 * len(self.bits)):
                present &= self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
            left = left[present]
            out[left] = level
            level += 1
        return out

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The lowest whole count of each key's level; 0 if absent."""
        found = self.levels(keys)
        return np.where(found > 0, np.ceil(self.least * self.base ** (found - 1.0)), 0.0)


def _packed(numbers: np.ndarray) -> bytes:
    """Unsigned numbers, compressed byte by byte: first all lowest bytes, then all next ones."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpacked(image: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(image), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _blocks(docs: DataFrame) -> DataFrame:
    """The corpus as rows of many documents: their tokens as places in the block's own vocabulary.

    ``counts`` are those in documents that the model learns from, and ``learned`` is their sum. Every text ends
    with an end token.
    """
    kind = docs.schema["doc_id"].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, size = TaskContext.get().partitionId() << 32, 0
        ids, held, tokens, lengths = [], [], [], []

        def block() -> pa.RecordBatch:
            nonlocal first, size, ids, held, tokens, lengths
            length, out = np.concatenate(lengths), np.concatenate(held)
            words, places = np.unique(np.concatenate(tokens), return_inverse=True)
            counts = np.bincount(places[np.repeat(~out, length)], minlength=len(words))
            own_ids = pa.concat_arrays(ids)
            row = [
                pa.array([first]), pa.ListArray.from_arrays(pa.array([0, len(own_ids)], pa.int32()), own_ids), pa.array([out.tolist()]), pa.array([length]),
                pa.array([words.view(np.int64)]), pa.array([_packed(counts.astype(np.uint32))], pa.binary()), pa.array([_packed(places.astype(np.uint32))], pa.binary()),
                pa.array([len(places)]), pa.array([int(counts.sum())]),
            ]
            first, size, ids, held, tokens, lengths = first + 1, 0, [], [], [], []
            return pa.RecordBatch.from_arrays(row, ["block", "doc_ids", "held_out", "lengths", "words", "counts", "tokens", "size", "learned"])

        for batch in batches:
            for part in slices(batch.column(2)):
                hashes, before = part.words(fold_case=True)
                own = batch.slice(part.first, len(part))
                ids.append(own.column(0))
                held.append(own.column(1).to_numpy(zero_copy_only=False).astype(bool))
                tokens.append(np.insert(hashes, before[1:], END))
                lengths.append(np.diff(before) + 1)
                size += len(part.data)
                if size >= BLOCK_BYTES:
                    yield block()
        if ids:
            yield block()

    schema = f"block long, doc_ids array<{kind.simpleString()}>, held_out array<boolean>, lengths array<long>, words array<long>, counts binary, tokens binary, size long, learned long"
    return docs.select("doc_id", held_out(folds=10).alias("held_out"), "text").mapInArrow(cut, schema)


class _Block:
    """The tokens of one block, and its different pairs in the order in which slices take them."""

    def __init__(self, row: pa.RecordBatch, pair_slices: int):
        self.words = row.column("words")[0].values.to_numpy().view(np.uint64)
        self.places = _unpacked(row.column("tokens")[0].as_py(), np.uint32).astype(np.int64)
        self.length = row.column("lengths")[0].values.to_numpy()
        self.before = np.concatenate([[np.searchsorted(self.words, END)], self.places[:-1]])
        pair, of_token = np.unique(self.before * len(self.words) + self.places, return_inverse=True)
        first, second = self.words[pair // len(self.words)], self.words[pair % len(self.words)]
        hashes, slices = mix(first * np.uint64(0x9E3779B97F4A7C15) + second), np.uint64(pair_slices)
        # 32 bits of the hash tell the pairs of a slice apart, since its size is bounded.
        keys = (hashes % slices) << np.uint64(32) | (hashes // slices) & np.uint64(0xFFFFFFFF)
        order = np.argsort(keys, kind="stable")
        self.pair_slice, self.pair_keys = (keys[order] >> np.uint64(32)).astype(np.int64), keys[order].astype(np.uint32)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.pair_of_token = rank[of_token]


def _counted(blocks: DataFrame, word_slices: int, pair_slices: int) -> DataFrame:
    """For each block and slice the corpus counts of the block's words (exact) or pairs (by level).

    ``slice`` numbers the slices of words from 0 and those of pairs from -1 downwards. ``kinds`` is the number of
    different training words of a slice, on one of its rows.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                own = _Block(row, pair_slices)
                learn = np.repeat(~row.column("held_out")[0].values.to_numpy(zero_copy_only=False).astype(bool), own.length)
                seen = np.bincount(own.pair_of_token[learn], minlength=len(own.pair_keys)).astype(np.uint32)
                word_slice = ((own.words >> np.uint64(32)) * np.uint64(word_slices) >> np.uint64(32)).astype(np.int64)
                for number, keys, counts in (
                    (word_slice, own.words, _unpacked(row.column("counts")[0].as_py(), np.uint32)),
                    (-1 - own.pair_slice, own.pair_keys, seen),
                ):
                    cuts = np.flatnonzero(np.diff(number)) + 1
                    images = [[_packed(np.diff(x, prepend=x.dtype.type(0))) for x in np.split(keys, cuts)], [_packed(x) for x in np.split(counts, cuts)]]
                    at = np.concatenate([[0], cuts])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(number[at]), pa.array(np.repeat(row.column("block").to_numpy(), len(at))), *(pa.array(x, pa.binary()) for x in images)],
                        ["slice", "block", "keys", "counts"],
                    )

    def count(group: pa.Table) -> pa.Table:
        words = group["slice"][0].as_py() >= 0
        kind = np.uint64 if words else np.uint32
        keys = [np.cumsum(_unpacked(x, kind), dtype=kind) for x in group["keys"].to_pylist()]
        different, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, np.concatenate([_unpacked(x, np.uint32) for x in group["counts"].to_pylist()]), len(different))
        kinds = int(np.count_nonzero(total))
        if not words:
            wide = different.astype(np.uint64)
            total = FrequencyFilter.of(wide[total > 0], total[total > 0]).counts(wide)
        found = np.split(total.astype(np.uint64)[place], np.cumsum([len(x) for x in keys])[:-1])
        return pa.table({
            "slice": group["slice"], "block": group["block"], "totals": pa.array([_packed(x) for x in found], pa.binary()),
            "kinds": pa.array([kinds if words else 0, *[0] * (len(found) - 1)], pa.int64()),
        })

    dealt = blocks.select("block", "held_out", "lengths", "words", "counts", "tokens").mapInArrow(deal, "slice long, block long, keys binary, counts binary")
    return dealt.groupBy("slice").applyInArrow(count, "slice long, block long, totals binary, kinds long")


def model_scores(docs: DataFrame) -> DataFrame:
    """Log probability (base 10) of every text, learned from all documents outside a tenth.

    Words are split at ASCII white space, A-Z in lower case; each text ends with an end token, so a
    null or empty text is that token alone. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (single words, 0.1 added
    to each count) and ``score`` (each word given the one before it, from all pairs of the corpus, with the
    single words as prior). Repeated rows get equal scores.
    """
    blocks = written(_blocks(docs), "corpus-blocks")
    size = blocks.agg(F.sum("learned").alias("learned"), F.sum("size").alias("tokens"), F.sum(F.size("words")).alias("words")).first()
    tokens = size["learned"] or 0
    word_slices, pair_slices = (-(-(size[c] or 1) // SLICE_KEYS) for c in ("words", "tokens"))
    counted = written(_counted(blocks, word_slices, pair_slices), "corpus-counts")
    words = counted.agg(F.sum("kinds")).first()[0] or 0
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(row: pa.Table, counts: pa.Table) -> pa.Table:
        row = row.combine_chunks().to_batches()[0]
        own = _Block(row, pair_slices)
        found = sorted(zip(counts["slice"].to_pylist(), counts["totals"].to_pylist(), strict=True))
        total = np.concatenate([_unpacked(x, np.uint64) for s, x in found if s >= 0]).astype(float)
        pairs = np.concatenate([_unpacked(x, np.uint64) for s, x in reversed(found) if s < 0]).astype(float)
        before, after = total[own.before], total[own.places]
        single = (after + ADDED) / (tokens + ADDED * (words + 1))
        paired = np.minimum(pairs[own.pair_of_token], np.minimum(before, after))
        chance = (paired + PRIOR * single) / (before + PRIOR)
        n = len(own.length)
        text = row_of(np.concatenate([[0], np.cumsum(own.length)]))
        return pa.table({
            "doc_id": row.column("doc_ids")[0].values, "held_out": row.column("held_out")[0].values, "n_tokens": own.length,
            "n_known": np.bincount(text, after > 0, n).astype(np.int64), "train_tokens": np.full(n, tokens),
            "base_score": np.bincount(text, np.log10(single), n), "score": np.bincount(text, np.log10(chance), n),
        })

    counts = counted.select(F.col("block").alias("of_block"), "slice", "totals")
    return blocks.select("block", "doc_ids", "held_out", "lengths", "words", "tokens").groupBy("block").cogroup(counts.groupBy("of_block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )

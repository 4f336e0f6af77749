"""Benchmark questions in training texts, also with other numbers, names or units.

Texts become templates: numbers, units after numbers and names of one or more capitalised words turn
into typed placeholders. Windows of a few template words are joined on their hashes with those of the
benchmark. Where enough windows of an item meet a text, the text's own words are aligned with the item's, and
each value that fills a placeholder must stand for the same benchmark value wherever it is used.
Every text also counts as written, in lower case, so that names in a text of capitals are found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.scratch import written
from trendlake.llm.words import LETTERS, Texts, mix, row_of, running, slices, windows

WINDOW = 8
#: Words from which an item shorter than a window is also sought within longer texts.
LEAST_INSIDE = 5
#: Share of an item's windows that a text must hold.
LEAST_COVER = 0.6
#: Benchmark windows up to which they are sent to all workers; beyond, both sides are shuffled.
BROADCAST_WINDOWS = 2_000_000
#: Equal word triples of an item and a text that are counted in one go.
VOTES_AT_ONCE = 1_000_000

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l liter liters litre litres "
    "second seconds minute minutes hour hours day days week weeks month months year years dollar dollars euro euros cent cents percent degrees"
).split()

_WORD = LETTERS.copy()
_WORD[48:58] = True
_WORD[[36, 37]] = True  # $ and %
_NAME, _NUMBER, _UNIT = (mix(np.array([k], np.uint64))[0] for k in (101, 102, 103))


def _hash_of(words: list[str]) -> np.ndarray:
    (part,) = slices(pa.array([" ".join(words)]))
    return np.sort(part.words(_WORD)[0])


_UNIT_HASHES = _hash_of(UNITS)


def small_letters(part: Texts) -> Texts:
    """The texts with the capitals of western European languages as small letters."""
    data = part.data.copy()
    data[(data >= 65) & (data <= 90)] += 32
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    data[accented] += 32
    return Texts(part.first, data, part.bounds)


def template(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words as written (lower case) and the words before each row; the same for the template; and the
    first word of each template word.

    A number with its separators is one template word, and so is a run of capitalised words. Those that
    open a sentence count too: which words stand before a passage then makes no difference.
    """
    begin, end, before = part.spans(_WORD)
    plain = small_letters(part).hashes(begin, end)
    data = part.data
    first, second = data[begin], data[np.minimum(begin + 1, len(data) - 1)]
    digit = (first >= 48) & (first <= 57)
    number = digit | (first == 36)
    name = (first >= 65) & (first <= 90) & (second >= 97)
    # The bytes between a word and the one before it.
    after, ahead = data[end[:-1]], data[begin[1:] - 1]
    gap = begin[1:] - end[:-1]
    goes_on = np.zeros(len(begin), bool)
    goes_on[1:] = number[:-1] & digit[1:] & (gap == 1) & np.isin(after, list(b".,"))
    goes_on[1:] |= name[:-1] & name[1:] & (gap <= 2) & np.isin(after, list(b" \t\r\n-")) & np.isin(ahead, list(b" \t\r\n-"))
    goes_on[before[:-1][np.diff(before) > 0]] = False
    starts = np.flatnonzero(~goes_on)
    typed, number, name = plain[starts], number[starts], name[starts]
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1] & (_UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, typed[1:]), len(_UNIT_HASHES) - 1)] == typed[1:])
    typed[name], typed[number], typed[unit] = _NAME, _NUMBER, _UNIT
    return plain, before, typed, np.searchsorted(starts, before), starts


def _windows(rows: DataFrame, key: str, inside: frozenset[int] = frozenset()) -> DataFrame:
    """``key``, the different window hashes of each text, both as written and as template, and how many of
    either kind there are (``n``, the lower number).

    A text shorter than a window is one by itself. ``inside`` are lengths of short texts to be found
    within longer ones.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                plain, before, typed, typed_before, _ = template(part)
                size = np.diff(before)
                found, at = windows(plain, before, WINDOW)
                founds, rows = [found], [row_of(before)[at]]
                for length in range(1, WINDOW):
                    if length in inside or (size == length).any():
                        found, at = windows(plain, before, length)
                        row = row_of(before)[at]
                        use = slice(None) if length in inside else size[row] == length
                        founds.append(found[use])
                        rows.append(row[use])
                n_plain = sum(map(len, founds))
                found, at = windows(typed, typed_before, WINDOW)
                found, row = np.concatenate([*founds, found]), np.concatenate([*rows, row_of(typed_before)[at]])
                order = np.lexsort((found, row))  # equal windows: first those as written
                found, row, written_so = found[order], row[order], order < n_plain
                new = np.ones(len(found) + 1, bool)
                new[1:-1] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
                first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
                n = np.bincount(row[first[written_so[first]]], minlength=len(part))
                n_typed = np.bincount(row[last[~written_so[last]]], minlength=len(part))
                n = np.where(n_typed > 0, np.minimum(n, n_typed), n)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[first], np.arange(len(part) + 1)).astype(np.int32)), pa.array(found[first].view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), lists, pa.array(n), pa.array(size)], [key, "windows", "n", "n_words"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "text").mapInArrow(cut, f"{key} {kind}, windows array<long>, n long, n_words long")


def _passages(item: np.ndarray, text: np.ndarray) -> Iterator[int]:
    """Where in ``text`` the item may begin, most promising first: places with a third of its word triples.

    Triples whose places differ by up to half of the item count together, so words may be put in or left out.
    """
    size, reach = min(3, len(item)), len(item) // 2
    (own, _), (found, _) = (windows(x, np.array([0, len(x)]), size) for x in (item, text))
    order = np.argsort(own)
    low, high = (np.searchsorted(own[order], found, side) for side in ("left", "right"))
    # For each place where the item may begin, the number of triples that say so.
    votes, before = np.zeros(len(own) + len(found), np.int64), running(high - low)
    first = 0
    while first < len(found):
        last = max(first + 1, int(np.searchsorted(before, before[first] + VOTES_AT_ONCE, "right")) - 1)
        n = (high - low)[first:last]
        at = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low[first:last], n)]
        votes += np.bincount(np.repeat(np.arange(first, last), n) - at + len(own), minlength=len(votes))
        first = last
    while votes.any():
        begins, sums = np.flatnonzero(votes), running(votes)
        from_, to = np.maximum(begins - reach, 0), np.minimum(begins + reach + 1, len(votes))
        near = sums[to] - sums[from_]
        best = int(np.argmax(near))
        if near[best] < len(own) / 3:
            return
        low_half, high_half = (np.searchsorted(sums, sums[from_[best]] + k, "right") - 1 for k in ((near[best] - 1) // 2, near[best] // 2))
        middle = int((low_half + high_half) / 2 - len(own))
        yield middle
        votes[from_[best] : to[best]] = 0


def _aligned(same: Callable[[int], np.ndarray], n: int, width: int) -> list[tuple[int, int]]:
    """The longest list of places, rising in both texts, at which row ``same(i)`` is true.

    Of the ``n`` rows of lengths only some are kept; the others are computed again on the way back.
    """

    def longest(row: np.ndarray, first: int, last: int) -> Iterator[np.ndarray]:
        yield row
        for i in range(first, last):
            row = np.concatenate([[0], np.maximum.accumulate(np.maximum(row[1:], row[:-1] + same(i)))]).astype(np.int32)
            yield row

    step = math.isqrt(n) + 1
    kept = list(islice(longest(np.zeros(width + 1, np.int32), 0, n), 0, None, step))
    i, j, out = n, width, []
    while i and j:
        first = (i - 1) // step * step
        rows = list(longest(kept[first // step], first, i))
        while i > first and j:
            row, above = rows[i - first], rows[i - first - 1]
            if row[j] == row[j - 1]:
                j -= 1
            elif row[j] == above[j]:
                i -= 1
            else:
                i, j = i - 1, j - 1
                out.append((i, j))
    return out


def _right(pairs: list[tuple[tuple, tuple]]) -> int:
    """How many of the pairs of values agree that each value stands for one other, the most frequent first."""
    there: dict[tuple, tuple] = {}
    back: dict[tuple, tuple] = {}
    right = 0
    for (a, b), n in Counter(pairs).most_common():
        if there.get(a, b) == b and back.get(b, a) == a:
            there[a], back[b] = b, a
            right += n
    return right


def _value(a: tuple, b: tuple) -> tuple[tuple, tuple]:
    """Two values without the words that both begin with, such as the one that opens a sentence."""
    while len(a) > 1 and len(b) > 1 and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a, b


def consistent_cover(item: str, text: str) -> float:
    """The largest share of an item's words that one passage of ``text`` repeats, as written or as a template.

    Words may be put in or left out. Words that differ must fill the same kind of placeholder, and each
    such value in the text stands for one value of the item and the other way round; where that fails,
    the word doesn't count.
    """
    (want, _, want_typed, _, want_starts), (have, _, have_typed, _, have_starts) = (template(next(slices(pa.array([t])))) for t in (item, text))
    if not len(want) or not len(have):
        return 0.0
    best = 0.0
    as_written = (want, np.arange(len(want)), have, np.arange(len(have)))
    for own, own_starts, other, other_starts in (as_written, (want_typed, want_starts, have_typed, have_starts)):
        n = len(own)
        own_ends, other_ends = np.append(own_starts[1:], len(want)), np.append(other_starts[1:], len(have))
        for begin in _passages(own, other):
            if best == 1.0:
                break
            first, last = max(0, begin - n // 2), min(len(other), begin + n + n // 2)
            single, first_word = (other_ends - other_starts == 1)[first:last], have[other_starts[first:last]]

            def same(i: int) -> np.ndarray:
                found = own[i] == other[first:last]
                # A name in small letters or capitals is no placeholder, but the same word.
                return found | (single & (want[own_starts[i]] == first_word)) if own_ends[i] - own_starts[i] == 1 else found

            pairs = [
                _value(tuple(want[own_starts[i] : own_ends[i]].tolist()), tuple(have[other_starts[first + j] : other_ends[first + j]].tolist()))
                for i, j in _aligned(same, n, last - first)
            ]
            best = max(best, _right(pairs) / n)
    return best


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVER) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``windows`` (share of the item's
    windows found) and ``cover`` (share of its words repeated consistently).

    Clean documents have no row. Null and empty texts or items match nothing; an item shorter than a
    window must be repeated as written, and one of under ``LEAST_INSIDE`` words by a text of nothing else. Repeated rows give one row per id and item.
    """
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text").distinct()
    of_items = written(_windows(items, "item_id"), "item-windows")
    cut = of_items.select("item_id", F.explode("windows").alias("window")).distinct()
    # Rows of one id count as one item; any of them may be found.
    n_windows = of_items.where("n > 0").groupBy("item_id").agg(F.min("n").alias("n"))
    inside = frozenset(r[0] for r in of_items.where(F.col("n_words").between(LEAST_INSIDE, WINDOW - 1)).select("n_words").distinct().collect())
    small = cut.count() <= BROADCAST_WINDOWS
    sought = F.broadcast(cut) if small else cut
    found = (
        _windows(docs.where("text is not null"), "doc_id", inside)
        .select("doc_id", F.explode("windows").alias("window"))
        .join(sought, "window")
        .groupBy("doc_id", "item_id")
        .agg(F.count_distinct("window").alias("hits"))
        .join(n_windows, "item_id")
        .where(F.col("hits") >= least * F.col("n"))
        .select("doc_id", "item_id", F.least(F.col("hits") / F.col("n"), F.lit(1.0)).alias("windows"))
    )
    found = written(found, "leak-candidates")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cover = [consistent_cover(i, t) for i, t in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(cover, pa.float64())], ["doc_id", "item_id", "windows", "cover"])

    texts = docs.select(F.col("doc_id").alias("_id"), "text").where("text is not null")
    pairs = texts.join(found, F.col("_id").eqNullSafe(F.col("doc_id"))).join(items.withColumnRenamed("text", "item"), "item_id")
    checked = pairs.select("doc_id", "item_id", "windows", "item", "text").mapInArrow(check, found.schema.add("cover", "double"))
    return checked.where(F.col("cover") >= least).groupBy("doc_id", "item_id").agg(F.max("windows").alias("windows"), F.max("cover").alias("cover"))

"""Words of whole texts as numpy arrays.

An Arrow column of texts is walked in slices of about a megabyte. Within a slice every byte gets
a random 64-bit value times a power of an odd base; prefix sums of these products give the hash of
any span of bytes (a word, a line) in constant time, so no Python object is made per word.
Equal spans always have equal hashes, on every worker and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.PCG64(7).random_raw(256) | np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]

#: Bytes that belong to words split at ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
#: Bytes that belong to words made of letters (any byte of a non-ASCII character counts as one).
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0 to n of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, SLICE_BYTES) + 1, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit hashes so that each output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running(x: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sums of the first 0, 1, ... all elements."""
    out = np.zeros(len(x) + 1, dtype)
    np.cumsum(x, dtype=dtype, out=out[1:])
    return out


class Texts:
    """Rows ``first`` to ``last`` of a text column: their bytes and where each row begins."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.last = first, first + len(bounds) - 1
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return self.last - self.first

    def per_row(self, of_bytes: np.ndarray) -> np.ndarray:
        """Number of set bytes in each row."""
        return np.diff(running(of_bytes, np.int64)[self.bounds])

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin and end of each run of bytes in the class ``inside``, and the runs before each row."""
        member = inside[self.data]
        begins, ends = member.copy(), member.copy()
        begins[1:] &= ~member[:-1]
        ends[:-1] &= ~member[1:]
        filled = self.bounds[:-1][np.diff(self.bounds) > 0]
        begins[filled] = member[filled]
        closing = self.bounds[1:][np.diff(self.bounds) > 0] - 1
        ends[closing] = member[closing]
        begin = np.flatnonzero(begins)
        return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, self.bounds)

    def hashes(self, begin: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """Hash of each span; ``fold_case`` makes A-Z equal to a-z."""
        up, down = _power_tables(len(self.data))
        sums = running((_FOLDED if fold_case else _VALUES)[self.data] * up[: len(self.data)], np.uint64)
        return mix((sums[end] - sums[begin]) * down[begin])

    def words(self, inside: np.ndarray = NOT_SPACE, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and the number of words before each row."""
        begin, end, before = self.spans(inside)
        return self.hashes(begin, end, fold_case), before


def slices(texts: pa.Array) -> Iterator[Texts]:
    """The texts in slices of whole rows, about ``SLICE_BYTES`` each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        at = offsets[first : last + 1].astype(np.int64)
        yield Texts(first, data[at[0] : at[-1]], at - at[0])
        first = last


def row_of(before: np.ndarray) -> np.ndarray:
    """For each item the row it belongs to, from the number of items before each row."""
    return np.repeat(np.arange(len(before) - 1), np.diff(before))


def windows(hashes: np.ndarray, before: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` words in a row within one text, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    row_end = np.repeat(before[1:], np.diff(before))[:n]
    at = np.flatnonzero(np.arange(n) + size <= row_end)
    return mix(total[at]), at

"""A wavelet matrix: a sequence of numbers that can be searched while it stays compressed.

Level by level, from the highest bit, the matrix stores one bit of every number and then moves the
numbers with a 0 in front of those with a 1, keeping their order. Counting ones up to a position
(rank) follows a number down the levels; finding the n-th one (select) follows it back up. So single
numbers, their counts in any range and the places where they occur are found from the bit planes
alone, in as many steps as there are bits.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

_HEAD = struct.Struct("<4sBQ")
_MAGIC = b"WVM1"


class WaveletMatrix:
    """Bit planes of ``length`` numbers; a plane's rank directory is built when first needed."""

    def __init__(self, length: int, planes: list[np.ndarray]):
        self.length, self.planes = length, planes  # packed bits, lowest bit first, padded to 64
        self._ranks: dict[int, np.ndarray] = {}

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        values = np.asarray(values)
        values = values.astype(np.uint16 if not len(values) or values.max() < 65536 else np.uint64)
        planes = []
        for level in reversed(range(max(1, int(values.max()).bit_length()) if len(values) else 1)):
            ones = (values & values.dtype.type(1 << level)).astype(bool)
            planes.append(_packed(ones))
            values = np.concatenate([values.compress(~ones), values.compress(ones)])
        return cls(len(values), planes)

    def to_bytes(self) -> bytes:
        """One compressed file image: a header, then each plane with its compressed size."""
        press = zstandard.ZstdCompressor(level=1)
        out = [_HEAD.pack(_MAGIC, len(self.planes), self.length)]
        for plane in self.planes:
            body = press.compress(plane.tobytes())
            out += [struct.pack("<Q", len(body)), body]
        return b"".join(out)

    @classmethod
    def from_bytes(cls, image: bytes) -> WaveletMatrix:
        magic, levels, length = _HEAD.unpack_from(image)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        at, planes, press = _HEAD.size, [], zstandard.ZstdDecompressor()
        for _ in range(levels):
            (size,) = struct.unpack_from("<Q", image, at)
            planes.append(np.frombuffer(press.decompress(image[at + 8 : at + 8 + size]), np.uint8))
            at += 8 + size
        return cls(length, planes)

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level][i >> 3] >> (i & 7)) & 1

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        words = self.planes[level].view("<u8")
        if level not in self._ranks:
            self._ranks[level] = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        rest = int(words[i >> 6]) & ((1 << (i & 63)) - 1) if i & 63 else 0
        return int(self._ranks[level][i >> 6]) + rest.bit_count()

    def _zeros(self, level: int) -> int:
        return self.length - self._ones(level, self.length)

    def _nth(self, level: int, bit: int, n: int) -> int:
        """Position of the ``n``-th (from 0) bit of this kind."""
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > n:
                high = middle
            else:
                low = middle + 1
        return low

    def __getitem__(self, i: int) -> int:
        """The number at position ``i``."""
        if not 0 <= i < self.length:
            raise IndexError(i)
        value = 0
        for level in range(len(self.planes)):
            bit, ones = self._bit(level, i), self._ones(level, i)
            i = self._zeros(level) + ones if bit else i - ones
            value = 2 * value + bit
        return value

    def _range(self, value: int, begin: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` in a range end up below the last level."""
        if value < 0 or value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            low, high = self._ones(level, begin), self._ones(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                begin, end = self._zeros(level) + low, self._zeros(level) + high
            else:
                begin, end = begin - low, end - high
        return begin, end

    def count(self, value: int, begin: int = 0, end: int | None = None) -> int:
        """How often ``value`` occurs in a range of positions."""
        low, high = self._range(value, begin, self.length if end is None else end)
        return high - low

    def positions(self, value: int, begin: int = 0, end: int | None = None) -> list[int]:
        """Where ``value`` occurs in a range of positions, in ascending order."""
        found = []
        for i in range(*self._range(value, begin, self.length if end is None else end)):
            for level in reversed(range(len(self.planes))):
                bit = value >> (len(self.planes) - 1 - level) & 1
                i = self._nth(level, bit, i - self._zeros(level) if bit else i)
            found.append(i)
        return found

    def all(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest bit up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint64
        values = np.zeros(self.length, kind)
        for low, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.length, bitorder="little").view(bool)
            zeros = np.flatnonzero(~ones)
            above = np.empty_like(values)
            above[zeros] = values[: len(zeros)]
            above[np.flatnonzero(ones)] = values[len(zeros) :] | kind(1 << low)
            values = above
        return values


def _packed(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8))

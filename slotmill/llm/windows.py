"""Hashes of words and of runs of words, for whole Arrow batches at once.

The functions work on the raw UTF-8 bytes of a batch, so no Python string is
made for a word. A run's hash is a difference of prefix sums, which makes the
hash of any run of words (or bytes) a few array operations, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in groups of about this many bytes; a longer text is a group of its own.
CHUNK_BYTES = 2 << 20

#: ASCII white space: the space and \t \n \v \f \r.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class RunHasher:
    """Polynomial hashes modulo 2**64 of runs of a sequence of 64-bit values."""

    def __init__(self, base: int = 0x9E3779B97F4A7C15):
        self._base = base
        self._inverse = pow(base, -1, 1 << 64)
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self._powers):
            size = 1 << (n - 1).bit_length()
            for name, base in (("_powers", self._base), ("_inverses", self._inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Prefix sums to pass to ``runs``."""
        self._grow(len(values) + 1)
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=out[1:])
        return out

    def runs(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hashes of the runs from start to before end."""
        return mix((sums[end] - sums[start]) * self._inverses[start])


@dataclass
class Texts:
    """Consecutive texts of a batch: their bytes, and where each begins (one more entry than texts)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def texts(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a column in groups of about ``chunk_bytes``; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        start = offsets[first]
        yield Texts(first, data[start : offsets[last]], offsets[first : last + 1] - start)
        first = last


@dataclass
class Words:
    """Words of consecutive texts: byte ranges, hashes, and the range of words of each text."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class WordHasher:
    """Finds and hashes words, which are runs of the given byte values."""

    def __init__(self, word_bytes: bytes, lower_case: bool = False):
        self._is_word = np.zeros(256, bool)
        self._is_word[list(word_bytes)] = True
        letters = np.arange(256, dtype=np.uint64)
        if lower_case:
            letters[65:91] += np.uint64(32)
            self._is_word[65:91] = self._is_word[97:123]
        self._values = mix(letters + np.uint64(0x2545F4914F6CDD1D))
        self._hasher = RunHasher()

    def words(self, group: Texts) -> Words:
        inside = self._is_word[group.data]
        edges = group.offsets[:-1]
        edges = edges[edges < len(inside)]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[edges] = inside[edges]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        edges = edges[edges > 0] - 1
        closes[edges] = inside[edges]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = self._hasher.sums(self._values[group.data])
        hashes = self._hasher.runs(sums, start, end)
        return Words(start, end, hashes, np.searchsorted(start, group.offsets))


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the position of its smallest one (the last of equals)."""
    at, size = np.arange(len(hashes)), 1
    low = hashes
    while size < width and len(at):
        step = min(size, width - size)
        later = low[step:] <= low[:-step]
        at = np.where(later, at[step:], at[:-step])
        low = np.where(later, low[step:], low[:-step])
        size += step
    return at


def covered(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of n places lie in any of the ranges from start to before end."""
    steps = np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two bounds."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]

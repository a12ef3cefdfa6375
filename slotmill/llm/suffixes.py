"""Repeated strings by a suffix array that is sorted in two stages."""

from __future__ import annotations

import numpy as np


def sort_suffixes(data: bytes, depth: int) -> np.ndarray:
    """The starts of all suffixes of ``data`` in the order of their first ``depth`` bytes.

    Only suffixes smaller than the one after them are compared. Each of the others
    starts with a byte no smaller than its next, so a scan of the buckets (suffixes
    with the same first byte) in ascending order meets the next suffix first and
    appends the one before it to its bucket.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    codes = np.frombuffer(data, np.uint8)
    # A suffix compares to its successor as the first two unequal neighbours from its start on do.
    change = np.where(codes[1:] != codes[:-1], np.arange(n - 1), n - 1)
    change = np.append(np.minimum.accumulate(change[::-1])[::-1], n - 1)
    smaller = (change < n - 1) & (codes[change] < codes[np.minimum(change + 1, n - 1)])
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: data[i:i + depth]), np.int64)
    bounds = np.searchsorted(codes[direct], np.arange(257))
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    buckets[codes[-1]].append(np.array([n - 1]))
    order = []
    for byte in np.unique(codes).tolist():
        induced = buckets[byte]
        newest = np.concatenate(induced) if induced else direct[:0]
        while len(newest):
            before = newest[newest > 0] - 1
            newest = before[codes[before] == byte]
            induced.append(newest)
        bucket = np.concatenate([*induced, direct[bounds[byte]:bounds[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[codes[before] > byte]
        before = before[np.argsort(codes[before], kind="stable")]
        heads, first = np.unique(codes[before], return_index=True)
        for head, part in zip(heads.tolist(), np.split(before, first[1:]), strict=False):
            buckets[head].append(part)
    return np.concatenate(order)


def repeated_by_suffixes(pieces: list[bytes], keys: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Which windows of the pieces (``counts`` of each, one after the other) also start elsewhere in them.

    Windows that are equal are neighbours in the suffix array, so adjacent common
    prefixes tell. The keys of the pieces aren't needed.
    """
    data = b"".join(pieces)
    first = np.cumsum([0, *map(len, pieces)])[:-1]
    number = np.full(len(data), -1)
    number[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())] = np.arange(counts.sum())
    order = sort_suffixes(data, window)
    order = order[number[order] >= 0]
    at = order.tolist()
    same = np.array([data[i:i + window] == data[j:j + window] for i, j in zip(at, at[1:], strict=False)], bool)
    repeated = np.zeros(len(order), bool)
    repeated[number[order[1:][same]]] = True
    repeated[number[order[:-1][same]]] = True
    return repeated

"""Repeated runs of words by factoring texts against a block of reference texts (relative Lempel-Ziv parsing)."""

from __future__ import annotations

import numpy as np

#: Matches are looked up by their first words; shorter ones make no factor.
SEED = 6


class ReferenceBlock:
    """Texts of one block as word numbers, with an index of where each run of ``SEED`` words starts."""

    def __init__(self, texts: list[list[bytes]]):
        self.texts = texts
        self.places: dict[tuple[bytes, ...], list[tuple[int, int]]] = {}
        for number, words in enumerate(texts):
            for at, seed in enumerate(zip(*(words[i:] for i in range(SEED)), strict=False)):
                self.places.setdefault(seed, []).append((number, at))

    def longest(self, number: int, at: int, enough: int) -> int:
        """Length of the longest match of a text from ``at`` on that starts anywhere else; the search ends at ``enough``."""
        words, best = self.texts[number], 0
        for other, start in self.places.get(tuple(words[at:at + SEED]), ()):
            if (other, start) == (number, at):
                continue
            there = self.texts[other]
            # Only a longer match than the best so far is of use.
            if words[at:at + best + 1] != there[start:start + best + 1]:
                continue
            most = min(len(words) - at, len(there) - start)
            best = max(best, SEED)
            while best < most and words[at + best] == there[start + best]:
                best += 1
            if best >= enough:
                break
        return best

    def factors(self, number: int) -> list[tuple[int, int]]:
        """Start and end of the greedy factors of a text; a word without a match is a factor of its own."""
        found, at, n = [], 0, len(self.texts[number])
        while at < n:
            end = at + max(self.longest(number, at, n - at), 1)
            found.append((at, end))
            at = end
        return found

    def repeated(self, number: int, window: int) -> list[int]:
        """Starts of the windows of a text that also start anywhere else.

        A window inside one factor is repeated. One across a boundary can only be
        if the factor that begins there reaches the window's end, as any part of a repeated window
        matches too (but for an end shorter than a seed); such windows are looked up.
        """
        found, factors = [], self.factors(number)
        last = len(self.texts[number]) - window
        for (start, end), (_, reach) in zip(factors, [*factors[1:], (0, 0)], strict=True):
            reach = max(reach, end + SEED - 1)
            for at in range(start, min(end, last + 1, reach - window + 1)):
                if at + window <= end or self.longest(number, at, window) >= window:
                    found.append(at)
        return found


def repeated_by_factors(pieces: list[bytes], keys: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Which windows of the pieces (``counts`` of each, one after the other) also start elsewhere in pieces with the same key.

    Pieces are words joined by spaces; those with equal keys lie side by side.
    """
    repeated, first = np.zeros(counts.sum(), bool), np.cumsum(counts) - counts
    edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        block = ReferenceBlock([piece.split(b" ") for piece in pieces[low:high]])
        for number in range(high - low):
            repeated[first[low + number] + np.array(block.repeated(number, window), np.int64)] = True
    return repeated

"""Stretches of text that repeat one passage over and over, found through string synchronising sets.

A synchronising set picks positions by the hashes of their surroundings, so equal
passages are picked at the same places. At each scale (4, 8, 16, ... words) two
neighbouring picks with equal contexts propose their distance as a period. Within
text of a much shorter period nothing is picked; such regions are known from the
scales before, and those of one to three words from comparing neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotmill.llm.windows import WHITE_SPACE, RunHasher, WordHasher, mix, texts

#: A run holds its period at least this often, and at least LEAST_WORDS words.
LEAST_REPEATS = 4
LEAST_WORDS = 6

#: Periods below this many words are found by comparing each word with the one so many places on.
FIRST_SCALE = 4

_NOTHING = np.iinfo(np.uint64).max

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def _stretch(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The widest range around ``at`` whose words equal those ``period`` places on."""
    low, high, step = at, at, 32
    while high + period < len(words):
        same = words[high : high + step][: len(words) - high - period] == words[high + period : high + period + step]
        if not same.all():
            high += int(same.argmin())
            break
        high += len(same)
        step *= 2
    step = 32
    while low > 0:
        first = max(low - step, 0)
        same = words[first:low] == words[first + period : low + period]
        if not same.all():
            low -= int(same[::-1].argmin())
            break
        low = first
        step *= 2
    return low, high


def _repeats_within(words: np.ndarray, start: int, period: int) -> bool:
    """Whether the run's first period itself repeats a shorter passage."""
    left, factor = period, 2
    while left > 1:
        if left % factor:
            factor = factor + 1 if factor * factor <= left else left
            continue
        shorter = period // factor
        if np.array_equal(words[start : start + period], words[start + shorter : start + shorter + period]):
            return True
        while left % factor == 0:
            left //= factor
    return False


def _short_periods(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for period in range(1, FIRST_SCALE):
        same = np.concatenate([[False], words[:-period] == words[period:], [False]])
        turns = np.flatnonzero(same[1:] != same[:-1])
        start, end = turns[::2], turns[1::2]
        long = end - start >= (LEAST_REPEATS - 1) * period
        for low, high in zip(start[long].tolist(), end[long].tolist(), strict=True):
            if not _repeats_within(words, low, period):
                yield low, high + period, period


def _synchronising_set(names: np.ndarray, scale: int) -> np.ndarray:
    """Positions where the smallest name within ``scale`` places stands at either end."""
    low, size = names, 1
    while size < scale + 1:
        step = min(size, scale + 1 - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    at_end = (low == names[: len(low)]) | (low == names[scale : scale + len(low)])
    return np.flatnonzero(at_end & (low != _NOTHING))


def find_runs(words: np.ndarray, longest: int, hasher: RunHasher) -> list[tuple[int, int, int]]:
    """All (start, end, period) of runs of at least four periods in a sequence of word hashes.

    ``longest`` is an upper bound of a run's length. Every run of period p is met
    at the scale between p/2 and p: its picks recur every p words, and no sooner.
    """
    if len(words) < LEAST_REPEATS:
        return []
    runs = list(_short_periods(words))
    sums = hasher.sums(words)
    scale = FIRST_SCALE
    while LEAST_REPEATS * scale <= longest:
        at = np.arange(len(words) - scale + 1)
        names = hasher.runs(sums, at, at + scale)
        steps = np.zeros(len(names) + 1, np.int64)
        for start, end, period in runs:
            if LEAST_REPEATS * period <= scale <= end - start:
                steps[start] += 1
                steps[end - scale + 1] -= 1
        names[np.cumsum(steps[:-1]) > 0] = _NOTHING
        at = _synchronising_set(names, scale)
        at = at[at + 2 * scale <= len(words)]
        contexts = hasher.runs(sums, at, at + 2 * scale)
        order = np.argsort(contexts, kind="stable")
        at, contexts = at[order], contexts[order]
        period = np.diff(at)
        proposed = (contexts[1:] == contexts[:-1]) & (period >= scale) & (period < 2 * scale)
        at, period = at[:-1][proposed], period[proposed]
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        # Proposals this close lie in one stretch, of which the first is enough.
        first = np.ones(len(at), bool)
        first[1:] = (period[1:] != period[:-1]) | (np.diff(at) > 2 * scale)
        found = set()
        for place, length in zip(at[first].tolist(), period[first].tolist(), strict=True):
            low, high = _stretch(words, place, length)
            if high - low >= (LEAST_REPEATS - 1) * length and not _repeats_within(words, low, length):
                found.add((low, high + length, length))
        runs += sorted(found)
        scale *= 2
    return runs


def collapse_runs(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per document: the columns in ``keep`` as the struct ``document``, ``runs`` and ``collapsed``.

    A run is a stretch of words that repeats its first ``period`` words four times or
    more, is at least six words long and can't be extended; ``runs`` lists start (a word
    number), length and period, sorted by start and period. ``collapsed`` is the
    text with only the first period of each run, its words joined by single spaces.
    A null or blank text has no runs and collapses to an empty one; repeated
    documents are each reported.
    """
    rows = docs.select(F.struct(*keep).alias("document"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["document"], T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordHasher(bytes(set(range(256)) - set(WHITE_SPACE)))
        hasher = RunHasher()
        for batch in batches:
            found, collapsed = [], []
            for group in texts(batch.column("text")):
                words = splitter.words(group)
                count = len(words.bounds) - 1
                # A value of its own after each text keeps runs and contexts within one text.
                sequence = np.empty(len(words.hashes) + count, np.uint64)
                ends = words.bounds[1:] + np.arange(count)
                is_word = np.ones(len(sequence), bool)
                is_word[ends] = False
                sequence[is_word] = words.hashes
                sequence[ends] = mix(np.arange(count, dtype=np.uint64) + np.uint64(0xA5A5_0000_0000))
                starts = np.concatenate([[0], ends[:-1] + 1])
                runs = [r for r in find_runs(sequence, int(np.diff(words.bounds).max()), hasher) if r[1] - r[0] >= LEAST_WORDS]
                runs.sort(key=lambda r: (r[0], r[2]))
                steps = np.zeros(len(sequence) + 1, np.int64)
                of = np.searchsorted(starts, [r[0] for r in runs], "right") - 1
                by_text: dict[int, list[dict[str, int]]] = {}
                for (low, high, period), i in zip(runs, of.tolist(), strict=True):
                    steps[low + period] += 1
                    steps[high] -= 1
                    by_text.setdefault(i, []).append({"start": low - int(starts[i]), "length": high - low, "period": period})
                kept = np.cumsum(steps) == 0
                for i in range(count):
                    own = bytes(group.data[group.offsets[i] : group.offsets[i + 1]]).split()
                    if i in by_text:
                        own = compress(own, kept[starts[i] : ends[i]].tolist())
                    found.append(by_text.get(i, []))
                    collapsed.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(found, pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], names=schema.names)

    return rows.mapInArrow(collapse, schema)

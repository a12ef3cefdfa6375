"""Finding benchmark passages in a corpus by winnowing.

Of each run of ``WINDOW`` words only the smallest k-gram hash is kept, by the
same rule for documents and benchmark items. Two equal runs therefore always
share a kept hash, and only around shared hashes are whole runs compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotmill.llm.windows import RunHasher, WordHasher, covered, per_text, texts, window_minima

#: Words are runs of ASCII letters and digits (upper case counts as lower) and of all non-ASCII characters.
WORD_BYTES = bytes([*range(48, 58), *range(97, 123), *range(128, 256)])

WINDOW = 10
GRAM = 5

#: Benchmark text that is indexed and sent to the executors at a time.
BLOCK_BYTES = 16 << 20


@dataclass
class ItemIndex:
    """Runs of item words by length: sorted hashes, and for run i the items ``items[first[i]:first[i+1]]``."""

    anchors: np.ndarray
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    ids: list[str | None]


def _anchors(hasher: RunHasher, sums: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Where the kept k-grams of all windows start."""
    n = len(sums) - 1 - gram + 1
    if n <= window - gram:
        return np.zeros(0, np.int64)
    grams = hasher.runs(sums, np.arange(n), np.arange(n) + gram)
    return np.unique(window_minima(grams, window - gram + 1))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Positions of values in the sorted array known, -1 for those not in it."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def index_items(ids: list, column: pa.Array, window: int, gram: int) -> ItemIndex:
    """Index the runs of ``window`` words of all items; a shorter item is one run."""
    words_of, hasher = WordHasher(WORD_BYTES, lower_case=True), RunHasher(0xC2B2AE3D27D4EB4F)
    anchors, runs = [], {}
    for group in texts(column):
        words = words_of.words(group)
        sums = hasher.sums(words.hashes)
        for i, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            size = min(high - low, window)
            if size:
                start = np.arange(low, high - size + 1)
                runs.setdefault(int(size), []).append((hasher.runs(sums, start, start + size), group.first + i))
            if size == window:
                own = hasher.sums(words.hashes[low:high])
                at = _anchors(hasher, own, window, gram)
                anchors.append(hasher.runs(own, at, at + gram))
    packed = {}
    for size, found in runs.items():
        pairs = np.unique(np.stack([np.concatenate([h for h, _ in found]),
                                    np.concatenate([np.full(len(h), i, np.uint64) for h, i in found])]), axis=1)
        hashes, first = np.unique(pairs[0], return_index=True)
        packed[size] = hashes, np.append(first, pairs.shape[1]), pairs[1].astype(np.int64)
    return ItemIndex(np.unique(np.concatenate(anchors)) if anchors else np.zeros(0, np.uint64), packed,
                     [None if i is None else str(i) for i in ids])


class Matcher:
    """Finds the runs of an index in the documents of Arrow columns."""

    def __init__(self, index: ItemIndex, window: int, gram: int):
        self._index, self._window, self._gram = index, window, gram
        self._words, self._hasher = WordHasher(WORD_BYTES, lower_case=True), RunHasher(0xC2B2AE3D27D4EB4F)

    def hits(self, column: pa.Array) -> Iterator[tuple[int, list[tuple[int, int]], list[str]]]:
        """For each text: its number of words, the hit ranges of words, and the items found."""
        for group in texts(column):
            words = self._words.words(group)
            sums, total = self._hasher.sums(words.hashes), len(words.hashes)
            starts, ends, found = [], [], []
            for size, (hashes, first, items) in self._index.runs.items():
                if size == self._window:
                    at = _anchors(self._hasher, sums, self._window, self._gram)
                    at = at[_among(self._hasher.runs(sums, at, at + self._gram), self._index.anchors) >= 0]
                    at = np.unique(np.add.outer(at, -np.arange(self._window - self._gram + 1)))
                else:
                    at = np.arange(total)
                at = at[(at >= 0) & (at + size <= total)]
                of = np.searchsorted(words.bounds, at, "right") - 1
                within = at + size <= words.bounds[of + 1]
                at, of = at[within], of[within]
                run = _among(self._hasher.runs(sums, at, at + size), hashes)
                at, of, run = at[run >= 0], of[run >= 0], run[run >= 0]
                starts.append(at)
                ends.append(at + size)
                if len(run):
                    pairs = np.unique(np.stack([of, run]), axis=1)
                    n = first[pairs[1] + 1] - first[pairs[1]]
                    place = np.repeat(first[pairs[1]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    found.append(np.stack([np.repeat(pairs[0], n), items[place]]))
            start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
            end = np.concatenate(ends) if ends else start
            hit = covered(total, start, end)
            any_hit = per_text(hit, words.bounds) > 0
            found = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
            for i, (low, high) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
                if not any_hit[i]:
                    yield high - low, [], []
                    continue
                turns = np.flatnonzero(np.diff(np.concatenate([[False], hit[low:high], [False]]).astype(np.int8)))
                ids = {self._index.ids[j] for j in found[1, slice(*np.searchsorted(found[0], [i, i + 1]))]}
                yield high - low, list(zip(turns[::2].tolist(), turns[1::2].tolist(), strict=True)), sorted(ids - {None})


SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])


def _blocks(items: DataFrame, id_column: str, text_column: str, block_bytes: int) -> Iterator[tuple[list, pa.Array]]:
    """The items in blocks of about block_bytes, each small enough for the driver."""
    items = items.select(F.col(id_column).alias("item"), F.col(text_column).alias("text"))
    size = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // block_bytes + 1
    for block in range(count):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block).toArrow()
        yield part.column("item").to_pylist(), pa.concat_arrays(part.column("text").cast(pa.large_string()).chunks or [pa.array([], pa.large_string())])


def _join_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and joined[-1][1] >= start:
            joined[-1] = joined[-1][0], max(joined[-1][1], end)
        else:
            joined.append((start, end))
    return joined


def find_contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", doc_text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, gram: int = GRAM,
                       block_bytes: int = BLOCK_BYTES, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``doc_id``, the columns in ``keep``, ``n_words``, ``spans``, ``items``.

    ``spans`` are the ranges of words (end exclusive) inside any run of ``window``
    consecutive words of an item, ``items`` the ids of the items with such runs as
    sorted strings. An item of fewer words is one run; one without words, or a null
    text, has none. An item without id marks words but is not listed; items that
    share an id count as one. Repeated documents are each reported. A benchmark
    above ``block_bytes`` is matched block by block, each pass adding its hits.
    """
    spark = docs.sparkSession
    carried = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]
    out = docs.select(F.col(doc_id).alias("doc_id"), F.col(doc_text).alias("text"), *carried, F.lit(0).cast("long").alias("n_words"),
                      F.array().cast(T.ArrayType(SPAN)).alias("spans"), F.array().cast("array<string>").alias("items"))
    for ids, column in _blocks(items, item_id, item_text, block_bytes):
        index = spark.sparkContext.broadcast(cloudpickle.dumps(index_items(ids, column, window, gram)))

        def match(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(cloudpickle.loads(index.value), window, gram)
            for batch in batches:
                n_words, spans, names = [], batch.column("spans").to_pylist(), batch.column("items").to_pylist()
                for i, (n, new_spans, new_items) in enumerate(matcher.hits(batch.column("text"))):
                    n_words.append(n)
                    if new_spans:
                        old = [(x["start"], x["end"]) for x in spans[i]]
                        spans[i] = [{"start": a, "end": b} for a, b in _join_spans(old + new_spans)]
                        names[i] = sorted({*names[i], *new_items})
                new = {"n_words": n_words, "spans": spans, "items": names}
                yield pa.RecordBatch.from_arrays([pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name)
                                                  for f in batch.schema], schema=batch.schema)

        out = out.mapInArrow(match, out.schema)
    return out.select("doc_id", *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], "n_words", "spans", "items")

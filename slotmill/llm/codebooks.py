"""Product codes of vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks come from Lloyd's algorithm on integers. Parts and entries each stand
in a tree of bounding boxes, and pairs of tree nodes are compared: entries whose box
is farther than another's farthest corner are dropped, and once one entry is left for
a node, all its parts are assigned at once by their stored sum. Only parts in leaves
with several entries left are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotmill.session import materialize

#: Components become whole numbers of this fraction of one.
SCALE = 256

#: Leaves of the tree over a batch's parts hold about this many.
LEAF = 16


class BoxTree:
    """A balanced tree over points: level by level, each node's range in ``order``, its bounding box and its sum."""

    def __init__(self, points: np.ndarray, leaf: int):
        depth = max(len(points) // leaf, 1).bit_length() - 1
        if leaf == 1 and len(points) > 1 << depth:
            depth += 1
        self.order = np.arange(len(points))
        self.ranges, self.low, self.high = [], [], []
        for level in range(depth + 1):
            ranges = (np.arange((1 << level) + 1) * len(points)) >> level
            filled = np.diff(ranges) > 0
            starts = ranges[:-1][filled]
            low = np.zeros((1 << level, points.shape[1]), points.dtype)
            high = low.copy()
            low[filled] = np.minimum.reduceat(points[self.order], starts)
            high[filled] = np.maximum.reduceat(points[self.order], starts)
            self.ranges.append(ranges)
            self.low.append(low)
            self.high.append(high)
            if level < depth:
                node = np.repeat(np.arange(1 << level), np.diff(ranges))
                widest = (high - low).argmax(axis=1)
                self.order = self.order[np.lexsort((points[self.order, widest[node]], node))]
        sums = np.zeros((len(points) + 1, points.shape[1]), np.int64)
        np.cumsum(points[self.order], axis=0, out=sums[1:])
        self._sums = sums

    @property
    def depth(self) -> int:
        return len(self.ranges) - 1

    def sums(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._sums[end] - self._sums[start]


def _expand(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``start`` and hold ``count`` numbers."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def assign_parts(points: np.ndarray, entries: np.ndarray, entry_tree: BoxTree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point (the lower number of equally near ones), and each entry's sum and count of points."""
    codes = np.empty(len(points), np.int64)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    tree = BoxTree(points, LEAF)
    level = entry_level = 0
    nodes, rivals = np.zeros(1, np.int64), np.zeros(1, np.int64)
    while True:
        low, high = tree.low[level][nodes], tree.high[level][nodes]
        entry_low, entry_high = entry_tree.low[entry_level][rivals], entry_tree.high[entry_level][rivals]
        gap = np.maximum(np.maximum(entry_low - high, low - entry_high), 0)
        reach = np.maximum(entry_high - low, high - entry_low)
        first = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
        sizes = np.diff(np.append(first, len(nodes)))
        bound = np.minimum.reduceat((reach * reach).sum(axis=1), first)
        near = (gap * gap).sum(axis=1) <= np.repeat(bound, sizes)
        nodes, rivals = nodes[near], rivals[near]
        if entry_level == entry_tree.depth:
            first = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
            sizes = np.diff(np.append(first, len(nodes)))
            sure = first[sizes == 1]
            start, end = tree.ranges[level][nodes[sure]], tree.ranges[level][nodes[sure] + 1]
            entry = entry_tree.order[entry_tree.ranges[-1][rivals[sure]]]
            np.add.at(sums, entry, tree.sums(start, end))
            np.add.at(counts, entry, end - start)
            codes[tree.order[_expand(start, end - start)]] = np.repeat(entry, end - start)
            left = np.repeat(sizes > 1, sizes)
            nodes, rivals = nodes[left], rivals[left]
            if not len(nodes):
                return codes, sums, counts
            if level == tree.depth:
                break
        # Each pair of nodes gives way to the pairs of their children.
        if level < tree.depth:
            level += 1
            runs = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
            sizes = np.diff(np.append(runs, len(nodes)))
            twice = _expand(np.repeat(runs, 2), np.repeat(sizes, 2))
            side = np.repeat(np.tile([0, 1], len(runs)), np.repeat(sizes, 2))
            nodes, rivals = 2 * nodes[twice] + side, rivals[twice]
        if entry_level < entry_tree.depth:
            entry_level += 1
            nodes, rivals = np.repeat(nodes, 2), np.repeat(2 * rivals, 2) + np.tile([0, 1], len(rivals))
            filled = np.diff(entry_tree.ranges[entry_level])[rivals] > 0
            nodes, rivals = nodes[filled], rivals[filled]
    first = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
    sizes = np.diff(np.append(first, len(nodes)))
    start = tree.ranges[level][nodes[first]]
    count = tree.ranges[level][nodes[first] + 1] - start
    unsure = tree.order[_expand(start, count)]
    choices = np.repeat(sizes, count)
    entry = entry_tree.order[entry_tree.ranges[-1][rivals[_expand(np.repeat(first, count), choices)]]]
    apart = np.repeat(points[unsure], choices, axis=0) - entries[entry]
    ranked = (apart * apart).sum(axis=1) * len(entries) + entry
    entry = np.minimum.reduceat(ranked, np.cumsum(choices) - choices) % len(entries)
    codes[unsure] = entry
    np.add.at(sums, entry, points[unsure])
    np.add.at(counts, entry, 1)
    return codes, sums, counts


def _whole_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """The vectors' components as whole numbers: part, vector, place within the part."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(values * SCALE).astype(np.int64)
    return np.ascontiguousarray(whole.reshape(len(vectors), parts, -1).transpose(1, 0, 2))


def compress_vectors(rows: DataFrame, vec_id: str, vector: str, keep: tuple[str, ...], parts: int = 16, entries: int = 64,
                     rounds: int = 2) -> tuple[np.ndarray, DataFrame]:
    """The codebooks (part, entry, component) and one row per usable vector: the columns in ``keep`` as the struct ``row``, ``code``, ``error``.

    A vector is usable if it isn't null, has only finite components and is as long as
    the one with the smallest ``vec_id``; others yield no row. Its length must be a multiple of ``parts``.
    The codebooks start as the vectors with the smallest ids (fewer than ``entries`` if
    there are fewer) and are refined ``rounds`` times. ``code`` has one byte per part, ``error`` is the squared distance
    to the chosen entries in units of 1/256; components up to about a million in size keep it exact.
    Repeated rows each get their code; without usable vectors, the codebooks and the result are empty.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code is one byte, so there can be 1 to 256 entries")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select(
        F.struct(*keep).alias("row"), F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    first = usable.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).toArrow()
    schema = T.StructType([usable.schema["row"], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    if not first.num_rows:
        return np.zeros((parts, 0, 0), np.int64), rows.sparkSession.createDataFrame([], schema)
    vectors = first.column("vector").combine_chunks()
    length = len(vectors[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    usable = usable.where(F.size("vector") == length)
    books = _whole_parts(vectors.filter(pa.compute.equal(pa.compute.list_value_length(vectors), length)), parts)

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            trees = [BoxTree(book, 1) for book in books]
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                if batch.num_rows:
                    for part, points in enumerate(_whole_parts(batch.column("vector"), parts)):
                        _, more, n = assign_parts(points, books[part], trees[part])
                        sums[part] += more
                        counts[part] += n
            totals = np.concatenate([sums, counts[:, :, None]], axis=2).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], names=["place", "total"])

        totals = usable.select("vector").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        found = np.zeros(totals.num_rows, np.int64)
        found[totals.column("place").to_numpy()] = totals.column("total").to_numpy()
        found = found.reshape(*books.shape[:2], -1)
        count = found[:, :, -1:]
        books = np.where(count > 0, found[:, :, :-1] // np.maximum(count, 1), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [BoxTree(book, 1) for book in books]
        for batch in batches:
            codes, error = np.zeros((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, np.int64)
            if batch.num_rows:
                for part, points in enumerate(_whole_parts(batch.column("vector"), parts)):
                    code, _, _ = assign_parts(points, books[part], trees[part])
                    apart = points - books[part][code]
                    error += (apart * apart).sum(axis=1)
                    codes[:, part] = code
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                                             names=schema.names)

    return books, materialize(usable.select("row", "vector").mapInArrow(encode, schema), "codes")

"""Removing passages that occur more than once in a corpus, whatever document they are in.

A passage is a window of a fixed number of words or bytes. All windows that share
their smallest k-gram form a stretch. Stretches that repeat as a whole are settled
by one hash. Where a k-gram repeats but its stretch doesn't (where copied passages
begin, end or were edited), the stretches with that k-gram meet in one reference
block, which is searched for repeated windows: by Lempel-Ziv factors for words
(``factors``), by a suffix array for bytes (``suffixes``).

A frequent k-gram would make too large a block. Its stretches are split by where in
their windows the k-gram stands: all windows of a part then share a longer passage than the k-gram, by
which the parts are grouped and settled anew. Parts of a single window are settled for certain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmill.llm.factors import repeated_by_factors
from slotmill.llm.suffixes import repeated_by_suffixes
from slotmill.llm.windows import WHITE_SPACE, RunHasher, Texts, WordHasher, covered, mix, texts, window_minima
from slotmill.session import materialize

#: Stretches of k-grams with more contents than this are split before they are compared.
BLOCK_STRETCHES = 256

#: Into how many parts at most a stretch is split at a time. A copy with one edit has only one part that isn't settled at once.
PARTS = 4

#: Reference blocks are searched together up to about this many bytes.
BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class Unit:
    """What windows count: words or bytes, the window's length, that of its k-grams, and the search within a reference block."""

    words: bool
    window: int
    gram: int
    search: Callable[[list[bytes], np.ndarray, np.ndarray, int], np.ndarray]


WORDS = Unit(words=True, window=35, gram=6, search=repeated_by_factors)
BYTES = Unit(words=False, window=400, gram=40, search=repeated_by_suffixes)


class _Reader:
    """Units of texts as hashes, with the place of each in the bytes."""

    def __init__(self, unit: Unit):
        self.unit, self.hasher = unit, RunHasher(0xA0761D6478BD642F)
        self._words = WordHasher(bytes(set(range(256)) - set(WHITE_SPACE)))
        self._bytes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xE7037ED1A0B428DB))

    def read(self, group: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, starts and ends of all units, and the range of units of each text."""
        if self.unit.words:
            found = self._words.words(group)
            return found.hashes, found.start, found.end, found.bounds
        places = np.arange(len(group.data))
        return self._bytes[group.data], places, places + 1, group.offsets

    def stretches(self, hashes: np.ndarray, bounds: np.ndarray, places: int | None = None) -> tuple[np.ndarray, ...]:
        """Per stretch: its text, its first window, its number of windows, and the hashes of its k-gram and its content.

        With ``places``, a stretch ends where its k-gram has moved to the next so many places within the
        window, and the hash is that of all that such windows share around the k-gram.
        """
        window, gram = self.unit.window, self.unit.gram
        most = window - gram
        places = places or most + 1
        starts = np.arange(max(len(hashes) - window + 1, 0))
        if not len(starts):
            return (starts,) * 3 + (hashes[:0],) * 2
        sums = self.hasher.sums(hashes)
        grams = np.arange(len(hashes) - gram + 1)
        grams = self.hasher.runs(sums, grams, grams + gram)
        anchor = window_minima(grams, window - gram + 1)
        of = np.searchsorted(bounds, starts, "right") - 1
        valid = starts + window <= bounds[of + 1]
        starts, anchor, of = starts[valid], anchor[valid], of[valid]
        part = (anchor - starts) // places
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (of[1:] != of[:-1]) | (part[1:] != part[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(starts)))
        start, at = starts[first], anchor[first]
        content = self.hasher.runs(sums, start, start + count - 1 + window)
        content = mix(content + mix((at - start).astype(np.uint64) * np.uint64(1 << 20) + count.astype(np.uint64)))
        least = part[first] * places
        shared = self.hasher.runs(sums, at - least, at - np.minimum(least + places - 1, most) + window)
        return of[first], start - bounds[of[first]], count, shared, content


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _find_stretches(rows: DataFrame, unit: Unit) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(unit)
        for batch in batches:
            keys = batch.column("row").to_numpy()
            for group in texts(batch.column("text")):
                hashes, _, _, bounds = reader.read(group)
                of, start, count, gram, content = reader.stretches(hashes, bounds)
                yield pa.RecordBatch.from_arrays([pa.array(keys[group.first + of]), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                                                  _signed(gram), _signed(content)], names=["row", "start", "count", "gram", "content"])

    return rows.mapInArrow(find, "row long, start int, count int, gram long, content long")


def _listed(batches: Iterator[pa.RecordBatch], reader: _Reader) -> Iterator[tuple]:
    """For each text: its row, its group of texts with the units read, its number in the group, and the columns of its ``stretches``."""
    for batch in batches:
        for group in texts(batch.column("text")):
            units = reader.read(group)
            for i in range(len(group.offsets) - 1):
                flat = batch.column("stretches")[group.first + i].values
                columns = {name: flat.field(name).to_numpy(zero_copy_only=False) for name in ("start", "count", "gram", "known")}
                yield batch.column("row")[group.first + i].as_py(), group, units, i, columns


def _cut_pieces(rows: DataFrame, unit: Unit) -> DataFrame:
    """The listed ``stretches`` of each text as pieces of it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, group, (_, first, last, bounds), i, listed in _listed(batches, _Reader(unit)):
            low = listed["start"].astype(np.int64) + bounds[i]
            high = low + listed["count"] - 1 + unit.window
            if unit.words:
                pieces = [b" ".join([group.data[a:b].tobytes() for a, b in zip(first[x:y].tolist(), last[x:y].tolist(), strict=True)])
                          for x, y in zip(low.tolist(), high.tolist(), strict=True)]
            else:
                pieces = [group.data[x:y].tobytes() for x, y in zip(low.tolist(), high.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(listed["gram"]), pa.array(np.full(len(low), row)), pa.array(listed["start"]), pa.array(listed["count"]),
                                              pa.array(listed["known"]), pa.array(pieces, pa.binary())], names=["gram", "row", "start", "count", "known", "piece"])

    return rows.mapInArrow(find, "gram long, row long, start int, count int, known boolean, piece binary")


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Pieces sorted by k-gram, in tables of about ``BLOCK_BYTES`` that part no k-gram's pieces."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        grams = rest.column("gram").to_numpy()
        edges = np.flatnonzero(grams[1:] != grams[:-1]) + 1
        size = np.cumsum([len(piece) for chunk in rest.column("piece").chunks for piece in chunk.to_pylist()])
        done = 0
        for edge, following in zip(edges.tolist(), [*edges[1:].tolist(), len(grams)], strict=True):
            if size[following - 1] - (size[done - 1] if done else 0) > BLOCK_BYTES:
                yield rest.slice(done, edge - done)
                done = edge
        rest = rest.slice(done)
    if rest is not None and len(rest):
        yield rest


def _search_blocks(pieces: DataFrame, unit: Unit) -> DataFrame:
    """``(row, start, count)``: runs of windows of the unknown pieces that start elsewhere in their reference block too."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _whole_blocks(batches):
            count = block.column("count").to_numpy().astype(np.int64)
            repeated = unit.search(block.column("piece").to_pylist(), block.column("gram").to_numpy(), count, unit.window)
            repeated &= ~np.repeat(block.column("known").to_numpy(), count)
            of = np.repeat(np.arange(len(count)), count)
            at = np.flatnonzero(repeated)
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) > 1) | (np.diff(of[at]) > 0)
            first = np.flatnonzero(new)
            piece = of[at[first]]
            start = block.column("start").to_numpy()[piece] + at[first] - (np.cumsum(count) - count)[piece]
            yield pa.RecordBatch.from_arrays([pa.array(block.column("row").to_numpy()[piece]), pa.array(start.astype(np.int32)),
                                              pa.array(np.diff(np.append(first, len(at))).astype(np.int32))], names=["row", "start", "count"])

    return pieces.repartition("gram").sortWithinPartitions("gram").mapInArrow(find, "row long, start int, count int")


def _split_stretches(pieces: DataFrame, unit: Unit, places: int) -> DataFrame:
    """The pieces split into parts whose k-gram stands at one of ``places`` places of the window, as stretches with their ``piece``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(unit)
        for batch in batches:
            for group in texts(batch.column("piece")):
                hashes, first, last, bounds = reader.read(group)
                of, start, count, gram, content = reader.stretches(hashes, bounds, places)
                low = bounds[of] + start
                data, ends = group.data.tobytes(), last[low + count - 2 + unit.window]
                parts = [data[x:y] for x, y in zip(first[low].tolist(), ends.tolist(), strict=True)]
                whole = batch.take(pa.array(group.first + of))
                start = whole.column("start").to_numpy() + start
                yield pa.RecordBatch.from_arrays([whole.column("row"), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), whole.column("known"),
                                                  _signed(gram), _signed(content), pa.array(parts, pa.binary())],
                                                 names=["row", "start", "count", "known", "gram", "content", "piece"])

    return pieces.mapInArrow(find, "row long, start int, count int, known boolean, gram long, content long, piece binary")


def _settle(stretches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stretches that occur more than once as a whole, and one of each content where parts of others may be repeated.

    Those that are ``known`` to be repeated only serve to be compared with. ``contents`` is the number of contents with the same k-gram.
    """
    often = stretches.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    shared = materialize(stretches.join(often, "gram"), "shared")
    one = F.struct(*[c for c in stretches.columns if c not in ("gram", "content", "known")])
    contents = shared.groupBy("gram", "content").agg(F.count("*").alias("n"), F.bool_or("known").alias("known"), F.min(one).alias("one"))
    contents = materialize(contents, "contents")
    whole = shared.where("not known").join(contents.where("n > 1").select("gram", "content"), ["gram", "content"], "left_semi")
    known = F.col("known") | (F.col("n") > 1)
    unsettled = contents.groupBy("gram").agg(F.count("*").alias("contents"), F.bool_and(known).alias("settled")).where("contents > 1 and not settled")
    return whole.select("row", "start", "count"), contents.join(unsettled.select("gram", "contents"), "gram").select("one.*", "gram", known.alias("known"), "contents")


def _repeated_spans(rows: DataFrame, placed: DataFrame, unit: Unit, block_stretches: int) -> DataFrame:
    """``(row, start, count)``: runs of ``count`` windows from ``start`` on that occur elsewhere too.

    ``placed`` holds the same rows, partitioned by ``row``.
    """
    stretches = materialize(_find_stretches(rows, unit).withColumn("known", F.lit(False)), "stretches")
    found, unsettled = _settle(stretches)
    small, large = F.col("contents") <= block_stretches, F.col("contents") > block_stretches

    def pieces_of(texts_of_rows: DataFrame, which: Column) -> DataFrame:
        lists = unsettled.where(which).groupBy("row").agg(F.collect_list(F.struct("start", "count", "gram", "known")).alias("stretches"))
        return _cut_pieces(texts_of_rows.join(lists, "row"), unit)

    pieces = pieces_of(placed, small)
    places = unit.window - unit.gram + 1
    if not unsettled.where(large).isEmpty():
        parts = pieces_of(rows, large)
        while parts is not None:
            places = -(-places // PARTS)
            whole, rest = _settle(materialize(_split_stretches(parts, unit, places), "parts"))
            found = found.unionByName(whole)
            pieces = pieces.unionByName(rest.where(small).select(*pieces.columns))
            parts = None if places == 1 or rest.where(large).isEmpty() else rest.where(large)
    return found.unionByName(_search_blocks(pieces, unit))


def remove_repeats(docs: DataFrame, unit: Unit, keep: tuple[str, ...] = ("doc_id",), text: str = "text",
                   block_stretches: int = BLOCK_STRETCHES) -> DataFrame:
    """One row per document: the columns in ``keep`` as the struct ``document``, ``n``, ``n_removed``, ``n_spans`` and ``kept``.

    Removed is every word or byte in a window that also starts anywhere else, in the same
    document or another; all copies go. ``kept`` holds the other words joined by
    spaces, or the other bytes. Documents shorter than a window stay whole; a null text is empty.
    """
    text_bytes = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct(*keep).alias("document"), text_bytes.alias("text"), F.xxhash64(*keep, text_bytes).alias("row"))
    # Both joins read every column of this one shuffle, so Spark runs it once; the texts are moved and stored no second time.
    placed = rows.repartition("row")
    spans = _repeated_spans(rows, placed, unit, block_stretches).groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))
    joined = placed.join(spans, "row", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(unit)
        for batch in batches:
            out = []
            for group in texts(batch.column("text")):
                _, first, last, bounds = reader.read(group)
                for i, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    starts, counts = batch.column("starts")[group.first + i], batch.column("counts")[group.first + i]
                    gone = np.zeros(high - low, bool)
                    if starts.is_valid:
                        start = starts.values.to_numpy().astype(np.int64)
                        gone = covered(high - low, start, start + counts.values.to_numpy() - 1 + unit.window)
                    if unit.words:
                        data = group.data.tobytes() if i == 0 else data
                        stay = np.flatnonzero(~gone) + low
                        kept = b" ".join([data[a:b] for a, b in zip(first[stay].tolist(), last[stay].tolist(), strict=True)])
                    else:
                        kept = group.data[low:high][~gone].tobytes()
                    runs = int((gone[1:] & ~gone[:-1]).sum()) + int(gone[:1].sum())
                    out.append((high - low, int(gone.sum()), runs, kept))
            n, removed, runs, kept = zip(*out, strict=True) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                                              pa.array(kept, pa.binary())], names=["document", "n", "n_removed", "n_spans", "kept"])

    document = rows.schema["document"].dataType.simpleString()
    return joined.mapInArrow(cut, f"document {document}, n long, n_removed long, n_spans long, kept binary")

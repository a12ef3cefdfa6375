"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A 64-bit fingerprint is cut into blocks. Fingerprints that differ in few bits
leave some blocks untouched, so they are joined on combinations of equal blocks
and then checked bit by bit. Blocks shared by very many fingerprints (large
groups of near copies) are linked through the fingerprints that lie between
two close ones instead, which needs no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmill.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2

#: Equal blocks with up to this many fingerprints are compared pair by pair.
PAIRWISE = 32

#: Shingles that are counted at a time.
SHINGLES = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if over half the shingles' XXH64 hashes have it.

    Words are separated by ASCII white space, A-Z count as lower case, and repeated
    shingles count each time. A text of fewer words is one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends[size - 1:] - 1).tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(ends), SHINGLES):
        hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[i:i + SHINGLES], ends[i:i + SHINGLES], strict=False)], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` of ``docs`` in one struct column ``document``, and the fingerprint of each text as a signed 64-bit integer."""
    rows = docs.select(F.struct(*keep).alias("document"), F.col(text).alias("text"), F.lit(0).cast("long").alias("fingerprint"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(found.view(np.int64))], names=["document", "fingerprint"])

    return rows.mapInArrow(add, rows.drop("text").schema)


def _block_keys(value: Column, max_bits: int) -> Column:
    """What is left of a fingerprint when any ``max_bits`` of ``2 * max_bits`` blocks are blanked, with the choice's number."""
    blocks = max(2 * max_bits, 1)
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - max_bits)):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("choice"), value.bitwiseAND(F.lit(signed).cast("long")).alias("bits")))
    return F.array(*keys)


def _between(value: Column, max_bits: int) -> Column:
    """The fingerprint and all others up to half of ``max_bits`` away: two close ones always share one of these."""
    flips = [0]
    for n in range(1, max_bits // 2 + 1):
        flips += [sum(1 << b for b in bits) for bits in combinations(range(64), n)]
    signed = [x - (1 << 64) if x >> 63 else x for x in flips]
    return F.transform(F.array(*[F.lit(x).cast("long") for x in signed]), lambda x: value.bitwiseXOR(x))


def links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``(high, low)`` that connect all distinct ``fingerprint`` values which differ in at most ``max_bits`` bits.

    ``max_bits`` must be even, as the values between two close ones are halfway.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    keyed = values.select("fingerprint", F.explode(_block_keys(F.col("fingerprint"), max_bits)).alias("key")).select("fingerprint", "key.*")
    shared = keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
    keyed = materialize(keyed.join(shared, ["choice", "bits"]), "blocks")
    few = keyed.where(F.col("n") <= PAIRWISE)
    a, b = few.select("choice", "bits", F.col("fingerprint").alias("high")), few.select("choice", "bits", F.col("fingerprint").alias("low"))
    close = F.bit_count(F.col("high").bitwiseXOR(F.col("low"))) <= max_bits
    pairs = a.join(b, ["choice", "bits"]).where((F.col("high") > F.col("low")) & close).select("high", "low")
    many = keyed.where(F.col("n") > PAIRWISE).select("fingerprint").distinct()
    near = many.select("fingerprint", F.explode(_between(F.col("fingerprint"), max_bits)).alias("between"))
    # At most 65 fingerprints lie one bit from any value, so these groups stay small whatever the data.
    stars = near.groupBy("between").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    stars = stars.select(F.array_min("all").alias("low"), F.explode("all").alias("high")).where("high > low").select("high", "low")
    return pairs.unionByName(stars).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(high, low)`` but the roots; a root is its component's lowest node.

    Each round links all neighbours of a node to the lowest of them, first the higher
    ones, then the lower ones, until only stars are left. Rounds are stored, so a
    lost executor costs one round at most.
    """
    edges, before = materialize(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(edges.select(F.col("low").alias("u"), F.col("high").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = both.join(lowest, "u").where("v > u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        lowest = edges.groupBy("high").agg(F.min("low").alias("m"))
        joined = edges.join(lowest, "high").select(F.explode(F.array(F.struct("low", "m"), F.struct(F.col("high").alias("low"), "m"))).alias("e"))
        edges = materialize(joined.select(F.col("e.low").alias("high"), F.col("e.m").alias("low")).where("high > low").distinct(), "links")


def _groups(stored: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, root)`` for the fingerprints that are linked to a lower one."""
    return components(links(stored.select("fingerprint").distinct(), max_bits)).withColumnRenamed("node", "fingerprint")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id of all documents reachable over links. Null and
    blank texts have fingerprint 0 and are linked like others; documents without an
    id keep their row and take part, but never name a component unless all lack ids.
    """
    stored = materialize(fingerprints(docs, [doc_id], text, shingle_words).select(F.col("document")[doc_id].alias("doc_id"), "fingerprint"), "fingerprints")
    roots = _groups(stored, max_bits)
    values = stored.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).join(roots, "fingerprint", "left")
    values = materialize(values.withColumn("root", F.coalesce("root", "fingerprint")), "groups")
    first = values.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = values.join(first, "root").select("fingerprint", "component_id")
    return stored.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the one with the smallest id stays (one without id if all lack it)."""
    stored = materialize(fingerprints(docs, docs.columns, text, shingle_words).withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    narrow = stored.select("fingerprint", "row", F.col("document")[doc_id].alias("id"))
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    values = narrow.groupBy("fingerprint").agg(F.min(order).alias("best")).join(_groups(stored, max_bits), "fingerprint", "left")
    kept = values.groupBy(F.coalesce("root", "fingerprint").alias("root")).agg(F.min("best").alias("best")).select("best.row")
    return stored.join(kept, "row", "left_semi").select(*[F.col("document")[c].alias(c) for c in docs.columns])

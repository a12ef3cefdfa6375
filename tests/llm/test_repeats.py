"""Repeated passages in made-up texts against a count of all windows, and toxic documents against their labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotmill.llm import queries, repeats
from slotmill.llm.factors import repeated_by_factors
from slotmill.llm.suffixes import repeated_by_suffixes, sort_suffixes


def test_searches_of_a_block_against_all_windows():
    rng = random.Random(4)
    for _ in range(500):
        window, shared, pieces = rng.choice([8, 10]), [rng.choice("ab") for _ in range(30)], []
        for _ in range(rng.randrange(1, 7)):
            at = rng.randrange(20)
            pieces.append(shared[at:at + rng.randrange(8)] + [rng.choice("abcd") for _ in range(window)] + shared[at:at + 20])
        windows = [tuple(p[i:i + window]) for p in pieces for i in range(len(p) - window + 1)]
        often, counts, keys = Counter(windows), np.array([len(p) - window + 1 for p in pieces]), np.zeros(len(pieces), np.int64)
        for search, gap in ((repeated_by_factors, " "), (repeated_by_suffixes, "")):
            found = search([gap.join(p).encode() for p in pieces], keys, counts, window)
            assert found.tolist() == [often[w] > 1 for w in windows], (search, pieces)


def test_order_of_suffixes():
    rng = random.Random(5)
    for text in [b"", b"a", b"aaaa", *(bytes(rng.choice(b"\x00ab\xff") for _ in range(40)) for _ in range(300))]:
        assert sort_suffixes(text, len(text) + 1).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize(("unit", "block_stretches"), [(repeats.WORDS, 256), (repeats.BYTES, 256), (repeats.WORDS, 2), (repeats.BYTES, 2)])
def test_repeats_against_all_windows(spark, unit, block_stretches):
    rng = random.Random(9)
    words = [f"w{i}é"[: rng.randrange(2, 6)] for i in range(400)]
    shared = [rng.choice(words) for _ in range(600)]
    made_up = [None, "", "  one\x0btwo ", "same " * 300, " ".join(shared), " ".join(shared)]
    for _ in range(50):
        own = [rng.choice(words) for _ in range(rng.randrange(200))]
        at, length = rng.randrange(500), rng.choice([0, 34, 35, 36, 130, 200])
        own[len(own) // 2:len(own) // 2] = shared[at:at + length]
        made_up.append(" ".join(own))
    items = [t.encode().split() if unit.words else t.encode() for t in (x or "" for x in made_up)]
    runs = [[x[i:i + unit.window] if not unit.words else tuple(x[i:i + unit.window]) for i in range(len(x) - unit.window + 1)] for x in items]
    often = Counter(r for x in runs for r in x)
    docs = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string").repartition(4)
    found = {r.document.doc_id: r for r in repeats.remove_repeats(docs, unit, block_stretches=block_stretches).collect()}
    assert len(found) == len(made_up)
    for i, x in enumerate(items):
        gone = {j for s, r in enumerate(runs[i]) if often[r] > 1 for j in range(s, s + unit.window)}
        left = [x[j:j + 1] if not unit.words else x[j] for j in range(len(x)) if j not in gone]
        row = found[i]
        assert (row.n, row.n_removed, row.n_spans) == (len(x), len(gone), sum(j - 1 not in gone for j in gone)), i
        assert bytes(row.kept) == (b" " if unit.words else b"").join(left)
    assert repeats.remove_repeats(docs.limit(0), unit).count() == 0


@pytest.mark.parametrize("unit", [repeats.WORDS, repeats.BYTES])
def test_copies_with_edits_are_compared_in_few_parts(spark, monkeypatch, unit):
    rng = random.Random(2)
    shared = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    made_up = [" ".join([*shared[:i], f"edit{i}", *shared[i + 1:]]) for i in range(150, 250)]
    compared = []

    def counted(pieces, *args):
        compared.append((split(pieces, *args).count(), pieces.agg(F.sum("count")).first()[0]))
        return split(pieces, *args)

    split = repeats._split_stretches
    monkeypatch.setattr(repeats, "_split_stretches", counted)
    docs = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    found = repeats.remove_repeats(docs, unit, block_stretches=4).collect()
    # Only each document's own edit stays, which is found without a comparison of every window around it.
    gone = {r.document.doc_id: r.n_removed for r in found}
    items = [t.split() if unit.words else t for t in made_up]
    assert compared and max(parts for parts, _ in compared) <= max(windows for _, windows in compared) / 5
    assert all(gone[i] >= len(x) - (1 if unit.words else len("edit000")) for i, x in enumerate(items))


def test_toxic_documents(spark, sf_small):
    found = queries.toxic_documents(spark, sf_small).withColumnRenamed("toxic", "found")
    right = found.join(spark.read.parquet(f"{sf_small}/labels.parquet"), "doc_id").agg(F.avg((F.col("found").cast("int") == F.col("toxic")).cast("int"))).first()[0]
    assert right >= 0.97

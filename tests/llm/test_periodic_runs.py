import random

import pytest
from pyspark.sql import functions as F

from slotmill.llm import periodic_runs


def runs_of(words):
    """All runs by trying every period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period):
                run = words[start : start + length]
                if not any(run[q:] == run[:-q] for q in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_text(rng):
    """Words over a small alphabet with planted repeats, some within others."""
    words = [rng.choice("abcdef"[: rng.randint(1, 6)]) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 4)):
        piece = [rng.choice("abcxyz") for _ in range(rng.randint(1, 23))]
        if rng.random() < 0.3:
            piece = piece[:3] * rng.randint(4, 9) + piece
        at = rng.randint(0, len(words))
        times = rng.randint(2, 7)
        words[at:at] = (piece * times + piece[: rng.randint(0, len(piece))])
    return words


@pytest.mark.parametrize("seed", range(3))
def test_runs_and_collapsed_text_equal_a_search_of_all_periods(spark, seed):
    rng = random.Random(seed)
    texts = [made_up_text(rng) for _ in range(250)]
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(words)) for i, words in enumerate(texts)]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id int, text string").repartition(3)).collect()
    assert len(found) == len(texts)
    for row in found:
        words = texts[row.document.doc_id]
        runs = runs_of(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_texts(spark):
    rows = [(1, None, 7), (2, "", 7), (3, " \n ", 7), (None, "a a a a a a", 7), (4, "a a a a a", 7), (4, "a a a a a", 7), (5, "é\u00a0b " * 30000, 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int")
    found = periodic_runs.collapse_runs(docs, keep=("doc_id", "runs")).select("document.*", F.col("runs").alias("found"), "collapsed").collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 7
    assert [by_id[i].collapsed for i in (1, 2, 3, 4)] == ["", "", "", "a a a a a"]
    assert by_id[None].collapsed == "a" and [tuple(r) for r in by_id[None].found] == [(0, 6, 1)]
    assert by_id[5].collapsed == "é\u00a0b" and [tuple(r) for r in by_id[5].found] == [(0, 30000, 1)]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0

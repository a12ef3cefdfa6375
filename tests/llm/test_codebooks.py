import math
import random

import numpy as np
import pytest

from slotmill.llm import codebooks


def compressed(vectors, parts, entries, rounds):
    """The same algorithm on Python integers, comparing every part with every entry."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors}
    size = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * size : (p + 1) * size]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def apart(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    def nearest(p, part):
        return min(range(len(books[p])), key=lambda e: (apart(part, books[p][e]), e))

    for _ in range(rounds):
        new = []
        for p, book in enumerate(books):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(p, v[p]), []).append(v[p])
            new.append([tuple(sum(x) // len(groups[e]) for x in zip(*groups[e], strict=True)) if e in groups else old
                        for e, old in enumerate(book)])
        books = new
    codes = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return books, codes, {i: sum(apart(cut[i][p], books[p][c]) for p, c in enumerate(code)) for i, code in codes.items()}


@pytest.mark.parametrize(("count", "spread", "entries"), [(700, 3, 20), (90, 0.01, 64), (5, 1, 64), (300, 40, 1)])
def test_codes_equal_those_of_comparing_everything(spark, count, spread, entries):
    rng = random.Random(count)
    centres = [[rng.gauss(0, spread) for _ in range(12)] for _ in range(9)]
    vectors = [(3 * i, [x + rng.gauss(0, 0.3) for x in rng.choice(centres)]) for i in range(count)]
    # A third of the rows are one and the same vector.
    vectors += [(3 * i + 1, vectors[0][1]) for i in range(count // 2)]
    rng.shuffle(vectors)
    rows = spark.createDataFrame(vectors, "id long, v array<double>").repartition(3)
    books, codes = codebooks.compress_vectors(rows, "id", "v", keep=("id",), parts=4, entries=entries)
    expected = compressed(vectors, 4, entries, 2)
    assert books.tolist() == [[list(e) for e in book] for book in expected[0]]
    found = codes.collect()
    assert len(found) == len(vectors)
    for row in found:
        assert (list(row.code), row.error) == (expected[1][row.row.id], expected[2][row.row.id])


def test_odd_vectors(spark):
    rows = [(1, None, "x"), (2, [1.0, None], "x"), (3, [float("nan"), 1.0], "x"), (4, [float("-inf"), 1.0], None), (5, [], "x"),
            (6, [1.0, 2.0], "x"), (6, [1.0, 2.0], "x"), (7, [0.5, -0.001], None), (8, [1.0, 2.0, 3.0, 4.0], "x"), (None, [9.0, 9.0], "x")]
    table = spark.createDataFrame(rows, "id int, v array<float>, code string")
    books, codes = codebooks.compress_vectors(table, "id", "v", keep=("id", "code"), parts=2, entries=3)
    assert sorted(r.row.id or 0 for r in codes.collect()) == [0, 6, 6, 7]
    assert books.shape == (2, 3, 1)
    books, codes = codebooks.compress_vectors(table.limit(0), "id", "v", keep=("id",))
    assert books.size == 0 and codes.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        codebooks.compress_vectors(table, "id", "v", keep=("id",), parts=3)


def test_tree_ranges_cover_all_points():
    points = np.arange(22).reshape(11, 2) % 7
    tree = codebooks.BoxTree(points, 1)
    assert sorted(tree.order.tolist()) == list(range(11))
    assert set(np.diff(tree.ranges[-1]).tolist()) == {0, 1}

"""The classifier chain on made-up texts: a held-out part, odd rows, and nothing to learn from."""

import random

from slotmill.llm.toxicity import ToxicityChain

SCHEMA = "id long, text string, rude int, angry int"


def _texts(n, seed):
    """Made-up texts: 'blarg' or 'fnord' makes a text rude, and a rude text with an exclamation word is angry."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{chr(97 + draw.randrange(26))}{chr(97 + draw.randrange(26))}" for _ in range(draw.randrange(5, 60))]
        rude, loud = draw.random() < 0.3, draw.random() < 0.5
        words += [draw.choice(["Blarg", "fnord"])] * rude + ["grrr"] * loud
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(rude), int(rude and loud)))
    return rows


def test_held_out_texts(spark):
    chain = ToxicityChain(("rude", "angry")).fit(spark.createDataFrame(_texts(1500, 1), SCHEMA))
    rows = _texts(400, 2)
    found = {r.id: r for r in chain.score(spark.createDataFrame(rows, SCHEMA), keep=("id",)).select("document.id", "p_rude", "p_angry").collect()}
    assert sum((found[i].p_rude >= 0.5) == rude for i, _, rude, _ in rows) >= 396
    assert sum((found[i].p_angry >= 0.5) == angry for i, _, _, angry in rows) >= 380


def test_odd_rows_and_nothing_to_learn(spark):
    odd = [(None, None, None, 1), (1, "", 0, None), (1, "", 0, None), (2, "x " * 100_000, None, None)]
    docs = spark.createDataFrame(odd, SCHEMA)
    chain = ToxicityChain(("rude", "angry")).fit(docs)
    assert [r.p_rude < 0.01 for r in chain.score(docs, keep=("id", "text")).collect()] == [True] * 4
    assert chain.score(docs.limit(0), keep=("id",)).count() == 0

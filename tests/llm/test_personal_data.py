"""Personal data in made-up texts, against the patterns as written and with disguises."""

import random
import re

from slotmill.llm import personal_data as pd


def as_written(text):
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 14 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(map(int, str(2 * x))) for x in d[1::2])) % 10 == 0:
            out.append((m.start(), 2, m.end()))
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.findall("[0-9]", m[0])) <= 15]
    return sorted(out)


def test_plain_spans_are_the_patterns_leftmost_matches():
    rng = random.Random(1)
    parts = ["@", ".", "a", "b-c", "1", "25", "255", "256", "007", " ", "-", "+1", "(", "4111 1111 1111 1111", "é", "x@y.z", "10.0.0.1", "+1 (555) 010-9999"]
    for _ in range(30000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert pd.plain_spans(text) == as_written(text), text


def test_disguises_map_back_to_the_source():
    # Invented addresses and numbers.
    cases = {
        "é mail jo.doe (at) example [dot] com now": "jo.doe (at) example [dot] com",
        "write jo at example dot co dot uk please": "jo at example dot co dot uk",
        "call plus one five five five zero one zero nine nine nine nine ok": "plus one five five five zero one zero nine nine nine nine",
        "so jо@exаmple.com!": "jо@exаmple.com",
        "ip １０.0.0.１ up": "１０.0.0.１",
    }
    for text, hidden in cases.items():
        plain = pd.plain_spans(text)
        found = [text[a:b] for a, _, b in pd.disguised_spans(text, plain)]
        assert hidden in found or hidden in [text[a:b] for a, _, b in plain], (text, found, plain)
    for text in ("we met at noon and saw one dot on the map", "one two three go", "jo@example.com at ten dot", ""):
        assert pd.disguised_spans(text, pd.plain_spans(text)) == []


def test_one_disguise_is_enough():
    # Invented numbers and addresses.
    for hidden in ("plus 1 555 010 9999", "+1 555 zero 10 9999", "+1 555 0 One 0 9999", "+1 555 ſix 10 9999", "10.0.zero.1", "4111 1111 1111 111 one"):
        text = f"so {hidden}, ok"
        assert hidden in [text[a:b] for a, _, b in pd.disguised_spans(text, pd.plain_spans(text))], text


def test_partly_plain_identifiers_are_found_whole():
    # Invented addresses and numbers; the first has a Cyrillic o.
    for hidden, kind in (("jоhn@example.com", "EMAIL"), ("john dot smith@example.com", "EMAIL"), ("jo@example.com dot au", "EMAIL"), ("+1 555 010 999 nine", "PHONE")):
        text = f"so {hidden}, ok"
        plain = pd.plain_spans(text)
        more = pd.disguised_spans(text, plain)
        assert plain and [text[a:b] for a, _, b in more] == [hidden]
        assert pd.mask(text, plain + more) == f"so [{kind}], ok"
    inside = "one.two.three.four@example.com"
    assert pd.disguised_spans(inside, pd.plain_spans(inside)) == []


def test_masking_keeps_rows_and_columns(spark):
    rows = [(1, None, "a"), (1, None, "a"), (2, "to a@b.cd, b@c.de", None), (None, "", "x"), (3, "1" * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    masked = pd.mask_personal_data(docs)
    assert masked.columns == docs.columns
    expected = [(i, t and t.replace("a@b.cd", "[EMAIL]").replace("b@c.de", "[EMAIL]"), s) for i, t, s in rows]
    assert sorted(map(repr, map(tuple, masked.collect()))) == sorted(map(repr, expected))
    assert pd.mask_personal_data(docs.limit(0)).count() == 0

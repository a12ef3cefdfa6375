"""Near duplicates, quality rules, benchmark passages and tokenising, each against a plain version."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
import xxhash

from slotmill.llm import byte_bpe, decontaminate, quality, simhash

# Made-up texts: nulls, blanks, repeated rows, odd white space and repeated passages.
WORDS = ["stone", "river", "Über", "an", "the", "löw", "tree", "x1", "$5", "—", "Ünit"]


def made_up_texts(n: int = 120) -> list[str | None]:
    rng = random.Random(5)
    out = [None, "", " \t\n", "one", "One two three", "a\x1cb \x0b c", "🙂 é\n\n  it's 12's"]
    long = [rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(900)]
    out += [" ".join(long), " ".join(long), " ".join([*long[:-1], "end"]), " ".join(["same"] * 500), "line one here\n" * 30]
    while len(out) < n:
        words = [rng.choice(WORDS) + str(rng.randrange(40)) * rng.randrange(2) for _ in range(rng.randrange(1, 80))]
        start = rng.randrange(800)
        out.append(rng.choice([" ", "\n", "  "]).join(words[:20] + long[start:start + rng.randrange(25)] + words[20:]))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(5)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, max_bits=2):
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(i):
                if (values[i] ^ values[j]).bit_count() <= max_bits and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_near_duplicates(docs):
    values = [plain_fingerprint(t) for t in made_up_texts()]
    roots = plain_components(values)
    rows = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert rows == {i: (f"{v:016x}", r) for i, (v, r) in enumerate(zip(values, roots, strict=True))}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots))


def test_large_groups_of_close_fingerprints_stay_whole(spark):
    rng = random.Random(3)
    values = list({0x0F0F << 40 ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(150)} | {rng.getrandbits(64) for _ in range(60)} | {7, 4, 28})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = {r.node: r.root for r in simhash.components(simhash.links(frame)).collect()}
    ours, plain = {}, {}
    for value, root in zip(signed, plain_components(values), strict=True):
        ours.setdefault(found.get(value, value), set()).add(value)
        plain.setdefault(root, set()).add(value)
    assert sorted(map(sorted, ours.values())) == sorted(map(sorted, plain.values()))


def test_empty_tables(spark, docs, vocabulary):
    none = docs.limit(0)
    for frame in (simhash.near_duplicates(none), simhash.keep_one_of_each(none), quality.quality_ledger(none),
                  decontaminate.find_contamination(none, none, item_id="doc_id"), byte_bpe.encode_texts(none, vocabulary)):
        assert frame.count() == 0


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    repeated = {j for i, r in enumerate(runs) if often[r] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_ledger(docs):
    ledger = quality.quality_ledger(docs)
    assert ledger.columns == [*docs.columns, "ledger"]
    for row in ledger.collect():
        x = row.ledger
        expected = plain_measures(row.text)
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == expected, row.doc_id
        assert bool(x.failed & 3) == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
    report = {r.rule: (r.n_failed, r.n_only_this) for r in quality.ablation_report(ledger, "v1").collect()}
    bits = [r.ledger.failed for r in ledger.collect()]
    assert report == {rule.name: (sum(b >> i & 1 for b in bits), bits.count(1 << i)) for i, rule in enumerate(quality.RULES) if report.get(rule.name)}


@pytest.mark.parametrize("block_bytes", [1 << 24, 300])
def test_benchmark_passages(spark, docs, block_bytes):
    texts = made_up_texts()
    items = [("a", texts[7][500:900]), ("b", "one"), ("c", None), ("d", "!?"), ("e", " ".join(texts[30].split()[:12])), (None, texts[40]), ("e", texts[41]), ("f", "same same Same")]
    frame = spark.createDataFrame(items, "item_id string, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    runs = {}
    for name, text in items:
        w = words(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            runs.setdefault(tuple(w[i:i + 10]), set()).add(name)
    for row in decontaminate.find_contamination(docs, frame, block_bytes=block_bytes).collect():
        w, hit, names = words(texts[row.doc_id]), set(), set()
        for size in {len(r) for r in runs}:
            for i in range(len(w) - size + 1):
                if found := runs.get(tuple(w[i:i + size])):
                    hit |= set(range(i, i + size))
                    names |= found
        assert row.n_words == len(w)
        assert {j for s in row.spans for j in range(s.start, s.end)} == hit
        assert row["items"] == sorted(names - {None})


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def test_tokens_equal_those_of_another_library(docs, vocabulary):
    with open(vocabulary) as lines:
        ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(lines.readlines()))}
    other = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode_texts(docs, vocabulary, keep=("text",)).collect():
        ids = other.encode_ordinary(row.text or "")
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert hashlib.sha256(row.decoded).digest() == hashlib.sha256((row.text or "").encode()).digest()


def test_tokens_do_not_depend_on_how_many_pieces_are_remembered(vocabulary, monkeypatch):
    with open(vocabulary) as lines:
        tokens = byte_bpe.read_ranks(lines.readlines())
    texts = [t or "" for t in made_up_texts()]
    whole = [byte_bpe.ByteBpe(tokens).encode(t).tolist() for t in texts]
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 3)
    forgetful = byte_bpe.ByteBpe(tokens)
    for text, ids in zip(texts, whole, strict=True):
        assert forgetful.encode(text).tolist() == ids
        assert forgetful.decode(forgetful.encode(text)) == text.encode()
        assert len(forgetful._ids) <= 3

"""Finding personal data, also where it is disguised, at its place in the source text.

Plain patterns find written-out data. A second look reads a normalised copy in
which look-alike characters, spelled digits and words for "@" and "." are
replaced; what it finds there is mapped back to the characters of the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats and the look-behinds keep long runs of digits linear; the matches are the same without them.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGITS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_DIGIT = f"(?:{'|'.join(_DIGITS)})"

#: Cyrillic and Greek letters that look like Latin ones, then what they look like.
LOOK_ALIKES = str.maketrans("асеіјорѕхуАВЕКМНОРСТХІЈЅαορνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aceijopsxyABEKMHOPCTXIJSaopvABEZHIKMNOPTYX")
#: Full-width forms stand at a fixed distance from ASCII.
LOOK_ALIKES |= {0xFEE0 + c: c for c in range(0x21, 0x7F)}
_LOOK_ALIKE = re.compile(f"[{re.escape(''.join(map(chr, LOOK_ALIKES)))}]")

_GAP, _OPEN, _CLOSE = r"[ \t]{1,3}", r"[ \t]{0,3}[\[({<][ \t]{0,3}", r"[ \t]{0,3}[\])}>][ \t]{0,3}"
_DOT = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}|(?<=\w){_GAP}dot{_GAP}(?=\w))"
# Each half starts with a look at one character, as every text is searched in full.
_DISGUISE = re.compile(
    rf"(?=[ \t\[({{<])(?:(?P<at>{_OPEN}(?:at|@){_CLOSE}|(?<=\w){_GAP}at{_GAP}(?=[\w-]{{1,63}}{_DOT}))|(?P<dot>{_DOT}))"
    rf"|\b(?=[pzotfsen])(?:(?P<plus>plus{_GAP}(?=[0-9]|{_DIGIT}\b))|(?:{'|'.join(f'(?P<{name}>{name})' for name in _DIGITS)})\b)", re.IGNORECASE)
#: What the groups of the pattern stand for.
_MEANT = {"at": "@", "dot": ".", "plus": "+"} | {name: str(i) for i, name in enumerate(_DIGITS)}

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < domain.start():
            free = domain.end()
            yield start, free


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """``(start, kind number, end)`` of every written-out identifier, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


class Normalised:
    """A text without disguises, and the way back from its characters to those of the source."""

    def __init__(self, source: str):
        plain = source.translate(LOOK_ALIKES) if _LOOK_ALIKE.search(source) else source
        self._pieces: list[tuple[int, int, int, bool]] = []  # start here, start and end in the source, replaced
        parts, at, length = [], 0, 0
        for m in _DISGUISE.finditer(plain):
            new = _MEANT[m.lastgroup]
            for text, start, end, replaced in ((plain[at:m.start()], at, m.start(), False), (new, m.start(), m.end(), True)):
                if text:
                    self._pieces.append((length, start, end, replaced))
                    parts.append(text)
                    length += len(text)
            at = m.end()
        self._pieces.append((length, at, len(plain), False))
        self.text = "".join([*parts, plain[at:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        first = self._pieces[bisect_right(self._pieces, start, key=lambda p: p[0]) - 1]
        last = self._pieces[bisect_right(self._pieces, end - 1, key=lambda p: p[0]) - 1]
        return first[1] if first[3] else first[1] + start - first[0], last[2] if last[3] else last[1] + end - last[0]


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers of the normalised text that reach beyond every plain one.

    One that a plain span covers only in part is listed as a whole, beside that span.
    ``plain`` is in order of its starts.
    """
    normalised = Normalised(text)
    if normalised.text == text:
        return []
    starts, ends, found = [a for a, _, _ in plain], list(accumulate((b for _, _, b in plain), max)), []
    for a, kind, b in plain_spans(normalised.text):
        start, end = normalised.source_span(a, b)
        before = bisect_right(starts, start)
        if not before or ends[before - 1] < end:
            found.append((start, kind, end))
    return found


SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                     T.StructField("disguised", T.BooleanType())])


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; of overlapping spans the first names the whole."""
    parts, at = [], 0
    for start, kind, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per document: the columns in ``keep`` as the struct ``document``, ``spans`` and ``masked``.

    ``spans`` are in order of their start, in code points with an exclusive end.
    ``masked`` is the text with its spans replaced. A null text has no spans and stays null.
    """
    rows = docs.select(F.struct(*keep).alias("document"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema["document"], T.StructField("spans", T.ArrayType(SPAN)), T.StructField("masked", T.StringType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
        for batch in batches:
            spans, masked = [], []
            for value in batch.column("text"):
                source = value.as_py()
                plain = plain_spans(source or "")
                more = disguised_spans(source or "", plain)
                every = sorted([(*s, False) for s in plain] + [(*s, True) for s in more])
                spans.append([{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for a, k, b, d in every])
                masked.append(source if source is None else mask(source, plain + more))
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(spans, kind), pa.array(masked, pa.string())], names=schema.names)

    return rows.mapInArrow(find, schema)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``[EMAIL]``."""
    # The document always has one field more than its other columns, as a struct can't be empty.
    others = [c for c in docs.columns if c != text]
    found = find_personal_data(docs.withColumn("__row", F.lit(0)), (*others, "__row"), text)
    return found.select(*[F.col("masked").alias(c) if c == text else F.col("document")[c].alias(c) for c in docs.columns])

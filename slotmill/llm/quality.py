"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger keeps the measured
values and one bit per failed rule, so a policy (a named choice of rules) is a
mask, and what each rule removes is counted from the bits alone.
Only built-in expressions are used; each document is judged within its row,
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A named test that is true for documents to reject."""

    name: str
    fails: Callable[[], Column]


#: A rule's place in this list is its bit; add new ones at the end, so that stored ledgers stay readable.
RULES = (
    Rule("few_words", lambda: F.col("n_words") < 20),
    Rule("repeated_words", lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    Rule("many_symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    Rule("repeated_lines", lambda: 2 * F.col("n_dup_lines") > F.col("n_lines")),
    Rule("short_or_long_words", lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words"))),
)

#: Versioned policies: the rules that each one applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "short_or_long_words"),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often (or deep in a lambda) the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column, window: int) -> Column:
    """Words in runs of ``window`` words that occur twice or more in one array of words."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, i: F.when(i + 1 < F.size(starts), F.least(F.get(starts, i + 1) - p, F.lit(window))).otherwise(window))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated(runs: Column) -> Column:
        pairs = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(pairs, lambda s: F.filter(
            F.transform(s, lambda x, i: F.when((F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]), x["i"])),
            lambda i: i.isNotNull()))
        return _let(F.sort_array(starts), covered)

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - window + 1), lambda i: F.xxhash64(F.slice(words, i, window)))
    some = _let(hashes, lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(repeated(runs)))
    return F.when(F.size(words) > window, some).otherwise(F.lit(0).cast("long"))


def _measure(text: Column) -> Column:
    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        _repeat_words(words, REPEAT_WINDOW).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        _let(words, of_words).alias("words"),
        _let(lines, of_lines).alias("lines"),
        (F.octet_length(text) - F.octet_length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
    )


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` and one struct ``ledger``: the values in MEASURES and ``failed``, the failure bits.

    A null or empty text has no words, which fails ``few_words``. Documents are
    judged one by one, so repeated rows get equal ledgers.
    """
    measured = F.struct(*[F.col(c) for c in MEASURES])
    # The documents' columns travel in one struct, so that their names cannot clash with the measured ones.
    rows = docs.select(F.struct("*").alias("document"), _measure(F.coalesce(F.col(text), F.lit(""))).alias("m"))
    rows = rows.select("document", "m.words.*", "m.lines.*", "m.n_symbols")
    bits = [F.when(rule.fails(), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    rows = rows.select("document", F.struct(measured.alias("measured"), failed.alias("failed")).alias("l"))
    ledger = F.struct(*[F.col(f"l.measured.{c}").alias(c) for c in MEASURES], F.col("l.failed").alias("failed"))
    return rows.select(*[F.col("document")[c].alias(c) for c in docs.columns], ledger.alias("ledger"))


def policy_mask(policy: str) -> int:
    names = [rule.name for rule in RULES]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def passes(policy: str, failed: Column | None = None) -> Column:
    """True where none of the policy's rules failed."""
    failed = F.col("ledger.failed") if failed is None else failed
    return failed.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation_report(ledger: DataFrame, policy: str) -> DataFrame:
    """One row per rule of the policy: documents that fail it, and those only it rejects (kept if it were dropped)."""
    mask = F.lit(policy_mask(policy)).cast("long")
    counts = ledger.groupBy(F.col("ledger.failed").bitwiseAND(mask).alias("failed")).agg(F.count("*").alias("n"))
    chosen = [(i, rule.name) for i, rule in enumerate(RULES) if rule.name in POLICIES[policy]]
    rules = F.explode(F.array(*[F.struct(F.lit(1 << i).cast("long").alias("bit"), F.lit(name).alias("rule")) for i, name in chosen]))
    rows = counts.select("failed", "n", rules.alias("r")).select("failed", "n", "r.*")
    return rows.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this"))

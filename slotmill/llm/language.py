"""Language identification by word frequencies, with shorter and shorter character n-grams for unseen words."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotmill.session import materialize

#: Lengths of character n-grams, longest first; a space marks each end of a word.
GRAMS = (4, 3, 2, 1)

#: Each language brings this many of its most frequent entries into each model table (known words, and n-grams of each length).
TABLE_SIZE = 50_000

#: A step to the next shorter n-gram weighs its evidence by this factor.
BACKOFF = 0.4

UNDETERMINED = "und"
_LETTERS = regex.compile(r"\p{L}+").findall


@dataclass
class LanguageModel:
    """``scores`` has one log frequency for each language, less their mean; ``words`` and ``grams`` name its rows."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray


def _sum_by_entry(counted: DataFrame) -> DataFrame:
    """One row per entry, with its count in each language that has it."""
    by_lang = F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang")
    return counted.groupBy("entry", "lang").agg(F.sum("n").alias("n")).groupBy("entry").agg(by_lang)


def _table(counts: DataFrame, languages: list[str], table_size: int) -> tuple[list[str], np.ndarray]:
    """The entries that are among about ``table_size`` most frequent ones of any language, and their scores."""
    # Of equally frequent entries at the border, as large a share is taken as there is room for, by hash.
    room, least = dict.fromkeys(languages, table_size), dict.fromkeys(languages, 0.0)
    for lang, n, same in counts.select(F.explode("by_lang").alias("lang", "n")).groupBy("lang", "n").count().orderBy(F.desc("n")).collect():
        if 0 < room[lang] < same:
            least[lang] = n - room[lang] / same
        room[lang] -= same
        if room[lang] == 0:
            least[lang] = float(n - 1)
    borders = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])
    place = F.crc32(F.col("entry").cast("binary")) / 2.0**32
    kept = counts.where(F.exists(F.map_entries("by_lang"), lambda e: e["value"] - place > borders[e["key"]]))
    found = kept.select("entry", *[F.coalesce(F.try_element_at("by_lang", F.lit(x)), F.lit(0)).alias(f"n{i}") for i, x in enumerate(languages)]).toArrow()
    seen = np.column_stack([found[f"n{i}"].to_numpy() for i in range(len(languages))]) + 0.5
    logs = np.log(seen / np.maximum(seen.sum(axis=0), 1))
    return found["entry"].to_pylist(), (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", table_size: int = TABLE_SIZE) -> LanguageModel:
    """Count the words of all documents that have a text and a language, and the n-grams of all these words.

    Counting runs on the executors. Every language brings its own most frequent
    entries into the model, so a common language can't push out a rare one.
    """
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def as_batches(found: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for name, counts in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(counts), pa.string()), pa.array(list(counts), pa.string()),
                                              pa.array(list(counts.values()), pa.int64())], names=["lang", "entry", "n"])

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for name, value in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                found.setdefault(name, Counter()).update(_LETTERS(value.as_py().lower()))
            yield from as_batches(found)

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for word, by_lang in zip(batch.column("entry").to_pylist(), batch.column("by_lang").to_pylist(), strict=True):
                for name, n in by_lang:
                    counts = found.setdefault(name, Counter())
                    for gram in _grams(word, GRAMS):
                        counts[gram] += n
            yield from as_batches(found)

    schema = "lang string, entry string, n long"
    words = materialize(_sum_by_entry(rows.mapInArrow(count_words, schema)), "language_words")
    languages = sorted(row[0] for row in words.select(F.explode(F.map_keys("by_lang"))).distinct().collect())
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32))
    grams = materialize(_sum_by_entry(words.mapInArrow(count_grams, schema)), "language_grams")
    known, *tables = [_table(x, languages, table_size) for x in (words, *(grams.where(F.char_length("entry") == size) for size in GRAMS))]
    rows_of = {gram: i for i, gram in enumerate((g for entries, _ in tables for g in entries), len(known[0]))}
    return LanguageModel(languages, {word: i for i, word in enumerate(known[0])}, rows_of, np.concatenate([x for _, x in (known, *tables)]))


def _grams(word: str, sizes: tuple[int, ...]) -> Iterator[str]:
    marked = f" {word} "
    for size in sizes:
        for i in range(len(marked) - size + 1):
            yield marked[i:i + size]


def predict_language(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The most likely language and its share among all (``und`` and 0 without a letter)."""
    words = Counter(_LETTERS((text or "").lower()))
    if not words or not model.languages:
        return UNDETERMINED, 0.0
    rows, weights = [], []
    for word, n in words.items():
        if (row := model.words.get(word)) is not None:
            rows.append(row)
            weights.append(n)
            continue
        weight = float(n)
        for size in GRAMS:
            weight *= BACKOFF
            found = [row for g in _grams(word, (size,)) if (row := model.grams.get(g)) is not None]
            if found:
                rows += found
                weights += [weight / len(found)] * len(found)
                break
    scores = np.array(weights, float) @ model.scores[np.array(rows, int)]
    best = int(scores.argmax())
    return model.languages[best], 1 / math.fsum(np.exp(np.maximum(scores - scores[best], -700)))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per document: the columns in ``keep`` as the struct ``document``, ``lang_pred`` and ``score`` (0 to 1)."""
    rows = docs.select(F.struct(*keep).alias("document"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["document"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = cloudpickle.loads(shared.value)
        for batch in batches:
            found = [predict_language(known, t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array([x for x, _ in found], pa.string()),
                                              pa.array([x for _, x in found], pa.float64())], names=schema.names)

    return rows.mapInArrow(predict, schema)

"""Classifier chains: one linear model per category, each also given the probabilities of the categories before it.

A model weighs the set of words of a text. Before it is fitted, each word is scaled by how
strongly it goes with the category, so that a few telling words outweigh many rare ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.llm.windows import WordHasher, texts
from slotmill.session import materialize

FEATURES = 1 << 16
FOLDS = 3
#: About so many labelled texts are learned from at most, drawn by the hash of the text.
MAX_LABELLED = 20_000
#: Words have no weight if they go with a category by fewer standard deviations than this.
LEAST_LINK = 1.0
STEPS = 200
RIDGE = 1e-5

#: Words are runs of ASCII letters and of bytes beyond ASCII.
LETTERS = bytes([*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)])


@dataclass
class _WordSets:
    """The different words of ``n`` texts: one entry per text and word."""

    n: int
    text: np.ndarray
    word: np.ndarray

    def total(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, weights[self.word], self.n)


def _word_sets(column: pa.Array, hasher: WordHasher) -> Iterator[_WordSets]:
    for group in texts(column):
        words = hasher.words(group)
        pairs = np.unique(words.text_of() * FEATURES + (words.hashes % np.uint64(FEATURES)).astype(np.int64))
        yield _WordSets(len(group.offsets) - 1, pairs // FEATURES, pairs % FEATURES)


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class _Model:
    """Weights of words, and of the constant 1 and the earlier categories."""

    words: np.ndarray
    others: np.ndarray

    def predict(self, rows: _WordSets, earlier: list[np.ndarray]) -> np.ndarray:
        return _probability(rows.total(self.words) + np.column_stack([np.ones(rows.n), *earlier]) @ self.others)


def _learn(rows: _WordSets, earlier: list[np.ndarray], label: np.ndarray, use: np.ndarray) -> _Model:
    """Logistic regression on the texts marked in ``use``, by accelerated gradient descent."""
    n, share = max(int(use.sum()), 1), label[use].sum() / max(use.sum(), 1)
    if share in (0, 1):
        return _Model(np.zeros(FEATURES, np.float32), np.array([60 * share - 30] + [0.0] * len(earlier)))
    entry = use[rows.text]
    text, word = rows.text[entry], rows.word[entry]
    expected = np.bincount(word, minlength=FEATURES) * share
    link = np.abs(np.bincount(word, label[text], FEATURES) - expected) / np.sqrt(expected * (1 - share) + 1)
    scale = np.where(link >= LEAST_LINK, link, 0) / max(link.max(), LEAST_LINK)
    telling = scale[word] > 0
    text, word = text[telling], word[telling]
    value = scale[word]
    others = np.column_stack([np.ones(rows.n), *earlier]) * use[:, None]
    rate = 4 / (others.shape[1] + np.bincount(text, value**2, rows.n).sum() / n * 4)
    size = FEATURES + others.shape[1]
    now = ahead = np.zeros(size)
    pace = 1.0
    for _ in range(STEPS):
        score = np.bincount(text, ahead[word] * value, rows.n) + others @ ahead[FEATURES:]
        error = (_probability(score) - label) * use / n
        slope = np.concatenate([np.bincount(word, error[text] * value, FEATURES) + RIDGE * ahead[:FEATURES], others.T @ error])
        following = ahead - rate * slope
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        now, ahead, pace = following, following + (pace - 1) / faster * (following - now), faster
    return _Model((now[:FEATURES] * scale).astype(np.float32), now[FEATURES:])


def draw_labelled(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """About ``max_labelled`` of the labelled documents, with their labels.

    They are drawn by the hash of their id before any text is read, so that the ids can
    be sent to the texts; twice the number is never exceeded.
    """
    part = min(max_labelled / max(labels.count(), 1), 1.0)
    drawn = labels.where(F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) < int(part * (1 << 30))).limit(2 * max_labelled)
    return docs.join(F.broadcast(drawn), doc_id)


class ToxicityChain:
    """Predicts categories in a fixed order.

    While fitting, a later model sees out-of-fold probabilities of the earlier
    categories, so it learns from values as uncertain as those it gets in use.
    """

    def __init__(self, categories: tuple[str, ...], folds: int = FOLDS, max_labelled: int = MAX_LABELLED):
        self.categories, self.folds, self.max_labelled, self.models = categories, folds, max_labelled, []

    def _labelled(self, docs: DataFrame, text: str) -> tuple[_WordSets, np.ndarray, np.ndarray]:
        """Word sets, folds and labels (one row per category) of the texts to learn from."""
        labels = F.array(*[F.col(c).cast("double") for c in self.categories])
        rows = docs.dropna(subset=[text, *self.categories]).select(F.xxhash64(text).alias("key"), F.col(text).alias("text"), labels.alias("labels"))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher(LETTERS, lower_case=True)
            for batch in batches:
                first = 0
                for found in _word_sets(batch.column("text"), hasher):
                    ends = np.searchsorted(found.text, np.arange(found.n + 1)).astype(np.int32)
                    words = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.word.astype(np.int32)))
                    part = batch.slice(first, found.n)
                    yield pa.RecordBatch.from_arrays([part.column("key"), words, part.column("labels")], names=["key", "words", "labels"])
                    first += found.n

        found = rows.mapInArrow(find, "key long, words array<int>, labels array<double>")
        # Copies of a text count once; if their labels differ, the greatest hold.
        once = materialize(found.groupBy("key").agg(F.first("words").alias("words"), *[F.max(F.col("labels")[i]).alias(f"l{i}") for i in range(len(self.categories))]), "labelled")
        part = min(self.max_labelled / max(once.count(), 1), 1.0)
        drawn = once.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(part * (1 << 30))).orderBy("key").toArrow().combine_chunks()
        lengths = drawn["words"].to_pylist()
        sets = _WordSets(len(lengths), np.repeat(np.arange(len(lengths)), [len(x) for x in lengths]), np.concatenate([np.zeros(0, np.int64), *lengths]).astype(np.int64))
        return sets, drawn["key"].to_numpy() % self.folds, np.array([drawn[f"l{i}"].to_numpy() for i in range(len(self.categories))])

    def fit(self, docs: DataFrame, text: str = "text") -> ToxicityChain:
        """Learn from rows with a text and a 0/1 column for every category; rows that lack one are left out.

        Without any row, or any of one class, the other class is always predicted.
        """
        rows, fold, labels = self._labelled(docs, text)
        earlier: list[np.ndarray] = []
        for label in labels:
            self.models.append(_learn(rows, earlier, label, np.ones(rows.n, bool)))
            unseen = np.zeros(rows.n)
            for k in range(self.folds):
                unseen = np.where(fold == k, _learn(rows, earlier, label, fold != k).predict(rows, earlier), unseen)
            earlier.append(unseen)
        return self

    def score(self, docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
        """One row per document: the columns in ``keep`` as the struct ``document``, and ``p_<category>`` for each category.

        A null text counts as empty.
        """
        rows = docs.select(F.struct(*keep).alias("document"), F.col(text).alias("text"))
        names, models = [f"p_{c}" for c in self.categories], self.models

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher(LETTERS, lower_case=True)
            for batch in batches:
                first = 0
                for found in _word_sets(batch.column("text"), hasher):
                    known: list[np.ndarray] = []
                    for model in models:
                        known.append(model.predict(found, known))
                    yield pa.RecordBatch.from_arrays([batch.column("document").slice(first, found.n), *map(pa.array, known)], names=["document", *names])
                    first += found.n

        document = rows.schema["document"].dataType.simpleString()
        return rows.mapInArrow(predict, f"document {document}, " + ", ".join(f"{name} double" for name in names))

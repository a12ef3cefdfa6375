"""Finds the main text of web pages with a graphical model over the tree of their elements.

Every block of a page and every text in one either holds main text or doesn't. Each
has evidence of its own (names, lengths, links), and potentials connect it to its
parent, so that a paragraph among comments is judged unlike one in an article. Messages
passed up and down the tree (sum-product) give the exact probability of each node.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotmill.llm.page_layouts import labelled_pages
from slotmill.llm.page_tree import PageTree, read_page

#: The evidence of a node is a set of names, each with a place in a table of this size.
PLACES = 1 << 13

#: The model learns from this many made-up pages if it is given no labelled ones, and never from more than MAX_LABELLED.
MADE_UP_PAGES = 800
MAX_LABELLED = 5000

#: Pages are judged together until they have this many characters.
CHUNK_CHARS = 4 << 20

_STEPS = 150


def _place(name: str) -> int:
    return crc32(name.encode()) % PLACES


def _evidence(tree: PageTree) -> Iterator[list[int]]:
    for parent, tag, names, text, linked in zip(tree.parent, tree.tag, tree.names, tree.text, tree.linked, strict=True):
        if tag:
            yield [_place(f"tag {tag}"), *{_place(f"name {name}") for name in names}, *{_place(f"start {name[:4]}") for name in names}]
        else:
            size = f"{len(text).bit_length()}"
            share = f"{4 * linked // max(len(text), 1)}"
            around = tree.tag[parent]
            yield [_place(f"text in {around}"), _place(f"length {size}"), _place(f"links {share}"), _place(f"links {share} length {size}"),
                   _place(f"links {share} in {around}"), _place("sentence" if text[-1] in ".!?…。" else "no sentence"),
                   _place("notice" if "©" in text else "no notice")]


class Forest:
    """The trees of several pages as arrays, with the nodes of each depth together."""

    def __init__(self, trees: list[PageTree]):
        sizes = [len(t.parent) for t in trees]
        self.first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        parent = np.concatenate([np.array(t.parent, np.int64) for t in trees])
        self.parent = np.where(parent >= 0, parent + np.repeat(self.first[:-1], sizes), -1)
        depth = []
        for tree in trees:
            own: list[int] = []
            for up in tree.parent:
                own.append(own[up] + 1 if up >= 0 else 0)
            depth += own
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        self.is_text = np.array([not tag for t in trees for tag in t.tag])
        evidence = [e for t in trees for e in _evidence(t)]
        self.places = np.fromiter((p for e in evidence for p in e), np.int64)
        self.node_of = np.repeat(np.arange(len(evidence)), [len(e) for e in evidence])

    def marginals(self, weights: np.ndarray, potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability that each node holds main text, and those of its and its parent's four joint states.

        ``weights`` has the evidence for main text by place; ``potentials`` the log
        potential of (parent, node) states, for elements and for texts.
        """
        count = len(self.parent)
        inside = np.zeros((count, 2))
        inside[:, 1] = np.bincount(self.node_of, weights[self.places], count)
        link = potentials[self.is_text.astype(int)]
        up = np.zeros((count, 2))  # what each node tells its parent about the parent's state
        for nodes in reversed(self.levels[1:]):
            up[nodes] = np.logaddexp(link[nodes, :, 0] + inside[nodes, None, 0], link[nodes, :, 1] + inside[nodes, None, 1])
            np.add.at(inside, self.parent[nodes], up[nodes])
        belief = inside.copy()
        joint = np.zeros((count, 2, 2))
        for nodes in self.levels[1:]:
            rest = belief[self.parent[nodes]] - up[nodes]  # the parent's belief without this node
            joint[nodes] = rest[:, :, None] + link[nodes] + inside[nodes, None, :]
            belief[nodes] = np.logaddexp(joint[nodes, 0], joint[nodes, 1])
        total = np.logaddexp(belief[:, 0], belief[:, 1])
        joint = np.exp(joint - total[:, None, None])
        joint[self.levels[0]] = 0
        return np.exp(belief[:, 1] - total), joint


def _labels(tree: PageTree, main: str) -> list[bool]:
    """Texts count as main text if they are a block of it, elements if they hold such a text."""
    blocks = {" ".join(block.split()) for block in main.split("\n\n")}
    found = [text in blocks if not tag else False for tag, text in zip(tree.tag, tree.text, strict=True)]
    for node in range(len(found) - 1, 0, -1):
        found[tree.parent[node]] |= found[node]
    return found


def fit_content_model(pages: Iterable[tuple[str, str]] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Weights and potentials learned from (html, main text) pairs, whose blocks are parted by blank lines.

    The pairs are held in memory: only the first ``MAX_LABELLED`` are used. Without any,
    the model learns from made-up pages in common layouts.
    """
    trees, labels = [], []
    for page, main in pages or labelled_pages(MADE_UP_PAGES):
        if len(trees) == MAX_LABELLED:
            break
        trees.append(read_page(page))
        labels += _labels(trees[-1], main)
    forest, truth = Forest(trees), np.array(labels, int)
    children = np.flatnonzero(forest.parent >= 0)
    kind = forest.is_text.astype(int)
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, (kind[children], truth[forest.parent[children]], truth[children]), 1)
    wanted = np.bincount(forest.places, truth[forest.node_of], PLACES)
    parameters = np.zeros(PLACES + 8)
    speed, size = np.zeros_like(parameters), np.zeros_like(parameters)
    # Ascends the likelihood of the labels (Adam); its slope is what was seen less what the model expects.
    for step in range(1, _STEPS + 1):
        weights, potentials = parameters[:PLACES], parameters[PLACES:].reshape(2, 2, 2)
        probability, joint = forest.marginals(weights, potentials)
        expected = np.bincount(forest.places, probability[forest.node_of], PLACES)
        pairs = np.stack([joint[kind == k].sum(axis=0) for k in (0, 1)])
        slope = np.concatenate([wanted - expected, (seen - pairs).ravel()]) - 0.5 * parameters
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        parameters = parameters + 0.1 * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return parameters[:PLACES], parameters[PLACES:].reshape(2, 2, 2)


def main_texts(pages: list[str], model: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """The main text of each page."""
    trees = [read_page(page) for page in pages]
    forest = Forest(trees)
    chosen = forest.marginals(*model)[0] >= 0.5
    return ["\n\n".join(text for text, keep in zip(tree.text, chosen[first:].tolist(), strict=False) if keep and text)
            for tree, first in zip(trees, forest.first.tolist(), strict=False)]


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id",), html: str = "html",
                      model: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """One row per page: the columns in ``keep`` as the struct ``page``, and the page's main ``text``.

    The blocks of text follow in page order, parted by blank lines; references are
    decoded and white space in a block becomes single spaces. A null or empty page, or one
    without main text, gives an empty text. Repeated pages are each reported.
    """
    rows = pages.select(F.struct(*keep).alias("page"), F.col(html).alias("html"))
    schema = T.StructType([rows.schema["page"], T.StructField("text", T.StringType())])
    model = model or fit_content_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[str] = []
            group: list[str] = []
            size = 0
            for page in batch.column("html"):
                group.append(page.as_py() or "")
                size += len(group[-1])
                if size > CHUNK_CHARS:
                    found += main_texts(group, model)
                    group, size = [], 0
            found += main_texts(group, model) if group else []
            yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(found, pa.string())], names=schema.names)

    return rows.mapInArrow(extract, schema)

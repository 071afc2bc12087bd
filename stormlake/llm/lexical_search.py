"""Ranked search: the documents that share the most telling terms with each of a set of items.

Scores are whole numbers in the manner of BM25, so they do not depend on how
documents are spread. Every task indexes its documents in memory, some thousand
at a time: the documents of each term are clustered by likeness into blocks, and
a block keeps the greatest contribution that any of its documents has for each
term. These greatest contributions bound the score of all documents in the
block, so an item skips the block only if none of them can be among its best.

Documents without id and items without id are left out. A null or empty text has
no terms: such a document is never found, and such an item finds nothing. Items
with the same id count as one item with the terms of all. Repeated documents are
ranked one by one, and equal scores by ascending id. Further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormlake.llm.common import stored

#: Lower-cases A-Z and makes all other ASCII but letters and digits a space; terms stand between spaces.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Items that are searched in one pass over the documents; more items take more passes.
ITEMS_AT_ONCE = 1000
#: Documents times terms that a task indexes at a time.
CELLS = 1 << 24
#: Documents in a block, on average.
BLOCK = 32
#: Numbers that stand for a document when its likeness to others is measured.
SKETCH = 16


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode().translate(TERM_BYTES).split()


def count_terms(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id, n_terms`` and, for terms of the vocabulary, ``terms`` (their places in it) and ``counts``."""
    places = {term: i for i, term in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1):
                terms = terms_of(text.as_py())
                lengths.append(len(terms))
                known = np.array([p for p in map(places.get, terms) if p is not None], np.int32)
                found.append(np.unique(known, return_counts=True))
            starts = pa.array(np.cumsum([0] + [len(terms) for terms, _ in found]), pa.int32())
            terms, counts = (np.concatenate([f[i] for f in found]) if found else np.array([]) for i in (0, 1))
            lists = [pa.ListArray.from_arrays(starts, pa.array(v, pa.int32())) for v in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class Searcher:
    """The best documents of every item among those seen so far.

    ``weights`` holds one row a term and one column an item.
    """

    def __init__(self, weights: np.ndarray, k: int) -> None:
        self.weights, self.k = weights, k
        self.items_of = [np.flatnonzero(row) for row in weights]
        self.terms_of = [np.flatnonzero(column) for column in weights.T]
        self.related = [np.flatnonzero(weights[:, items].any(axis=1)) for items in self.items_of]
        self.directions = np.random.default_rng(0).standard_normal((len(weights), SKETCH)).astype(np.float32)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.terms_of]
        self.least = np.ones(len(self.terms_of))

    def blocks(self, members: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        """The block of each document of a term: that of the most similar of some documents picked from among them."""
        picked = members[:: BLOCK]
        nearest = np.argmax(sketches[members] @ sketches[picked].T, axis=1)
        return np.unique(nearest, return_inverse=True)[1]

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Search further documents; ``values`` holds the contribution of each term (column) to each document (row)."""
        sketches = values @ self.directions
        sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
        open_pairs = np.zeros((len(self.best), len(ids)), bool)
        closed_pairs = np.zeros_like(open_pairs)
        columns = np.ascontiguousarray(values.T)
        for term, items in enumerate(self.items_of):
            members = np.flatnonzero(columns[term])
            if not len(members) or not len(items):
                continue
            block = self.blocks(members, sketches)
            order = np.argsort(block, kind="stable")
            starts = np.searchsorted(block[order], np.arange(block.max() + 1))
            related = self.related[term]
            summaries = np.maximum.reduceat(columns[related[:, None], members[order]], starts, axis=1)
            bounds = self.weights[np.ix_(related, items)].T @ summaries.astype(np.float64)
            pairs = np.ix_(items, members)
            open_pairs[pairs] = True
            closed_pairs[pairs] |= (bounds < self.least[items, None])[:, block]
        open_pairs &= ~closed_pairs
        for item, terms in enumerate(self.terms_of):
            documents = np.flatnonzero(open_pairs[item])
            if len(documents):
                scores = self.weights[terms, item] @ columns[terms[:, None], documents].astype(np.float64)
                self._keep(item, ids[documents], scores.astype(np.int64))

    def _keep(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = (np.concatenate(pair) for pair in zip(self.best[item], (ids, scores)))
        order = np.lexsort((ids, -scores))[: self.k]
        order = order[scores[order] > 0]
        self.best[item] = ids[order], scores[order]
        if len(order) == self.k:
            self.least[item] = scores[order[-1]]


def _search_once(docs: DataFrame, items: dict[int, set[bytes]], k: int) -> DataFrame:
    """The best documents of a bounded number of items: ``item_id, doc_id, score``, at most ``k`` an item and task."""
    vocabulary = sorted(set().union(*items.values()))
    counted = stored(count_terms(docs, vocabulary), "term-counts")
    total, length = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    frequency = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    places = {term: i for i, term in enumerate(vocabulary)}
    weights = np.zeros((len(vocabulary), len(items)))
    for column, terms in enumerate(items.values()):
        for place in map(places.get, terms):
            weights[place, column] = math.floor(1000 * math.log((2 * total + 2) / (2 * frequency.get(place, 0) + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((list(items), weights))
    rows_at_once = max(CELLS // max(len(vocabulary), 1), 64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, searcher = shared.value[0], Searcher(shared.value[1], k)
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                terms, counts = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                lengths = np.array([100 - 50 + 50 * n * total // length for n in part.column(1).to_pylist()], np.int64)
                rows = np.repeat(np.arange(part.num_rows), part.column(2).value_lengths().to_numpy())
                values = np.zeros((part.num_rows, len(vocabulary)), np.float32)  # at most a million, so exact
                values[rows, terms] = 1_000_000_000 * counts // (1000 * counts + 20 * lengths[rows])
                searcher.add(part.column(0).to_numpy(), values)
        for name, (ids, scores) in zip(names, searcher.best):
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return counted.where("size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of every item (``item_id``, ``text``), best first."""
    items = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    passes = max(math.ceil(items.count() / ITEMS_AT_ONCE), 1)
    best = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(passes):
        terms: dict[int, set[bytes]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toLocalIterator():
            terms.setdefault(item, set()).update(terms_of(text))
        if any(terms.values()):
            best = best.union(_search_once(docs, terms, k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")

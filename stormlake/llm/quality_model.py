"""Quality classifier: gradient-boosted trees over statistics of each document.

The trees grow on histograms: every statistic is cut into at most 64 bins once,
and splits are found from sums by bin. The finished trees lie in flat arrays, so
a batch of documents walks through all of them with a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlake.llm.common import labelled_sample

#: Labelled documents to learn from, at most.
TRAINING_DOCUMENTS = 20_000
BINS = 64
UPPER, DIGITS, SPACE, MARKS = (np.array([bytes([i]) in chars for i in range(256)], dtype=bool) for chars in ([bytes([i]) for i in range(65, 91)], [bytes([i]) for i in range(48, 58)], [b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"], [bytes([i]) for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,'-"]))


def text_statistics(text: str | None) -> list[float]:
    """Size, repetition and character make-up of a whole text; a null text counts as empty."""
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    by_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, size = max(len(words), 1), max(len(data), 1)
    pairs = len(set(zip(words, words[1:])))
    return [
        np.log1p(len(words)),
        len(data) / n,
        len(set(words)) / n,
        pairs / n,
        len(set(lines)) / len(lines),
        n / len(lines),
        by_byte[UPPER].sum() / size,
        by_byte[DIGITS].sum() / size,
        by_byte[SPACE].sum() / size,
        by_byte[MARKS].sum() / size,
        by_byte[128:].sum() / size,
        by_byte.max() / size,
    ]


@dataclass(frozen=True)
class Trees:
    """Boosted trees in flat arrays: node ``i`` sends a row left if ``x[feature[i]] <= cut[i]``; leaves point to themselves."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        for _ in range(self.depth):
            x = np.take_along_axis(rows, self.feature[at], axis=1)
            at = np.where(x <= self.cut[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-self.base - self.value[at].sum(axis=1)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, least: int = 10) -> Trees:
    """Boost ``trees`` trees of at most ``depth`` on the log loss; leaves have ``least`` rows or more."""
    prior = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(prior / (1 - prior)))
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS)[1:-1])) for x in rows.T] if len(rows) else []
    binned = np.stack([np.searchsorted(e, x, side="left") for e, x in zip(edges, rows.T)], axis=1) if len(rows) else rows.astype(int)
    nodes: list[list[float]] = []  # feature, cut, left, right, value
    roots, margin = [], np.full(len(rows), base)

    def grow(members: np.ndarray, slope: np.ndarray, bend: np.ndarray, level: int) -> int:
        at = len(nodes)
        total, weight = slope[members].sum(), bend[members].sum() + 1.0
        nodes.append([0, 0.0, at, at, rate * total / weight])
        best = (1e-6, 0, 0)
        if level < depth and len(members) >= 2 * least:
            for f, e in enumerate(edges):
                bins = binned[members, f]
                s, b, n = (np.cumsum(np.bincount(bins, w, minlength=len(e) + 1))[:-1] for w in (slope[members], bend[members], None))
                gain = s**2 / (b + 1) + (total - s) ** 2 / (weight - b) - total**2 / weight
                gain[(n < least) | (len(members) - n < least)] = 0
                if len(gain) and gain.max() > best[0]:
                    best = (gain.max(), f, int(gain.argmax()))
        if best[0] > 1e-6:
            _, f, k = best
            low = binned[members, f] <= k
            nodes[at][:4] = [f, edges[f][k], grow(members[low], slope, bend, level + 1), grow(members[~low], slope, bend, level + 1)]
        else:
            margin[members] += nodes[at][4]
        return at

    if 0 < labels.sum() < len(labels):
        for _ in range(trees):
            p = 1 / (1 + np.exp(-margin))
            roots.append(grow(np.arange(len(rows)), labels - p, p * (1 - p), 0))
    feature, cut, left, right, value = np.array(nodes, dtype=float).reshape(-1, 5).T
    inner = left.astype(int) != np.arange(len(left))
    return Trees(base, np.array(roots, dtype=int), feature.astype(int), cut, left.astype(int), right.astype(int), np.where(inner, 0.0, value), depth)


def fit_quality(docs: DataFrame, labels: DataFrame, bound: int = TRAINING_DOCUMENTS) -> Trees:
    """Learn ``labels.quality`` from the texts of at most about ``bound`` labelled documents."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "statistics": [text_statistics(t) for t in batch["text"]]})

    sample = labelled_sample(docs, labels, "quality", bound).mapInPandas(measure, "doc_id long, label int, statistics array<double>")
    found = sorted((r["doc_id"], r["label"], r["statistics"]) for r in sample.collect())
    return fit_trees(np.array([s for _, _, s in found]).reshape(len(found), -1), np.array([label for _, label, _ in found], dtype=float))


def quality_score(text: Column, trees: Trees) -> Column:
    """The probability, 0 to 1, that a text is good; null and empty texts are scored alike."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([text_statistics(t) for t in texts]).reshape(len(texts), -1)
        return pd.Series(trees.score(rows) if len(rows) else [], dtype=float)

    return score(text)

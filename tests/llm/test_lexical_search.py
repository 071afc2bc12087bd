import math
import random
import re
from collections import Counter

import numpy as np

from stormlake.llm.lexical_search import Searcher, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, k):
    """Every item's best documents, by scoring them all."""
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    total, length = len(counts), sum(c.total() for _, c in counts)
    frequency = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 100 - 50 + 50 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) & c.keys())
            scored += [(-score, i)] if score else []
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return found


def test_ranks_are_those_of_scoring_every_document(spark):
    draw = random.Random(1)
    words = ["the", "of", "É", "é", "straße", "x1", "日本語", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randint(1, 40))) + draw.choice(["", ".", "\n", "THE"])) for i in range(400)]
    docs += [(500, None), (501, ""), (502, "?! _"), (None, "w1 w2"), (7, docs[7][1]), (503, docs[8][1]), (504, "w3 " * 20000)]
    items = [(1, "The W59 straße w3, w3"), (2, "É 日本語 w58 of"), (3, None), (4, "unknown"), (5, "w10-w11_w12")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int")
    found = search(table, spark.createDataFrame([*items, (None, "the")], "item_id long, text string"), k=20)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items, 20))
    assert search(table.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_blocks_are_skipped_only_when_no_document_in_them_can_be_among_the_best():
    draw = np.random.default_rng(2)
    weights = draw.integers(0, 1000, (40, 6)) * (draw.random((40, 6)) < 0.2).astype(float)
    values = (draw.integers(1, 1000, (3000, 40)) * (draw.random((3000, 40)) < 0.1)).astype(np.float32)
    values[1500:] //= 3  # later documents are worse, so whole blocks of them can be skipped
    searcher, scored = Searcher(weights, 10), []
    keep = searcher._keep
    searcher._keep = lambda item, ids, scores: (scored.append(len(ids)), keep(item, ids, scores))
    for start in range(0, 3000, 500):
        searcher.add(np.arange(start, start + 500), values[start : start + 500])
    exact = (values.astype(float) @ weights).astype(int)
    for item, (ids, scores) in enumerate(searcher.best):
        order = np.lexsort((np.arange(3000), -exact[:, item]))[:10]
        assert ids.tolist() == order.tolist() and scores.tolist() == exact[order, item].tolist()
    assert sum(scored) < (exact > 0).sum()

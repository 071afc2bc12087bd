"""SimHash near-dedup: link documents whose 64-bit fingerprints differ in two bits or fewer.

The search follows the general pigeonhole principle. Bits that tend to be set
together are put into one part, and each part gets its own threshold, so that two
linked fingerprints must be within the threshold in at least one part. Dynamic
programming spreads the thresholds, from counts of candidates estimated on a
sample: a part whose values are crowded gets a small one. Only fingerprints that
meet in a part are compared.

Where many fingerprints meet in one place, comparing all pairs would cost the
square of their number. There each fingerprint is written under itself and its 64
neighbours at one bit, and all under one key are linked to the first: any two of
them differ in two bits at most, and any two such fingerprints share a key.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlake.llm.common import stored
from stormlake.llm.components import connected_components

#: Bits in which linked fingerprints may differ.
MAX_BITS = 2
SEED = 42
#: Fingerprints that the partition is planned on, at most, and those that may meet in one place and be compared in pairs.
SAMPLE = 4_000
CROWD = 32


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    data = (text or "").encode().lower()
    words = data.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[: max(len(words) - shingle + 1, 1)].tolist()
    stops = (ends[shingle - 1 :] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype=np.uint64)
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 100_000):
        votes += np.unpackbits(hashes[i : i + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_of(text: Column, shingle: int = 3) -> Column:
    """:func:`fingerprint` as a column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the 64 bit positions into ``parts`` groups of bits that correlate in the sample."""
    together = np.abs(np.nan_to_num(np.corrcoef(bits.T.astype(float) + 1e-9 * np.arange(64)[:, None]))) if len(bits) > 1 else np.eye(64)
    left, groups = set(range(64)), []
    for part in range(parts):
        size = (64 - sum(map(len, groups))) // (parts - part)
        group = [max(sorted(left), key=lambda i: together[i, sorted(left)].sum())]
        left -= set(group)
        while len(group) < size:
            group.append(max(sorted(left), key=lambda i: together[i, group].sum()))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def spread_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, from -1 (part not used) up, that add up to ``total``.

    ``costs[i][t + 1]`` is the cost of threshold ``t`` in part ``i``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (so_far, chosen) in best.items():
            for t, c in enumerate(cost, -1):
                if spent + t not in step or so_far + c < step[spent + t][0]:
                    step[spent + t] = (so_far + c, [*chosen, t])
        best = step
    return best[total]


def plan_search(sample: np.ndarray, total: int) -> list[tuple[list[int], int]]:
    """The parts to search, each as its bits and its threshold, for ``total`` fingerprints like those in ``sample``.

    The cost of a threshold is the keys that it asks for and the candidates that
    it should meet. Two to four parts are tried.
    """
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    some = sample[:: -(-len(sample) // 1000) or 1].view(np.uint64)  # spread out, as a sorted sample begins with values that are alike
    plans = []
    for parts in (2, 3, 4):
        groups, costs = group_bits(bits, parts), []
        for group in groups:
            mask = np.uint64(sum(1 << b for b in group))
            apart = np.bitwise_count((some[:, None] ^ some[None, :]) & mask)
            pairs = [max(float((apart <= t).sum()) - len(some), 0.0) / max(len(some), 1) ** 2 for t in range(MAX_BITS + 1)]
            by_chance = [sum(comb(len(group), k) for k in range(t + 1)) for t in range(MAX_BITS + 1)]
            costs.append([0.0] + [keys + total * max(p, keys / 2.0 ** len(group)) for keys, p in zip(by_chance, pairs)])
        cost, thresholds = spread_thresholds(costs, MAX_BITS - parts + 1)
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _keys(value: Column, plan: list[tuple[list[int], int]], near: bool) -> Column:
    """Where a fingerprint is found, or with ``near`` also looked for: an array of (part, bits of that part)."""
    found = []
    for part, (bits, threshold) in enumerate(plan):
        own = value.bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))).cast("long"))
        flips = [0] + [_signed(sum(1 << b for b in c)) for k in range(1, threshold + 1) for c in combinations(bits, k)] if near else [0]
        flipped = F.transform(F.array(*(F.lit(f).cast("long") for f in flips)), lambda f, own=own: own.bitwiseXOR(f))
        found.append(F.transform(flipped, lambda v, part=part: F.struct(F.lit(part).alias("part"), v.alias("bits"))))
    return F.concat(*found)


def _links(prints: DataFrame) -> DataFrame:
    """``a, b``: enough links between the nodes of ``prints`` (``node, fp``) to connect all within :data:`MAX_BITS`."""
    total = prints.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = prints.where(F.pmod(F.xxhash64("fp"), F.lit(1_000_000)) < int(1_000_000 * share)).select("fp").orderBy("fp").collect()
    plan = plan_search(np.array([r["fp"] for r in sample], dtype=np.int64), total)

    places = prints.select("node", "fp", F.explode(_keys(F.col("fp"), plan, near=False)).alias("at"))
    seekers = prints.select("node", "fp", F.explode(_keys(F.col("fp"), plan, near=True)).alias("at"))
    sizes = places.groupBy("at").count()
    crowds = stored(sizes.where(F.col("count") > CROWD).select("at"), "crowded-places")
    few = crowds.count() <= 100_000
    crowds = F.broadcast(crowds) if few else crowds

    here = places.join(crowds, "at", "left_anti").alias("x")
    there = seekers.join(crowds, "at", "left_anti").alias("y")
    apart = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp")))
    compared = here.join(there, (F.col("x.at") == F.col("y.at")) & (F.col("x.node") != F.col("y.node")) & (apart <= MAX_BITS)).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))

    crowded = seekers.join(crowds, "at", "left_semi").select("node", "fp").distinct()
    flips = F.array(*(F.lit(f).cast("long") for f in [0] + [_signed(1 << b) for b in range(64)]))
    near = crowded.select("node", F.explode(F.transform(flips, lambda f: F.col("fp").bitwiseXOR(f))).alias("key"))
    # partial sums leave one row a key and task, so a key that all share is no burden
    starred = near.join(near.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a != last").select("key", "a").hint("merge"), "key").where("a != node")
    return compared.union(starred.select("a", F.col("node").alias("b"))).distinct()


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` from rows of ``doc_id, fingerprint`` (signed 64-bit).

    ``component_id`` is the smallest ``doc_id`` that a document reaches over
    links of at most :data:`MAX_BITS` bits. Equal fingerprints always link, so
    one node stands for all their documents. Rows without an id get the
    component of their fingerprint, or null if no row with an id has it.
    """
    prints = stored(prints, "fingerprints")
    nodes = stored(prints.where("doc_id is not null").groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    roots = connected_components(_links(nodes))
    found = nodes.join(roots.hint("merge"), "node", "left").select(F.col("fp").alias("fingerprint"), F.coalesce("root", "node").alias("component_id"))
    return prints.join(found.hint("merge"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """:func:`link_fingerprints` for the texts of ``docs``; null and empty texts have fingerprint 0."""
    return link_fingerprints(docs.select("doc_id", fingerprint_of(F.col("text"), shingle).alias("fingerprint")))

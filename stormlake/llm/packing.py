"""Packing: fill training sequences of a fixed length with tokenised documents.

Best-fit decreasing over blocks of documents: documents longer than a sequence
are first cut into full ones, then the rests are placed from the longest to the
shortest, each into the open sequence that it fills best. A segment tree over the
free room finds that sequence in a few steps. Every task packs the documents that
it reads, block by block, so nothing is shuffled and memory stays bounded.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that are too long for the splitter; it takes each run whole, but for a last character before other text.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{100000,}")
END_ID = 0
#: Rests of documents that are packed together; more of them fill sequences better and take more memory.
BLOCK = 16_384
#: A sequence filled below this share is opened again for the next block of the task.
WELL_FILLED = 0.98
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def byte_level_encoding(vocabulary: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE ``tokenizer.json``, given as text.

    In such a vocabulary merges are numbered in the order in which they apply,
    so ids serve as ranks, and every byte is written as a printable character.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    characters = printable + [256 + i for i in range(256 - len(printable))]
    to_byte = dict(zip(map(chr, characters), printable + [b for b in range(256) if b not in set(printable)]))
    file = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _unsplit(encoding: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same merges for text that is not split."""
    return tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=encoding._mergeable_ranks, special_tokens={})


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text of any kind and length."""
    parts, done = [], 0
    for run in LONG_SPACE.finditer(text):
        last = run.end() - (run.end() < len(text))
        parts.append(encoding.encode_to_numpy(text[done : run.start()], allowed_special="all"))
        parts.append(_unsplit(encoding).encode_to_numpy(text[run.start() : last]))
        done = last
    return np.concatenate([*parts, encoding.encode_to_numpy(text[done:], allowed_special="all")])


class OpenSequences:
    """Open sequences by free room; a segment tree counts them, so that the tightest fit is found in O(log room)."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(self.leaves)]

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return ``(room, sequence)`` with the least room of ``need`` or more."""
        node = need + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.by_room[room].pop()


def best_fit(lengths: list[int], length: int) -> list[list[int]]:
    """Group items, given by their lengths, into sequences of at most ``length``, longest items first."""
    sequences: list[list[int]] = []
    tree = OpenSequences(length)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, at = tree.take(lengths[item]) or (length, len(sequences))
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(item)
        if room > lengths[item]:
            tree.add(room - lengths[item], at)
    return sequences


def _pack(batches: Iterator[pd.DataFrame], encoding: tiktoken.Encoding, length: int, first: int) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in SCHEMA.split(", ")]
    next_id, rests, ready = first, [], []

    def frame() -> pd.DataFrame:
        out = pd.DataFrame(ready, columns=columns)
        out["doc_id"] = out["doc_id"].astype("Int64")
        ready.clear()
        return out

    def close(last: bool) -> None:
        """Pack what waits. Sequences with much room left wait for the next block, if there is one, but never more than half a block."""
        nonlocal next_id, rests
        waiting = []
        filled = [(sum(len(rests[i][2]) for i in members), members) for members in best_fit([len(r[2]) for r in rests], length)]
        for size, members in sorted(filled):
            if not last and size < WELL_FILLED * length and len(waiting) + len(members) <= BLOCK // 2:
                waiting += [rests[i] for i in members]
                continue
            offset = 0
            for i in members:
                doc_id, start, ids, total = rests[i]
                ready.append((doc_id, start, len(ids), ids.tobytes(), total, next_id, offset))
                offset += len(ids)
            next_id += 1
        rests = waiting

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = np.append(token_ids(encoding, text or ""), END_ID).astype("<u4")
            doc_id = None if pd.isna(doc_id) else int(doc_id)
            full = len(ids) - len(ids) % length
            for start in range(0, full, length):
                ready.append((doc_id, start, length, ids[start : start + length].tobytes(), len(ids), next_id, 0))
                next_id += 1
            if full < len(ids):
                rests.append((doc_id, full, ids[full:].copy(), len(ids)))
            if len(rests) >= BLOCK:
                close(last=False)
            if len(ready) >= 4096:
                yield frame()
    close(last=True)
    while ready:
        yield frame()


def pack(docs: DataFrame, tokenizer_file: str, length: int = 1024) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``length`` tokens.

    A document's tokens are those of the byte-level BPE in ``tokenizer_file``
    and a closing id 0. Each piece has its document's ``doc_id`` and
    ``doc_tokens``, its ``start`` and ``length`` there, its ``ids`` as
    little-endian unsigned 32-bit numbers, and the ``sequence_id`` and
    ``offset`` that it takes; pieces of a sequence follow each other from 0
    without a gap. A null text counts as empty and so is one closing id;
    repeated rows are packed each on its own, and an empty table gives none.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 40  # no two tasks share a sequence
        return _pack(batches, byte_level_encoding(vocabulary.value), length, first)

    return docs.select("doc_id", "text").mapInPandas(run, SCHEMA)

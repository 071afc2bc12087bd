"""SentencePiece encoding by sampling, and lossless decoding.

A text has many segmentations into vocabulary pieces. Forward filtering adds up
the weight of all ways to reach each position; sampling then walks backward from
the end and draws each piece in proportion to the ways that lead to it. Random
numbers come from the row's key, so a row is always cut alike, wherever it runs,
and another seed gives another epoch its own cuts. Pieces never span a space, so
each word is its own lattice. Equal words share one, and the lattices of many
words are filtered and sampled side by side.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

SPACE = "▁"
UNIT = re.compile(r" [^ \n]*|[^ \n]+|\n")
#: Rows that are cut into words, and words that are sampled, at once.
ROWS, WORDS = 1024, 100_000
#: Longest word whose lattice a worker keeps; of these it keeps at most half of :data:`WORDS`.
COMMON_CHARS = 64
#: Bits of a character; the largest such number is no character, so no piece has it.
BITS = 21
NOWHERE = (1 << BITS) - 1
#: log weight of a character that no piece covers, which is spelled in bytes.
RARE = np.log(1e-6)


class Pieces:
    """A vocabulary: its pieces as a tree of characters, and the bytes that each piece number stands for.

    The model lists pieces by rank. Their weight falls with it as word
    frequencies do, so frequent pieces are drawn more often.
    """

    def __init__(self, model: bytes, sharpness: float = 1.0) -> None:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.spelled: list[bytes] = []
        self.bytes_at = np.zeros(256, dtype=np.int32)
        self.weights: dict[str, float] = {}
        states, steps, found = {"": 0}, {}, {}
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.bytes_at[int(piece[1:-1], 16)] = i
                self.spelled.append(bytes([int(piece[1:-1], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
                self.spelled.append(b"")
            else:
                self.spelled.append(piece.replace(SPACE, " ").encode())
                self.weights[piece] = float(1 - sp.get_score(i)) ** -sharpness
                for end, char in enumerate(piece):
                    state = states.setdefault(piece[: end + 1], len(states))
                    steps[states[piece[:end]] << BITS | ord(char)] = state
                found[state] = (i, np.log(self.weights[piece]))
        self.common: tuple[dict[str, int], Lattices] | None = None
        self.steps = np.array([*sorted(steps), np.iinfo(np.int64).max])
        self.next = np.array([*(steps[s] for s in self.steps[:-1].tolist()), 0])
        self.piece = np.full(len(states), -1, dtype=np.int32)
        self.log_weight = np.zeros(len(states))
        for state, (i, weight) in found.items():
            self.piece[state], self.log_weight[state] = i, weight

    def decode(self, ids: np.ndarray) -> str:
        """The exact text that was encoded."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _edges(pieces: Pieces, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first character, last character, state)`` of every piece in the text; ``ends`` is where each character's word ends."""
    start, state, found = np.arange(len(chars), dtype=np.int32), np.zeros(len(chars), dtype=np.int64), []
    size = 0
    while len(start):
        key = state << BITS | chars[start + size]
        step = np.searchsorted(pieces.steps, key)
        known = pieces.steps[step] == key
        start, state = start[known], pieces.next[step[known]]
        whole = pieces.piece[state] >= 0
        found.append((start[whole], start[whole] + size, state[whole]))
        size += 1
        inside = start + size < ends[start]
        start, state = start[inside], state[inside]
    return tuple(np.concatenate(x) for x in zip(*found))


class Lattices:
    """The lattices of distinct words, in flat arrays.

    Each character is a node. Its edges are the pieces that end there, with the
    node before them (-1 at the start of the word) and their summed chances. As
    chances grow from the node's number to the next number, one binary search
    draws the edges of many nodes at once. A piece below 0 is a character to be
    spelled in bytes.
    """

    def __init__(self, pieces: Pieces, words: list[str]) -> None:
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(sizes)
        text = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        # a literal space mark is no space
        chars = np.where(text == ord(SPACE), NOWHERE, np.where(text == ord(" "), ord(SPACE), text))
        first, last, state = _edges(pieces, chars, np.repeat(ends, sizes).astype(np.int32))
        bare = np.flatnonzero(np.bincount(last, minlength=len(text)) == 0).astype(np.int32)
        last = np.concatenate([last, bare])
        order = np.argsort(last, kind="stable")
        first, last = np.concatenate([first, bare])[order], last[order]
        weight = np.concatenate([pieces.log_weight[state], np.full(len(bare), RARE)])[order]
        self.piece = np.concatenate([pieces.piece[state], -1 - text[bare].astype(np.int32)])[order]
        begins = np.repeat((ends - sizes).astype(np.int32), sizes)[last]
        self.origin = np.where(first == begins, -1, first - 1)
        self.final = np.cumsum(np.bincount(last, minlength=len(text))) - 1
        self.ends = ends - 1

        depth = last - begins
        ways = np.zeros(len(text) + 1)  # log weight of all ways to a node; the last entry, at -1, is a word's start
        order = np.argsort(depth.astype(np.uint16) if sizes.max(initial=0) <= 1 << 16 else depth, kind="stable")  # short numbers sort faster
        bounds = np.cumsum(np.bincount(depth))
        origins, nodes, weights = self.origin[order], last[order], weight[order]
        for low, high in zip([0, *bounds], bounds):
            node = nodes[low:high]
            heads = np.flatnonzero(np.diff(node, prepend=-1))
            ways[node[heads]] = np.logaddexp.reduceat(ways[origins[low:high]] + weights[low:high], heads)

        summed = np.cumsum(np.exp(ways[self.origin] + weight - ways[last]))
        before = np.concatenate([[0.0], summed[self.final]])[last]
        self.chance = last + np.minimum(summed - before, 1.0)


def _random(keys: np.ndarray, step: int) -> np.ndarray:
    """Numbers from 0 to below 1 that depend on key and step alone (SplitMix64)."""
    z = keys + np.uint64(step * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    z = (z ^ z >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ z >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return ((z ^ z >> np.uint64(31)) >> np.uint64(11)) * 2.0**-53


def _common_words(pieces: Pieces, words: list[str]) -> tuple[dict[str, int], Lattices]:
    """Numbers and lattices of ordinary words, made from the first words that a worker meets and kept for all others."""
    if pieces.common is None:
        often = words[:1] + [word for word, n in Counter(words).items() if n > 1 and len(word) <= COMMON_CHARS and word != words[0]]
        pieces.common = dict(zip(often, range(len(often)))), Lattices(pieces, often)
    return pieces.common


def _sample_words(pieces: Pieces, words: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The drawn pieces of all words, one after another, and how many each word has."""
    common, lattices = _common_words(pieces, words)
    at = np.fromiter(map(common.get, words, repeat(-1)), dtype=np.int64, count=len(words))
    known, rare = np.flatnonzero(at >= 0), np.flatnonzero(at < 0)
    others = [words[i] for i in rare.tolist()]
    number = {word: i for i, word in enumerate(dict.fromkeys(others))}
    drawn, taken = [], np.zeros(len(words), dtype=np.int64)
    groups = [(lattices, known, at[known])]
    if others:
        groups.append((Lattices(pieces, list(number)), rare, np.array([number[w] for w in others], dtype=np.int64)))
    for lattices, going, at in groups:
        nodes, step = lattices.ends[at], 0
        while len(going):
            edge = np.searchsorted(lattices.chance, nodes + _random(keys[going], step), side="right")
            edge = np.minimum(edge, lattices.final[nodes])
            drawn.append((step, going, lattices.piece[edge]))
            taken[going] += 1
            nodes, step = lattices.origin[edge], step + 1
            going, nodes = going[nodes >= 0], nodes[nodes >= 0]
    last = np.cumsum(taken) - 1
    ids = np.empty(int(taken.sum()), dtype=np.int32)
    for step, word, piece in drawn:  # drawn from the end of each word
        ids[last[word] - step] = piece
    return ids, taken


def sample_texts(pieces: Pieces, texts: list[str], keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """One segmentation for each text, drawn with the random numbers of its key: all piece numbers, and where each text's end."""
    words = [UNIT.findall(" " + t) for t in texts]
    counts = np.array([len(w) for w in words])
    flat = list(chain.from_iterable(words))
    place = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
    seeds = np.repeat(np.array(keys, dtype=np.uint64), counts) ^ place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    ids, sizes = zip(*(_sample_words(pieces, flat[i : i + WORDS], seeds[i : i + WORDS]) for i in range(0, len(flat), WORDS)))
    ids, ends = np.concatenate(ids), np.cumsum(np.concatenate(sizes))[np.cumsum(counts) - 1]
    bare = ids < 0
    if bare.any():
        chars = list(map(chr, -1 - ids[bare]))
        width = np.ones(len(ids), dtype=np.int64)
        width[bare] = [len(c.encode()) for c in chars]
        ends = np.cumsum(width)[ends - 1]
        ids, bare = np.repeat(ids, width), np.repeat(bare, width)
        ids[bare] = pieces.bytes_at[np.frombuffer("".join(chars).encode(), np.uint8)]
    return ids, ends


def sample_pieces(docs: DataFrame, model_file: str, seed: int = 0) -> DataFrame:
    """``docs`` columns ``doc_id`` and ``text`` with ``ids``, a sampled segmentation, and ``decoded``, the text made from it.

    The random numbers depend on ``doc_id`` and ``seed`` alone. A null text
    gives null in both columns, an empty one the single piece of the leading space.
    """
    docs = docs.select("doc_id", "text")
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                keys, texts = batch.slice(start, ROWS).columns
                absent = texts.is_null().to_numpy(zero_copy_only=False)
                seeds = [xxhash.xxh64_intdigest(f"{seed}:{k}") for k in keys.to_pylist()]
                ids, ends = sample_texts(pieces, texts.fill_null("").to_pylist(), seeds)
                places = np.concatenate([[0], ends]).astype(np.int32)
                decoded = [None if a else pieces.decode(ids[i:j]) for a, i, j in zip(absent, places, places[1:])]
                found = pa.ListArray.from_arrays(pa.array(places), pa.array(ids), mask=pa.array(absent))
                yield pa.RecordBatch.from_arrays([keys, texts, found, pa.array(decoded, texts.type)], ["doc_id", "text", "ids", "decoded"])

    return docs.mapInArrow(encode, StructType([*docs.schema.fields, StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]))


def lossless(text: Column, decoded: Column) -> Column:
    """Whether decoding gave back the exact text."""
    return text.eqNullSafe(decoded)

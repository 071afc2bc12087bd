"""Language-model scoring by partial matching over bytes (PPM), trained on the corpus itself.

A byte is predicted from the five bytes before it. If it never followed them, the
model escapes to the four bytes before it, and so on, leaving out all symbols that
the longer context knows. The escape estimate is PPMD's: half of a context's
distinct symbols over all that followed it.

The counts never meet in one place. Documents are dealt into chunks; a chunk asks
only for the contexts and words that occur in it. These requests are grouped by
the two nearest context bytes, which keeps every longer context whole, and the
answers go back to their chunks, where each text's code length is summed up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.llm.common import stored

ORDER = 5
#: Bytes of text in a chunk, and positions that are worked on at once.
CHUNK_BYTES = 16_000_000
BLOCK = 500_000
START = b"\n" * ORDER
END = b"\n"
CONTEXT = np.int64((1 << 8 * ORDER) - 1)


def _stream(text: str | None) -> bytes:
    """A text's lower-case words with a space between them, and its end."""
    return b" ".join((text or "").encode().lower().split()) + END


def _codes(streams: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of ``(code, stream number)`` for each predicted byte of ``streams``.

    The byte stands above its context, of which the nearest byte is the highest.
    """
    data = b"".join([part for s in streams for part in (START, s)]) + bytes(8)
    sizes = np.array([len(s) for s in streams], dtype=np.int64)
    ends = np.cumsum(sizes + ORDER)
    for low in range(0, int(ends[-1]) if len(ends) else 0, BLOCK):
        high = min(low + BLOCK, int(ends[-1]))
        windows = np.ndarray((high - low,), "<i8", data, offset=low, strides=(1,))
        stream = np.searchsorted(ends, np.arange(low, high), side="right")
        inside = np.arange(low, high) < ends[stream] - ORDER  # the window of 6 bytes ends within the same stream
        yield windows[inside] & ((1 << 8 * (ORDER + 1)) - 1), stream[inside]


def _tally(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their summed counts."""
    if not keys:
        return np.array([], dtype=np.int64), np.array([], dtype=np.int64)
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), minlength=len(distinct)).astype(np.int64)


def _word_keys(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], dtype=np.uint64).view(np.int64)


def _gram_requests(texts: list[bytes], training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes that occur in some texts, with their counts in those to learn from."""
    keys, counts = [], []
    for learn in (True, False):
        for codes, _ in _codes([x for x, t in zip(texts, training) if t == learn]):
            distinct, n = np.unique(codes, return_counts=True)
            keys.append(distinct)
            counts.append(n * learn)
            if len(keys) == 8:  # blocks repeat most codes, so merging them now and then saves room
                keys, counts = ([x] for x in _tally(keys, counts))
    return _tally(keys, counts)


def _word_requests(texts: list[bytes], training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that occur, as hashes, with their counts in the texts to learn from; the end of a text is the empty word."""
    counts: Counter[bytes] = Counter({b"": int(training.sum())})
    for text, learn in zip(texts, training):
        if learn:
            counts.update(text.split())
        else:
            for word in text.split():
                counts.setdefault(word, 0)
    names = list(counts)
    return _word_keys(names), np.array([counts[w] for w in names], dtype=np.int64)


def _predict(lower: np.ndarray, counts: np.ndarray, context: np.ndarray) -> np.ndarray:
    """One order of the model: probabilities of (context, symbol) rows from those of the next lower order."""
    total, known = np.bincount(context, counts), np.bincount(context, counts > 0)
    excluded = np.bincount(context, np.where(counts > 0, lower, 0.0))
    escape = np.where(total > 0, known / np.maximum(2 * total, 1), 1.0)
    seen = (2 * counts - 1) / np.maximum(2 * total, 1)[context]
    return np.where(counts > 0, seen, escape[context] * lower / np.maximum(1 - excluded[context], 1e-9))


def short_contexts(pairs: np.ndarray) -> np.ndarray:
    """Probabilities of every byte after every byte, from a 256 x 256 table of counts."""
    symbols = pairs.sum(axis=0)
    alone = _predict(np.full(256, 1 / 256), symbols, np.zeros(256, dtype=int))
    return _predict(np.tile(alone, 256), pairs.ravel(), np.repeat(np.arange(256), 256)).reshape(256, 256)


def long_contexts(codes: np.ndarray, counts: np.ndarray, after_byte: np.ndarray) -> np.ndarray:
    """log10 probabilities of distinct ``codes``; all codes that share their two nearest context bytes must be there."""
    symbol, context = codes >> 8 * ORDER, codes & CONTEXT
    known = after_byte[context >> 8 * (ORDER - 1), symbol]
    for order in range(2, ORDER + 1):
        rows, first, row = np.unique((context >> 8 * (ORDER - order)) << 8 | symbol, return_index=True, return_inverse=True)
        known = _predict(known[first], np.bincount(row, counts), np.unique(rows >> 8, return_inverse=True)[1])[row]
    return np.log10(known).astype(np.float32)  # half of the digits take half of the room on the way back


def _pair_counts(docs: DataFrame) -> tuple[np.ndarray, int]:
    """How often each byte follows each other in the texts to learn from, and the bytes of all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, size = np.zeros(65_536, dtype=np.int64), 0
        for batch in batches:
            for text, learn in zip(batch["text"], batch["learn"]):
                data = np.frombuffer(END + _stream(text), np.uint8)
                size += len(data)
                if learn:
                    pairs += np.bincount(data[:-1].astype(np.int32) << 8 | data[1:], minlength=65_536)
        at = np.flatnonzero(pairs)
        yield pd.DataFrame({"pair": np.append(at, -1), "n": np.append(pairs[at], size)})

    rows = docs.select("text", "learn").mapInPandas(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()  # 65,537 at most
    table = np.zeros(65_536, dtype=np.int64)
    for pair, n in rows:
        if pair >= 0:
            table[pair] = n
    return table.reshape(256, 256), sum(n for pair, n in rows if pair < 0)


def score_texts(docs: DataFrame, learn: str) -> DataFrame:
    """``doc_id, learn, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``learn`` names a boolean column: the model learns from the rows where it is
    true and scores all. Letters A-Z are lowered; a text is its words and one end.
    ``score`` is the model's log10 probability of the text, white space counting as
    one separator. ``base_score`` is that of a smoothed word-frequency model,
    ``n_known`` the tokens it has seen. A null text is just an end, and a null in
    ``learn`` counts as false. Repeated rows are scored, and learned from, each on its own.
    """
    docs = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    pairs, size = _pair_counts(docs)
    after_byte = short_contexts(pairs)
    chunks = size // CHUNK_BYTES + 1
    chunked = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))

    def request(batch: pd.DataFrame) -> pd.DataFrame:
        pa.default_memory_pool().release_unused()  # a worker that serves many chunks would keep the room of the largest
        texts, training = [_stream(t) for t in batch["text"]], batch["learn"].to_numpy()
        grams, n_grams = _gram_requests(texts, training)
        words, n_words = _word_requests(texts, training)
        keys = np.concatenate([grams, words])
        is_word = np.arange(len(keys)) >= len(grams)
        place = np.where(is_word, keys & 0xFFFF, (keys & CONTEXT) >> 8 * (ORDER - 2))
        return pd.DataFrame({"chunk": batch["chunk"].iloc[0], "place": place.astype(np.int32), "is_word": is_word, "key": keys, "n": np.concatenate([n_grams, n_words])})

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = pd.concat([b[["chunk", "is_word", "key", "n"]] for b in batches] or [pd.DataFrame({"chunk": [], "is_word": [], "key": [], "n": []})])
        for is_word in (False, True):
            rows = asked[asked["is_word"] == is_word]
            if len(rows):
                keys, first, at = np.unique(rows["key"].to_numpy(), return_index=True, return_inverse=True)
                counts = np.bincount(at, rows["n"].to_numpy())
                value = counts if is_word else long_contexts(keys, counts, after_byte)
                owner = np.zeros(len(rows), dtype=bool)
                owner[first] = is_word & (counts > 0)  # one chunk counts the word for the vocabulary
                out = pd.DataFrame({"chunk": rows["chunk"].to_numpy(), "is_word": is_word, "key": rows["key"].to_numpy(), "value": value[at].astype(float), "owner": owner})
                for start in range(0, len(out), BLOCK):
                    yield out.iloc[start : start + BLOCK]

    def by_key(answers: pd.DataFrame, is_word: bool) -> tuple[np.ndarray, np.ndarray]:
        wanted = answers["is_word"].to_numpy() == is_word
        keys, values = answers["key"].to_numpy()[wanted], answers["value"].to_numpy()[wanted]
        order = np.argsort(keys)
        return keys[order], values[order]

    def score(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        pa.default_memory_pool().release_unused()
        streams = [_stream(t) for t in texts["text"]]
        grams, logs_of_grams = by_key(answers, False)
        words, counts_of_words = by_key(answers, True)
        total = np.zeros(len(texts))
        for codes, stream in _codes(streams):
            distinct, at = np.unique(codes, return_inverse=True)
            total += np.bincount(stream, logs_of_grams[np.searchsorted(grams, distinct)][at], minlength=len(texts))
        number = {b"": 0}
        for text in streams:
            for word in text.split():
                number.setdefault(word, len(number))
        counts = counts_of_words[np.searchsorted(words, _word_keys(list(number)))]
        logs, seen = np.log10(counts + 0.1), counts > 0
        rows = []
        for text in streams:
            at = np.array([*map(number.__getitem__, text.split()), number[b""]])
            rows.append((len(at), int(seen[at].sum()), float(logs[at].sum())))
        n_tokens, n_known, sums = zip(*rows)
        new = np.zeros(len(texts), dtype=np.int64)
        new[0] = answers["owner"].sum()
        return pd.DataFrame({"doc_id": texts["doc_id"], "learn": texts["learn"], "n_tokens": n_tokens, "n_known": n_known, "logs": sums, "score": total, "new_words": new})

    parts = chunks + int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = chunked.groupBy("chunk").applyInPandas(request, "chunk int, place int, is_word boolean, key long, n long")
    answered = asked.repartition(parts, "place").mapInPandas(answer, "chunk int, is_word boolean, key long, value double, owner boolean")
    scored = chunked.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInPandas(score, "doc_id string, learn boolean, n_tokens long, n_known long, logs double, score double, new_words long")
    scored = stored(scored, "text-scores")
    tokens, distinct = scored.agg(F.coalesce(F.sum(F.when(F.col("learn"), F.col("n_tokens"))), F.lit(0)), F.coalesce(F.sum("new_words"), F.lit(0))).first()
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(tokens + 0.1 * (distinct + 1))))
    return scored.select(F.col("doc_id").cast("long").alias("doc_id"), "learn", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")

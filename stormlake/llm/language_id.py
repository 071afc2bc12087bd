"""Language identification: known words first, ever shorter character n-grams for unseen ones.

Every word votes with its log frequency in each language. A word that was never
seen falls back to its longest character n-grams that were, so names, typing
errors and scripts without spaces still count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlake.llm.common import labelled_sample, stored

LETTERS = regex.compile(r"\p{L}+")
#: Labelled documents to learn from, at most.
TRAINING_DOCUMENTS = 20_000
GRAM_LENGTHS = (5, 4, 3, 2, 1)
#: Words whose votes a task remembers.
REMEMBERED = 100_000
UNDETERMINED = "und"


@dataclass(frozen=True)
class VoteTable:
    """A row of log frequencies, one for each language, for each of many keys; keys are kept as sorted hashes."""

    hashes: np.ndarray
    votes: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    def __contains__(self, key: str) -> bool:
        return len(self.rows([key])) > 0

    def find(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is known, and its row if it is."""
        if not len(self.hashes):
            return np.zeros(len(keys), bool), np.zeros((len(keys), self.votes.shape[1]), np.float32)
        wanted = np.array([xxhash.xxh64_intdigest(key, 42) for key in keys], np.uint64).view(np.int64)
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return self.hashes[at] == wanted, self.votes[at]

    def rows(self, keys: list[str]) -> np.ndarray:
        """The rows of the known ones among ``keys``."""
        known, votes = self.find(keys)
        return votes[known]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and how often each of them uses the known words and n-grams."""

    languages: list[str]
    words: VoteTable
    grams: VoteTable

    @cached_property
    def votes(self) -> Votes:
        return Votes(self)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability, all languages being equally likely before.

        Of languages that are equally likely the first in order of name is taken.
        """
        words = LETTERS.findall((text or "").lower())
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        total = self.votes.total(words)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


class Votes(dict):
    """Places of words in a table of votes; a word gets one when it is first asked for."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.table = np.zeros((REMEMBERED, len(model.languages)), np.float32)

    def learn(self, words: set[str]) -> None:
        """Give places to words that have none yet; known ones are looked up together."""
        new = [word for word in words if word not in self]
        if len(self) + len(new) > len(self.table):  # start anew; there is room for all words of a part
            self.clear()
            new = list(words)
        known, votes = self.model.words.find(new)
        for word, is_known, row in zip(new, known.tolist(), votes):
            at = self[word] = len(self)
            self.table[at] = row if is_known else self.back_off(word)

    def back_off(self, word: str) -> np.ndarray | float:
        """The mean vote of the longest known n-grams of a word; none if not even a letter is known."""
        marked = f" {word} "
        for n in GRAM_LENGTHS:
            known = self.model.grams.rows([marked[i : i + n] for i in range(len(marked) - n + 1)])
            if len(known):
                return known.mean(axis=0)
        return 0.0

    def total(self, words: list[str]) -> np.ndarray:
        votes = np.zeros(len(self.model.languages))
        for start in range(0, len(words), 50_000):
            part = words[start : start + 50_000]
            self.learn(set(part))
            rows = list(map(self.__getitem__, part))
            votes += self.table[rows].sum(axis=0, dtype=np.float64)
        return votes


def _log_frequencies(counts: DataFrame, languages: list[str]) -> VoteTable:
    """The smoothed log frequency of each key of ``lang, key, n`` rows in every language.

    Only hashes and counts come to the driver, so that many words take little room.
    """
    in_each = [F.sum(F.when(F.col("lang") == language, F.col("n")).otherwise(0)).alias(f"n{i}") for i, language in enumerate(languages)]
    found = counts.groupBy(F.xxhash64("key").alias("hash")).agg(*in_each).orderBy("hash").toArrow()
    table = np.stack([found.column(f"n{i}").to_numpy() for i in range(len(languages))], axis=1) + 0.5
    return VoteTable(found.column("hash").to_numpy(), np.log(table / table.sum(axis=0)).astype(np.float32))


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The n-grams of counted words, as ``lang, key, n``."""
    found: dict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for language, word, n in zip(batch["lang"], batch["key"], batch["n"]):
            marked, grams = f" {word} ", found[language]
            for length in GRAM_LENGTHS:
                for i in range(len(marked) - length + 1):
                    grams[marked[i : i + length]] += n
    yield _rows(found)


def _rows(found: dict[str, Counter]) -> pd.DataFrame:
    return pd.DataFrame([(language, key, n) for language, c in found.items() for key, n in c.items()], columns=["lang", "key", "n"])


def fit_languages(docs: DataFrame, bound: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from the ``text`` and non-null ``lang`` of about ``bound`` documents at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, Counter] = defaultdict(Counter)
            for text, language in zip(batch["text"], batch["label"]):
                found[language].update(LETTERS.findall((text or "").lower()))
            yield _rows(found)

    sample = labelled_sample(docs, docs.select("doc_id", "lang"), "lang", bound).where("text is not null")
    schema, total = "lang string, key string, n long", F.sum("n").alias("n")
    words = stored(sample.select("text", "label").mapInPandas(count, schema).groupBy("lang", "key").agg(total), "language-words")
    grams = words.mapInPandas(_count_grams, schema).groupBy("lang", "key").agg(total)
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], *[VoteTable(np.zeros(0, np.int64), np.zeros((0, 0), np.float32))] * 2)
    return LanguageModel(languages, _log_frequencies(words, languages), _log_frequencies(grams, languages))


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, a learned language, and its probability ``score``.

    A text that is null or has no letter is undetermined (``und``, score 0), as
    is every text if no language was learned.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)

"""Quality rules: an ordered list of readable threshold rules, learned from labelled documents.

Sequential covering finds one rule at a time. A rule is a conjunction of
thresholds on text statistics. It grows on two thirds of the labelled
documents, condition by condition, by information gain; the last third prunes
it from the end. The documents that an accepted rule covers are set aside and
the search goes on. The finished list becomes one Spark ``CASE`` expression, so
scoring is a single pass over the text without a shuffle.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlake.llm.common import SPACE_CHARS, bind, labelled_sample, words_of

#: The statistics that rules may test, each from the counts of :func:`text_counts`.
STATISTICS = {
    "n_words": lambda c: c["n_words"].cast("double"),
    "mean_word_chars": lambda c: c["word_chars"] / F.greatest(c["n_words"], F.lit(1)),
    "symbol_share": lambda c: c["n_symbols"] / F.greatest(c["word_chars"], F.lit(1)),
    "upper_share": lambda c: c["n_upper"] / F.greatest(c["word_chars"], F.lit(1)),
    "repeat_line_share": lambda c: c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1)),
    "repeat_word_share": lambda c: c["n_repeat_words"] / F.greatest(c["n_words"], F.lit(1)),
    "distinct_word_share": lambda c: c["n_distinct_words"] / F.greatest(c["n_words"], F.lit(1)),
}
#: Labelled documents that the rules are learned from, at most.
TRAINING_DOCUMENTS = 10_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Condition:
    """``statistic >= threshold`` if ``above``, else ``statistic < threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.statistic] >= self.threshold) == self.above

    def column(self, statistics: dict[str, Column]) -> Column:
        value = statistics[self.statistic]
        return value >= self.threshold if self.above else value < self.threshold


def _repeat_words(words: Column) -> Column:
    """How many words stand in a window of three words that occurs twice or more in the text."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("window"), i.alias("at")),
    )
    twice = bind(
        F.sort_array(windows),
        lambda s: F.filter(s, lambda x, i: (x["window"] == F.get(s, i - 1)["window"]) | (x["window"] == F.get(s, i + 1)["window"])),
    )
    # a window covers three words, or fewer if the next repeated one begins sooner
    return bind(
        F.sort_array(F.transform(twice, lambda x: x["at"])),
        lambda p: F.aggregate(F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))), F.lit(0), lambda a, b: a + b),
    )


def text_counts(text: Column) -> Column:
    """Counts of one text as a struct of longs; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
    by_words = bind(
        words_of(text),
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.char_length(F.array_join(w, "")).alias("word_chars"),
            F.size(F.array_distinct(w)).alias("n_distinct_words"),
            _repeat_words(w).alias("n_repeat_words"),
        ),
    )
    by_lines = bind(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    counts = F.struct(
        by_words.alias("w"),
        by_lines.alias("l"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.char_length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("n_upper"),
    )
    fields = {"n_words": "w", "word_chars": "w", "n_distinct_words": "w", "n_repeat_words": "w", "n_lines": "l", "n_dup_lines": "l", "n_symbols": "", "n_upper": ""}
    return bind(counts, lambda c: F.struct(*((c[part][name] if part else c[name]).cast("long").alias(name) for name, part in fields.items())))


def _gain(good: int, bad: int, all_good: int, all_bad: int) -> float:
    """Information that a condition adds about the bad documents it still covers."""
    return bad * (log2(bad / (bad + good)) - log2(all_bad / (all_bad + all_good))) if bad else 0.0


def _best_condition(rows: list[dict[str, float]], cuts: dict[str, list[float]]) -> tuple[float, Condition | None]:
    """The threshold with the most gain over ``rows``; ties go to the first statistic and the lowest threshold."""
    all_bad = sum(r["bad"] for r in rows)
    all_good = len(rows) - all_bad
    best: tuple[float, Condition | None] = (0.0, None)
    for name, edges in cuts.items():
        tally = [[0, 0] for _ in range(len(edges) + 1)]  # by the number of thresholds at or below the value
        for r in rows:
            tally[bisect_right(edges, r[name])][r["bad"]] += 1
        good = bad = 0
        for edge, (g, b) in zip(edges, tally):
            good, bad = good + g, bad + b
            for above, covered in ((False, (good, bad)), (True, (all_good - good, all_bad - bad))):
                gain = _gain(*covered, all_good, all_bad)
                if gain > best[0] + 1e-9:
                    best = (gain, Condition(name, above, edge))
    return best


def _covered(rule: list[Condition], rows: list[dict[str, float]]) -> list[dict[str, float]]:
    return [r for r in rows if all(c.holds(r) for c in rule)]


def _worth(rule: list[Condition], rows: list[dict[str, float]]) -> float:
    """How much more bad than good a rule covers, from -1 to 1."""
    covered = _covered(rule, rows)
    bad = sum(r["bad"] for r in covered)
    return (2 * bad - len(covered)) / (len(covered) + 1)


def learn_rules(rows: list[dict[str, float]], precision: float = 0.9, max_rules: int = 12, max_conditions: int = 4, cuts: int = 64) -> list[list[Condition]]:
    """An ordered list of rules that reject bad documents.

    Each row maps the names in :data:`STATISTICS` to numbers and ``bad`` to 0
    or 1. A rule is kept only if at least ``precision`` of what it covers,
    among the pruning rows and among all rows, is bad. Without rows of both
    kinds the list is empty.
    """
    edges = {}
    for name in STATISTICS:
        values = sorted(r[name] for r in rows)
        edges[name] = sorted({values[i * (len(values) - 1) // cuts] for i in range(1, cuts + 1)}) if values else []
    rules: list[list[Condition]] = []
    left = rows
    while len(rules) < max_rules:
        grow, prune = [r for i, r in enumerate(left) if i % 3], left[::3]
        rule: list[Condition] = []
        covered = grow
        while len(rule) < max_conditions and 0 < sum(r["bad"] for r in covered) < len(covered):
            gain, condition = _best_condition(covered, edges)
            if condition is None:
                break
            rule.append(condition)
            covered = _covered([condition], covered)
        if not rule:
            break
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=lambda r: _worth(r, prune))
        for part in (prune, left):
            found = _covered(rule, part)
            if not found or sum(r["bad"] for r in found) < precision * len(found):
                return rules
        rules.append(rule)
        left = [r for r in left if not all(c.holds(r) for c in rule)]
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, bound: int = TRAINING_DOCUMENTS) -> list[list[Condition]]:
    """Learn rules from ``labels.quality`` (1 good, 0 bad) of at most about ``bound`` labelled documents."""
    sample = labelled_sample(docs, labels, "quality", bound).select("doc_id", "label", text_counts(F.col("text")).alias("c"))
    stats = [f(F.col("c")).alias(name) for name, f in STATISTICS.items()]
    rows = sample.select("doc_id", (F.col("label") == 0).cast("int").alias("bad"), *stats).orderBy("doc_id", "bad", *STATISTICS).collect()
    return learn_rules([r.asDict() for r in rows])


def rejecting_rule(counts: Column, rules: list[list[Condition]]) -> Column:
    """The number, from 1, of the first rule that a document meets; null if none does."""
    statistics = {name: f(counts) for name, f in STATISTICS.items()}
    cases = [reduce(lambda a, b: a & b, [c.column(statistics) for c in rule]) for rule in rules]
    return F.coalesce(*(F.when(case, F.lit(n)) for n, case in enumerate(cases, 1)), F.lit(None).cast("int"))


def judge(docs: DataFrame, rules: list[list[Condition]], name: str = "quality_verdict") -> DataFrame:
    """``docs`` with a struct column ``name``: the counts, ``base_failed``, ``rule`` and ``kept``.

    ``base_failed`` marks texts under 50 words and texts of which more than
    half the words stand in repeated three-word windows; such texts are never
    kept. A null text counts as empty. Rows are judged one by one, so repeated
    rows get equal verdicts and an empty table stays empty. A column of ``docs``
    that is already called ``name`` is replaced; all others stay.
    """
    counts = text_counts(F.col("text"))
    failed = lambda c: (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdict = bind(
        counts,
        lambda c: F.struct(
            *(c[f].alias(f) for f in fields),
            failed(c).alias("base_failed"),
            rejecting_rule(c, rules).alias("rule"),
            (~failed(c) & rejecting_rule(c, rules).isNull()).alias("kept"),
        ),
    )
    return docs.withColumn(name, verdict)

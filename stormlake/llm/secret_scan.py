"""Secret scans: fixed credential patterns, and automata that learn what credentials look like.

Strings that the patterns find are labelled examples. They are spelled in kinds of
characters, except for beginnings that many share. From each kind's examples a
prefix tree is built, and states at the same depth whose continuations are
statistically alike are merged. That leaves a small probabilistic automaton of the
format, in which order and length count. Every other long token is then scored by
all automata; it is reported if it is as likely as the examples are, and more
likely than as an ordinary word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log, log2, sqrt

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlake.llm.common import stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # a run of 24 or more is found whole, a shorter one not at all
KINDS = ("assign", "access", "hex", "format")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: Distinct examples that a format is learned from, at most.
EXAMPLES = 400
#: Chance of a symbol that a state has never seen, and bits a character by which a format must beat ordinary words.
UNSEEN = 1e-4
MARGIN = 0.5
#: Longest example to learn from; what is longer is data rather than a credential.
LONGEST_EXAMPLE = 200
#: Kinds of characters and how many each has; any other character stands for itself.
CLASSES = {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}
CLASS_OF = {ord(c): kind for kind, members in CLASSES.items() for c in members}
CLASS_BITS = {kind: log2(len(members)) for kind, members in CLASSES.items()}
#: Lengths of beginnings that may be kept letter by letter, and the share of examples that must have one.
HEADS, HEAD_SHARE = range(8, 2, -1), 0.1
MASK = "[secret]"


@dataclass
class State:
    """A state with the number of strings that passed it, ended in it, and went on with each character."""

    passed: int = 0
    ended: int = 0
    went: dict[str, int] = field(default_factory=dict)
    to: dict[str, int] = field(default_factory=dict)


def _prefix_tree(strings: list[str]) -> list[State]:
    states = [State()]
    for text in strings:
        at = 0
        states[0].passed += 1
        for c in text:
            if c not in states[at].to:
                states[at].to[c] = len(states)
                states.append(State())
            states[at].went[c] = states[at].went.get(c, 0) + 1
            at = states[at].to[c]
            states[at].passed += 1
        states[at].ended += 1
    return states


def _alike(states: list[State], a: int, b: int, bound: float) -> bool:
    """Whether two states, and all that follow them, differ by no more than chance (Hoeffding's bound)."""
    todo = [(a, b)]
    while todo:
        x, y = (states[i] for i in todo.pop())
        if not x.passed or not y.passed:
            continue
        most = bound * (1 / sqrt(x.passed) + 1 / sqrt(y.passed))
        if abs(x.ended / x.passed - y.ended / y.passed) > most:
            return False
        for c in x.went.keys() | y.went.keys():
            if abs(x.went.get(c, 0) / x.passed - y.went.get(c, 0) / y.passed) > most:
                return False
            if c in x.to and c in y.to:
                todo.append((x.to[c], y.to[c]))
    return True


def _fold(states: list[State], into: int, tree: int) -> None:
    """Add a subtree's counts to the state ``into`` and to those that follow it."""
    todo = [(into, tree)]
    while todo:
        a, b = todo.pop()
        x, y = states[a], states[b]
        x.passed += y.passed
        x.ended += y.ended
        for c, n in y.went.items():
            x.went[c] = x.went.get(c, 0) + n
            if c in x.to:
                todo.append((x.to[c], y.to[c]))
            else:
                x.to[c] = y.to[c]


def infer_automaton(strings: list[list[str]], confidence: float = 0.05) -> list[State]:
    """A probabilistic automaton of the format that sequences of symbols share; state 0 is the start.

    Only states at the same depth are merged, so the automaton knows where it is in a string.
    """
    states = _prefix_tree(strings)
    bound = sqrt(0.5 * log(2 / confidence))
    settled, level = [0], [0]
    while level:
        following: list[int] = []
        for source in level:
            for c, state in sorted(states[source].to.items()):
                same = next((s for s in following if _alike(states, s, state, bound)), None)
                if same is None:
                    following.append(state)
                else:
                    states[source].to[c] = same
                    _fold(states, same, state)
        settled += following
        level = following
    number = {s: i for i, s in enumerate(settled)}
    return [State(states[s].passed, states[s].ended, states[s].went, {c: number[t] for c, t in states[s].to.items()}) for s in settled]


def common_head(text: str, heads: list[str]) -> str:
    """The longest of some beginnings that a string has, or none."""
    return next((h for h in heads if text.startswith(h)), "")


@dataclass
class Format:
    """What strings of a kind look like: a beginning kept letter by letter, and an automaton for how they go on."""

    head: str
    automaton: list[State]

    @classmethod
    def learn(cls, strings: list[str], head: str = "") -> Format:
        found = cls(head, [])
        found.automaton = infer_automaton([found.spell(s) for s in strings])
        return found

    def spell(self, text: str) -> list[str]:
        """The symbols of a string: its head as one, then the kind of each character."""
        head = self.head if text.startswith(self.head) else ""
        return ([head] if head else []) + list(text[len(head) :].translate(CLASS_OF))

    def likelihood(self, text: str) -> float:
        """Mean log2 probability a character, the end included."""
        total, at = 0.0, self.automaton[0]
        for symbol in self.spell(text):
            n, bits = at.went.get(symbol, 0), CLASS_BITS.get(symbol)
            if at.went and bits is not None:  # a kind of character that was not seen here may be seen with more examples
                total += log2((n + 0.5) / (at.passed + 0.5 * len(CLASSES))) - bits
            else:
                total += log2(n / at.passed if n else UNSEEN)
            if at.went:
                at = self.automaton[at.to[symbol if n else max(at.went, key=at.went.get)]]
        return (total + log2(max(at.ended / max(at.passed, 1), UNSEEN))) / (len(text) + 1)


@dataclass
class Formats:
    """Formats of credentials, each with the least likelihood it accepts, and that of ordinary words."""

    known: list[tuple[Format, float]]
    ordinary: Format | None

    def match(self, token: str) -> bool:
        plain = self.ordinary.likelihood(token) if self.ordinary else log2(UNSEEN)
        return any((score := known.likelihood(token)) >= least and score >= plain + MARGIN for known, least in self.known)


def learn_formats(examples: dict[str, list[str]], words: list[str]) -> Formats:
    """The formats of each kind of labelled credential; ``words`` are ordinary tokens.

    A beginning that many examples of a kind share makes a format of its own. Two
    thirds of a format's examples build its automaton, and the least likely
    twentieth of the others sets what it accepts. Formats with few examples are left out.
    """
    known = []
    for kind in sorted(examples):
        strings = sorted(set(examples[kind]))[:EXAMPLES]
        begun = Counter(s[:n] for s in strings for n in HEADS if len(s) > n)
        heads = sorted((h for h, n in begun.items() if n >= HEAD_SHARE * len(strings)), key=len, reverse=True)
        by_head: dict[str, list[str]] = {}
        for s in strings:
            by_head.setdefault(common_head(s, heads), []).append(s)
        for head, alike in sorted(by_head.items()):
            if len(alike) < 12:
                continue
            learned = Format.learn([s for i, s in enumerate(alike) if i % 3], head)
            scores = sorted(learned.likelihood(s) for s in alike[::3])
            known.append((learned, scores[len(scores) // 20]))
    ordinary = sorted(set(words))[:: max(1, len(set(words)) // EXAMPLES)]
    return Formats(known, Format.learn(ordinary) if ordinary else None)


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """``(start, kind number, end, start of the credential)`` of what the fixed patterns find."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


def _other_tokens(text: str, spans: list[tuple[int, int, int, int]]) -> Iterator[re.Match]:
    """Long tokens that touch no span; both come in order."""
    at, reach = 0, 0
    for m in TOKEN.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            reach = max(reach, spans[at][2])
            at += 1
        if reach <= m.start():
            yield m


def all_spans(text: str | None, formats: Formats) -> list[tuple[int, int, int, int]]:
    """Spans of the fixed patterns and of the learned formats, by start and kind."""
    found = pattern_spans(text or "")
    return sorted(found + [(m.start(), 3, m.end(), m.start()) for m in _other_tokens(text or "", found) if formats.match(m[0])])


def fit_formats(docs: DataFrame) -> Formats:
    """Learn credential formats from what the fixed patterns find in all documents.

    Of each kind, and of ordinary tokens, the :data:`EXAMPLES` distinct ones with
    the smallest hashes are taken. So a rare kind is learned however many
    documents there are, and every run learns the same. Examples of more than
    :data:`LONGEST_EXAMPLE` characters are left out.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least: dict[str, set[tuple[int, str]]] = {kind: set() for kind in ("", *KINDS[:3])}

        def add(kind: str, value: str) -> None:
            if len(value) <= LONGEST_EXAMPLE:
                least[kind].add((xxhash.xxh64_intdigest(value) >> 1, value))
                if len(least[kind]) >= 10 * EXAMPLES:
                    least[kind] = set(sorted(least[kind])[:EXAMPLES])

        for batch in batches:
            for text in batch["text"].dropna():
                spans = pattern_spans(text)
                for _, k, end, value in spans:
                    add(KINDS[k], text[value:end])
                for m in _other_tokens(text, spans):
                    add("", m[0])
        yield pd.DataFrame([(kind, *x) for kind, found in least.items() for x in sorted(found)[:EXAMPLES]], columns=["kind", "hash", "value"])

    found = stored(docs.select("text").mapInPandas(examples, "kind string, hash long, value string").distinct(), "credential-examples")
    by_kind = {kind: [r["value"] for r in found.where(F.col("kind") == kind).orderBy("hash", "value").limit(EXAMPLES).collect()] for kind in ("", *KINDS[:3])}
    return learn_formats({k: v for k, v in by_kind.items() if k}, by_kind[""])


def secret_spans(text: Column, formats: Formats) -> Column:
    """An array of ``kind``, ``start`` and ``end`` for each secret, in code points, ``end`` exclusive.

    A null or empty text has none. Spans of different kinds may overlap.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[k], "start": start, "end": end} for start, k, end, _ in all_spans(t, formats)] for t in texts], dtype=object)

    return scan(text)


def mask_secrets(text: Column, formats: Formats) -> Column:
    """The text with each secret, or run of overlapping ones, replaced by :data:`MASK`; null stays null."""

    def mask(text: str | None) -> str | None:
        done, parts = 0, []
        for start, _, end, _ in all_spans(text, formats):
            if start >= done:
                parts += [text[done:start], MASK]
            done = max(done, end)
        return "".join(parts) + text[done:] if parts else text

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    return masked(text)

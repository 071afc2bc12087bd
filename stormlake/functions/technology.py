"""Radio-technology classification of free text, and one-hot encoding.

Each feed has its own precedence; the first matching rule wins, matching is
by case-insensitive substring, and no match (or null) gives OTHER.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormlake.functions.cleaning import strip_ws

# Ordered (class, substrings) rules per profile.
LOG_RULES = (
    ("NR", ("NR", "5G")),
    ("LTE", ("LTE", "4G")),
    ("UMTS", ("UMTS", "3G")),
    ("GSM", ("GSM", "2G")),
    ("CDMA", ("CDMA",)),
)
TOWER_RULES = (
    ("LTE", ("LTE", "4G")),
    ("NR", ("NR", "5G")),
    ("UMTS", ("UMTS", "3G")),
    ("GSM", ("GSM", "2G")),
    ("CDMA", ("CDMA",)),
)
CALL_RULES = (
    ("VOLTE", ("VOLTE", "VOICE LTE")),
    ("NR", ("NR", "5G")),
    ("LTE", ("LTE", "4G")),
    ("UMTS", ("UMTS", "3G", "HSPA")),
    ("GSM", ("GSM", "2G", "EDGE")),
)
EVENT_RULES = (
    ("NR", ("NR", "5G")),
    ("LTE", ("LTE", "4G")),
    ("UMTS", ("UMTS", "3G")),
    ("GSM", ("GSM", "2G")),
)
# Numeric radio codes used by tower dumps.
TOWER_CODES = {"0": "OTHER", "1": "GSM", "2": "CDMA", "3": "UMTS", "4": "LTE", "5": "NR"}
EVENT_EXACT = ("LTE", "NR", "UMTS", "GSM")

PROFILES = {"log": LOG_RULES, "tower": TOWER_RULES, "call": CALL_RULES, "event": EVENT_RULES}

# One-hot vocabularies, in the column order of each silver table.
LOG_LABELS = ("lte", "gsm", "umts", "nr", "cdma", "other")
CALL_LABELS = ("gsm", "umts", "lte", "volte", "nr", "other")
TOWER_LABELS = ("gsm", "umts", "lte", "nr", "cdma", "other")


def _substring_chain(upper: Column, rules) -> Column:
    expr = None
    for label, needles in rules:
        cond = None
        for n in needles:
            hit = upper.contains(n)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("OTHER"))


def classify(c: Column, profile: str) -> Column:
    """Technology class of a raw text under one of the profiles log, tower, call, event."""
    upper = F.upper(c)
    chain = _substring_chain(upper, PROFILES[profile])
    if profile == "tower":
        code = strip_ws(c)
        out = None
        for k, v in TOWER_CODES.items():
            out = F.when(code == k, F.lit(v)) if out is None else out.when(code == k, F.lit(v))
        return F.when(c.isNull(), F.lit("OTHER")).otherwise(out.otherwise(chain))
    if profile == "event":
        t = F.upper(strip_ws(c))
        return F.when(c.isNull() | (t == ""), F.lit("OTHER")).when(t.isin(*EVENT_EXACT), t).otherwise(chain)
    return F.when(c.isNull(), F.lit("OTHER")).otherwise(chain)


def one_hot(cls: Column, labels: tuple[str, ...], prefix: str) -> dict[str, Column]:
    """Boolean columns, one per label; exactly one is true for every row."""
    return {f"{prefix}{lab}": cls == F.lit(lab.upper()) for lab in labels}


def decode_one_hot(prefix: str, order: tuple[str, ...] = ("lte", "gsm", "umts", "nr", "cdma")) -> Column:
    """First true flag in the given order, else OTHER."""
    expr = None
    for lab in order:
        flag = F.col(f"{prefix}{lab}")
        expr = F.when(flag, F.lit(lab.upper())) if expr is None else expr.when(flag, F.lit(lab.upper()))
    return expr.otherwise(F.lit("OTHER"))

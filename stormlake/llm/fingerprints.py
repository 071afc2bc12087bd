"""Document fingerprints: weighted 64-bit SimHashes and a search for near ones, in SQL functions only.

Every pair of neighbouring words is a term that votes with its weight on the 64
bits of its hash. The votes are counted two bits at a time, in the halves of 32
long sums, so the counting is ordinary aggregation. For the search, fingerprints
are cut into blocks and stored once for each choice of blocks that must agree, with
these blocks in front; within a radius of r bits, at least one table has a match.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlake.llm.common import words_of

RADIUS = 3
BLOCKS = 5
#: Longer terms say more about a text; beyond this many characters a word weighs no more.
MAX_WEIGHT = 12
PAIR_OF_BITS = 0x1_0000_0001


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the ``fingerprint`` (signed 64-bit) of ``text``, one row for each key.

    A bit is set if terms with more than half of the weight have it set. A text
    without words, null included, has fingerprint 0. Rows that share a key count
    as one text; repeated rows so don't change the fingerprint.
    """
    words = texts.select(*keys, words_of(F.col("text")).alias("words"))
    pairs = F.transform(
        "words",
        lambda w, i: F.struct(F.xxhash64(w, F.get(F.col("words"), i + 1)).alias("hash"), F.least(F.char_length(w), F.lit(MAX_WEIGHT)).cast("long").alias("weight")),
    )
    votes = words.select(*keys, F.explode_outer(pairs).alias("term")).select(*keys, "term.hash", "term.weight")
    sums = [F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(F.lit(PAIR_OF_BITS)) * F.col("weight")).alias(f"votes_{bit}") for bit in range(32)]
    counted = votes.groupBy(*keys).agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("weight"), *sums)

    def bit(votes: Column, number: int) -> Column:
        return F.when(2 * votes > F.col("weight"), F.shiftleft(F.lit(1).cast("long"), number)).otherwise(F.lit(0).cast("long"))

    value = F.lit(0).cast("long")
    for low in range(32):
        both = F.coalesce(F.col(f"votes_{low}"), F.lit(0).cast("long"))
        value = value.bitwiseOR(bit(both.bitwiseAND(F.lit(0xFFFF_FFFF)), low)).bitwiseOR(bit(F.shiftrightunsigned(both, 32), low + 32))
    return counted.select(*keys, value.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def _tables(value: Column, radius: int, blocks: int) -> Column:
    """The keys of a fingerprint in all tables: for each choice of blocks to agree in, its number and these blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return F.array(*(F.struct(F.lit(n).alias("table"), value.bitwiseAND(F.lit(mask).cast("long")).alias("blocks")) for n, mask in enumerate(masks)))


def search(queries: DataFrame, stored: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """``fingerprint, near_fingerprint, bits``: all pairs of a query and a stored fingerprint within ``radius`` bits.

    Both tables have a column ``fingerprint``; equal ones are searched once.
    A pair that several tables find is returned by the first of them.
    """

    def filed(table: DataFrame, name: str) -> DataFrame:
        keyed = table.select("fingerprint").where("fingerprint is not null").distinct().withColumn("tables", _tables(F.col("fingerprint"), radius, blocks))
        return keyed.select(F.col("fingerprint").alias(name), F.col("tables").alias(f"{name}_tables"), F.explode("tables").alias("key"))

    q, s = filed(queries, "fingerprint"), filed(stored, "near_fingerprint")
    bits = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near_fingerprint")))
    first = F.array_position(F.zip_with("fingerprint_tables", "near_fingerprint_tables", lambda a, b: a == b), True) == q["key"]["table"] + 1
    found = q.join(s, (q["key"] == s["key"]) & (bits <= radius) & first)
    return found.select("fingerprint", "near_fingerprint", bits.alias("bits"))

"""A prefix trie of conversations: the openings that they share, and what sharing them saves.

The turns of a conversation become columns, eight to a block, and one ROLLUP
over these columns counts all prefixes at once. Longer conversations go on in
further blocks, each keyed by the node that the block before it ends in. The key
is an XOR of one hash for each turn and its place, so every conversation finds
the keys of its blocks alone, and all blocks are counted in one pass.

Conversations are ordered by ``turn``, null first, then by content. A null role
or text counts as empty, and rows without ``conv_id`` are left out. Further
columns are ignored, and an empty table gives no nodes.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormlake.llm.common import stored

#: Turns in a block, each a column of the ROLLUP.
WIDTH = 8
SLOTS = [f"turn_{i}" for i in range(1, WIDTH + 1)]


class Trie(NamedTuple):
    """``nodes`` (one row a distinct prefix) and ``ends`` (``conv_id`` and the ``node`` in which it ends)."""

    nodes: DataFrame
    ends: DataFrame


def _content() -> Column:
    """A digest of a turn's role and text, and the length of the text."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    return F.struct(digest.alias("digest"), F.char_length(text).cast("long").alias("chars"))


def digest_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, content``: the turns with a digest of each in place of its text."""
    return conversations.where("conv_id is not null").select("conv_id", "turn", _content().alias("content"))


def _in_order() -> Window:
    return Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "content")


def _place_hashes(place: Column, content: Column) -> list[Column]:
    """Two independent hashes of a turn at its place; none for a missing turn."""
    hashes = F.xxhash64(place.cast("long"), content), F.xxhash64(content, place.cast("long"))
    return [F.when(content.isNotNull(), h).otherwise(F.lit(0).cast("long")) for h in hashes]


def _blocks(turns: DataFrame) -> DataFrame:
    """One row for every block of a conversation, and one for a conversation without turns."""
    so_far = _in_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("conv_id")
    hashes = _place_hashes(F.col("place"), F.col("content"))
    chars = F.coalesce("content.chars", F.lit(0))
    placed = turns.withColumn("place", F.count("content").over(so_far)).withColumns({"hash_a": hashes[0], "hash_b": hashes[1], "chars": chars})
    following = {name: F.lead("content", i).over(_in_order()) for i, name in enumerate(SLOTS)}
    rows = placed.withColumns(following | {
        "row": F.row_number().over(_in_order()),
        "key_a": F.bit_xor("hash_a").over(so_far).bitwiseXOR(F.col("hash_a")),
        "key_b": F.bit_xor("hash_b").over(so_far).bitwiseXOR(F.col("hash_b")),
        "chars_before": F.sum("chars").over(so_far) - F.col("chars"),
        "n_turns": F.count("content").over(whole),
        "n_chars": F.sum("chars").over(whole),
        "end_a": F.bit_xor("hash_a").over(whole),
        "end_b": F.bit_xor("hash_b").over(whole),
    })
    starts = F.col("content").isNotNull() & ((F.col("place") - 1) % WIDTH == 0)
    return rows.where(starts | ((F.col("n_turns") == 0) & (F.col("row") == 1))).select(
        "conv_id", F.expr(f"greatest(place - 1, 0) div {WIDTH}").alias("block"), "key_a", "key_b", *SLOTS,
        "chars_before", "n_turns", "n_chars", F.struct(F.col("end_a").alias("a"), F.col("end_b").alias("b")).alias("end"),
    )


def _prefixes(blocks: DataFrame, *totals: str) -> DataFrame:
    """Every distinct prefix with its members counted, its smallest member, and further ``totals`` over them."""
    slots = ", ".join(SLOTS)
    counted = blocks.sparkSession.sql(
        f"""
        SELECT block, key_a, key_b, {slots}, {WIDTH} - bit_count(grouping_id()) AS level, count(*) AS n_convs,
               min(conv_id) AS conv_id, max(n_turns) AS longest, min(chars_before) AS chars_before {"".join(f", {t}" for t in totals)}
        FROM {{blocks}} GROUP BY block, key_a, key_b, ROLLUP({slots})
        """,
        blocks=blocks,
    )
    last = F.get(F.array(*SLOTS), F.col("level") - 1)
    found = counted.withColumn("last", last).where("last is not null or (level = 0 and block = 0)")
    return found.withColumns({
        "depth": F.col("block") * WIDTH + F.col("level"),
        "chars_before": F.col("chars_before") + sum(F.coalesce(f"{s}.chars", F.lit(0)) for s in SLOTS) - F.coalesce("last.chars", F.lit(0)),
    })


def prefix_trie(turns: DataFrame) -> Trie:
    """The trie of conversations whose turns ``digest_turns`` has prepared.

    A row with null ``content`` stands for no turn; it makes a conversation
    without turns a member of the root. Nodes have ``node`` and ``parent`` (keys),
    ``depth``, ``conv_id`` (smallest member) and ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_chars``: the characters in the subtree
    that need not be read again when every distinct prefix is read once.
    """
    blocks = stored(_blocks(turns), "conversation-blocks")
    # A conversation brings in the nodes of which it is the smallest member: those from one depth on. What lies
    # before it is shared with smaller ones. Sums of that over all members of a node give the totals of its subtree.
    brought = _prefixes(blocks).groupBy("conv_id").agg(F.min("chars_before").alias("shared"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    credited = blocks.join(brought, "conv_id", "left").withColumns({"shared": F.coalesce("shared", "n_chars"), "leaf": F.coalesce("leaf", F.lit(0))})
    found = _prefixes(credited, "sum(leaf) AS n_leaves", "sum(shared) AS shared", "min(shared) AS shared_by_smallest")

    hashes = [_place_hashes(F.col("block") * WIDTH + i, F.col(name)) for i, name in enumerate(SLOTS, 1)]
    own = _place_hashes(F.col("depth"), F.col("last"))
    keys = [reduce(Column.bitwiseXOR, [F.col(f"key_{ab}"), *(h[i] for h in hashes)]) for i, ab in enumerate("ab")]
    nodes = found.select(
        F.struct(keys[0].alias("a"), keys[1].alias("b")).alias("node"),
        F.when(F.col("depth") > 0, F.struct(keys[0].bitwiseXOR(own[0]).alias("a"), keys[1].bitwiseXOR(own[1]).alias("b"))).alias("parent"),
        "depth", "conv_id", "n_convs", "n_leaves",
        (F.col("shared") - F.col("shared_by_smallest") - (F.col("n_convs") - 1) * F.col("chars_before")).alias("saved_chars"),
    )
    nodes = stored(nodes, "conversation-prefixes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(parents, "parent", "left").join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    return Trie(nodes, blocks.where("block = 0").select("conv_id", F.col("end").alias("node")))


def last_turns(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """The ``nodes`` below the root with the ``role`` and ``text`` of their last turn, for a trie of these very conversations."""
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", "role", "text", _content().alias("content"))
    placed = turns.withColumn("depth", F.row_number().over(_in_order()).cast("long"))
    return nodes.join(placed.select("conv_id", "depth", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))), ["conv_id", "depth"])

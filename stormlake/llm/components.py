"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a``, ``b``); ``root`` is the smallest node it can reach.

    Every round hangs each node's larger neighbours, then the node and its
    smaller ones, below its smallest neighbour. That keeps components whole and
    flattens them to stars in a logarithmic number of rounds. The joins are
    merge joins, so that no list of nodes passes through the driver.
    """

    def hang(pairs: DataFrame) -> DataFrame:
        """Tie each ``b`` that stands with ``a``, and ``a`` itself, to the smallest of them."""
        least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        members = pairs.join(least.hint("merge"), "a").select("b", "root").union(least.select(F.col("a").alias("b"), "root"))
        return members.where("b != root").distinct()

    now = stored(edges.where("a != b").select(F.greatest("a", "b").alias("b"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while True:
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("b", "root").cast("decimal(38,0)"))).first())
        if state == before:
            return now.select(F.col("b").alias("node"), "root").union(now.select("root", "root").distinct())
        before = state
        both = now.select(F.col("b").alias("a"), F.col("root").alias("b")).union(now.select(F.col("root").alias("a"), "b"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        larger = both.join(least.hint("merge"), "a").where("b > a").select("b", "root").distinct()
        now = stored(hang(larger.select(F.col("b").alias("a"), F.col("root").alias("b"))), "links")

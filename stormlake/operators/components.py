"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.session import pin


def smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, root`` for every distinct ``node``, where ``root`` is the smallest node that it can reach over ``links`` (``a``, ``b``).

    In each round all nodes with the same root move on to the smallest root next
    to any of them, and then to the root of that one. The second step doubles
    the distance covered, so that long chains take few rounds.
    """
    beside = pin(links.select("a", "b").union(links.select("b", "a")))
    now = pin(nodes.select("node", F.col("node").alias("root")))
    while True:
        offered = beside.join(now.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), F.col("root").alias("offer"))
        best = now.join(offered, "node", "left").groupBy("root").agg(F.least("root", F.min("offer")).alias("next"))
        moved = pin(now.join(best, "root").select("node", F.col("root").alias("was"), F.col("next").alias("root")))
        ahead = moved.select(F.col("node").alias("root"), F.col("root").alias("next"))
        stepped = pin(moved.join(ahead, "root").select("node", "was", F.col("next").alias("root")))
        now = stepped.select("node", "root")
        if stepped.where("root != was").isEmpty():
            return now

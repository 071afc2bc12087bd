"""Gap-free 1-based surrogate keys in a global sort order, without a single-partition sort.

The number of range partitions grows with the size of the input (about
256 MB each), so no slice outgrows a task at any scale. The size is the
optimizer's estimate, bounded by the total size of the plan's leaf inputs:
after a join the estimate multiplies the sides and can exceed the real
output by many orders of magnitude, while the jobs numbered here aggregate
or join to dimensions and never outgrow what they read.

The frame is range-partitioned on the full sort key and sorted within each
partition, so every partition holds one contiguous slice of the order. The
numbered frame is pinned in the shared checkpoint folder; per-partition
counts (one small row per partition) then give each slice its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlake.session import pin

_LOW_BITS = (1 << 33) - 1
TARGET_PARTITION_BYTES = 256 << 20
MAX_PARTITIONS = 200_000


def range_partitions(df: DataFrame) -> int:
    """Range partitions for ``df``: the session's shuffle width, more when the plan's size estimate needs it."""
    base = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plan = df._jdf.queryExecution().optimizedPlan()
    estimate = int(str(plan.stats().sizeInBytes()))
    leaves = plan.collectLeaves()
    read = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    size = min(estimate, read) if read > 0 else estimate
    return max(base, min(MAX_PARTITIONS, -(-size // TARGET_PARTITION_BYTES)))


def sort_key(*cols: str | Column, nulls_last: bool = True) -> list[Column]:
    """Ascending sort expressions, nulls last by default."""
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.asc_nulls_last() if nulls_last else col.asc_nulls_first())
    return out


def with_row_id(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (which should be a total order)."""
    n = partitions or range_partitions(df)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rid_pos", F.monotonically_increasing_id())
    )
    pinned = pin(ranged)
    part = F.shiftright(F.col("_rid_pos"), 33)
    counts = pinned.groupBy(part.alias("_rid_part")).agg(F.count(F.lit(1)).alias("_rid_n"))
    offsets = counts.select(
        "_rid_part",
        (F.sum("_rid_n").over(Window.orderBy("_rid_part")) - F.col("_rid_n")).alias("_rid_off"),
    )
    numbered = pinned.withColumn("_rid_part", part).join(F.broadcast(offsets), "_rid_part")
    return numbered.withColumn(
        name, (F.col("_rid_off") + F.col("_rid_pos").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("bigint")
    ).drop("_rid_part", "_rid_pos", "_rid_off")

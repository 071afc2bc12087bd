"""Which towers to repair first: those that leave the most subscribers without their closest tower."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormlake.functions.cleaning import exact_mean
from stormlake.operators.geo import nearest
from stormlake.operators.rowid import sort_key
from stormlake.plans.marts import attributed_logs, broadcast_if_small, located_snapshots
from stormlake.plans.silver import TOWER_KEY
from stormlake.session import pin


def tower_repair_priority(logs: DataFrame, towers: DataFrame) -> DataFrame:
    """Every tower that is down on a day, ranked within the day by the subscribers and measurements attached to it.

    ``fallback_distance_m`` is how far these measurements were, on average, from
    the closest tower that worked that day. Positions at which towers worked are
    indexed once, each with the days on which one did.
    """
    snapshots = located_snapshots(towers).where("snap_day is not null")
    down = snapshots.where(~F.col("status")).select(F.col("snap_day").alias("day"), *TOWER_KEY, F.col("silver_row_id").alias("tower_row_id"))
    measured = attributed_logs(logs, towers, ("latitude", "longitude")).withColumn("day", F.to_date("timestamp_log"))
    attached = pin(measured.join(broadcast_if_small(down), ["day", *TOWER_KEY]).select("silver_row_id", "day", "tower_row_id", "phone_number", "latitude", "longitude"))

    working = snapshots.where("status").groupBy("lat", "lon").agg(F.collect_set("snap_day").alias("days"))
    served = attached.join(F.broadcast(working.select(F.explode("days").alias("day")).distinct()), "day", "left_semi")
    totals = attached.groupBy("tower_row_id").agg(F.count_distinct("phone_number").alias("affected_phones"), F.count("*").alias("measurements"))
    if not served.isEmpty():
        reached = nearest(served, working, "silver_row_id", [], carry=("day", "tower_row_id"), usable=("days", lambda days: F.array_contains(days, F.col("day"))))
        totals = totals.join(reached.groupBy("tower_row_id").agg(exact_mean(F.col("distance_m")).alias("fallback_distance_m")), "tower_row_id", "left")
    else:
        totals = totals.withColumn("fallback_distance_m", F.lit(None).cast("double"))

    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("affected_phones", "measurements")]
    ranked = down.join(totals, "tower_row_id", "left").select("day", *TOWER_KEY, *counts, "fallback_distance_m")
    first = Window.partitionBy("day").orderBy(F.desc("affected_phones"), F.desc("measurements"), *sort_key(*TOWER_KEY))
    return ranked.withColumn("priority", F.row_number().over(first).cast("bigint"))

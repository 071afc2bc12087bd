"""Where the storm took away usable signal, as connected areas on a grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.functions.cleaning import exact_mean
from stormlake.operators.components import smallest_reachable
from stormlake.session import pin

#: Mean signal strength, in dBm, from which a cell counts as covered.
USABLE_RSRP = -110.0


def lost_coverage_areas(logs: DataFrame, storm_day: dt.date) -> DataFrame:
    """Grid cells of 0.01 degrees whose mean signal was usable before the storm and poor since, grouped into areas.

    Cells that share an edge belong to one area, named after its southernmost,
    then westernmost cell. ``area_phones`` counts the subscribers measured there since the storm.
    """
    cell = ["cell_lat", "cell_lon"]
    since = F.col("timestamp_log") >= F.lit(storm_day).cast("timestamp_ntz")
    located = logs.where("rsrp is not null and latitude between -90 and 90 and longitude between -180 and 180").select(
        F.floor(F.col("latitude") * 100.0).cast("int").alias("cell_lat"), F.floor(F.col("longitude") * 100.0).cast("int").alias("cell_lon"), "rsrp", "phone_number", since.alias("since")
    )
    means = located.groupBy(*cell).agg(exact_mean(F.when(~F.col("since"), F.col("rsrp"))).alias("rsrp_before"), exact_mean(F.when(F.col("since"), F.col("rsrp"))).alias("rsrp_after"))
    lost = pin(means.where((F.col("rsrp_before") >= USABLE_RSRP) & (F.col("rsrp_after") < USABLE_RSRP)))

    nodes = lost.select(F.struct(*cell).alias("node"))
    steps = F.array(*[F.struct((F.col("node.cell_lat") + i).alias("cell_lat"), (F.col("node.cell_lon") + j).alias("cell_lon")) for i, j in ((1, 0), (0, 1))])
    links = nodes.select(F.col("node").alias("a"), F.explode(steps).alias("b")).join(nodes.withColumnRenamed("node", "b"), "b", "left_semi")
    areas = smallest_reachable(nodes, links).select("node.*", "root")

    phones = located.where("since and phone_number is not null").select(*cell, "phone_number").distinct().join(areas, cell)
    subscribers = phones.groupBy("root").agg(F.count_distinct("phone_number").alias("area_phones"))
    sizes = areas.groupBy("root").agg(F.count("*").alias("area_cells")).join(subscribers, "root", "left")
    return lost.join(areas, cell).join(sizes, "root").select(
        *cell, "rsrp_before", "rsrp_after", F.col("root.cell_lat").alias("area_lat"), F.col("root.cell_lon").alias("area_lon"),
        "area_cells", F.coalesce("area_phones", F.lit(0)).alias("area_phones"),
    )

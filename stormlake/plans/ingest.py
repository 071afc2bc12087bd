"""Raw-to-bronze load: daily bronze feed folders from the raw sources.

The tower feed comes from the country cell dump (study box, one snapshot
per day) with a deterministic storm scenario: towers east of the storm
meridian are down from the storm day until the day before repairs. The
measurement, call-test and billing feeds are written as they landed, one
folder per landing day, every cell as text. Each feed is read back with
the bronze reader, which also checks the round trip.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.operators.geo import filter_bbox
from stormlake.plans.feeds import CALL_TESTS, CDR, NETWORK_LOGS
from stormlake.sources import cells, sinks
from stormlake.sources.tables import read_feed, read_table

HORIZON = (dt.date(2026, 1, 20), dt.date(2026, 2, 4))
STORM_DAY = dt.date(2026, 1, 28)
REPAIR_DAY = dt.date(2026, 2, 2)
STORM_MERIDIAN = -8.80


def tower_snapshots_from_dump(dump: DataFrame) -> DataFrame:
    country = cells.extract_country_cells(dump)
    daily = cells.expand_daily(filter_bbox(country, "lat", "lon"), *HORIZON)
    day = F.to_date("snapshot_date")
    down = (F.col("lon") > STORM_MERIDIAN) & (day >= F.lit(STORM_DAY)) & (day < F.lit(REPAIR_DAY))
    return daily.withColumn("status", F.when(down, F.lit("DOWN")).otherwise(F.lit("ACTIVE")))


def raw_to_bronze(spark: SparkSession, base: str, out: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    loaded_at = loaded_at or dt.datetime(2026, 2, 5, 0, 30)
    towers = tower_snapshots_from_dump(read_table(spark, base, "cell_dump"))
    tower_cols = [c for c in towers.columns if c != "line_no"]
    sinks.write_daily(
        towers.select(*[F.col(c).cast("string") for c in tower_cols]), F.col("snapshot_date"), os.path.join(out, "towers"), ",", loaded_at
    )
    feeds = {"network_logs": ("radio_logs", NETWORK_LOGS.raw_columns), "call_tests": ("call_tests", CALL_TESTS.raw_columns), "cdr_customers": ("cdr_extracts", CDR.raw_columns)}
    for name, (table, cols) in feeds.items():
        raw = read_table(spark, base, table)
        sinks.write_daily(raw.select(*cols, "landing_day"), F.col("landing_day"), os.path.join(out, name), ";", loaded_at)
    parts = []
    for name, sep in (("towers", ","), ("network_logs", ";"), ("call_tests", ";"), ("cdr_customers", ";")):
        back = read_feed(spark, os.path.join(out, name), ["_ingested_at"], sep)
        day = F.regexp_extract(F.col("src_file"), r"day=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
        parts.append(back.groupBy(F.lit(name).alias("feed"), day.cast("date").alias("day")).agg(F.count(F.lit(1)).alias("rows")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result

"""Spells of poor signal per phone, kept right while events arrive in any order.

An event can change a spell only through the events next to it. So each
micro-batch works out anew the runs of poor and of usable signal on those days
of those phones for which it brings events, and adds them as newer versions.
Readers take the newest version of every day and join the spells that
go on past midnight, for which they compare only the outer runs of each day. No task ever
holds more than one day of a phone's events.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlake.plans.marts import broadcast_if_small
from stormlake.session import path_exists, pin
from stormlake.streaming import events as ev
from stormlake.streaming.streams import BATCH_BYTES, MESSAGE_SCHEMA, run_available, table_stream

#: The first message of every event; those of invalid events have no phone. ``day`` counts from 1970.
EVENTS = "event_id string, phone_number string, event_time timestamp, rsrp double, batch bigint, day int"
RUNS = (
    "phone_number string, day int, run bigint, poor boolean, first_event_id string, start_time timestamp, last_time timestamp, "
    "events bigint, min_rsrp double, next_start timestamp, batch bigint"
)
OF_DAY = ["phone_number", "day"]


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def runs_by_day(events: DataFrame) -> DataFrame:
    """Unbroken runs of poor or usable signal within each day of a phone, and when the day's next run starts."""
    in_order = Window.partitionBy(*OF_DAY).orderBy("event_time", "event_id")
    poor = events.withColumn("poor", F.col("rsrp") < ev.POOR_RSRP)
    turned = poor.withColumn("turn", F.coalesce(F.col("poor") != F.lag("poor").over(in_order), F.lit(True)).cast("int"))
    runs = turned.withColumn("run", F.sum("turn").over(in_order)).groupBy(*OF_DAY, "run", "poor").agg(
        F.min_by("event_id", F.struct("event_time", "event_id")).alias("first_event_id"), F.min("event_time").alias("start_time"),
        F.max("event_time").alias("last_time"), F.count("*").alias("events"), F.min("rsrp").alias("min_rsrp"),
    )
    return runs.withColumn("next_start", F.lead("start_time").over(Window.partitionBy(*OF_DAY).orderBy("run")))


def joined_spells(runs: DataFrame) -> DataFrame:
    """Every spell of poor signal, from the runs of each day."""
    spell = ["phone_number", "first_event_id", "start_time", "last_time", "events", "min_rsrp"]
    first, last = F.col("run") == 1, F.col("next_start").isNull()
    within = runs.where(F.col("poor") & ~first & ~last).select(*spell, F.col("next_start").alias("end_time"))

    in_order = Window.partitionBy("phone_number").orderBy("day", "run")
    goes_on = F.col("poor") & first & F.coalesce(F.lag(F.col("poor") & last).over(in_order), F.lit(False))
    outer = runs.where(first | last).withColumns({"new": (~goes_on).cast("int"), "end_time": F.coalesce("next_start", F.lead("start_time").over(in_order))})
    position = F.struct("day", "run")
    across = outer.withColumn("spell", F.sum("new").over(in_order)).where("poor").groupBy("phone_number", "spell").agg(
        F.min_by("first_event_id", position).alias("first_event_id"), F.min("start_time").alias("start_time"), F.max("last_time").alias("last_time"),
        F.sum("events").alias("events"), F.min("min_rsrp").alias("min_rsrp"), F.max_by("end_time", position).alias("end_time"),
    )
    return within.unionByName(across.drop("spell")).withColumnRenamed("last_time", "last_poor_time")


class PoorSignalSpells:
    """The spells under one folder. It has a single writer, and a batch that is repeated replaces its own files only."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, *names: str) -> str:
        return os.path.join(self.root, *names)

    def _follow(self, batch: DataFrame, batch_id: int) -> None:
        first = Window.partitionBy("event_id").orderBy("msg_offset")
        decoded = ev.decode_messages(batch).where("event_id is not null")
        messages = pin(decoded.withColumn("_rank", F.row_number().over(first)).where("_rank = 1").drop("payload", "_rank").withColumnRenamed("event_time", "event_time_raw"))
        seen = _read(self.spark, self._path("events"), EVENTS).where(F.col("batch") < batch_id)
        new = pin(ev.new_rows(messages, seen))
        valid = ev.cleanse(ev.stamp_landing(new, F.col("publish_time"), F.lit(str(batch_id)))).select("event_id", "phone_number", "event_time", "rsrp")
        arrived = new.select("event_id").join(valid, "event_id", "left").withColumn("day", ev.utc_day(F.col("event_time")))
        arrived.write.mode("overwrite").partitionBy("day").parquet(self._path("events", f"batch={batch_id}"))

        known = _read(self.spark, self._path("events"), EVENTS).where((F.col("batch") <= batch_id) & F.col("phone_number").isNotNull())
        touched = known.where(F.col("batch") == batch_id).select(*OF_DAY).distinct()
        runs_by_day(known.join(broadcast_if_small(touched), OF_DAY, "left_semi")).write.mode("overwrite").parquet(self._path("runs", f"batch={batch_id}"))

    def follow(self, source: str, max_bytes: int = BATCH_BYTES) -> None:
        """Take in all messages that have arrived at ``source``, in the order of their offsets, since the last call."""
        stream = table_stream(self.spark, MESSAGE_SCHEMA, source, max_bytes)
        run_available(stream.writeStream.foreachBatch(self._follow), self._path("_checkpoints"))

    def read(self) -> DataFrame:
        """One row per spell; ``end_time`` is when the phone's next event showed usable signal, null if none has yet."""
        runs = _read(self.spark, self._path("runs"), RUNS)
        newest = F.max("batch").over(Window.partitionBy(*OF_DAY))
        return joined_spells(runs.withColumn("newest", newest).where("batch = newest"))

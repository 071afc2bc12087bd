"""Structured Streaming versions of the event path and the producer event rate.

Each stream reads a source folder with a declared schema, processes
micro-batches with the same DataFrame functions as the batch path, and
keeps its progress in a checkpoint location, so a restart resumes after the
last committed batch. Sinks are insert-only by key, so a batch replayed
after a failure adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlake.functions.cleaning import exact_mean
from stormlake.session import pin
from stormlake.streaming import events as ev
from stormlake.streaming.logs import counted_event_lines
from stormlake.streaming.store import EventStore

#: Messages that a micro-batch takes in. Each batch looks up its ids in all that came before, so small files are taken together.
BATCH_BYTES = 512 << 20
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)
LOG_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("application", T.StringType()),
        T.StructField("module", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)
RATE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("events", T.LongType()),
    ]
)


def table_stream(spark: SparkSession, schema: T.StructType, path: str, max_bytes: int | None = None) -> DataFrame:
    """A file stream over a table path; a single file is read through its folder with a name filter.

    A micro-batch takes in as many files as have ``max_bytes`` together, and at least one.
    """
    reader = spark.readStream.schema(schema)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if path.endswith(".parquet") and not path_is_dir(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def path_is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def run_available(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_land(spark: SparkSession, source: str, store: EventStore, max_bytes: int = BATCH_BYTES) -> None:
    """Land the topic folder into bronze, one insert-only merge per micro-batch."""

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        candidates = pin(ev.dedup_landing_batch(ev.decode_messages(batch)))
        bronze = store.read("bronze")
        new = ev.stamp_landing(ev.new_rows(candidates, bronze), F.current_timestamp(), F.lit(str(batch_id)))
        store.append("bronze", new)

    stream = table_stream(spark, MESSAGE_SCHEMA, source, max_bytes)
    run_available(stream.writeStream.foreachBatch(land_batch), os.path.join(store.root, "_checkpoints", "landing"))


def stream_clean(spark: SparkSession, store: EventStore) -> None:
    """Cleanse the bronze folder as it grows into the clean table, insert-only by event id."""

    def clean_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = pin(ev.cleanse(batch))
        store.append("clean", ev.new_rows(cleaned, store.read("clean")))

    stream = spark.readStream.schema(ev.BRONZE_SCHEMA).parquet(store.path("bronze"))
    run_available(stream.writeStream.foreachBatch(clean_batch), os.path.join(store.root, "_checkpoints", "cleansing"))


def stream_hourly(spark: SparkSession, store: EventStore, lateness: str = "7 days") -> None:
    """Windowed hourly rollup with a watermark; updated buckets replace their old rows."""
    clean = spark.readStream.schema(ev.CLEAN_SCHEMA).parquet(store.path("clean"))
    agg = (
        clean.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), "network_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            exact_mean(F.col("rsrp")).alias("avg_rsrp"),
            exact_mean(F.col("sinr")).alias("avg_sinr"),
            F.count_if(F.col("rsrp") < ev.POOR_RSRP).cast("bigint").alias("poor_signal_count"),
        )
        .select(F.col("window.start").alias("bucket_hour"), "network_type", "event_count", "avg_rsrp", "avg_sinr", "poor_signal_count")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        updated = batch.withColumn("updated_at", F.current_timestamp())
        day = ev.utc_day(F.col("bucket_hour")).alias("day")
        same_days = store.read("hourly").withColumn("day", day).join(updated.select(day).distinct(), "day", "left_semi").drop("day")
        kept = same_days.join(updated.select("bucket_hour", "network_type"), ["bucket_hour", "network_type"], "left_anti")
        store.replace_days(kept.unionByName(updated.select(*ev.HOURLY_COLUMNS)))

    run_available(agg.writeStream.outputMode("update").foreachBatch(upsert), os.path.join(store.root, "_checkpoints", "hourly"))


def stream_event_rate(spark: SparkSession, source: str, out: str, lateness: str = "10 minutes") -> DataFrame:
    """Sliding one-minute producer event counts over the log stream.

    Windows are kept in checkpointed state until the watermark passes them;
    each micro-batch upserts the windows it changed into the rate table.
    """
    lines = table_stream(spark, LOG_SCHEMA, source)
    counted = counted_event_lines(lines.withWatermark("ts", lateness)).dropDuplicates(["ts", "line"])
    windows = (
        counted.groupBy(F.window("ts", "1 minute", "10 seconds"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "events")
    )
    table = os.path.join(out, "rate")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store = EventStore(spark, out)
        old = spark.read.schema(RATE_SCHEMA).parquet(table) if store.exists("rate") else spark.createDataFrame([], RATE_SCHEMA)
        kept = old.join(batch.select("window_start"), "window_start", "left_anti")
        pin(kept.unionByName(batch)).write.mode("overwrite").parquet(table)

    run_available(windows.writeStream.outputMode("update").foreachBatch(upsert), os.path.join(out, "_checkpoints", "rate"))
    if not EventStore(spark, out).exists("rate"):
        return spark.createDataFrame([], RATE_SCHEMA).withColumn("events_per_second", F.lit(None).cast("double"))
    return spark.read.schema(RATE_SCHEMA).parquet(table).withColumn("events_per_second", F.col("events") / F.lit(60.0))


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """The event topic read from a Kafka broker as a stream, in the message layout the jobs decode.

    Needs the Spark Kafka connector on the classpath; the decoding and
    landing steps are the same as for the file source.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("publish_time"),
        F.col("value").cast("string").alias("payload"),
    )

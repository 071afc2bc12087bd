"""Event tables on storage and the steps that maintain them.

Tables are Parquet folders under one root: ``bronze`` and ``clean`` grow by
appends only (insert-only merges), ``hourly`` has a folder per UTC day of which
only the changed ones are rewritten, ``cursors`` is small and rewritten whole,
``metrics`` collects one row per step run. Plain Parquet
has no transactions, so a rewrite is materialised in the checkpoint folder
before it replaces the old files, and there must be a single writer.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlake.session import path_exists, pin
from stormlake.sources.tables import conform
from stormlake.streaming import events as ev

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("in_window", T.LongType()),
        T.StructField("clean", T.LongType()),
        T.StructField("new", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("deleted", T.LongType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_after", T.LongType()),
    ]
)
SCHEMAS = {
    "bronze": ev.BRONZE_SCHEMA,
    "clean": ev.CLEAN_SCHEMA,
    "cursors": ev.CURSOR_SCHEMA,
    "hourly": ev.HOURLY_SCHEMA,
    "metrics": METRICS_SCHEMA,
}


class EventStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            return self.spark.createDataFrame([], SCHEMAS[name])
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return df.select(*[f.name for f in SCHEMAS[name].fields])

    def append(self, name: str, df: DataFrame) -> None:
        conform(df, SCHEMAS[name]).write.mode("append").parquet(self.path(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Rewrite a small table whole; the new content is pinned first so it may read the old one."""
        fixed = pin(conform(df, SCHEMAS[name]))
        fixed.write.mode("overwrite").parquet(self.path(name))

    def replace_days(self, df: DataFrame) -> None:
        """Rewrite the days of the hourly table that ``df`` holds; the files of all other days stay.

        New files take the place of a day's old ones only when all of them are written.
        """
        fixed = pin(conform(df, SCHEMAS["hourly"]))
        days = fixed.withColumn("utc_day", ev.utc_day(F.col("bucket_hour")))
        days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("utc_day").parquet(self.path("hourly"))

    def seed(self, name: str, df: DataFrame) -> None:
        self.replace(name, df)

    def record(self, step: str, run_at: dt.datetime, **counts: int) -> None:
        """Append a step's counts once per (step, run time); a repeated run records nothing new."""
        row = {f.name: None for f in METRICS_SCHEMA.fields}
        row.update(step=step, run_at=None, **counts)
        df = self.spark.createDataFrame([tuple(row[f.name] for f in METRICS_SCHEMA.fields)], METRICS_SCHEMA)
        df = df.withColumn("run_at", ev.ts_lit(run_at))
        seen = self.read("metrics").select("step", "run_at")
        fresh = pin(df.join(seen, ["step", "run_at"], "left_anti"))
        if not fresh.isEmpty():
            self.append("metrics", fresh)

    # ------------------------------------------------------------ steps

    def land(self, decoded: DataFrame, as_of: dt.datetime, batch_id: str) -> dict:
        """Insert-only landing of decoded messages; returns and records the run's counts."""
        bronze = self.read("bronze")
        rows_before = bronze.count()
        candidates = pin(ev.dedup_landing_batch(decoded))
        new = pin(ev.land(bronze, candidates, as_of, batch_id))
        inserted = new.count()
        self.append("bronze", new)
        counts = dict(
            in_window=decoded.count(),
            clean=candidates.count(),
            new=inserted,
            inserted=inserted,
            deleted=0,
            rows_before=rows_before,
            rows_after=rows_before + inserted,
        )
        self.record("landing", as_of, **counts)
        return counts

    def cleanse(self, as_of: dt.datetime, lookback: dt.timedelta = ev.LOOKBACK) -> dict:
        """Cleanse bronze rows since the cursor into the clean table, then advance the cursor."""
        clean_before = self.read("clean")
        cursors = self.read("cursors")
        cursor = ev.read_cursor(cursors, clean_before)
        window = ev.since_cursor(self.read("bronze"), cursor, lookback)
        cleaned = pin(ev.cleanse(window))
        new = pin(ev.new_rows(cleaned, clean_before))
        rows_before = clean_before.count()
        inserted = new.count()
        self.append("clean", new)
        # the cursor moves only after the merge has been written
        self.replace("cursors", ev.advance_cursor(cursors, self.read("clean"), as_of))
        counts = dict(
            in_window=window.count(), clean=cleaned.count(), new=inserted, inserted=inserted, deleted=0,
            rows_before=rows_before, rows_after=rows_before + inserted,
        )
        self.record("cleansing", as_of, **counts)
        return counts

    def rollup(self, as_of: dt.datetime, days: int = ev.REFRESH_DAYS) -> dict:
        """Rebuild hourly buckets at or after the cutoff; older buckets stay as they are."""
        before = self.read("hourly")
        cutoff = ev.ts_lit(ev.refresh_cutoff(as_of, days))
        rows_before = before.count()
        deleted = before.where(F.col("bucket_hour") >= cutoff).count()
        after = ev.refresh_hourly(before, self.read("clean"), as_of, days)
        self.replace_days(after.where(ev.utc_day(F.col("bucket_hour")) >= ev.utc_day(cutoff)))
        total = self.read("hourly").count()
        inserted = total - (rows_before - deleted)
        counts = dict(in_window=inserted, clean=inserted, new=inserted, inserted=inserted, deleted=deleted, rows_before=rows_before, rows_after=total)
        self.record("rollup", as_of, **counts)
        return counts

    def sync(self, messages: DataFrame, as_of: dt.datetime) -> None:
        """Topic -> bronze -> clean -> hourly; every step is safe to repeat."""
        batch_id = "run-" + as_of.astimezone(ev.UTC).strftime("%Y%m%dT%H%M")
        self.land(ev.decode_messages(messages), as_of, batch_id)
        self.cleanse(as_of)
        self.rollup(as_of)

"""Checks of the event tables: repeated ids, orphans, and the alert summary."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.streaming.events import ts_lit

log = logging.getLogger(__name__)


def duplicate_keys(layers: dict[str, DataFrame], key: str = "event_id") -> DataFrame:
    """Rows, distinct non-null ids and their difference per layer."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_ids")).select(
            F.lit(name).alias("layer"), "rows", "distinct_ids"
        )
        for name, df in layers.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "layer",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_ids").cast("bigint").alias("distinct_ids"),
        (F.col("rows") - F.col("distinct_ids")).cast("bigint").alias("duplicates"),
        (F.col("rows") > F.col("distinct_ids")).alias("alert"),
    )


def approx_duplicate_keys(layers: dict[str, DataFrame], key: str = "event_id", rsd: float = 0.01) -> DataFrame:
    """Like ``duplicate_keys`` with a HyperLogLog distinct count, for tables too big to count exactly."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(key, rsd).alias("est")).select(
            F.lit(name).alias("layer"), "rows", "est"
        )
        for name, df in layers.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "layer",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("est").cast("double").alias("distinct_ids_estimate"),
        (F.col("rows") - F.col("est")).cast("double").alias("duplicates_estimate"),
    )


def orphans(bronze: DataFrame, clean: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Recently landed ids absent from the clean table, rejects included."""
    recent = bronze.where(
        (F.col("ingestion_timestamp") >= ts_lit(as_of - dt.timedelta(hours=hours))) & F.col("event_id").isNotNull()
    )
    missing = recent.join(clean.select("event_id"), "event_id", "left_anti")
    return missing.groupBy("event_id").agg(F.min("ingestion_timestamp").alias("ingestion_timestamp"))


def quality_summary(bronze: DataFrame, clean: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Three warning checks and one logged alert line naming the failed ones; never raises."""
    spark = bronze.sparkSession
    dups = {r.layer: r.duplicates for r in duplicate_keys({"bronze": bronze, "silver": clean}).collect()}
    n_orphans = orphans(bronze, clean, as_of).count()
    rows = [
        ("bronze_duplicate_ids", float(dups["bronze"]), "warning", dups["bronze"] == 0),
        ("silver_duplicate_ids", float(dups["silver"]), "warning", dups["silver"] == 0),
        ("orphans_24h", float(n_orphans), "warning", n_orphans == 0),
    ]
    failed = [c for c, _, _, ok in rows if not ok]
    if failed:
        log.warning("event quality alert: %s", ", ".join(failed))
    return spark.createDataFrame(rows, "check string, value double, severity string, passed boolean")

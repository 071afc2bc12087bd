"""Writers: delimited files by day or by source file, and quarantine appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.session import path_exists, pin
from stormlake.sources.tables import CELL_TEXT

#: Writes cell text as it is, white space included.
EXACT_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_daily(
    df: DataFrame,
    day: Column,
    path: str,
    sep: str = ";",
    loaded_at: dt.datetime | None = None,
    fmt: str = "csv",
) -> None:
    """One folder per day (``day=YYYY-MM-DD``); rows without a day are skipped.

    Dynamic partition overwrite replaces only the days present in ``df``.
    A ``loaded_at`` stamp is added as ``_ingested_at`` when given.
    """
    out = df.withColumn("_day", day).drop("landing_day").withColumnRenamed("_day", "day").where(F.col("day").isNotNull())
    if loaded_at is not None:
        out = out.withColumn("_ingested_at", F.lit(loaded_at.strftime("%Y-%m-%d %H:%M:%S")))
    # rebalancing keeps days together but cuts a large one into several tasks
    writer = out.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
    if fmt == "csv":
        writer.options(header=True, sep=sep, **EXACT_TEXT).csv(path)
    else:
        writer.parquet(path)


def read_daily_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read day folders written by ``write_daily`` back, every cell as text."""
    return spark.read.options(header=True, sep=sep, inferSchema=False, **CELL_TEXT).csv(path)


def write_source_files(df: DataFrame, columns: list[str], path: str, sep: str = ";") -> None:
    """One delimited file for each ``src_file``, in a folder for its day, with a header and the rows in ``src_line`` order."""
    day = F.regexp_extract("src_file", r"day=([^/]+)", 1)
    rows = df.select(*[F.col(c).cast("string").alias(c) for c in columns], day.alias("day"), "src_file", "src_line")
    ordered = rows.repartition("src_file").sortWithinPartitions("day", "src_file", "src_line").drop("src_line")
    ordered.write.partitionBy("day", "src_file").options(header=True, sep=sep, **EXACT_TEXT).csv(path)


def quarantine_id(feed: Column, source_file: Column, line: Column) -> Column:
    """Stable id of a rejected raw row: the same row always gets the same id."""
    return F.sha2(F.concat_ws("\u0001", feed, source_file, line.cast("string")), 256)


def write_quarantine(rejected: DataFrame, raw_columns: list[str], raw_path: str, audit_path: str, loaded_at: dt.datetime) -> int:
    """Append raw cells and audit rows of rejected rows whose id is not stored yet; returns audit rows added.

    Each table is checked against its own ids, so a run that broke off between
    the two is completed by the next one.
    """
    spark = rejected.sparkSession
    keyed = rejected.withColumn("row_id", quarantine_id(F.col("feed"), F.col("source_file"), F.col("line_number")))
    raw = keyed.select("row_id", *[F.col(f"raw_{c}").alias(c) for c in raw_columns])
    audit = keyed.select(
        "row_id",
        "line_number",
        "source_file",
        "feed",
        F.col("bad_columns"),
        F.concat(F.lit("destroyed columns: "), F.array_join("bad_columns", ", ")).alias("error_description"),
        F.lit(loaded_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("loaded_at"),
    )
    added = 0
    for rows, path in ((raw, raw_path), (audit, audit_path)):
        if path_exists(spark, path):
            rows = rows.join(spark.read.parquet(path).select("row_id"), "row_id", "left_anti")
        rows = pin(rows)
        added = rows.count()
        if added:
            rows.write.mode("append").parquet(path)
    return added

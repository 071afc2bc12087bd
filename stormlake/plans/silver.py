"""Silver cleaners for the four batch feeds, with quarantine and the loss breaker.

Each cleaner runs: parse cells -> loss check (fails the job above the limit)
-> reject rows with destroyed cells -> feed-specific drops, encodings,
dedup and clipping -> gap-free ``silver_row_id``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlake.functions import cleaning as cl
from stormlake.functions import technology as tech
from stormlake.operators.dedup import keep_last
from stormlake.operators.rowid import sort_key, with_row_id
from stormlake.plans.feeds import CALL_TESTS, CDR, FEEDS_BY_NAME, NETWORK_LOGS, TOWERS, FeedSpec, clean_cells, destroyed_flag
from stormlake.sources.tables import read_table

LOSS_LIMIT = 0.05


class DataLossError(ValueError):
    """A checked column lost more than the allowed share of its values."""


def loss_report(cells: DataFrame, spec: FeedSpec, limit: float = LOSS_LIMIT) -> DataFrame:
    """Destroyed count and rate per checked column over all raw rows; one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(F.col(destroyed_flag(c))).alias(f"d{i}") for i, c in enumerate(spec.checks)]
    totals = cells.agg(*aggs)
    pairs = ", ".join(f"'{c.silver}', d{i}" for i, c in enumerate(spec.checks))
    long = totals.selectExpr("total_rows", f"stack({len(spec.checks)}, {pairs}) as (column_name, destroyed)")
    rate = F.when(F.col("total_rows") > 0, F.col("destroyed") / F.col("total_rows")).otherwise(F.lit(0.0))
    return long.select(
        F.lit(spec.feed).alias("feed"),
        "column_name",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("destroyed").cast("bigint").alias("destroyed"),
        rate.alias("loss_rate"),
        (rate > limit).alias("breach"),
    )


def enforce_loss_limit(report: DataFrame) -> None:
    """Raise, naming every breached column, when any loss rate is above the limit."""
    breaches = report.where("breach").select("feed", "column_name", "loss_rate").collect()
    if breaches:
        detail = ", ".join(f"{r.feed}.{r.column_name} lost {r.loss_rate:.2%}" for r in breaches)
        raise DataLossError(f"data loss above limit: {detail}")


def feed_cells(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Parsed cells of a feed's raw rows.

    Parsing is CPU-bound; a scan that yields fewer splits than the cluster has
    cores (one small file) is spread round-robin first, and a large scan is
    parsed where it is read.
    """
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        raw = raw.repartition(cores)
    return clean_cells(raw, spec)


def _read_order():
    return [F.col("src_file").desc(), F.col("src_line").desc()]


CDR_COLUMNS = [
    "silver_row_id", "phone_number", "account_length", "vmail_message", "day_mins", "day_calls",
    "day_charge", "eve_mins", "eve_calls", "eve_charge", "night_mins", "night_calls", "night_charge",
    "intl_mins", "intl_calls", "intl_charge", "custserv_calls", "churn",
]


def _cdr_rows(good: DataFrame) -> DataFrame:
    return keep_last(good, ["phone_number"], _read_order())


LOG_COLUMNS = [
    "silver_row_id", "timestamp_log", "devicemake", "devicemodel", "network_provider",
    *[f"nt_ohe_{x}" for x in tech.LOG_LABELS],
    "rsrp", "rsrq", "sinr", "pci", "downlink_mbps", "uplink_mbps", "velocity_kmh", "latitude",
    "longitude", "phone_number",
]


def _log_rows(good: DataFrame) -> DataFrame:
    located = good.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    timed = located.where(F.col("timestamp_log").isNotNull())
    cls = tech.classify(F.col("network_type"), "log")
    return timed.withColumns(tech.one_hot(cls, tech.LOG_LABELS, "nt_ohe_")).withColumns(
        {
            "rsrp": cl.clip(F.col("rsrp"), -140.0, -60.0),
            "rsrq": cl.clip(F.col("rsrq"), -30.0, 2.0),
            "sinr": cl.clip(F.col("sinr"), -25.0, 25.0),
        }
    )


CALL_COLUMNS = [
    "silver_row_id", "date_of_test", "signal_dbm", "speed_m_s", "distance_from_site_m", "duration_s",
    "setup_time_s", "result", "mos", "phone_number", *[f"tech_ohe_{x}" for x in tech.CALL_LABELS],
]


def _call_test_rows(good: DataFrame) -> DataFrame:
    cls = tech.classify(F.col("technology"), "call")
    typed = good.where(F.col("date_of_test").isNotNull()).withColumn("result", cl.flag_tokens(F.col("result"), cl.RESULT_TRUE)).withColumns(
        tech.one_hot(cls, tech.CALL_LABELS, "tech_ohe_")
    )
    last = keep_last(typed, ["date_of_test", "phone_number"], _read_order())
    return last.withColumns(
        {
            "signal_dbm": cl.clip(F.col("signal_dbm"), -140.0, -30.0),
            "mos": cl.clip(F.col("mos"), 1.0, 5.0),
            "speed_m_s": cl.clip(F.col("speed_m_s"), lo=0.0),
            "distance_from_site_m": cl.clip(F.col("distance_from_site_m"), lo=0.0),
        }
    )


TOWER_KEY = ["mcc", "net", "area", "cell", "unit"]
TOWER_COLUMNS = [
    "silver_row_id", *TOWER_KEY, "lon", "lat", "range_m", "samples", "changeable", "created", "updated",
    "average_signal", "snapshot_date", "status", *[f"radio_ohe_{x}" for x in tech.TOWER_LABELS],
]


def _tower_rows(good: DataFrame) -> DataFrame:
    cls = tech.classify(F.col("radio"), "tower")
    typed = good.withColumn("status", cl.flag_tokens(F.col("status"), cl.STATUS_TRUE)).withColumns(
        tech.one_hot(cls, tech.TOWER_LABELS, "radio_ohe_")
    )
    last = keep_last(typed, ["snapshot_date", *TOWER_KEY], _read_order())
    return last.withColumns(
        {
            "lat": cl.clip(F.col("lat"), 38.0, 42.0),
            "lon": cl.clip(F.col("lon"), -10.0, -7.0),
            "range_m": cl.clip(F.col("range_m"), lo=0),
            "average_signal": cl.clip(F.col("average_signal"), -140.0, 0.0),
        }
    )


@dataclass(frozen=True)
class SilverTable:
    """How a feed's accepted cells become silver rows, and the order that numbers them."""

    rows: Callable[[DataFrame], DataFrame]
    columns: list[str]
    order: list[str]


SILVER_TABLES = {
    CDR.feed: SilverTable(_cdr_rows, CDR_COLUMNS, ["phone_number"]),
    NETWORK_LOGS.feed: SilverTable(_log_rows, LOG_COLUMNS, ["timestamp_log", "phone_number", "src_file", "src_line"]),
    CALL_TESTS.feed: SilverTable(_call_test_rows, CALL_COLUMNS, ["date_of_test", "phone_number"]),
    TOWERS.feed: SilverTable(_tower_rows, TOWER_COLUMNS, [*TOWER_KEY, "snapshot_date"]),
}


def silver_rows(cells: DataFrame, spec: FeedSpec) -> DataFrame:
    """Silver rows of a feed without ids: accepted rows only, typed, deduplicated and clipped."""
    return SILVER_TABLES[spec.feed].rows(cells.where(F.size("bad_columns") == 0))


def numbered(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """The silver table: its rows with a gap-free ``silver_row_id``."""
    table = SILVER_TABLES[spec.feed]
    kept = rows.select(*dict.fromkeys([*table.columns[1:], *table.order]))
    return with_row_id(kept, sort_key(*table.order), "silver_row_id").select(*table.columns)


def build_silver(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """The silver table of a feed, after its loss check."""
    spec = FEEDS_BY_NAME[feed]
    cells = feed_cells(read_table(spark, base, spec.table), spec)
    enforce_loss_limit(loss_report(cells, spec))
    return numbered(silver_rows(cells, spec), spec)


def quarantine_rows(cells: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rejected raw rows: feed, position and the destroyed columns in check order."""
    return cells.where(F.size("bad_columns") > 0).select(
        F.lit(spec.feed).alias("feed"),
        F.col("src_file").alias("source_file"),
        F.col("src_line").cast("bigint").alias("line_number"),
        "bad_columns",
        *[F.col(f"raw_{c}") for c in spec.raw_columns],
    )


def destroyed_samples(cells: DataFrame, spec: FeedSpec, n: int = 5) -> DataFrame:
    """First ``n`` destroyed raw values per column in read order.

    One row per destroyed cell is exploded, then a per-column top-n keeps the
    earliest; Spark pushes the limit below the shuffle, so a column with many
    destroyed values sends only ``n`` rows per map task.
    """
    entries = F.array(
        *[
            F.when(F.col(destroyed_flag(c)), F.struct(F.lit(c.silver).alias("column_name"), F.col(f"raw_{c.raw}").alias("raw_value")))
            for c in spec.checks
        ]
    )
    exploded = cells.select("src_file", "src_line", F.explode(F.array_compact(entries)).alias("e")).select(
        "src_file", "src_line", "e.column_name", "e.raw_value"
    )
    w = Window.partitionBy("column_name").orderBy("src_file", "src_line")
    ranked = exploded.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        F.lit(spec.feed).alias("feed"),
        "column_name",
        F.col("rank").cast("int").alias("rank"),
        "raw_value",
        F.col("src_file").alias("source_file"),
        F.col("src_line").cast("bigint").alias("line_number"),
    )

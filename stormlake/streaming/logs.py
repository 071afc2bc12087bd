"""Queries over application log records: producer event rate, search, step metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def counted_event_lines(lines: DataFrame) -> DataFrame:
    """Producer lines announcing a published, non-duplicate event."""
    return lines.where(
        (F.col("module") == "producer")
        & F.col("line").startswith("event_sent ")
        & F.array_contains(F.split(F.col("line"), " "), "dup=false")
    )


def event_rate(lines: DataFrame, length: str = "1 minute", slide: str = "10 seconds", seconds: float = 60.0) -> DataFrame:
    """Non-duplicate events per second over sliding windows; exact repeated records count once."""
    counted = counted_event_lines(lines).select("ts", "line").distinct()
    return (
        counted.groupBy(F.window("ts", length, slide))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "events",
            (F.col("events") / F.lit(seconds)).alias("events_per_second"),
        )
    )


def key_values(line: Column) -> Column:
    """Map of the space-separated ``key=value`` tokens of a line (split at the first '='; last repeat wins)."""
    tokens = F.filter(F.split(line, " "), lambda t: t.contains("="))
    entries = F.transform(
        tokens,
        lambda t: F.struct(
            F.substring_index(t, "=", 1).alias("key"),
            F.regexp_extract(t, r"(?s)^[^=]*=(.*)\z", 1).alias("value"),
        ),
    )
    # keep an entry only if no later entry has the same key
    last = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(1))), lambda x: x["key"] == e["key"])
        | (i + 1 == F.size(entries)),
    )
    return F.map_from_entries(last)


def search_logs(lines: DataFrame, application: str, terms: list[str], module: str | None = None) -> DataFrame:
    """Records of an application (and module) whose line holds every term, with their key=value fields."""
    cond = F.col("application") == application
    if module is not None:
        cond &= F.col("module") == module
    for t in terms:
        cond &= F.col("line").contains(t)
    return lines.where(cond).select("ts", "application", "module", "line", key_values(F.col("line")).alias("fields"))


METRIC_KEYS = ("in_window", "clean", "new", "inserted", "deleted")


def step_metrics(lines: DataFrame, application: str = "lakehouse") -> DataFrame:
    """Typed per-run counts of each pipeline step from its 'load_done' records."""
    done = lines.where((F.col("application") == application) & F.col("line").startswith("load_done "))
    fields = key_values(F.col("line"))

    def whole(k: str) -> Column:
        v = F.try_element_at(fields, F.lit(k))
        return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("bigint"))

    return done.select(
        "ts", "module", F.try_element_at(fields, F.lit("step")).alias("step"), *[whole(k).alias(k) for k in METRIC_KEYS]
    )

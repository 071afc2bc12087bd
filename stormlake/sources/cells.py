"""The raw headerless cell dump: parse one country's well-formed lines, expand to daily snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Field order of a dump line, with the type of each field.
DUMP_FIELDS = (
    ("radio", "string"),
    ("mcc", "int"),
    ("net", "int"),
    ("area", "int"),
    ("cell", "bigint"),
    ("unit", "int"),
    ("lon", "double"),
    ("lat", "double"),
    ("range_m", "int"),
    ("samples", "int"),
    ("changeable", "int"),
    ("created", "bigint"),
    ("updated", "bigint"),
    ("average_signal", "int"),
)
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def parse_cell_dump(dump: DataFrame) -> DataFrame:
    """Typed cells of every well-formed line (14 fields, numeric where numbers belong)."""
    parts = F.split(F.col("line"), ",", -1)
    typed, ok = {}, F.size(parts) == len(DUMP_FIELDS)
    for i, (name, kind) in enumerate(DUMP_FIELDS):
        raw = F.get(parts, i)
        if kind == "string":
            typed[name] = raw
            continue
        pattern = DECIMAL if kind == "double" else INTEGER
        value = F.when(raw.rlike(pattern), raw.try_cast(kind))
        typed[name] = value
        ok = ok & value.isNotNull()
    return dump.select(*[v.alias(k) for k, v in typed.items()], "line_no", F.coalesce(ok, F.lit(False)).alias("_ok")).where("_ok").drop("_ok")


def extract_country_cells(dump: DataFrame, mcc: int = 268) -> DataFrame:
    return parse_cell_dump(dump).where(F.col("mcc") == mcc)


def expand_daily(cells: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per cell and calendar day of [start, end], as 'YYYY-MM-DD' text."""
    days = F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))
    return cells.withColumn("_day", F.explode(days)).withColumn("snapshot_date", F.date_format("_day", "yyyy-MM-dd")).drop("_day")

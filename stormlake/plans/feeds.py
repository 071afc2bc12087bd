"""Declarative specs of the four batch feeds and the cleaning path they share.

A spec lists, in check order, which raw cell becomes which silver column and
how it parses. ``clean_cells`` applies the spec as column expressions and
adds one destroyed flag per checked column plus the ordered list of
destroyed column names, which drives quarantine and the loss breaker.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlake.functions import cleaning as cl


@dataclass(frozen=True)
class Check:
    silver: str  # silver column name
    raw: str  # raw cell column
    kind: str  # double | int | bigint | churn | date
    strip: str = cl.STRIP_LETTERS


@dataclass(frozen=True)
class FeedSpec:
    feed: str  # label used by quarantine and loss reports
    table: str  # landed raw table
    raw_columns: tuple[str, ...]  # the feed's own cells, kept as text in quarantine
    checks: tuple[Check, ...]
    passthrough: dict[str, str] = field(default_factory=dict)  # silver name -> raw text column
    times: dict[str, str] = field(default_factory=dict)  # silver name -> raw time text parsed without a loss check


def _numeric(names: list[tuple[str, str, str]]) -> tuple[Check, ...]:
    return tuple(Check(s, r, k) for s, r, k in names)


CDR = FeedSpec(
    feed="cdr",
    table="cdr_extracts",
    raw_columns=(
        "phone_number", "account_length", "vmail_message", "day_mins", "day_calls", "day_charge",
        "eve_mins", "eve_calls", "eve_charge", "night_mins", "night_calls", "night_charge",
        "intl_mins", "intl_calls", "intl_charge", "custserv_calls", "churn",
    ),
    checks=_numeric(
        [
            ("account_length", "account_length", "int"),
            ("vmail_message", "vmail_message", "int"),
            ("day_mins", "day_mins", "double"),
            ("day_calls", "day_calls", "int"),
            ("day_charge", "day_charge", "double"),
            ("eve_mins", "eve_mins", "double"),
            ("eve_calls", "eve_calls", "int"),
            ("eve_charge", "eve_charge", "double"),
            ("night_mins", "night_mins", "double"),
            ("night_calls", "night_calls", "int"),
            ("night_charge", "night_charge", "double"),
            ("intl_mins", "intl_mins", "double"),
            ("intl_calls", "intl_calls", "int"),
            ("intl_charge", "intl_charge", "double"),
            ("custserv_calls", "custserv_calls", "int"),
            ("churn", "churn", "churn"),
        ]
    ),
    passthrough={"phone_number": "phone_number"},
)

NETWORK_LOGS = FeedSpec(
    feed="network_logs",
    table="radio_logs",
    raw_columns=(
        "log_time", "device_id", "device_make", "device_model", "network_provider", "network_type",
        "rsrp", "rsrq", "sinr", "pci", "downlink", "uplink", "velocity", "latitude", "longitude",
        "phone_number",
    ),
    checks=(
        Check("rsrp", "rsrp", "double"),
        Check("rsrq", "rsrq", "double"),
        Check("sinr", "sinr", "double"),
        Check("pci", "pci", "double"),
        Check("downlink_mbps", "downlink", "double"),
        Check("uplink_mbps", "uplink", "double"),
        Check("velocity_kmh", "velocity", "double", cl.STRIP_NON_NUMERIC),
        Check("latitude", "latitude", "double"),
        Check("longitude", "longitude", "double"),
    ),
    passthrough={
        "devicemake": "device_make",
        "devicemodel": "device_model",
        "network_provider": "network_provider",
        "network_type": "network_type",
        "log_time": "log_time",
        "phone_number": "phone_number",
    },
    times={"timestamp_log": "log_time"},
)

CALL_TESTS = FeedSpec(
    feed="call_tests",
    table="call_tests",
    raw_columns=(
        "date_of_test", "signal_dbm", "speed_m_s", "distance_from_site_m", "duration_s", "result",
        "technology", "setup_time_s", "mos", "phone_number",
    ),
    checks=(
        Check("signal_dbm", "signal_dbm", "double"),
        Check("speed_m_s", "speed_m_s", "double"),
        Check("distance_from_site_m", "distance_from_site_m", "double"),
        Check("duration_s", "duration_s", "double"),
        Check("setup_time_s", "setup_time_s", "double"),
        Check("mos", "mos", "double"),
        Check("date_of_test", "date_of_test", "date"),
    ),
    passthrough={"result": "result", "technology": "technology", "phone_number": "phone_number"},
)

TOWERS = FeedSpec(
    feed="towers",
    table="tower_snapshots",
    raw_columns=(
        "radio", "mcc", "net", "area", "cell", "unit", "lon", "lat", "range", "samples", "changeable",
        "created", "updated", "average_signal", "snapshot_date", "status",
    ),
    checks=_numeric(
        [
            ("mcc", "mcc", "int"),
            ("net", "net", "int"),
            ("area", "area", "int"),
            ("cell", "cell", "int"),
            ("unit", "unit", "bigint"),
            ("lon", "lon", "double"),
            ("lat", "lat", "double"),
            ("range_m", "range", "int"),
            ("samples", "samples", "int"),
            ("changeable", "changeable", "int"),
            ("average_signal", "average_signal", "double"),
        ]
    ),
    passthrough={
        "radio": "radio",
        "created": "created",
        "updated": "updated",
        "snapshot_date": "snapshot_date",
        "status": "status",
    },
)

FEEDS = (CDR, NETWORK_LOGS, CALL_TESTS, TOWERS)
FEEDS_BY_NAME = {f.feed: f for f in FEEDS}


def parse_check(check: Check, raw: Column) -> tuple[Column, Column]:
    """Typed value and destroyed flag of one checked cell."""
    if check.kind == "churn":
        return cl.parse_churn(raw)
    if check.kind == "date":
        value = cl.parse_log_time(raw)
        return value, value.isNull() & ~cl.is_missing(raw)
    value, destroyed = cl.parse_number(raw, check.strip)
    if check.kind in ("int", "bigint"):
        whole = cl.to_integer(value, check.kind)
        return whole, whole.isNull() & ~cl.is_missing(raw)  # a number too large for its column is lost as well
    return value, destroyed


def destroyed_flag(check: Check) -> str:
    return f"_lost_{check.silver}"


def clean_cells(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed columns, per-column destroyed flags and ``bad_columns`` for every raw row.

    Raw text columns and the read position (``src_file``, ``src_line``) are
    kept so that quarantine can store the original cells, and so is the day on
    which the row landed, where the table has it.
    """
    typed: dict[str, Column] = {}
    for chk in spec.checks:
        value, destroyed = parse_check(chk, F.col(chk.raw))
        typed[chk.silver] = value
        typed[destroyed_flag(chk)] = destroyed
    for silver, rawc in spec.passthrough.items():
        if silver not in typed:
            typed[f"_txt_{silver}"] = F.col(rawc)
    for silver, rawc in spec.times.items():
        typed[silver] = cl.parse_log_time(F.col(rawc))
    cells = raw.select(
        *[F.col(c).alias(f"raw_{c}") for c in spec.raw_columns],
        "src_file",
        "src_line",
        *[c for c in raw.columns if c == "landing_day"],
        *[v.alias(k) for k, v in typed.items()],
    )
    bad = F.array_compact(
        F.array(*[F.when(F.col(destroyed_flag(c)), F.lit(c.silver)) for c in spec.checks])
    )
    out = cells.withColumn("bad_columns", bad)
    for silver in spec.passthrough:
        if f"_txt_{silver}" in out.columns:
            out = out.withColumnRenamed(f"_txt_{silver}", silver)
    return out

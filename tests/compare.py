"""Helpers that compare a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "cdr_extracts", "radio_logs", "call_tests", "tower_snapshots", "cell_dump", "event_messages",
    "landed_events", "sync_cursors", "app_log_lines",
)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _split(row: tuple) -> tuple[tuple, tuple]:
    exact = tuple(None if isinstance(v, float) else v for v in row)
    floats = tuple(v if isinstance(v, float) else None for v in row)
    return exact, floats


def _order(t: tuple) -> tuple:
    return tuple((v is None, v or 0.0) for v in t)


def _close(a: tuple, b: tuple, tol: float) -> bool:
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y:
                return False
        elif abs(x - y) > max(tol, 1e-7 * max(abs(x), abs(y))):
            return False
    return True


def diff(df, con, sql: str, tol: float = 1e-5, limit: int = 5) -> str:
    """Empty string when both sides hold the same rows, floats within ``tol``; else a short report.

    Rows are matched on their non-float cells; floats of matched rows are
    compared in sorted order with the tolerance (and a relative 1e-7), since
    engines differ in the last bits of trigonometry: the law-of-cosines
    distance amplifies them near zero angles.
    """
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} duckdb {cols}"
    if len(got) != len(expected):
        return f"row counts differ: spark {len(got)} duckdb {len(expected)}"
    groups: dict[tuple, list[list[tuple]]] = {}
    for side, rows in ((0, got), (1, expected)):
        for r in rows:
            exact, floats = _split(r)
            groups.setdefault(exact, [[], []])[side].append(floats)
    bad = []
    for exact, (a, b) in groups.items():
        a, b = sorted(a, key=_order), sorted(b, key=_order)
        if len(a) != len(b) or not all(_close(x, y, tol) for x, y in zip(a, b)):
            bad.append((exact, a[:2], b[:2]))
    if not bad:
        return ""
    return f"{len(bad)} row groups differ, e.g. {bad[:limit]}"

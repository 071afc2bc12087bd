"""Steps whose expected rows are written out by hand."""

import datetime as dt

from stormlake.operators.geo import rescale
from stormlake.plans.feeds import CALL_TESTS, clean_cells
from stormlake.plans.silver import destroyed_samples
from stormlake.streaming import events as ev
from stormlake.streaming.logs import search_logs

NOON = dt.datetime(2026, 2, 1, 12, tzinfo=dt.timezone.utc)


def test_columns_are_rescaled_between_their_extremes(spark):
    rows = spark.createDataFrame([(1, 0.0, 7.0), (2, 5.0, 7.0), (3, 20.0, None), (4, None, 7.0)], "id int, a double, b double")
    found = rescale(rows, {"a": (-1.0, 1.0), "b": (0.0, 1.0)}).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(1, -1.0, None), (2, -0.5, None), (3, 1.0, None), (4, None, None)]


def test_log_search_needs_every_term_and_the_named_module(spark):
    # made-up log lines
    lines = [
        (NOON, "lakehouse", "landing", "ERROR step=landing code=7"),
        (NOON, "lakehouse", "rollup", "ERROR step=rollup code=7"),
        (NOON, "lakehouse", "landing", "error step=landing code=7"),
        (NOON, "lakehouse", "landing", "ERROR step=landing"),
        (NOON, "producer", "landing", "ERROR step=landing code=7"),
    ]
    table = spark.createDataFrame(lines, "ts timestamp, application string, module string, line string")
    assert [r["module"] for r in search_logs(table, "lakehouse", ["ERROR", "code=7"]).orderBy("module").collect()] == ["landing", "rollup"]
    only = search_logs(table, "lakehouse", ["ERROR", "code=7"], module="landing").collect()
    assert [(r["line"], r["fields"]) for r in only] == [(lines[0][3], {"step": "landing", "code": "7"})]


def test_the_live_cursor_moves_to_the_newest_ingestion_and_others_stay(spark):
    hour = dt.timedelta(hours=1)
    cursors = spark.createDataFrame([(ev.LIVE_CURSOR, NOON, NOON), ("other", NOON, NOON)], ev.CURSOR_SCHEMA)
    clean = spark.createDataFrame([(NOON + hour,), (NOON + 3 * hour,), (NOON + 2 * hour,)], "ingested_at timestamp")
    moved = ev.advance_cursor(cursors, clean, NOON + 5 * hour).selectExpr("pipeline_name", "unix_seconds(last_silver_watermark)", "unix_seconds(updated_at)")
    noon = int(NOON.timestamp())
    assert sorted(map(tuple, moved.collect())) == [(ev.LIVE_CURSOR, noon + 3 * 3600, noon + 5 * 3600), ("other", noon, noon)]


def test_the_first_destroyed_values_of_each_column_are_shown_in_read_order(spark):
    # call tests made up for this test: lines 9 to 2 with an unreadable score, and one unreadable set-up time
    columns = [*CALL_TESTS.raw_columns, "src_file", "src_line"]
    rows = []
    for line in range(9, 1, -1):
        cells = dict.fromkeys(CALL_TESTS.raw_columns, "1") | {"date_of_test": "2026-01-22 10:00:00", "mos": f"bad#{line}", "src_file": "a.csv", "src_line": line}
        rows.append(tuple((cells | ({"setup_time_s": "#REF!"} if line == 4 else {"setup_time_s": "N/A"}))[c] for c in columns))
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns[:-1]) + ", src_line bigint")
    found = destroyed_samples(clean_cells(raw, CALL_TESTS), CALL_TESTS).orderBy("column_name", "rank").collect()
    scores = [("call_tests", "mos", n, f"bad#{n + 1}", "a.csv", n + 1) for n in range(1, 6)]
    assert [tuple(r) for r in found] == [*scores, ("call_tests", "setup_time_s", 1, "#REF!", "a.csv", 4)]

"""Results that must not depend on how the session was set up, and cell text that must survive files."""

from pyspark.sql import functions as F

from stormlake.functions.cleaning import parse_iso_instant, utc_hour
from stormlake.plans.marts import MartGuardError, each_day, enforce_guards, require_filled
from stormlake.sources.sinks import read_daily_csv, write_daily

import pytest


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_instants_and_hours_are_utc_in_every_zone(spark, zone):
    rows = spark.createDataFrame([("2026-01-28T10:45:30",), ("2026-01-28 10:45:30+05:30",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = rows.select(F.unix_micros(parse_iso_instant(F.col("t"))), F.unix_micros(utc_hour(parse_iso_instant(F.col("t"))))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    ten = 1_769_594_400_000_000
    assert [tuple(r) for r in found] == [(ten + 2_730_000_000, ten), (ten + 2_730_000_000 - 19_800_000_000, ten - 18_000_000_000 + 0)]


def test_daily_files_keep_cell_text(spark, tmp_path):
    cells = [" padded ", "", None, 'a "quoted" cell', "semi;colon", "two\nlines", "back\\slash"]
    rows = spark.createDataFrame([(i, c, "2026-01-28") for i, c in enumerate(cells)], "n int, cell string, d string")
    write_daily(rows, F.col("d"), str(tmp_path / "out"))
    back = {int(r["n"]): r["cell"] for r in read_daily_csv(spark, str(tmp_path / "out")).collect()}
    assert back == dict(enumerate(cells))


def test_any_failed_check_stops_a_mart(spark):
    checks = spark.createDataFrame([("a", True), ("b", False)], "check string, passed boolean")
    with pytest.raises(MartGuardError, match="b"):
        enforce_guards(checks)
    enforce_guards(checks.where("passed"))


def test_a_mart_with_an_empty_core_column_is_refused(spark):
    mart = spark.createDataFrame([(1, None), (None, None)], "a int, b int")
    assert require_filled(mart, ["a"]) is mart and require_filled(mart.limit(0), ["a", "b"]).isEmpty()
    with pytest.raises(MartGuardError, match="b"):
        require_filled(mart, ["a", "b"])


def test_each_day_gives_every_customer_every_day(spark):
    days = spark.createDataFrame([("2026-01-28",), ("2026-01-29",), ("2026-01-28",)], "d string").select(F.to_date("d").alias("d"))
    assert spark.range(3).select("id", each_day(days).alias("d")).count() == 6
    assert spark.range(3).select("id", each_day(days.limit(0)).alias("d")).count() == 0

"""Row conservation, quarantine and the loss breaker of the silver cleaners."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stormlake import queries as Q
from stormlake.plans import silver
from stormlake.plans.feeds import FEEDS, Check, parse_check
from stormlake.plans.layers import SilverLayer
from stormlake.sources.sinks import write_quarantine


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_good_plus_rejected_is_every_raw_row(spark, data_dir, scale):
    layer = SilverLayer(spark, f"{data_dir}/{scale}")
    for spec in FEEDS:
        cells = layer.cells(spec)
        total = cells.count()
        rejected = silver.quarantine_rows(cells, spec).count()
        good = cells.where(F.size("bad_columns") == 0).count()
        assert good + rejected == total


def test_one_row_per_key_and_one_flag_per_row(spark, data_dir):
    layer = SilverLayer(spark, f"{data_dir}/odd")
    assert layer.cdr.count() == layer.cdr.select("phone_number").distinct().count()
    assert layer.calls.groupBy("date_of_test", "phone_number").count().where("count > 1").count() == 0
    assert layer.towers.groupBy("snapshot_date", "mcc", "net", "area", "cell", "unit").count().where("count > 1").count() == 0
    flags = sum(F.col(f"nt_ohe_{x}").cast("int") for x in ("lte", "gsm", "umts", "nr", "cdma", "other"))
    assert {r[0] for r in layer.logs.select(flags).distinct().collect()} == {1}
    ids = [r[0] for r in layer.logs.select("silver_row_id").orderBy("silver_row_id").collect()]
    assert ids == list(range(1, len(ids) + 1))


def tower_rows(spark, n_rows, n_bad):
    # made-up tower snapshot rows; n_bad of them carry an unparseable signal
    rows = []
    for i in range(n_rows):
        rows.append(("LTE", "268", "1", "10", str(i), "0", "-8.7", "39.7", "1000", "5", "1", "1", "2",
                     "abc" if i < n_bad else "-90", "2026-01-20", "ACTIVE", "2026-01-20 01:00:00", "bronze/towers/day=2026-01-20/data.csv", i + 2))
    cols = "radio string, mcc string, net string, area string, cell string, unit string, lon string, lat string, range string, samples string, changeable string, created string, updated string, average_signal string, snapshot_date string, status string, ingested_at string, src_file string, src_line bigint"
    return spark.createDataFrame(rows, cols)


def test_loss_breaker_passes_at_exactly_the_limit(spark, tables):
    base = tables(tower_snapshots=tower_rows(spark, 100, 5))
    assert silver.build_silver(spark, base, "towers").count() == 95


def test_loss_breaker_fails_above_the_limit(spark, tmp_path):
    path = str(tmp_path / "tower_snapshots.parquet")
    tower_rows(spark, 100, 6).write.parquet(path)
    with pytest.raises(silver.DataLossError, match="average_signal"):
        silver.build_silver(spark, str(tmp_path), "towers")


def test_quarantine_appends_each_row_once(spark, data_dir, tmp_path):
    wh = str(tmp_path / "wh")
    first = {r.table_name: r.rows for r in Q.batch_rebuild(spark, f"{data_dir}/sf0.001", wh).collect()}
    again = {r.table_name: r.rows for r in Q.batch_rebuild(spark, f"{data_dir}/sf0.001", wh).collect()}
    assert first == again
    assert first["quarantine_audit"] == Q.quarantine_audit(spark, f"{data_dir}/sf0.001").count()
    assert first["silver_towers"] == Q.silver_towers(spark, f"{data_dir}/sf0.001").count()


def test_a_number_too_large_for_its_column_is_destroyed(spark):
    df = spark.createDataFrame([("3000000000",), ("12",), ("",)], "x string")
    value, destroyed = parse_check(Check("x", "x", "int"), F.col("x"))
    assert [tuple(r) for r in df.select(value, destroyed).collect()] == [(None, True), (12, False), (None, False)]


def test_quarantine_completes_a_run_that_broke_off(spark, tmp_path):
    rejected = spark.createDataFrame([("cdr", "a.csv", 2, ["churn"], "maybe"), ("cdr", "a.csv", 3, ["churn"], "2")], "feed string, source_file string, line_number bigint, bad_columns array<string>, raw_churn string")
    raw, audit, later = str(tmp_path / "raw"), str(tmp_path / "audit"), str(tmp_path / "audit_after_break")
    at = dt.datetime(2026, 2, 1)
    assert write_quarantine(rejected, ["churn"], raw, audit, at) == 2
    assert write_quarantine(rejected, ["churn"], raw, later, at) == 2  # as if the first run had stopped before its audit rows
    assert spark.read.parquet(raw).count() == spark.read.parquet(later).count() == 2

"""Golden cases of the cell-level cleaning rules."""

import pytest
from pyspark.sql import functions as F

from stormlake.functions import cleaning as cl
from stormlake.functions import technology as tech


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_numbers_parse_units_commas_and_exponents(spark):
    df = one_col(spark, ["-95 dBm", "3,75", "1.5 Mbps", "1e-05", "x1", "  2.5  "])
    value, lost = cl.parse_number(F.col("v"))
    got = [(r.value, r.lost) for r in df.select(value.alias("value"), lost.alias("lost")).collect()]
    assert got == [(-95.0, False), (3.75, False), (1.5, False), (0.00001, False), (1.0, False), (2.5, False)]


def test_broken_numbers_are_destroyed_and_missing_ones_are_not(spark):
    df = one_col(spark, ["abc", "1.234,5", "- dBm", "--", "-", "N/A", "", " ", None, "NaN"])
    value, lost = cl.parse_number(F.col("v"))
    got = [(r.value, r.lost) for r in df.select(value.alias("value"), lost.alias("lost")).collect()]
    assert got[:4] == [(None, True)] * 4
    assert got[4:] == [(None, False)] * 6


def test_what_stands_around_a_number_or_within_it(spark):
    texts = ["dBm -95", " +7 m", "5.", ".5x", "1e5", "1E+2 ", "1e5 m", "5e", "1 2", "- 3", "12\u0085", "1\n", "5-", "+-5", "1.2.3", "\x0112"]
    letters = [-95.0, 7.0, 5.0, 0.5, 100000.0, 100.0, 15.0, 5.0, 12.0, -3.0, None, 1.0, None, None, None, None]
    others = [-95.0, 7.0, 5.0, 0.5, 100000.0, 100.0, 15.0, 5.0, 12.0, -3.0, 12.0, 1.0, None, -5.0, None, 12.0]
    for strip, expected in ((cl.STRIP_LETTERS, letters), (cl.STRIP_NON_NUMERIC, others)):
        value, lost = cl.parse_number(F.col("v"), strip)
        got = [tuple(r) for r in one_col(spark, texts).select(value, lost).collect()]
        assert got == [(v, v is None) for v in expected]


def test_speed_rule_keeps_only_digits_dot_and_minus(spark):
    df = one_col(spark, ["36 km/h", "36.5 km/h"])
    v_speed, _ = cl.parse_number(F.col("v"), cl.STRIP_NON_NUMERIC)
    v_default, lost_default = cl.parse_number(F.col("v"))
    rows = df.select(v_speed.alias("a"), v_default.alias("b"), lost_default.alias("c")).collect()
    assert [(r.a, r.b, r.c) for r in rows] == [(36.0, None, True), (36.5, None, True)]


def test_integers_take_the_integer_part(spark):
    df = one_col(spark, ["12,7", "-12.7", "7"])
    value, _ = cl.parse_number(F.col("v"))
    assert [r[0] for r in df.select(cl.to_integer(value)).collect()] == [12, -12, 7]


def test_churn_is_strict_and_missing_is_false(spark):
    df = one_col(spark, [" YES ", "f", None, "maybe", "2", "1.0", "0.0", ""])
    value, lost = cl.parse_churn(F.col("v"))
    got = [(r.a, r.b) for r in df.select(value.alias("a"), lost.alias("b")).collect()]
    assert got == [(True, False), (False, False), (False, False), (None, True), (None, True), (True, False), (False, False), (False, False)]


def test_lenient_flags(spark):
    df = one_col(spark, ["SUCCESS", "DROP", "weird", None, "Drop ", " pass"])
    got = [r[0] for r in df.select(cl.flag_tokens(F.col("v"), cl.RESULT_TRUE)).collect()]
    assert got == [True, False, False, False, False, True]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("01/02/2026 10:00", "2026-01-02 10:00:00"),
        ("13/02/2026 10:00", "2026-02-13 10:00:00"),
        ("2026-01-22 13:45:12.123456789", "2026-01-22 13:45:12.123"),
        ("2026-01-20T00:31:59.898", "2026-01-20 00:31:59.898"),
        ("not-a-date", None),
        ("2026", None),
        ("00:00:00", None),
        ("2026-13-45 99:00:00", None),
        ("31/31/2026 10:00", None),
    ],
)
def test_mixed_timestamps(spark, text, expected):
    df = one_col(spark, [text])
    got = df.select(F.date_format(cl.parse_log_time(F.col("v")), "yyyy-MM-dd HH:mm:ss.SSS")).first()[0]
    if expected is None:
        assert got is None
    else:
        assert got.startswith(expected)


def test_iso_instants_with_zones(spark):
    df = one_col(spark, ["2026-01-20T07:02:55.898810Z", "2026-01-20T08:02:55.898810+01:00", "2026-01-20T07:02:55", "2026/99/99 25:00:00", ""])
    got = [r[0] for r in df.select(F.unix_micros(cl.parse_iso_instant(F.col("v")))).collect()]
    assert got[0] == got[1]
    assert got[2] == got[0] - 898810
    assert got[3:] == [None, None]


def test_clip_keeps_null(spark):
    df = one_col(spark, [-170.0, -50.0, None], "double")
    assert [r[0] for r in df.select(cl.clip(F.col("v"), -140.0, -60.0)).collect()] == [-140.0, -60.0, None]


def test_round_half_away_from_zero(spark):
    df = one_col(spark, [1.005, -1.005, 2.675, -0.001], "double")
    got = [r[0] for r in df.select(cl.round_half_away(F.col("v"))).collect()]
    assert got[0] in (1.0, 1.01) and got[1] == -got[0]
    assert got[3] == 0.0 and str(got[3]) == "0.0"


def test_zone_boundaries_fall_south_and_west(spark):
    df = spark.createDataFrame([(39.75, -8.80), (39.76, -8.79)], "lat double, lon double")
    assert [r[0] for r in df.select(cl.zone_label(F.col("lat"), F.col("lon"))).collect()] == ["Sul-Oeste", "Norte-Leste"]


def test_distance_of_a_hundredth_degree_north(spark):
    df = spark.createDataFrame([(39.75, -8.8, 39.76, -8.8)], "a double, b double, c double, d double")
    d = df.select(cl.sphere_distance_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(d - 1111.95) < 0.01


@pytest.mark.parametrize(
    "text,classes",
    [
        ("5G/LTE", ("LTE", "NR", "NR", "NR")),
        ("VoLTE", ("LTE", "LTE", "VOLTE", "LTE")),
        ("WCDMA", ("CDMA", "CDMA", "OTHER", "OTHER")),
        ("HSPA", ("OTHER", "OTHER", "UMTS", "OTHER")),
        ("4", ("LTE", "OTHER", "OTHER", "OTHER")),
        (None, ("OTHER", "OTHER", "OTHER", "OTHER")),
    ],
)
def test_technology_profiles(spark, text, classes):
    df = one_col(spark, [text])
    got = df.select(*[tech.classify(F.col("v"), p) for p in ("tower", "log", "call", "event")]).first()
    assert tuple(got) == classes


def test_one_hot_has_exactly_one_flag(spark):
    df = one_col(spark, ["LTE", "x", None, "5G", "gsm", "cdma"])
    flags = tech.one_hot(tech.classify(F.col("v"), "log"), tech.LOG_LABELS, "f_")
    total = sum(F.col(k).cast("int") for k in flags)
    assert {r[0] for r in df.withColumns(flags).select(total).collect()} == {1}


def test_means_keep_every_decimal(spark):
    df = spark.createDataFrame([(0.1234567891,), (0.1234567893,), (None,)], "x double")
    assert df.select(cl.exact_mean(F.col("x"))).first()[0] == pytest.approx(0.1234567892, abs=1e-15)

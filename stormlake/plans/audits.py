"""Layer audits and contract checks. Each returns rows of (check, value, severity, passed).

Every audit is one aggregate pass per table; the handful of result rows is
assembled on the driver. Audits report and never stop a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.functions.cleaning import CHURN_TRUE, strip_ws
from stormlake.plans.feeds import CDR

CHECK_SCHEMA = "check string, value double, severity string, passed boolean"
RULE_SCHEMA = "rule string, severity string, violations bigint, passed boolean"


def _rows(spark: SparkSession, rows: list[tuple[str, float, str, bool]]) -> DataFrame:
    return spark.createDataFrame([(c, None if v is None else float(v), s, bool(p)) for c, v, s, p in rows], CHECK_SCHEMA)


def plain_number(c: Column) -> Column:
    """A cell as a number when, trimmed and with commas as dots, it is a plain decimal."""
    t = F.translate(strip_ws(c), ",", ".")
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), t.try_cast("double"))


def profile_bronze(towers: DataFrame, logs: DataFrame, calls: DataFrame, cdr: DataFrame, span=("2026-01-20", "2026-02-04")) -> DataFrame:
    spark = towers.sparkSession
    t = towers.agg(
        F.count_if((plain_number(F.col("lat")) < 39) | (plain_number(F.col("lat")) > 40)).alias("lat_out"),
        F.count_if(F.col("status") == "DOWN").alias("down"),
    ).first()
    form = F.col("log_time").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    day_txt = F.substring("log_time", 1, 10)
    lg = logs.agg(
        F.count_if(plain_number(F.col("latitude")) > 40).alias("lat_above"),
        F.count_if(form & ((day_txt < span[0]) | (day_txt > span[1]))).alias("outside"),
        F.count_if(F.col("device_id").isNull()).alias("no_device"),
    ).first()
    ct = calls.agg(
        F.count_if(F.col("result") == "DROP").alias("drops"), F.count_if(F.col("mos").contains(",")).alias("comma")
    ).first()
    cols = list(CDR.raw_columns)
    total = cdr.count()
    distinct = cdr.select(*cols).distinct().count()
    churn_true = cdr.agg(F.count_if(F.lower(strip_ws(F.col("churn"))).isin(*CHURN_TRUE)).alias("n")).first().n
    pct = 100.0 * churn_true / total if total else 0.0
    return _rows(
        spark,
        [
            ("tower_lat_outside_39_40", t.lat_out, "error", t.lat_out == 0),
            ("log_lat_above_40", lg.lat_above, "error", lg.lat_above == 0),
            ("logs_outside_span", lg.outside, "warning", lg.outside == 0),
            ("towers_down_rows", t.down, "info", True),
            ("device_id_missing", lg.no_device, "info", True),
            ("call_drops", ct.drops, "info", True),
            ("mos_with_comma", ct.comma, "info", True),
            ("cdr_repeated_lines", total - distinct, "info", True),
            ("cdr_churn_pct", pct, "info", True),
        ],
    )


def audit_silver(logs: DataFrame, calls: DataFrame, cdr: DataFrame, towers: DataFrame) -> DataFrame:
    spark = logs.sparkSession
    lg = logs.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("timestamp_log").alias("ts"),
        F.count_if((F.col("rsrp") < -140) | (F.col("rsrp") > -60)).alias("rsrp_out"),
        F.count_if(F.col("latitude").isNull()).alias("null_lat"),
    ).first()
    ct = calls.agg(F.max("mos").alias("mos_max"), F.count_if(F.col("result").isNull()).alias("null_result")).first()
    cd = cdr.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("phone_number").alias("phones")).first()
    tw = towers.count()
    share = lg.ts / lg.n if lg.n else 0.0
    dup = cd.n - cd.phones
    return _rows(
        spark,
        [
            ("log_time_parsed_share", share, "error", share >= 0.9),
            ("rsrp_outside_140_60", lg.rsrp_out, "warning", lg.rsrp_out == 0),
            ("mos_max", ct.mos_max, "error", ct.mos_max is None or ct.mos_max <= 5.5),
            ("null_results", ct.null_result, "info", True),
            ("cdr_rows_minus_distinct_phones", dup, "error", dup <= 0),
            ("null_log_latitudes", lg.null_lat, "info", True),
            ("tower_rows", tw, "info", True),
        ],
    )


def audit_network_quality(nq: DataFrame) -> DataFrame:
    spark = nq.sparkSession
    r = nq.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("data_hora").alias("days"),
        F.count_distinct("id_antena_conectada").alias("antennas"),
        F.count_if(F.col("torre_latitude").isNull() | F.col("torre_longitude").isNull()).alias("null_coords"),
        F.count_if(~F.col("estado_antena")).alias("down"),
    ).first()
    cells = r.days * r.antennas
    coverage = r.n / cells if cells else 0.0
    return _rows(
        spark,
        [
            ("matrix_coverage", coverage, "error", coverage >= 0.99),
            ("null_coordinates", r.null_coords, "error", r.null_coords == 0),
            ("down_rows", r.down, "error", r.down > 0),
        ],
    )


def audit_churn(cr: DataFrame) -> DataFrame:
    spark = cr.sparkSession
    r = cr.agg(
        F.count_if(F.col("telefone").isNull() | F.col("data_referencia").isNull()).alias("null_keys"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("desistencia")).alias("churn"),
        F.sum("receita_em_risco").alias("revenue"),
    ).first()
    return _rows(
        spark,
        [
            ("null_phone_or_date", r.null_keys, "error", r.null_keys == 0),
            ("rows", r.n, "info", True),
            ("churn_rows", r.churn, "info", True),
            ("revenue_at_risk_total", r.revenue if r.revenue is not None else 0.0, "info", True),
        ],
    )


def _rules(spark: SparkSession, rows: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame([(r, s, int(v), int(v) == 0) for r, s, v in rows], RULE_SCHEMA)


def contract_check_network_quality(nq: DataFrame) -> DataFrame:
    spark = nq.sparkSession
    r = nq.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("potencia_rsrp").isNotNull() & ~F.col("potencia_rsrp").between(-140, -44)).alias("rsrp"),
        F.count_if(F.col("torre_latitude").isNull() | F.col("torre_longitude").isNull()).alias("coords"),
    ).first()
    pairs = nq.select("id_antena_conectada", "data_hora").distinct().count()
    return _rules(
        spark,
        [
            ("unique_antenna_day", "error", r.n - pairs),
            ("rsrp_range", "warning", r.rsrp),
            ("tower_coords_not_null", "error", r.coords),
        ],
    )


def contract_check_churn(cr: DataFrame) -> DataFrame:
    spark = cr.sparkSession
    r = cr.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("qualidade_audio_mos").isNotNull() & ~F.col("qualidade_audio_mos").between(1.0, 5.0)).alias("mos"),
        F.count_if(F.col("telefone").isNull() | F.col("data_referencia").isNull()).alias("nulls"),
    ).first()
    pairs = cr.select("telefone", "data_referencia").distinct().count()
    return _rules(
        spark,
        [
            ("unique_phone_day", "error", r.n - pairs),
            ("mos_range", "error", r.mos),
            ("phone_day_not_null", "error", r.nulls),
        ],
    )

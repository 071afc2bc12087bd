"""Gold marts: the tower-day network-quality mart, the customer-day churn mart and their views.

Every mart is one declarative plan over the silver tables: facts are
aggregated to the mart grain before they meet the dimension, and the only
broadcasts are of tables whose row count was checked first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlake.functions.cleaning import exact_mean, exact_rounded_mean, zone_label
from stormlake.functions.technology import decode_one_hot
from stormlake.operators.dedup import latest_snapshot, snapshot_day
from stormlake.operators.geo import nearest
from stormlake.operators.rowid import sort_key, with_row_id
from stormlake.plans.silver import TOWER_KEY
from stormlake.session import pin

STORM_MERIDIAN = -8.80
BROADCAST_ROWS = 2_000_000


class MartGuardError(ValueError):
    """A mart's inputs are missing or unusable."""


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger sides stay shuffle joins."""
    return F.broadcast(df) if df.count() <= max_rows else df


# ---------------------------------------------------------------- towers and attribution


def latest_tower_positions(towers: DataFrame) -> DataFrame:
    """One current position per tower key: its newest located snapshot."""
    latest = latest_snapshot(towers, TOWER_KEY)
    return latest.select(*TOWER_KEY, "silver_row_id", "lat", "lon", "snapshot_date", "status")


def tower_zones(latest: DataFrame) -> DataFrame:
    return latest.select(*TOWER_KEY, "lat", "lon", zone_label(F.col("lat"), F.col("lon")).alias("zone"))


FACT_CARRY = ("timestamp_log", "phone_number", "rsrp", "rsrq", "sinr", "downlink_mbps")


def attributed_logs(logs: DataFrame, towers: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Every located silver log with its nearest current tower and the distance, and ``also`` further columns of the log."""
    return nearest(logs, latest_tower_positions(towers), "silver_row_id", TOWER_KEY, carry=(*FACT_CARRY, *also))


def nearest_tower(logs: DataFrame, towers: DataFrame) -> DataFrame:
    return attributed_logs(logs, towers).select("silver_row_id", *TOWER_KEY, "distance_m")


def located_snapshots(towers: DataFrame) -> DataFrame:
    return towers.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).withColumn(
        "snap_day", snapshot_day(F.col("snapshot_date"))
    )


def log_tower_day_facts(logs: DataFrame, towers: DataFrame) -> DataFrame:
    """Attributed logs joined to their tower's snapshot of the same day (plain key equality)."""
    att = attributed_logs(logs, towers).withColumn("log_day", F.to_date("timestamp_log"))
    snaps = located_snapshots(towers).select(
        *[F.col(k).alias(f"s_{k}") for k in TOWER_KEY], "snap_day", F.col("silver_row_id").alias("tower_row_id")
    )
    cond = [att[k] == snaps[f"s_{k}"] for k in TOWER_KEY] + [att["log_day"] == snaps["snap_day"]]
    joined = att.join(broadcast_if_small(snaps), cond, "inner")
    return joined.select(
        "silver_row_id", "log_day", "tower_row_id", "distance_m", "phone_number", "rsrp", "rsrq", "sinr",
        "downlink_mbps",
    )


# ---------------------------------------------------------------- call-test and log facts


def last_result_per_day(calls: DataFrame) -> DataFrame:
    """Outcome of each phone's latest test per day (null phones form one group)."""
    day = F.to_date("date_of_test")
    return calls.groupBy("phone_number", day.alias("test_day")).agg(
        F.max_by("result", "date_of_test").alias("last_result")
    )


def daily_call_stats(calls: DataFrame) -> DataFrame:
    return (
        calls.where(F.col("phone_number").isNotNull())
        .groupBy("phone_number", F.to_date("date_of_test").alias("test_day"))
        .agg(
            F.count_if(~F.col("result")).cast("bigint").alias("total_drops"),
            exact_rounded_mean(F.col("mos")).alias("qualidade_audio_mos"),
        )
    )


def daily_exposure(logs: DataFrame, meridian: float = STORM_MERIDIAN) -> DataFrame:
    return (
        logs.where(F.col("phone_number").isNotNull())
        .groupBy("phone_number", F.to_date("timestamp_log").alias("log_day"))
        .agg(F.coalesce(F.bool_or(F.col("longitude") > meridian), F.lit(False)).alias("exposed"))
    )


def activity_dates(calls: DataFrame, logs: DataFrame) -> DataFrame:
    days = calls.select(F.to_date("date_of_test").alias("activity_day")).union(
        logs.select(F.to_date("timestamp_log").alias("activity_day"))
    )
    return days.where(F.col("activity_day").isNotNull()).distinct().orderBy("activity_day")


# ---------------------------------------------------------------- guards


def input_guards(
    cdr: DataFrame | None, logs: DataFrame | None, calls: DataFrame | None, towers: DataFrame | None
) -> DataFrame:
    """Pre-build checks of the marts over the given inputs; one small aggregate per table.

    A mart passes only the tables it reads, so building one mart never
    builds the other's inputs.
    """
    spark = next(df for df in (cdr, logs, calls, towers) if df is not None).sparkSession
    rows: list[tuple[str, int]] = []
    empty_facts: set[str] = set()
    if towers is not None:
        t = towers.agg(
            F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("located"),
            F.count("lat").alias("lat"), F.count("lon").alias("lon"), F.count("cell").alias("cell"),
        ).first()
        rows += [("towers_located", t.located), ("silver_towers.lat_not_all_null", t.lat),
                 ("silver_towers.lon_not_all_null", t.lon), ("silver_towers.cell_not_all_null", t.cell)]
    if cdr is not None:
        c = cdr.agg(F.count(F.lit(1)).alias("n"), F.count("phone_number").alias("p"), F.count("churn").alias("ch")).first()
        rows += [("customers_present", c.n), ("silver_cdr.phone_number_not_all_null", c.p), ("silver_cdr.churn_not_all_null", c.ch)]
    if logs is not None:
        lg = logs.agg(
            F.count(F.lit(1)).alias("n"), F.count("latitude").alias("lat"), F.count("longitude").alias("lon"),
            F.count("timestamp_log").alias("ts"), F.count("phone_number").alias("p"),
        ).first()
        if lg.n == 0:
            empty_facts.add("silver_network_logs")
        rows += [("silver_network_logs.latitude_not_all_null", lg.lat), ("silver_network_logs.longitude_not_all_null", lg.lon),
                 ("silver_network_logs.timestamp_log_not_all_null", lg.ts), ("silver_network_logs.phone_number_not_all_null", lg.p)]
    if calls is not None:
        ct = calls.agg(F.count(F.lit(1)).alias("n"), F.count("date_of_test").alias("d"), F.count("phone_number").alias("p")).first()
        if ct.n == 0:
            empty_facts.add("silver_call_tests")
        rows += [("silver_call_tests.date_of_test_not_all_null", ct.d), ("silver_call_tests.phone_number_not_all_null", ct.p)]
    # an empty fact table is not a guard failure
    out = [(name, int(v or 0), "error", int(v or 0) > 0 or name.split(".")[0] in empty_facts) for name, v in rows]
    return spark.createDataFrame(out, "check string, value bigint, severity string, passed boolean")


def enforce_guards(guards: DataFrame) -> None:
    """Stop the build if any check has failed."""
    failed = [r.check for r in guards.where(~F.col("passed")).collect()]
    if failed:
        raise MartGuardError(f"mart inputs failed checks: {', '.join(failed)}")


def require_filled(mart: DataFrame, columns: list[str]) -> DataFrame:
    """The finished mart, unless it has rows but one of its core columns is null in all of them."""
    filled = mart.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in columns]).first()
    empty = [c for c in columns if filled["_rows"] and not filled[c]]
    if empty:
        raise MartGuardError(f"mart columns without any value: {', '.join(empty)}")
    return mart


# ---------------------------------------------------------------- tower-day mart

NQ_SCHEMA = T.StructType(
    [
        T.StructField("gold_row_id", T.LongType(), False),
        T.StructField("data_hora", T.TimestampNTZType()),
        T.StructField("zona_leiria", T.StringType()),
        T.StructField("latitude_ocorrencia", T.DoubleType()),
        T.StructField("longitude_ocorrencia", T.DoubleType()),
        T.StructField("torre_latitude", T.DoubleType()),
        T.StructField("torre_longitude", T.DoubleType()),
        T.StructField("id_antena_conectada", T.LongType()),
        T.StructField("estado_antena", T.BooleanType()),
        T.StructField("distancia_antena_m", T.DoubleType()),
        T.StructField("tecnologia_rede", T.StringType()),
        T.StructField("potencia_rsrp", T.DoubleType()),
        T.StructField("qualidade_rsrq", T.DoubleType()),
        T.StructField("ruido_sinr", T.DoubleType()),
        T.StructField("velocidade_downlink", T.DoubleType()),
        T.StructField("telefones_sucesso", T.LongType()),
        T.StructField("telefones_falha", T.LongType()),
        T.StructField("telefones_sem_teste", T.LongType()),
    ]
)

# Plausibility gates of the mart means, inclusive: values outside are ignored, not clamped.
GATES = {"rsrp": (-140.0, -44.0), "rsrq": (-50.0, 30.0), "sinr": (-30.0, 80.0), "downlink_mbps": (0.0, 5000.0)}


def _mart_columns(schema: T.StructType, numbered: bool) -> list[str]:
    return [n for n in schema.names if numbered or n != "gold_row_id"]


def _gated_mean(c: str) -> F.Column:
    lo, hi = GATES[c]
    return exact_rounded_mean(F.when(F.col(c).between(lo, hi), F.col(c)))


def network_quality_daily(
    logs: DataFrame,
    towers: DataFrame,
    calls: DataFrame,
    guards: DataFrame | None = None,
    keep_tower_id: bool = False,
    facts: DataFrame | None = None,
    numbered: bool = True,
) -> DataFrame:
    """One row per located tower snapshot with attributed radio means and phone outcomes.

    ``keep_tower_id`` keeps the snapshot's silver id as ``tower_row_id``;
    ``facts`` may pass in already computed attributed log facts. Without
    ``numbered`` the rows have no ``gold_row_id``, which saves sorting them.
    """
    spark = logs.sparkSession
    if guards is not None:
        enforce_guards(guards)
    snaps = located_snapshots(towers)
    if snaps.isEmpty():
        raise MartGuardError("no located towers")
    bad_dates = snaps.where(F.col("snap_day").isNull()).select("snapshot_date").limit(3).collect()
    if bad_dates:
        raise MartGuardError(f"unparseable snapshot_date values: {[r.snapshot_date for r in bad_dates]}")
    if logs.isEmpty():
        empty = spark.createDataFrame([], NQ_SCHEMA).select(*_mart_columns(NQ_SCHEMA, numbered))
        return empty.withColumn("tower_row_id", F.lit(None).cast("bigint")) if keep_tower_id else empty

    facts = facts if facts is not None else log_tower_day_facts(logs, towers)
    metrics = facts.groupBy("tower_row_id").agg(
        exact_rounded_mean(F.col("distance_m")).alias("distancia_antena_m"),
        _gated_mean("rsrp").alias("potencia_rsrp"),
        _gated_mean("rsrq").alias("qualidade_rsrq"),
        _gated_mean("sinr").alias("ruido_sinr"),
        _gated_mean("downlink_mbps").alias("velocidade_downlink"),
    )
    results = (
        last_result_per_day(calls)
        .where(F.col("phone_number").isNotNull())
        .select(F.col("phone_number").alias("r_phone"), F.col("test_day").alias("log_day"), "last_result")
    )
    phones = (
        facts.where(F.col("phone_number").isNotNull())
        .select("tower_row_id", F.col("phone_number").alias("r_phone"), "log_day")
        .distinct()
        .join(results, ["r_phone", "log_day"], "left")
        .groupBy("tower_row_id")
        .agg(
            F.count_if(F.col("last_result")).alias("telefones_sucesso"),
            F.count_if(~F.col("last_result")).alias("telefones_falha"),
            F.count_if(F.col("last_result").isNull()).alias("telefones_sem_teste"),
        )
    )
    body = (
        snaps.join(metrics, snaps["silver_row_id"] == metrics["tower_row_id"], "left")
        .drop("tower_row_id")
        .join(phones, snaps["silver_row_id"] == phones["tower_row_id"], "left")
        .select(
            F.col("snap_day").alias("_day"),
            F.col("silver_row_id").alias("_tower_id"),
            F.col("snap_day").cast("timestamp_ntz").alias("data_hora"),
            zone_label(F.col("lat"), F.col("lon")).alias("zona_leiria"),
            F.col("lat").alias("latitude_ocorrencia"),
            F.col("lon").alias("longitude_ocorrencia"),
            F.col("lat").alias("torre_latitude"),
            F.col("lon").alias("torre_longitude"),
            F.col("cell").cast("bigint").alias("id_antena_conectada"),
            F.col("status").alias("estado_antena"),
            "distancia_antena_m",
            decode_one_hot("radio_ohe_").alias("tecnologia_rede"),
            "potencia_rsrp",
            "qualidade_rsrq",
            "ruido_sinr",
            "velocidade_downlink",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("telefones_sucesso", "telefones_falha", "telefones_sem_teste")],
        )
    )
    built = with_row_id(body, sort_key("_day", "_tower_id"), "gold_row_id") if numbered else pin(body)
    out = require_filled(built, ["id_antena_conectada", "estado_antena", "distancia_antena_m"])
    extra = [F.col("_tower_id").alias("tower_row_id")] if keep_tower_id else []
    return out.select(*_mart_columns(NQ_SCHEMA, numbered), *extra)


# ---------------------------------------------------------------- customer-day mart

CR_SCHEMA = T.StructType(
    [
        T.StructField("gold_row_id", T.LongType(), False),
        T.StructField("data_referencia", T.DateType()),
        T.StructField("telefone", T.StringType()),
        T.StructField("afetado_tempestade", T.BooleanType()),
        T.StructField("receita_em_risco", T.DoubleType()),
        T.StructField("tempo_subscrito", T.IntegerType()),
        T.StructField("total_chamadas_suporte", T.IntegerType()),
        T.StructField("total_drops", T.LongType()),
        T.StructField("qualidade_audio_mos", T.DoubleType()),
        T.StructField("desistencia", T.BooleanType()),
    ]
)


def each_day(days: DataFrame) -> Column:
    """One row for each distinct value of a one-column table of days, for use in a ``select``."""
    return F.explode(days.agg(F.array_sort(F.collect_set(days.columns[0]))).scalar())


def customer_days(cdr: DataFrame, calls: DataFrame, logs: DataFrame) -> DataFrame:
    """Every customer on every active day, without ids or checks.

    The calendar is a handful of dates, expanded per customer with
    ``explode`` rather than a join; the daily facts are aggregated to
    (phone, day) and joined on exactly that key.
    """
    spine = cdr.select(
        F.col("phone_number").alias("telefone"),
        (F.col("day_charge") + F.col("eve_charge") + F.col("night_charge") + F.col("intl_charge")).alias("receita_em_risco"),
        F.col("account_length").alias("tempo_subscrito"),
        F.col("custserv_calls").alias("total_chamadas_suporte"),
        F.col("churn").alias("desistencia"),
        each_day(activity_dates(calls, logs)).alias("data_referencia"),
    )
    exposure = daily_exposure(logs)
    stats = daily_call_stats(calls)
    joined = (
        spine.join(
            exposure,
            (spine["telefone"] == exposure["phone_number"]) & (spine["data_referencia"] == exposure["log_day"]),
            "left",
        )
        .drop("phone_number", "log_day")
        .join(
            stats,
            (spine["telefone"] == stats["phone_number"]) & (spine["data_referencia"] == stats["test_day"]),
            "left",
        )
    )
    return joined.select(
        "data_referencia",
        "telefone",
        F.coalesce(F.col("exposed"), F.lit(False)).alias("afetado_tempestade"),
        "receita_em_risco",
        "tempo_subscrito",
        "total_chamadas_suporte",
        F.coalesce(F.col("total_drops"), F.lit(0)).cast("bigint").alias("total_drops"),
        "qualidade_audio_mos",
        "desistencia",
    )


def churn_risk_daily(cdr: DataFrame, calls: DataFrame, logs: DataFrame, guards: DataFrame | None = None, numbered: bool = True) -> DataFrame:
    """Every customer on every active day, with exposure, revenue at stake, drops and voice quality.

    Without ``numbered`` the rows have no ``gold_row_id`` and are neither sorted
    nor stored; the checks of the inputs then stand for those of the finished mart.
    """
    if guards is not None:
        enforce_guards(guards)
    elif cdr.isEmpty():
        raise MartGuardError("no customers")
    joined = customer_days(cdr, calls, logs)
    if not numbered:
        return joined
    out = require_filled(with_row_id(joined, sort_key("data_referencia", "telefone"), "gold_row_id"), ["telefone", "data_referencia", "desistencia"])
    return out.select(*[f.name for f in CR_SCHEMA.fields])


# ---------------------------------------------------------------- views over the marts


def _nq_by_day_zone(nq: DataFrame) -> DataFrame:
    return nq.groupBy(F.to_date("data_hora").alias("dia"), F.col("zona_leiria").alias("zona")).agg(
        F.count_distinct(F.when(~F.col("estado_antena"), F.col("id_antena_conectada"))).alias("antenas_down"),
        exact_mean(F.col("potencia_rsrp")).alias("rsrp_medio_dbm"),
        exact_mean(F.col("ruido_sinr")).alias("sinr_medio_db"),
        F.sum("telefones_falha").alias("falha"),
        F.count(F.lit(1)).alias("nq_rows"),
    )


def _cr_by_day(cr: DataFrame) -> DataFrame:
    return cr.groupBy(F.col("data_referencia").alias("dia")).agg(
        F.count(F.lit(1)).alias("cr_rows"),
        exact_mean(F.col("qualidade_audio_mos")).alias("mos_medio"),
        F.sum("receita_em_risco").alias("receita"),
        F.count_if(F.col("desistencia")).alias("churns"),
        F.count_if(F.col("afetado_tempestade")).alias("expostos"),
    )


def storm_impact(nq: DataFrame, cr: DataFrame, fanout: bool = True) -> DataFrame:
    """Day x zone executive view; ``fanout`` reproduces the day-only join's multiplication.

    Both marts are first reduced to their (day[, zone]) grain, so the
    product of the day-only join is never formed; its effect on sums and
    counts is one multiplication by the other side's row count.
    """
    a = _nq_by_day_zone(nq)
    b = _cr_by_day(cr)
    # one row per active day: bounded by the calendar check of the customer-day mart
    j = a.join(F.broadcast(b), "dia", "left")
    if fanout:
        falha = F.col("falha") * F.coalesce(F.col("cr_rows"), F.lit(1))
        receita = F.col("receita") * F.col("nq_rows")
        churns = F.coalesce(F.col("churns"), F.lit(0)) * F.col("nq_rows")
        expostos = F.coalesce(F.col("expostos"), F.lit(0)) * F.col("nq_rows")
    else:
        falha, receita = F.col("falha"), F.col("receita")
        churns = F.coalesce(F.col("churns"), F.lit(0))
        expostos = F.coalesce(F.col("expostos"), F.lit(0))
    return j.select(
        "dia",
        "zona",
        F.col("antenas_down").cast("bigint").alias("antenas_down"),
        "rsrp_medio_dbm",
        "sinr_medio_db",
        falha.cast("bigint").alias("total_telefones_falha"),
        "mos_medio",
        receita.cast("double").alias("receita_em_risco_eur"),
        churns.cast("bigint").alias("churns_dia"),
        expostos.cast("bigint").alias("clientes_zona_afetada"),
    )


def towers_down(nq: DataFrame) -> DataFrame:
    return nq.where(~F.col("estado_antena")).select(
        "gold_row_id", "data_hora", "zona_leiria", "id_antena_conectada", "potencia_rsrp", "estado_antena", "telefones_falha"
    )


def tower_drop_rate(nq: DataFrame) -> DataFrame:
    tested = F.col("telefones_sucesso") + F.col("telefones_falha")
    rate = F.when(tested > 0, F.lit(100.0) * F.col("telefones_falha") / tested)
    return nq.select("gold_row_id", "data_hora", "id_antena_conectada", rate.alias("drop_rate_pct"))


def approx_tower_day_phones(nq_with_tower: DataFrame, facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct attached phones per tower-day; exact test totals.

    ``nq_with_tower`` is the tower-day mart still carrying the snapshot id
    (``tower_row_id``) that links it to its attached facts.
    """
    est = facts.groupBy("tower_row_id").agg(
        F.approx_count_distinct("phone_number", rsd).cast("double").alias("phones_estimate")
    )
    return nq_with_tower.join(est, "tower_row_id", "left").select(
        "gold_row_id",
        F.coalesce(F.col("phones_estimate"), F.lit(0.0)).alias("phones_estimate"),
        (F.col("telefones_sucesso") + F.col("telefones_falha")).cast("bigint").alias("exact_tests"),
    )


def customer_storm_summary(cr: DataFrame) -> DataFrame:
    return cr.groupBy("telefone").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.count_if(F.col("afetado_tempestade")).cast("bigint").alias("exposed_days"),
        F.min(F.when(F.col("afetado_tempestade"), F.col("data_referencia"))).alias("first_exposed_day"),
        F.sum("total_drops").cast("bigint").alias("total_drops"),
        exact_mean(F.col("qualidade_audio_mos")).alias("mean_mos"),
        F.first("desistencia", ignorenulls=True).alias("desistencia"),
        F.first("receita_em_risco", ignorenulls=True).alias("receita_em_risco"),
    )


def storm_cohort_rows(cdr: DataFrame, logs: DataFrame, start: str = "2026-01-28", end: str = "2026-02-04", meridian: float = STORM_MERIDIAN) -> DataFrame:
    """Billing rows of customers measured east of the meridian during the period (semi join)."""
    day = F.to_date("timestamp_log")
    cohort = logs.where(
        F.col("phone_number").isNotNull() & (F.col("longitude") > meridian) & day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    ).select("phone_number").distinct()
    return cdr.join(cohort, "phone_number", "left_semi").select(
        "silver_row_id", "phone_number", "account_length", "custserv_calls", "churn", "day_charge", "eve_charge", "night_charge", "intl_charge"
    )


def tower_outage_spans(towers: DataFrame) -> DataFrame:
    """Maximal runs of consecutive down days per tower (gaps and islands over the day number)."""
    dated = towers.withColumn("day", snapshot_day(F.col("snapshot_date"))).where(F.col("day").isNotNull())
    down = dated.where(~F.col("status"))
    w = Window.partitionBy(*TOWER_KEY).orderBy("day")
    grouped = down.withColumn("_island", F.date_sub(F.col("day"), F.row_number().over(w)))
    spans = grouped.groupBy(*TOWER_KEY, "_island").agg(
        F.min("day").alias("first_down_day"), F.max("day").alias("last_down_day"), F.count(F.lit(1)).cast("int").alias("down_days")
    )
    up = dated.where(F.col("status")).select(*[F.col(k).alias(f"u_{k}") for k in TOWER_KEY], F.col("day").alias("up_day")).distinct()
    cond = [spans[k].eqNullSafe(up[f"u_{k}"]) for k in TOWER_KEY] + [F.date_add(spans["last_down_day"], 1) == up["up_day"]]
    return spans.join(up, cond, "left").select(
        *TOWER_KEY, "first_down_day", "last_down_day", "down_days", F.col("up_day").isNotNull().alias("repaired")
    )


def tower_day_gaps(nq: DataFrame) -> DataFrame:
    """Antenna x day cells of the tower-day matrix that the mart lacks.

    The coverage audit compares the mart's rows with days x antennas; this
    lists the missing cells, which says which towers lost which days. The
    mart's days are expanded per antenna
    with ``explode``, and the cells the mart holds are anti-joined away on the
    full (antenna, day) key, so the work is spread over both keys.
    """
    cells = nq.select("id_antena_conectada", "data_hora").where(
        F.col("id_antena_conectada").isNotNull() & F.col("data_hora").isNotNull()
    )
    days = cells.select("data_hora").distinct()
    spine = cells.select("id_antena_conectada").distinct().select("id_antena_conectada", each_day(days).alias("data_hora"))
    return spine.join(cells.distinct(), ["id_antena_conectada", "data_hora"], "left_anti")


def unattributed_logs(logs: DataFrame, facts: DataFrame) -> DataFrame:
    per_day = logs.groupBy(F.to_date("timestamp_log").alias("log_day")).agg(F.count(F.lit(1)).alias("silver_logs"))
    att = facts.groupBy("log_day").agg(F.count(F.lit(1)).alias("attached"))
    j = per_day.join(att, "log_day", "left")
    attached = F.coalesce(F.col("attached"), F.lit(0))
    return j.select(
        "log_day",
        F.col("silver_logs").cast("bigint").alias("silver_logs"),
        attached.cast("bigint").alias("attached"),
        (F.col("silver_logs") - attached).cast("bigint").alias("lost"),
        ((F.col("silver_logs") - attached) / F.col("silver_logs")).alias("lost_share"),
    )


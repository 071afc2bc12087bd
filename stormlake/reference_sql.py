"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each statement reads the landed tables as views named after them and is an
independent restatement of the cleaning and mart rules, used to cross-check
the Spark jobs. Shared rules (missing tokens, number and time parsing) are
written once as SQL text templates and spliced into every statement.
"""

from __future__ import annotations

from stormlake.functions.cleaning import CHURN_FALSE, CHURN_TRUE, MISSING_TOKENS, RESULT_TRUE, STATUS_TRUE


def _q(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def ws(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


PLAIN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
SCI = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"


def missing(c: str) -> str:
    return f"({c} IS NULL OR {ws(c)} = '' OR {c} IN ({_q(MISSING_TOKENS)}))"


def number(c: str, strip: str = r"[A-Za-z\s]") -> str:
    dotted = f"replace({c}, ',', '.')"
    stripped = f"regexp_replace({dotted}, '{strip}', '', 'g')"
    return (
        f"(CASE WHEN {missing(c)} THEN NULL "
        f"WHEN regexp_matches({ws(dotted)}, '{SCI}') THEN TRY_CAST({ws(dotted)} AS DOUBLE) "
        f"WHEN regexp_matches({stripped}, '{PLAIN}') THEN TRY_CAST({stripped} AS DOUBLE) END)"
    )


def integer(c: str, kind: str = "INTEGER") -> str:
    return f"TRY_CAST(trunc({number(c)}) AS {kind})"


def lost(c: str, strip: str = r"[A-Za-z\s]") -> str:
    return f"(NOT {missing(c)} AND {number(c, strip)} IS NULL)"


ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?$"
SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?:[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?$"


def _stamp(y, mo, d, h, mi, s, f) -> str:
    def pad(x):
        return f"lpad(CASE WHEN {x} = '' THEN '0' ELSE {x} END, 2, '0')"

    text = f"{y} || '-' || {pad(mo)} || '-' || {pad(d)} || ' ' || {pad(h)} || ':' || {pad(mi)} || ':' || {pad(s)}"
    ms = f"CAST(substring(rpad(CASE WHEN {f} = '' THEN '0' ELSE {f} END, 3, '0'), 1, 3) AS BIGINT)"
    return f"(try_strptime({text}, '%Y-%m-%d %H:%M:%S') + to_milliseconds({ms}))"


def log_time(c: str) -> str:
    t = ws(c)

    def g(p, i):
        return f"regexp_extract({t}, '{p}', {i})"

    iso = _stamp(*(g(ISO, i) for i in range(1, 8)))
    mf = _stamp(g(SLASH, 3), g(SLASH, 1), g(SLASH, 2), g(SLASH, 4), g(SLASH, 5), g(SLASH, 6), g(SLASH, 7))
    df = _stamp(g(SLASH, 3), g(SLASH, 2), g(SLASH, 1), g(SLASH, 4), g(SLASH, 5), g(SLASH, 6), g(SLASH, 7))
    return (
        f"(CASE WHEN regexp_matches({t}, '{ISO}') THEN {iso} "
        f"WHEN regexp_matches({t}, '{SLASH}') THEN coalesce({mf}, {df}) END)"
    )


def churn_value(c: str) -> str:
    t = f"lower({ws(c)})"
    return f"(CASE WHEN {c} IS NULL OR {t} = '' THEN false WHEN {t} IN ({_q(CHURN_TRUE)}) THEN true WHEN {t} IN ({_q(CHURN_FALSE)}) THEN false END)"


def flag(c: str, tokens) -> str:
    return f"coalesce(lower({ws(c)}) IN ({_q(tokens)}), false)"


def classify(c: str, rules, tower: bool = False) -> str:
    u = f"upper({c})"
    arms = []
    if tower:
        codes = {"0": "OTHER", "1": "GSM", "2": "CDMA", "3": "UMTS", "4": "LTE", "5": "NR"}
        arms += [f"WHEN {ws(c)} = '{k}' THEN '{v}'" for k, v in codes.items()]
    for label, needles in rules:
        cond = " OR ".join(f"contains({u}, '{n}')" for n in needles)
        arms.append(f"WHEN {cond} THEN '{label}'")
    return f"(CASE WHEN {c} IS NULL THEN 'OTHER' {' '.join(arms)} ELSE 'OTHER' END)"


LOG_RULES = (("NR", ("NR", "5G")), ("LTE", ("LTE", "4G")), ("UMTS", ("UMTS", "3G")), ("GSM", ("GSM", "2G")), ("CDMA", ("CDMA",)))
TOWER_RULES = (("LTE", ("LTE", "4G")), ("NR", ("NR", "5G")), ("UMTS", ("UMTS", "3G")), ("GSM", ("GSM", "2G")), ("CDMA", ("CDMA",)))
CALL_RULES = (("VOLTE", ("VOLTE", "VOICE LTE")), ("NR", ("NR", "5G")), ("LTE", ("LTE", "4G")), ("UMTS", ("UMTS", "3G", "HSPA")), ("GSM", ("GSM", "2G", "EDGE")))


def clip(x: str, lo=None, hi=None) -> str:
    out = x
    if lo is not None:
        out = f"(CASE WHEN {out} < {lo} THEN {lo} ELSE {out} END)"
    if hi is not None:
        out = f"(CASE WHEN {out} > {hi} THEN {hi} ELSE {out} END)"
    return out


def _scaled(x: str) -> str:
    return f"CAST(round({x} * 1000000) AS HUGEINT)"


def mean(x: str) -> str:
    """Mean over values scaled to integer millionths, so the sum is exact."""
    return f"(CASE WHEN count({x}) > 0 THEN CAST(sum({_scaled(x)}) AS DOUBLE) / CAST(count({x}) AS DOUBLE) / 1000000.0 END)"


def round_mean2(x: str) -> str:
    """Mean rounded half away from zero to two places, in integer arithmetic."""
    s, n = f"sum({_scaled(x)})", f"count({x})"
    q = f"((abs({s}) * 2 + {n} * 10000) // ({n} * 20000))"
    return f"(CASE WHEN {n} > 0 THEN sign({s}) * {q} / 100.0 + 0.0 END)"


CDR_INT = ("account_length", "vmail_message", "day_calls", "eve_calls", "night_calls", "intl_calls", "custserv_calls")
CDR_NUM = ("account_length", "vmail_message", "day_mins", "day_calls", "day_charge", "eve_mins", "eve_calls", "eve_charge", "night_mins", "night_calls", "night_charge", "intl_mins", "intl_calls", "intl_charge", "custserv_calls")


def silver_cdr_sql() -> str:
    typed = ", ".join((integer(c) if c in CDR_INT else number(c)) + f" AS {c}" for c in CDR_NUM)
    bad = " OR ".join([lost(c) for c in CDR_NUM] + [f"{churn_value('churn')} IS NULL"])
    return f"""
    WITH good AS (
        SELECT phone_number, {typed}, {churn_value('churn')} AS churn, src_file, src_line
        FROM cdr_extracts WHERE NOT ({bad})
    ), last AS (
        SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY phone_number ORDER BY src_file DESC, src_line DESC) = 1
    )
    SELECT CAST(row_number() OVER (ORDER BY phone_number NULLS LAST) AS BIGINT) AS silver_row_id,
           phone_number, {', '.join(CDR_NUM)}, churn
    FROM last"""


LOG_NUM = (("rsrp", "rsrp"), ("rsrq", "rsrq"), ("sinr", "sinr"), ("pci", "pci"), ("downlink_mbps", "downlink"), ("uplink_mbps", "uplink"), ("velocity_kmh", "velocity"), ("latitude", "latitude"), ("longitude", "longitude"))


def _log_strip(raw: str) -> str:
    return r"[^0-9.\-]" if raw == "velocity" else r"[A-Za-z\s]"


def silver_logs_sql() -> str:
    typed = ", ".join(f"{number(r, _log_strip(r))} AS {s}" for s, r in LOG_NUM)
    bad = " OR ".join(lost(r, _log_strip(r)) for _, r in LOG_NUM)
    cls = classify("network_type", LOG_RULES)
    flags = ", ".join(f"({cls} = '{x.upper()}') AS nt_ohe_{x}" for x in ("lte", "gsm", "umts", "nr", "cdma", "other"))
    return f"""
    WITH good AS (
        SELECT {log_time('log_time')} AS timestamp_log, device_make AS devicemake, device_model AS devicemodel,
               network_provider, network_type, {typed}, phone_number, src_file, src_line
        FROM radio_logs WHERE NOT ({bad})
    ), kept AS (
        SELECT * FROM good WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND timestamp_log IS NOT NULL
    )
    SELECT CAST(row_number() OVER (ORDER BY timestamp_log, phone_number NULLS LAST, src_file, src_line) AS BIGINT) AS silver_row_id,
           timestamp_log, devicemake, devicemodel, network_provider, {flags},
           {clip('rsrp', -140.0, -60.0)} AS rsrp, {clip('rsrq', -30.0, 2.0)} AS rsrq, {clip('sinr', -25.0, 25.0)} AS sinr,
           pci, downlink_mbps, uplink_mbps, velocity_kmh, latitude, longitude, phone_number
    FROM kept"""


CALL_NUM = ("signal_dbm", "speed_m_s", "distance_from_site_m", "duration_s", "setup_time_s", "mos")


def silver_calls_sql() -> str:
    typed = ", ".join(f"{number(c)} AS {c}" for c in CALL_NUM)
    bad = " OR ".join([lost(c) for c in CALL_NUM] + [f"(NOT {missing('date_of_test')} AND {log_time('date_of_test')} IS NULL)"])
    cls = classify("technology", CALL_RULES)
    flags = ", ".join(f"({cls} = '{x.upper()}') AS tech_ohe_{x}" for x in ("gsm", "umts", "lte", "volte", "nr", "other"))
    return f"""
    WITH good AS (
        SELECT {log_time('date_of_test')} AS date_of_test, {typed}, {flag('result', RESULT_TRUE)} AS result,
               {flags}, phone_number, src_file, src_line
        FROM call_tests WHERE NOT ({bad})
    ), last AS (
        SELECT * FROM good WHERE date_of_test IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY date_of_test, phone_number ORDER BY src_file DESC, src_line DESC) = 1
    )
    SELECT CAST(row_number() OVER (ORDER BY date_of_test, phone_number NULLS LAST) AS BIGINT) AS silver_row_id,
           date_of_test, {clip('signal_dbm', -140.0, -30.0)} AS signal_dbm, {clip('speed_m_s', 0.0)} AS speed_m_s,
           {clip('distance_from_site_m', 0.0)} AS distance_from_site_m, duration_s, setup_time_s, result,
           {clip('mos', 1.0, 5.0)} AS mos, phone_number,
           tech_ohe_gsm, tech_ohe_umts, tech_ohe_lte, tech_ohe_volte, tech_ohe_nr, tech_ohe_other
    FROM last"""


TOWER_NUM = (("mcc", "mcc", "INTEGER"), ("net", "net", "INTEGER"), ("area", "area", "INTEGER"), ("cell", "cell", "INTEGER"), ("unit", "unit", "BIGINT"), ("lon", "lon", None), ("lat", "lat", None), ("range_m", "range", "INTEGER"), ("samples", "samples", "INTEGER"), ("changeable", "changeable", "INTEGER"), ("average_signal", "average_signal", None))


def silver_towers_sql() -> str:
    typed = ", ".join((integer(r, k) if k else number(r)) + f" AS {s}" for s, r, k in TOWER_NUM)
    bad = " OR ".join(lost(r) for _, r, _ in TOWER_NUM)
    cls = classify("radio", TOWER_RULES, tower=True)
    flags = ", ".join(f"({cls} = '{x.upper()}') AS radio_ohe_{x}" for x in ("gsm", "umts", "lte", "nr", "cdma", "other"))
    return f"""
    WITH good AS (
        SELECT {typed}, created, updated, snapshot_date, {flag('status', STATUS_TRUE)} AS status, {flags}, src_file, src_line
        FROM tower_snapshots WHERE NOT ({bad})
    ), last AS (
        SELECT * FROM good
        QUALIFY row_number() OVER (PARTITION BY snapshot_date, mcc, net, area, cell, unit ORDER BY src_file DESC, src_line DESC) = 1
    )
    SELECT CAST(row_number() OVER (ORDER BY mcc NULLS LAST, net NULLS LAST, area NULLS LAST, cell NULLS LAST, unit NULLS LAST, snapshot_date NULLS LAST) AS BIGINT) AS silver_row_id,
           mcc, net, area, cell, unit, {clip('lon', -10.0, -7.0)} AS lon, {clip('lat', 38.0, 42.0)} AS lat,
           {clip('range_m', 0)} AS range_m, samples, changeable, created, updated,
           {clip('average_signal', -140.0, 0.0)} AS average_signal, snapshot_date, status,
           radio_ohe_gsm, radio_ohe_umts, radio_ohe_lte, radio_ohe_nr, radio_ohe_cdma, radio_ohe_other
    FROM last"""


def _feed_losses():
    """(feed, table, [(silver column, destroyed predicate)]) in check order."""
    cdr = [(c, lost(c)) for c in CDR_NUM] + [("churn", f"{churn_value('churn')} IS NULL")]
    logs = [(s, lost(r, _log_strip(r))) for s, r in LOG_NUM]
    calls = [(c, lost(c)) for c in CALL_NUM] + [("date_of_test", f"(NOT {missing('date_of_test')} AND {log_time('date_of_test')} IS NULL)")]
    towers = [(s, lost(r)) for s, r, _ in TOWER_NUM]
    return (("cdr", "cdr_extracts", cdr), ("network_logs", "radio_logs", logs), ("call_tests", "call_tests", calls), ("towers", "tower_snapshots", towers))


def loss_report_sql() -> str:
    parts = []
    for feed, table, checks in _feed_losses():
        for col, pred in checks:
            parts.append(
                f"SELECT '{feed}' AS feed, '{col}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
                f"CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS destroyed FROM {table}"
            )
    union = "\nUNION ALL\n".join(parts)
    return f"""
    SELECT feed, column_name, total_rows, destroyed,
           CASE WHEN total_rows > 0 THEN destroyed / total_rows ELSE 0.0 END AS loss_rate,
           CASE WHEN total_rows > 0 THEN destroyed / total_rows ELSE 0.0 END > 0.05 AS breach
    FROM ({union}) t"""


def quarantine_audit_sql() -> str:
    parts = []
    for feed, table, checks in _feed_losses():
        arr = "list_filter([" + ", ".join(f"CASE WHEN {p} THEN '{c}' END" for c, p in checks) + "], lambda x: x IS NOT NULL)"
        parts.append(f"SELECT '{feed}' AS feed, src_file AS source_file, CAST(src_line AS BIGINT) AS line_number, {arr} AS bad_columns FROM {table}")
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") t WHERE len(bad_columns) > 0"


CDR_RAW = ("phone_number",) + CDR_NUM + ("churn",)


def cdr_distinct_rows_sql() -> str:
    cols = ", ".join(CDR_RAW)
    return f"SELECT {cols}, CAST(count(*) AS BIGINT) AS copies FROM cdr_extracts GROUP BY ALL"


def flag_token_classes_sql() -> str:
    return f"""
    SELECT 'churn' AS source, churn AS raw_value, {churn_value('churn')} AS parsed, {churn_value('churn')} IS NULL AS destroyed,
           CAST(count(*) AS BIGINT) AS rows FROM cdr_extracts GROUP BY churn
    UNION ALL
    SELECT 'result', result, {flag('result', RESULT_TRUE)}, false, CAST(count(*) AS BIGINT) FROM call_tests GROUP BY result
    UNION ALL
    SELECT 'status', status, {flag('status', STATUS_TRUE)}, false, CAST(count(*) AS BIGINT) FROM tower_snapshots GROUP BY status"""


def _with(**ctes: str) -> str:
    return "WITH " + ",\n".join(f"{k} AS ({v})" for k, v in ctes.items())


def _snapshot_day(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"


def latest_towers_cte() -> str:
    return f"""SELECT mcc, net, area, cell, unit, silver_row_id, lat, lon, snapshot_date, status FROM silver_towers
        WHERE lat IS NOT NULL AND lon IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY mcc, net, area, cell, unit
            ORDER BY coalesce({_snapshot_day('snapshot_date')}, DATE '1900-01-01') DESC, silver_row_id) = 1"""


def _distance(lat1, lon1, lat2, lon2) -> str:
    c = f"(sin(radians({lat1})) * sin(radians({lat2})) + cos(radians({lat1})) * cos(radians({lat2})) * cos(radians({lon2}) - radians({lon1})))"
    return f"(6371000.0 * acos(CASE WHEN {c} > 1 THEN 1 WHEN {c} < -1 THEN -1 ELSE {c} END))"


def nearest_cte() -> str:
    d = _distance("l.latitude", "l.longitude", "t.lat", "t.lon")
    return f"""SELECT l.silver_row_id, t.mcc, t.net, t.area, t.cell, t.unit, {d} AS distance_m
        FROM silver_logs l, latest_towers t
        QUALIFY row_number() OVER (PARTITION BY l.silver_row_id
            ORDER BY {d}, t.mcc NULLS LAST, t.net NULLS LAST, t.area NULLS LAST, t.cell NULLS LAST, t.unit NULLS LAST) = 1"""


def facts_cte() -> str:
    return """SELECT n.silver_row_id, CAST(l.timestamp_log AS DATE) AS log_day, s.silver_row_id AS tower_row_id, n.distance_m,
            l.phone_number, l.rsrp, l.rsrq, l.sinr, l.downlink_mbps
        FROM nearest n JOIN silver_logs l USING (silver_row_id)
        JOIN silver_towers s ON s.mcc = n.mcc AND s.net = n.net AND s.area = n.area AND s.cell = n.cell AND s.unit = n.unit
            AND s.snapshot_date = strftime(CAST(l.timestamp_log AS DATE), '%Y-%m-%d') AND s.lat IS NOT NULL AND s.lon IS NOT NULL"""


def last_result_cte() -> str:
    return "SELECT phone_number, CAST(date_of_test AS DATE) AS test_day, arg_max(result, date_of_test) AS last_result FROM silver_calls GROUP BY ALL"


def _gate(c, lo, hi) -> str:
    return round_mean2(f"(CASE WHEN {c} BETWEEN {lo} AND {hi} THEN {c} END)")


def nq_cte() -> str:
    return f"""
        WITH m AS (
            SELECT tower_row_id, {round_mean2('distance_m')} AS distancia_antena_m,
                   {_gate('rsrp', -140.0, -44.0)} AS potencia_rsrp, {_gate('rsrq', -50.0, 30.0)} AS qualidade_rsrq,
                   {_gate('sinr', -30.0, 80.0)} AS ruido_sinr, {_gate('downlink_mbps', 0.0, 5000.0)} AS velocidade_downlink
            FROM facts GROUP BY tower_row_id
        ), p AS (
            SELECT f.tower_row_id,
                   count(*) FILTER (WHERE r.last_result) AS ok, count(*) FILTER (WHERE NOT r.last_result) AS bad,
                   count(*) FILTER (WHERE r.last_result IS NULL) AS untested
            FROM (SELECT DISTINCT tower_row_id, phone_number, log_day FROM facts WHERE phone_number IS NOT NULL) f
            LEFT JOIN last_result r ON r.phone_number = f.phone_number AND r.test_day = f.log_day
            GROUP BY f.tower_row_id
        ), t AS (
            SELECT *, {_snapshot_day('snapshot_date')} AS d FROM silver_towers WHERE lat IS NOT NULL AND lon IS NOT NULL
        )
        SELECT CAST(row_number() OVER (ORDER BY t.d, t.silver_row_id) AS BIGINT) AS gold_row_id,
               CAST(t.d AS TIMESTAMP) AS data_hora,
               (CASE WHEN t.lat > 39.75 THEN 'Norte' ELSE 'Sul' END) || (CASE WHEN t.lon > -8.80 THEN '-Leste' ELSE '-Oeste' END) AS zona_leiria,
               t.lat AS latitude_ocorrencia, t.lon AS longitude_ocorrencia, t.lat AS torre_latitude, t.lon AS torre_longitude,
               CAST(t.cell AS BIGINT) AS id_antena_conectada, t.status AS estado_antena, m.distancia_antena_m,
               CASE WHEN radio_ohe_lte THEN 'LTE' WHEN radio_ohe_gsm THEN 'GSM' WHEN radio_ohe_umts THEN 'UMTS'
                    WHEN radio_ohe_nr THEN 'NR' WHEN radio_ohe_cdma THEN 'CDMA' ELSE 'OTHER' END AS tecnologia_rede,
               m.potencia_rsrp, m.qualidade_rsrq, m.ruido_sinr, m.velocidade_downlink,
               CAST(coalesce(p.ok, 0) AS BIGINT) AS telefones_sucesso, CAST(coalesce(p.bad, 0) AS BIGINT) AS telefones_falha,
               CAST(coalesce(p.untested, 0) AS BIGINT) AS telefones_sem_teste
        FROM t LEFT JOIN m ON m.tower_row_id = t.silver_row_id LEFT JOIN p ON p.tower_row_id = t.silver_row_id"""


def daily_call_stats_cte() -> str:
    return f"""SELECT phone_number, CAST(date_of_test AS DATE) AS test_day,
            CAST(count(*) FILTER (WHERE NOT result) AS BIGINT) AS total_drops, {round_mean2('mos')} AS qualidade_audio_mos
        FROM silver_calls WHERE phone_number IS NOT NULL GROUP BY ALL"""


def daily_exposure_cte() -> str:
    return """SELECT phone_number, CAST(timestamp_log AS DATE) AS log_day, coalesce(bool_or(longitude > -8.80), false) AS exposed
        FROM silver_logs WHERE phone_number IS NOT NULL GROUP BY ALL"""


def activity_cte() -> str:
    return """SELECT DISTINCT CAST(date_of_test AS DATE) AS activity_day FROM silver_calls
        UNION SELECT DISTINCT CAST(timestamp_log AS DATE) FROM silver_logs"""


def cr_cte() -> str:
    return """
        SELECT CAST(row_number() OVER (ORDER BY a.activity_day, c.phone_number NULLS LAST) AS BIGINT) AS gold_row_id,
               a.activity_day AS data_referencia, c.phone_number AS telefone, coalesce(e.exposed, false) AS afetado_tempestade,
               c.day_charge + c.eve_charge + c.night_charge + c.intl_charge AS receita_em_risco,
               c.account_length AS tempo_subscrito, c.custserv_calls AS total_chamadas_suporte,
               CAST(coalesce(s.total_drops, 0) AS BIGINT) AS total_drops, s.qualidade_audio_mos, c.churn AS desistencia
        FROM silver_cdr c CROSS JOIN (SELECT * FROM activity WHERE activity_day IS NOT NULL) a
        LEFT JOIN exposure e ON e.phone_number = c.phone_number AND e.log_day = a.activity_day
        LEFT JOIN call_stats s ON s.phone_number = c.phone_number AND s.test_day = a.activity_day"""


def _silver_ctes(*names: str) -> dict[str, str]:
    builders = {"silver_cdr": silver_cdr_sql, "silver_logs": silver_logs_sql, "silver_calls": silver_calls_sql, "silver_towers": silver_towers_sql}
    return {n: builders[n]() for n in names}


def _mart_ctes() -> dict[str, str]:
    ctes = _silver_ctes("silver_cdr", "silver_logs", "silver_calls", "silver_towers")
    ctes.update(
        latest_towers=latest_towers_cte(), nearest=nearest_cte(), facts=facts_cte(), last_result=last_result_cte(),
        nq=nq_cte(), call_stats=daily_call_stats_cte(), exposure=daily_exposure_cte(), activity=activity_cte(), cr=cr_cte(),
    )
    return ctes


def _view(fanout: bool) -> str:
    a = f"""SELECT CAST(data_hora AS DATE) AS dia, zona_leiria AS zona,
            count(DISTINCT CASE WHEN NOT estado_antena THEN id_antena_conectada END) AS antenas_down,
            {mean('potencia_rsrp')} AS rsrp_medio_dbm, {mean('ruido_sinr')} AS sinr_medio_db, sum(telefones_falha) AS falha, count(*) AS nq_rows
        FROM nq GROUP BY ALL"""
    b = f"""SELECT data_referencia AS dia, count(*) AS cr_rows, {mean('qualidade_audio_mos')} AS mos_medio, sum(receita_em_risco) AS receita,
            count(*) FILTER (WHERE desistencia) AS churns, count(*) FILTER (WHERE afetado_tempestade) AS expostos
        FROM cr GROUP BY ALL"""
    if fanout:
        cols = """CAST(a.falha * coalesce(b.cr_rows, 1) AS BIGINT) AS total_telefones_falha, b.mos_medio,
            CAST(b.receita * a.nq_rows AS DOUBLE) AS receita_em_risco_eur, CAST(coalesce(b.churns, 0) * a.nq_rows AS BIGINT) AS churns_dia,
            CAST(coalesce(b.expostos, 0) * a.nq_rows AS BIGINT) AS clientes_zona_afetada"""
    else:
        cols = """CAST(a.falha AS BIGINT) AS total_telefones_falha, b.mos_medio, CAST(b.receita AS DOUBLE) AS receita_em_risco_eur,
            CAST(coalesce(b.churns, 0) AS BIGINT) AS churns_dia, CAST(coalesce(b.expostos, 0) AS BIGINT) AS clientes_zona_afetada"""
    return f"""SELECT a.dia, a.zona, CAST(a.antenas_down AS BIGINT) AS antenas_down, a.rsrp_medio_dbm, a.sinr_medio_db, {cols}
        FROM ({a}) a LEFT JOIN ({b}) b USING (dia)"""


# ---------------------------------------------------------------- event path

EV_TEXT = ("event_id", "phone_number", "device_id", "network_type", "event_time")
EV_NUM = ("rsrp", "sinr", "latitude", "longitude")
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decoded_cte() -> str:
    ok = "(payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT')"

    def text(k):
        return f"CASE WHEN {ok} AND json_type(payload, '$.{k}') NOT IN ('NULL') THEN coalesce(json_extract_string(payload, '$.{k}'), NULL) END"

    def num(k):
        v = f"json_extract_string(payload, '$.{k}')"
        return f"CASE WHEN {ok} AND regexp_matches({v}, '{DECIMAL}') THEN TRY_CAST({v} AS DOUBLE) END"

    order = ("event_id", "phone_number", "device_id", "network_type", "rsrp", "sinr", "latitude", "longitude", "event_time")
    cols = ", ".join(f"{text(k) if k in EV_TEXT else num(k)} AS {k}" for k in order)
    return f"SELECT msg_offset, publish_time, payload, {cols} FROM event_messages"


def dedup_cte() -> str:
    return """SELECT event_id, phone_number, device_id, network_type, rsrp, sinr, latitude, longitude, event_time AS event_time_raw
        FROM decoded WHERE event_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time DESC NULLS LAST, payload DESC NULLS LAST) = 1"""


AS_OF_SQL = "TIMESTAMPTZ '2026-02-05 00:30:00+00'"


def bronze_cte() -> str:
    cols = "event_id, phone_number, device_id, network_type, rsrp, sinr, latitude, longitude, event_time_raw"
    return f"""SELECT {cols}, ingestion_timestamp, ingest_batch_id FROM landed_events
        UNION ALL
        SELECT {cols}, {AS_OF_SQL} AS ingestion_timestamp, 'run-20260205T0030' AS ingest_batch_id
        FROM dedup WHERE event_id NOT IN (SELECT event_id FROM landed_events)"""


def clean_cte(source: str = "bronze") -> str:
    nt = "upper(" + ws("network_type") + ")"
    u = "upper(network_type)"
    net = (
        f"CASE WHEN network_type IS NULL OR {ws('network_type')} = '' THEN 'OTHER' "
        f"WHEN {nt} IN ('LTE', 'NR', 'UMTS', 'GSM') THEN {nt} "
        f"WHEN contains({u}, 'NR') OR contains({u}, '5G') THEN 'NR' WHEN contains({u}, 'LTE') OR contains({u}, '4G') THEN 'LTE' "
        f"WHEN contains({u}, 'UMTS') OR contains({u}, '3G') THEN 'UMTS' WHEN contains({u}, 'GSM') OR contains({u}, '2G') THEN 'GSM' ELSE 'OTHER' END"
    )
    iso = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?$"
    raw = ws("event_time_raw")
    fixed = f"CASE WHEN regexp_matches({raw}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$') THEN {raw} ELSE {raw} || '+00:00' END"
    t = f"CASE WHEN regexp_matches({raw}, '{iso}') THEN TRY_CAST(regexp_replace({fixed}, '\\.([0-9]{{6}})[0-9]+', '.\\1') AS TIMESTAMPTZ) END"
    return f"""SELECT * FROM (
        SELECT event_id, {ws('phone_number')} AS phone_number, {ws('device_id')} AS device_id, {net} AS network_type,
               {clip('rsrp', -140.0, -60.0)} AS rsrp, {clip('sinr', -20.0, 40.0)} AS sinr, latitude, longitude,
               {t} AS event_time, ingestion_timestamp AS ingested_at
        FROM {source} WHERE event_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_timestamp DESC) = 1
    ) x WHERE regexp_full_match(coalesce(phone_number, ''), '9[0-9]{{8}}') AND event_time IS NOT NULL
        AND latitude IS NOT NULL AND longitude IS NOT NULL AND rsrp IS NOT NULL"""


def _hourly(where: str = "") -> str:
    return f"""SELECT date_trunc('hour', event_time) AS bucket_hour, network_type, CAST(count(*) AS BIGINT) AS event_count,
            {mean('rsrp')} AS avg_rsrp, {mean('sinr')} AS avg_sinr, CAST(count(*) FILTER (WHERE rsrp < -110) AS BIGINT) AS poor_signal_count,
            {AS_OF_SQL} AS updated_at
        FROM clean {where} GROUP BY ALL"""


def _event_ctes() -> dict[str, str]:
    return {"decoded": decoded_cte(), "dedup": dedup_cte(), "bronze": bronze_cte(), "clean": clean_cte()}


def event_rate_sql() -> str:
    return """
    WITH lines AS (
        SELECT DISTINCT ts, line FROM app_log_lines
        WHERE module = 'producer' AND starts_with(line, 'event_sent ') AND list_contains(string_split(line, ' '), 'dup=false')
    ), w AS (
        SELECT ts, epoch_us(ts) AS us FROM lines
    ), starts AS (
        SELECT ts, unnest(range(0, 6)) AS k, (us // 10000000) * 10000000 AS base_us FROM w
    )
    SELECT make_timestamptz(base_us - k * 10000000) AS window_start, make_timestamptz(base_us - k * 10000000 + 60000000) AS window_end,
           CAST(count(*) AS BIGINT) AS events, count(*) / 60.0 AS events_per_second
    FROM starts GROUP BY ALL"""


def step_metrics_sql() -> str:
    def val(k):
        v = f"list_filter(string_split(line, ' '), lambda x: starts_with(x, '{k}='))"
        return f"(CASE WHEN len({v}) > 0 THEN substring({v}[-1], {len(k) + 2}) END)"

    nums = ", ".join(
        f"CASE WHEN regexp_full_match({val(k)}, '[+-]?[0-9]+') THEN TRY_CAST({val(k)} AS BIGINT) END AS {k}"
        for k in ("in_window", "clean", "new", "inserted", "deleted")
    )
    return f"""SELECT ts, module, {val('step')} AS step, {nums}
        FROM app_log_lines WHERE application = 'lakehouse' AND starts_with(line, 'load_done ')"""


def tower_outage_ctes() -> dict[str, str]:
    return {
        "d": f"SELECT mcc, net, area, cell, unit, {_snapshot_day('snapshot_date')} AS day, status FROM silver_towers",
        "down": """SELECT *, day - CAST(row_number() OVER (PARTITION BY mcc, net, area, cell, unit ORDER BY day) AS INTEGER) AS island
            FROM d WHERE day IS NOT NULL AND NOT status""",
        "spans": """SELECT mcc, net, area, cell, unit, min(day) AS first_down_day, max(day) AS last_down_day,
                CAST(count(*) AS INTEGER) AS down_days
            FROM down GROUP BY mcc, net, area, cell, unit, island""",
    }


def tower_outage_spans_sql() -> str:
    return """
    SELECT s.*, EXISTS (
        SELECT 1 FROM d u WHERE u.status AND u.day = s.last_down_day + 1
          AND u.mcc IS NOT DISTINCT FROM s.mcc AND u.net IS NOT DISTINCT FROM s.net AND u.area IS NOT DISTINCT FROM s.area
          AND u.cell IS NOT DISTINCT FROM s.cell AND u.unit IS NOT DISTINCT FROM s.unit
    ) AS repaired
    FROM spans s"""


def extract_cells_cte() -> str:
    parts = "string_split(line, ',')"
    names = ("radio", "mcc", "net", "area", "cell", "unit", "lon", "lat", "range_m", "samples", "changeable", "created", "updated", "average_signal")
    kinds = ("VARCHAR", "INTEGER", "INTEGER", "INTEGER", "BIGINT", "INTEGER", "DOUBLE", "DOUBLE", "INTEGER", "INTEGER", "INTEGER", "BIGINT", "BIGINT", "INTEGER")
    cols, ok = [], [f"len({parts}) = 14"]
    for i, (n, k) in enumerate(zip(names, kinds), start=1):
        cell = f"{parts}[{i}]"
        if k == "VARCHAR":
            cols.append(f"{cell} AS {n}")
            continue
        pattern = PLAIN if k == "DOUBLE" else "^[+-]?[0-9]+$"
        value = f"(CASE WHEN regexp_matches({cell}, '{pattern}') THEN TRY_CAST({cell} AS {k}) END)"
        cols.append(f"{value} AS {n}")
        ok.append(f"{value} IS NOT NULL")
    return f"SELECT {', '.join(cols)}, line_no FROM cell_dump WHERE line IS NOT NULL AND coalesce({' AND '.join(ok)}, false)"


def technology_token_classes_sql() -> str:
    ev = ws("network_type")
    evu = f"upper({ev})"
    event_cls = (
        f"CASE WHEN network_type IS NULL OR {ev} = '' THEN 'OTHER' WHEN {evu} IN ('LTE', 'NR', 'UMTS', 'GSM') THEN {evu} "
        + " ".join(f"WHEN {' OR '.join(f'contains(upper(network_type), {chr(39)}{n}{chr(39)})' for n in needles)} THEN '{label}'" for label, needles in LOG_RULES[:4])
        + " ELSE 'OTHER' END"
    )
    return f"""
    SELECT 'log' AS profile, network_type AS raw_value, {classify('network_type', LOG_RULES)} AS technology, CAST(count(*) AS BIGINT) AS rows
    FROM radio_logs GROUP BY network_type
    UNION ALL
    SELECT 'call', technology, {classify('technology', CALL_RULES)}, CAST(count(*) AS BIGINT) FROM call_tests GROUP BY technology
    UNION ALL
    SELECT 'tower', radio, {classify('radio', TOWER_RULES, tower=True)}, CAST(count(*) AS BIGINT) FROM tower_snapshots GROUP BY radio
    UNION ALL
    SELECT 'event', network_type, {event_cls}, CAST(count(*) AS BIGINT)
    FROM (SELECT * FROM decoded WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT') d GROUP BY network_type"""


CURSOR_SQL = "(SELECT last_silver_watermark FROM sync_cursors WHERE pipeline_name = 'bronze_to_silver')"


def day_states_cte() -> str:
    """The last accepted billing line of each phone and landing day."""
    good = silver_cdr_sql().split("), last AS")[0].replace("src_file, src_line", "src_file, src_line, CAST(landing_day AS DATE) AS day", 1)
    return f"""{good})
        SELECT * FROM good WHERE phone_number IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY phone_number, day ORDER BY src_file DESC, src_line DESC) = 1"""


def customer_history_sql() -> str:
    facts = ", ".join((*CDR_NUM, "churn"))
    return f"""
    WITH marked AS (
        SELECT *, lag(({facts})) OVER w IS DISTINCT FROM ({facts}) AS starts FROM states WINDOW w AS (PARTITION BY phone_number ORDER BY day)
    ), runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY phone_number ORDER BY day) AS run FROM marked
    ), spans AS (SELECT phone_number, {facts}, min(day) AS valid_from FROM runs GROUP BY phone_number, {facts}, run)
    SELECT *, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
    FROM spans WINDOW w AS (PARTITION BY phone_number ORDER BY valid_from)"""


def revenue_at_risk_projection_sql() -> str:
    earlier = "FROM states e WHERE e.phone_number = s.phone_number AND e.day"
    return f"""
    WITH looked AS (
        SELECT s.*, day_charge + eve_charge + night_charge + intl_charge AS charge,
               (SELECT avg(t.qualidade_audio_mos) FROM call_stats t WHERE t.phone_number = s.phone_number AND t.test_day BETWEEN s.day - 6 AND s.day) AS mos,
               coalesce(greatest(custserv_calls - (SELECT custserv_calls {earlier} BETWEEN s.day - 7 AND s.day - 1 ORDER BY e.day LIMIT 1), 0), 0) AS more_calls,
               (SELECT e.churn {earlier} < s.day ORDER BY e.day DESC LIMIT 1) AS churn_before
        FROM states s)
    SELECT phone_number, day AS date, mos AS avg_mos_7d, CAST(more_calls AS INTEGER) AS custserv_calls_7d, charge AS daily_charge_eur,
           coalesce(churn AND NOT churn_before, false) AS is_churned,
           CASE WHEN mos < 2.0 AND more_calls >= 2 THEN 30 * charge ELSE 0.0 END AS revenue_at_risk_eur
    FROM looked"""


def storm_effect_by_exposure_sql() -> str:
    def customers(name: str, last: str) -> str:
        cut = silver_cdr_sql().replace("FROM cdr_extracts", f"FROM (SELECT * FROM cdr_extracts WHERE landing_day <= '{last}') cdr_extracts")
        return f"SELECT '{name}' AS period, phone_number, churn, custserv_calls FROM ({cut}) WHERE phone_number IS NOT NULL"

    return f"""
    WITH exposed AS (SELECT phone_number, count(*) AS days FROM exposure WHERE exposed AND log_day BETWEEN '2026-01-28' AND '2026-02-04' GROUP BY 1),
    customers AS ({customers('before', '2026-01-27')} UNION ALL {customers('after', '2026-02-04')}),
    grouped AS (SELECT c.*, CAST(coalesce(e.days, 0) AS INTEGER) AS exposed_days FROM customers c LEFT JOIN exposed e USING (phone_number)),
    tests AS (SELECT phone_number, result, mos, CASE WHEN CAST(date_of_test AS DATE) BETWEEN '2026-01-20' AND '2026-01-27' THEN 'before'
              WHEN CAST(date_of_test AS DATE) BETWEEN '2026-01-28' AND '2026-02-04' THEN 'after' END AS period FROM silver_calls),
    tested AS (SELECT exposed_days, period, count(*) AS n, count(*) FILTER (NOT result) AS dropped, avg(mos) AS mos
               FROM tests JOIN grouped USING (phone_number, period) GROUP BY 1, 2)
    SELECT g.exposed_days, g.period, count(*) AS customers, count(*) FILTER (churn) AS churned, avg(custserv_calls) AS mean_support_calls,
           coalesce(any_value(t.n), 0) AS call_tests, coalesce(any_value(t.dropped), 0) AS dropped_tests, any_value(t.mos) AS mean_mos
    FROM grouped g LEFT JOIN tested t USING (exposed_days, period) GROUP BY 1, 2"""


def tower_repair_priority_sql() -> str:
    return """
    WITH towers AS (SELECT *, TRY_CAST(snapshot_date AS DATE) AS day FROM silver_towers WHERE lat IS NOT NULL AND lon IS NOT NULL),
    places AS (SELECT silver_row_id, latitude, longitude FROM silver_logs),
    attached AS (SELECT f.silver_row_id, f.tower_row_id, f.phone_number, f.log_day, latitude, longitude FROM facts f
                 JOIN places USING (silver_row_id) JOIN towers t ON t.silver_row_id = f.tower_row_id WHERE NOT t.status),
    reached AS (SELECT a.silver_row_id, min(6371000 * acos(greatest(-1.0, least(1.0, sin(radians(latitude)) * sin(radians(lat))
                       + cos(radians(latitude)) * cos(radians(lat)) * cos(radians(lon) - radians(longitude)))))) AS metres
                FROM attached a JOIN towers w ON w.day = a.log_day AND w.status GROUP BY 1),
    totals AS (SELECT tower_row_id, count(DISTINCT phone_number) AS phones, count(*) AS n, avg(metres) AS metres
               FROM attached LEFT JOIN reached USING (silver_row_id) GROUP BY 1)
    SELECT day, mcc, net, area, cell, unit, coalesce(phones, 0) AS affected_phones, coalesce(n, 0) AS measurements, metres AS fallback_distance_m,
           row_number() OVER (PARTITION BY day ORDER BY coalesce(phones, 0) DESC, coalesce(n, 0) DESC, mcc NULLS LAST, net NULLS LAST, area NULLS LAST, cell NULLS LAST, unit NULLS LAST) AS priority
    FROM towers LEFT JOIN totals ON tower_row_id = silver_row_id WHERE NOT status AND day IS NOT NULL"""


def tower_call_drops_sql() -> str:
    """Every call test beside all measurements of its phone on its day, of which the closest in time places it."""
    return """SELECT day, mcc, net, area, cell, unit, count(*) AS tests, count(*) FILTER (NOT result) AS drops,
               100.0 * count(*) FILTER (NOT result) / count(*) AS drop_rate_pct, avg(distance_from_site_m) FILTER (NOT result) AS avg_critical_handover_dist_m
           FROM (SELECT CAST(c.date_of_test AS DATE) AS day, c.result, c.distance_from_site_m, l.silver_row_id
                 FROM silver_calls c LEFT JOIN silver_logs l
                   ON l.phone_number = c.phone_number AND CAST(l.timestamp_log AS DATE) = CAST(c.date_of_test AS DATE)
                 QUALIFY row_number() OVER (PARTITION BY c.silver_row_id
                   ORDER BY abs(epoch_us(l.timestamp_log) - epoch_us(c.date_of_test)) NULLS LAST, l.silver_row_id) = 1) t
           LEFT JOIN nearest USING (silver_row_id) GROUP BY ALL"""


def lost_coverage_areas_sql() -> str:
    """Lost cells, each with all cells that it can reach step by step."""
    return """WITH RECURSIVE located AS (
               SELECT CAST(floor(100 * latitude) AS INTEGER) AS cell_lat, CAST(floor(100 * longitude) AS INTEGER) AS cell_lon,
                   rsrp, phone_number, timestamp_log >= TIMESTAMP '2026-01-28' AS since
               FROM silver_logs WHERE rsrp IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
           lost AS (
               SELECT cell_lat, cell_lon, avg(rsrp) FILTER (NOT since) AS rsrp_before, avg(rsrp) FILTER (since) AS rsrp_after
               FROM located GROUP BY ALL HAVING rsrp_before >= -110 AND rsrp_after < -110),
           reached AS (
               SELECT cell_lat, cell_lon, cell_lat AS area_lat, cell_lon AS area_lon FROM lost
               UNION
               SELECT r.cell_lat, r.cell_lon, n.cell_lat, n.cell_lon FROM reached r
               JOIN lost n ON abs(n.cell_lat - r.area_lat) + abs(n.cell_lon - r.area_lon) = 1),
           areas AS (
               SELECT cell_lat, cell_lon, area_lat, area_lon, count(*) OVER (PARTITION BY cell_lat, cell_lon) AS area_cells FROM reached
               QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY area_lat, area_lon) = 1),
           phones AS (
               SELECT area_lat, area_lon, count(DISTINCT phone_number) AS area_phones
               FROM areas JOIN located USING (cell_lat, cell_lon) WHERE since GROUP BY ALL)
           SELECT cell_lat, cell_lon, rsrp_before, rsrp_after, area_lat, area_lon, area_cells, area_phones
           FROM lost JOIN areas USING (cell_lat, cell_lon) JOIN phones USING (area_lat, area_lon)"""


def first_messages_cte() -> str:
    return """SELECT *, event_time AS event_time_raw, publish_time AS ingestion_timestamp FROM decoded WHERE event_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) = 1"""


def poor_signal_spells_sql() -> str:
    """Spells over the whole topic at once: a poor event belongs to the spell that began after the last usable one."""
    return """SELECT phone_number, arg_min(event_id, place) AS first_event_id, min(event_time) AS start_time, max(event_time) AS last_poor_time,
               count(*) AS events, min(rsrp) AS min_rsrp, CASE WHEN count(next_time) = count(*) THEN max(next_time) END AS end_time
           FROM (SELECT *, row_number() OVER w AS place, lead(event_time) OVER w AS next_time, count(*) FILTER (rsrp >= -110) OVER w AS spell
                 FROM clean WINDOW w AS (PARTITION BY phone_number ORDER BY event_time, event_id))
           WHERE rsrp < -110 GROUP BY phone_number, spell"""


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB statement over the landed tables."""
    marts = _mart_ctes()
    events = _event_ctes()

    def over(ctes: dict[str, str], body: str) -> str:
        return _with(**ctes) + "\n" + body

    return {
        "silver_cdr": silver_cdr_sql(),
        "silver_network_logs": silver_logs_sql(),
        "silver_call_tests": silver_calls_sql(),
        "silver_towers": silver_towers_sql(),
        "loss_report": loss_report_sql(),
        "quarantine_audit": quarantine_audit_sql(),
        "cdr_distinct_rows": cdr_distinct_rows_sql(),
        "flag_token_classes": flag_token_classes_sql(),
        "customer_history": over({"states": day_states_cte()}, f"SELECT * FROM ({customer_history_sql()})"),
        "revenue_at_risk_projection": over(marts | {"states": day_states_cte()}, f"SELECT * FROM ({revenue_at_risk_projection_sql()})"),
        "storm_effect_by_exposure": over(marts, f"SELECT * FROM ({storm_effect_by_exposure_sql()})"),
        "tower_repair_priority": over(marts, f"SELECT * FROM ({tower_repair_priority_sql()})"),
        "latest_tower_positions": over(_silver_ctes("silver_towers"), latest_towers_cte()),
        "nearest_tower": over({**_silver_ctes("silver_logs", "silver_towers"), "latest_towers": latest_towers_cte()}, nearest_cte()),
        "log_tower_day_facts": over(
            {**_silver_ctes("silver_logs", "silver_towers"), "latest_towers": latest_towers_cte(), "nearest": nearest_cte()}, facts_cte()
        ),
        "last_result_per_day": over(_silver_ctes("silver_calls"), last_result_cte()),
        "daily_call_stats": over(_silver_ctes("silver_calls"), daily_call_stats_cte()),
        "daily_exposure": over(_silver_ctes("silver_logs"), daily_exposure_cte()),
        "activity_dates": over(_silver_ctes("silver_calls", "silver_logs"), "SELECT activity_day FROM (" + activity_cte() + ") a WHERE activity_day IS NOT NULL ORDER BY 1"),
        "network_quality_daily": over(marts, "SELECT * FROM nq"),
        "churn_risk_daily": over(marts, "SELECT * FROM cr"),
        "storm_impact_executive": over(marts, _view(True)),
        "storm_impact_uninflated": over(marts, _view(False)),
        "towers_down": over(marts, "SELECT gold_row_id, data_hora, zona_leiria, id_antena_conectada, potencia_rsrp, estado_antena, telefones_falha FROM nq WHERE NOT estado_antena"),
        "tower_drop_rate": over(
            marts,
            "SELECT gold_row_id, data_hora, id_antena_conectada, CASE WHEN telefones_sucesso + telefones_falha > 0 "
            "THEN 100.0 * telefones_falha / (telefones_sucesso + telefones_falha) END AS drop_rate_pct FROM nq",
        ),
        "tower_day_gaps": over(
            marts,
            "SELECT a.id_antena_conectada, d.data_hora FROM "
            "(SELECT DISTINCT id_antena_conectada FROM nq WHERE id_antena_conectada IS NOT NULL) a CROSS JOIN "
            "(SELECT DISTINCT data_hora FROM nq WHERE data_hora IS NOT NULL AND id_antena_conectada IS NOT NULL) d "
            "EXCEPT SELECT id_antena_conectada, data_hora FROM nq",
        ),
        "decode_event_messages": over({"decoded": decoded_cte()}, "SELECT * EXCLUDE (payload) FROM decoded"),
        "dedup_landing_batch": over({"decoded": decoded_cte()}, dedup_cte()),
        "land_events": over({"decoded": decoded_cte(), "dedup": dedup_cte()}, bronze_cte()),
        "clean_events": over(events, "SELECT * FROM clean"),
        "hourly_signal": over(events, _hourly()),
        "hourly_signal_refresh": over(events, _hourly("WHERE event_time >= TIMESTAMPTZ '2026-01-29 00:00:00+00'")),
        "event_rate": event_rate_sql(),
        "customer_storm_summary": over(
            marts,
            f"""SELECT telefone, count(*) AS active_days, CAST(count(*) FILTER (WHERE afetado_tempestade) AS BIGINT) AS exposed_days,
                   min(data_referencia) FILTER (WHERE afetado_tempestade) AS first_exposed_day, CAST(sum(total_drops) AS BIGINT) AS total_drops,
                   {mean('qualidade_audio_mos')} AS mean_mos, any_value(desistencia) AS desistencia, any_value(receita_em_risco) AS receita_em_risco
               FROM cr GROUP BY telefone""",
        ),
        "storm_cohort_rows": over(
            _silver_ctes("silver_cdr", "silver_logs"),
            """SELECT silver_row_id, phone_number, account_length, custserv_calls, churn, day_charge, eve_charge, night_charge, intl_charge
               FROM silver_cdr WHERE phone_number IN (
                   SELECT phone_number FROM silver_logs WHERE phone_number IS NOT NULL AND longitude > -8.80
                   AND CAST(timestamp_log AS DATE) BETWEEN DATE '2026-01-28' AND DATE '2026-02-04')""",
        ),
        "tower_zones": over(
            {**_silver_ctes("silver_towers"), "latest_towers": latest_towers_cte()},
            """SELECT mcc, net, area, cell, unit, lat, lon,
                   (CASE WHEN lat > 39.75 THEN 'Norte' ELSE 'Sul' END) || (CASE WHEN lon > -8.80 THEN '-Leste' ELSE '-Oeste' END) AS zone
               FROM latest_towers""",
        ),
        "unattributed_logs": over(
            {**_silver_ctes("silver_logs", "silver_towers"), "latest_towers": latest_towers_cte(), "nearest": nearest_cte(), "facts": facts_cte()},
            """SELECT l.log_day, CAST(l.n AS BIGINT) AS silver_logs, CAST(coalesce(f.n, 0) AS BIGINT) AS attached,
                   CAST(l.n - coalesce(f.n, 0) AS BIGINT) AS lost, (l.n - coalesce(f.n, 0)) / l.n AS lost_share
               FROM (SELECT CAST(timestamp_log AS DATE) AS log_day, count(*) AS n FROM silver_logs GROUP BY ALL) l
               LEFT JOIN (SELECT log_day, count(*) AS n FROM facts GROUP BY ALL) f USING (log_day)""",
        ),
        "stream_poor_signal_spells": over(
            {"decoded": decoded_cte(), "first_messages": first_messages_cte(), "clean": clean_cte("first_messages")}, poor_signal_spells_sql()
        ),
        "tower_call_drops": over(
            {**_silver_ctes("silver_calls", "silver_logs", "silver_towers"), "latest_towers": latest_towers_cte(), "nearest": nearest_cte()}, tower_call_drops_sql()
        ),
        "lost_coverage_areas": over(_silver_ctes("silver_logs"), f"SELECT * FROM ({lost_coverage_areas_sql()})"),
        "tower_outage_spans": over({**_silver_ctes("silver_towers"), **tower_outage_ctes()}, tower_outage_spans_sql()),
        "extract_country_cells": "SELECT * FROM (" + extract_cells_cte() + ") c WHERE mcc = 268",
        "cells_to_daily_snapshots": (
            "SELECT c.*, strftime(d.day, '%Y-%m-%d') AS snapshot_date FROM (" + extract_cells_cte() + ") c, "
            "(SELECT CAST(unnest(range(DATE '2026-01-20', DATE '2026-02-05', INTERVAL 1 DAY)) AS DATE) AS day) d "
            "WHERE c.mcc = 268 AND c.lat BETWEEN 39.5 AND 39.9 AND c.lon BETWEEN -9.0 AND -8.6"
        ),
        "technology_token_classes": over({"decoded": decoded_cte()}, technology_token_classes_sql()),
        "events_since_cursor": over(
            {"decoded": decoded_cte(), "dedup": dedup_cte()},
            "SELECT * FROM (" + bronze_cte() + f") b WHERE ingestion_timestamp > {CURSOR_SQL} - INTERVAL 1 HOUR AND event_id IS NOT NULL",
        ),
        "clean_events_incremental": over(
            {"decoded": decoded_cte(), "dedup": dedup_cte(), "bronze_all": bronze_cte(),
             "window_rows": f"SELECT * FROM bronze_all WHERE ingestion_timestamp > {CURSOR_SQL} - INTERVAL 1 HOUR AND event_id IS NOT NULL",
             "clean": clean_cte("window_rows")},
            "SELECT * FROM clean",
        ),
        "duplicate_keys": over(
            events,
            """SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_ids,
                   CAST(count(*) - count(DISTINCT event_id) AS BIGINT) AS duplicates, count(*) > count(DISTINCT event_id) AS alert FROM bronze
               UNION ALL
               SELECT 'silver', count(*), count(DISTINCT event_id), count(*) - count(DISTINCT event_id), count(*) > count(DISTINCT event_id) FROM clean""",
        ),
        "event_orphans": over(
            events,
            f"""SELECT event_id, min(ingestion_timestamp) AS ingestion_timestamp FROM bronze
               WHERE ingestion_timestamp >= {AS_OF_SQL} - INTERVAL 24 HOUR AND event_id IS NOT NULL
                 AND event_id NOT IN (SELECT event_id FROM clean) GROUP BY event_id""",
        ),
        "landing_load_metrics": over(
            {"decoded": decoded_cte(), "dedup": dedup_cte()},
            """SELECT 'landing' AS step, (SELECT CAST(count(*) AS BIGINT) FROM event_messages) AS in_window,
                   (SELECT CAST(count(*) AS BIGINT) FROM dedup) AS clean,
                   (SELECT CAST(count(*) AS BIGINT) FROM dedup WHERE event_id NOT IN (SELECT event_id FROM landed_events)) AS new,
                   (SELECT CAST(count(*) AS BIGINT) FROM dedup WHERE event_id NOT IN (SELECT event_id FROM landed_events)) AS inserted,
                   CAST(0 AS BIGINT) AS deleted, (SELECT CAST(count(*) AS BIGINT) FROM landed_events) AS rows_before,
                   (SELECT CAST(count(*) AS BIGINT) FROM landed_events)
                   + (SELECT CAST(count(*) AS BIGINT) FROM dedup WHERE event_id NOT IN (SELECT event_id FROM landed_events)) AS rows_after""",
        ),
        "step_metrics_from_logs": step_metrics_sql(),
    }

"""Nightly batch rebuild of the silver and gold layers into a warehouse folder.

Order: each silver table (loss check, quarantine append, whole replace),
silver audit, both marts (guarded), the executive view, gold audits. A
failed loss check or mart guard stops the run before that table is
written; audits are logged and never stop it. Re-running gives the same
tables, and quarantine appends only ids it has not stored yet.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.plans import audits, marts, silver
from stormlake.plans.feeds import CALL_TESTS, CDR, NETWORK_LOGS, TOWERS
from stormlake.plans.layers import BronzeFileLayer, SilverLayer
from stormlake.sources import sinks
from stormlake.sources.published import PublishedTable
from stormlake.sources.tables import file_headers

log = logging.getLogger(__name__)

#: When a rebuild of the batch horizon is taken to have run, unless it is told.
LOADED_AT = dt.datetime(2026, 2, 5, 0, 30)


def _log_audit(name: str, df: DataFrame) -> None:
    for r in df.collect():
        level = logging.INFO if r.passed else logging.WARNING
        log.log(level, "%s %s=%s (%s) passed=%s", name, r.check, r.value, r.severity, r.passed)


SILVER_TABLES = {"silver_cdr": (CDR, "cdr"), "silver_network_logs": (NETWORK_LOGS, "logs"), "silver_call_tests": (CALL_TESTS, "calls"), "silver_towers": (TOWERS, "towers")}


def rebuild_silver(layer: SilverLayer, warehouse: str, loaded_at: dt.datetime) -> dict[str, DataFrame]:
    """Quarantine what each feed's cleaner rejects, and replace its silver table whole; returns the tables as stored."""
    written = {}
    for table, (spec, attr) in SILVER_TABLES.items():
        cells = layer.cells(spec)
        df = getattr(layer, attr)  # runs the loss breaker; raises before anything of this feed is written
        sinks.write_quarantine(
            silver.quarantine_rows(cells, spec),
            list(spec.raw_columns),
            os.path.join(warehouse, f"{spec.feed}_quarantine_raw"),
            os.path.join(warehouse, "quarantine_audit"),
            loaded_at,
        )
        written[table] = PublishedTable(layer.spark, os.path.join(warehouse, table)).publish(df)
    return written


def rebuild(spark: SparkSession, base: str, warehouse: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    loaded_at = loaded_at or LOADED_AT
    tables = rebuild_silver(SilverLayer(spark, base), warehouse, loaded_at)
    cdr, logs, calls, towers = tables.values()
    _log_audit("audit_silver", audits.audit_silver(logs, calls, cdr, towers))

    def publish(name: str, df: DataFrame) -> DataFrame:
        return PublishedTable(spark, os.path.join(warehouse, name)).publish(df)

    guards = marts.input_guards(cdr, logs, calls, towers)
    nq = publish("network_quality_daily", marts.network_quality_daily(logs, towers, calls, guards))
    cr = publish("churn_risk_daily", marts.churn_risk_daily(cdr, calls, logs, guards))
    publish("storm_impact_executive", marts.storm_impact(nq, cr, fanout=True))
    _log_audit("audit_network_quality", audits.audit_network_quality(nq))
    _log_audit("audit_churn", audits.audit_churn(cr))

    tables |= {"quarantine_audit": spark.read.parquet(os.path.join(warehouse, "quarantine_audit")), "network_quality_daily": nq, "churn_risk_daily": cr}
    return spark.createDataFrame([(name, df.count()) for name, df in tables.items()], "table_name string, rows bigint")


def rebuild_from_files(spark: SparkSession, bronze: str, warehouse: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild the silver tables from delimited files alone; returns what was read, rejected and kept of each feed."""
    layer = BronzeFileLayer(spark, bronze)
    tables = rebuild_silver(layer, warehouse, loaded_at or LOADED_AT)
    rows = []
    for (spec, _), table in zip(SILVER_TABLES.values(), tables.values()):
        read = layer.cells(spec).agg(F.count("*"), F.count_if(F.size("bad_columns") > 0)).first()
        rows.append((spec.feed, file_headers(spark, f"{bronze}/{spec.feed}", ";").count(), *read, table.count()))
    return spark.createDataFrame(rows, "feed string, files bigint, raw_rows bigint, rejected_rows bigint, silver_rows bigint")


#: Columns of the finished marts that must not be null in every row.
CORE_COLUMNS = {
    "network_quality_daily": ("id_antena_conectada", "estado_antena", "distancia_antena_m"),
    "churn_risk_daily": ("telefone", "data_referencia", "desistencia"),
}


def core_column_nulls(mart: DataFrame, name: str) -> list[tuple[str, str, int, int, bool]]:
    """Rows, nulls and verdict for each core column of a finished mart; raises if one has no value at all."""
    columns = CORE_COLUMNS[name]
    rows, *nulls = mart.agg(F.count("*"), *[F.count_if(F.col(c).isNull()) for c in columns]).first()
    if not rows:
        log.warning("%s is empty", name)
    checked = [(name, c, rows, n, not rows or n < rows) for c, n in zip(columns, nulls)]
    failed = [c for _, c, _, _, passed in checked if not passed]
    if failed:
        raise marts.MartGuardError(f"{name} has no value in {', '.join(failed)}")
    return checked


def publish_marts(spark: SparkSession, base: str, warehouse: str) -> DataFrame:
    """Build both marts, check each as stored, and publish it in one step; returns the checks."""
    layer = SilverLayer(spark, base)
    calls, towers, cdr, logs = layer.rows(CALL_TESTS), layer.towers, layer.rows(CDR), layer.rows(NETWORK_LOGS)
    checks: list[tuple] = []
    for name in CORE_COLUMNS:
        if name == "network_quality_daily":
            guards = marts.input_guards(None, layer.measurements, calls, towers)
            mart = marts.network_quality_daily(layer.measurements, towers, calls, guards)
        else:
            mart = marts.churn_risk_daily(cdr, calls, logs, marts.input_guards(cdr, logs, calls, None))
        PublishedTable(spark, os.path.join(warehouse, name)).publish(mart, lambda finished, name=name: checks.extend(core_column_nulls(finished, name)))
    return spark.createDataFrame(checks, "table_name string, column_name string, rows bigint, null_rows bigint, passed boolean")

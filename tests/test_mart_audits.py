"""Audits and published rules of both marts on small marts with known faults."""

import datetime as dt

import pytest

from stormlake.plans import audits

DAYS = [dt.datetime(2026, 1, 28), dt.datetime(2026, 1, 29)]


@pytest.fixture()
def tower_days(spark):
    """Two antennas on two days; one day is missing, another is there twice, and one row lacks a coordinate."""
    rows = [(DAYS[0], 1, True, 39.7, -8.8, -90.0), (DAYS[1], 1, False, 39.7, -8.8, -141.0), (DAYS[0], 2, True, 39.6, None, -44.0), (DAYS[0], 2, False, 39.6, -8.9, None)]
    return spark.createDataFrame(rows, "data_hora timestamp_ntz, id_antena_conectada bigint, estado_antena boolean, torre_latitude double, torre_longitude double, potencia_rsrp double")


@pytest.fixture()
def customer_days(spark):
    # customers made up for this test
    rows = [("a", DAYS[0], True, 10.5, 1.0), ("a", DAYS[0], False, 4.0, 5.1), ("b", DAYS[1], True, None, None), (None, DAYS[1], None, 1.0, 5.0)]
    return spark.createDataFrame(rows, "telefone string, data_referencia timestamp_ntz, desistencia boolean, receita_em_risco double, qualidade_audio_mos double")


def results(report):
    """The number found and the verdict of each check, whichever side of it the severity stands."""
    return {name: (b if isinstance(a, str) else a, passed) for name, a, b, passed in report.collect()}


def test_tower_day_audit(tower_days):
    assert results(audits.audit_network_quality(tower_days)) == {"matrix_coverage": (1.0, True), "null_coordinates": (1, False), "down_rows": (2, True)}
    found = results(audits.audit_network_quality(tower_days.where("estado_antena or id_antena_conectada = 1").where("torre_longitude is not null or id_antena_conectada = 2")))
    assert found["matrix_coverage"] == (0.75, False)
    assert results(audits.audit_network_quality(tower_days.where("estado_antena")))["down_rows"] == (0, False)


def test_customer_day_audit(customer_days):
    expected = {"null_phone_or_date": (1, False), "rows": (4, True), "churn_rows": (2, True), "revenue_at_risk_total": (15.5, True)}
    assert results(audits.audit_churn(customer_days)) == expected


def test_published_rules_count_their_violations(tower_days, customer_days):
    assert results(audits.contract_check_network_quality(tower_days)) == {"unique_antenna_day": (1, False), "rsrp_range": (1, False), "tower_coords_not_null": (1, False)}
    assert results(audits.contract_check_churn(customer_days)) == {"unique_phone_day": (1, False), "mos_range": (1, False), "phone_day_not_null": (1, False)}
    sound = customer_days.where("telefone = 'b'")
    assert all(passed for _, passed in results(audits.contract_check_churn(sound)).values())

"""Each query against its independent DuckDB statement over the same landed tables."""

import pytest

from compare import diff, duck
from stormlake import queries as Q
from stormlake.reference_sql import reference_sql

SQL = reference_sql()
ODD = ["silver_cdr", "silver_network_logs", "silver_call_tests", "silver_towers", "loss_report", "quarantine_audit",
       "flag_token_classes", "churn_risk_daily", "network_quality_daily", "decode_event_messages", "land_events", "clean_events", "event_rate"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {s: duck(f"{data_dir}/{s}") for s in ("sf0.001", "odd")}


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, connections, name):
    base = f"{data_dir}/sf0.001"
    report = diff(getattr(Q, name)(spark, base), connections["sf0.001"], SQL[name], tol=1e-6)
    assert report == ""


@pytest.mark.parametrize("name", ODD)
def test_query_matches_reference_sql_on_odd_rows(spark, data_dir, connections, name):
    base = f"{data_dir}/odd"
    report = diff(getattr(Q, name)(spark, base), connections["odd"], SQL[name], tol=1e-6)
    assert report == ""

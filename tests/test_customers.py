"""Customers over time: versions, nightly runs and the held-out evaluation, against plain replays."""

import random

from pyspark.sql import functions as F

from compare import _norm, duck
from stormlake import queries as Q
from stormlake.plans import customers, scoring
from stormlake.plans.feeds import CDR
from stormlake.plans.layers import SilverLayer
from stormlake.reference_sql import reference_sql


def test_history_grows_day_by_day_to_the_same_versions(spark, data_dir):
    states = customers.day_states(SilverLayer(spark, f"{data_dir}/odd").typed(CDR)).cache()
    whole = customers.versions(states)
    days = [r["day"] for r in states.select("day").distinct().orderBy("day").collect()]
    history = customers.versions(states.where(F.col("day") <= days[3]))
    for early, late in ((3, 4), (4, 9), (9, len(days) - 1)):
        history = customers.extend_history(history, states.where(F.col("day").between(days[early], days[late]) & (F.col("day") > days[early])))
    assert sorted(map(str, history.collect())) == sorted(map(str, whole.collect()))


def test_nightly_runs_leave_what_a_replay_of_every_night_leaves(spark, data_dir):
    base, sql, mart = f"{data_dir}/sf0.001", reference_sql(), {}
    con = duck(base)
    for table in ("cdr_extracts", "radio_logs", "call_tests"):
        con.execute(f"CREATE TABLE all_{table} AS FROM {table}")
    nights = [r[0] for r in con.execute("SELECT DISTINCT landing_day FROM (SELECT landing_day FROM all_cdr_extracts UNION ALL SELECT landing_day FROM all_radio_logs UNION ALL SELECT landing_day FROM all_call_tests) ORDER BY 1").fetchall()]

    def dates(statement, time):
        return {r[0] for r in con.execute(f"SELECT CAST({time} AS DATE) FROM ({statement})").fetchall()}

    for night in nights:
        for table in ("cdr_extracts", "radio_logs", "call_tests"):
            con.execute(f"CREATE OR REPLACE VIEW {table} AS FROM all_{table} WHERE landing_day <= '{night}'")
        rows = con.execute(f"SELECT * EXCLUDE (gold_row_id) FROM ({sql['churn_risk_daily']})").fetchall()
        for table in ("radio_logs", "call_tests"):  # tests are repeated only within a file, so these rows stay in silver
            con.execute(f"CREATE OR REPLACE VIEW {table} AS FROM all_{table} WHERE landing_day = '{night}'")
        touched = dates(sql["silver_network_logs"], "timestamp_log") | dates(sql["silver_call_tests"], "date_of_test")
        touched = {d for d in touched if 0 <= con.execute("SELECT date_diff('day', ?, CAST(? AS DATE))", [d, night]).fetchone()[0] <= 3}
        mart = {d: r for d, r in mart.items() if d not in touched} | {d: [(*r, night) for r in rows if r[0] == d] for d in touched}

    found = [_norm(tuple(r)) for r in Q.nightly_churn_mart_runs(spark, base).collect()]
    assert sorted(map(str, found)) == sorted(str(_norm(r)) for day in mart.values() for r in day)


def test_area_under_the_curve_is_the_share_of_pairs_won(spark):
    draw = random.Random(3)
    rows = [(g, float(draw.random() < 0.3), draw.randint(0, 12) / 12) for g in (1, 2) for _ in range(150)] + [(3, 1.0, 0.5)]
    found = dict(scoring.area_under_curve(spark.createDataFrame(rows, "g int, label double, probability double"), "g").collect())
    for g in (1, 2):
        pairs = [(a > b) + (a == b) / 2 for x, p, a in rows for y, n, b in rows if x == y == g and p == 1 and n == 0]
        assert abs(found[g] - sum(pairs) / len(pairs)) < 1e-12
    assert found[3] is None


def test_models_are_scored_on_customers_they_have_not_seen(spark):
    # Customers made up for this test: the label follows from support calls, except that one fold of customers has it reversed.
    half = F.pmod(F.xxhash64("telefone"), F.lit(2))
    base = spark.range(400).select(F.col("id").cast("string").alias("telefone"), (F.col("id") % 2).cast("double").alias("custserv_calls"))
    rows = base.withColumns({c: F.lit(0.0) for c in scoring.FEATURES if c != "custserv_calls"})
    rows = rows.withColumn("label", F.when(half == 0, F.col("custserv_calls")).otherwise(1 - F.col("custserv_calls")))
    wrong = scoring._cross_scored(rows, rows).where((F.col("probability") > 0.5) != (F.col("label") == 1)).count()
    assert wrong == 400

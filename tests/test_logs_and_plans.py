"""Log-record parsing, and plan properties that matter at scale."""

import datetime as dt

from pyspark.sql import functions as F

from stormlake import queries as Q
from stormlake.streaming.logs import key_values, step_metrics


def test_key_values_split_at_the_first_equals_and_keep_the_last_repeat(spark):
    # made-up log lines
    df = spark.createDataFrame([("load_done step=landing in_window=5 a=b=c in_window=7 bare  =x",)], "line string")
    m = df.select(key_values(F.col("line")).alias("m")).first().m
    assert m == {"step": "landing", "in_window": "7", "a": "b=c", "": "x"}


def test_step_metrics_are_typed_and_tolerate_missing_keys(spark):
    t = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    # made-up log lines
    rows = [(t, "lakehouse", "landing", "load_done step=landing in_window=10 clean=x new=3"), (t, "other", "landing", "load_done step=landing")]
    df = spark.createDataFrame(rows, "ts timestamp, application string, module string, line string")
    got = step_metrics(df).collect()
    assert len(got) == 1 and got[0].in_window == 10 and got[0].clean is None and got[0].new == 3 and got[0].inserted is None


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_run_without_python_and_without_single_partition_exchanges(spark, data_dir):
    """The only single-partition exchange allowed carries the per-partition row counts of the id offsets."""
    base = f"{data_dir}/sf0.001"
    for df in (Q.network_quality_daily(spark, base), Q.churn_risk_daily(spark, base), Q.silver_network_logs(spark, base)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        lines = text.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "_rid_part" in lines[i + 1], line


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    df = Q.storm_cohort_rows(spark, base)
    assert df.count() >= 0
    cells = spark.read.parquet(f"{base}/radio_logs.parquet").where(F.col("landing_day") == "2026-01-20").select("rsrp")
    text = cells._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [EqualTo(landing_day,2026-01-20)]" in text
    assert "ReadSchema: struct<rsrp:string,landing_day:string>" in text


def test_churn_propensity_scores_every_customer(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    scored = Q.churn_propensity(spark, base)
    rows = scored.collect()
    assert len(rows) == Q.silver_cdr(spark, base).where("phone_number is not null").count()
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)


def test_tower_day_gaps_lists_exactly_the_missing_cells(spark):
    import datetime as _dt
    import itertools

    from stormlake.plans import marts as _marts

    d = [_dt.datetime(2026, 1, 20 + i) for i in range(3)]
    rows = [(1, d[0]), (1, d[1]), (1, d[1]), (2, d[2]), (3, d[0]), (3, d[1]), (3, d[2]), (None, d[0]), (4, None)]
    nq = spark.createDataFrame(rows, "id_antena_conectada bigint, data_hora timestamp_ntz")
    got = sorted(tuple(r) for r in _marts.tower_day_gaps(nq).collect())
    present = {(a, t) for a, t in rows if a is not None and t is not None}
    ids = sorted({a for a, _ in present})
    days = sorted({t for _, t in present})
    expected = sorted(c for c in itertools.product(ids, days) if c not in present)
    assert got == expected

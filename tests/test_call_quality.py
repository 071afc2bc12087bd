"""Where call tests are placed, how voice scores are predicted, and which areas belong together."""

import datetime as dt
import random

import numpy as np

from stormlake.functions.technology import CALL_LABELS
from stormlake.operators.components import smallest_reachable
from stormlake.plans.call_quality import voice_score_holdout, with_position


def test_a_call_is_placed_by_the_closest_measurement_of_its_day(spark):
    logs = spark.createDataFrame(
        [("a", "2026-01-20 10:00:00", 1.0), ("a", "2026-01-20 10:10:00", 2.0), ("a", "2026-01-20 10:10:00", 3.0), ("a", "2026-01-21 00:00:00", 4.0), (None, "2026-01-20 10:00:00", 5.0)],
        "phone_number string, time string, latitude double",
    ).selectExpr("phone_number", "cast(time as timestamp_ntz) as timestamp_log", "latitude", "0D as longitude", "'f' as src_file", "cast(latitude as bigint) as src_line")
    expected = {
        ("a", "2026-01-20 10:05:00"): 1.0,  # as close to the next one: the earlier counts
        ("a", "2026-01-20 10:05:01"): 2.0,  # the first line of two at the same time
        ("a", "2026-01-20 09:00:00"): 1.0,
        ("a", "2026-01-20 23:59:59"): 2.0,  # not the one a second later, on the next day
        ("a", "2026-01-22 00:00:00"): None,
        ("b", "2026-01-20 10:00:00"): None,
        (None, "2026-01-20 10:00:00"): None,
    }
    calls = spark.createDataFrame(list(expected), "phone_number string, time string").selectExpr("phone_number", "time", "cast(time as timestamp_ntz) as date_of_test")
    rows = with_position(calls, logs.union(logs), ("phone_number", "time")).collect()
    assert len(rows) == len(expected)
    assert {(r["phone_number"], r["time"]): r["latitude"] for r in rows} == expected


def test_voice_scores_are_predicted_from_earlier_days_only(spark):
    draw, rows = random.Random(1), []
    for day in range(3):
        for _ in range(60):
            setup = draw.uniform(1, 30) if draw.random() < 0.9 else None
            # made up for this test: the score follows from the set-up time, but on the last day it is the other way round
            slope = 0.1 if day == 2 else -0.1
            rows.append((dt.datetime(2026, 1, 20 + day), setup, 3.0 + slope * ((setup or 15.0) - 15.0)))
        rows.append((dt.datetime(2026, 1, 20 + day), 5.0, None))
    measures = ["signal_dbm", "speed_m_s", "distance_from_site_m", "duration_s"]
    calls = spark.createDataFrame(rows, "date_of_test timestamp_ntz, setup_time_s double, mos double").selectExpr(
        "*", *[f"cast(null as double) as {m}" for m in measures], "true as result", *[f"cast(0 as tinyint) as tech_ohe_{x}" for x in CALL_LABELS]
    )
    first, second = sorted(voice_score_holdout(calls).collect())
    assert (first["train_tests"], first["test_tests"], second["train_tests"]) == (60, 60, 120)
    score = np.array([r[2] for r in rows if r[2] is not None]).reshape(3, 60)
    assert abs(first["baseline_rmse"] - np.sqrt(np.mean((score[1] - score[0].mean()) ** 2))) < 1e-9
    assert first["rmse"] < 0.25 < 0.5 < first["baseline_rmse"]
    assert second["rmse"] > 1.5 * second["baseline_rmse"]


def test_nodes_of_a_component_share_its_smallest_node(spark):
    draw = random.Random(2)
    chain = draw.sample(range(100), 100)
    links = list(zip(chain[:60], chain[1:60])) + [(chain[70], chain[80]), (chain[80], chain[70]), (chain[90], chain[90])]
    roots = {n: n for n in chain} | {n: min(chain[:60]) for n in chain[:60]} | {n: min(chain[70], chain[80]) for n in (chain[70], chain[80])}
    found = smallest_reachable(spark.createDataFrame([(n,) for n in chain], "node int"), spark.createDataFrame(links, "a int, b int"))
    assert sorted(map(tuple, found.collect())) == sorted(roots.items())
    assert smallest_reachable(spark.createDataFrame([], "node int"), spark.createDataFrame([], "a int, b int")).count() == 0

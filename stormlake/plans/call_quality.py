"""Call tests seen from the towers: how often calls drop at each one, and what voice quality to expect."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlake.functions.cleaning import exact_mean
from stormlake.functions.technology import CALL_LABELS
from stormlake.operators.geo import nearest
from stormlake.plans.marts import latest_tower_positions
from stormlake.plans.silver import TOWER_KEY
from stormlake.session import pin

# ---------------------------------------------------------------- call drops per tower


def with_position(calls: DataFrame, logs: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns and ``day`` of each call test, with the ``latitude`` and ``longitude`` where its phone was.

    That is the phone's measurement closest in time on the same day, the
    earlier of two that are equally close, and null if there is none. Measurements
    are first reduced to one per phone and instant, so that even a probe that
    measures without pause has a bounded number of them in a day.
    """
    micros = {c: F.unix_micros(F.col(c).cast("timestamp")) for c in ("timestamp_log", "date_of_test")}
    test = F.struct(*keep).alias("test")
    day = F.to_date("date_of_test").alias("day")
    measured = logs.where("phone_number is not null").groupBy("phone_number", "timestamp_log").agg(
        F.min_by(F.struct("latitude", "longitude"), F.struct("src_file", "src_line")).alias("position")
    )
    tests = calls.where("phone_number is not null").select("phone_number", day, micros["date_of_test"].alias("at"), test)
    instants = measured.select("phone_number", F.to_date("timestamp_log").alias("day"), micros["timestamp_log"].alias("at"), "position")
    both = tests.unionByName(instants, allowMissingColumns=True)

    # two running windows, as one that looks ahead to the end of the day would be read anew for every row
    found = F.when(F.col("position").isNotNull(), F.struct("at", "position"))
    of_day = Window.partitionBy("phone_number", "day")
    near = both.withColumn("before", F.last(found, True).over(of_day.orderBy("at"))).withColumn("after", F.last(found, True).over(of_day.orderBy(F.desc("at"))))
    earlier = F.col("after").isNull() | (F.col("at") - F.col("before.at") <= F.col("after.at") - F.col("at"))
    placed = near.where("test is not null").select("day", "test.*", F.when(earlier, F.col("before.position")).otherwise(F.col("after.position")).alias("position"))
    unknown = calls.where("phone_number is null").select(day, *keep)
    return placed.unionByName(unknown, allowMissingColumns=True).select("day", *keep, "position.latitude", "position.longitude")


def tower_call_drops(calls: DataFrame, logs: DataFrame, towers: DataFrame) -> DataFrame:
    """Tests, drops and the mean distance of dropped calls per day and tower.

    Only the measurements that place a call test are attributed to a tower.
    Tests that cannot be placed are counted under a tower key of nulls.
    """
    keep = ("result", "distance_from_site_m")
    placed = pin(with_position(calls, logs, keep)).withColumn("test_id", F.monotonically_increasing_id())
    unplaced = placed.where("latitude is null").select("day", *keep)
    attributed = nearest(placed, latest_tower_positions(towers), "test_id", TOWER_KEY, carry=("day", *keep)).select("day", *keep, *TOWER_KEY)
    dropped = ~F.col("result")
    counted = attributed.unionByName(unplaced, allowMissingColumns=True).groupBy("day", *TOWER_KEY).agg(
        F.count("*").alias("tests"), F.count_if(dropped).alias("drops"), exact_mean(F.when(dropped, F.col("distance_from_site_m"))).alias("avg_critical_handover_dist_m")
    )
    return counted.select("day", *TOWER_KEY, "tests", "drops", (100 * F.col("drops") / F.col("tests")).alias("drop_rate_pct"), "avg_critical_handover_dist_m")


# ---------------------------------------------------------------- expected voice score

#: What a voice score is predicted from, with the size that brings each measure near 1.
MEASURES = {"signal_dbm": 100.0, "speed_m_s": 30.0, "distance_from_site_m": 10_000.0, "duration_s": 100.0, "setup_time_s": 30.0}
#: Measures count up to this many times their size, so that one absurd value cannot tilt the model.
LARGEST = 10.0
#: Weight of the penalty on coefficients, in tests.
RIDGE = 1.0


def _inputs() -> list[Column]:
    """The model's inputs: a constant, each measure and whether it is missing, the outcome and the technology."""
    inputs = [F.lit(1.0)]
    for name, size in MEASURES.items():
        value = F.greatest(F.least(F.col(name) / size, F.lit(LARGEST)), F.lit(-LARGEST))
        known = F.col(name).isNotNull() & ~F.isnan(name)
        inputs += [F.when(known, value).otherwise(0.0), (~known).cast("double")]
    flags = [F.col("result"), *[F.col(f"tech_ohe_{x}") for x in CALL_LABELS]]
    return inputs + [F.coalesce(f.cast("double"), F.lit(0.0)) for f in flags]


def voice_score_holdout(calls: DataFrame) -> DataFrame:
    """Error of the predicted voice score on each day, for a linear model trained on all earlier days.

    Least squares needs only sums of products, so the tests are summed once by
    day, and the sums of earlier days give each day's model. The driver holds
    one small matrix a day. ``baseline_rmse`` is the error of always predicting the earlier mean.
    """
    width = len(_inputs())
    scored = pin(calls.where("mos is not null").select(F.to_date("date_of_test").alias("test_day"), "mos", F.array(*_inputs()).alias("x")))
    pairs = list(combinations_with_replacement(range(width), 2))
    products = [F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs] + [F.sum(F.col("x")[i] * F.col("mos")) for i in range(width)]
    days = scored.groupBy("test_day").agg(F.count("*").alias("tests"), F.array(*products).alias("sums")).orderBy("test_day").collect()

    models, seen, total = [], 0, np.zeros(len(products))
    for day in days:
        if seen:
            square = np.zeros((width, width))
            for (i, j), value in zip(pairs, total):
                square[i, j] = square[j, i] = value
            moments = total[len(pairs):]
            penalty = RIDGE * np.diag([0.0] + [1.0] * (width - 1))
            weights = np.linalg.solve(square + penalty, moments)
            models.append((day["test_day"], seen, float(moments[0] / seen), weights.tolist()))
        seen, total = seen + day["tests"], total + np.array(day["sums"])
    fitted = calls.sparkSession.createDataFrame(models, "test_day date, train_tests bigint, mean double, weights array<double>")

    predicted = F.aggregate(F.zip_with("x", "weights", lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    within_scale = F.greatest(F.least(predicted, F.lit(5.0)), F.lit(1.0))

    def error(prediction: Column) -> Column:
        return F.sqrt(F.avg((prediction - F.col("mos")) ** 2))

    return scored.join(F.broadcast(fitted), "test_day").groupBy("test_day", "train_tests").agg(
        F.count("*").alias("test_tests"), error(F.col("mean")).alias("baseline_rmse"), error(within_scale).alias("rmse")
    )

"""Churn propensity: a logistic model over per-customer storm and service features.

Features come from the silver billing table and the customer-day mart,
aggregated per customer; the model is Spark ML's logistic regression, whose
training is a distributed aggregation over the feature rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlake.plans.customers import held_on, states_as_of
from stormlake.plans.marts import STORM_MERIDIAN
from stormlake.session import pin

FEATURES = ("exposed_share", "total_drops", "mean_mos", "custserv_calls", "total_charge", "account_length")


def customer_features(cdr: DataFrame, cr: DataFrame) -> DataFrame:
    per_customer = cr.groupBy("telefone").agg(
        (F.count_if(F.col("afetado_tempestade")) / F.count(F.lit(1))).alias("exposed_share"),
        F.sum("total_drops").cast("double").alias("total_drops"),
        F.avg("qualidade_audio_mos").alias("mean_mos"),
    )
    charges = F.col("day_charge") + F.col("eve_charge") + F.col("night_charge") + F.col("intl_charge")
    base = cdr.where(F.col("phone_number").isNotNull()).select(
        F.col("phone_number").alias("telefone"),
        F.col("custserv_calls").cast("double").alias("custserv_calls"),
        charges.alias("total_charge"),
        F.col("account_length").cast("double").alias("account_length"),
        F.col("churn").cast("double").alias("label"),
    )
    joined = base.join(per_customer, "telefone", "left")
    # customers without tests keep a neutral voice score and no drops
    return joined.fillna({"exposed_share": 0.0, "total_drops": 0.0, "mean_mos": 3.0, "custserv_calls": 0.0, "total_charge": 0.0, "account_length": 0.0})


def fit(features: DataFrame, reg: float = 0.01):
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    return Pipeline(stages=[assembler, scaler, lr]).fit(features)


def churn_propensity(cdr: DataFrame, cr: DataFrame) -> DataFrame:
    """One row per customer: observed churn flag and modelled churn probability."""
    features = customer_features(cdr, cr)
    model = fit(features)
    scored = model.transform(features)
    return scored.select(
        "telefone",
        F.col("label").cast("boolean").alias("desistencia"),
        *FEATURES,
        vector_to_array("probability")[1].alias("churn_probability"),
    )


# ---------------------------------------------------------------- how well the model does on customers it has not seen

#: Probabilities are kept this far from 0 and 1 before their logarithm is taken.
LEAST_PROBABILITY = 1e-6


def features_as_of(states: DataFrame, calls: DataFrame, logs: DataFrame, days: list[dt.date]) -> DataFrame:
    """The model's features of every customer on each of some days (``as_of``), from what had landed by then.

    ``calls`` and ``logs`` have their ``landing_day``. They are summed by phone and landing day, and then over time.
    """
    landed = F.col("landing_day").cast("date").alias("day")
    tests = calls.where("phone_number is not null").groupBy("phone_number", landed).agg(
        F.count_if(~F.col("result")).alias("drops"), F.sum(F.col("mos").cast("decimal(28,10)")).alias("mos"), F.count("mos").alias("scores"),
    )
    measured = logs.where("phone_number is not null").groupBy("phone_number", landed).agg(F.count_if(F.col("longitude") > STORM_MERIDIAN).alias("exposed"), F.count("*").alias("measured"))
    sums = ("drops", "mos", "scores", "exposed", "measured")
    so_far = Window.partitionBy("phone_number").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = tests.join(measured, ["phone_number", "day"], "full").select("phone_number", "day", *[F.sum(c).over(so_far).alias(c) for c in sums])
    charges = F.col("day_charge") + F.col("eve_charge") + F.col("night_charge") + F.col("intl_charge")
    joined = states_as_of(states, days).join(held_on(daily, days), ["phone_number", "as_of"], "left")

    def filled(value: Column, default: float) -> Column:
        return F.coalesce(value.cast("double"), F.lit(default))

    return joined.select(
        F.col("phone_number").alias("telefone"),
        "as_of",
        filled(F.try_divide("exposed", "measured"), 0.0).alias("exposed_share"),
        filled(F.col("drops"), 0.0).alias("total_drops"),
        filled(F.try_divide("mos", "scores"), 3.0).alias("mean_mos"),
        filled(F.col("custserv_calls"), 0.0).alias("custserv_calls"),
        filled(charges, 0.0).alias("total_charge"),
        filled(F.col("account_length"), 0.0).alias("account_length"),
        F.col("churn").cast("double").alias("label"),
    )


def _cross_scored(train: DataFrame, test: DataFrame) -> DataFrame:
    """``test`` with the ``probability`` of churn, from models that have seen no state of the same customer."""
    half = F.pmod(F.xxhash64("telefone"), F.lit(2))
    parts = []
    for fold in (0, 1):
        seen, unseen = train.where(half != fold), test.where(half == fold)
        churned, n = seen.agg(F.sum("label"), F.count("*")).first()
        if churned and churned < n:
            parts.append(fit(seen).transform(unseen).select("label", vector_to_array("probability")[1].alias("probability")))
        else:  # nothing to tell apart, so every customer gets the share of those seen
            parts.append(unseen.select("label", F.lit(churned / n if n else 0.5).alias("probability")))
    return parts[0].union(parts[1])


def area_under_curve(scored: DataFrame, group: str) -> DataFrame:
    """``group, auc``: the chance that a positive (``label`` 1) outscores a negative one, ties counting half.

    Counts by score are sorted in ranges. A range only needs to know how many
    negatives all ranges below it hold, so no task sorts a whole group.
    """
    counts = scored.groupBy(group, "probability").agg(F.sum("label").alias("positive"), F.sum(1 - F.col("label")).alias("negative"))
    ranged = pin(counts.repartitionByRange(group, "probability").withColumn("part", F.spark_partition_id()))
    parts = ranged.groupBy(group, "part").agg(F.sum("negative").alias("n"))
    below = parts.withColumn("below", F.sum("n").over(Window.partitionBy(group).orderBy("part")) - F.col("n")).drop("n")
    within = F.sum("negative").over(Window.partitionBy(group, "part").orderBy("probability")) - F.col("negative") / 2
    won = ranged.withColumn("within", within).join(F.broadcast(below), [group, "part"]).withColumn("won", F.col("positive") * (F.col("below") + F.col("within")))
    return won.groupBy(group).agg(F.try_divide(F.sum("won"), F.sum("positive") * F.sum("negative")).alias("auc"))


def churn_holdout(states: DataFrame, calls: DataFrame, logs: DataFrame, days: list[dt.date]) -> DataFrame:
    """Log loss and AUC on the last of ``days`` for models trained on the states of each earlier day.

    Every customer is scored by a model that was trained on others.
    ``baseline_log_loss`` is that of giving everyone the churned share of the training day.
    """
    *cutoffs, last = sorted(days)
    features = pin(features_as_of(states, calls, logs, days))
    test = features.where(F.col("as_of") == F.lit(last))
    shares = features.groupBy(F.col("as_of").alias("cutoff_day")).agg(F.count("*").alias("train_customers"), F.avg("label").alias("share"))
    scored = reduce(DataFrame.union, [_cross_scored(features.where(F.col("as_of") == F.lit(d)), test).withColumn("cutoff_day", F.lit(d)) for d in cutoffs])
    scored = pin(scored)

    def loss(probability: Column) -> Column:
        p = F.greatest(F.least(probability, F.lit(1 - LEAST_PROBABILITY)), F.lit(LEAST_PROBABILITY))
        return F.avg(-F.log(F.when(F.col("label") == 1, p).otherwise(1 - p)))

    losses = scored.join(F.broadcast(shares), "cutoff_day").groupBy("cutoff_day", "train_customers").agg(
        F.count("*").alias("test_customers"), F.sum("label").cast("bigint").alias("test_churned"),
        loss(F.col("share")).alias("baseline_log_loss"), loss(F.col("probability")).alias("log_loss"),
    )
    return losses.join(area_under_curve(scored, "cutoff_day"), "cutoff_day")

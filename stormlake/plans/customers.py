"""What was known about each subscriber, and when: day states, versions and views over time.

The billing system sends a full extract every day. A subscriber's state on a day
is the last accepted line of that day's extract; subscribers without a number
are left out. All functions take typed billing cells with their ``landing_day``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlake.functions.cleaning import exact_mean
from stormlake.operators.dedup import keep_last
from stormlake.plans.marts import daily_call_stats, daily_exposure
from stormlake.plans.silver import CDR_COLUMNS

#: What makes up a state, besides the phone number.
FACTS = [c for c in CDR_COLUMNS if c not in ("silver_row_id", "phone_number")]
READ_ORDER = ("src_file", "src_line")


def _charges() -> Column:
    return F.col("day_charge") + F.col("eve_charge") + F.col("night_charge") + F.col("intl_charge")


def day_states(cells: DataFrame) -> DataFrame:
    """One row per phone and day with an accepted line: its place, ``day`` and facts."""
    good = cells.where((F.size("bad_columns") == 0) & F.col("phone_number").isNotNull()).withColumn("day", F.col("landing_day").cast("date"))
    last = keep_last(good, ["phone_number", "day"], [F.col(c).desc() for c in READ_ORDER])
    return last.select("phone_number", "day", *READ_ORDER, *FACTS)


def versions(states: DataFrame) -> DataFrame:
    """Successive equal states of a phone as one version with the days on which it held."""
    by_day = Window.partitionBy("phone_number").orderBy("day")
    facts = F.struct(*FACTS)
    starts = states.withColumn("_before", F.lag(facts).over(by_day)).where(F.col("_before").isNull() | ~facts.eqNullSafe(F.col("_before")))
    until = F.lead("day").over(by_day)
    return starts.select("phone_number", *FACTS, F.col("day").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


def extend_history(history: DataFrame, states: DataFrame) -> DataFrame:
    """The history with the states of later days added.

    Only the current versions take part: each counts as a state of the day on
    which it began. Versions that have ended stay as they are.
    """
    current = history.where("is_current").select("phone_number", F.col("valid_from").alias("day"), *FACTS)
    return history.where(~F.col("is_current")).unionByName(versions(current.unionByName(states.select(current.columns))))


def held_on(df: DataFrame, days: list[dt.date]) -> DataFrame:
    """``df`` (one row per phone and day) as it held on each of some days, ``as_of``: the row of the last day up to it.

    The rows are read once, and each is repeated for the wanted days before the phone's next row.
    """
    spans = df.withColumn("_next", F.lead("day").over(Window.partitionBy("phone_number").orderBy("day")))
    wanted = F.filter(F.array(*map(F.lit, days)), lambda d: (d >= F.col("day")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    return spans.withColumn("as_of", F.explode(wanted)).drop("day", "_next")


def states_as_of(states: DataFrame, days: list[dt.date]) -> DataFrame:
    """Each phone's state as known on each of some days (``as_of``): the last in read order of all that had landed by then."""
    so_far = Window.partitionBy("phone_number").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = states.select("phone_number", "day", F.max(F.struct(*READ_ORDER, *FACTS)).over(so_far).alias("known"))
    return held_on(known, days).select("phone_number", "as_of", *[f"known.{c}" for c in FACTS])


def revenue_at_risk(states: DataFrame, calls: DataFrame, days_ahead: int = 30) -> DataFrame:
    """Per phone and day, the revenue of the coming days that poor voice quality and repeated support calls put at risk.

    States and daily voice scores stand in one sequence per phone, and windows
    over calendar days look back from each state, so gaps need no filling.
    """
    scores = daily_call_stats(calls).select("phone_number", F.col("test_day").alias("day"), F.col("qualidade_audio_mos").cast("decimal(10,2)").alias("mos"))
    facts = states.select("phone_number", "day", F.struct("churn", "custserv_calls", _charges().alias("charge")).alias("state"))
    rows = facts.unionByName(scores, allowMissingColumns=True).withColumn("number", F.datediff("day", F.lit("1970-01-01").cast("date")))
    by_day = Window.partitionBy("phone_number").orderBy("number")
    week, week_before, earlier = by_day.rangeBetween(-6, 0), by_day.rangeBetween(-7, -1), by_day.rangeBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumns({
        "avg_mos_7d": F.sum("mos").over(week).cast("double") / F.count("mos").over(week),
        "first": F.first("state", ignorenulls=True).over(week_before),
        "last": F.last("state", ignorenulls=True).over(earlier),
    })
    more_calls = F.greatest(F.col("state.custserv_calls") - F.col("first.custserv_calls"), F.lit(0))
    found = seen.where("state is not null").withColumn("custserv_calls_7d", F.when(F.col("state.custserv_calls").isNotNull() & F.col("first.custserv_calls").isNotNull(), more_calls).otherwise(0))
    at_risk = (F.col("avg_mos_7d") < 2.0) & (F.col("custserv_calls_7d") >= 2)
    return found.select(
        "phone_number", F.col("day").alias("date"), "avg_mos_7d", "custserv_calls_7d", F.col("state.charge").alias("daily_charge_eur"),
        F.coalesce(F.col("state.churn") & ~F.col("last.churn"), F.lit(False)).alias("is_churned"),
        F.when(at_risk, days_ahead * F.col("state.charge")).otherwise(0.0).alias("revenue_at_risk_eur"),
    )


def storm_effect(states: DataFrame, calls: DataFrame, logs: DataFrame, periods: dict[str, tuple[dt.date, dt.date]]) -> DataFrame:
    """Churn, support calls and call quality of each period, by the days on which a customer was exposed in the last one."""
    ends = {last: name for name, (_, last) in periods.items()}
    final = F.col("log_day").between(*map(F.lit, list(periods.values())[-1]))
    exposed = daily_exposure(logs).where(final & F.col("exposed")).groupBy("phone_number").agg(F.count("*").cast("int").alias("exposed_days"))

    def named(day: Column, within: bool) -> Column:
        """The period that a day ends, or lies in."""
        cases = [F.when(day.between(F.lit(a), F.lit(b)) if within else day == F.lit(b), F.lit(ends[b])) for a, b in periods.values()]
        return F.coalesce(*cases)

    tests = calls.withColumn("period", named(F.to_date("date_of_test"), True)).where("period is not null").groupBy("phone_number", "period").agg(
        F.count("*").alias("tests"), F.count_if(~F.col("result")).alias("dropped"), F.sum(F.col("mos").cast("decimal(28,18)")).alias("mos_sum"), F.count("mos").alias("scored"),
    )
    customers = states_as_of(states, list(ends)).withColumn("period", named(F.col("as_of"), False))
    joined = customers.join(exposed, "phone_number", "left").join(tests, ["phone_number", "period"], "left")
    return joined.groupBy(F.coalesce("exposed_days", F.lit(0)).alias("exposed_days"), "period").agg(
        F.count("*").alias("customers"),
        F.count_if("churn").alias("churned"),
        exact_mean(F.col("custserv_calls")).alias("mean_support_calls"),
        F.coalesce(F.sum("tests"), F.lit(0)).alias("call_tests"),
        F.coalesce(F.sum("dropped"), F.lit(0)).alias("dropped_tests"),
        F.when(F.sum("scored") > 0, F.sum("mos_sum").cast("double") / F.sum("scored")).alias("mean_mos"),
    )

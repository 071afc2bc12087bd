"""The customer-day mart kept up to date by nightly runs.

A run sees the rows that have landed so far and recomputes only the days that
tonight's rows touch, up to three days back. The files of all other days stay in
use as they are, so their billing values are those known when they were last
computed. Repeating a run changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.plans.feeds import CALL_TESTS, CDR, NETWORK_LOGS
from stormlake.plans.marts import customer_days
from stormlake.plans.silver import silver_rows
from stormlake.sources.published import PublishedTable

#: How many days late a row may land and still count.
DAYS_LATE = 3


def run_night(mart: PublishedTable, cdr: DataFrame, calls: DataFrame, logs: DataFrame, night: dt.date) -> list[dt.date]:
    """Recompute the days that rows landed on ``night`` touch; returns these days.

    ``cdr``, ``calls`` and ``logs`` are typed cells with their ``landing_day``.
    Only the recent measurements and tests are cleaned, as older days stay.
    """
    landed = F.col("landing_day").cast("date")
    first = night - dt.timedelta(days=DAYS_LATE)

    def recent(cells: DataFrame, time: str) -> DataFrame:
        return cells.where((landed <= F.lit(night)) & F.to_date(time).between(F.lit(first), F.lit(night)))

    tests = silver_rows(recent(calls, "date_of_test"), CALL_TESTS)
    measured = silver_rows(recent(logs, "timestamp_log"), NETWORK_LOGS)
    new = [df.where(landed == F.lit(night)).select(F.to_date(time).alias("day")) for df, time in ((tests, "date_of_test"), (measured, "timestamp_log"))]
    days = sorted(r["day"] for r in new[0].union(new[1]).distinct().collect())  # four at most
    if days:
        tests, measured = (df.where(F.to_date(time).isin(days)) for df, time in ((tests, "date_of_test"), (measured, "timestamp_log")))
        customers = silver_rows(cdr.where(landed <= F.lit(night)), CDR)
        rows = customer_days(customers, tests, measured).withColumn("run_day", F.lit(night))
        mart.publish_parts(rows, "data_referencia", [str(d) for d in days])
    return days


def run_nights(mart: PublishedTable, cdr: DataFrame, calls: DataFrame, logs: DataFrame) -> DataFrame:
    """One run for each day on which anything landed, in order; returns the mart after the last."""
    landings = [df.select(F.col("landing_day").cast("date").alias("night")) for df in (cdr, calls, logs)]
    nights = landings[0].union(landings[1]).union(landings[2]).where("night is not null").distinct()
    for row in nights.orderBy("night").toLocalIterator():
        run_night(mart, cdr, calls, logs, row["night"])
    return mart.read()

"""Top-1-per-key and exact-duplicate operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The last row per key under ``order`` (given ascending); null keys form one group.

    Written as ``row_number() == 1``, which Spark plans with a partial
    per-partition top-1 before the shuffle, so a hot key costs one row per
    map task rather than all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def desc_order(*cols: str) -> list[Column]:
    """Descending order on raw read position, for 'last in read order'."""
    return [F.col(c).desc_nulls_last() for c in cols]


def distinct_with_copies(df: DataFrame, cols: list[str], name: str = "copies") -> DataFrame:
    """One row per distinct combination of ``cols`` (nulls equal), with its copy count."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def latest_snapshot(
    df: DataFrame, keys: list[str], date_col: str = "snapshot_date", tie: str = "silver_row_id"
) -> DataFrame:
    """Newest located snapshot per key; unparseable dates count as 1900-01-01, ties by lowest id."""
    located = df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    day = F.coalesce(snapshot_day(F.col(date_col)), F.lit("1900-01-01").cast("date"))
    return keep_last(located, keys, [day.desc(), F.col(tie).asc()])


def snapshot_day(c: Column) -> Column:
    """A 'YYYY-MM-DD' text as a date, null when it is not a valid date of that form."""
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_make_timestamp_ntz(
            F.substring(c, 1, 4).try_cast("int"),
            F.substring(c, 6, 2).try_cast("int"),
            F.substring(c, 9, 2).try_cast("int"),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        ).cast("date"),
    )

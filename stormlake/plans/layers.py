"""Lazy access to the silver layer built from a folder of landed tables.

Parsing is the dearest step, so a feed is parsed once and its typed cells are
pinned in the checkpoint folder; the raw text is stored beside them only for
jobs that report it. Jobs that show no ids take ``rows``, which are neither
sorted nor stored again. The numbered tables are built at most once each.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.operators.rowid import sort_key, with_row_id
from stormlake.plans import silver
from stormlake.plans.feeds import CALL_TESTS, CDR, NETWORK_LOGS, TOWERS, FeedSpec
from stormlake.plans.marts import FACT_CARRY
from stormlake.session import configure, pin
from stormlake.sources.tables import read_feed, read_table, with_source_lines


class SilverLayer:
    def __init__(self, spark: SparkSession, base: str):
        configure(spark)
        self.spark = spark
        self.base = base
        self._cells: dict[str, DataFrame] = {}
        self._typed: dict[str, DataFrame] = {}
        self._checked: set[str] = set()

    def raw(self, spec: FeedSpec) -> DataFrame:
        """The raw rows of a feed, every cell as text."""
        return read_table(self.spark, self.base, spec.table)

    def _pinned(self, spec: FeedSpec, unwanted: list[str]) -> DataFrame:
        return pin(silver.feed_cells(self.raw(spec), spec).drop(*unwanted))

    def cells(self, spec: FeedSpec) -> DataFrame:
        """Every landed row of a feed: raw text, typed cells and what was destroyed."""
        if spec.feed not in self._cells:
            self._cells[spec.feed] = self._pinned(spec, [])
        return self._cells[spec.feed]

    def typed(self, spec: FeedSpec) -> DataFrame:
        """Every landed row of a feed, typed, before its loss check."""
        if spec.feed not in self._typed:
            known = self._cells.get(spec.feed)
            self._typed[spec.feed] = self._pinned(spec, [f"raw_{c}" for c in spec.raw_columns]) if known is None else known
        return self._typed[spec.feed]

    def rows(self, spec: FeedSpec) -> DataFrame:
        """Silver rows of a feed without ids, after its loss check."""
        if spec.feed not in self._checked:
            silver.enforce_loss_limit(silver.loss_report(self.typed(spec), spec))
            self._checked.add(spec.feed)
        return silver.silver_rows(self.typed(spec), spec)

    @cached_property
    def cdr(self) -> DataFrame:
        return silver.numbered(self.rows(CDR), CDR)

    @cached_property
    def logs(self) -> DataFrame:
        return silver.numbered(self.rows(NETWORK_LOGS), NETWORK_LOGS)

    @cached_property
    def calls(self) -> DataFrame:
        return silver.numbered(self.rows(CALL_TESTS), CALL_TESTS)

    @cached_property
    def towers(self) -> DataFrame:
        return silver.numbered(self.rows(TOWERS), TOWERS)

    @cached_property
    def numbered_measurements(self) -> DataFrame:
        """What the marts read of the radio logs, with the ids of the silver table."""
        order = silver.SILVER_TABLES[NETWORK_LOGS.feed].order
        rows = self.rows(NETWORK_LOGS).select(*dict.fromkeys(["latitude", "longitude", *FACT_CARRY, *order]))
        return with_row_id(rows, sort_key(*order), "silver_row_id").select("silver_row_id", "latitude", "longitude", *FACT_CARRY)

    @cached_property
    def measurements(self) -> DataFrame:
        """What the marts read of the radio logs, with ids that are unique but follow no order.

        The ids stay the same at every use, as they number the pinned cells where these lie.
        """
        rows = self.rows(NETWORK_LOGS).select("latitude", "longitude", *FACT_CARRY)
        return rows.withColumn("silver_row_id", F.monotonically_increasing_id())


class BronzeFileLayer(SilverLayer):
    """The silver layer built from delimited files, ``<base>/<feed>``, instead of loaded tables."""

    def raw(self, spec: FeedSpec) -> DataFrame:
        rows = read_feed(self.spark, f"{self.base}/{spec.feed}", list(spec.raw_columns))
        return rows.withColumnRenamed("read_position", "src_line")

    def _pinned(self, spec: FeedSpec, unwanted: list[str]) -> DataFrame:
        return with_source_lines(super()._pinned(spec, unwanted), "src_line")

"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.session import scratch_path

#: ASCII white space; everything between two runs of it is a word.
SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
#: Most ids that are sent to every executor; longer lists are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared checkpoint folder and read back.

    Later steps then see the same rows, and a lost executor costs no more than
    the tasks that it was running.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The words of a text in order; null counts as empty."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def fold_of(doc_id: Column, folds: int) -> Column:
    """A document's fold, 0 to ``folds`` - 1, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """``doc_id, text, label`` of about ``bound`` labelled documents at most, to fit a classifier on.

    Documents are drawn by a hash of their id, so the same ones come back on
    every run. Labels without an id or value are left out, and an id that is
    labelled more than once counts with its smallest value.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label"))
    total = known.count()
    if total > bound:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * bound / total))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``ids`` (a pinned, distinct list)."""
    small = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if small else ids, "doc_id", "left_anti").select(docs.columns)

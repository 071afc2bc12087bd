"""Readers for the landed lakehouse tables and for bronze CSV feed folders."""

from __future__ import annotations

import csv
import io
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlake.session import pin

#: Reads cell text as it was written. A cell without quotes would be read as the null mark, which no text holds, so "" stays an empty text.
CELL_TEXT = {"escape": '"', "multiLine": True, "nullValue": "\x01"}
#: Most files whose columns are sent to every executor; those of more files are joined by a shuffle.
BROADCAST_FILES = 500_000


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed table, ``<base>/<name>.parquet``; columns are pruned and filters pushed by the scan."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def normalize_header(name: str, style: str) -> str:
    """Header rules of the bronze feeds: trim, lower-case, and per-feed separators."""
    n = name.strip()
    if style == "cdr":
        n = n.replace(" ", "_")
    elif style == "call_tests":
        n = n.replace(" ", "_").replace("/", "_").replace("(", "").replace(")", "")
    return n.lower()


def file_headers(spark: SparkSession, path: str, sep: str, style: str = "plain") -> DataFrame:
    """``file, names``: the normalised header of every ``*.csv`` file under ``path``.

    Tasks open the files and read no further than their first record.
    """

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = []
            for file in batch["path"]:
                system, place = _open(file)
                with system.open_input_stream(place) as stream, io.TextIOWrapper(stream, "utf-8-sig", newline="") as text:
                    names.append([normalize_header(n, style) for n in next(csv.reader(text, delimiter=sep), [])])
            yield pd.DataFrame({"file": batch["file"], "names": names})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path)
    return files.select("path", F.col("_metadata.file_path").alias("file")).mapInPandas(heads, "file string, names array<string>")


def _open(path: str) -> tuple[FileSystem, str]:
    """The file system of a Hadoop path, and the path there, in which escaped characters stay as they are."""
    scheme, root, place = re.match(r"^(?:([a-z0-9]+):)?(//[^/]*)?(/.*)$", path).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), place
    system, start = FileSystem.from_uri(f"{re.sub('^s3[an]$', 's3', scheme)}:{root}/")
    return system, start.rstrip("/") + place


def read_feed(spark: SparkSession, path: str, columns: list[str], sep: str = ";", style: str = "plain", renames: dict[str, str] | None = None) -> DataFrame:
    """``columns`` of all ``*.csv`` files under ``path`` as exact text, found by each file's own header.

    Files may order their columns differently; of a name that a header repeats
    the last column counts. ``renames`` maps header names to column names. Each
    row has its ``src_file`` (a partition folder's value, else the file's path)
    and a ``read_position`` that rises through a file: see ``with_source_lines``.
    """
    headers = pin(file_headers(spark, path, sep, style))
    width, files = headers.agg(F.max(F.size("names")), F.count("*")).first()
    if not files:
        raise FileNotFoundError(f"no .csv files under {path}")
    back = {new: old for old, new in (renames or {}).items()}
    wanted = {c: F.size("names") - F.array_position(F.reverse("names"), back.get(c, c)) for c in columns}
    places = headers.select("file", *[F.when(F.array_contains("names", back.get(c, c)), at.cast("int")).alias(f"at_{c}") for c, at in wanted.items()])
    missing = places.where(" or ".join(f"`at_{c}` is null" for c in columns)).first()
    if missing:
        raise ValueError(f"required columns missing from {missing['file']}: {[c for c in columns if missing[f'at_{c}'] is None]}")

    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    raw = spark.read.schema(schema).options(header=True, enforceSchema=True, sep=sep, pathGlobFilter="*.csv", **CELL_TEXT).csv(path)
    source = F.col("src_file") if "src_file" in raw.columns else F.col("_metadata.file_path")
    rows = raw.select(F.array(*schema.names).alias("cells"), F.col("_metadata.file_path").alias("file"), source.alias("src_file"), F.monotonically_increasing_id().alias("read_position"))
    placed = rows.join(F.broadcast(places) if files <= BROADCAST_FILES else places, "file")
    return placed.select(*[F.get("cells", F.col(f"at_{c}")).alias(c) for c in columns], "src_file", "read_position")


def with_source_lines(df: DataFrame, position: str = "read_position") -> DataFrame:
    """Number the rows of each file from 2, as line 1 is the header, in place of their read position.

    ``df`` must be pinned. A file is read by one task, so its positions have no
    gaps, and the first one of each file is all that is needed to number the rest.
    """
    firsts = df.groupBy("src_file").agg(F.min(position).alias("_first"))
    numbered = df.join(F.broadcast(firsts) if firsts.count() <= BROADCAST_FILES else firsts, "src_file")
    return numbered.withColumn("src_line", F.col(position) - F.col("_first") + 2).select(*dict.fromkeys([*(c for c in df.columns if c != position), "src_line"]))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project, order and type columns for a target table; absent columns become typed nulls."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)

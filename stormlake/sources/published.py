"""Tables that readers only ever see whole.

Every publication writes new files beside the old ones and then adds one small
commit record that names them. A reader resolves the newest record, so it finds
the former table or the new one, wherever a writer may have stopped. Records are
numbered and put in place by a rename that fails if the name is taken, so of two
writers at once one fails. Files of earlier versions stay, for readers that still
use them and for going back; the storage's own retention rules clear them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class PublishedTable:
    """A Parquet table at ``path`` that is replaced in one step, whole or by parts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._hadoop.Path(path).getFileSystem(self._conf)

    def _names(self, folder: str) -> list[str]:
        at = self._hadoop.Path(f"{self.path}/{folder}")
        return sorted(s.getPath().getName() for s in self._fs.listStatus(at)) if self._fs.exists(at) else []

    def _commits(self) -> list[str]:
        return [n for n in self._names("commits") if n.endswith(".json") and not n.startswith(".")]

    def _latest(self) -> dict | None:
        names = self._commits()
        if not names:
            return None
        stream = self._fs.open(self._hadoop.Path(f"{self.path}/commits/{names[-1]}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def exists(self) -> bool:
        return bool(self._commits())

    def read(self) -> DataFrame:
        """The newest version, whole."""
        record = self._latest()
        if record is None:
            raise FileNotFoundError(f"nothing is published at {self.path}")
        schema = T.StructType.fromJson(record["schema"])
        folders = [f"{self.path}/{folder}" for folder in record["parts"].values()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        return (reader.option("basePath", folders[0]) if len(folders) == 1 else reader).parquet(*folders)

    def _commit(self, number: int, record: dict) -> None:
        """Add a record in one step; fails if another writer has added one with this number."""
        name = f"{number:020d}.json"
        draft = self._hadoop.Path(f"{self.path}/commits/.{uuid.uuid4().hex}")
        stream = self._fs.create(draft)
        stream.write(bytearray(json.dumps(record).encode()))
        stream.close()
        context = self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)
        options = self.spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        context.rename(self._fs.makeQualified(draft), self._fs.makeQualified(self._hadoop.Path(f"{self.path}/commits/{name}")), options)

    def publish(self, df: DataFrame, check: Callable[[DataFrame], object] | None = None, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Replace the table whole. ``check`` gets the finished rows as stored, and stops the publication by raising."""
        number, folder = len(self._commits()), f"data/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        if check:
            check(self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}"))
        self._commit(number, {"schema": df.schema.jsonValue(), "parts": {"": folder}})
        return self.read()

    def publish_parts(self, df: DataFrame, column: str, values: list[str]) -> DataFrame:
        """Replace the parts in which ``column``, as text, has one of ``values`` by the rows of ``df``; all other files stay in use."""
        number, folder, record = len(self._commits()), f"data/{uuid.uuid4().hex}", self._latest()
        df.withColumn("__part", df[column].cast("string")).write.partitionBy("__part").parquet(f"{self.path}/{folder}")
        written = {unquote(n.removeprefix("__part=")): f"{folder}/{n}" for n in self._names(folder) if n.startswith("__part=")}
        if written.keys() - set(values):
            raise ValueError(f"rows for parts that are not to be replaced: {sorted(written.keys() - set(values))}")
        kept = {value: part for value, part in (record["parts"] if record else {}).items() if value not in values}
        self._commit(number, {"schema": df.schema.jsonValue(), "parts": kept | written})
        return self.read()

"""Web pages in WARC archives, and an index that finds single captures in them.

``archive_pages`` writes every page as a compressed record. Pages with the same
long payload are written once: the others are ``revisit`` records that refer to
it. The index has two levels. Captures are sorted by URL key, with the host
reversed so that a site's pages stand together, and written in compressed blocks;
a small directory holds the first key of every block. A look-up searches the
directory, reads one block, searches that, and reads the one record it wants.

Rows without ``page_id`` are left out. A null URL counts as empty, as does a null
payload. Repeated rows are captures of their own, of which none revisits another
with the same id. Further columns are ignored, and an empty table gives an index
in which nothing is found. Archives are written where all executors can reach
them; files of tasks that were repeated are in no index.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlake.llm.common import BROADCAST_IDS, stored

#: A payload of fewer bytes is written again rather than referred to.
SHORTEST_REVISIT = 1000
#: An archive is closed, and the next one begun, beyond this size.
ARCHIVE_BYTES = 1 << 30
#: Captures in a block of the index.
BLOCK_LINES = 1000
#: Bytes of payload that a task hands on at once.
BATCH_BYTES = 1 << 23

URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
CAPTURE = "url_key string, page_id long, record_type string, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, refers_to_url string, payload binary"


class Shard(NamedTuple):
    """One file of the index: its first entry, and where its directory lies."""

    first: tuple[str, int]
    file: str
    offset: int
    length: int


def url_key(url: Column) -> Column:
    """``com,example,www)/path?query`` for ``https://www.example.com/path?query#part``."""
    url = F.coalesce(url, F.lit(""))
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, URL, 1)), r"\.")), ",")
    path = F.regexp_extract(url, URL, 2)
    return F.concat(host, F.lit(")"), F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)))


def _open(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches, few at a time in memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, 128):
            yield from batch.slice(start, 128).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches whose payloads are of bounded size in sum."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("payload") or b"") + 200
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _head(first: str, fields: dict[str, object]) -> bytes:
    """A head of named fields, in which white space and control characters are escaped."""
    lines = (f"{name}: {re.sub('[\\x00-\\x1f\\x7f]', lambda c: f'%{ord(c[0]):02X}', str(value))}" for name, value in fields.items())
    return "\r\n".join([first, *lines, "", ""]).encode()


def record_bytes(page: dict, date: str) -> bytes:
    """One page as a compressed record; a page that ``refers_to`` another one has no body."""
    body = page["payload"] or b""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(body)})
    fields = {"WARC-Record-ID": f"<urn:page:{page['page_id']}>", "WARC-Date": date, "WARC-Target-URI": page["url"] or ""}
    if page["refers_to"] is None:
        fields |= {"WARC-Type": "response"}
        http += body
    else:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields |= {"WARC-Type": "revisit", "WARC-Profile": profile, "WARC-Refers-To": f"<urn:page:{page['refers_to']}>", "WARC-Refers-To-Target-URI": page["refers_to_url"] or ""}
    fields |= {"WARC-Payload-Digest": f"sha1:{page['digest']}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(http)}
    return gzip.compress(_head("WARC/1.1", fields) + http + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> dict:
    """The fields of one compressed record; a revisit has no payload of its own."""
    head, block = gzip.decompress(data).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)[1]

    def page(name: str) -> int | None:
        return int(fields[name][len("<urn:page:") : -1]) if name in fields else None

    return {
        "page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"), "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def write_records(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` to archives in ``folder``; returns where each capture lies."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.where("page_id is not null").select(F.col("page_id").cast("long"), "url", url_key(F.col("url")).alias("url_key"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    newest = F.max(F.struct(F.col("page_id").alias("refers_to"), F.col("url").alias("refers_to_url")))
    copied = pages.where(F.octet_length("payload") >= SHORTEST_REVISIT).groupBy("digest").agg(newest.alias("newest"), F.count("*").alias("n"))
    copied = stored(copied.where("n > 1").select("digest", "newest.*"), "repeated-payloads")
    pages = pages.join(F.broadcast(copied) if copied.count() <= BROADCAST_IDS else copied, "digest", "left")
    pages = pages.withColumn("refers_to", F.when(F.col("refers_to") != F.col("page_id"), F.col("refers_to")))
    date, schema = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), pa.schema([("url_key", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

    def captures(rows: Iterator[dict]) -> Iterator[dict]:
        out, offset = None, 0
        for row in rows:
            if out is None or offset > ARCHIVE_BYTES:
                if out:
                    out.close()
                file, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                system, path = _open(file)
                out = system.open_output_stream(path, compression=None)
            data = record_bytes(row, date)
            out.write(data)
            yield {"url_key": row["url_key"], "page_id": row["page_id"], "record_type": "response" if row["refers_to"] is None else "revisit", "file": file, "offset": offset, "length": len(data)}
            offset += len(data)
        if out:
            out.close()

    _make_folder(folder)
    return stored(pages.mapInArrow(lambda batches: _batches(captures(_rows(batches)), schema), CAPTURE), "captures")


def _make_folder(folder: str) -> None:
    system, path = _open(folder)
    system.create_dir(path, recursive=True)


def write_index(captures: DataFrame, folder: str) -> list[Shard]:
    """Write the captures as an index in ``folder``; returns one entry for each of its files."""
    schema = pa.schema([("url_key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, offset, directory, lines = f"{folder}/{uuid.uuid4().hex}.index", 0, [], []
        system, path = _open(file)
        rows = _rows(batches)
        first = next(rows, None)
        if first is None:
            return
        with system.open_output_stream(path, compression=None) as out:

            def write(entries: list) -> int:
                data = zlib.compress("\n".join(map(json.dumps, entries)).encode())
                out.write(data)
                return len(data)

            row = first
            while row:
                lines.append(list(row.values()))
                row = next(rows, None)
                if len(lines) == BLOCK_LINES or not row:
                    length = write(lines)
                    directory.append([*lines[0][:2], offset, length])
                    offset, lines = offset + length, []
            yield pa.RecordBatch.from_pylist([{"url_key": first["url_key"], "page_id": first["page_id"], "file": file, "offset": offset, "length": write(directory)}], schema)

    _make_folder(folder)
    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id", "file", "offset")
    shards = stored(ordered.mapInArrow(shard, "url_key string, page_id long, file string, offset long, length long"), "index-files")
    return sorted(Shard((r["url_key"], r["page_id"]), r["file"], r["offset"], r["length"]) for r in shards.collect())


class Files:
    """Range reads from files that stay open, the last few of them."""

    def __init__(self) -> None:
        self._file = lru_cache(16)(lambda file: FileSystem.open_input_file(*_open(file)))

    def read(self, file: str, offset: int, length: int) -> bytes:
        return self._file(file).read_at(length, offset)


class Finder:
    """Looks captures up in the files of an index."""

    def __init__(self, shards: list[Shard]) -> None:
        self.shards, self.files = shards, Files()
        self.entries = lru_cache(4)(self._entries)

    def _entries(self, file: str, offset: int, length: int) -> list[list]:
        return [json.loads(line) for line in zlib.decompress(self.files.read(file, offset, length)).decode().split("\n")]

    def find(self, key: str, page: int | None) -> Iterator[list]:
        """All captures of a URL key, or only those with the given page id."""
        low = (key, -(1 << 63) if page is None else page)
        start = max(bisect_left(self.shards, low, key=lambda s: s.first) - 1, 0)
        for shard in self.shards[start:]:
            directory = self.entries(*shard[1:])
            for block in directory[max(bisect_left(directory, low, key=lambda e: (e[0], e[1])) - 1, 0) :]:
                lines = self.entries(shard.file, *block[2:])
                for line in lines[bisect_left(lines, low, key=lambda e: (e[0], e[1])) :]:
                    if line[0] != key or page not in (None, line[1]):
                        return
                    yield line


class Archive(NamedTuple):
    """An index over archived pages."""

    shards: list[Shard]

    def locate(self, wanted: DataFrame) -> DataFrame:
        """Where the captures of the wanted pages lie; ``wanted`` has ``url`` and ``page_id``, null for all captures of the URL."""
        shards, schema = self.shards, pa.schema([("url_key", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = Finder(shards)
            lines = (line for row in _rows(batches) for line in finder.find(row["url_key"], row["page_id"]))
            return _batches((dict(zip(schema.names, line)) for line in lines), schema)

        keys = wanted.select(url_key(F.col("url")).alias("url_key"), F.col("page_id").cast("long")).distinct()
        return keys.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id").mapInArrow(find, CAPTURE)

    def read(self, located: DataFrame) -> DataFrame:
        """The records at the given places, as they are in the archives."""
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("refers_to_url", pa.string()), ("payload", pa.binary())])

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            files = Files()
            return _batches((parse_record(files.read(r["file"], r["offset"], r["length"])) for r in _rows(batches)), schema)

        places = located.select("file", "offset", "length")
        return places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)

    def fetch(self, wanted: DataFrame) -> DataFrame:
        """The wanted pages with their full payload; that of a revisit comes from the record that it refers to."""
        located = stored(self.locate(wanted), "located-captures")
        revisits = stored(self.read(located.where("record_type = 'revisit'")).drop("payload"), "revisits")
        referred = self.locate(revisits.select(F.col("refers_to_url").alias("url"), F.col("refers_to").alias("page_id")))
        payloads = self.read(referred.where("record_type = 'response'")).select(F.col("page_id").alias("refers_to"), "payload").dropDuplicates(["refers_to"])
        return self.read(located.where("record_type = 'response'")).unionByName(revisits.join(payloads, "refers_to"))


def archive_pages(pages: DataFrame, folder: str) -> Archive:
    """Write pages (``page_id, url, html``) to archives in ``folder``, and an index over them."""
    return Archive(write_index(write_records(pages, f"{folder}/pages"), f"{folder}/index"))

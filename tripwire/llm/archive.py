"""WARC archives of captured pages with a two-level index of their records.

Every record is a gzip member of its own, so that it can be read by its byte range.
The index sorts captures by a key with the host reversed, which puts the pages of a
domain next to each other, and stores them in compressed blocks of many lines. A
sparse directory keeps each block's first key and byte range. A lookup searches the
directory, reads one block, searches that, and reads the record's range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.common import materialise, prepare
from tripwire.session import work_path

# Pages have no capture time of their own.
CAPTURE_DATE = "1970-01-01T00:00:00Z"
_REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
# The directory has about this many entries at most, so its size is bounded; larger
# archives get longer blocks.
_DIRECTORY_ENTRIES = 50_000
_BLOCK_LINES = 1000


def reversed_host_key(url: str | None) -> str:
    """``https://www.Example.com:80/a?b`` becomes ``com,example,www)/a?b``; null becomes ``)``."""
    rest = re.sub(r"\A\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//|\A\s+", "", url or "")
    host, path = re.match(r"([^/?#]*)(.*)", rest, re.S).groups()
    host = re.sub(r":[0-9]*\Z", "", host.rpartition("@")[2]).lower().strip(".")
    parts = host.split(".")
    return f"{host if all(p.isdigit() for p in parts) else ','.join(reversed(parts))}){path}"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, with the full payload's length, and leaves the payload out."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = re.sub(r"[\s\x00-\x1f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = ["WARC/1.0", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:capture:{page_id}>",
             f"WARC-Date: {CAPTURE_DATE}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
             *([f"WARC-Refers-To: <urn:capture:{refers_to}>", f"WARC-Profile: {_REVISIT}"] if revisit else []),
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of a record; checks a stored payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: ([0-9]+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    refers_to = fields.get("WARC-Refers-To")
    return {"payload_bytes": size, "payload_digest": digest, "record_type": kind,
            "refers_to": int(refers_to.strip("<>").rpartition(":")[2]) if refers_to else None}


@dataclass
class Archive:
    """Where an archive lies, and its sparse directory, sorted by first key."""

    folder: str
    first: list[tuple[str, int]]
    blocks: list[tuple[str, int, int]]


class _Reader:
    """Byte ranges of the files of one folder; keeps the last file open."""

    def __init__(self, folder: str) -> None:
        self.fs, self.folder = FileSystem.from_uri(folder)
        self.name, self.file = "", None

    def read(self, name: str, start: int, size: int) -> bytes:
        if name != self.name:
            self.name, self.file = name, self.fs.open_input_file(f"{self.folder}/{name}")
        return self.file.read_at(size, start)


def _write_parts(folder: str, prefix: str, parts: Iterator[tuple[bytes, object]]) -> Iterator[tuple[object, str, int, int]]:
    """Write byte strings to one new file of this task attempt; yield what came with each, and its range.

    A repeated task writes a file of its own, and only the rows of the attempt that
    Spark accepts name a file.
    """
    task = TaskContext.get()
    name = f"{prefix}-{task.partitionId():05}-{task.taskAttemptId()}"
    fs, path = FileSystem.from_uri(folder)
    first = next(parts, None)
    if first is None:
        return
    fs.create_dir(path, recursive=True)
    start = 0
    with fs.open_output_stream(f"{path}/{name}") as out:
        for data, tag in (p for source in ([first], parts) for p in source):
            out.write(data)
            yield tag, name, start, len(data)
            start += len(data)


_MISSING = -(1 << 63)


def write_archive(spark: SparkSession, pages: DataFrame, least_bytes: int = 1000) -> Archive:
    """Write a record for each row of ``pages(page_id, url, html)`` and index them.

    The payload is the html in UTF-8, empty for null. Of records with equal payloads
    of at least ``least_bytes`` bytes the one with the largest id is stored in full
    and the others refer to it; shorter ones are always stored. A null url is an
    empty target. Rows repeated under one id become one full record and revisits of
    that id if they are long. The archive lies in the shared work folder.
    """
    prepare(spark)
    folder = work_path(spark, "archive")
    size, digest = F.octet_length("html"), F.sha1(F.col("html").cast("binary"))
    repeated = pages.filter(size >= least_bytes).groupBy(digest.alias("digest"), size.alias("size")).agg(
        F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    repeated = materialise(spark, repeated, "repeated")
    given = pages.select("page_id", "url", "html", digest.alias("own_digest")).join(
        repeated, F.col("own_digest") == F.col("digest"), "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("keeper"), F.col("keeper")).alias("refers_to"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def records() -> Iterator[tuple[bytes, object]]:
            for frame in frames:
                for page_id, url, html, refers_to in zip(frame["page_id"], frame["url"], frame["html"], frame["refers_to"]):
                    ids = [None if pd.isna(x) else int(x) for x in (page_id, refers_to)]
                    payload = (html or "").encode("utf-8", "surrogatepass")
                    data = gzip.compress(_record(ids[0], url, payload, ids[1]), 6, mtime=0)
                    yield data, (reversed_host_key(url), _MISSING if ids[0] is None else ids[0])

        rows = [(*tag, *place) for tag, *place in _write_parts(folder, "records", records())]
        yield pd.DataFrame(rows, columns=["key", "page_id", "file", "start", "size"])

    # Ids travel as text: pandas would turn a column with nulls into floating point.
    as_text = given.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    captures = materialise(spark, as_text.mapInPandas(
        write, "key string, page_id long, file string, start long, size long"), "captures")
    return _write_index(spark, captures, folder)


def _write_index(spark: SparkSession, captures: DataFrame, folder: str) -> Archive:
    lines = max(_BLOCK_LINES, -(-captures.count() // _DIRECTORY_ENTRIES))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def blocks() -> Iterator[tuple[bytes, object]]:
            held: list[list] = []
            for frame in frames:
                held += frame.values.tolist()
                while len(held) >= lines:
                    yield _pack(held[:lines])
                    held = held[lines:]
            if held:
                yield _pack(held)

        rows = [(*tag, *place) for tag, *place in _write_parts(folder, "index", blocks())]
        yield pd.DataFrame(rows, columns=["key", "page_id", "file", "start", "size"])

    def _pack(part: list[list]) -> tuple[bytes, object]:
        return zlib.compress(json.dumps(part).encode()), (part[0][0], part[0][1])

    directory = materialise(spark, captures.repartitionByRange("key", "page_id").sortWithinPartitions(
        "key", "page_id").mapInPandas(write, captures.schema), "directory").collect()
    # Python compares strings by code point, as Spark does by UTF-8 bytes.
    entries = sorted(((r["key"], r["page_id"]), (r["file"], r["start"], r["size"])) for r in directory)
    return Archive(folder, [k for k, _ in entries], [b for _, b in entries])


def read_captures(spark: SparkSession, archive: Archive, wanted: DataFrame) -> DataFrame:
    """Look up ``wanted(url, page_id)`` in the index and read the records found.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` for every record of each different wanted pair; pairs that the
    archive lacks give no row.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(archive)
    key = F.udf(reversed_host_key, "string", useArrow=True)
    pairs = wanted.select(key("url").alias("key"), F.coalesce("page_id", F.lit(_MISSING)).alias("page_id")).distinct()

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, reader, at, block = shared.value, _Reader(shared.value.folder), -1, []
        for frame in frames:
            rows = []
            for pair in zip(frame["key"], frame["page_id"].tolist()):
                # The last block that begins before the pair, and those that begin with it.
                for i in range(max(0, bisect_left(index.first, pair) - 1), bisect_right(index.first, pair)):
                    if i != at:
                        at, block = i, json.loads(zlib.decompress(reader.read(*index.blocks[i])))
                    j = bisect_left(block, [*pair])
                    while j < len(block) and (block[j][0], block[j][1]) == pair:
                        rows.append(block[j][1:])
                        j += 1
            yield pd.DataFrame(rows, columns=["page_id", "file", "start", "size"])

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = _Reader(shared.value.folder)
        for frame in frames:
            rows = [{"page_id": i, **parse_record(gzip.decompress(reader.read(file, start, size)))}
                    for i, file, start, size in zip(frame["page_id"], frame["file"], frame["start"].tolist(), frame["size"].tolist())]
            out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield out.astype({"refers_to": "Int64"})

    found = pairs.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInPandas(
        find, "page_id long, file string, start long, size long")
    records = found.repartitionByRange("file", "start").sortWithinPartitions("file", "start").mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    return records.withColumn("page_id", F.when(F.col("page_id") != _MISSING, F.col("page_id")))

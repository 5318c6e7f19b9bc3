"""Web archives with a capture index of two levels.

Pages are written as WARC records, each a gzip member of its own, one file per
task.  The index lists all captures by URL key (reversed host first) in
range-partitioned files of compressed blocks; a file ends in a sparse directory of
its blocks' first keys.  A look-up finds the index file by its key range, the
block by binary search in the directory, and reads just the record's bytes from
the archive.

Of pages with equal payloads, the one with the smallest id is stored as a
response; the others are revisits that refer to it.

Defined results: a NULL html is an empty payload; NULL or malformed URLs have
keys too and are found by them; rows that repeat the smallest id of a payload are
all stored as responses; among pages without any id, all are responses.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import struct
import zlib
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propline.llm.files import create, open_input, output_folder
from propline.llm.rows import with_small
from propline.llm.urls import url_key
from propline.sources.store import checkpoint_dir
from propline.sources.tables import read_table

BLOCK_LINES = 1000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page: dict, payload: bytes) -> bytes:
    """One WARC record; a revisit keeps the HTTP header alone."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{page['page_id']}>", "WARC-Date": UNKNOWN_DATE}
    if page["url"] is not None:
        # Line breaks and spaces can't stand in a header.
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
    body = http + payload
    if page["refers_to"] is not None:
        head |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE,
                 "WARC-Refers-To": f"<urn:page:{page['refers_to']}>"}
        body = http
    head |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
             "Content-Length": str(len(body))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """What a record says of its page; a response's payload is measured anew."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    http, payload = body.split(b"\r\n\r\n", 1)
    number = lambda urn: None if urn == "<urn:page:None>" else int(urn[10:-1])
    out = {"page_id": number(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"], "refers_to": None}
    if out["record_type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return out | {"refers_to": number(fields["WARC-Refers-To"]), "payload_bytes": size,
                      "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")}
    return out | {"payload_bytes": len(payload),
                  "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html``; returns a row per capture:
    ``key``, ``path``, ``at`` and ``size`` of its record."""
    checkpoint_dir(pages.sparkSession)
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"),
                        url_key(F.col("url")).alias("key"))
    known = (rows.where(F.octet_length("html") >= least_bytes).groupBy(F.sha1("html").alias("same"))
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint())
    judged = with_small(rows, known, F.sha1("html") == F.col("same")).select(
        "page_id", "url", "html", "key", F.expr("CASE WHEN NOT page_id <=> first THEN first END").alias("refers_to"))

    def write(batches):
        path, stream, at = None, None, 0
        for batch in batches:
            where = []
            for page in batch.to_pylist():
                if stream is None:
                    path, stream = create(folder, ".warc.gz")
                data = gzip.compress(record(page, page["html"]), 4, mtime=0)
                stream.write(data)
                where.append((page["key"], path, at, len(data)))
                at += len(data)
            if where:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*where)], ["key", "path", "at", "size"])
        if stream:
            stream.close()

    return judged.mapInArrow(write, "key string, path string, at bigint, size bigint").checkpoint()


def tasks(df: DataFrame) -> int:
    """Keys are short, but what they stand for isn't: they must not be gathered
    in few tasks."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def write_index(captures: DataFrame, folder: str) -> list[dict]:
    """Index files in the order of keys, a dict each: ``path``, ``first`` and
    ``last`` key."""
    def write(batches):
        lines, directory, at, path, stream, last = [], [], 0, None, None, None

        def flush():
            nonlocal at
            data = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            stream.write(data)
            directory.append((lines[0][0], at, len(data)))
            at += len(data)
            lines.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if stream is None:
                    path, stream = create(folder, ".index")
                lines.append(row)
                last = row[0]
                if len(lines) == BLOCK_LINES:
                    flush()
        if stream:
            if lines:
                flush()
            data = zlib.compress(json.dumps(directory).encode())
            stream.write(data + struct.pack("<q", len(data)))
            stream.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [path],
                                              "first": [directory[0][0]], "last": [last]})

    # Equal keys are told apart by their place, so a page captured very often fills several files.
    ordered = captures.repartitionByRange(tasks(captures), "key", "path", "at").sortWithinPartitions("key", "path", "at")
    written = ordered.mapInArrow(write, "part bigint, path string, first string, last string").checkpoint()
    return [r.asDict() for r in written.sort("part").collect()]  # a row per file


class IndexFile:
    def __init__(self, path: str):
        self.file = open_input(path)
        size = self.file.size()
        n, = struct.unpack("<q", self.file.read_at(8, size - 8))
        self.directory = json.loads(zlib.decompress(self.file.read_at(n, size - 8 - n)))
        self.keys = [key for key, _, _ in self.directory]
        self.block = lru_cache(2)(self.read_block)

    def read_block(self, number: int) -> tuple[list, list]:
        _, at, size = self.directory[number]
        lines = list(map(json.loads, zlib.decompress(self.file.read_at(size, at)).decode().split("\n")))
        return [line[0] for line in lines], lines

    def captures(self, key: str):
        """Places (path, at, size) of all records with this key."""
        number = max(0, bisect.bisect_left(self.keys, key) - 1)
        while number < len(self.keys) and self.keys[number] <= key:
            keys, lines = self.block(number)
            for line in lines[bisect.bisect_left(keys, key):bisect.bisect_right(keys, key)]:
                yield line[1:]
            number += 1


def look_up(keys: DataFrame, index: list[dict]) -> DataFrame:
    """Records of all captures whose key is in ``keys`` (column ``key``)."""
    firsts, lasts = [f["first"] for f in index], [f["last"] for f in index]

    def route(batches):
        for batch in batches:
            found = [(number, key) for key in batch.column(0).to_pylist()
                     for number in range(bisect.bisect_left(lasts, key), bisect.bisect_right(firsts, key))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["file", "key"])

    def read(batches):
        number, file, archive = None, None, lru_cache(32)(open_input)
        for batch in batches:
            out = []
            for wanted, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if wanted != number:
                    number, file = wanted, IndexFile(index[wanted]["path"])
                for path, at, size in file.captures(key):
                    out.append(parse(gzip.decompress(archive(path).read_at(size, at))))
            if out:
                yield pa.RecordBatch.from_pylist(out, RECORD)

    RECORD = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    routed = keys.select("key").distinct().mapInArrow(route, "file bigint, key string")
    return routed.repartitionByRange(tasks(keys), "file", "key").sortWithinPartitions("file", "key").mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, index them, and read each back by its URL."""
    pages, folder = read_table(spark, root, "pages"), output_folder(spark, "archive")
    index = write_index(write_archives(pages, folder), folder)
    return look_up(pages.select(url_key(F.col("url")).alias("key")), index)

"""Web pages as WARC archives, and archives as a table of payload chunks.

Pages with equal payloads are stored once: the one with the smallest id is a
``response`` record, the others are ``revisit`` records that refer to it.
Each task writes one archive of gzip members, a member per record, under a
name of its own; only archives that the finished tasks report are read, so a
lost or repeated task leaves no trace in the result.

Archives are read as a stream.  A payload becomes rows of at most
``CHUNK_BYTES``, numbered within their record, each with the size and digest
of the payload up to there, so no record is ever held whole.

Null payloads count as empty.  Repeated rows give a record each.  Rows
without an id refer to others but are never referred to.  An empty table
gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import new_folder, stored

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:page:"

CHUNKS = ("record_id long, record_type string, refers_to long, target_uri string, chunk int, data binary, "
          "size_so_far long, digest_so_far string, is_last boolean, payload_bytes long, payload_digest string")


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record_head(record_id: int | None, uri: str | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """The headers of a record, and the HTTP headers that open its block."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = refers_to is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{RECORD}{'' if record_id is None else record_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(uri or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if revisit:
        lines += [f"WARC-Refers-To: <{RECORD}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines.append(f"Content-Length: {len(http) + (0 if revisit else size)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(pages: DataFrame, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, html) as archives; returns their (path, records).

    Payloads below min_bytes are always stored in full.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1("html"))
    firsts = stored(rows.filter(F.octet_length("html") >= min_bytes).groupBy("sha1")
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
                    .select(F.col("sha1").alias("payload"), "first"), "first-pages")
    folder = new_folder(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name, n, out = f"{path}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page, url, html, sha1, first in zip(*batch.columns):
                out = out or system.open_output_stream(name, compression=None)
                page, first, payload = page.as_py(), first.as_py(), memoryview(html.as_buffer())
                refers_to = None if first is None or first == page else first
                packer = zlib.compressobj(1, wbits=31)
                out.write(packer.compress(record_head(page, url.as_py(), len(payload), base32(bytes.fromhex(sha1.as_py())),
                                                      refers_to, date)))
                for at in range(0, len(payload) if refers_to is None else 0, CHUNK_BYTES):
                    out.write(packer.compress(payload[at:at + CHUNK_BYTES]))
                out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                n += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name], "records": pa.array([n], pa.int64())})

    joined = rows.join(firsts, F.col("sha1") == F.col("payload"), "left").select("page_id", "url", "html", "sha1", "first")
    return stored(joined.mapInArrow(write, "path string, records long"), "archive-list").withColumn("folder", F.lit(folder))


def chunks_of(stream: io.BufferedIOBase, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The payload chunks of all records of an unpacked archive, as rows of CHUNKS."""

    def headers() -> dict[str, str]:
        found = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.strip().lower()] = value.strip()
        return found

    def number(value: str | None) -> int | None:
        value = (value or "").removeprefix(f"<{RECORD}").rstrip(">")
        return int(value) if value else None

    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record: {line[:80]!r}")
        head = headers()
        left = int(head["content-length"])
        start = stream.readline()
        http_lines, size = [start], len(start)
        while http_lines[-1] not in (b"\r\n", b""):
            http_lines.append(stream.readline())
            size += len(http_lines[-1])
        http = {k.strip().lower(): v.strip() for k, _, v in (x.decode("latin-1").partition(":") for x in http_lines[1:-1])}
        left -= size
        digest, total, chunk = hashlib.sha1(), 0, 0
        record = (number(head.get("warc-record-id")), head["warc-type"], number(head.get("warc-refers-to")),
                  head.get("warc-target-uri"))
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError("the archive ends inside a record")
            left -= len(data)
            total += len(data)
            digest.update(data)
            yield (*record, chunk, data, total, base32(digest.copy().digest()), not left,
                   int(http["content-length"]), head["warc-payload-digest"].removeprefix("sha1:"))
            chunk += 1
            if not left:
                break


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The payload chunks (CHUNKS) of written archives, one task per archive."""
    names = [x.split()[0] for x in CHUNKS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.string(),
             pa.bool_(), pa.int64(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, folder in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, _ = fs.FileSystem.from_uri(folder)
                rows, held = [], 0
                with io.BufferedReader(system.open_input_stream(path, compression="gzip"), 1 << 16) as stream:
                    for row in chunks_of(stream, chunk_bytes):
                        rows.append(row)
                        held += len(row[5]) + 200
                        if held >= BATCH_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return archives.select("path", "folder").repartition(max(1, archives.count())).mapInArrow(read, CHUNKS)

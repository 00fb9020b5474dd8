"""Writing web pages to WARC archives and reading archives back, record by record."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.tables import saved, shuffle_width
from lakesync.session import new_run_dir

VERSION = b"WARC/1.1\r\n"
READ_BYTES = 1 << 18
RECORD_ID = "urn:page:"
RECORDS = ("archive string, page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, intact boolean, payload binary")


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 date: str) -> bytes:
    """One record as its own gzip member.  A revisit has the HTTP headers of the full payload, but no payload."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    name = lambda i: f"<{RECORD_ID}{'' if i is None else i}>"
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id),
               "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}",
               "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        headers |= {"WARC-Refers-To": name(refers_to),
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = VERSION + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n"
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def gzip_members(read) -> Iterator[bytes]:
    """The decompressed gzip members of a stream; ``read(n)`` gives its next bytes.

    Only one member and one piece of input are held at a time.
    """
    unpacker, parts, rest = zlib.decompressobj(31), [], b""
    while True:
        piece = rest or read(READ_BYTES)
        if not piece:
            if parts:
                raise ValueError("the archive ends within a record")
            return
        parts.append(unpacker.decompress(piece))
        rest = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []


def parse_headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def parse_record(record: bytes) -> tuple:
    """The fields of ``RECORDS`` after ``archive``; ``intact`` tells whether lengths and digests are right."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = parse_headers(head)
    length = int(headers.get("content-length", -1))
    block = rest[:length]
    intact = (head.startswith(b"WARC/") and len(block) == length and rest[length:] == b"\r\n\r\n"
              and headers.get("warc-block-digest") in (None, f"sha1:{hashlib.sha1(block).hexdigest()}"))
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    size = int(parse_headers(http).get("content-length", len(payload)))
    kind = headers.get("warc-type")
    if kind == "response":
        intact = intact and len(payload) == size and digest == hashlib.sha1(payload).hexdigest()
    number = lambda name: int(text) if (text := headers.get(name, "").strip("<>").removeprefix(RECORD_ID)) else None
    return (number("warc-record-id"), headers.get("warc-target-uri"), kind, number("warc-refers-to"), size, digest,
            intact, payload if kind == "response" else None)


def write_archives(pages: DataFrame, date: str = "2026-01-01T00:00:00Z", revisit_bytes: int = 1000,
                   archive_bytes: int = 64 << 20) -> DataFrame:
    """Write a record for every page to ``.warc.gz`` files in the shared folder; returns ``archive, records``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored,
    and a null html is an empty payload.  Among equal payloads of at least
    ``revisit_bytes`` the page with the largest id is stored and the others
    refer to it.  Rows that repeat that id are all stored.  A task starts a
    new file after ``archive_bytes``; files of a task that failed are never
    listed.
    """
    folder = new_run_dir(pages.sparkSession, "warc")
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"),
                         F.sha1(payload).alias("digest"))
    stored = (pages.where(F.octet_length("payload") >= revisit_bytes).groupBy(F.col("digest").alias("of"))
              .agg(F.max("page_id").alias("stored_id")))
    planned = (pages.join(stored, F.col("digest") == F.col("of"), "left")
               .select("page_id", "url", "payload", "digest",
                       F.when(F.col("stored_id") != F.col("page_id"), F.col("stored_id")).alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        done, out, name, records, size = [], None, None, 0, 0
        for batch in batches:
            for row in zip(*batch.columns):
                if out is None:
                    name, records, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(name, compression=None)
                data = build_record(*(v.as_py() for v in row), date)
                out.write(data)
                records, size = records + 1, size + len(data)
                if size >= archive_bytes:
                    out.close()
                    done.append((f"{folder}/{name.rpartition('/')[2]}", records))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name.rpartition('/')[2]}", records))
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()),
                                          pa.array([d[1] for d in done], pa.int64())], names=["archive", "records"])

    return saved(planned.mapInArrow(write, "archive string, records long"), "warc_list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the files in column ``archive``, read from start to end by one task per file.

    A record is a gzip member; its content length frames the block, and block
    and payload are checked against their digests (``intact``).
    ``payload_bytes`` and ``payload_digest`` of a revisit describe the payload
    that it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [c.split() for c in RECORDS.split(", ")]
        types = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}

        def rows(found):
            return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(zip(*found), fields)],
                                              names=[n for n, _ in fields])

        for batch in batches:
            for name in batch.column("archive").to_pylist():
                store, path = fs.FileSystem.from_uri(name)
                found, size = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for record in gzip_members(stream.read):
                        found.append((name, *parse_record(record)))
                        size += len(record)
                        if size >= 8 << 20:
                            yield rows(found)
                            found, size = [], 0
                if found:
                    yield rows(found)

    width = shuffle_width(archives.sparkSession)
    return archives.select("archive").repartition(width).mapInArrow(read, RECORDS)

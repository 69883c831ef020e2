"""Web archives: writing pages as WARC records, and reading archives that may be damaged.

Each record is a gzip member of its own. Pages whose content was archived before
become revisit records that name the first page. The reader checks each record;
where a check fails it searches for the next gzip member or version line that
starts a valid record, goes on from there, and reports the bytes in between.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_work_dir
from starmart.sources.tables import read_table

GZIP = b"\x1f\x8b\x08"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
END = b"\r\n\r\n"
LEAST_SHARED_BYTES = 100
FILE_BYTES = 32_000_000


@dataclass
class Record:
    """A record that passed its checks, or (``error`` set) a range of bytes that holds none."""

    start: int
    end: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    error: str = ""


def format_record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a gzip member. Line breaks in header values become spaces."""
    lines = [f"{k}: {re.sub(r'[\r\n]+', ' ', v)}" for k, v in headers.items()]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + END + block + END) + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, revisits: int | None) -> bytes:
    """The record of one page: its payload as an HTTP response, or a revisit that only refers to one."""
    headers = {"WARC-Type": "response" if revisits is None else "revisit", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
               "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha256:{digest}",
               "X-Payload-Length": str(len(payload))}
    headers |= {k: str(v) for k, v in (("WARC-Target-URI", url), ("X-Page-Id", page_id), ("X-Refers-To-Page-Id", revisits))
                if v is not None}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    return format_record(headers, http + (payload if revisits is None else b""))


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """The gzip member at ``at``, unpacked, and its end. Raises ``zlib.error`` or ``ValueError``."""
    unpacker, parts, view = zlib.decompressobj(31), [], memoryview(data)
    while not unpacker.eof:
        if at >= len(data):
            raise ValueError("gzip member is cut off")
        parts.append(unpacker.decompress(view[at:at + 65536]))
        at += 65536
    return b"".join(parts), min(at, len(data)) - len(unpacker.unused_data)


def _parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, payload and end of the plain record at ``at``. Raises ``ValueError`` if a check fails."""
    head_end = data.find(END, at)
    if not START.match(data, at) or data[at:at + 5] != b"WARC/" or head_end < 0:
        raise ValueError("no record header")
    headers = dict(line.split(": ", 1) for line in data[at:head_end].decode().split("\r\n")[1:])
    start = head_end + 4
    end = start + int(headers["Content-Length"])
    if data[end:end + 4] != END:
        raise ValueError("record does not end where it says")
    payload = data[start:end].partition(END)[2] if "application/http" in headers.get("Content-Type", "") else data[start:end]
    digest = headers.get("WARC-Payload-Digest", "")
    if headers.get("WARC-Type") != "revisit" and digest.startswith("sha256:"):
        if hashlib.sha256(payload).hexdigest() != digest[7:]:
            raise ValueError("payload digest differs")
    return headers, payload, end + 4


def read_records(data: bytes) -> Iterator[Record]:
    """All records of an archive, plain or compressed, and the gaps between them that hold none."""
    at, bad_from, error = 0, None, ""
    while at < len(data):
        try:
            if data[at:at + 3] == GZIP:
                plain, end = _member(data, at)
                headers, payload, used = _parse(plain, 0)
                if used != len(plain):
                    raise ValueError("bytes after the record of a member")
            else:
                headers, payload, end = _parse(data, at)
        except (ValueError, KeyError, zlib.error) as problem:  # UnicodeDecodeError is a ValueError
            if bad_from is None:
                bad_from, error = at, str(problem)
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if bad_from is not None:
            yield Record(bad_from, at, error=error)
            bad_from = None
        yield Record(at, end, headers, payload)
        at = end
    if bad_from is not None:
        yield Record(bad_from, len(data), error=error)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that Spark names, on local, HDFS or object storage."""
    path = re.sub(r"^file:/+", "file:///", path)
    return fs.FileSystem.from_uri(path)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives under ``folder``; returns their list.

    Of the pages with one payload of at least 100 bytes, the smallest
    ``page_id`` is a response and the others revisit it; rows that share that id
    are all responses. NULL ``html`` is an empty payload. A task that is run
    again writes new files, and only those of the successful run are listed.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    first = (rows.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left").withColumn("revisits", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        store.create_dir(base, recursive=True)
        sink, name, files = None, "", []
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "revisits")), strict=True):
                page_id, url, text, digest, revisits = (x.as_py() for x in row)
                if sink is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    sink = store.open_output_stream(f"{base}/{name}", compression=None)
                sink.write(page_record(page_id, url, text.encode(), digest, revisits))
                if sink.tell() >= FILE_BYTES:
                    sink.close()
                    files.append(name)
                    sink = None
        if sink is not None:
            sink.close()
            files.append(name)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{f}" for f in files], pa.string())], ["file"])

    listed = f"{folder}/files"
    rows.select("page_id", "url", "html", "digest", "revisits").mapInArrow(write, "file string").write.parquet(listed)
    return spark.read.parquet(listed)


def read_archives(files: DataFrame) -> DataFrame:
    """Records and quarantined gaps of the archives in ``files`` (``file``), each file read by one task.

    ``file``, ``start``, ``end``, ``headers``, ``payload`` and, for a gap, ``error``.
    """
    schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                        ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary()), ("error", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["file"].to_pylist():
                store, name = _store(path)
                with store.open_input_file(name) as source:
                    data = source.read()
                rows, size = [], 0
                for r in read_records(data):
                    rows.append({"file": path, "start": r.start, "end": r.end, "headers": list(r.headers.items()),
                                 "payload": r.payload, "error": r.error or None})
                    size += len(r.payload)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.repartition(max(1, files.count())).mapInArrow(
        read, "file string, start long, end long, headers map<string, string>, payload binary, error string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back: one row per page record."""
    records = read_archives(write_archives(read_table(spark, data_dir, "pages"), new_work_dir(spark, "archives")))
    header = F.col("headers")
    response = header["WARC-Type"] == "response"
    return records.where("error is null").select(
        header["X-Page-Id"].cast("long").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(header["X-Payload-Length"].cast("long")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.substring_index(header["WARC-Payload-Digest"], ":", -1)).alias("payload_digest"),
        header["WARC-Type"].alias("record_type"), header["X-Refers-To-Page-Id"].cast("long").alias("refers_to"))

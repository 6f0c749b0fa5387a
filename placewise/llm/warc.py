"""Web archives: WARC records in ZIP packages, written and read in parallel.

A package is a ZIP file with two stored (uncompressed) members: the WARC file,
in which every record is a gzip member of its own, and an index of the records'
places.  Reading parses the ZIP directories, with their ZIP64 forms, finds the
members, and reads each record by its byte range, without unpacking anything.

Packages go through Spark's text writer and binary-file reader, so they can lie
on any file system that Spark can reach.  The writer ends each file with a line
feed; a package declares that byte as its ZIP comment.
"""

import base64
import gzip
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.common import table
from placewise.sources.storage import new_run_folder

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 16 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names an equal one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    head += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Headers, HTTP headers and payload of one WARC record."""
    def fields(text: bytes) -> dict:
        return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in text.decode().split("\r\n")[1:])}

    head, _, rest = data.partition(b"\r\n\r\n")
    headers = fields(head)
    http, _, payload = rest[: int(headers["content-length"])].partition(b"\r\n\r\n")
    return {"headers": headers, "http": fields(http), "payload": payload}


def build_package(records: list[tuple[int, bytes]]) -> bytes:
    """A ZIP package of ``(page_id, record)`` pairs, whose last byte is a line feed."""
    body, index = io.BytesIO(), []
    for page_id, record in records:
        member = gzip.compress(record, 6, mtime=0)
        index.append(json.dumps({"id": page_id, "offset": body.tell(), "length": len(member)}))
        body.write(member)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        package.writestr(zipfile.ZipInfo(RECORDS), body.getvalue())
        package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
        package.comment = b"\n"
    return out.getvalue()


Read = Callable[[int, int], bytes]


def stored_members(read: Read, size: int) -> dict[str, tuple[int, int]]:
    """``name -> (offset, length)`` of the stored members of a ZIP file of ``size`` bytes.

    ``read(offset, length)`` returns a byte range.  Counts and places too large
    for the plain directory are taken from its ZIP64 forms.
    """
    start = max(0, size - 22 - 0xFFFF)
    tail = read(start, size - start)
    at = tail.rfind(b"PK\x05\x06")
    while at >= 0 and at + 22 + struct.unpack_from("<H", tail, at + 20)[0] != len(tail):
        at = tail.rfind(b"PK\x05\x06", 0, at)
    if at < 0:
        raise ValueError("not a ZIP file")
    count, length, offset = struct.unpack_from("<HII", tail, at + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, offset):
        mark, _, end64 = struct.unpack("<4sIQ", read(start + at - 20, 16))
        if mark == b"PK\x06\x07":
            count, length, offset = struct.unpack_from("<QQQ", read(end64, 56), 32)
    directory, members, at = read(offset, length), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        place, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra, e = directory[at + 46 + name_size : at + 46 + name_size + extra_size], 0
        while e + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, e)
            if kind == 1:  # 64-bit values, only for the fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, e + 4))
                plain, packed, place = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, place))
            e += 4 + n
        if method == 0:
            local = read(place, 30)
            members[name] = (place + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
        at += 46 + name_size + extra_size + note_size
    return members


def read_records(read: Read, size: int) -> Iterator[tuple[int, dict]]:
    """Each record of a package, read by the range its index names."""
    members = stored_members(read, size)
    base, _ = members[RECORDS]
    for line in read(*members[INDEX]).decode().splitlines():
        entry = json.loads(line)
        yield entry["id"], parse_record(gzip.decompress(read(base + entry["offset"], entry["length"])))


def _packages(date: str, package_bytes: int):
    def run(batches):
        waiting, held, n, part = [], 0, 0, TaskContext.get().partitionId()

        def package():
            return pa.RecordBatch.from_pydict({"package": [f"{part:06d}-{n:06d}"], "content": pa.array([build_package(waiting)[:-1]], pa.binary())})

        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(4))):
                page_id, url, payload, refers_to = (v.as_py() for v in row)
                waiting.append((page_id, build_record(page_id, url, payload, refers_to, date)))
                held += len(waiting[-1][1])
                if held >= package_bytes:
                    yield package()
                    waiting, held, n = [], 0, n + 1
        if waiting:
            yield package()

    return run


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", package_bytes: int = PACKAGE_BYTES) -> None:
    """Write one WARC record per row into ZIP packages under ``path``, a folder that must not exist.

    Of rows with equal payloads of at least ``revisit_bytes`` bytes, that with
    the smallest id keeps the payload; the others become revisit records that
    refer to it.  A null payload is empty, a null URL leaves its header out.
    Repeated ids give a record each.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    first = rows.where(F.length("payload") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(first.select("digest", "first"), "digest", "left").select(
        "page_id", "url", "payload", F.when((F.col("first") != F.col("page_id")) & (F.length("payload") >= revisit_bytes), F.col("first")).alias("refers_to"))
    packages = rows.mapInArrow(_packages(date, package_bytes), "package string, content binary")
    packages.select("package", F.col("content").cast("string")).write.partitionBy("package").text(path)


def _scan(batches):
    for batch in batches:
        for content in batch.column(0):
            data = content.as_buffer()
            out = {"page_id": [], "url": [], "record_type": [], "refers_to": [], "payload_bytes": [], "payload_digest": [], "payload": []}
            for page_id, record in read_records(lambda at, n: data.slice(at, n).to_pybytes(), data.size):
                head = record["headers"]
                kind, digest = head["warc-type"], head["warc-payload-digest"].removeprefix("sha1:")
                if kind == "response" and payload_digest(record["payload"]) != digest:
                    raise ValueError(f"damaged record of page {page_id}")
                refers = head.get("warc-refers-to")
                for key, value in zip(out, (page_id, head.get("warc-target-uri"), kind, refers and int(refers.strip("<>").rpartition(":")[2]),
                                            int(record["http"]["content-length"]), digest, record["payload"] if kind == "response" else None)):
                    out[key].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=_SCHEMA)


_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the packages under ``path``; ``payload`` is null for revisits. An empty folder gives no rows."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("content").mapInArrow(
        _scan, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages table and list the records as read back from the archives."""
    path = new_run_folder(spark, "llm/archives")
    write_archives(table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

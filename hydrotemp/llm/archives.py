"""Web archives in ZIP packages: written by partition, read by byte range.

A package holds two stored (not compressed) members: WARC records, each its own
gzip stream, and an index of where they lie.  A reader takes the end of the
package, finds the central directory there, from it the members, and from the
index every record, and reads just those bytes.  Nothing is extracted.
"""

from __future__ import annotations

import datetime
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotemp.llm.texts import stored
from hydrotemp.session import fresh_table_path

RECORDS, INDEX = "archive/records.warc.gz", "indexes/records.cdxj"
#: Payloads below this many bytes are stored each time; a revisit record would be as long.
LEAST_SHARED = 100
_WINDOW = 4 << 20
#: Compressed bytes of records that one task reads.
TASK_BYTES = 8 << 20

WRITTEN = "path string, records long, bytes long"
READ = ("page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, "
        "refers_to long")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("s3a://"):
        path = "s3" + path[3:]
    return fs.FileSystem.from_uri(path)


# --- Records -------------------------------------------------------------------------------------

def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record.  A revisit has the page's HTTP header, which states the payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8").split("\r\n")[1:]
    return {k.lower(): v for k, v in (line.split(": ", 1) for line in lines if ": " in line)}


def parse_record(raw: bytes) -> tuple:
    """The columns of ``READ`` from one record; a payload that does not match its digest is an error."""
    head, rest = raw.split(b"\r\n\r\n", 1)
    h = _headers(head)
    block = rest[: int(h["content-length"])]
    http, payload = block.split(b"\r\n\r\n", 1)

    def page(name: str) -> int | None:
        number = h.get(name, "").strip("<>").rpartition(":")[2]
        return int(number) if number else None

    digest = h["warc-payload-digest"].removeprefix("sha256:")
    revisit = h["warc-type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record of page {page('warc-record-id')}")
    length = int(_headers(http)["content-length"])
    return (page("warc-record-id"), h.get("warc-target-uri", ""), h["warc-type"], None if revisit else payload, length,
            digest, page("warc-refers-to"))


# --- ZIP directories -------------------------------------------------------------------------------

@dataclass(frozen=True)
class Member:
    """A member of a ZIP file: its name, where its data begins, its size, and whether it is stored as it is."""

    name: str
    start: int
    size: int
    is_stored: bool


def read_range(file: pa.NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def zip_members(file: pa.NativeFile) -> list[Member]:
    """All members, from the central directory at the end of the file (ZIP64 where fields overflow)."""
    total = file.size()
    tail_at = max(0, total - 65_557)  # the end record and the longest comment
    tail = read_range(file, tail_at, total - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (size, start):
        (at,) = struct.unpack("<8xQ4x", read_range(file, tail_at + end - 20, 20))
        count, size, start = struct.unpack_from("<QQQ", read_range(file, at, 56), 32)
    directory, at, members = read_range(file, start, size), 0, []
    for _ in range(count):
        method, packed, plain, names, extras, comments, local = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + names].decode("utf-8")
        extra = directory[at + 46 + names : at + 46 + names + extras]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: the overflowed fields, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + length :]
        own_name, own_extra = struct.unpack("<26xHH", read_range(file, local, 30))
        members.append(Member(name, local + 30 + own_name + own_extra, packed, method == 0))
        at += 46 + names + extras + comments
    return members


# --- Jobs ----------------------------------------------------------------------------------------

def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   level: int = 3) -> DataFrame:
    """Write one package per partition below ``folder``; gives ``path``, ``records`` and ``bytes`` of each.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one
    with the smallest id keeps the payload and the others become revisits.  A
    null page is empty, and a page without an id keeps its payload.  Each attempt of a task writes a file of its own, and
    only those listed in the result belong to the archive.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    marked = rows.join(shared, "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col("id"), F.col("first")))
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name, index, at = f"pages-{uuid.uuid4().hex}.zip", [], 0
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                batch: pa.RecordBatch | None = first
                while batch is not None:
                    for i in range(batch.num_rows):
                        page, url, digest, refers = (batch.column(c)[i].as_py() for c in ("id", "url", "digest", "refers_to"))
                        record = gzip.compress(warc_record(page, url, batch.column("payload")[i].as_py(), digest, refers, date), level)
                        member.write(record)
                        index.append(json.dumps({"id": page, "offset": at, "length": len(record)}))
                        at += len(record)
                    batch = next(batches, None)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(index)], pa.int64()),
                                           pa.array([at], pa.int64())], ["path", "records", "bytes"])

    columns = ["id", "url", "payload", "digest", "refers_to"]
    return stored(marked.select(*columns).mapInArrow(write, WRITTEN), "archive_files")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the packages in ``path``: the columns of ``READ``.

    Payload length and digest of a revisit are those of the payload it refers to.
    Records next to each other are fetched in one read, and the number of tasks
    follows the archives' ``bytes``.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    members = {m.name: m for m in zip_members(file) if m.is_stored}
                    data, index = members[RECORDS], members[INDEX]
                    lines = [json.loads(x) for x in read_range(file, index.start, index.size).splitlines()]
                yield pa.RecordBatch.from_arrays([
                    pa.array([path] * len(lines), pa.string()), pa.array([data.start + x["offset"] for x in lines], pa.int64()),
                    pa.array([x["length"] for x in lines], pa.int64())], ["path", "start", "length"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("path", "start", "length")), strict=True))
            at = 0
            while at < len(rows):
                path, start, length = rows[at]
                stop, end = at + 1, start + length
                while stop < len(rows) and rows[stop][:2] == (path, end) and end - start < _WINDOW:
                    end += rows[stop][2]
                    stop += 1
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    data = read_range(file, start, end - start)
                found = [parse_record(gzip.decompress(data[s - start : s - start + n])) for _, s, n in rows[at:stop]]
                kinds = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]
                names = ["page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)
                at = stop

    places = archives.select("path").repartition("path").mapInArrow(locate, "path string, start long, length long")
    tasks = -(-(archives.agg(F.sum("bytes")).first()[0] or 1) // TASK_BYTES)
    return places.repartitionByRange(tasks, "path", "start").sortWithinPartitions("path", "start").mapInArrow(fetch, READ)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read them back, and give the digest, length and kind of each record."""
    written = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), fresh_table_path(spark, "page_archives"))
    return read_archives(written).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")

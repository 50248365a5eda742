"""Web pages as WARC records in ZIP packages, written and read by Spark.

A package holds the records in ``archive/``, each compressed by itself, and their places in
CDXJ lines in ``indexes/``. All members are stored, so a reader finds a record through the package's
directory and an index, and reads just its range of the file. A payload that several pages share is
kept once; the other pages revisit it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import zipfile
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.flat_words import text_slices
from ledgerline.llm.zip_archives import ZipArchive

RECORDS, INDEXES = "archive/", "indexes/"
_RECORD_SCHEMA = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
                  "record_type string, refers_to long")
_BATCH_BYTES = 4_000_000


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(uri: str | None) -> int | None:
    number = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(number[1]) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which has the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    body = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _page_uri(page_id), "WARC-Date": captured,
        "WARC-Target-URI": re.sub(r"[\s\x00-\x1f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": _page_uri(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The page a WARC record stands for; a stored payload is held against its SHA-1 digest, if it has one."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    named, revisit = fields.get("WARC-Payload-Digest", ""), fields["WARC-Type"] == "revisit"
    digest = named.removeprefix("sha1:") if revisit else payload_digest(payload)
    if named.startswith("sha1:") and named != f"sha1:{digest}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}: its payload doesn't match its digest")
    size = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
    return {"page_id": _page_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "payload": None if revisit else payload, "payload_bytes": int(size[1]) if revisit and size else len(payload),
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": _page_of(fields.get("WARC-Refers-To"))}


def write_package(out: BinaryIO, records: list[tuple[str | None, bytes]], captured: str) -> None:
    """Write a ZIP package of records, given with their urls. Its comment is the line end that closes the file."""
    data, index, stamp = io.BytesIO(), [], re.sub(r"\D", "", captured)
    for url, record in records:
        start = data.tell()
        data.write(gzip.compress(record, 5, mtime=0))
        place = {"url": url, "filename": "data.warc.gz", "offset": start, "length": data.tell() - start}
        index.append(f"{re.sub(r'\\s', '', url or '') or '-'} {stamp} {json.dumps(place)}")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        for name, content in ((f"{RECORDS}data.warc.gz", data.getvalue()), (f"{INDEXES}index.cdxj", "\n".join(index).encode())):
            archive.writestr(zipfile.ZipInfo(name), content)
        archive.comment = b"\n"


def read_package(archive: ZipArchive) -> Iterator[dict]:
    """All records that the package's indexes list, each read by its own range.

    An index may be compressed; its lines end in a JSON object that names the member of ``archive/``.
    """
    starts: dict[str, int] = {}
    for name in [n for n in archive.members if n.startswith(INDEXES) and re.search(r"\.cdxj?(\.gz)?$", n)]:
        lines = archive.read(name)
        for line in (gzip.decompress(lines) if name.endswith(".gz") else lines).splitlines():
            if b"{" not in line:
                continue
            place = json.loads(line[line.index(b"{"):])
            member = RECORDS + place["filename"].removeprefix(RECORDS)
            if member not in starts:
                starts[member] = archive.stored_at(member)
            yield parse_record(gzip.decompress(archive.read_at(starts[member] + int(place["offset"]), int(place["length"]))))


def _pack(package_bytes: int, captured: str) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, (rows, payloads) in enumerate(text_slices(batches, "payload", package_bytes)):
            ids = rows.column("page_id").to_pylist()
            columns = ids, rows.column("url").to_pylist(), payloads, rows.column("refers_to").to_pylist()
            content = io.BytesIO()
            write_package(content, [(page[1], warc_record(*page, captured)) for page in zip(*columns)], captured)
            yield pa.RecordBatch.from_pydict({"package": [f"{task:06d}-{number:06d}"], "content": pa.array([content.getvalue()], pa.binary())})
    return pack


def write_packages(pages: DataFrame, path: str, package_bytes: int = 16_000_000,
                   captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a record under the new folder ``path``.

    Of the pages with equal html, the one with the largest id holds the payload. NULL html is an
    empty payload. Rows that repeat the id and html of such a page hold it too. Each
    package takes about ``package_bytes`` of html, so no task holds more at a time.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    # Only payloads that occur more than once need a second look.
    shared = (rows.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1).drop("_n"))
    typed = rows.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")))
    packed = typed.select("page_id", "url", "payload", "refers_to").mapInArrow(
        _pack(package_bytes, captured), "package string, content binary")
    # The text sink writes the bytes as they are and ends the row by a line end, which the package expects.
    (packed.select("package", _without_line_end(F.col("content")).cast("string").alias("value"))
     .write.partitionBy("package").text(path))


def _without_line_end(content):
    return F.substring(content, F.lit(1), F.octet_length(content) - 1)


def _as_batch(records: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array([r[name] for r in records], kind) for name, kind in (
        ("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()))})


def _open(path: str) -> pa.NativeFile:
    """A file of any storage that Arrow knows, open for reading at any place."""
    system, place = (fs.LocalFileSystem(), path.removeprefix("file:")) if path.startswith("file:") else fs.FileSystem.from_uri(path)
    return system.open_input_file(place)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, length in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
            with _open(path) as file:
                records, size = [], 0
                for record in read_package(ZipArchive(lambda offset, count: file.read_at(count, offset), length)):
                    records.append(record)
                    size += len(record["payload"] or b"")
                    if size > _BATCH_BYTES:
                        yield _as_batch(records)
                        records, size = [], 0
                yield _as_batch(records)


def read_packages(spark: SparkSession, path: str) -> DataFrame:
    """All records of the packages under ``path``; the payload is NULL for revisits.

    Tasks open the packages themselves and read directories, indexes and single records by their place, so a package may
    be larger than memory. ``path`` must lie in storage that all executors reach.
    """
    # Spark lists the files and shares them out by size; without the column ``content`` it doesn't load them.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "length").mapInArrow(_unpack, _RECORD_SCHEMA)

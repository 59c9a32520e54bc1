"""Writes web pages as WARC archives and reads archives back in parallel.

An archive is a chain of gzip members with one record each.  To read it in parallel, each
task gets a range of bytes, looks for gzip's magic number and takes a place for a record
only if a WARC header unpacks from there.  It reads every record that starts in its
range, also past the range's end, so each record is read once, whatever the ranges.

Python workers open the archives themselves, by any address that pyarrow.fs knows (local
and mounted folders, HDFS, S3, Google Cloud Storage).
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.common import join_small, text_or_empty, with_library
from keyshift.session import work_path
from keyshift.sources.store import read_table

# Bytes after which a task starts its next archive, and bytes of an archive that one task reads.
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 64 << 20
# Payloads of fewer bytes are stored again, not referred to.
LEAST_REFERRED_BYTES = 0

MAGIC = b"\x1f\x8b\x08"
LINE_END = b"\r\n"
# Bytes read from storage at once, and given to gzip at once.
READ_BYTES = 1 << 20
UNPACK_BYTES = 1 << 14
BATCH_BYTES = 16 << 20

RECORD_ID = "<urn:x-page:{}>"
PAGE_ID = r"^<urn:x-page:(-?[0-9]+)>$"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FILES = "path string, length bigint, records bigint"
RECORDS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("date", pa.string()),
    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
    ("payload", pa.binary()), ("intact", pa.bool_())])
RECORDS_DDL = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
               "payload_digest string, payload_bytes bigint, payload binary, intact boolean")


def payload_digest(payload: bytes) -> str:
    """The payload's SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items() if value is not None),
             f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(lines).encode() + block + 2 * LINE_END) + packer.flush()


def page_record(page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    """A page's record: its HTTP response, or without a body if another page has the same."""
    payload = html.encode()
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _record({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id), "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": RECORD_ID.format(refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }, http.encode() + (b"" if revisit else payload))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_REFERRED_BYTES,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each page (page_id, url, html) to archives in ``folder``; returns
    the archives' path, length and number of records.

    Of pages with equal html of at least ``least_bytes`` bytes, the one with the smallest
    page_id is stored as a response and the others refer to it.  Null html is empty, a null
    url is left out, other columns are ignored, and no pages give no archives.  If a task
    runs again, it writes new archives; only those in the returned table count.
    """
    with_library(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = text_or_empty(F.col("html"))
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), html.alias("html"),
                        F.sha1(html.cast("binary")).alias("digest"))
    repeated = rows.filter(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    records = join_small(rows, repeated, ["digest"]).select("page_id", "url", "html", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = fs.FileSystem.from_uri(folder)
        storage.create_dir(base, recursive=True)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        row = next(rows, None)
        while row:
            name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.gz"
            count = 0
            with storage.open_output_stream(f"{base}/{name}", compression=None) as out:
                out.write(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                                   "WARC-Date": date, "WARC-Filename": name,
                                   "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                while row and out.tell() < archive_bytes:
                    out.write(page_record(*row, date))
                    count += 1
                    row = next(rows, None)
                length = out.tell()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "length": [length], "records": [count]})

    records.mapInArrow(write, FILES).write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """path and length of all archives in a folder, however they came there."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option(
        "recursiveFileLookup", "true").load(folder).select("path", "length")


class _Source:
    """A file read in pieces from any place, the last piece kept."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.start, self.held = file, 0, b""

    def read(self, at: int, size: int) -> bytes:
        """``size`` bytes from ``at``, fewer at the file's end."""
        if not self.start <= at <= at + size <= self.start + len(self.held):
            self.start, self.held = at, self.file.read_at(max(size, READ_BYTES), at)
        return self.held[at - self.start: at - self.start + size]


def _unpack(source: _Source, at: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at this place and where it ends; None if there is none."""
    unpacker, parts, size = zlib.decompressobj(wbits=31), [], 0
    while not unpacker.eof:
        piece = source.read(at, UNPACK_BYTES)
        try:
            part = unpacker.decompress(piece)
        except zlib.error:
            return None
        if not piece or not size and part and not part.startswith(b"WARC/"[:len(part)]):
            return None
        at += len(piece)
        size += len(part)
        parts.append(part)
    record = b"".join(parts)
    return (record, at - len(unpacker.unused_data)) if record.startswith(b"WARC/") else None


def records_starting_in(source: _Source, start: int, end: int) -> Iterator[bytes]:
    """The unpacked records that start at ``start`` or later and before ``end``."""
    while start < end:
        piece = source.read(start, UNPACK_BYTES)
        found = piece.find(MAGIC)
        if found < 0:
            if len(piece) < UNPACK_BYTES:
                return
            # The magic number may begin in the last two bytes.
            start += len(piece) - len(MAGIC) + 1
            continue
        start += found
        if start >= end:
            return
        record = _unpack(source, start)
        if record:
            yield record[0]
        start = record[1] if record else start + 1


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(LINE_END)[1:])
    return {name.strip().lower().decode("utf-8", "replace"): value.strip().decode("utf-8", "replace")
            for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """A record's fields.  The payload of an HTTP message is its body; a revisit has none,
    but the size and digest of the one it refers to."""
    head, _, rest = record.partition(2 * LINE_END)
    headers = _headers(head)
    payload = rest[:int(headers.get("content-length", 0))]
    size = None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(2 * LINE_END)
        stated = _headers(http).get("content-length", "")
        size = int(stated) if stated.isdecimal() else None
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    revisit = headers.get("warc-type") == "revisit"
    own = None if revisit else payload_digest(payload)
    return {
        "record_id": headers.get("warc-record-id"), "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"), "payload_digest": digest if revisit else own,
        "payload_bytes": size if revisit else len(payload), "payload": None if revisit else payload,
        "intact": None if revisit or digest is None else digest == own}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for path, start, end in zip(*(column.to_pylist() for column in batch.columns)):
            storage, place = fs.FileSystem.from_uri(path)
            with storage.open_input_file(place) as file:
                for record in records_starting_in(_Source(file), start, end):
                    held.append(parse_record(record))
                    size += len(record)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, RECORDS)
                        held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, RECORDS)


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of gzip archives (path, length): record_id, record_type, target_uri, date,
    refers_to (a record_id), payload_digest (SHA-1 in base32), payload_bytes, payload and
    intact (whether the payload has the digest that its record states).

    What a record doesn't state is null, and a revisit has no payload.  Records cut off by
    the file's end and bytes between records are skipped.
    """
    with_library(files.sparkSession)
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(range_bytes).cast("bigint"))
    # Hadoop writes local paths with one slash, which URIs need three of.
    path = F.regexp_replace("path", "^file:/(?!/)", "file:///")
    ranges = files.filter("length > 0").select(path.alias("path"), F.explode(starts).alias("start")).withColumn(
        "end", F.col("start") + range_bytes)
    return ranges.repartition(max(1, ranges.count())).mapInArrow(_read, RECORDS_DDL)


def archived_pages(records: DataFrame) -> DataFrame:
    """The records of pages by page_id, with the page_id that revisits refer to."""
    def page_id(name: str):
        digits = F.regexp_extract(name, PAGE_ID, 1)
        return F.when(digits != "", digits.cast("bigint"))
    return records.filter(F.col("record_type").isin("response", "revisit")).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """What the archives of all pages hold, read back from them."""
    files = write_archives(read_table(spark, root, "pages"), work_path(spark, "page-archives"))
    return archived_pages(read_archives(files))

"""Archives written and read back, in ranges of any size."""

from __future__ import annotations

import gzip
import io
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyshift.llm import web_archive

SCHEMA = "page_id bigint, url string, html string, payload string"
PAGES = [
    (5, "http://a.org/ü b\r\nX: 1", "<p>é😀</p>"), (3, "http://a.org/2", "<p>é😀</p>"), (9, None, "<p>é😀</p>"),
    (7, "http://b.org", None), (8, "", ""), (-4, "http://c.org", "\r\n\r\nWARC/1.1\r\n\x1f\x08"), (None, "x", "no id"),
    (20, "http://d.org", "long " * 200_000), (21, "http://d.org", "".join(chr(33 + i * i % 900) for i in range(90_000))),
]


@pytest.mark.parametrize("range_bytes", [1_000, web_archive.RANGE_BYTES])
def test_round_trip(spark, scratch, range_bytes):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], SCHEMA)
    files = web_archive.write_archives(pages, f"{scratch}/archives", archive_bytes=3_000)
    assert files.agg(F.sum("records")).first()[0] == len(PAGES)
    records = web_archive.read_archives(files.select("path", "length"), range_bytes)
    rows = {r["page_id"]: r for r in web_archive.archived_pages(records).collect()}
    assert records.filter("record_type <> 'warcinfo'").count() == len(PAGES)
    assert {i: (r["record_type"], r["refers_to"]) for i, r in rows.items() if r["refers_to"] is not None} == {
        5: ("revisit", 3), 9: ("revisit", 3), 8: ("revisit", 7)}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        assert (rows[page_id]["payload_bytes"], rows[page_id]["payload_digest"]) == (
            len(payload), web_archive.payload_digest(payload))
    payloads = {bytes(r["payload"]) for r in records.filter("record_type = 'response'").collect() if r["intact"]}
    assert payloads == {(html or "").encode() for _, _, html in PAGES}
    # Archives found by their folder are the same, and any gzip reader can unpack them.
    found = web_archive.archive_files(spark, f"{scratch}/archives")
    assert web_archive.read_archives(found, range_bytes).count() == records.count()
    for row in files.collect():
        with gzip.open(row["path"]) as file:
            assert file.read(8) == b"WARC/1.1"


def test_small_payloads_are_stored_again(spark, scratch):
    pages = spark.createDataFrame([(1, "a", "four"), (2, "b", "four"), (3, "c", "fives"), (4, "d", "fives")],
                                  "page_id int, url string, html string")
    files = web_archive.write_archives(pages, f"{scratch}/archives", least_bytes=5)
    rows = web_archive.archived_pages(web_archive.read_archives(files)).collect()
    assert {r["page_id"]: r["refers_to"] for r in rows} == {1: None, 2: None, 3: None, 4: 3}


def test_no_pages(spark, scratch):
    files = web_archive.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/archives")
    assert web_archive.read_archives(files).count() == 0


def test_ranges_own_what_starts_in_them():
    """Garbage, false magic numbers and a cut-off last record around whole records."""
    records = [web_archive.page_record(i, "http://a.org", os.urandom(i * 700).hex(), None, "2024-01-01T00:00:00Z")
               for i in range(12)]
    false = web_archive.MAGIC + b"\0" * 9 + gzip.compress(b"something else") + web_archive.MAGIC
    data = false + b"".join(records[:6]) + false + b"".join(records[6:]) + records[3][:900]
    whole = [web_archive._unpack(web_archive._Source(pa.PythonFile(io.BytesIO(r), "r")), 0)[0] for r in records]
    for step in (97, 5_000, len(data)):
        source = web_archive._Source(pa.PythonFile(io.BytesIO(data), "r"))
        got = [r for start in range(0, len(data), step)
               for r in web_archive.records_starting_in(source, start, start + step)]
        assert got == whole

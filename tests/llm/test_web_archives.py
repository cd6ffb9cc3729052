"""Web archives: what is written comes back, and ZIP directories of every kind are read."""

from __future__ import annotations

import zipfile
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from duneflow.llm import web_archives as wa

LONG = "<p>é</p>" * 20


def test_pages_come_back(spark, scratch):
    rows = [(5, "http://a.example/ü?x=1 2", LONG), (3, "http://b.example/", LONG), (9, None, LONG), (None, "http://c.example/", LONG),
            (7, "http://a.example/", "short"), (8, "http://a.example/", "short"), (1, "bad\r\nurl", None), (2, "u", "\r\n\r\nWARC/1.1\r\n" * 9)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    packages = wa.write_packages(pages, f"{scratch}/packages")
    assert packages.agg(F.sum("records")).first()[0] == len(rows)
    found = {r.page_id: r for r in wa.read_packages(packages).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), sha256(payload).hexdigest())
        revisits = html == LONG and page_id != 3
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisits else ("response", None))
        assert r.payload == (None if revisits else payload)
    assert found[5].url == "http://a.example/%C3%BC?x=1%202" and found[9].url is None


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert wa.read_packages(wa.write_packages(pages, f"{scratch}/packages")).collect() == []


def test_ranges_hold_whole_records(spark, scratch, monkeypatch):
    package = wa.Package(f"{scratch}/one.wacz")
    for k in range(50):
        package.add("u", wa.record(k, "u", b"x" * k, "", None))
    path, records = package.close()
    monkeypatch.setattr(wa, "RANGE_BYTES", 1000)
    with pa.OSFile(path) as file:
        ranges = list(wa._ranges(file))
        assert records == 50 and len(ranges) > 5 and all(size <= 1000 for _, size in ranges)
        assert sum(size for _, size in ranges) == wa.members(file)[wa.ARCHIVE].size


@pytest.mark.parametrize("zip64", [False, True])
def test_zip_directories(scratch, monkeypatch, zip64):
    if zip64:
        # Every size, place and count then goes to the 64-bit fields.
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 0)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 0)
    path = f"{scratch}/some.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.comment = b"PK, but no end"
        z.writestr("packed", b"a" * 1000, zipfile.ZIP_DEFLATED)
        z.writestr("ärchive", b"first")
        z.writestr("second", b"second one")
    with pa.OSFile(path) as file:
        found = wa.members(file)
        assert {name: file.read_at(m.size, m.start) for name, m in found.items()} == {"ärchive": b"first", "second": b"second one"}


def test_archive_without_index_is_read_whole(spark, scratch):
    package = wa.Package(f"{scratch}/full.wacz")
    for k in range(3):
        package.add(None, wa.record(k, None, b"text", "", None))
    package.close()
    with zipfile.ZipFile(f"{scratch}/full.wacz") as full, zipfile.ZipFile(f"{scratch}/bare.wacz", "w") as bare:
        bare.writestr(wa.ARCHIVE, full.read(wa.ARCHIVE))
    with zipfile.ZipFile(f"{scratch}/other.zip", "w") as other:
        other.writestr("readme", "no archive")
    paths = spark.createDataFrame([(f"{scratch}/bare.wacz",), (f"{scratch}/other.zip",)], "package string")
    assert sorted(r.page_id for r in wa.read_packages(paths).collect()) == [0, 1, 2]

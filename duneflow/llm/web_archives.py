"""Web pages as WARC records in ZIP packages, which are read in place.

A package holds an archive, ``archive/data.warc.gz``, in which each record is
compressed by itself, and an index of the records, ``indexes/index.cdxj``. Both
are stored in the ZIP as they are. A reader thus needs the ZIP's directory, at
its end, to know where they begin, and then reads any record as a range of
bytes. Nothing is unpacked, and the records of one package can be read by many
tasks.

Packages lie on storage that all tasks reach: a shared folder, or a store that
pyarrow opens by its address (``hdfs:``, ``s3:``, ``gs:``, ``abfs:``).
"""

from __future__ import annotations

import gzip
import io
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched
from typing import IO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duneflow.llm.storage import small_batches, stored
from duneflow.session import new_run_folder

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Shorter payloads are kept however often they come.
LEAST_SHARED = 100
#: Size from which a package is closed, and bytes of records that one row of the list of ranges covers (one record at least).
PACKAGE_BYTES, RANGE_BYTES = 128 << 20, 4 << 20
#: Ranges that one task reads, on average.
TASK_RANGES = 4
#: Records that are handed on at once.
READ_RECORDS = 256
#: Payloads that make up this share of all pages or more are looked up without a shuffle. There are at most as many.
FREQUENT = 10_000

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


# The directory of a ZIP file ------------------------------------------------
# Layouts of its parts, little-endian, without the variable fields after them.

LOCAL = struct.Struct("<4s5H3L2H")          # signature PK 3 4; name and extra length last
CENTRAL = struct.Struct("<4s6H3L5H2L")      # signature PK 1 2
END = struct.Struct("<4s4H2LH")             # signature PK 5 6
END64 = struct.Struct("<4sQ2H2L4Q")         # signature PK 6 6
LOCATOR64 = struct.Struct("<4sLQL")         # signature PK 6 7
#: Stands where a size or place is too large for its field and is in the extra field instead.
ELSEWHERE = 0xFFFFFFFF


@dataclass
class Member:
    """A stored file in a ZIP: where its bytes begin, and how many there are."""

    start: int
    size: int


def _directory(file: pa.NativeFile) -> bytes:
    """The central directory, found from the end of the file."""
    size = file.size()
    tail_start = max(0, size - END.size - 0xFFFF - LOCATOR64.size)
    tail = file.read_at(size - tail_start, tail_start)
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("not a ZIP file")
    *_, length, start, _ = END.unpack_from(tail, at)
    if at >= LOCATOR64.size and tail[at - LOCATOR64.size :].startswith(b"PK\6\7"):
        _, _, end64, _ = LOCATOR64.unpack_from(tail, at - LOCATOR64.size)
        *_, length, start = END64.unpack(file.read_at(END64.size, end64))
    return file.read_at(length, start)


def members(file: pa.NativeFile) -> dict[str, Member]:
    """The files of a ZIP that are stored uncompressed, by name."""
    found, directory, at = {}, _directory(file), 0
    while at < len(directory):
        signature, _, _, _, method, _, _, _, size, full, name, extra, comment, _, _, _, header = CENTRAL.unpack_from(directory, at)
        if signature != b"PK\1\2":
            raise ValueError("damaged ZIP directory")
        at += CENTRAL.size
        title, fields = directory[at : at + name].decode("utf-8", "replace"), directory[at + name : at + name + extra]
        at += name + extra + comment
        while len(fields) >= 4:
            kind, length = struct.unpack_from("<2H", fields)
            if kind == 1:
                # 64-bit values of those fields alone that have no room, in this order.
                values = iter(struct.unpack_from(f"<{length // 8}Q", fields, 4))
                full, size, header = (next(values) if v == ELSEWHERE else v for v in (full, size, header))
            fields = fields[4 + length :]
        if method == zipfile.ZIP_STORED:
            *_, name, extra = LOCAL.unpack(file.read_at(LOCAL.size, header))
            found[title] = Member(header + LOCAL.size + name + extra, size)
    return found


# Records --------------------------------------------------------------------

def _headers(lines: list[tuple[str, object]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines if value is not None).encode() + b"\r\n"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """A page as a WARC record: a response, or a revisit of the page ``first`` without the payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _headers([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    block = http + payload if first is None else http
    return b"WARC/1.1\r\n" + _headers([
        ("WARC-Type", "response" if first is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~")),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Profile", None if first is None else REVISIT),
        ("WARC-Refers-To", None if first is None else f"<urn:page:{first}>"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]) + block + b"\r\n\r\n"


def _read_headers(stream: IO[bytes]) -> dict[str, str]:
    """The next line and the headers after it, up to the empty line that ends them. Nothing at the end of the stream."""
    lines = list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
    return {name.lower(): value.strip() for name, _, value in (line.decode("utf-8", "replace").partition(":") for line in lines)}


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def read_records(stream: IO[bytes]) -> Iterator[tuple]:
    """The values of each record in the order of ``RECORDS``. Size and digest of a payload that is there are its own, not those stated."""
    while warc := _read_headers(stream):
        block = io.BytesIO(stream.read(int(warc["content-length"])))
        stream.read(4)
        http, payload = _read_headers(block), block.read()
        revisit = warc["warc-type"] == "revisit"
        yield (_page(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"], _page(warc.get("warc-refers-to")),
               int(http["content-length"]) if revisit else len(payload),
               warc["warc-payload-digest"].removeprefix("sha256:") if revisit else sha256(payload).hexdigest(), None if revisit else payload)


# Packages -------------------------------------------------------------------

def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", path)))


class Package:
    """A package being written. The archive goes straight to storage; the index follows when it is closed."""

    def __init__(self, path: str):
        self.path, self.size, self.lines = path, 0, []
        store, name = _store(path)
        store.create_dir(name.rsplit("/", 1)[0], recursive=True)
        self.out = store.open_output_stream(name)
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED)
        self.archive = self.zip.open(ARCHIVE, "w", force_zip64=True)

    def add(self, url: str | None, data: bytes) -> None:
        packed = gzip.compress(data, 4, mtime=0)
        self.archive.write(packed)
        self.lines.append(f"{quote(url or '-')} 19700101000000 {json.dumps({'offset': self.size, 'length': len(packed)})}\n")
        self.size += len(packed)

    def close(self) -> tuple[str, int]:
        self.archive.close()
        self.zip.writestr(INDEX, "".join(self.lines))
        self.zip.close()
        self.out.close()
        return self.path, len(self.lines)


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to packages under ``folder``.

    Of pages with the same payload of ``LEAST_SHARED`` bytes or more, that with
    the smallest id holds it, and the others refer to it. A null page is an
    empty payload; a page without an id is archived without one.

    Returns ``package`` (its path) and ``records``, for the finished packages
    alone: what a lost task left behind is in no list. Pages are shuffled once
    at most, to look them up by payload.
    """
    held = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    shared = stored(held.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1 and first is not null"), "shared-payloads")
    frequent = F.col("copies") >= pages.count() / FREQUENT
    often = F.broadcast(shared.where(frequent).select("digest", F.col("first").alias("frequent")))
    rare = shared.where(~frequent).select(F.col("digest").alias("key"), "first")
    # Pages that need no further lookup get keys of their own, so that none is crowded.
    key = F.when((F.octet_length("html") >= LEAST_SHARED) & F.col("frequent").isNull(), F.col("digest")).otherwise(F.col("place").cast("string"))
    placed = (held.join(often, "digest", "left").withColumn("place", F.monotonically_increasing_id()).withColumn("key", key)
              .join(rare, "key", "left").select("page_id", "url", "html", "digest", F.coalesce("frequent", "first").alias("first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in small_batches(batches):
            for page_id, url, html, digest, first in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "first"))):
                package = package or Package(f"{folder}/{uuid.uuid4().hex}.wacz")
                page_id, url, first = page_id.as_py(), url.as_py(), first.as_py()
                package.add(url, record(page_id, url, html.as_buffer().to_pybytes(), digest.as_py(), None if first == page_id else first))
                if package.size >= PACKAGE_BYTES:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["package", "records"])

    return stored(placed.mapInArrow(run, "package string, records long"), "packages")


def _ranges(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Start and size of runs of whole records, from the index, or of the whole archive where there is none."""
    found = members(file)
    if ARCHIVE not in found:
        return
    archive, index = found[ARCHIVE], found.get(INDEX)
    if not index:
        yield archive.start, archive.size
        return
    places = (json.loads(line.split(b" ", 2)[2]) for line in file.read_at(index.size, index.start).splitlines())
    start = end = 0
    for at, size in sorted((p["offset"], p["length"]) for p in places):
        if end > start and (at != end or at + size - start > RANGE_BYTES):
            yield archive.start + start, end - start
            start = at
        elif end == start:
            start = at
        end = at + size
    if end > start:
        yield archive.start + start, end - start


def read_packages(packages: DataFrame) -> DataFrame:
    """The records of the packages whose paths are in the column ``package``.

    Returns the columns of ``RECORDS``. A revisit has the size and digest of the
    payload it stands for, and no payload. Packages without an archive have no
    records.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("package").to_pylist():
                store, name = _store(path)
                with store.open_input_file(name) as file:
                    found = list(_ranges(file))
                if found:
                    starts, sizes = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array([path] * len(found)), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                                                     names=["package", "start", "size"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                store, name = _store(row["package"])
                with store.open_input_file(name) as file, gzip.GzipFile(fileobj=file.get_stream(row["start"], row["size"])) as stream:
                    for some in batched(read_records(stream), READ_RECORDS):
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    ranges = stored(packages.select("package").mapInArrow(locate, "package string, start long, size long"), "record-ranges")
    # The number of tasks is named, as Spark would judge by the size of the list.
    return ranges.repartition(1 + ranges.count() // TASK_RANGES, "package", "start").mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a folder of their own and read all records back from there."""
    return read_packages(write_packages(pages, f"{new_run_folder(pages.sparkSession, 'web-archives')}/packages"))

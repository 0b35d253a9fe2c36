"""Web pages in WARC files inside ZIP packages, read by byte ranges.

A package is a ZIP file with stored (not deflated) members: ``archive/data.warc.gz``,
where each record is a gzip member of its own, and ``indexes/index.cdxj`` with the
place of each record.  A reader finds the members through the ZIP directory, reads the
index, and then fetches single records.  Nothing is unpacked to disk.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.session import scratch_path

PACKAGE_BYTES = 16 << 20
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
TAIL_BYTES = (1 << 16) + 22


def record_id(page_id: int) -> str:
    """The record name of a page, from which ``page_of`` reads the page again."""
    return f"<urn:uuid:{uuid.UUID(int=(1 << 64) + page_id % (1 << 64))}>"


def page_of(name: str) -> int:
    """The page that a record name stands for."""
    number = uuid.UUID(name.strip("<>").removeprefix("urn:uuid:")).int % (1 << 64)
    return number - (1 << 64) if number >> 63 else number


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A compressed response record, or a revisit record without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id), "WARC-Date": DATE}
    if url is not None:
        head["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        head |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": PROFILE}
    head |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, _headers(http), payload


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def build_package(records: list[tuple[str | None, bytes]]) -> bytes:
    """A ZIP package of records, closed by a one-byte comment, the line end of the file."""
    index, place = [], 0
    for url, data in records:
        entry = {"url": url or "", "filename": "data.warc.gz", "offset": str(place), "length": str(len(data))}
        index.append(f"{(url or '-').split()[0] if (url or '').split() else '-'} 20000101000000 {json.dumps(entry)}\n")
        place += len(data)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        for name, data in ((DATA, b"".join(data for _, data in records)), (INDEX, "".join(index).encode())):
            package.writestr(zipfile.ZipInfo(name), data)
        package.comment = b"\n"
    return out.getvalue()


def directory(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Where the bytes of each stored member begin, and how many there are.

    Reads the end of the file and its central directory, in the ZIP64 forms too.
    """
    tail_at = max(0, size - TAIL_BYTES)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack_from("<II", tail, end + 12)
    count = struct.unpack_from("<H", tail, end + 10)[0]
    if 0xFFFFFFFF in (length, start) or count == 0xFFFF:
        file.seek(struct.unpack_from("<Q", tail, end - 20 + 8)[0])
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    entries, at, found = file.read(length), 0, {}
    while at < len(entries):
        method, packed, full = struct.unpack_from("<10xH8xII", entries, at)
        n_name, n_extra, n_comment = struct.unpack_from("<HHH", entries, at + 28)
        local = struct.unpack_from("<I", entries, at + 42)[0]
        name = entries[at + 46 : at + 46 + n_name].decode()
        extra = entries[at + 46 + n_name : at + 46 + n_name + n_extra]
        packed, local = _zip64_values(extra, full, packed, local)
        at += 46 + n_name + n_extra + n_comment
        if method == zipfile.ZIP_STORED:
            file.seek(local + 26)
            found[name] = (local + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
    return found


def _zip64_values(extra: bytes, full: int, packed: int, local: int) -> tuple[int, int]:
    """Packed size and place, from the extra field where the entry has no room for them."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            if full == 0xFFFFFFFF:
                next(values)
            packed = next(values) if packed == 0xFFFFFFFF else packed
            local = next(values) if local == 0xFFFFFFFF else local
        at += 4 + length
    return packed, local


def open_file(path: str) -> tuple[BinaryIO, int]:
    """A file of any store that Arrow knows, ready for reads at any place, and its size."""
    store, name = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", re.sub("^file:/+", "file:///", path)))
    file = store.open_input_file(name)
    return file, file.size()


def write_packages(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as packages under ``path``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes only
    the one with the largest page_id keeps its payload, the others refer to it.  A
    null html is an empty payload.  Page_ids must not be null; rows that repeat one
    with its payload are written each time.  Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("sha", F.sha1(F.col("html").cast("binary")))
    keys = pages.filter(F.octet_length("html") >= least_revisit_bytes).select("page_id", "sha")
    first = keys.groupBy("sha").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = keys.join(first, "sha").filter("page_id != refers_to").select("page_id", "sha", "refers_to").distinct()
    # The revisits grow with the pages, so both sides are shuffled at any size.
    records = pages.join(revisits.hint("merge"), ["page_id", "sha"], "left").select("page_id", "url", "html", "refers_to")

    def package(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column for column in batch.columns)):
                url = url.as_py()
                records.append((url, warc_record(page_id.as_py(), url, html.as_py().encode(), refers_to.as_py())))
                size += len(records[-1][1])
                if size >= PACKAGE_BYTES:
                    yield row(records)
                    records, size = [], 0
        if records:
            yield row(records)

    def row(records: list[tuple[str | None, bytes]]) -> pa.RecordBatch:
        # Spark's text writer ends the file with the line end that is the ZIP comment.
        return pa.RecordBatch.from_arrays([pa.array([build_package(records)[:-1]], pa.binary())], ["package"])

    packages = records.mapInArrow(package, "package binary").select(F.col("package").cast("string"))
    packages.write.option("maxRecordsPerFile", 1).text(path)


def read_packages(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the packages under ``path``.

    Returns page_id, url, payload (null for revisits), payload_bytes,
    payload_digest, record_type and refers_to.  A payload that doesn't have its
    digest is an error.  An empty folder gives no rows.  A package may hold several
    archives and indexes; each record is read from the archive that its entry names.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                file, size = open_file(name)
                with file:
                    members = directory(file, size)
                    indexes = [member for member in members if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", member)]
                    if not indexes:
                        raise ValueError(f"no stored index in {name}")
                    entries = []
                    for member in indexes:
                        file.seek(members[member][0])
                        lines = file.read(members[member][1])
                        lines = gzip.decompress(lines) if member.endswith(".gz") else lines
                        entries += [json.loads(line.split(b" ", 2)[2]) for line in lines.splitlines() if not line.startswith(b"!")]
                starts = [members["archive/" + entry["filename"].removeprefix("archive/")][0] + int(entry["offset"]) for entry in entries]
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(starts)), pa.array(starts, pa.int64()), pa.array([int(entry["length"]) for entry in entries], pa.int64())], ["path", "start", "length"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            for first in range(0, len(batch), 200):
                rows = []
                for name, start, length in zip(*(column.to_pylist() for column in batch.slice(first, 200).columns)):
                    if name != opened:
                        if file:
                            file.close()
                        opened, file = name, open_file(name)[0]
                    file.seek(start)
                    rows.append(_row(*parse_record(file.read(length))))
                yield pa.RecordBatch.from_pylist(rows, schema)
        if file:
            file.close()

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    files = spark.read.format("binaryFile").load(path).select("path")
    places = files.mapInArrow(locate, "path string, start long, length long")
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    places = places.repartitionByRange(parts, "path", "start").sortWithinPartitions("path", "start")
    return places.mapInArrow(fetch, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _row(warc: dict[str, str], http: dict[str, str], payload: bytes) -> dict:
    named = warc["warc-payload-digest"].removeprefix("sha1:")
    revisit = warc["warc-type"] == "revisit"
    if not revisit and digest(payload) != named:
        raise ValueError(f"damaged payload in record {warc['warc-record-id']}")
    return {
        "page_id": page_of(warc["warc-record-id"]),
        "url": warc.get("warc-target-uri"),
        "payload": None if revisit else payload,
        "payload_bytes": int(http["content-length"]),
        "payload_digest": named,
        "record_type": warc["warc-type"],
        "refers_to": page_of(warc["warc-refers-to"]) if revisit else None,
    }


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records that are read back."""
    path = scratch_path(spark, "packages")
    write_packages(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_packages(spark, path).drop("payload", "url")

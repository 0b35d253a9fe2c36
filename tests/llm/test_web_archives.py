import gzip
import io
import json
import zipfile

import pytest

from foldwise.llm.web_archives import DATA, archived_pages, digest, directory, page_of, read_packages, record_id, warc_record, write_packages

SCHEMA = "page_id long, url string, html string"


def expected(rows, least=0):
    largest = {}
    for page, _, html in rows:
        largest[html or ""] = max(page, largest.get(html or "", page))
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        other = largest[html or ""] if len(data) >= least and largest[html or ""] != page else None
        out.append((page, len(data), digest(data), "revisit" if other is not None else "response", other))
    return sorted(out, key=str)


@pytest.mark.parametrize("least", [0, 3])
def test_round_trip(spark, tmp_path, least):
    rows = [(i, f"http://h{i}.example/ä b?x", ["same é", None, "", "ab", f"own {i}"][i % 5]) for i in range(-3, 60)]
    rows += [(100, None, "no url"), (101, "", "x" * 3_000_000), (102, "a\r\nWARC-Type: x", "\r\n\r\n"), (102, "a", "\r\n\r\n")]
    write_packages(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'s' as sha", "1 as refers_to").repartition(3), str(tmp_path / "out"), least)
    got = read_packages(spark, str(tmp_path / "out")).collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str) == expected(rows, least)
    payloads = {r.page_id: r.payload for r in got if r.record_type == "response"}
    assert all(payloads[page] == (html or "").encode() for page, _, html in rows if page in payloads)
    assert {r.page_id: r.url for r in got}[-3] == "http://h-3.example/ä b?x"


def test_packages_are_zip_files(spark, tmp_path):
    write_packages(spark.createDataFrame([(1, "u", "text")], SCHEMA), str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("part-*")
    with zipfile.ZipFile(file) as package:
        assert package.testzip() is None and DATA in package.namelist()


def test_several_archives_in_a_package(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as package:
        for name, pages, pack in (("a.warc.gz", (1, 2), bytes), ("b.warc.gz", (3, 4), gzip.compress)):
            records = [warc_record(page, "u", b"text" * page, None) for page in pages]
            places = zip((0, len(records[0])), map(len, records))
            lines = [f"u 20000101000000 {json.dumps({'filename': name, 'offset': at, 'length': n})}\n" for at, n in places]
            package.writestr(f"archive/{name}", b"".join(records))
            package.writestr(f"indexes/{name}.cdx{'.gz' if pack is gzip.compress else 'j'}", pack("".join(lines).encode()))
    assert sorted((r.page_id, r.payload) for r in read_packages(spark, str(tmp_path)).collect()) == [(page, b"text" * page) for page in (1, 2, 3, 4)]


def test_empty_table(spark, tmp_path):
    write_packages(spark.createDataFrame([], SCHEMA), str(tmp_path / "out"))
    assert read_packages(spark, str(tmp_path / "out")).collect() == []


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("first", b"0123456789abcdef")
        package.writestr("second", b"ghijklmnopqrstuvwxyz")
        package.writestr(zipfile.ZipInfo("packed"), b"a" * 99, zipfile.ZIP_DEFLATED)
    found = directory(out, len(out.getvalue()))
    assert {name: out.getvalue()[a : a + n] for name, (a, n) in found.items()} == {"first": b"0123456789abcdef", "second": b"ghijklmnopqrstuvwxyz"}


def test_record_names_hold_the_page():
    assert [page_of(record_id(page)) for page in (0, 7, -7, 2**63 - 1)] == [0, 7, -7, 2**63 - 1]


def test_whole_pages(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "url", "html").collect()]
    got = archived_pages(spark, small_dir).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)

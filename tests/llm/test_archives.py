"""Archives give every payload back and are ordinary ZIP and WARC files."""

from __future__ import annotations

import gzip
import hashlib
import io
import zipfile

import pyarrow as pa

from cadence.llm import archives


def test_round_trip(spark):
    long = "long page é " * 200
    rows = [(1, "http://a.b/ä x", long, 0), (7, "http://a.b/2", long, 0), (7, "http://a.b/2", long, 0), (3, None, "short", 0), (4, "http://c", "short", 0), (5, "u", None, 0), (None, "u", long, 0), (6, "u", "\r\n\r\nWARC/1.1\r\n", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    packages = archives.write_archives(pages)
    found = archives.read_archives(packages).collect()
    assert len(found) == len(rows) == packages.groupBy().sum("records").first()[0]
    by_page = {r.page_id: r for r in found}
    for page_id, _, html, _ in rows:
        r, payload = by_page[page_id], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = html == long and page_id != 7
        assert (r.record_type, r.refers_to) == (("revisit", 7) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
    for row in packages.collect():
        with zipfile.ZipFile(row.path.removeprefix("file:")) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read(archives.RECORDS)).count(b"WARC-Record-ID") == row.records
    assert archives.read_archives(archives.write_archives(pages.limit(0))).count() == 0


def test_directory_in_the_64_bit_form():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        for k in range(66_000):  # more members than the short form can count
            package.writestr(f"m{k}", str(k))
    source = pa.BufferReader(data.getvalue())
    members = archives.stored_members(source)
    assert len(members) == 66_000
    start, size = members["m65999"]
    assert source.read_at(size, start) == b"65999"


def test_tasks_follow_the_cores_and_then_the_size():
    assert [archives.read_tasks(n, 8) for n in (0, 1, 5, 100, 256, 320, 1_000_000)] == [1, 1, 5, 8, 8, 10, 31_250]


def test_ranges_of_a_package_cover_it_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(archives, "RANGE_BYTES", 5000)
    pages = spark.range(200).selectExpr("id AS page_id", "concat('http://a.example/', id) AS url", "'<p>' AS html").coalesce(1)
    package = archives.write_archives(pages).first()
    found = [row for batch in archives._ranges(iter([pa.RecordBatch.from_pydict({"path": [package.path]})])) for row in batch.to_pylist()]
    assert len(found) > 5 and sum(len(r["lengths"]) for r in found) == 200
    assert all(r["start"] + sum(r["lengths"]) == after["start"] for r, after in zip(found, found[1:]))
    assert all(sum(r["lengths"][:-1]) < 5000 for r in found)

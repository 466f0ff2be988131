"""Exact round trips, and ZIP directories of both widths."""

import hashlib
import io
import zipfile

import pytest

from assayqc.llm.archives import archived_pages, read_archives, stored_members, write_archives
from assayqc.session import fresh_work_dir
from tests.conftest import folder


# made-up pages: missing, short, repeated and very long ones, and addresses with line breaks
def test_round_trip(spark):
    pages = [None, "", "x" * 99, "x" * 99, "y" * 100, "y" * 100, "é" * 50, "é" * 50, "\r\n\r\n" * 60, "z" * 3_000_000]
    rows = [(50 - i, "http://a/\r\nb ü" if i % 2 else None, t, "u") for i, t in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    got = {int(r.name): r for r in read_archives(spark, write_archives(frame, fresh_work_dir(spark, "warc"))).collect()}
    first = {}
    for key, _, html, _ in sorted(rows, key=lambda r: r[0]):
        data, row = (html or "").encode(), got.pop(key)
        response = first.setdefault(data, key) if len(data) >= 100 else key
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if response == key else ("revisit", str(response)))
        assert row.payload == (data if response == key else None)
    assert not got


def test_pages(spark):
    rows = archived_pages(spark, folder("sf0.01")).collect()
    pages = spark.read.parquet(folder("sf0.01") + "/pages.parquet").collect()
    assert {(r.page_id, r.payload_digest) for r in rows} == {
        (p.page_id, hashlib.sha256((p.html or "").encode()).hexdigest()) for p in pages} and len(rows) == len(pages)


def test_empty_table(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert not read_archives(spark, write_archives(none, fresh_work_dir(spark, "warc"))).collect()


@pytest.mark.parametrize("wide", [False, True])
def test_directories(monkeypatch, wide):
    if wide:  # the writer then thinks that nothing fits the 32-bit directory
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 0)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.comment = b"made up for the test"
        for name in ("a.txt", "deep/b.txt"):
            package.writestr(name, name * 9)
        package.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
    members = stored_members(out, len(out.getvalue()))
    assert {k: out.getvalue()[at:at + n].decode() for k, (at, n) in members.items()} == {
        k: k * 9 for k in ("a.txt", "deep/b.txt")}
    with pytest.raises(ValueError, match="central directory"):
        stored_members(io.BytesIO(b"nothing"), 7)

from __future__ import annotations

import base64
import hashlib
import io
import zlib

import pytest

from techpulse.llm.tables import Scratch
from techpulse.llm.warc import member, parse_record, read_archives, read_records, write_archives
from techpulse.session import shared_file


def test_pages_return_from_the_archives(spark):
    rows = [(1, "http://a/x\r\ny", "same"), (5, "http://b/", "same"), (3, None, "same"), (2, "u", None), (9, "u", ""), (None, "u", "alone"),
            (7, "u", "é\r\n\r\n" * 50000), (None, "u", "same"), (8, "u", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame([(*r, "s") for r in rows], "page_id bigint, url string, html string, digest string")
    archives = write_archives(pages, Scratch(spark, "test"), archive_bytes=300)
    found = {(r.page_id, r.payload_bytes): r for r in read_archives(archives).collect()}
    assert len(found) == len(rows) == sum(r.records for r in archives.collect())
    first = {"same": 5, "": 9}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        r = found[page_id, len(payload)]
        stored = first.get(html or "", page_id)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if stored == page_id else ("revisit", stored))
        assert r.payload == (payload if r.record_type == "response" else None)


def test_each_record_is_a_gzip_member(spark):
    """As any other program sees the files: members on disk that hold records, not further gzip data."""
    archives = write_archives(spark.createDataFrame([(i, "u", f"x{i}") for i in range(5)], "page_id long, url string, html string").coalesce(1),
                              Scratch(spark, "test"))
    found = []
    for row in archives.collect():
        with open(shared_file(row.path)[1], "rb") as file:
            left = file.read()
        while left:
            coder = zlib.decompressobj(31)
            found.append(coder.decompress(left))
            left = coder.unused_data
    assert len(found) == 5 and all(r.startswith(b"WARC/1.1\r\n") for r in found)


def test_archives_of_other_writers_are_read(spark, tmp_path):
    uuid = "<urn:uuid:92283950-ef2f-4d72-b224-f54c6ec90bb0>"
    http = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nbody"
    records = [member({"WARC-Type": "warcinfo", "WARC-Record-ID": uuid}, b"software: other\r\n"), member({"WARC-Type": "request"}, b"GET /"),
               member({"WARC-Type": "response", "WARC-Record-ID": uuid, "WARC-Target-URI": "http://a/"}, http),
               member({"WARC-Type": "revisit", "WARC-Record-ID": uuid, "WARC-Refers-To": uuid}, b"")]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(records))
    rows = read_archives(spark.createDataFrame([(f"{tmp_path}/other.warc.gz",)], "path string")).collect()
    assert [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload)) for r in rows] == [
        (None, "response", None, 4, b"body"), (None, "revisit", None, 0, None)]


def test_small_payloads_are_always_stored(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    assert {r.record_type for r in read_archives(write_archives(pages, Scratch(spark, "test"), least_bytes=3)).collect()} == {"response"}
    assert read_archives(write_archives(pages.where("false"), Scratch(spark, "test"))).count() == 0


def test_damaged_archives_are_errors():
    raw = member({"WARC-Record-ID": "<a>"}, b"block")
    assert [r.block for r in read_records(io.BytesIO(raw * 3))] == [b"block"] * 3
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(raw + raw[:-9])))
    with pytest.raises(ValueError):
        parse_record(b"WARC/1.1\r\nContent-Length: 3\r\n\r\nlonger\r\n\r\n")
